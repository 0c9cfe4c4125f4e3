"""Positions in a total order, found without sorting everything in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from torquebay.session import materialize

ROW_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def with_position(df: DataFrame, *order: str | Column, name: str = "position", start: int = 0) -> DataFrame:
    """Number the rows from ``start`` in the given order, as column ``name``.

    Rows are range-partitioned and sorted inside their partitions once; each
    partition's offset is the number of rows before it, one small row per
    partition.  The numbering does not depend on how many partitions there are
    as long as ``order`` has no ties; tied rows are numbered in any order.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(
        df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .withColumn(name, F.monotonically_increasing_id()), "ordered")
    part = F.shiftright(name, ROW_BITS)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count("*").alias("n")).collect()
    offsets, total = [], start
    for row in sorted(sizes):
        offsets.append((row["__part"], total))
        total += row["n"]
    table = spark.createDataFrame(offsets, "__part long, __before long")
    within = F.col(name).bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (placed.withColumn("__part", part).join(F.broadcast(table), "__part")
            .withColumn(name, F.col("__before") + within).drop("__part", "__before"))
