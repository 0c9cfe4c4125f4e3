"""Typed Parquet tables of the staging area and the star schema.

A table is a Parquet folder with a fixed schema and optional partition
columns.  It may also name read-only *seed* folders (rows left by earlier
systems) that are read together with its own folder but never rewritten;
appends always go to the table's own folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STG_SALES = T.StructType([
    T.StructField("sale_date", T.DateType()),
    T.StructField("vehicle_make", T.StringType()),
    T.StructField("vehicle_model", T.StringType()),
    T.StructField("units_sold", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])
STG_FRED = T.StructType([
    T.StructField("observation_date", T.DateType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])
STG_NHTSA = T.StructType([
    T.StructField("vehicle_make", T.StringType()),
    T.StructField("vehicle_model", T.StringType()),
    T.StructField("recall_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("ingestion_date", T.DateType()),
])
DIM_DATE = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
])
DIM_VEHICLE = T.StructType([
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("make", T.StringType()),
    T.StructField("model", T.StringType()),
])
DIM_INDICATOR = T.StructType([
    T.StructField("indicator_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
])
FACT_SALES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("units_sold", T.IntegerType()),
])
FACT_MACRO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("indicator_id", T.LongType()),
    T.StructField("value", T.DoubleType()),
])
FACT_RECALLS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("recall_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

# name -> (schema, partition columns)
TABLE_LAYOUT = {
    "stg_sales": (STG_SALES, ["year", "month"]),
    "stg_fred": (STG_FRED, ["year", "month"]),
    "stg_nhtsa": (STG_NHTSA, ["year"]),
    "dim_date": (DIM_DATE, []),
    "dim_vehicle": (DIM_VEHICLE, []),
    "dim_indicator": (DIM_INDICATOR, []),
    "fact_sales": (FACT_SALES, []),
    "fact_macro": (FACT_MACRO, []),
    "fact_recalls": (FACT_RECALLS, []),
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project to a fixed schema, casting each column; extra columns are dropped.

    Fractions are rounded half to even for a whole-number column.  Casts run in
    ANSI mode, so a value that does not fit (an INT overflow) fails the write.
    """
    def cast(field: T.StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, T.IntegralType) and isinstance(df.schema[field.name].dataType, T.FractionalType):
            value = F.bround(value, 0)
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(cast, schema.fields))


@dataclass
class ParquetTable:
    """A Parquet folder with a fixed schema, plus read-only seed folders."""

    spark: SparkSession
    name: str
    path: str
    schema: T.StructType
    partition_by: list[str] = field(default_factory=list)
    seeds: list[str] = field(default_factory=list)

    def create(self) -> "ParquetTable":
        """Create the folder empty when absent (``CREATE TABLE IF NOT EXISTS``)."""
        empty = self.spark.createDataFrame([], self.schema)
        writer = empty.write.mode("ignore")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.path)
        return self

    def own(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        frames = [self.own()]
        for seed in self.seeds:
            frames.append(conform(self.spark.read.parquet(seed), self.schema))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def append(self, rows: DataFrame) -> None:
        """Append rows conformed to the schema; existing rows are untouched."""
        out = conform(rows, self.schema)
        if self.partition_by:
            # AQE rebalance: few files per partition value, hot values split
            out = out.hint("rebalance", *self.partition_by)
        writer = out.write.mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.path)


def table(spark: SparkSession, root: str, name: str, seeds: list[str] | None = None) -> ParquetTable:
    schema, parts = TABLE_LAYOUT[name]
    return ParquetTable(spark, name, f"{root.rstrip('/')}/{name}", schema, parts, list(seeds or [])).create()
