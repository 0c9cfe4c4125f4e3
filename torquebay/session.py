"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that must cut lineage or persist intermediate tables write below the
folder the cluster names in ``spark.checkpoint.dir``.  That folder is read from
the running session; only a local session without one gets a fresh temporary
folder (the situation of unit tests and single-machine runs).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "torquebay",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply the runtime settings every job assumes (UTC, dynamic partition overwrite)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    checkpoint_root(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if the session has none.

    A cluster names it in ``spark.checkpoint.dir``; that value is used as is.
    Only a local session without a setting gets a new temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="torquebay-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write themselves (next to the checkpoint folder)."""
    root = checkpoint_root(spark)
    # the checkpoint dir is a per-application sub folder; tables go beside it
    parent = root.rstrip("/").rsplit("/", 1)[0]
    return parent + "/torquebay"


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run, below the shared work root."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table of the shared work folder and read it back.

    Cuts the lineage like a checkpoint, but stays compressed, and later plans know its size.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many tasks as there are cores, for rows that cost far more to parse than to move."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.isStreaming or df.rdd.getNumPartitions() >= cores else df.repartition(cores)
