"""Session helpers: the shared checkpoint folder, lineage cuts and path checks."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder the cluster names for checkpoints (``spark.checkpoint.dir``), if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder; on a local master without one, a new temporary folder."""
    found = checkpoint_dir(spark)
    if not found:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="streamtally-checkpoints-"))
        found = spark.sparkContext.getCheckpointDir()
    return found


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once, with its lineage cut, and cached.

    Iterative fits run many small jobs over the same data. Checkpointing into the shared
    checkpoint folder replaces the plan (parsing, filters, shuffles) by a plain scan of the
    saved rows, so each job is planned quickly and a lost executor does not force the input
    to be recomputed. Without a checkpoint folder the frame is only cached.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True).cache()
    cached = df.cache()
    cached.count()
    return cached


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut by a checkpoint, for plans that read it twice.

    Nothing stays cached. Without a checkpoint folder ``df`` is returned as it is.
    """
    return df.checkpoint(eager=True) if checkpoint_dir(df.sparkSession) else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)
