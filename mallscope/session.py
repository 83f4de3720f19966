"""Session helpers: a local session for command-line use and the shared work folder.

Iterative jobs cut their lineage with ``DataFrame.checkpoint``, which writes
to the folder the cluster names in ``spark.checkpoint.dir``.  The library
reads that setting from the session and never invents a machine-local
folder: on a cluster the folder must be shared by every executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raise if the session names none."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running iterative jobs"
        )
    return str(path).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's checkpoint folder at the shared folder and return it."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back, to end a round of an iterative job.

    Unlike a checkpoint, the table carries no facts about how its columns came
    about, which the optimiser would multiply from round to round where
    columns are renamed and joined with themselves.
    """
    path = f"{shared_dir(df.sparkSession)}/mallscope/rounds/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(app_name: str = "mallscope", cores: str = "*") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )
