"""A keyed table maintained by a stream (merge on read).

``rows_of_touched_keys`` keeps the rows of each micro-batch under
``rows/batch_id=<id>`` and returns all rows so far of the keys in the batch, so
that their complete current aggregates follow from a plain batch job, which
needs no rows in memory from one batch to the next.  ``write_batch`` stores these aggregates
under ``changes/batch_id=<id>``, overwriting that folder, so a batch replayed
after a failure rewrites the same rows instead of adding them.  Every few
batches it also writes the whole current table to a new folder under
``complete``.  Readers take the newest complete table and, per key, the row of
the highest later batch, so a read never goes back to the first batch.
Spark's file commit makes a batch's files visible only once the batch is
complete.  Older folders stay until whoever runs the storage removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Batches between two complete tables.
COMPACT_EVERY = 20


def write_batch(
    batch: DataFrame, batch_id: int, table_dir: str, keys: list[str], schema: str, compact_every: int = COMPACT_EVERY
) -> None:
    """Store one micro-batch of updated keys (idempotent per batch id)."""
    root = table_dir.rstrip("/")
    batch.write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")
    if (batch_id + 1) % compact_every == 0:
        latest = read_latest(batch.sparkSession, root, keys, schema)
        latest.write.parquet(f"{root}/complete/{batch_id}-{uuid.uuid4().hex[:8]}")


def rows_of_touched_keys(batch: DataFrame, batch_id: int, table_dir: str, keys: list[str], time: str) -> DataFrame:
    """Keep the rows of one micro-batch (idempotent per batch id); return them and all earlier rows of their keys.

    ``time`` is the key column that holds a date.  Rows lie in the order of
    their delivery, so files of earlier batches are mostly skipped where their
    dates lie outside those of the batch.
    """
    root = f"{table_dir.rstrip('/')}/rows"
    batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
    kept = batch.sparkSession.read.schema(T.StructType([*batch.schema, T.StructField("batch_id", T.LongType())])).parquet(root)
    new = kept.where(F.col("batch_id") == batch_id)
    if batch_id == 0:
        return new.drop("batch_id")
    first, last = new.agg(F.min(time), F.max(time)).first()
    earlier = kept.where((F.col("batch_id") < batch_id) & F.col(time).between(F.lit(first), F.lit(last)))
    return new.unionByName(earlier.join(new.select(*keys).distinct(), keys, "left_semi")).drop("batch_id")


def _found(spark: SparkSession, pattern: str) -> list:
    """Paths that match ``pattern``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [x.getPath() for x in system.globStatus(path) or []]


def newest_complete(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    """Last batch and path of the newest table that was written to its end."""
    folders = [x.getParent() for x in _found(spark, f"{table_dir.rstrip('/')}/complete/*/_SUCCESS")]
    return max(((int(x.getName().split("-")[0]), x.toString()) for x in folders), default=None)


def read_latest(spark: SparkSession, table_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The current table: for each key, its row from the newest batch."""
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{table_dir.rstrip('/')}/changes")
    if complete := newest_complete(spark, table_dir):
        last, path = complete
        rows = rows.where(F.col("batch_id") > last).unionByName(
            spark.read.schema(schema).parquet(path).withColumn("batch_id", F.lit(last).cast("long"))
        )
    elif len(_found(spark, f"{table_dir.rstrip('/')}/changes/batch_id=*")) == 1:
        return rows.drop("batch_id")  # a single batch holds each key once
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    # One aggregate per column: unlike a struct, each fits a hash aggregate, which sorts nothing.
    return rows.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])
