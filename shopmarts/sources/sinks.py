"""Sinks: full-replace table writes, analyst views and run-scoped storage.

Intermediate and published tables go under the shared folder the cluster
names in ``spark.checkpoint.dir``, never a machine-local temporary folder,
so a lost executor or a restarted driver can read them back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REFRESH_COLUMN = "refreshed_at"


def storage_root(spark: SparkSession) -> str:
    """Shared storage folder of the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared storage root."""
    return f"{storage_root(spark)}/shopmarts/{job}/{uuid.uuid4().hex}"


def stored_step(df: DataFrame, step: str) -> DataFrame:
    """Write an intermediate table under the shared storage root and read it back."""
    path = run_folder(df.sparkSession, step)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def table_sink(df: DataFrame, path: str, partition_by: list[str] | None = None,
               run_ts: dt.datetime | None = None, stamp: bool = True) -> DataFrame:
    """Write ``df`` in full as a new table at ``path`` and return the stored table.

    Existing data at ``path`` is never deleted, so the write fails if the
    location is taken; :mod:`shopmarts.sources.published` gives each rebuild a
    new one and switches the table's readers to it.  ``refreshed_at``
    (one timestamp for the whole write) records when the table was built.
    Reading the result back cuts the lineage, so later stages restart from
    storage after a failure instead of recomputing.
    """
    spark = df.sparkSession
    if stamp:
        run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        df = df.withColumn(REFRESH_COLUMN, F.lit(run_ts).cast("timestamp_ntz"))
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
