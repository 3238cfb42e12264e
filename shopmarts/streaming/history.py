"""Type-2 history maintained from a stream of change rows.

The durable history is an append-only log of accepted versions: a change row
is accepted when it is later than the newest accepted version of its key.
Each version is valid until the next accepted version of its key, so the
history is the log plus each version's successor, and appending needs no rewrite
of earlier versions.

Change rows no later than their key's row in the master extract are dropped by a
join.  The newest accepted time of every changed key lives in the streaming state
store (``transformWithStateInPandas``), so each micro-batch touches only the state
of the keys it carries instead of re-reading the log, and keys that never change
have none.  The per-key logic is a few lines of pandas over that key's rows of one
micro-batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from shopmarts.operators.ordered import next_in_key
from shopmarts.session import ROCKSDB_PROVIDER
from shopmarts.streaming.partitions import start_with_state_partitions
from shopmarts.streaming.static import prepared

_NEWEST = StructType([StructField("micros", LongType())])

# The processor runs in Python workers; shipping it by value spares every
# executor from having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _micros(ts: pd.Series) -> pd.Series:
    return ts.astype("datetime64[us]").astype("int64")


class NewestVersionFilter(StatefulProcessor):
    """Passes a key's change rows that are later than its newest accepted version."""

    def __init__(self, updated_at: str, columns: Sequence[str]):
        self.updated_at = updated_at
        self.columns = list(columns)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", _NEWEST)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues
                        ) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        batch = batch.drop_duplicates(subset=[self.updated_at]).sort_values(self.updated_at)
        micros = _micros(batch[self.updated_at])
        if self.newest.exists():
            keep = micros > self.newest.get()[0]
            batch, micros = batch[keep], micros[keep]
        if len(batch):
            self.newest.update((int(micros.max()),))
            yield batch[self.columns]

    def close(self) -> None:
        pass


def start_history_stream(spark: SparkSession, base: DataFrame, changes: DataFrame, key: str,
                         updated_at: str, columns: Sequence[str], log_path: str,
                         checkpoint: str, trigger: dict | None = None,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Append the accepted versions of a change stream to the log at ``log_path``.

    ``base`` (static, the master extract) opens the first versions: they are
    written once to ``log_path/base``, and only later changes are accepted.
    ``changes`` is the streaming change feed in ``updated_at`` order; its
    accepted rows go to ``log_path/changes`` through the file sink, whose
    commit log with the checkpoint makes every micro-batch land exactly once
    across stops and restarts.  The state store must be RocksDB, which this
    sets for the session.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    base_rows = base.select(*columns).dropDuplicates([key, updated_at])
    base_path = f"{log_path}/base"
    # Without a success marker the folder can only hold this stream's own
    # partial output from an interrupted start, which the write replaces.
    if not _exists(spark, f"{base_path}/_SUCCESS"):
        base_rows.write.mode("overwrite").parquet(base_path)
    stored_base = spark.read.parquet(base_path)
    first = prepared(stored_base.groupBy(key).agg(F.max(updated_at).alias("_first")),
                     f"{checkpoint}_static/first", key)
    later = (changes.select(*columns).join(first, key, "left")
             .filter(F.col("_first").isNull() | (F.col(updated_at) > F.col("_first"))).select(*columns))
    schema = StructType([f for f in changes.schema.fields if f.name in columns])
    schema = StructType([schema[c] for c in columns])
    accepted = later.groupBy(key).transformWithStateInPandas(
        NewestVersionFilter(updated_at, columns), schema, "append", "None")
    writer = (accepted.writeStream.format("parquet").outputMode("append")
              .option("path", f"{log_path}/changes").option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return start_with_state_partitions(spark, writer.start, state_partitions)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_history(spark: SparkSession, log_path: str, key: str, updated_at: str) -> DataFrame:
    """The history as one row per version with ``valid_from`` and ``valid_to``."""
    base = spark.read.parquet(f"{log_path}/base")
    log = base
    if _exists(spark, f"{log_path}/changes/_spark_metadata"):
        log = base.unionByName(spark.read.schema(base.schema).parquet(f"{log_path}/changes"))
    return (next_in_key(log, [key], updated_at, "valid_to")
            .withColumn("valid_from", F.col(updated_at))
            .select(*log.columns, "valid_from", "valid_to"))
