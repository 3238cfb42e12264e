"""Session settings for running the warehouse on a large cluster.

The jobs rely on adaptive execution for three things: coalescing small
shuffle partitions, splitting skewed join partitions (a guest account, a hot
product), and turning a sort-merge join into a broadcast join only when the
measured size of a side is under the threshold.  Streaming jobs keep
deduplication and aggregation state in RocksDB so it spills to local disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def scale_conf(shuffle_bytes: int | None = None, target_partition_bytes: int = 256 << 20,
               min_partitions: int = 200) -> dict[str, str]:
    """Settings sized for a shuffle of about ``shuffle_bytes`` bytes.

    The initial shuffle partition count gives partitions of roughly
    ``target_partition_bytes``; adaptive execution then merges small ones.
    """
    partitions = min_partitions
    if shuffle_bytes:
        partitions = max(min_partitions, -(-shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.session.timeZone": "UTC",
    }


def configure(builder: SparkSession.Builder, **kwargs) -> SparkSession.Builder:
    """Apply :func:`scale_conf` to a session builder."""
    for key, value in scale_conf(**kwargs).items():
        builder = builder.config(key, value)
    return builder
