"""Sources and sinks: CSV lookups, declared schemas, table sink, views, surrogate keys."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from shopmarts.functions import surrogate_key
from shopmarts.sources import run_folder, seed_load, source_scan, table_sink
from shopmarts.sources.schemas import CAMPAIGNS


def test_seed_load_reads_quoted_commas_and_open_dates(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "campaigns.csv")
    # Campaign rows made up for the test.
    with open(path, "w") as f:
        f.write("campaign_id,campaign_name,channel,start_date,end_date,budget\n")
        f.write('1,"Spring, the ""big"" one",email,2024-03-01,2024-04-01,1000.00\n')
        f.write("2,Always on,direct,2024-01-01,,0\n")
    rows = {r.campaign_id: r for r in seed_load(spark, path, CAMPAIGNS).collect()}
    assert rows[1].campaign_name == 'Spring, the "big" one'
    assert rows[1].budget == D("1000.00") and rows[2].end_date is None
    assert rows[2].start_date == dt.date(2024, 1, 1)


def test_source_scan_applies_declared_schema(spark):
    df = source_scan(spark, "shop_orders", f"{data_dir('sf0.001')}/shop_orders.parquet")
    assert dict(df.dtypes)["order_total"] == "decimal(10,2)"
    assert dict(df.dtypes)["created_at"] == "timestamp_ntz"


def test_table_sink_writes_new_versions_and_never_deletes(spark):
    folder = run_folder(spark, "sink_test")
    first = table_sink(spark.range(5), f"{folder}/v1")
    second = table_sink(spark.range(3), f"{folder}/v2")
    assert second.count() == 3 and "refreshed_at" in second.columns
    assert second.select("refreshed_at").distinct().count() == 1
    with pytest.raises(Exception):
        table_sink(spark.range(1), f"{folder}/v1")
    assert first.count() == 5


def test_surrogate_key_single_and_composite(spark):
    df = spark.createDataFrame([(19, "a"), (None, "b")], "id bigint, s string")
    rows = df.select(surrogate_key("id").alias("k1"), surrogate_key("id", "s").alias("k2"),
                     F.md5(F.lit("19")).alias("want")).collect()
    assert rows[0].k1 == rows[0].want
    assert rows[0].k2 != rows[1].k2 and rows[1].k1 is not None


def test_scale_conf_sizes_partitions():
    from shopmarts.session import ROCKSDB_PROVIDER, scale_conf
    small = scale_conf()
    big = scale_conf(shuffle_bytes=100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert big["spark.sql.streaming.stateStore.providerClass"] == ROCKSDB_PROVIDER
