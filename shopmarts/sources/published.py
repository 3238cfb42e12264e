"""Warehouse tables under lasting names, switched to a new build all at once.

A published warehouse is a folder with the data of all builds and, under
``builds``, one small file per build with the folders of each table.  Readers
take the newest file, so they always see the tables of one build together.  A
build that fails writes no such file and changes nothing for them, and data that
an earlier build published stays where it is for readers still using it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.sources.sinks import storage_root, table_sink

BUILD_FILE = ("build long, build_id string, published_at timestamp_ntz, known_until timestamp_ntz, "
              "folders map<string,array<string>>")


class PublishedTables:
    """The tables that readers find in the warehouse folder ``root``: those of its newest build.

    ``known_until`` is the arrival time up to which that build knows the
    extracts, if it was built that way.  Without a build there are no tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.number, self.build_id, self.known_until = 0, "", None
        self.folders: dict[str, list[str]] = {}
        try:
            builds = spark.read.schema(BUILD_FILE).json(f"{self.root}/builds")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        for newest in builds.orderBy(F.desc("build"), F.desc("build_id")).take(1):
            self.number, self.build_id = newest.build, newest.build_id
            self.known_until, self.folders = newest.known_until, newest.folders

    def table(self, name: str) -> DataFrame:
        """The table as this build published it, also while newer builds follow."""
        return self.spark.read.parquet(*self.folders[name])

    def create_views(self) -> list[str]:
        """Let ``spark.sql`` use the tables by name in this session."""
        for name in self.folders:
            self.table(name).createOrReplaceTempView(name)
        return sorted(self.folders)


class Build:
    """New versions of warehouse tables, invisible to readers until :meth:`publish`.

    With ``keep`` the build starts from the published tables and replaces or
    extends some of them; otherwise readers will find only what it writes.
    """

    def __init__(self, spark: SparkSession, root: str, keep: bool = False):
        self.spark = spark
        self.base = PublishedTables(spark, root)
        self.keep = keep
        self.written: dict[str, list[str]] = {}
        self.extends = False
        self.known_until: dt.datetime | None = None
        self.run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    @property
    def folders(self) -> dict[str, list[str]]:
        return {**(self.base.folders if self.keep else {}), **self.written}

    def write(self, name: str, df: DataFrame, extend: bool = False, stamp: bool = True) -> DataFrame:
        """Store ``df`` as the table ``name``, or as more rows of it, and return what was stored."""
        folder = f"{self.base.root}/data/{name}/{uuid.uuid4().hex}"
        stored = table_sink(df, folder, run_ts=self.run_ts, stamp=stamp)
        earlier = self.folders.get(name, []) if extend else []
        if not earlier or not stored.isEmpty():
            self.written[name] = [*earlier, folder]
        self.extends |= extend
        return stored

    def combine(self, name: str, parts: Sequence[str]) -> None:
        """Let readers find the rows of several tables under one more name."""
        self.written[name] = [f for part in parts for f in self.folders.get(part, [])]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*self.folders[name])

    def publish(self) -> PublishedTables:
        """Switch all readers to this build's tables in one step.

        The list of tables is one file, which appears whole or not at all.  A
        build that extends tables must follow the one it began from: if another
        was published since, this one stays unpublished and an error says so.
        """
        latest = PublishedTables(self.spark, self.base.root)
        if self.extends and latest.build_id != self.base.build_id:
            raise RuntimeError(f"build {latest.number} was published meanwhile; start again from it")
        folders = {**(latest.folders if self.keep else {}), **self.written}
        row = (latest.number + 1, uuid.uuid4().hex, self.run_ts, self.known_until, folders)
        self.spark.createDataFrame([row], BUILD_FILE).coalesce(1).write.mode("append").json(
            f"{self.base.root}/builds")
        latest.number, latest.build_id, _, latest.known_until, latest.folders = row
        return latest


def warehouse_root(spark: SparkSession, source: str) -> str:
    """The lasting folder of the warehouse built from the extracts in ``source``."""
    name = hashlib.md5(source.rstrip("/").encode()).hexdigest()
    return f"{storage_root(spark)}/shopmarts/warehouse/{name}"


def publish_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> PublishedTables:
    """Replace the named tables, all in one step; the others stay as they are."""
    build = Build(spark, root, keep=True)
    for name, df in tables.items():
        build.write(name, df)
    return build.publish()
