"""Readers for the raw extracts and lookups.

Each table is read with its declared schema, so a type drift in the files
fails at the scan instead of deep inside a job, and Catalyst prunes columns
and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopmarts.sources.schemas import RAW_TABLES


def source_scan(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                options: dict | None = None) -> DataFrame:
    """Read one raw table from ``location`` with its declared schema.

    ``fmt`` is any Spark data source (parquet, orc, csv, json, jdbc ...);
    ``options`` are passed through to the reader.
    """
    schema = RAW_TABLES[name]
    reader = spark.read.format(fmt).schema(schema)
    if options:
        reader = reader.options(**options)
    if fmt == "jdbc":
        return reader.load()
    return reader.load(location)


def seed_load(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a small headed CSV lookup (quoted commas, dates, decimals, empty = NULL)."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("quote", '"')
            .option("escape", '"')
            .csv(path))


@dataclass
class RawTables:
    """Lazily read raw tables of one warehouse source folder.

    ``folder`` holds one ``<name>.parquet`` per table.  Each property reads
    its table on first use; DataFrames are lazy, so nothing is scanned until
    a job runs.
    """

    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            path = f"{self.folder.rstrip('/')}/{name}.{self.fmt}"
            self._cache[name] = source_scan(self.spark, name, path, self.fmt)
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> RawTables:
        """The same extracts with some tables exchanged, e.g. for the rows known at some time."""
        return RawTables(self.spark, self.folder, self.fmt, {**self._cache, **tables})

    @property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @property
    def customer_updates(self) -> DataFrame:
        return self.table("customer_updates")

    @property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @property
    def product_updates(self) -> DataFrame:
        return self.table("product_updates")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def campaigns(self) -> DataFrame:
        return self.table("campaign_metadata")

    @property
    def categories(self) -> DataFrame:
        return self.table("product_categories")

    @property
    def rfm_bands(self) -> DataFrame:
        return self.table("rfm_thresholds")
