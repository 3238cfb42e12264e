"""Declared data checks on the raw tables: a report of all rules and the stored
offending rows.

Rules are data (:class:`Rule`), so one report runs every rule of a table in
as few scans as possible, and a failing rule never stops the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.operators.quality import rule_status
from shopmarts.settings import CAMPAIGN_CHANNELS, CUSTOMER_SEGMENTS, ORDER_STATUSES
from shopmarts.sources.schemas import RAW_TABLES
from shopmarts.sources.sinks import table_sink


@dataclass(frozen=True)
class Rule:
    """One declared check.

    ``test`` is ``not_null``, ``unique``, ``accepted_values``,
    ``relationships`` or ``expression``.  ``condition`` (expression rules)
    is true for a passing row; ``values`` lists accepted values; ``parent``
    names the parent table and key column of a relationship.
    """

    table: str
    column: str
    test: str
    condition: str | None = None
    values: tuple = ()
    parent: tuple[str, str] | None = None
    warn_only: bool = False

    @property
    def rule_id(self) -> str:
        return f"{self.table}.{self.column}.{self.test}"

    def passes(self) -> Column:
        """Row-level pass condition (NULL counts as pass) for row rules."""
        if self.test == "not_null":
            return F.col(self.column).isNotNull()
        if self.test == "expression":
            return F.coalesce(F.expr(self.condition), F.lit(True))
        if self.test == "accepted_values":
            return F.col(self.column).isNull() | F.col(self.column).isin(*self.values)
        raise ValueError(f"{self.test} is not a row rule")


# Columns of the four core extracts that the source declares nullable.
NULLABLE = {("shop_customers", "segment"), ("shop_customers", "state"),
            ("shop_orders", "campaign_id"), ("shop_products", "subcategory")}


def declared_rules() -> list[Rule]:
    """The checks the raw extracts declare: 45 rules over four tables."""
    rules: list[Rule] = []
    for table in ("shop_customers", "shop_orders", "order_items", "shop_products"):
        for field in RAW_TABLES[table].fields:
            if (table, field.name) not in NULLABLE:
                rules.append(Rule(table, field.name, "not_null"))
    for table, column in (("shop_customers", "customer_id"), ("shop_orders", "order_id"),
                          ("order_items", "order_item_id"), ("shop_products", "product_id"),
                          ("shop_products", "sku")):
        rules.append(Rule(table, column, "unique"))
    rules.append(Rule("shop_customers", "segment", "accepted_values", values=CUSTOMER_SEGMENTS))
    rules.append(Rule("shop_orders", "order_status", "accepted_values", values=ORDER_STATUSES))
    rules.append(Rule("shop_orders", "customer_id", "relationships",
                      parent=("shop_customers", "customer_id")))
    rules.append(Rule("order_items", "order_id", "relationships",
                      parent=("shop_orders", "order_id")))
    rules.append(Rule("order_items", "product_id", "relationships",
                      parent=("shop_products", "product_id")))
    rules += [
        Rule("shop_orders", "order_total", "expression", "order_total >= 0"),
        Rule("shop_products", "unit_cost", "expression", "unit_cost >= 0"),
        Rule("shop_products", "list_price", "expression", "list_price >= unit_cost",
             warn_only=True),
        Rule("order_items", "quantity", "expression", "quantity > 0"),
        Rule("order_items", "unit_price", "expression", "unit_price >= 0"),
        Rule("order_items", "discount", "expression", "discount >= 0"),
        Rule("order_items", "line_total", "expression", "line_total >= 0"),
    ]
    return rules


def campaign_rules() -> list[Rule]:
    """The checks of the campaign lookup: known channels, and an end no earlier than the start."""
    return [Rule("campaign_metadata", "channel", "accepted_values", values=CAMPAIGN_CHANNELS),
            Rule("campaign_metadata", "end_date", "expression", "end_date >= start_date")]


#: Columns of built tables that must not be negative.
NOT_NEGATIVE = (
    "unit_cost", "order_total", "unit_price", "discount", "line_total", "days_since_last_order",
    "lifetime_value", "average_order_value", "total_units", "total_units_sold", "total_revenue",
    "average_unit_price", "average_daily_revenue", "cumulative_revenue_ytd", "average_customer_ltv")


def warehouse_rules(tables: Mapping[str, DataFrame]) -> list[Rule]:
    """The checks of the built dimensions, facts, marts and lookups in ``tables``.

    A rule is declared once for its column and applies to every table that has
    it; columns that are complete or in range by construction have none.
    """
    values = {"customer_segment": CUSTOMER_SEGMENTS, "order_status": ORDER_STATUSES,
              "channel": CAMPAIGN_CHANNELS}
    conditions = {c: f"{c} >= 0" for c in NOT_NEGATIVE} | {
        "quantity": "quantity > 0", "campaign_budget": "campaign_budget > 0",
        "cost_per_acquisition": "cost_per_acquisition > 0",
        "profit_margin_pct": "profit_margin_pct between 0 and 100",
        "rfm_score": "rfm_score between 1 and 5"}
    found = []
    for table, df in tables.items():
        if table == "rfm_thresholds":
            found += [Rule(table, "metric", "accepted_values", values=("recency", "frequency", "monetary")),
                      Rule(table, "score", "accepted_values", values=(1, 2, 3, 4, 5))]
            continue
        has = df.columns
        found += [Rule(table, c, "not_null") for c in ("email", "order_status", "discount") if c in has]
        found += [Rule(table, c, "unique") for c in ("sku",) if c in has]
        found += [Rule(table, c, "accepted_values", values=v) for c, v in values.items() if c in has]
        found += [Rule(table, c, "expression", e) for c, e in conditions.items() if c in has]
        if "list_price" in has:
            found.append(Rule(table, "list_price", "expression", "list_price >= unit_cost", warn_only=True))
    return found


def _report_row(rule: Rule, failures: Column) -> Column:
    return F.struct(F.lit(rule.table).alias("table_name"), F.lit(rule.column).alias("column_name"),
                    F.lit(rule.test).alias("test_name"),
                    failures.cast("bigint").alias("failures"),
                    F.lit(rule.warn_only).alias("_warn"))


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Failure count and pass / warn / error status of every rule.

    Not-null and expression rules count offending stored rows, all rules of
    a table in one aggregate over one scan.  Unique and accepted-values
    rules count offending distinct values; relationships count child rows
    whose key has no parent.
    """
    parts = []
    row_rules: dict[str, list[Rule]] = {}
    for r in rules:
        if r.test in ("not_null", "expression"):
            row_rules.setdefault(r.table, []).append(r)
    for table, rs in row_rules.items():
        counts = tables[table].agg(*[F.count_if(~r.passes()).alias(f"r{i}")
                                     for i, r in enumerate(rs)])
        parts.append(counts.select(F.inline(F.array(*[_report_row(r, F.col(f"r{i}"))
                                                      for i, r in enumerate(rs)]))))
    for r in rules:
        df = tables[r.table]
        if r.test == "unique":
            n = (df.filter(F.col(r.column).isNotNull()).groupBy(r.column).count()
                 .agg(F.count_if(F.col("count") > 1).alias("n")))
        elif r.test == "accepted_values":
            n = df.filter(~r.passes()).agg(F.count_distinct(r.column).alias("n"))
        elif r.test == "relationships":
            ptable, pfield = r.parent
            per_value = (df.filter(F.col(r.column).isNotNull())
                         .groupBy(F.col(r.column).alias("_v")).count())
            n = (per_value.join(tables[ptable].select(F.col(pfield).alias("_v")), "_v", "left_anti")
                 .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n")))
        else:
            continue
        parts.append(n.select(F.inline(F.array(_report_row(r, F.col("n"))))))
    report = _union(parts)
    return report.select("table_name", "column_name", "test_name", "failures",
                         rule_status(F.col("failures"), F.col("_warn")).alias("status"))


def failing_rows(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Every offending stored row of every rule, as JSON text, tagged with its rule.

    Row rules of a table share one scan: each row emits the rules it breaks.
    Key rules join the table with its repeated or orphaned keys.
    """
    parts = []
    row_rules: dict[str, list[Rule]] = {}
    for r in rules:
        if r.test in ("not_null", "expression", "accepted_values"):
            row_rules.setdefault(r.table, []).append(r)
    for table, rs in row_rules.items():
        df = tables[table]
        broken = F.filter(F.array(*[F.when(~r.passes(), F.struct(
            F.lit(r.column).alias("column_name"), F.lit(r.test).alias("test_name")))
            for r in rs]), lambda x: x.isNotNull())
        parts.append(df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]))
                               .alias("failing_row"), F.explode(broken).alias("_r"))
                     .select(F.lit(table).alias("table_name"), "_r.column_name", "_r.test_name",
                             "failing_row"))
    for r in rules:
        df = tables[r.table]
        if r.test == "unique":
            repeated = (df.filter(F.col(r.column).isNotNull()).groupBy(r.column).count()
                        .filter(F.col("count") > 1).select(r.column))
            bad = df.join(repeated, r.column, "left_semi")
        elif r.test == "relationships":
            ptable, pfield = r.parent
            parents = tables[ptable].select(F.col(pfield).alias(r.column))
            bad = df.filter(F.col(r.column).isNotNull()).join(parents, r.column, "left_anti")
        else:
            continue
        parts.append(bad.select(F.lit(r.table).alias("table_name"),
                                F.lit(r.column).alias("column_name"),
                                F.lit(r.test).alias("test_name"),
                                F.to_json(F.struct(*[F.col(c) for c in df.columns]))
                                .alias("failing_row")))
    return _union(parts)


def store_failures(failures: DataFrame, path: str) -> DataFrame:
    """Store failing rows partitioned by table and rule kind and return the stored table.

    Analysts then query one rule's rows by partition, without rerunning the
    checks.
    """
    return table_sink(failures, path, partition_by=["table_name", "test_name"])


def report_from_failures(spark, failures: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rule report computed from stored failing rows (:func:`failing_rows`).

    Row and relationship rules count their stored rows; unique and
    accepted-values rules count the distinct offending values, read back
    from the stored rows.  Rules without failures appear with 0, so the
    raw tables are scanned only once for both the stored rows and the report.
    """
    per_rule = (failures.groupBy("table_name", "column_name", "test_name")
                .agg(F.count(F.lit(1)).alias("_rows"),
                     F.count_distinct(F.expr("get_json_object(failing_row, "
                                             "concat('$.', column_name))")).alias("_values")))
    declared = spark.createDataFrame(
        [(r.table, r.column, r.test, r.warn_only) for r in rules],
        "table_name string, column_name string, test_name string, _warn boolean")
    joined = F.broadcast(declared).join(per_rule, ["table_name", "column_name", "test_name"],
                                        "left")
    by_values = F.col("test_name").isin("unique", "accepted_values")
    failures_n = F.coalesce(F.when(by_values, F.col("_values")).otherwise(F.col("_rows")),
                            F.lit(0)).cast("bigint")
    return joined.select("table_name", "column_name", "test_name", failures_n.alias("failures"),
                         rule_status(failures_n, F.col("_warn")).alias("status"))
