"""Hold back raw rows that break a rule, and the rows that depend on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.operators.quality_report import Rule, declared_rules


def _broken(rule: Rule, broken: Column) -> Column:
    return F.when(broken, F.struct(F.lit(rule.column).alias("column_name"), F.lit(rule.test).alias("test_name")))


def with_broken_rules(df: DataFrame, key: str, rules: Sequence[Rule],
                      accepted: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of ``df`` with ``broken_rules``, an empty array for a row to accept.

    ``accepted`` holds the accepted rows of the parent tables: a key that only a
    held-back parent has counts as missing.  A value that several rows share
    breaks the unique rule in all of them.
    """
    df = df.distinct()
    columns, checks = df.columns, []
    for i, rule in enumerate(rules):
        mark = f"_rule_{i}"
        if rule.test == "relationships":
            table, parent_key = rule.parent
            parents = accepted[table].select(F.col(parent_key).alias(rule.column), F.lit(True).alias(mark))
            df = df.join(parents, rule.column, "left")
            checks.append(_broken(rule, F.col(rule.column).isNotNull() & F.col(mark).isNull()))
        elif rule.test == "unique":
            repeated = (df.where(F.col(rule.column).isNotNull()).groupBy(rule.column).count().where("count > 1")
                        .select(rule.column, F.lit(True).alias(mark)))
            df = df.join(repeated, rule.column, "left")
            checks.append(_broken(rule, F.col(mark).isNotNull()))
        else:
            checks.append(_broken(rule, ~rule.passes()))
    return df.select(*columns, F.array_compact(F.array(*checks)).alias("broken_rules"))


def quarantine_rules(table: str, key: str) -> list[Rule]:
    """The declared rules that hold a row of ``table`` back: all but warnings and the key's own."""
    return [r for r in declared_rules() if r.table == table and not r.warn_only and r.column != key]
