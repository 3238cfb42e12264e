"""Accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.operators.graph import connected_components


def customer_identities(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """``person_id`` and number of ``accounts`` for every ``customer_id`` of either table.

    Accounts that ever had the same e-mail address belong to one person, also
    through a chain of other accounts.  Addresses are compared without outer
    white space and in lower case; missing and blank ones link nothing.  Each
    account is linked with the smallest one of its address only, so an address
    that many accounts share costs one link per account.
    """
    rows = customers.select("customer_id", "email").union(updates.select("customer_id", "email"))
    address = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    owned = (rows.select("customer_id", address.alias("address"))
             .where("customer_id is not null and address != ''").distinct())
    first = owned.groupBy("address").agg(F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("n"))
    links = owned.join(first.where("n > 1"), "address").select(F.col("customer_id").alias("a"),
                                                                F.col("first").alias("b"))
    people = connected_components(links)
    sizes = people.groupBy(F.col("label").alias("person_id")).agg(F.count(F.lit(1)).alias("accounts"))
    found = people.withColumnRenamed("label", "person_id").join(sizes, "person_id")
    return (rows.where("customer_id is not null").select("customer_id").distinct()
            .join(found, F.col("customer_id") == F.col("node"), "left")
            .select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"),
                    F.coalesce("accounts", F.lit(1)).cast("bigint").alias("accounts")))
