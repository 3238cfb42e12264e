"""Connected components and the persons behind accounts."""

import random

from pyspark.sql import functions as F

from shopmarts.operators.graph import connected_components
from shopmarts.operators.identities import customer_identities


def components(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in links:
        if a != b:
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {n: root(n) for n in parent}


def test_components_match_union_find(spark):
    pick = random.Random(1)
    links = [(pick.randrange(400), pick.randrange(400)) for _ in range(250)]
    links += [(k, k + 1) for k in range(1000, 1600)] + [(5000, k) for k in range(5001, 6000)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.label for r in got} == components(links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_large_graphs_end_in_a_few_rounds(spark, monkeypatch):
    from shopmarts.operators import graph
    steps = []
    monkeypatch.setattr(graph, "stored_step", lambda df, name, store=graph.stored_step: steps.append(1) or store(df, name))
    links = spark.range(400_000).select(F.col("id").alias("a"), (F.col("id") - F.col("id") % 10).alias("b"))
    found = connected_components(links)
    assert len(steps) <= 1 + 4 * 2
    assert found.where("label != node - node % 10").count() == 0 and found.count() == 400_000


def test_accounts_with_shared_addresses(spark):
    schema = "customer_id long, email string"
    # Addresses made up for the test.
    customers = [(1, "A@x.test "), (2, "b@x.test"), (3, None), (4, "  "), (5, "é@x.test"), (9, "alone@x.test")]
    customers += [(100 + k, "shared@x.test") for k in range(3000)]
    updates = [(2, "a@X.test"), (2, "c@x.test"), (7, "C@x.test"), (8, "É@x.test "), (5, "é@x.test"), (4, " ")]
    got = {r.customer_id: (r.person_id, r.accounts) for r in customer_identities(
        spark.createDataFrame(customers, schema), spark.createDataFrame(updates, schema)).collect()}
    assert {k: got[k] for k in (1, 2, 7, 3, 4, 5, 8, 9)} == {
        1: (1, 3), 2: (1, 3), 7: (1, 3), 3: (3, 1), 4: (4, 1), 5: (5, 2), 8: (5, 2), 9: (9, 1)}
    assert len(got) == 3008 and got[3099] == (100, 3000)
