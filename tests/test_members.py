"""Groups of linked members against a plain union of sets, and scores of members who may leave."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import DATA_ROOT, assert_same_multiset, duck, rows

from ledgerline.operators import components, linked_members
from ledgerline.operators.components import connected_components
from ledgerline.plans import queries as q


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_linked_members(spark, name):
    folder = str(DATA_ROOT / name)
    people = [i for (i,) in duck(folder, "SELECT id FROM associado")]
    group = {i: {i} for i in people if i is not None}
    cards = duck(folder, "SELECT id, id_conta, id_associado FROM cartao")
    accounts = duck(folder, "SELECT id, id_associado FROM conta")
    holders = defaultdict(set)
    for _, account, holder in cards:
        holders[account].add(holder)
    for account, owner in accounts:
        linked = [m for m in {owner} | holders[account] if m in group]
        for m in linked[1:]:
            if group[m] is not group[linked[0]]:
                both = group[m] | group[linked[0]]
                group.update(dict.fromkeys(both, both))
    known = {account for account, _ in accounts}
    reached = defaultdict(set)
    for card, account, holder in cards:
        if account in known and holder in group:
            reached[card].add(min(group[holder]))
    totals = {}
    for card, amount in duck(folder, "SELECT id_cartao, sum(vlr_transacao) FROM movimento GROUP BY 1"):
        for root in reached[card] if amount is not None and card is not None else ():
            totals[root] = totals.get(root, 0) + amount
    expected = [(i, min(group[i]), len(group[i]), totals.get(min(group[i]))) if i is not None else (None, None, 1, None) for i in people]
    assert_same_multiset(rows(q.linked_member_groups(spark, folder)), expected)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(7, 7), (1, 2), (2, 1)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 100 for i in range(100, 131)}, 1: 1, 2: 1}


def test_components_with_and_without_hubs(spark, monkeypatch):
    links = [(0, i) for i in range(1, 600)] + [(i, i + 1) for i in range(1000, 1020)] + [(599, 2000), (5, 5)]
    df = spark.createDataFrame(links, "a long, b long")
    found = rows(components.connected_components(df))
    assert dict(found) == {**{i: 0 for i in [*range(600), 2000]}, **{i: 1000 for i in range(1000, 1021)}}
    monkeypatch.setattr(components, "STAR_LINKS", 0)
    assert_same_multiset(rows(components.connected_components(df)), found)


def test_a_small_graph_needs_no_join(spark):
    df = spark.range(100).select(F.col("id").alias("a"), (F.col("id") % 7).alias("b"))
    plan = components._to_smallest(df, 200)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Join" not in plan


def test_linked_members_without_broadcasts(spark, odd, monkeypatch):
    expected = rows(q.linked_member_groups(spark, odd))
    monkeypatch.setattr(linked_members, "BROADCAST_BYTES", 0)
    assert_same_multiset(rows(q.linked_member_groups(spark, odd)), expected)
