"""Members who share risk: everyone connected through common accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.operators.skew import DEFAULT_HOT_ROWS, key_join, row_counts
from ledgerline.operators.spend import TOTAL, card_members

#: Larger keyed sides are shuffled. The rows joined here are a few numbers, and every broadcast passes through the driver.
BROADCAST_BYTES = 8 * 1024 * 1024


def _links(tables: dict[str, DataFrame], members: DataFrame, hot_rows: int | None) -> DataFrame:
    """Pairs of linked members: an account's card holders and owners, each with its smallest card holder.

    An account without card holders links nobody, as it has one owner for each of its rows.
    """
    rows = row_counts({name: tables[name] for name in ("conta", "associado")})
    known = lambda df: key_join(df, members, "a", "_known", "left_semi", hot_rows, right_rows=rows["associado"], broadcast_bytes=BROADCAST_BYTES)
    owners = tables["conta"].select(F.col("id").alias("account"), F.col("id_associado").alias("a"))
    accounts = owners.select(F.col("account").alias("_account"))
    held = known(tables["cartao"].select(F.col("id_conta").alias("account"), F.col("id_associado").alias("a"))).distinct()
    held = key_join(held, accounts, "account", "_account", "left_semi", hot_rows, right_rows=rows["conta"], broadcast_bytes=BROADCAST_BYTES).checkpoint()
    smallest = held.groupBy(F.col("account").alias("_shared")).agg(F.min("a").alias("b"))
    linked = key_join(held.unionByName(known(owners)), smallest, "account", "_shared", "inner", hot_rows, right_rows=rows["conta"], broadcast_bytes=BROADCAST_BYTES)
    return linked.select("a", "b")


def linked_member_groups(tables: dict[str, DataFrame], hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """For every member the smallest id in its group, the group's members and the sum of their cards' amounts.

    An account links its owner and the holders of its cards, over any number of accounts. A
    transaction counts once for a group, however many of its members hold the card.
    """
    members = tables["associado"].select(F.col("id").cast("long").alias("_known")).where("_known is not null").distinct()
    links = _links(tables, members, hot_rows).select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
    roots = connected_components(links)
    groups = members.join(roots, members["_known"] == roots["node"], "left").select("_known", F.coalesce("root", "_known").alias("group_id")).checkpoint()

    cards, rows = card_members(tables, hot_rows)
    cards = cards.join(groups, cards["_member"] == groups["_known"]).select("_card", "group_id").distinct()
    amounts = tables["movimento"].where("id_cartao is not null").groupBy("id_cartao").agg(F.sum("vlr_transacao").alias("total"))
    spent = key_join(amounts, cards, "id_cartao", "_card", hot_rows=None, right_rows=rows, broadcast_bytes=BROADCAST_BYTES).groupBy(F.col("group_id").alias("_spender")).agg(F.sum("total").cast(TOTAL).alias("total"))
    sizes = groups.groupBy(F.col("group_id").alias("_group")).agg(F.count(F.lit(1)).alias("members"))
    # One row for each group, so that a group of very many members still joins in balance.
    facts = sizes.join(spent, F.col("_group") == F.col("_spender"), "left").select("_group", "members", "total").checkpoint()
    placed = key_join(groups, facts, "group_id", "_group", "inner", hot_rows, right_rows=facts.count(), broadcast_bytes=BROADCAST_BYTES)
    out = tables["associado"].select(F.col("id").cast("long").alias("id_associado")).join(placed, F.col("id_associado") == F.col("_known"), "left")
    return out.select("id_associado", "group_id", F.coalesce("members", F.lit(1).cast("long")).alias("members"), "total")
