"""Where rows go in the flatten: dropped transactions, disagreeing join paths, repeats.

All of these work at the level of keys wherever they can. A transaction's fate
in the flatten depends only on its card id, so the card-side questions (does the
card exist, does it reach an account and a holder, how many flat rows does it
make) are answered once per card and joined back, instead of following every
transaction through three joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.render import as_text
from ledgerline.functions.text import is_blank, to_number
from ledgerline.operators.report import unpivot
from ledgerline.operators.skew import DEFAULT_HOT_ROWS, find_hot_keys, key_join, row_counts
from ledgerline.spec import FLAT_COLUMNS


def card_paths(cartao: DataFrame, conta: DataFrame, associado: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Per card id: whether some card row reaches an account, and how many flat rows one transaction yields.

    ``fanout`` is the number of (card, account, holder) combinations for the id, the
    number of flat rows each transaction on that card becomes.
    """
    ct = cartao.select(F.col("id").alias("card_id"), "id_conta", F.col("id_associado").alias("holder_ref"))
    accounts = conta.groupBy(F.col("id").alias("c_id")).agg(F.count(F.lit(1)).alias("n_accounts"))
    members = associado.groupBy(F.col("id").alias("a_id")).agg(F.count(F.lit(1)).alias("n_members"))
    counted = row_counts({"ct": ct, "c": conta, "a": associado})
    rows = counted["ct"]
    hot_accounts = None if hot_rows is None else find_hot_keys(ct, "id_conta", hot_rows, rows=rows)
    # Hot holders are counted on the card table itself, not on the joined rows.
    hot_holders = None if hot_rows is None else find_hot_keys(ct, "holder_ref", hot_rows, rows=rows)
    # Per-id counts have at most as many rows as their table.
    j = key_join(ct, accounts, "id_conta", "c_id", how="left", hot_rows=hot_rows, hot=hot_accounts, right_rows=counted["c"])
    j = key_join(j, members, "holder_ref", "a_id", how="left", hot_rows=hot_rows, hot=hot_holders, right_rows=counted["a"])
    return j.groupBy("card_id").agg(
        F.max(F.col("c_id").isNotNull()).alias("has_account"),
        F.sum(F.coalesce(F.col("n_accounts"), F.lit(0)) * F.coalesce(F.col("n_members"), F.lit(0))).cast("long").alias("fanout"),
    )


def unmatched_transactions(
    movimento: DataFrame,
    cartao: DataFrame,
    conta: DataFrame,
    associado: DataFrame,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Transactions the flatten drops, with the first hop at which each one fails."""
    paths = card_paths(cartao, conta, associado, hot_rows)
    m = movimento.select("id", "id_cartao")
    # The card paths have at most one row per card.
    j = key_join(m, paths, "id_cartao", "card_id", how="left", hot_rows=hot_rows, right_rows=row_counts({"ct": cartao})["ct"])
    reason = (
        F.when(F.col("id_cartao").isNull(), F.lit("null_card"))
        .when(F.col("card_id").isNull(), F.lit("unknown_card"))
        .when(~F.col("has_account"), F.lit("unknown_account"))
        .when(F.col("fanout") == 0, F.lit("unknown_holder"))
    )
    return j.select("id", "id_cartao", reason.alias("reason")).where(F.col("reason").isNotNull())


def holder_owner_mismatch(movimento: DataFrame, cartao: DataFrame, conta: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Cards whose holder is not the owner of the card's account, with their transaction counts."""
    ct = cartao.select(F.col("id").alias("id_cartao"), "id_conta", F.col("id_associado").alias("holder_id"))
    c = conta.select(F.col("id").alias("c_id"), F.col("id_associado").alias("owner_id"))
    j = key_join(ct, c, "id_conta", "c_id", hot_rows=hot_rows, right_rows=row_counts({"c": c})["c"])
    mismatched = j.where(~F.col("holder_id").eqNullSafe(F.col("owner_id")))
    per_card = movimento.where(F.col("id_cartao").isNotNull()).groupBy(F.col("id_cartao").alias("t_card")).count()
    out = mismatched.join(per_card, mismatched["id_cartao"] == per_card["t_card"], "left")
    return out.select("id_cartao", "id_conta", "holder_id", "owner_id", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("transactions"))


def row_digest(*columns: Column) -> list[Column]:
    """Two 64-bit hashes of a row that together stand for its values; equal rows have equal ones, nulls included."""
    missing = F.array(*(c.isNull() for c in columns))
    return [F.xxhash64(missing, *columns).alias("_digest_a"), F.xxhash64(*reversed(columns), missing).alias("_digest_b")]


def duplicate_row_groups(rows: DataFrame) -> DataFrame:
    """Full rows occurring more than once (nulls equal), with the group's size, rendered as text.

    Digests are counted first. Whole rows are grouped only where a digest repeats, by their typed
    values (rendering them as text is one-to-one, so the groups are the same).
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    repeated = rows.select(*row_digest(*columns)).groupBy("_digest_a", "_digest_b").count().where("count > 1").select(F.col("_digest_a").alias("_a"), F.col("_digest_b").alias("_b"))
    marked = rows.select("*", *row_digest(*columns))
    found = marked.join(repeated, (F.col("_digest_a") == F.col("_a")) & (F.col("_digest_b") == F.col("_b")), "left_semi")
    groups = found.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return groups.select(*[as_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in rows.schema.fields], "copies")


REQUIRED_COLUMNS = ("numero_cartao", "data_movimento", "vlr_transacao_movimento", "tipo_conta")
NUMERIC_COLUMNS = ("idade_associado", "vlr_transacao_movimento")


def flat_view_checks(flat: DataFrame) -> DataFrame:
    """The export's row checks run on the flat view itself, without a CSV round trip.

    ``flat`` may be the rendered view or the typed one (``flatten_typed``); rules see
    the rendered text either way.

    The flat view is computed once. Each row becomes its digest and the rules it
    breaks, and these are counted, so no row's values are shuffled. Rows of equal
    digest (128 bits) count as duplicates.
    """
    return unpivot(*_row_rules(flat))


def frame_checks(df: DataFrame, expected: tuple[str, ...] = FLAT_COLUMNS) -> DataFrame:
    """The export's whole test suite on an all-text DataFrame read from exported CSV.

    The column contract compares names by position without reading data; the row
    rules are those of ``flat_view_checks``, where a column missing from the frame
    counts every row as failing it (except the minimum age, which then has none).
    """
    names = list(df.columns)
    width = max(len(names), len(expected))
    padded = names + [None] * (width - len(names))
    wanted = list(expected) + [None] * (width - len(expected))
    differing = sum(a != b for a, b in zip(padded, wanted))
    agg, items = _row_rules(df)
    agg = agg.withColumn("columns", F.lit(differing))
    return unpivot(agg, [("columns", "header", "columns"), *items])


def _row_rules(df: DataFrame) -> tuple[DataFrame, list[tuple[str, str, str]]]:
    text = {f.name: as_text(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields}
    # A missing column counts every row as failing, except for the minimum age.
    rules = [("required", c, is_blank(text[c]) if c in text else F.lit(True)) for c in REQUIRED_COLUMNS]
    rules += [("numeric", c, to_number(text[c]).isNull() if c in text else F.lit(True)) for c in NUMERIC_COLUMNS]
    age = text.get("idade_associado")
    rules.append(("min", "idade_associado", to_number(age) < 0 if age is not None else F.lit(False)))

    broken = F.lit(0)
    for i, (_, _, fails) in enumerate(rules):
        broken = broken + F.when(fails, 1 << i).otherwise(0)
    groups = df.select(*row_digest(*(F.col(f"`{c}`") for c in df.columns)), broken.alias("broken")).groupBy("_digest_a", "_digest_b", "broken").agg(F.count(F.lit(1)).alias("_n"))
    rows = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("_n")).otherwise(0)), F.lit(0)).cast("long")
    counts = [F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).alias("not_empty")]
    items = [("not_empty", "rows", "not_empty")]
    for i, (rule, subject, _) in enumerate(rules):
        counts.append(rows(F.col("broken").bitwiseAND(F.lit(1 << i)) != 0).alias(f"{rule}_{subject}"))
        items.append((rule, subject, f"{rule}_{subject}"))
    counts.append(rows(F.col("_n") > 1).alias("dups"))
    return groups.agg(*counts), [*items, ("no_duplicates", "rows", "dups")]
