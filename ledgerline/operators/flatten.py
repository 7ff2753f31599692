"""The flatten: join a fact table to its dimensions and lay the result out as text.

Plan shape. The view's edges form a snowflake around one dimension: a
transaction references a card, and the account and the holder hang off the card.
Inner joins are associative, so the dimensions are joined to each other first,
where only dimension-sized data moves, and the fact table is joined once, to the
finished card view. The fact rows are shuffled (at most) once instead of once per
hop, and the one fact join goes through ``key_join``, which keeps a hot card from
landing in a single task. Views whose later edges reference the fact itself are
joined hop by hop in the written order.

Columns are carried as ``alias__column`` until the final projection, which
resolves the clashing names (``id``, ``data_criacao``, ``id_associado``) exactly as
the view spec says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerline.functions.render import as_text
from ledgerline.operators.skew import DEFAULT_HOT_ROWS, find_hot_keys, key_join, row_counts, spread
from ledgerline.spec import CARD_VIEW, FLAT_COLUMNS, ViewSpec


def _q(alias: str, column: str) -> str:
    return f"{alias}__{column}"


def _split(ref: str) -> tuple[str, str]:
    alias, column = ref.split(".", 1)
    return alias, column


def _needed_columns(view: ViewSpec, extra: tuple[str, ...] = ()) -> dict[str, list[str]]:
    needed: dict[str, list[str]] = {view.fact_alias: []}
    for e in view.edges:
        needed.setdefault(e.alias, [])

    def add(alias: str, column: str) -> None:
        if column not in needed[alias]:
            needed[alias].append(column)

    for e in view.edges:
        add(e.alias, e.key)
        add(*_split(e.ref))
    for ref, _ in view.columns:
        add(*_split(ref))
    for ref in extra:
        add(*_split(ref))
    return needed


def joined_view(
    tables: dict[str, DataFrame],
    view: ViewSpec = CARD_VIEW,
    extra: tuple[str, ...] = (),
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Inner joins of the view, one row per matching combination, columns ``alias__column``.

    Only the columns the view (and ``extra`` qualified references) needs are kept,
    so the scans read nothing else.
    """
    if _is_snowflake(view):
        dims, dims_rows = dimension_view(tables, view, hot_rows, extra)
        m = _fact_relation(tables[view.fact_table], view, extra=tuple(_split(r)[1] for r in extra if _split(r)[0] == view.fact_alias))
        return _join_fact(m, dims, dims_rows, view, hot_rows)

    needed = _needed_columns(view, extra)
    table_of = {view.fact_alias: view.fact_table, **{e.alias: e.table for e in view.edges}}
    rel = {alias: tables[table_of[alias]].select([F.col(c).alias(_q(alias, c)) for c in cols]) for alias, cols in needed.items()}
    # Row counts of all relations, in one job: they decide which sides may be
    # broadcast and whether a relation is large enough to hold a hot key.
    rows_of = row_counts(rel)
    rel[view.fact_alias] = spread(rel[view.fact_alias])
    out = rel[view.fact_alias]
    for e in view.edges:
        alias, column = _split(e.ref)
        hot = None if hot_rows is None else find_hot_keys(rel[alias], _q(alias, column), hot_rows, rows=rows_of[alias])
        out = key_join(out, rel[e.alias], _q(alias, column), _q(e.alias, e.key), hot_rows=hot_rows, hot=hot, right_rows=rows_of[e.alias])
    return out


def _is_snowflake(view: ViewSpec) -> bool:
    """The first edge joins the fact and every later edge hangs off a dimension."""
    first, rest = view.edges[0], view.edges[1:]
    return _split(first.ref)[0] == view.fact_alias and all(_split(e.ref)[0] != view.fact_alias for e in rest)


def _fact_relation(fact: DataFrame, view: ViewSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """The fact columns the view needs (and ``extra`` ones), named ``alias__column``."""
    fa = view.fact_alias
    cols = [_split(view.edges[0].ref)[1]] + [_split(ref)[1] for ref, _ in view.columns if _split(ref)[0] == fa] + list(extra)
    return fact.select([F.col(c).alias(_q(fa, c)) for c in dict.fromkeys(cols)])


def _join_fact(m: DataFrame, dims: DataFrame, dims_rows: int, view: ViewSpec, hot_rows: int | None, how: str = "inner") -> DataFrame:
    """The one fact join: hot cards split off, the card view broadcast only within its bound."""
    first = view.edges[0]
    key = _q(*_split(first.ref))
    return key_join(m, dims, key, _q(first.alias, first.key), how, hot_rows=hot_rows, right_rows=dims_rows, spread_left=True)


def dimension_view(
    tables: dict[str, DataFrame],
    view: ViewSpec = CARD_VIEW,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
    extra: tuple[str, ...] = (),
) -> tuple[DataFrame, int]:
    """The view's dimensions joined to each other, and a checked bound on its rows.

    For views whose first edge joins the fact and whose other edges hang off the
    dimensions (the card view). Built once, it serves any number of fact batches,
    as a stream-static join does; parent keys are primary keys, so the result has
    at most as many rows as the first dimension.
    """
    if not _is_snowflake(view):
        raise ValueError("the dimension side is defined for views whose later edges reference dimensions only")
    first, rest = view.edges[0], view.edges[1:]
    needed = _needed_columns(view, extra)
    rel = {e.alias: tables[e.table].select([F.col(c).alias(_q(e.alias, c)) for c in needed[e.alias]]) for e in view.edges}
    rows_of = row_counts(rel)
    dims = rel[first.alias]
    for e in rest:
        alias, column = _split(e.ref)
        hot = None if hot_rows is None else find_hot_keys(rel[alias], _q(alias, column), hot_rows, rows=rows_of[alias])
        dims = key_join(dims, rel[e.alias], _q(alias, column), _q(e.alias, e.key), hot_rows=hot_rows, hot=hot, right_rows=rows_of[e.alias])
    return dims, rows_of[first.alias]


def flatten_batch(
    fact: DataFrame,
    dims: DataFrame,
    dims_rows: int,
    view: ViewSpec = CARD_VIEW,
    carry: tuple[tuple[str, str], ...] = (),
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Rendered flat rows of ``fact`` (source column names) joined to a prepared dimension view.

    ``carry`` holds ``(fact column, output name)`` pairs kept as they are, in front.
    """
    fa = view.fact_alias
    m = _fact_relation(fact, view, extra=tuple(c for c, _ in carry))
    j = _join_fact(m, dims, dims_rows, view, hot_rows)
    typed = j.select(
        *[F.col(_q(fa, c)).alias(name) for c, name in carry],
        *[F.col(_q(*_split(ref))).alias(name) for ref, name in view.columns],
    )
    rendered = [as_text(F.col(f.name), f.dataType).alias(f.name) for f in typed.schema.fields[len(carry):]]
    return typed.select(*[name for _, name in carry], *rendered)


def without_dimension(fact: DataFrame, dims: DataFrame, view: ViewSpec = CARD_VIEW) -> DataFrame:
    """The rows of ``fact`` whose key is set but not in the prepared dimension view."""
    first = view.edges[0]
    key = F.col(_split(first.ref)[1])
    return fact.where(key.isNotNull()).join(dims, key == F.col(_q(first.alias, first.key)), "left_anti")


def project(joined: DataFrame, view: ViewSpec = CARD_VIEW) -> DataFrame:
    """Pick, rename and order the view's columns, keeping their source types."""
    return joined.select([F.col(_q(*_split(ref))).alias(name) for ref, name in view.columns])


def render(projected: DataFrame) -> DataFrame:
    """Render every column as export text (see ``ledgerline.functions.render``)."""
    return projected.select([as_text(F.col(f.name), f.dataType).alias(f.name) for f in projected.schema.fields])


def flatten_typed(tables: dict[str, DataFrame], view: ViewSpec = CARD_VIEW, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """The flat view before rendering: source types, output names and order."""
    return project(joined_view(tables, view, hot_rows=hot_rows), view)


def flatten(tables: dict[str, DataFrame], view: ViewSpec = CARD_VIEW, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """One text row per fact row and matching dimension rows, as the view lays it out."""
    return render(flatten_typed(tables, view, hot_rows))


def flatten_measured(tables: dict[str, DataFrame], view: ViewSpec = CARD_VIEW, hot_rows: int | None = DEFAULT_HOT_ROWS) -> tuple[DataFrame, Observation]:
    """The flat view, and what its first full run sees of the fact table on the way.

    Each fact row first meets all its dimension rows as one list, is counted with the list's length,
    and only then becomes as many flat rows. So the counts belong to the rows that the run writes:
    ``read`` fact rows, ``dropped`` ones without a flat row, ``multiplied`` ones with several, and
    ``written`` flat rows. They are ready once an action on the view has ended.
    """
    dims, dims_rows = dimension_view(tables, view, hot_rows)
    key = _q(view.edges[0].alias, view.edges[0].key)
    nested = dims.groupBy(key).agg(F.collect_list(F.struct(*dims.columns)).alias("parents"))
    fact = _fact_relation(tables[view.fact_table], view)
    n = F.when(F.col("parents").isNull(), 0).otherwise(F.size("parents"))
    observed = Observation()
    joined = _join_fact(fact, nested, dims_rows, view, hot_rows, "left").observe(
        observed,
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(n == 0, 1)).alias("dropped"),
        F.count(F.when(n > 1, 1)).alias("multiplied"),
        F.coalesce(F.sum(n), F.lit(0)).alias("written"),
    )
    rows = joined.select(*fact.columns, F.explode("parents").alias("parent")).select(*fact.columns, "parent.*")
    return render(project(rows, view)), observed


# Hop-by-hop views of the card model, for inspecting each join on its own.


def _hot(df: DataFrame, key: str, hot_rows: int | None, rows: int) -> list | None:
    return None if hot_rows is None else find_hot_keys(df, key, hot_rows, rows=rows)


def transaction_card(movimento: DataFrame, cartao: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Each transaction joined to its card; null or unknown cards drop out."""
    m = movimento.select(
        F.col("id").alias("movimento_id"),
        F.col("id_cartao").alias("m_id_cartao"),
        "vlr_transacao",
        "data_movimento",
    )
    ct = cartao.select(F.col("id").alias("id_cartao"), "id_conta", "id_associado", "num_cartao")
    rows = row_counts({"m": m, "ct": ct})
    j = key_join(m, ct, "m_id_cartao", "id_cartao", hot_rows=hot_rows, right_rows=rows["ct"], hot=_hot(m, "m_id_cartao", hot_rows, rows["m"]), spread_left=True)
    return j.select("movimento_id", "id_cartao", "id_conta", "id_associado", "vlr_transacao", "data_movimento", "num_cartao")


def card_account(movimento: DataFrame, cartao: DataFrame, conta: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Second hop: transaction-card rows joined to the card's account (owner kept as owner_id).

    The card's own member id travels along as ``card_holder_id`` for the third hop.
    """
    ct = cartao.select(F.col("id").alias("id_cartao"), "id_conta", F.col("id_associado").alias("card_holder_id"))
    c = conta.select(
        F.col("id").alias("c_id"),
        F.col("tipo"),
        F.col("data_criacao").alias("data_criacao_conta"),
        F.col("id_associado").alias("owner_id"),
    )
    m = movimento.select(F.col("id").alias("movimento_id"), F.col("id_cartao").alias("m_id_cartao"))
    rows = row_counts({"m": m, "ct": ct, "c": c})
    cards = key_join(ct, c, "id_conta", "c_id", hot_rows=hot_rows, right_rows=rows["c"], hot=_hot(ct, "id_conta", hot_rows, rows["ct"]))
    j = key_join(m, cards, "m_id_cartao", "id_cartao", hot_rows=hot_rows, right_rows=rows["ct"], hot=_hot(m, "m_id_cartao", hot_rows, rows["m"]), spread_left=True)
    return j.select("movimento_id", "id_cartao", "id_conta", "tipo", "data_criacao_conta", "owner_id", "card_holder_id")


def card_holder(
    movimento: DataFrame,
    cartao: DataFrame,
    conta: DataFrame,
    associado: DataFrame,
    hot_rows: int | None = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Third hop: rows joined to the member who holds the card, never the account owner."""
    ct = cartao.select(F.col("id").alias("id_cartao"), "id_conta", F.col("id_associado").alias("card_holder_id"))
    c = conta.select(F.col("id").alias("c_id"), F.col("id_associado").alias("owner_id"))
    a = associado.select(F.col("id").alias("holder_id"), "nome", "sobrenome", "idade")
    m = movimento.select(F.col("id").alias("movimento_id"), F.col("id_cartao").alias("m_id_cartao"))
    rows = row_counts({"m": m, "ct": ct, "c": c, "a": a})
    cards = key_join(ct, c, "id_conta", "c_id", hot_rows=hot_rows, right_rows=rows["c"], hot=_hot(ct, "id_conta", hot_rows, rows["ct"]))
    cards = key_join(cards, a, "card_holder_id", "holder_id", hot_rows=hot_rows, right_rows=rows["a"], hot=_hot(ct, "card_holder_id", hot_rows, rows["ct"]))
    j = key_join(m, cards, "m_id_cartao", "id_cartao", hot_rows=hot_rows, right_rows=rows["ct"], hot=_hot(m, "m_id_cartao", hot_rows, rows["m"]), spread_left=True)
    return j.select("movimento_id", "id_cartao", "holder_id", "owner_id", "nome", "sobrenome", "idade")


def preview(flat: DataFrame, n: int = 19) -> DataFrame:
    """The first ``n`` rows in ascending order of every column (nulls first), numbered from 1.

    ``orderBy(...).limit(n)`` plans as a top-k (``TakeOrderedAndProject``): each task
    keeps its best ``n`` rows, so nothing but ``n`` rows per task moves.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    order = [F.col(c).asc_nulls_first() for c in flat.columns]
    top = flat.orderBy(*order).limit(n)
    numbered = top.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("row_no", *flat.columns)


__all__ = [
    "FLAT_COLUMNS",
    "card_account",
    "card_holder",
    "dimension_view",
    "flatten",
    "flatten_batch",
    "flatten_measured",
    "flatten_typed",
    "joined_view",
    "preview",
    "project",
    "render",
    "transaction_card",
    "without_dimension",
]
