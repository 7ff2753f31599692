"""Audits of the source tables against the constraints their database declared.

Files carry no constraints, so each declared rule becomes a distributed check:

* primary keys: a key count per table (map-side combined, so a hot key costs one
  row per task before the shuffle);
* foreign keys: child keys are counted first, then anti-joined to the parent keys,
  so only distinct keys move;
* NOT NULL and maximum text lengths: one aggregation per table for all columns;
* row-level views (offending ids, orphan rows, quarantined transactions) join back
  through ``key_join``, so hot keys do not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.render import as_text
from ledgerline.operators.report import count_where, union_all, unpivot
from ledgerline.operators.skew import DEFAULT_HOT_ROWS, find_hot_keys, key_join, row_counts
from ledgerline.spec import FOREIGN_KEY_EDGES, LENGTH_LIMITS, NOT_NULL_COLUMNS, SOURCE_TABLES

TABLE_ORDER = tuple(t.name for t in SOURCE_TABLES)


def primary_key_report(tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Per table: rows with a null key plus rows whose key occurs more than once."""
    frames = []
    for name in TABLE_ORDER:
        counts = tables[name].groupBy(key).count()
        offending = F.when(F.col(key).isNull() | (F.col("count") > 1), F.col("count")).otherwise(0)
        agg = counts.agg(F.sum(offending).cast("long").alias("v"))
        frames.append(unpivot(agg, [("primary_key", name, "v")]))
    return union_all(frames)


def primary_key_offenders(tables: dict[str, DataFrame], key: str = "id", hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Each key value occurring in two or more rows: its copies and distinct full rows.

    Keys are counted first (map-side combined). A table without repeated keys
    needs nothing more; otherwise only the rows of repeated keys are kept (the
    repeated keys are broadcast when their count is within the bound) and only
    those rows are grouped by their full contents.
    """
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("id", T.LongType()), T.StructField("copies", T.LongType()), T.StructField("variants", T.LongType())]
    )
    frames = []
    for name in TABLE_ORDER:
        df = tables[name]
        repeated = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_d")).count().where(F.col("count") > 1).select("_d")
        n_repeated = repeated.count()
        if n_repeated == 0:
            continue
        rows = key_join(df, repeated, key, "_d", how="left_semi", hot_rows=hot_rows, right_rows=n_repeated)
        per_row = rows.groupBy(*df.columns).count()
        per_key = per_row.groupBy(key).agg(F.sum("count").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("variants"))
        frames.append(per_key.select(F.lit(name).alias("table_name"), F.col(key).cast("long").alias("id"), "copies", "variants"))
    if not frames:
        return next(iter(tables.values())).sparkSession.createDataFrame([], schema)
    return union_all(frames)


def _orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-null child keys with no parent, with the number of child rows holding each."""
    keys = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_k")).count()
    parents = parent.select(F.col(parent_column).alias("_p"))
    return keys.join(parents, keys["_k"] == parents["_p"], "left_anti")


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per edge: child rows whose non-null key matches no parent key."""
    frames = []
    for child, column, parent, parent_column in FOREIGN_KEY_EDGES:
        orphans = _orphan_keys(tables[child], column, tables[parent], parent_column)
        agg = orphans.agg(F.sum("count").cast("long").alias("v"))
        frames.append(unpivot(agg, [("foreign_key", f"{child}.{column}", "v")]))
    return union_all(frames)


def orphan_key_rows(tables: dict[str, DataFrame], hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every child row, repeats included, whose non-null key matches no parent key."""
    frames = []
    for child, column, parent, parent_column in FOREIGN_KEY_EDGES:
        orphans = _orphan_keys(tables[child], column, tables[parent], parent_column).select("_k")
        rows = tables[child].select(F.col("id").alias("child_id"), F.col(column).alias("missing_key"))
        hit = key_join(rows, orphans, "missing_key", "_k", how="left_semi", hot_rows=hot_rows)
        frames.append(hit.select(F.lit(f"{child}.{column}").alias("edge"), "child_id", "missing_key"))
    return union_all(frames)


def _column_rules(tables: dict[str, DataFrame], not_null: bool, lengths: bool) -> DataFrame:
    """NOT NULL and length rules, one aggregation per table, rows in declaration order."""
    frames = []
    for name in TABLE_ORDER:
        exprs, items = [], []
        if not_null:
            for table, column in NOT_NULL_COLUMNS:
                if table == name:
                    alias = f"nn_{column}"
                    exprs.append(count_where(F.col(column).isNull()).alias(alias))
                    items.append(("not_null", f"{table}.{column}", alias))
        if lengths:
            for table, column, limit in LENGTH_LIMITS:
                if table == name:
                    alias = f"len_{column}"
                    exprs.append(count_where(F.length(F.col(column)) > limit).alias(alias))
                    items.append(("max_length", f"{table}.{column}", alias))
        if exprs:
            frames.append(unpivot(tables[name].agg(*exprs), items))
    return union_all(frames)


def not_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _column_rules(tables, not_null=True, lengths=False)


def length_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null text longer than its declared limit, in code points as stored."""
    return _column_rules(tables, not_null=False, lengths=True)


def source_constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary keys, foreign keys, NOT NULL and lengths as one report."""
    return union_all([primary_key_report(tables), foreign_key_report(tables), _column_rules(tables, True, True)])


QUARANTINE_REASONS = ("duplicate_id", "long_description", "null_amount", "null_card", "null_time", "unknown_card")


def annotate_transactions(movimento: DataFrame, cartao: DataFrame, hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every transaction with the sorted list of source rules it breaks and a quarantine flag."""
    dup_ids = movimento.groupBy(F.col("id").alias("_dup_id")).count().where((F.col("count") > 1) & F.col("_dup_id").isNotNull()).select("_dup_id")
    card_ids = cartao.select(F.col("id").alias("_card_id")).where(F.col("_card_id").isNotNull()).distinct()
    counted = row_counts({"m": movimento, "ct": cartao})
    rows = counted["m"]
    hot_ids = None if hot_rows is None else find_hot_keys(movimento, "id", hot_rows, rows=rows)
    # Hot cards are counted on the transactions themselves, not on the first join's output.
    hot_cards = None if hot_rows is None else find_hot_keys(movimento, "id_cartao", hot_rows, rows=rows)
    # Repeated ids are counted, so they are broadcast only within the checked bound.
    m = key_join(movimento, dup_ids, "id", "_dup_id", how="left", hot_rows=hot_rows, hot=hot_ids, right_rows=dup_ids.count())
    m = key_join(m, card_ids, "id_cartao", "_card_id", how="left", hot_rows=hot_rows, hot=hot_cards, right_rows=counted["ct"])
    reasons = F.array(
        F.when(F.col("_dup_id").isNotNull(), F.lit("duplicate_id")),
        F.when(F.length("des_transacao") > 200, F.lit("long_description")),
        F.when(F.col("vlr_transacao").isNull(), F.lit("null_amount")),
        F.when(F.col("id_cartao").isNull(), F.lit("null_card")),
        F.when(F.col("data_movimento").isNull(), F.lit("null_time")),
        F.when(F.col("id_cartao").isNotNull() & F.col("_card_id").isNull(), F.lit("unknown_card")),
    )
    out = m.select(*movimento.columns, F.array_sort(F.array_compact(reasons)).alias("reasons"))
    return out.withColumn("quarantined", F.size("reasons") > 0)


def column_profile(tables: dict[str, DataFrame], rsd: float = 0.0125) -> DataFrame:
    """Per table and column: rows, nulls, approximate distinct count, min and max as text.

    One aggregation per table computes every column's figures; min and max compare
    typed values (text by code point) and are rendered as the flat export renders them.
    Distinct counts are HyperLogLog++ sketches, merged map-side; ``rsd=0.0125``
    (precision 13, relative standard error about 1.2%) keeps a 5% error bound more
    than four standard errors away.
    """
    frames = []
    for spec in SOURCE_TABLES:
        df = tables[spec.name]
        exprs = [F.count(F.lit(1)).alias("_rows")]
        for f in df.schema.fields:
            c = F.col(f.name)
            exprs += [
                F.coalesce(count_where(c.isNull()), F.lit(0)).alias(f"{f.name}__nulls"),
                F.approx_count_distinct(c, rsd).alias(f"{f.name}__ndv"),
                as_text(F.min(c), f.dataType).alias(f"{f.name}__min"),
                as_text(F.max(c), f.dataType).alias(f"{f.name}__max"),
            ]
        agg = df.agg(*exprs)
        structs = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"{f.name}__nulls").alias("nulls"),
                F.col(f"{f.name}__ndv").cast("double").alias("distinct_approx"),
                F.col(f"{f.name}__min").alias("min_value"),
                F.col(f"{f.name}__max").alias("max_value"),
            )
            for f in df.schema.fields
        ]
        frames.append(agg.select(F.lit(spec.name).alias("table_name"), F.col("_rows").cast("long").alias("rows"), F.inline(F.array(*structs))))
    out = union_all(frames)
    return out.select("table_name", "column_name", "rows", "nulls", "distinct_approx", "min_value", "max_value")
