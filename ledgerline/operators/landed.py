"""Source tables that land as text: type audit, quarantine and typed rows.

Each landed table has the source's columns as text and a ``row_no`` of its own. A value
must be written exactly as the source writes its type; a row is accepted if it breaks no
declared rule, and what refers to a refused row is refused as well. So the tables are judged
parents first, and each is written to the shared checkpoint folder before its children are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.report import count_where, union_all, unpivot
from ledgerline.operators.skew import DEFAULT_HOT_ROWS, key_join
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.spec import SOURCE_TABLES, ColumnSpec, TableSpec

WHOLE_NUMBER = r"^-?[0-9]+\z"
AMOUNT = r"^-?[0-9]{1,8}(\.[0-9]{1,2})?\z"
#: Years 0001 to 9999; the cast decides whether the date and time are real.
TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def typed(spec: ColumnSpec) -> Column:
    """The landed text of a column as its declared type; null if it does not conform."""
    text, stored = F.col(spec.name), spec.source_type or spec.dtype
    if isinstance(stored, T.StringType):
        return F.when(F.length(text) <= spec.max_length, text)
    pattern = AMOUNT if isinstance(stored, T.DecimalType) else TIME if isinstance(stored, T.TimestampNTZType) else WHOLE_NUMBER
    return F.when(text.rlike(pattern), text.try_cast(stored)).cast(spec.dtype)


def type_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: the non-null values that do not conform. One aggregation per table."""
    frames = []
    for spec in SOURCE_TABLES:
        counts = tables[spec.name].agg(*(count_where(F.col(c.name).isNotNull() & typed(c).isNull()).alias(c.name) for c in spec.columns))
        frames.append(unpivot(counts, [("type", f"{spec.name}.{c.name}", c.name) for c in spec.columns]))
    return union_all(frames)


def _judge(landed: DataFrame, spec: TableSpec, accepted: dict[str, DataFrame], hot_rows: int | None) -> DataFrame:
    """``row_no``, the typed columns and ``reasons`` of one table, whose parents are judged already."""
    reasons = []
    for c in spec.columns:
        reasons.append(F.when(F.col(c.name).isNotNull() & typed(c).isNull(), F.lit(f"type {c.name}")))
        if not c.nullable:
            reasons.append(F.when(F.col(c.name).isNull(), F.lit(f"not_null {c.name}")))
    rows = landed.select("row_no", *(typed(c).alias(c.name) for c in spec.columns), F.array_compact(F.array(*reasons)).alias("reasons"))

    for key in spec.foreign_keys:
        parents = accepted[key.parent].select(F.col(key.parent_column).alias("_parent"))
        rows = key_join(rows, parents, key.column, "_parent", "left", hot_rows, right_rows=parents.count())
        orphan = F.col(key.column).isNotNull() & F.col("_parent").isNull()
        rows = rows.withColumn("reasons", F.when(orphan, F.array_append("reasons", F.lit(f"foreign_key {key.column}"))).otherwise(F.col("reasons"))).drop("_parent")
    rows = rows.checkpoint()

    # Of the rows that are right but for a shared id, the first one stays.
    right = F.size("reasons") == 0
    shared = rows.where(right).groupBy(F.col(spec.primary_key).alias("_shared")).agg(F.min("row_no").alias("_first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = shared.checkpoint()
    rows = key_join(rows, shared, spec.primary_key, "_shared", "left", hot_rows, right_rows=shared.count())
    later = right & F.coalesce(F.col("row_no") > F.col("_first"), F.lit(False))
    reasons = F.when(later, F.array(F.lit(f"primary_key {spec.primary_key}"))).otherwise(F.array_sort("reasons"))
    return rows.select("row_no", *spec.column_names, reasons.alias("reasons"))


def judge(tables: dict[str, DataFrame], hot_rows: int | None = DEFAULT_HOT_ROWS) -> tuple[dict[str, DataFrame], DataFrame]:
    """The accepted rows of each table (``row_no`` and typed columns), and every refused row.

    Refused rows are ``table_name, row_no, reasons``; a reason names the rule and the column.
    """
    accepted, refused = {}, []
    for spec in SOURCE_TABLES:
        ensure_checkpoint_dir(tables[spec.name].sparkSession)
        judged = _judge(tables[spec.name], spec, accepted, hot_rows).checkpoint()
        accepted[spec.name] = judged.where(F.size("reasons") == 0).drop("reasons")
        refused.append(judged.where(F.size("reasons") > 0).select(F.lit(spec.name).alias("table_name"), "row_no", "reasons"))
    return accepted, union_all(refused)
