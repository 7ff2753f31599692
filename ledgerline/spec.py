"""Declarative descriptions of the source tables and of the flat view.

A ``TableSpec`` carries what the source database declared for a table: column
types, the primary key, NOT NULL columns, maximum text lengths and foreign keys.
Spark enforces none of these on files, so the audits in
``ledgerline.operators.audits`` check them explicitly.

A ``ViewSpec`` describes a flat view: the fact relation, the ordered join edges
and the output columns. ``CARD_VIEW`` is the one-row-per-transaction view.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    nullable: bool = True
    max_length: int | None = None
    #: The source's own type, where extracts hold a wider one.
    source_type: T.DataType | None = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: str = "id"
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def not_null_columns(self) -> list[str]:
        """Declared NOT NULL columns other than the primary key."""
        return [c.name for c in self.columns if not c.nullable and c.name != self.primary_key]

    @property
    def length_limits(self) -> list[tuple[str, int]]:
        return [(c.name, c.max_length) for c in self.columns if c.max_length is not None]


@dataclass(frozen=True)
class JoinEdge:
    """Inner equi-join of relation ``alias`` (table ``table``) on ``alias.key = ref``.

    ``ref`` is a qualified column ``other_alias.column`` of a relation joined earlier.
    """

    alias: str
    table: str
    key: str
    ref: str


@dataclass(frozen=True)
class ViewSpec:
    fact_alias: str
    fact_table: str
    edges: tuple[JoinEdge, ...]
    # (qualified source column, output name), in output order
    columns: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    @property
    def output_names(self) -> list[str]:
        return [name for _, name in self.columns]


ID = T.LongType()
TS = T.TimestampNTZType()
AMOUNT = T.DecimalType(10, 2)


def _id(name: str) -> ColumnSpec:
    """An id or reference: the source keeps it in 32 bits, extracts in 64."""
    return ColumnSpec(name, ID, nullable=False, source_type=T.IntegerType())


ASSOCIADO = TableSpec(
    "associado",
    (
        _id("id"),
        ColumnSpec("nome", T.StringType(), nullable=False, max_length=100),
        ColumnSpec("sobrenome", T.StringType(), nullable=False, max_length=100),
        ColumnSpec("idade", T.IntegerType()),
        ColumnSpec("email", T.StringType(), max_length=150),
    ),
)

CONTA = TableSpec(
    "conta",
    (
        _id("id"),
        ColumnSpec("tipo", T.StringType(), nullable=False, max_length=30),
        ColumnSpec("data_criacao", TS, nullable=False),
        _id("id_associado"),
    ),
    foreign_keys=(ForeignKey("id_associado", "associado"),),
)

CARTAO = TableSpec(
    "cartao",
    (
        _id("id"),
        ColumnSpec("num_cartao", T.LongType(), nullable=False),
        ColumnSpec("nom_impresso", T.StringType(), max_length=100),
        ColumnSpec("data_criacao", TS, nullable=False),
        _id("id_conta"),
        _id("id_associado"),
    ),
    foreign_keys=(ForeignKey("id_conta", "conta"), ForeignKey("id_associado", "associado")),
)

MOVIMENTO = TableSpec(
    "movimento",
    (
        _id("id"),
        ColumnSpec("vlr_transacao", AMOUNT, nullable=False),
        ColumnSpec("des_transacao", T.StringType(), max_length=200),
        ColumnSpec("data_movimento", TS, nullable=False),
        _id("id_cartao"),
    ),
    foreign_keys=(ForeignKey("id_cartao", "cartao"),),
)

# Audit order: the tables in the order the source schema declares them.
SOURCE_TABLES: tuple[TableSpec, ...] = (ASSOCIADO, CONTA, CARTAO, MOVIMENTO)
TABLES_BY_NAME = {t.name: t for t in SOURCE_TABLES}

# Foreign-key edges in report order: child table and column, parent table and column.
FOREIGN_KEY_EDGES: tuple[tuple[str, str, str, str], ...] = tuple((t.name, k.column, k.parent, k.parent_column) for t in reversed(SOURCE_TABLES) for k in t.foreign_keys)

# Declared NOT NULL columns besides the primary keys, in report order.
NOT_NULL_COLUMNS: tuple[tuple[str, str], ...] = tuple((t.name, c) for t in SOURCE_TABLES for c in t.not_null_columns)

# Declared maximum text lengths, in report order.
LENGTH_LIMITS: tuple[tuple[str, str, int], ...] = tuple((t.name, c, limit) for t in SOURCE_TABLES for c, limit in t.length_limits)

# The flat transaction view: names and order of the exported columns.
FLAT_COLUMNS: tuple[str, ...] = (
    "nome_associado",
    "sobrenome_associado",
    "idade_associado",
    "vlr_transacao_movimento",
    "des_transacao_movimento",
    "data_movimento",
    "numero_cartao",
    "nome_impresso_cartao",
    "data_criacao_cartao",
    "tipo_conta",
    "data_criacao_conta",
)

# Transaction -> card -> account, and card -> card holder (never the account owner).
CARD_VIEW = ViewSpec(
    fact_alias="m",
    fact_table="movimento",
    edges=(
        JoinEdge("ct", "cartao", "id", "m.id_cartao"),
        JoinEdge("c", "conta", "id", "ct.id_conta"),
        JoinEdge("a", "associado", "id", "ct.id_associado"),
    ),
    columns=(
        ("a.nome", "nome_associado"),
        ("a.sobrenome", "sobrenome_associado"),
        ("a.idade", "idade_associado"),
        ("m.vlr_transacao", "vlr_transacao_movimento"),
        ("m.des_transacao", "des_transacao_movimento"),
        ("m.data_movimento", "data_movimento"),
        ("ct.num_cartao", "numero_cartao"),
        ("ct.nom_impresso", "nome_impresso_cartao"),
        ("ct.data_criacao", "data_criacao_cartao"),
        ("c.tipo", "tipo_conta"),
        ("c.data_criacao", "data_criacao_conta"),
    ),
)

# Change feed of the transaction table: log position, operation, commit time, after-image.
MOVIMENTO_CDC_SCHEMA = T.StructType(
    [
        T.StructField("lsn", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("commit_ts", TS),
        T.StructField("id", ID),
        T.StructField("vlr_transacao", AMOUNT),
        T.StructField("des_transacao", T.StringType()),
        T.StructField("data_movimento", TS),
        T.StructField("id_cartao", ID),
    ]
)

# Lines of exported flat CSV files, one row per physical line.
EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
