"""The flat view for analysts: tokens for people and cards, and no rare traits.

A token is an HMAC-SHA-256 of the original under a secret key: equal originals have equal
tokens, and nobody can compute a token without the key. Age and account type are shown only
where enough card holders share the pair.
"""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.flatten import dimension_view, flatten, flatten_batch
from ledgerline.operators.skew import key_join
from ledgerline.session import ensure_checkpoint_dir
from ledgerline.spec import CARD_VIEW

BLOCK_BYTES = 64
TRAITS = ("idade_associado", "tipo_conta")
KEPT = ("vlr_transacao_movimento", "des_transacao_movimento", "data_movimento")
#: What is read of the flat view, with the card holder's id.
ANALYST_VIEW = replace(CARD_VIEW, columns=(("a.id", "holder"), *(c for c in CARD_VIEW.columns if c[1] in {"numero_cartao", *TRAITS, *KEPT})))
#: The same of each card alone, without its transactions.
TRAITS_VIEW = replace(CARD_VIEW, columns=tuple(c for c in ANALYST_VIEW.columns if c[1] in {"holder", *TRAITS}))


def token(value: Column, key: bytes, purpose: str) -> Column:
    """The HMAC-SHA-256 of ``purpose`` and the value's text, as hex digits; null for null."""
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{purpose}:"), value.cast("string")).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def pseudonymised_view(tables: dict[str, DataFrame], key: bytes, k: int = 5) -> DataFrame:
    """The rows of the flat view without names and card numbers.

    Age and account type are both null where fewer than ``k`` card holders of the whole view share
    the pair, a null being a value like any other. No row is left out.
    """
    if not key:
        raise ValueError("the secret key must not be empty")
    ensure_checkpoint_dir(tables["movimento"].sparkSession)
    pair = lambda age, account: F.to_json(F.struct(F.col(age).cast("string").alias("age"), F.col(account).alias("account"))).alias("pair")
    # The pairs of the view are those of its cards, so one row of each card finds them.
    used = tables["movimento"].select("id_cartao").where("id_cartao is not null").distinct()
    seen = flatten({**tables, "movimento": used}, TRAITS_VIEW).select(pair(*TRAITS), "holder").distinct()
    shared = seen.groupBy("pair").count().where(F.col("count") >= k).select(F.col("pair").alias("shared_pair")).checkpoint()
    cards, n = dimension_view(tables, ANALYST_VIEW)
    marked = key_join(cards.select("*", pair("a__idade", "c__tipo")), shared, "pair", "shared_pair", "left", right_rows=shared.count())
    shown = {c: F.when(F.col("shared_pair").isNotNull(), F.col(c)) for c in ("a__idade", "c__tipo")}
    rows = flatten_batch(tables["movimento"], marked.withColumns(shown).drop("pair", "shared_pair"), n, ANALYST_VIEW)
    return rows.select(
        token(F.col("holder"), key, "member").alias("member_token"),
        token(F.col("numero_cartao"), key, "card").alias("card_token"),
        "idade_associado",
        *KEPT,
        "tipo_conta",
    )
