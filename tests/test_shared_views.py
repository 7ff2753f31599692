"""The merchant table and the pseudonymised export against plain Python."""

import hmac
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from support import assert_same_multiset, rows

from ledgerline.operators import merchants, pseudonyms
from ledgerline.plans import queries as q
from ledgerline.sources.tables import read_source_table, read_source_tables


def plain_merchant(text):
    plain = "".join(c for c in unicodedata.normalize("NFD", text or "") if unicodedata.category(c)[0] != "M").upper()
    return " ".join("".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in plain).split())


def plain_dimension(transactions):
    groups = defaultdict(list)
    for text, card, amount in transactions:
        if plain_merchant(text):
            groups[plain_merchant(text)].append((text, card, amount))
    for merchant, found in groups.items():
        spellings = Counter(text for text, _, _ in found)
        amounts = [a for _, _, a in found if a is not None]
        name = min(spellings, key=lambda t: (-spellings[t], t.encode()))
        yield merchant, name, len(spellings), len({c for _, c, _ in found} - {None}), len(found), sum(amounts) if amounts else None


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_merchants_of_a_table(spark, folder, request):
    folder = request.getfixturevalue(folder)
    table = read_source_table(spark, folder, "movimento").select("des_transacao", "id_cartao", "vlr_transacao")
    assert_same_multiset(rows(q.merchant_dimension(spark, folder)), list(plain_dimension(rows(table))))


def test_merchant_spellings(spark):
    # Made-up descriptions of one shop and of none.
    texts = ["Pão de Açúcar", "PAO DE ACUCAR", "pão-de  açúcar!", "PAO DE ACUCAR", "Straße 7", "STRASSE\t7", "  ", "...", "", None, "NA"]
    data = [(t, i % 3 or None, None if t == "NA" else Decimal(i)) for i, t in enumerate(texts)]
    found = rows(merchants.merchant_dimension(spark.createDataFrame(data, "des_transacao string, id_cartao long, vlr_transacao decimal(10,2)")))
    assert_same_multiset(found, list(plain_dimension(data)))
    assert {r[0] for r in found} == {"PAO DE ACUCAR", "STRASSE 7", "NA"}


def test_tokens_are_keyed_hashes(spark):
    for key in (b"k", b"made-up key " * 9):
        df = spark.createDataFrame([(12345,), (None,)], "id long").select(pseudonyms.token(pseudonyms.F.col("id"), key, "card"))
        assert rows(df) == [(hmac.new(key, b"card:12345", "sha256").hexdigest(),), (None,)]


def test_rare_pairs_are_found_without_transactions(spark, sf0001, monkeypatch):
    tables, seen, flatten = read_source_tables(spark, sf0001), [], pseudonyms.flatten
    monkeypatch.setattr(pseudonyms, "flatten", lambda given, view: seen.append(given["movimento"]) or flatten(given, view))
    pseudonyms.pseudonymised_view(tables, b"made-up key")
    assert [df.count() for df in seen] == [tables["movimento"].where("id_cartao is not null").select("id_cartao").distinct().count()]
