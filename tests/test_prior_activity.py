"""What a card did before: spans that end at an exact time, ties, repeats and times far away."""

import datetime as dt
from decimal import Decimal

from ledgerline.operators.prior_activity import transaction_features

SCHEMA = "id long, vlr_transacao decimal(10,2), des_transacao string, data_movimento timestamp_ntz, id_cartao long"


def test_spans_are_exact(spark):
    t, us = dt.datetime(2024, 3, 31, 2, 30), dt.timedelta(microseconds=1)
    rows = [
        (1, Decimal(5), "a", t - dt.timedelta(days=30) - us, 7),
        (2, Decimal(-3), "b", t - dt.timedelta(days=30), 7),
        (3, None, "b", t - dt.timedelta(days=1) - us, 7),
        (4, Decimal(2), None, t - dt.timedelta(days=1), 7),
        (5, Decimal(9), "a", t, 7),
        (5, Decimal(9), "a", t, 7),
        (6, Decimal(1), None, t + us, 7),
        (7, Decimal(1), "a", dt.datetime(9999, 12, 31, 23, 59, 59, 999999), 7),
        (8, Decimal(1), "a", dt.datetime(1969, 12, 31, 23, 59, 59), 7),
        (9, Decimal(1), "a", t, None),
        (10, Decimal(1), "a", None, 7),
    ]
    found = transaction_features(spark.createDataFrame(rows, SCHEMA)).collect()
    got = sorted((r.id, r.count_24h, r.count_30d, r.total_30d, r.last_movimento, r.new_merchant) for r in found)
    first, second, third, fourth = (r[3] for r in rows[:4])
    assert got == [
        (1, 0, 0, None, rows[8][3], False),
        (2, 1, 1, Decimal(5), first, True),
        (3, 0, 2, Decimal(2), second, False),
        (4, 1, 3, Decimal(2), third, True),
        (5, 1, 3, Decimal(-1), fourth, False),
        (5, 1, 3, Decimal(-1), fourth, False),
        (6, 2, 4, Decimal(20), t, False),
        (7, 0, 0, None, t + us, False),
        (8, 0, 0, None, None, True),
        (9, 0, 0, None, None, True),
        (10, 0, 0, None, None, True),
    ]
