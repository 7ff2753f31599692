"""Burst alerts do not depend on batches, order, redelivery or restarts, and late purchases mend them."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from support import rows

from ledgerline.spec import MOVIMENTO_CDC_SCHEMA
from ledgerline.streaming import card_bursts, cdc_stream

START = datetime(2026, 3, 1)


def purchase(lsn, card, minute, amount="1.10", op="I"):
    """A change made up for the test."""
    at = None if minute is None else START + timedelta(minutes=minute)
    return (lsn, op, START, lsn, None if amount is None else Decimal(amount), "shop", at, card)


def plain_bursts(feed):
    """Every burst of three or more purchases, by going through each card's purchases in order."""
    found, cards = [], {}
    for _, op, _, _, amount, _, at, card in set(feed):
        if op == "I" and amount is not None and amount > 0 and at is not None and card is not None:
            cards.setdefault(card, []).append((at, amount))
    for card, bought in cards.items():
        run = []
        for at, amount in sorted(bought) + [(datetime.max, Decimal(0))]:
            if run and at - run[-1][0] > card_bursts.GAP:
                if len(run) >= 3:
                    found.append((card, run[0][0], run[-1][0], len(run), sum(a for _, a in run)))
                run = []
            run.append((at, amount))
    return found


def deliver(spark, incoming, folder, number, changes):
    """Put a file of changes into the feed's folder and run the stream, as after a restart."""
    spark.createDataFrame(changes, MOVIMENTO_CDC_SCHEMA).coalesce(1).write.parquet(f"{incoming}/part={number}")
    feed = cdc_stream.read_feed_stream(spark, f"{incoming}/*", max_files_per_trigger=1)
    card_bursts.alert_stream(feed, folder)
    return rows(card_bursts.current_alerts(spark, folder))


def test_alerts_after_every_delivery(spark, tmp_path):
    pick = random.Random(4)
    feed = [purchase(i, pick.choice([1, 1, 1, 2, 3]), pick.randint(0, 6_000), f"{pick.randint(1, 999)}.05") for i in range(500)]
    feed += [purchase(900, 1, 30, None), purchase(901, None, 30), purchase(902, 1, None), purchase(903, 1, 31, "-5.00"), purchase(904, 1, 32, op="U"), purchase(905, 1, 33, "0.00")]
    pick.shuffle(feed)
    parts = [feed[:200], feed[150:210], feed[210:], feed[:50], []]
    seen = []
    for number, part in enumerate(parts):
        seen += part
        found = deliver(spark, tmp_path / "feed", str(tmp_path / "alerts"), number, part)
        assert Counter(found) == Counter(plain_bursts(seen))


def test_a_late_purchase_joins_bursts_of_many_days(spark, tmp_path):
    """Two runs of purchases, each over ten days, are one burst once the purchase between them arrives."""
    minutes = [30 * i for i in range(960) if i != 480]
    feed = [purchase(i, 7, minute) for i, minute in enumerate(minutes)]
    incoming, folder = tmp_path / "feed", str(tmp_path / "alerts")
    assert len(deliver(spark, incoming, folder, 0, feed)) == 2
    late = purchase(5_000, 7, 30 * 480)
    found = deliver(spark, incoming, folder, 1, [late])
    assert found == plain_bursts([*feed, late]) and found[0][3] == 960
