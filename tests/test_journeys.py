"""Ads before purchases, events after events, players online and items bought together, on rows made up here."""

import datetime as dt
import itertools
import json
import random
from collections import Counter

from pyspark.sql import functions as F

from playpulse.operators import journeys, monetization, quality, revenue
from playpulse.schemas import MESSAGE_SCHEMA
from playpulse.sources.messages import decode_messages


def landed(spark, events):
    """A topic of made-up events ``(time text, user, name, params)``, one offset each; repeated offsets are copies."""
    rows = []
    for offset, (time, user, name, params, *position) in enumerate(events):
        fields = {"event_timestamp": time, "user_id": user, "platform": "web", "event_name": name, "event_params": json.dumps(params)}
        partition, offset = position or (0, offset)
        rows.append((partition, offset, dt.datetime(2024, 1, 1), "game_events", None, json.dumps(fields)))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def valid(spark, events):
    return quality.valid_events(decode_messages(landed(spark, events), ["topic", "kafka_partition", "kafka_offset"]))


def test_last_ad_before_a_purchase_with_ties_and_chunk_borders(spark):
    def ad(time, network, place="top", *position):
        return (f"2024-01-0{time}", "u", "ad_impression", {"ad_network": network, "placement": place}, *position)

    def buy(time, user="u", value=1):
        return (f"2024-01-0{time}", user, "purchase", {"value": value})

    events = [
        buy("1 00:00:00"), ad("1 00:00:01", "a"), buy("1 00:00:01"), ad("1 00:00:01", "b", "top", 0, 90), ad("1 00:00:01", "c", "top", 1, 5),
        buy("1 00:00:00.999"), buy("3 12:00:00", value=2), ad("3 12:00:00.001", "late"), ad("4 00:00:00", None, None), buy("4 00:00:30"), buy("4 00:00:30", "v"),
    ]
    rows = {tuple(r)[:3]: tuple(r)[3:5] + (float(r.revenue),) for r in journeys.revenue_by_last_ad(valid(spark, events)).collect()}
    assert rows == {(False, None, None): (3, 2, 3.0), (True, "c", "top"): (2, 1, 3.0), (True, None, None): (1, 1, 1.0)}


def test_next_event_at_exactly_half_an_hour_and_copies(spark):
    events = [
        ("2024-01-01 00:00:00", "u", "a", {}), ("2024-01-01 00:30:00", "u", "b", {}), ("2024-01-01 01:00:00.001", "u", "a", {}),
        ("2024-01-01 01:00:00.001", "u", "a", {}, 0, 2), ("2024-01-01 01:00:00.001", "u", "c", {}, 1, 0), ("2024-01-01 00:00:00", "v", "a", {}),
    ]
    rows = {(r.event_name, r.next_event_name): (r.transitions, r.players, round(r.share, 4)) for r in journeys.event_transitions(valid(spark, events)).collect()}
    assert rows == {("a", "b"): (1, 1, 0.3333), ("a", "c"): (1, 1, 0.3333), ("a", None): (1, 1, 0.3333), ("b", None): (1, 1, 1.0), ("c", None): (1, 1, 1.0)}


def test_transitions_equal_a_loop_over_random_events(spark):
    rng, start = random.Random(1), dt.datetime(2024, 1, 1)
    events = [(str(start + dt.timedelta(seconds=rng.randrange(40) * 450)), rng.choice("uvw"), rng.choice("abc"), {}) for _ in range(300)]
    want, order = Counter(), sorted((u, t, i, n) for i, (t, u, n, _) in enumerate(events))
    for one, two in itertools.zip_longest(order, order[1:]):
        near = two and one[0] == two[0] and dt.datetime.fromisoformat(two[1]) - dt.datetime.fromisoformat(one[1]) <= dt.timedelta(minutes=30)
        want[one[3], two[3] if near else None] += 1
    assert {(r[0], r[1]): r.transitions for r in journeys.event_transitions(valid(spark, events)).collect()} == want


def test_players_online_over_midnight_and_for_one_instant(spark):
    events = [
        ("2024-01-01 23:50:00", "a", "x", {}), ("2024-01-02 00:10:00", "a", "x", {}), ("2024-01-01 23:55:00", "b", "x", {}),
        ("2024-01-02 00:00:00", "b", "x", {}), ("2024-01-02 00:00:00", "c", "x", {}), ("2024-01-02 00:10:00", "d", "x", {}),
        ("2024-01-01 23:50:00", "a", "x", {}), ("2024-01-03 05:00:00", "a", "x", {}),
    ]
    rows = [(r.day.day, r.peak_players, str(r.peak_at)) for r in journeys.peak_concurrent_players(valid(spark, events)).orderBy("day").collect()]
    assert rows == [(1, 2, "2024-01-01 23:55:00"), (2, 3, "2024-01-02 00:00:00"), (3, 1, "2024-01-03 05:00:00")]


def test_item_pairs_equal_a_loop_over_players(spark):
    rng = random.Random(2)
    catalogue = [f"i{n}" for n in range(12)]
    buys = [(f"u{rng.randrange(40)}", rng.choice([*catalogue, "unknown"])) for _ in range(200)] + [("all", item) for item in catalogue]
    sets = {}
    for user, item in buys:
        sets.setdefault(user, set()).add(item)
    sets = {user: items & set(catalogue) for user, items in sets.items() if items & set(catalogue)}
    pairs = Counter(pair for items in sets.values() for pair in itertools.combinations(sorted(items), 2))
    count = Counter(item for items in sets.values() for item in items)
    want = {(a, b): (count[a], count[b], n, round(n * len(sets) / (count[a] * count[b]), 9)) for (a, b), n in pairs.items()}
    bought = revenue.purchases(decode_messages(landed(spark, [("2024-01-01 00:00:00", u, "purchase", {"value": 1, "item_id": i}) for u, i in buys])))
    items = spark.createDataFrame([(i,) for i in catalogue], "item_id string")
    got = monetization.items_bought_together(bought, items).withColumn("lift", F.round("lift", 9)).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == want
