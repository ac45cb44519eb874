"""Amounts and revenue totals: what counts as a number, and totals beyond the stored range."""

import json

import pytest

from playpulse.operators import audit, monetization, revenue, tables
from playpulse.sources.messages import decode_messages, stream_messages
from playpulse.streaming import jobs
from tests.messages import topic

#: Made-up amounts as clients might send them, and the number each stands for.
AMOUNTS = {"4.99": 4.99, " 1e2 ": 100.0, "-.5": -0.5, "3.": 3.0, "4.99d": None, "0x1p3": None, "NaN": None, "Infinity": None, "1f": None, "": None}


def purchase(user, value, minute=0):
    params = json.dumps({"item_id": "a", "value": value})
    fields = {"event_timestamp": f"2024-01-01 00:{minute:02d}:00", "user_id": user, "platform": "ios", "country": "US"}
    return json.dumps({**fields, "event_name": "purchase", "event_params": params})


def test_only_decimal_number_text_counts_everywhere(spark):
    decoded = decode_messages(topic(spark, [purchase(str(i), text) for i, text in enumerate(AMOUNTS)]))
    numbers = list(AMOUNTS.values())
    flat = {int(r.user_id): r.amount for r in audit.params_columns(decoded).collect()}
    assert flat == dict(enumerate(numbers))
    bought = revenue.purchases(decoded)
    assert {int(r.user_id): float(r.amount) for r in bought.collect()} == pytest.approx({i: n or 0 for i, n in enumerate(numbers)}, abs=1.1e-4)
    items = spark.createDataFrame([("a", 4.99)], "item_id string, price_usd double").selectExpr("item_id", "cast(price_usd as decimal(10,2)) price_usd")
    row = monetization.price_check(bought, items).first()
    assert (row.purchases, row.off_price) == (len(AMOUNTS), len(AMOUNTS) - 1)
    assert row.paid_total == pytest.approx(sum(n for n in numbers if n))


HUGE = [90_000_000_000_000, 90_000_000_000_000, -90_000_000_000_000]


@pytest.mark.parametrize("batches", [[HUGE], [HUGE[:2], HUGE[2:]], [[x] for x in HUGE]])
def test_totals_do_not_depend_on_the_split_into_batches(spark, tmp_path, batches):
    table = tables.table(spark, str(tmp_path), "player_revenue", owner="test")
    for i, values in enumerate(batches):
        bought = revenue.purchases(decode_messages(topic(spark, [purchase("a", v) for v in values])))
        table.write_batch(revenue.partial_sums(revenue.revenue_deltas(bought)), i)
    for rows in (table.read(), table.compact(), table.read(), table.compact()):
        assert [str(r.total_revenue_usd) for r in rows.collect()] == ["90000000000000.0000"]


def test_huge_purchases_leave_the_streams_running(spark, tmp_path):
    landing = f"{tmp_path}/landing"
    for part in ([purchase("a", HUGE[0]), purchase("b", 1)], [purchase("a", HUGE[1])]):
        topic(spark, part).coalesce(1).write.mode("append").parquet(landing)
        checkpoint = f"{tmp_path}/ck"
        table = tables.table(spark, str(tmp_path), "running_revenue", owner=checkpoint)
        rows = jobs.running_revenue_stream(stream_messages(spark, landing))
        jobs.start_query(rows, "running", checkpoint, jobs.batch_writer(table, lambda df: df), jobs.Trigger(), "update").awaitTermination()
    assert {r.user_id: str(r.total_revenue_usd) for r in table.read().collect()} == {"a": "99999999999999.9999", "b": "1.0000"}
