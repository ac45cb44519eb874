"""Jobs over a topic without records give no rows, or rows that say so."""

import pytest

from playpulse.operators.players import PROFILE_COLUMNS
from playpulse.plans import analytics, pipeline, streams
from playpulse.schemas import MESSAGE_SCHEMA


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    kinds = {"level": "int", "created_at": "timestamp", "updated_at": "timestamp"}
    players = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in PROFILE_COLUMNS)
    items = "item_id string, display_name string, item_type string, price_usd decimal(10,2), currency string"
    for name, schema in {"game_messages": MESSAGE_SCHEMA, "players": players, "store_items": items}.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


EMPTY = [
    streams.stream_dedup_messages, analytics.purchase_propensity, analytics.revenue_by_last_ad, analytics.event_transitions,
    analytics.peak_concurrent_players, analytics.items_bought_together, pipeline.late_metrics_repair, pipeline.dead_letter_reprocess,
]


@pytest.mark.parametrize("job", EMPTY, ids=lambda job: job.__name__)
def test_no_records_give_no_rows(spark, folder, job):
    assert job(spark, folder).collect() == []


@pytest.mark.parametrize("job", [streams.checkpoint_restart, streams.stream_topics_to_tables], ids=lambda job: job.__name__)
def test_no_records_leave_all_tables_empty(spark, folder, job):
    assert [r.row_count for r in job(spark, folder).collect()] == [0, 0, 0, 0]
