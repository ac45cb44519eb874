"""Analytics jobs over the topic and the roster, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import VariantType

from playpulse.operators import (
    anomalies,
    approx,
    audit,
    broker,
    engagement,
    journeys,
    metrics,
    monetization,
    players,
    propensity,
    revenue,
)
from playpulse.plans import inputs
from playpulse.session import run_folder
from playpulse.sources.messages import parse_messages


def _tagged_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.tag_purchases(inputs.valid(spark, tables_dir))


# -- engagement -----------------------------------------------------------


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.daily_active_users(inputs.valid(spark, tables_dir))


def hourly_metrics_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.hourly_rollup(metrics.metric_rows(inputs.decoded(spark, tables_dir)))


def level_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.level_funnel(inputs.valid(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.session_summary(inputs.valid(spark, tables_dir))


def sessionize_by_inactivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.sessionize(inputs.valid(spark, tables_dir))


def event_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    keep = ["kafka_partition", "kafka_offset", "topic"]
    return journeys.event_transitions(inputs.valid(spark, tables_dir, keep))


def peak_concurrent_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.peak_concurrent_players(inputs.valid(spark, tables_dir))


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.retention_cohorts(inputs.valid(spark, tables_dir))


def version_adoption_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.version_adoption_daily(inputs.valid(spark, tables_dir))


def ad_impressions_by_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.ad_impressions(inputs.valid(spark, tables_dir))


def event_mix_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.event_mix(inputs.valid(spark, tables_dir))


def top_users_by_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.top_users_by_events(inputs.valid(spark, tables_dir))


def player_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.player_activity_summary(_tagged_valid(spark, tables_dir))


def event_params_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.params_columns(inputs.valid(spark, tables_dir))


# -- monetization ---------------------------------------------------------


def revenue_by_day_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monetization.revenue_by_day_country(inputs.purchases(spark, tables_dir))


def revenue_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monetization.revenue_by_item(
        inputs.purchases(spark, tables_dir), inputs.load(spark, tables_dir, "store_items")
    )


def daily_monetization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monetization.daily_monetization(_tagged_valid(spark, tables_dir))


def first_purchase_per_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monetization.first_purchase_per_player(_tagged_valid(spark, tables_dir))


def running_revenue_per_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monetization.running_revenue(inputs.purchases(spark, tables_dir))


def revenue_by_last_ad(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.revenue_by_last_ad(inputs.valid(spark, tables_dir))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monetization.items_bought_together(
        inputs.purchases(spark, tables_dir), inputs.load(spark, tables_dir, "store_items")
    )


def purchase_currency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monetization.currency_mix(inputs.purchases(spark, tables_dir))


def purchase_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monetization.price_check(
        inputs.purchases(spark, tables_dir), inputs.load(spark, tables_dir, "store_items")
    )


# -- estimates --------------------------------------------------------------


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(inputs.valid(spark, tables_dir))


def approx_window_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_window_metrics(metrics.metric_rows(inputs.decoded(spark, tables_dir)))


def purchase_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.amount_quantiles(inputs.purchases(spark, tables_dir))


def event_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker.delay_quantiles(inputs.valid(spark, tables_dir))


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.top_items(inputs.purchases(spark, tables_dir))


# -- roster -----------------------------------------------------------------


def player_profile_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.latest_profiles(inputs.load(spark, tables_dir, "players"))


def unknown_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return players.unknown_users(
        inputs.valid(spark, tables_dir), inputs.load(spark, tables_dir, "players")
    )


def profile_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles = players.latest_profiles(inputs.load(spark, tables_dir, "players"))
    return players.profile_drift(inputs.valid(spark, tables_dir), profiles)


# -- broker and data quality --------------------------------------------------


def dedup_game_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-landed copies removed, written as a table and read back."""
    folder = f"{run_folder(spark, 'dedup_game_messages')}/game_messages"
    broker.dedup_records(inputs.messages(spark, tables_dir)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def retried_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    keep = ["kafka_partition", "kafka_offset", "value"]
    return broker.retried_messages(inputs.decoded(spark, tables_dir, keep))


def schema_field_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.field_audit(parse_messages(inputs.messages(spark, tables_dir), keep=[], field_type=VariantType()))


def broker_silent_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker.silent_minutes(inputs.decode_all(spark, tables_dir))


def broker_minute_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker.minute_volume(inputs.messages(spark, tables_dir))


def reject_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker.reject_rate_hourly(inputs.decode_all(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker.late_arrival_profile(inputs.decoded(spark, tables_dir))


def clock_skew_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker.clock_skew_users(inputs.decoded(spark, tables_dir))


def late_rows_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.late_rows_by_arrival(inputs.decoded(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker.consumer_lag(
        inputs.load(spark, tables_dir, "offset_commits"), inputs.messages(spark, tables_dir)
    )


def commit_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker.commit_rewinds(inputs.load(spark, tables_dir, "offset_commits"))


# -- models -------------------------------------------------------------------


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day purchase probability for each player active on the last day."""
    profiles = players.latest_profiles(inputs.load(spark, tables_dir, "players"))
    keep = ["kafka_partition", "kafka_offset", "kafka_ts"]
    rows = propensity.player_days(revenue.tag_purchases(inputs.valid(spark, tables_dir, keep)), profiles)
    # Training passes over the features many times: store them once and cut the lineage.
    folder = f"{run_folder(spark, 'purchase_propensity')}/player_days"
    rows.write.mode("overwrite").parquet(folder)
    return propensity.fit_and_score(spark.read.parquet(folder))


def event_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Platform minutes and quarter hours whose volume departs from the usual level for that time of day."""
    return anomalies.flag_anomalies(anomalies.minute_volumes(inputs.valid(spark, tables_dir)))
