"""Purpose-built jobs without a fixed answer: held-out accuracy and a brute-force recomputation."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playpulse.operators import anomalies
from playpulse.plans import analytics, inputs
from tests.conftest import DATA_DIR


def test_propensity_beats_chance_on_the_held_out_day(spark, sf_small):
    scored = analytics.purchase_propensity(spark, sf_small).collect()
    assert scored
    assert len({r.user_id for r in scored}) == len(scored)
    assert all(0.0 <= r.purchase_probability <= 1.0 for r in scored)
    assert scored[0].holdout_auc is not None and scored[0].holdout_auc > 0.55


def _brute_force_flags(events: pd.DataFrame, minutes: int, threshold: float) -> set:
    """Flags from a full table of platforms and periods, silent ones filled in as zero."""
    lo, hi = events["kafka_ts"].min().floor("min"), events["kafka_ts"].max().floor("min") + pd.Timedelta("1min")
    length = pd.Timedelta(minutes=minutes)
    periods = [at for at in pd.date_range(lo.floor(length), hi, freq=length) if at >= lo and at + length <= hi]
    counts = events.groupby(["platform", events["kafka_ts"].dt.floor(length)]).size()
    grid = pd.MultiIndex.from_product([events["platform"].unique(), periods], names=["platform", "at"])
    full = counts.rename_axis(["platform", "at"]).reindex(grid, fill_value=0).rename("events").reset_index()
    full["slot"] = (full["at"].dt.hour * 60 + full["at"].dt.minute) // anomalies.SLOT_MINUTES
    group = ["platform", "slot"]
    full["expected"] = full.groupby(group)["events"].transform("median")
    full["apart"] = (full["events"] - full["expected"]).abs()
    scale = np.maximum(full.groupby(group)["apart"].transform("median") * anomalies.MAD_TO_SIGMA, np.sqrt(full["expected"] + 1))
    flagged = full[full["apart"] / scale > threshold]
    return {(p, at.to_pydatetime(), minutes, n) for p, at, n in zip(flagged["platform"], flagged["at"], flagged["events"])}


@pytest.mark.parametrize("threshold", [anomalies.THRESHOLD, 1.5])
def test_anomalies_equal_a_brute_force_recomputation(spark, sf_small, threshold):
    valid = inputs.valid(spark, sf_small).select("platform", "kafka_ts")
    found = anomalies.flag_anomalies(anomalies.minute_volumes(valid), threshold).collect()
    events = pd.DataFrame(valid.collect(), columns=["platform", "kafka_ts"])
    events["kafka_ts"] = pd.to_datetime(events["kafka_ts"])
    want = _brute_force_flags(events, 1, threshold) | _brute_force_flags(events, anomalies.SLOT_MINUTES, threshold)
    assert {(r.platform, r.minute, r.minutes, r.events) for r in found} == want
    assert len(found) == len(want)


def test_anomalies_find_a_two_hour_outage(spark):
    valid = inputs.valid(spark, os.path.join(DATA_DIR, "sf0.1")).select("platform", "kafka_ts")
    first = valid.agg(F.min("kafka_ts")).first()[0].replace(minute=0, second=0, microsecond=0)
    start = first + dt.timedelta(days=2, hours=12)
    end = start + dt.timedelta(hours=2)
    # All events of two made-up hours without any service are taken out.
    outage = (F.col("kafka_ts") >= F.lit(start)) & (F.col("kafka_ts") < F.lit(end))
    busy = {r.platform for r in valid.groupBy("platform").count().orderBy(F.desc("count")).limit(3).collect()}

    def drops(rows):
        found = anomalies.flag_anomalies(anomalies.minute_volumes(rows)).where("kind = 'drop' and minutes = 15").collect()
        return {(r.platform, r.minute) for r in found}

    quarters = {start + dt.timedelta(minutes=15 * i) for i in range(8)}
    found, usual = drops(valid.where(~outage)), drops(valid)
    for platform in busy:
        assert len({at for p, at in found if p == platform} & quarters) >= 6
    assert len(usual) <= 10
