"""Purchase extraction and the revenue rollup.

A purchase is a valid-looking event named exactly ``purchase`` whose
``event_params`` hold a JSON scalar at ``$.value``.  The amount goes through
double precision and is truncated to four decimals, as the stored table has
always done; ``exact=True`` reads the text straight as a decimal instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.functions.columns import (
    cutoff,
    exact_amount,
    json_scalar_text,
    json_string,
    present,
    time_text,
    total_money,
    truncated_amount,
    with_json_doc,
)
from playpulse.schemas import MONEY, REVENUE_KEY, WIDE_MONEY


def is_purchase_event() -> Column:
    """Named exactly ``purchase``, with user and platform present and a time after the cutoff."""
    return (
        (F.col("event_name") == F.lit("purchase"))
        & present("user_id")
        & present("platform")
        & (F.col("event_timestamp") > cutoff())
    )


def tag_purchases(decoded: DataFrame, exact: bool = False) -> DataFrame:
    """Add ``revenue_usd``, ``item_id``, ``currency``, ``amount`` and ``is_purchase``.

    The parameters are parsed only on rows that pass the cheap name test; the
    rest get NULLs and ``is_purchase`` false.
    """
    named = is_purchase_event()
    with_doc = with_json_doc(decoded, "event_params", "_params", only=named)
    value_text = json_scalar_text(F.col("_params"), "$.value")
    tagged = with_doc.select(
        *decoded.columns,
        value_text.alias("revenue_usd"),
        json_scalar_text(F.col("_params"), "$.item_id").alias("item_id"),
        json_string(F.col("_params"), "$.currency").alias("currency"),
    )
    is_purchase = F.coalesce(named & F.col("revenue_usd").isNotNull(), F.lit(False))
    amount = exact_amount("revenue_usd") if exact else truncated_amount("revenue_usd")
    return tagged.withColumn("is_purchase", is_purchase).withColumn(
        "amount", F.when(F.col("is_purchase"), amount)
    )


def purchases(decoded: DataFrame, exact: bool = False) -> DataFrame:
    """Purchase events with ``revenue_usd`` text, ``item_id``, ``currency`` and ``amount``.

    The cheap name test runs first, so the parameters are parsed only for
    purchase events.
    """
    return tag_purchases(decoded.where(is_purchase_event()), exact).where(F.col("is_purchase"))


def published_purchases(decoded: DataFrame) -> DataFrame:
    """The message the revenue job publishes: amount and item as text, currency ignored."""
    return purchases(decoded).select(
        time_text("event_timestamp").alias("event_timestamp"),
        "user_id",
        "username",
        "country",
        "platform",
        "revenue_usd",
        "item_id",
    )


def revenue_deltas(purchase_rows: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One table row per purchase: NULL text as '', the amount and a count of 1."""
    return purchase_rows.select(
        *(carry or []),
        F.coalesce("user_id", F.lit("")).alias("user_id"),
        F.coalesce("username", F.lit("")).alias("username"),
        F.coalesce("country", F.lit("")).alias("country"),
        F.coalesce("platform", F.lit("")).alias("platform"),
        F.col("amount").cast(MONEY).alias("total_revenue_usd"),
        F.lit(1).cast("long").alias("purchase_count"),
    )


def partial_sums(rows: DataFrame) -> DataFrame:
    """Sums per (country, user_id, platform) and the greatest username, to be stored and summed again.

    Additive, so it can run per micro-batch and again over the stored batches:
    partial aggregation happens before the shuffle on the key.  Sums stay
    exact, however large, so any split into batches gives the same totals.
    """
    return rows.groupBy(*REVENUE_KEY).agg(
        F.max("username").alias("username"),
        F.sum(F.col("total_revenue_usd").cast(WIDE_MONEY)).alias("total_revenue_usd"),
        F.sum("purchase_count").cast("long").alias("purchase_count"),
    ).select("user_id", "username", "country", "platform", "total_revenue_usd", "purchase_count")


def rollup(rows: DataFrame) -> DataFrame:
    """The totals as a reader sees them: the whole sums, within the range of the amounts."""
    return partial_sums(rows).withColumn("total_revenue_usd", total_money(F.col("total_revenue_usd")))
