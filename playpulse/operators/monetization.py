"""Revenue analytics over purchases (amounts as the revenue table counts them)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playpulse.functions.columns import number, total_money
from playpulse.schemas import MONEY
from playpulse.session import join_sorted, materialize

# Purchases per (player, second) chunk bound the work of one ordering task; the
# chunks of one player (at most the seconds of the time span) are ordered in one.
RUNNING_CHUNK = "second"


def revenue_by_day_country(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy(
        F.to_date("event_timestamp").alias("day"),
        F.coalesce(F.col("country"), F.lit("")).alias("country"),
    ).agg(
        total_money(F.sum("amount")).alias("revenue"),
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_id").alias("payers"),
    )


def revenue_by_item(purchases: DataFrame, store_items: DataFrame) -> DataFrame:
    """Per item: revenue, purchases, buyers and the catalogue type of an equal item id."""
    per_item = purchases.groupBy("item_id").agg(
        total_money(F.sum("amount")).alias("revenue"),
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
    )
    catalogue = store_items.select("item_id", "item_type")
    return per_item.join(catalogue, "item_id", "left").select(
        "item_id", "item_type", "revenue", "purchases", "buyers"
    )


def daily_monetization(tagged_valid: DataFrame) -> DataFrame:
    """Per day: active players, payers, revenue and the per-player ratios.

    Takes valid events tagged with ``is_purchase`` and ``amount``; purchases
    are a subset of valid events, so one aggregate covers both.
    """
    per_day = tagged_valid.groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.count_distinct("user_id").alias("dau"),
        F.count_distinct(F.when(F.col("is_purchase"), F.col("user_id"))).alias("payers"),
        total_money(F.coalesce(F.sum(F.when(F.col("is_purchase"), F.col("amount"))), F.lit(0))).alias("revenue"),
    )
    revenue = F.col("revenue").cast("double")
    return per_day.select(
        "day",
        "dau",
        "payers",
        "revenue",
        (revenue / F.col("dau")).alias("arpdau"),
        F.when(F.col("payers") > 0, revenue / F.col("payers")).alias("arppu"),
        (F.col("payers") / F.col("dau")).cast("double").alias("payer_share"),
    )


def first_purchase_per_player(tagged_valid: DataFrame) -> DataFrame:
    """First seen, first purchase and its item, days to convert, purchase count."""
    first_buy = F.min(
        F.when(
            F.col("is_purchase"),
            F.struct(
                F.col("event_timestamp").alias("ts"),
                F.col("item_id").isNull().alias("no_item"),
                F.col("item_id").alias("item_id"),
            ),
        )
    )
    per_player = tagged_valid.groupBy("user_id").agg(
        F.min("event_timestamp").alias("first_seen"),
        first_buy.alias("fb"),
        F.count(F.when(F.col("is_purchase"), 1)).alias("purchases"),
    )
    return per_player.where(F.col("purchases") > 0).select(
        "user_id",
        "first_seen",
        F.col("fb.ts").alias("first_purchase_at"),
        F.col("fb.item_id").alias("first_item_id"),
        F.datediff(F.to_date("fb.ts"), F.to_date("first_seen")).cast("int").alias("days_to_convert"),
        "purchases",
    )


def running_revenue(purchases: DataFrame) -> DataFrame:
    """Running revenue per player after each purchase, in event-time order.

    A prefix sum split into (player, second) chunks, so that a player with a
    huge purchase volume is spread over many tasks instead of one.  One
    shuffle by chunk feeds a single ordering per chunk, which gives each
    purchase its place and running sum inside the chunk and the chunk's
    totals.  The totals (one row per chunk) are then summed per player over
    earlier chunks and added back; both branches share the chunk shuffle, so
    the purchases are decoded once.
    """
    rows = purchases.select(
        "user_id",
        "event_timestamp",
        "kafka_partition",
        "kafka_offset",
        F.col("amount").cast(MONEY).alias("amount"),
        # Never NULL (purchases have a time); declared so, the optimizer adds no
        # NULL filter on one branch only, and both branches share one shuffle.
        F.coalesce(F.date_trunc(RUNNING_CHUNK, "event_timestamp"), F.lit(0).cast("timestamp")).alias("chunk"),
    )
    inside = Window.partitionBy("user_id", "chunk").orderBy(
        "event_timestamp", "kafka_partition", "kafka_offset"
    )
    whole_chunk = Window.partitionBy("user_id", "chunk")
    local = rows.select(
        "*",
        F.row_number().over(inside).alias("pos"),
        F.sum("amount").over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.count(F.lit(1)).over(whole_chunk).alias("n"),
        F.sum("amount").over(whole_chunk).alias("s"),
    )
    earlier = Window.partitionBy("user_id").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = local.where(F.col("pos") == 1).select(
        "user_id",
        "chunk",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("s_before"),
    )
    joined = join_sorted(local, offsets, ["user_id", "chunk"])
    return joined.select(
        "user_id",
        (F.col("pos") + F.col("n_before")).cast("long").alias("purchase_number"),
        "event_timestamp",
        "kafka_partition",
        "kafka_offset",
        "amount",
        total_money(F.col("run") + F.col("s_before")).alias("running_revenue"),
    )


def items_bought_together(purchases: DataFrame, store_items: DataFrame) -> DataFrame:
    """Pairs of catalogue items bought by the same players, and how far that exceeds chance (``lift``).

    Players who bought the same items are counted together, so a set of items
    is paired once, however many bought it.  The pairs of one set are made per
    first item, on different tasks: a player with the whole catalogue would
    otherwise keep one busy.
    """
    bought = purchases.select("user_id", "item_id").join(store_items.select("item_id"), "item_id")
    sets = bought.groupBy("user_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    sets = materialize(sets.groupBy("items").agg(F.count(F.lit(1)).alias("players")))
    buyers = sets.select(F.explode("items").alias("item"), "players").groupBy("item").agg(F.sum("players").alias("buyers"))
    firsts = sets.select(F.posexplode("items").alias("at", "item_a"), "items", "players")
    rest = firsts.select("item_a", F.slice("items", F.col("at") + 2, F.size("items")).alias("others"), "players").where("size(others) > 0")
    pairs = rest.repartition("item_a", "others").select("item_a", F.explode("others").alias("item_b"), "players")
    both = pairs.groupBy("item_a", "item_b").agg(F.sum("players").alias("buyers_both"))
    of_a, of_b = (buyers.toDF(f"item_{x}", f"buyers_{x}") for x in "ab")
    total = sets.agg(F.sum("players")).scalar()
    lift = F.col("buyers_both").cast("double") * total / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return both.join(of_a, "item_a").join(of_b, "item_b").select(
        "item_a", "item_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift")
    )


def currency_mix(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("currency").agg(
        F.count(F.lit(1)).alias("purchases"),
        total_money(F.sum("amount")).alias("revenue"),
        F.count_distinct("user_id").alias("payers"),
    )


def price_check(purchases: DataFrame, store_items: DataFrame) -> DataFrame:
    """Paid amounts against the catalogue list price, per item id as sent.

    Purchases are first summed per (item, paid text) so the catalogue join
    sees one row per distinct price paid, not one per purchase.
    """
    per_price = purchases.groupBy("item_id", "revenue_usd").agg(F.count(F.lit(1)).alias("n"))
    catalogue = store_items.select("item_id", F.col("price_usd").alias("list_price"), F.lit(True).alias("_known"))
    joined = per_price.join(catalogue, "item_id", "left")
    paid = F.col("revenue_usd").try_cast("decimal(38,10)")
    off = F.col("_known").isNotNull() & (paid.isNull() | (paid != F.col("list_price")))
    as_double = number("revenue_usd")
    return joined.groupBy("item_id").agg(
        F.sum("n").cast("long").alias("purchases"),
        F.max(F.col("_known").isNotNull()).alias("in_catalogue"),
        F.max("list_price").alias("list_price"),
        F.coalesce(F.sum(F.when(off, F.col("n"))), F.lit(0)).cast("long").alias("off_price"),
        F.sum(as_double * F.col("n")).alias("paid_total"),
    )
