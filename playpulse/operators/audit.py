"""Field-level checks of the event JSON and flattening of event parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.functions.columns import (
    json_integer,
    json_kind,
    json_number,
    json_string,
    parse_event_time,
    with_json_doc,
)
from playpulse.schemas import EVENT_FIELDS


def _probes(name: str) -> list[Column]:
    """The JSON type of the field and its text, probed once per record."""
    probes = [
        json_kind(F.col(name), "$").alias(f"{name}__kind"),
        F.try_variant_get(name, "$", "string").alias(f"{name}__text"),
    ]
    if name == "level":
        probes.append(F.try_variant_get(name, "$", "int").alias(f"{name}__int"))
    return probes


def _field_flags(name: str) -> tuple[Column, Column, Column]:
    """Missing, empty and wrong-type flags of one field, from its probes."""
    kind = F.col(f"{name}__kind")
    text = F.col(f"{name}__text")
    missing = kind.isNull() | (kind == F.lit("VOID"))
    is_string = kind == F.lit("STRING")
    empty = is_string & (text == F.lit(""))
    if name == "event_timestamp":
        well_formed = is_string & parse_event_time(text).isNotNull()
    elif name == "level":
        is_int = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
        well_formed = (is_int & F.col(f"{name}__int").isNotNull()) | (
            is_string & text.try_cast("int").isNotNull()
        )
    elif name == "event_params":
        well_formed = is_string & F.try_parse_json(text).isNotNull()
    else:
        well_formed = is_string
    bad = ~missing & ~empty & ~F.coalesce(well_formed, F.lit(False))
    return missing, empty, bad


def field_audit(decodable: DataFrame) -> DataFrame:
    """Per event field: rows, and how many are missing, empty or of the wrong type.

    Takes the decodable records with every field as a variant, so no record is
    parsed twice.  Each field is probed once; a single aggregate then
    sums all the flags (map-side, one row per task), and its one result row
    is turned into a row per field.
    """
    probed = decodable.select(*[probe for name in EVENT_FIELDS for probe in _probes(name)])
    sums = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(EVENT_FIELDS):
        for flag, label in zip(_field_flags(name), ("missing", "empty", "bad")):
            sums.append(F.count(F.when(flag, 1)).alias(f"{label}_{i}"))
    totals = probed.agg(*sums)
    pairs = ", ".join(
        f"'{name}', rows, missing_{i}, empty_{i}, bad_{i}" for i, name in enumerate(EVENT_FIELDS)
    )
    return totals.selectExpr(
        f"stack({len(EVENT_FIELDS)}, {pairs}) AS (field, rows, missing, empty, bad_type)"
    ).select(
        "field",
        F.col("rows").cast("long").alias("rows"),
        F.col("missing").cast("long").alias("missing"),
        F.col("empty").cast("long").alias("empty"),
        F.col("bad_type").cast("long").alias("bad_type"),
    )


def params_columns(valid: DataFrame) -> DataFrame:
    """Typed columns from ``event_params`` of valid events; absent or broken give NULL."""
    is_object = F.col("event_params").rlike(r"^\s*\{")
    with_doc = with_json_doc(valid, "event_params", "_p", only=is_object)
    p = F.col("_p")
    return with_doc.select(
        "kafka_partition",
        "kafka_offset",
        "event_name",
        "user_id",
        json_string(p, "$.item_id").alias("item_id"),
        json_number(p, "$.value").alias("amount"),
        json_string(p, "$.currency").alias("currency"),
        json_integer(p, "$.level_number").alias("level_number"),
        json_string(p, "$.difficulty").alias("difficulty"),
        json_integer(p, "$.duration_sec").alias("duration_sec"),
        json_string(p, "$.ad_network").alias("ad_network"),
        json_string(p, "$.placement").alias("placement"),
    )
