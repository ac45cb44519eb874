"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playpulse.schemas import MONEY

# Events at or before this instant are treated as clock errors and rejected.
CUTOFF = "2020-01-01 00:00:00"

# Event time is sent as UTC text; the fraction of a second is optional.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"

# Digits with an optional sign, point and exponent, and white space around them.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Text form used when event times are published or shown.
TEXT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """True when the value is neither NULL nor the empty string."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def blank(c: str | Column) -> Column:
    """True when the value is NULL or the empty string (never NULL itself)."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def cutoff() -> Column:
    return F.lit(CUTOFF).cast("timestamp")


def parse_event_time(c: str | Column) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss[.fraction]`` text to a UTC timestamp, else NULL."""
    return F.try_to_timestamp(col(c), F.lit(EVENT_TIME_PATTERN))


def time_text(c: str | Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss``; the fraction is dropped."""
    return F.date_format(col(c), TEXT_TIME_PATTERN)


def parse_int(c: str | Column) -> Column:
    """Integer text (a JSON integer keeps its digits) within int range, else NULL."""
    return col(c).try_cast("int")


def wrap_uint16(c: str | Column) -> Column:
    """Store a level as an unsigned 16-bit value: NULL as 0, wrapped modulo 65536."""
    return F.pmod(F.coalesce(col(c), F.lit(0)), F.lit(65536)).cast("int")


def parse_json_doc(c: str | Column) -> Column:
    """Parse a JSON document held in a string into a variant; broken text gives NULL."""
    return F.try_parse_json(col(c))


def with_json_doc(df: DataFrame, text: str | Column, name: str, only: Column | None = None) -> DataFrame:
    """``df`` with column ``name``: the JSON text parsed once per row into a variant.

    The parse sits in a generator, so the optimizer cannot copy it into each
    predicate and projection that reads the document.  ``only`` limits the
    parse to rows where it holds; the others get NULL.
    """
    doc = parse_json_doc(text)
    if only is not None:
        doc = F.when(only, doc)
    return df.select("*", F.inline_outer(F.array(F.struct(doc.alias(name)))))


def _json_member(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "variant")


def json_kind(doc: Column, path: str) -> Column:
    """Type name of the JSON value at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<..>``, ``VOID``...)."""
    return F.schema_of_variant(_json_member(doc, path))


def json_scalar_text(doc: Column, path: str) -> Column:
    """Text of a JSON scalar at ``path``; NULL for objects, arrays, null and absent members."""
    kind = json_kind(doc, path)
    is_scalar = (
        kind.isNotNull()
        & (kind != F.lit("VOID"))
        & ~kind.startswith("OBJECT")
        & ~kind.startswith("ARRAY")
    )
    return F.when(is_scalar, F.try_variant_get(doc, path, "string"))


def json_string(doc: Column, path: str) -> Column:
    """The member when it is a JSON string, else NULL."""
    return F.when(json_kind(doc, path) == F.lit("STRING"), F.try_variant_get(doc, path, "string"))


def json_integer(doc: Column, path: str) -> Column:
    """The member when it is a JSON integer within int range, else NULL."""
    kind = json_kind(doc, path)
    is_int = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    return F.when(is_int, F.try_variant_get(doc, path, "int"))


def number(text: str | Column) -> Column:
    """Decimal number text as a double, else NULL.

    The cast alone would also take words such as ``NaN`` and the hexadecimal
    and suffixed forms of Java, as in ``0x1p3`` and ``4.99d``.
    """
    return F.when(col(text).rlike(NUMBER), col(text).try_cast("double"))


def json_number(doc: Column, path: str) -> Column:
    """The member as a double when it is a JSON number or numeric text, else NULL."""
    kind = json_kind(doc, path)
    is_number = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith(
        "DECIMAL"
    )
    as_text = F.try_variant_get(doc, path, "string")
    return F.when(is_number, as_text.try_cast("double")).when(kind == F.lit("STRING"), number(as_text))


def total_money(total: Column) -> Column:
    """A sum of amounts as decimal(18,4); one beyond its range becomes the nearest value inside it.

    Clients choose the amounts, so a huge total must not stop the job.
    """
    most = F.lit("99999999999999.9999").cast(MONEY)
    return F.greatest(F.least(total, most), -most).cast(MONEY)


def truncated_amount(text: str | Column) -> Column:
    """Money text to decimal(18,4) through double precision, truncating toward zero.

    Non-numeric text counts as 0, so does NaN, infinity or a value beyond the
    decimal range.  19.99 becomes 19.9899 because 19.99 * 10000 is just below
    199900 in double precision.
    """
    amount = F.coalesce(number(text), F.lit(0.0))
    scaled = (amount * F.lit(10000.0)).try_cast("long")
    exact = scaled.cast("decimal(20,0)") * F.lit(0.0001).cast("decimal(5,4)")
    return F.coalesce(exact.try_cast(MONEY), F.lit(0).cast(MONEY))


def exact_amount(text: str | Column) -> Column:
    """Money text straight to decimal(18,4), rounding half away from zero; otherwise 0."""
    wide = col(text).try_cast("decimal(38,10)")
    rounded = F.round(wide, 4)
    return F.coalesce(rounded.try_cast(MONEY), F.lit(0).cast(MONEY))


def utf8_bytes(c: str | Column) -> Column:
    """Length of the text in UTF-8 bytes; NULL counts 0."""
    return F.coalesce(F.octet_length(col(c)), F.lit(0)).cast("long")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in fractional seconds."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))).cast("double") / F.lit(1e6)
