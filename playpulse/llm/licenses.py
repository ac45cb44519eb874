"""Recognition of licence texts by the digest of their canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same words, wherever they occur.
EQUIVALENT = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright holder": "copyright owner",
    "merchantibility": "merchantability",
    "favour": "favor",
    "organisation": "organization",
    "https": "http",
}

#: Words that follow an owner's name on the same line when a licence is not broken into lines.
AFTER_OWNER = (
    "all rights reserved|permission is |permission to use|redistribution and use|this software is provided|"
    "this work is licensed|licensed under|released under|everyone is permitted|spdx-license"
)

#: Statements that name the owner and differ from copy to copy, up to the end of the line or of the statement.
OWNER = rf"(copyright[^\S\n]*(\(c\)|©|[<\[{{]|[0-9]{{4}})|\(c\)[^\S\n]*([<\[{{]|[0-9]{{4}})|©)[^\n]*?(?=\n|$|{AFTER_OWNER})|all rights reserved"


def canonical(text: Column) -> Column:
    """``text`` in lower case, without copyright statements and punctuation, in one spelling.

    Lines stay apart, without blank ones; words are separated by one space.
    """
    out = F.regexp_replace(F.lower(text), OWNER, "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    out = F.regexp_replace(out, r" ?\n[ \n]*", "\n")
    for spelling, usual in EQUIVALENT.items():
        for gap in " \n" if " " in spelling else " ":
            out = F.replace(out, F.lit(spelling.replace(" ", gap)), F.lit(usual.replace(" ", gap)))
    return out


def digest(canonical_text: Column) -> Column:
    """SHA-256 of a canonical text, wherever its lines break; null when it has no words."""
    words = F.trim(F.translate(canonical_text, "\n", " "))
    return F.when(words != "", F.sha2(words, 256))


#: Last line of a licence that an appendix follows.
END = "END OF TERMS AND CONDITIONS"


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` (SPDX name) and ``text`` of the licences and notices that come with this module.

    A licence with an appendix on how to apply it is also known without that.
    """
    folder = Path(__file__).with_name("license_texts")
    rows = [(p.stem, text) for p in sorted(folder.glob("*.txt")) for text in p.read_text().split("\n====\n")]
    rows += [(name, text.split(END)[0] + END) for name, text in rows if END in text]
    return spark.createDataFrame(rows, "license string, text string")


def scan_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Documents that are a known licence, and known licence notices among their lines.

    Texts and ``licenses`` (``license``, ``text``) are brought to a canonical
    form and joined on its digest.  Returns ``doc_id``, ``text_digest``,
    ``license`` (when the entire text is that licence, else null) and
    ``notices`` (licences named by lines that are a known text of one line) for
    every row.  Null texts and texts without words have null digests and match
    nothing.  Where one text is known under several names the first by name
    counts.  Other columns are ignored.
    """
    known = licenses.select("license", digest(canonical(F.col("text"))).alias("digest")).where("digest is not null")
    known = known.groupBy("digest").agg(F.min("license").alias("license"))
    forms = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), canonical(F.col("text")).alias("form"))

    lines = forms.select("doc_id", "text_hash", F.explode(F.split("form", "\n")).alias("line"))
    notices = lines.withColumn("digest", digest(F.col("line"))).join(known, "digest")
    notices = notices.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("license")).alias("notices"))
    notices = notices.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "notices")

    whole = forms.select("doc_id", "text_hash", digest(F.col("form")).alias("text_digest"))
    whole = whole.join(known.withColumnRenamed("digest", "text_digest"), "text_digest", "left")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return whole.join(notices, same, "left").select(
        "doc_id", "text_digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
