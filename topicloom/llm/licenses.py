"""Detect licenses by hashing canonicalised text, so formatting differences do not affect matches.

Canonicalisation follows the SPDX matching guidelines. It ignores case, punctuation, whitespace,
comment markers, list markers and copyright lines, and normalises equivalent spellings. Any change
in wording changes the digest, so a license with an added clause never matches the original.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.expressions import let, repeat_rows, text_hash, text_or_empty
from topicloom.llm.license_texts import iter_license_texts
from topicloom.operators.lookup import LookupTable

# Maps spelling variants found in licenses to their canonical form.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
# Must not match a wrapped line starting with "copyright notice", or a clause labelled "(c)".
_COPYRIGHT_LINE_PATTERN = (
    r"^[^\p{L}\p{N}©]*(?:©|c\)\s*\d{4}|copyright:?\s*(?:\(c\)|©|\d{4}|[<\[{]))"
)
_LIST_MARKER_PATTERN = r"^[^\p{L}\p{N}]*(?:\d{1,2}|[a-h]|i{1,3}|iv)[.)]\s"
# Treated as a copyright line inside a license, but as a notice when it appears alone.
_RIGHTS_RESERVED_TEXT = "allrightsreserved"


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in (``license``, ``text``) catalog of short licenses, headers and notices."""
    # Pass the rows as a single JSON literal so that executors need no Python workers.
    catalog_json = json.dumps(
        [{"license": name, "text": text} for name, text in iter_license_texts()]
    )
    parsed = F.from_json(
        F.lit(catalog_json), "array<struct<license string, text string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalog from files named ``<license>.txt``, such as the SPDX license list texts."""
    license_name = F.regexp_replace(F.col("_metadata.file_name"), r"\.txt$", "")
    texts_df = spark.read.text(directory, wholetext=True)
    return texts_df.select(license_name.alias("license"), F.col("value").alias("text"))


def scan_licenses(docs_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Match each row's ``text`` by digest against a (``license``, ``text``) catalog.

    Returns ``doc_id``, the SHA-256 ``digest`` of the full canonical text, and the ``license`` with
    that digest, if any. Pages usually state their license in a notice, so each paragraph and line
    is also looked up. ``licenses`` lists all matches sorted by name, or only the full-text match
    if there is one. Only the matches and one digest per row are shuffled.

    Returns one row per input row, including duplicates and rows with a null or non-unique
    ``doc_id``. Null and empty texts never match. If catalog entries share a digest, the name that
    sorts first is used. Empty input produces an empty result.
    """
    canonical_text = _join_canonical_lines(_canonicalise_lines(text_or_empty()))
    entries_df = catalog_df.select("license", canonical_text.alias("canonical"))
    entries_df = entries_df.groupBy(F.sha2("canonical", 256).alias("digest")).agg(
        F.min(F.when(F.col("canonical") != "", F.col("license"))).alias("license")
    )
    license_lookup = LookupTable(entries_df, "digest", value_bytes=128)

    lines = F.col("lines")
    df = docs_df.select(
        "doc_id", text_hash(), _canonicalise_lines(text_or_empty()).alias("lines")
    )
    paragraphs = F.split(F.array_join(lines, " "), "  ")
    paragraphs = F.transform(
        paragraphs, lambda paragraph: _join_canonical_lines(F.split(paragraph, " "))
    )
    passages = F.concat(
        F.array(_join_canonical_lines(lines)), F.array_union(paragraphs, lines)
    )
    # posexplode_outer stops the optimiser from inferring a non-empty filter that recomputes passages.
    df = df.select(
        "doc_id", "text_hash", F.posexplode_outer(passages).alias("at", "passage")
    )
    digests_df = df.select(
        "doc_id",
        "text_hash",
        (F.col("at") == 0).alias("entire"),
        F.sha2("passage", 256).alias("digest"),
    )

    is_full_text = F.col("entire")
    license_name = F.col("license")
    matches_df = license_lookup.join(digests_df, "left").filter(
        is_full_text | license_name.isNotNull()
    )
    grouped_df = matches_df.groupBy("doc_id", "text_hash").agg(
        F.min(F.when(is_full_text, F.col("digest"))).alias("digest"),
        F.min(F.when(is_full_text, license_name)).alias("license"),
        F.sort_array(F.collect_set(license_name)).alias("licenses"),
        F.count_if(is_full_text).alias("rows"),
    )
    licenses = F.when(license_name.isNull(), F.col("licenses")).otherwise(
        F.array(license_name)
    )
    return repeat_rows(grouped_df.withColumn("licenses", licenses), "rows").drop(
        "text_hash"
    )


def _canonicalise_lines(text: Column) -> Column:
    """Canonicalise each line, removing word separators so wrapping and hyphens do not matter."""
    spelling_map = F.create_map(
        *(F.lit(word) for pair in EQUIVALENT_WORDS.items() for word in pair)
    )

    def normalise_spelling(word: Column) -> Column:
        return F.when(word.isin(*EQUIVALENT_WORDS), spelling_map[word]).otherwise(word)

    def canonicalise_line(line: Column) -> Column:
        words = F.split(
            F.regexp_replace(line, _LIST_MARKER_PATTERN, ""), r"[^\p{L}\p{N}]+"
        )
        joined = F.concat_ws("", F.transform(words, normalise_spelling))
        return F.when(line.rlike(_COPYRIGHT_LINE_PATTERN), "").otherwise(joined)

    lowercased = F.lower(F.regexp_replace(text, "&", " and "))
    return F.transform(F.split(lowercased, "\n"), canonicalise_line)


def _join_canonical_lines(lines: Column) -> Column:
    """Concatenate canonical lines, dropping "All rights reserved" unless it is the only content."""

    def concat_lines(lines: Column) -> Column:
        body = F.concat_ws("", F.array_remove(lines, _RIGHTS_RESERVED_TEXT))
        return F.when(body != "", body).otherwise(F.array_max(lines))

    return let(lines, concat_lines)
