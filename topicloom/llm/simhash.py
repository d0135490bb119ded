"""Near-duplicate detection with SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007)."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.anchors import link_similar_fingerprints
from topicloom.llm.components import connected_components
from topicloom.llm.expressions import (
    repeat_rows,
    split_words,
    text_hash,
    text_or_empty,
    word_ngram,
)
from topicloom.llm.selection import select_and_deduplicate
from topicloom.runtime import materialize

# Salting spreads one fingerprint's documents over up to this many tasks in the component join.
_NUM_SALTS = 1024


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit ``fingerprint`` of each row's full ``text``.

    A shingle is a space-joined word n-gram with ASCII letters lowercased; a text with fewer than
    ``shingle_words`` words is a single shingle. A bit is set if it is set in the XXH64 hashes of
    more than half the shingles, including duplicates. Ties give 0, and a text with no words has
    the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    words, start = F.col("words"), F.col("start")
    lowercased = _ascii_lower(text_or_empty())
    tokenized = docs.select(
        "doc_id", text_hash(), split_words(lowercased).alias("words")
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))
    shingle_hash = F.when(
        F.size(words) > 0, F.xxhash64(word_ngram(words, start, shingle_words))
    )
    hashes = tokenized.withColumn("start", F.explode(starts)).withColumn(
        "hash", shingle_hash.otherwise(0)
    )

    # Each sum packs two bit counters, one per 32-bit half. Shingles are aggregated map-side.
    lanes = [
        f"sum(shiftright(hash, {bit}) & {2**32 + 1}) as lane{bit}" for bit in range(32)
    ]
    counts = hashes.groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("shingles"),
        F.count_if(start == 0).alias("rows"),
        *map(F.expr, lanes),
    )
    bit_counts = (
        f"shiftright(lane{bit % 32}, {bit & 32}) & {2**32 - 1}" for bit in range(64)
    )
    bits = (
        f"shiftleft(bigint(2 * ({count}) > shingles), {bit})"
        for bit, count in enumerate(bit_counts)
    )
    fingerprint = F.expr(" | ".join(bits))
    return repeat_rows(
        counts.select("doc_id", "text_hash", fingerprint.alias("fingerprint"), "rows"),
        "rows",
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the output of ``compute_fingerprints`` with ``component_id`` and ``is_first`` added.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the row's connected component. The search finds
    every link. Fingerprints are deduplicated first, so a large group of copies costs no more to
    search than one document. ``is_first`` marks the document whose id is the ``component_id``, with
    ties broken by text hash.

    Returns one row per input row, including duplicates. Null and empty texts are linked like any
    other text. Sharing a ``doc_id`` does not link rows. Rows with a null id are included, and a
    component with only null ids has a null ``component_id``. Empty input produces empty output.
    """
    salt = F.pmod(F.hash("doc_id", "text_hash"), F.lit(_NUM_SALTS))
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    ).withColumn("salt", salt)
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.collect_set("salt").alias("salts")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-fingerprints")
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    edges = link_similar_fingerprints(
        distinct_fingerprints.select("fingerprint").repartition(num_partitions),
        max_distance,
    )
    roots = connected_components(edges).toDF("fingerprint", "root")

    members = distinct_fingerprints.join(roots, "fingerprint", "left")
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    members = members.withColumn(
        "salt", F.pmod(F.hash("fingerprint"), F.lit(_NUM_SALTS))
    )
    representatives = members.groupBy("root").agg(
        F.min("first").alias("first"), F.explode(F.collect_set("salt")).alias("salt")
    )
    assignments = members.drop("first").join(representatives, ["root", "salt"])
    assignments = assignments.select(
        "fingerprint", "first", F.explode("salts").alias("salt")
    )
    return fingerprints.join(assignments, ["fingerprint", "salt"]).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per component, with the smallest ``doc_id``, preserving all columns."""
    components = find_near_duplicates(docs, shingle_words, max_distance)
    return select_and_deduplicate(docs, components.filter("is_first"))


def _ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. ASCII-only text uses ``lower``, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )
