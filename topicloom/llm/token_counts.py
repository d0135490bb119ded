"""Count tokens without storing ids by weighting each pre-token's subword count by its frequency."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.batches import count_values_per_segment, split_text_batches
from topicloom.llm.expressions import text_or_empty
from topicloom.llm.pretokens import LibraryEncoder, Pretokenizer
from topicloom.runtime import materialize

# Approximate sample size for finding common pre-tokens. The sample only determines whether a
# pre-token is broadcast or shuffled, so it does not affect the counts.
_NUM_SAMPLED_DOCUMENTS = 30_000
_MAX_COMMON_PRE_TOKEN_BYTES = 24


def count_tokens(
    docs: DataFrame, tokenizer: str, most_common: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` for each row's full ``text``.

    Counts match the tokenizers library for the ``tokenizer`` file, with no special tokens added.
    Each distinct pre-token in the corpus is tokenized once, and its subword count is joined to the
    per-document pre-token frequencies. The ``most_common`` short pre-tokens (at most 32 bytes each,
    including the count) are broadcast and joined during the scan. Only rare pre-tokens are
    shuffled, so the shuffle join has no hot keys.

    Returns one row per input row, including duplicates and rows with a null or non-unique
    ``doc_id``. Null and empty texts have zero bytes and tokens. Empty input produces empty output.
    """
    pretokenizer = Pretokenizer(tokenizer)
    encoder = LibraryEncoder(tokenizer)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    common_pre_tokens = _find_common_pre_tokens(texts, pretokenizer, most_common)
    common_pre_tokens = (
        _with_pieces(common_pre_tokens, encoder).toArrow().combine_chunks()
    )
    common_broadcast = docs.sparkSession.sparkContext.broadcast(common_pre_tokens)
    partial_counts = materialize(
        _count_common_tokens(texts, pretokenizer, common_broadcast), "token-counts"
    )
    # The file and row index in the materialized table form a row id that is stable across retries.
    row_id = F.struct(
        F.xxhash64("_metadata.file_name").alias("file"), "_metadata.row_index"
    )
    partial_counts = partial_counts.withColumn("row", row_id)

    frequencies = partial_counts.select("row.*", F.inline("rare"))
    piece_counts = _with_pieces(frequencies.select("pre_token").distinct(), encoder)
    rare_counts = frequencies.join(piece_counts.hint("merge"), "pre_token")
    rare_counts = rare_counts.groupBy("file", "row_index").agg(
        F.sum(F.col("pieces").cast("long") * F.col("frequency")).alias("rare_tokens")
    )
    totals = partial_counts.select("row.*", "doc_id", "n_bytes", "common_tokens")
    totals = totals.join(rare_counts.hint("merge"), ["file", "row_index"], "left")
    n_tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return totals.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"))


def _with_pieces(pre_tokens: DataFrame, encoder: LibraryEncoder) -> DataFrame:
    """Add a ``pieces`` column with the number of subword tokens in each pre-token.

    Uses ``mapInArrow`` because a scalar UDF would make Spark keep a second Python worker pool alive.
    """

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("pieces", encoder.count(batch["pre_token"]))

    return pre_tokens.mapInArrow(count_pieces, "pre_token string, pieces int")


def _find_common_pre_tokens(
    texts: DataFrame, pretokenizer: Pretokenizer, limit: int
) -> DataFrame:
    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            pre_tokens = pretokenizer.split(batch["text"])
            counts = np.bincount(pre_tokens.index, minlength=len(pre_tokens.distinct))
            yield pa.record_batch({"pre_token": pre_tokens.distinct, "uses": counts})

    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    sample = texts.select("text").sample(
        min(1.0, _NUM_SAMPLED_DOCUMENTS / max(texts.count(), 1)), seed=0
    )
    return (
        sample.mapInArrow(count_pre_tokens, "pre_token string, uses long")
        .filter(F.octet_length("pre_token") <= _MAX_COMMON_PRE_TOKEN_BYTES)
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(F.desc("uses"), F.octet_length("pre_token"), "pre_token")
        .limit(limit)
        .select("pre_token")
        .repartition(num_partitions)
    )


def _count_common_tokens(
    texts: DataFrame, pretokenizer: Pretokenizer, common_broadcast: Broadcast
) -> DataFrame:
    """Return each text's token count from common pre-tokens and its ``rare`` pre-token frequencies."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            pre_tokens = pretokenizer.split(batch["text"])
            text_idx, pre_token_idx, frequencies = count_values_per_segment(
                pre_tokens.index, pre_tokens.bounds
            )
            lookup_idx = pc.index_in(
                pre_tokens.distinct, common_broadcast.value["pre_token"]
            )
            piece_counts = (
                common_broadcast.value["pieces"]
                .take(lookup_idx)
                .fill_null(0)
                .to_numpy()[pre_token_idx]
            )
            token_counts = np.bincount(
                text_idx, piece_counts * frequencies, len(batch)
            ).astype(np.int64)
            is_rare = piece_counts == 0
            rare_entries = pa.StructArray.from_arrays(
                [
                    pre_tokens.distinct.take(pre_token_idx[is_rare]),
                    frequencies[is_rare].astype(np.int32),
                ],
                ["pre_token", "frequency"],
            )
            offsets = np.searchsorted(text_idx[is_rare], np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "common_tokens": token_counts,
                    "rare": pa.ListArray.from_arrays(offsets, rare_entries),
                }
            )

    return texts.mapInArrow(
        count_partition,
        "doc_id long, n_bytes long, common_tokens long, "
        "rare array<struct<pre_token string, frequency int>>",
    )
