"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a weight and a few latent factors, whose inner products model pairwise interactions.
This lets the model learn that an insult is more toxic alongside the name of a group, which a
linear model cannot capture.
"""

import zlib
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.barriers import evaluate_once
from topicloom.llm.batches import (
    count_values_per_segment,
    split_texts_at,
    pack_ids,
    iter_text_slices,
    to_utf8_buffer,
)
from topicloom.llm.expressions import text_hash, text_or_empty
from topicloom.llm.factorization import FactorizationMachine, fit_factorization_machine

TOXICITY_THRESHOLD = 0.7
NUM_BUCKETS = 2**20

_STEM_LENGTH = 5
# Maps non-alphanumeric ASCII characters to spaces and lowercases ASCII letters.
_BYTE_NORMALIZATION_TABLE = np.uint8(
    [
        b if b > 127 else ord(chr(b).lower() if chr(b).isalnum() else " ")
        for b in range(256)
    ]
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted buckets with nonzero parameters, and a factorization machine over their presence."""

    buckets: np.ndarray
    machine: FactorizationMachine


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    rank: int = 8,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model to predict the binary ``toxic`` label from each document's full ``text``.

    ``labels`` is joined on ``doc_id``, and at most ``max_rows`` labelled documents are sampled by a
    hash of their id. Spark hashes every term into one of ``NUM_BUCKETS`` buckets, each with a weight
    and factors, so a term can contribute to an interaction even if it is not predictive alone.
    Training holds four bytes in memory per distinct bucket per text.

    Null ids and labels are ignored, and texts are deduplicated. Conflicting labels resolve to
    toxic. With no labelled documents, the model gives every text the same score near 0.
    """
    sample_order = F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sample = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(*sample_order)
        .limit(max_rows)
    )

    @F.arrow_udf("binary")
    def compute_buckets(texts: pa.Array) -> pa.Array:
        packed = []
        for text_slice in iter_text_slices(texts):
            text_idx, bucket_ids = _hash_to_buckets(texts[text_slice])
            packed.append(
                pack_ids(
                    bucket_ids,
                    np.searchsorted(text_idx, np.arange(len(texts[text_slice]) + 1)),
                )
            )
        return pa.concat_arrays(packed)

    examples = docs.select("doc_id", text_or_empty()).join(
        F.broadcast(sample), "doc_id"
    )
    examples = examples.select(
        text_hash(), "toxic", compute_buckets("text").alias("buckets")
    )
    examples = examples.groupBy("text_hash").agg(
        F.max("toxic").alias("toxic"), F.first("buckets").alias("buckets")
    )
    feature_rows = []
    targets = []
    seen = np.zeros(NUM_BUCKETS, bool)
    # This limit only takes effect when many texts share an id.
    for example in islice(examples.orderBy("text_hash").toLocalIterator(), max_rows):
        feature_rows.append(np.frombuffer(example.buckets, "<u4").copy())
        targets.append(example.toxic)
        seen[feature_rows[-1]] = True
    # Unseen buckets have all-zero parameters, so exclude them from the feature space to save memory.
    bucket_to_feature = np.cumsum(seen) - 1
    for row in feature_rows:
        row[:] = bucket_to_feature[row]
    machine = fit_factorization_machine(
        feature_rows, np.array(targets, int), np.count_nonzero(seen), rank, seed=seed
    )
    nonzero = np.flatnonzero((machine.weights != 0) | machine.factors.any(axis=0))
    return ToxicityModel(np.flatnonzero(seen)[nonzero], machine.select(nonzero))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add ``column`` with the probability that each row's full ``text`` is toxic.

    An existing column with that name is replaced. There is no shuffle, and scores depend only on
    the text, so duplicate rows and null ids need no special handling. Null and empty texts get the
    same score as any text with no known terms. Empty input produces empty output.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for text_slice in iter_text_slices(texts):
            batch = texts[text_slice]
            scores[text_slice], _ = model.machine.predict(
                *_build_sparse_features(batch, model.buckets), len(batch)
            )
        return pa.array(scores)

    return docs.withColumn(column, evaluate_once(score(text_or_empty())))


def hash_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct 32-bit term hashes of each text.

    Terms are the lowercased alphanumeric words and their prefix stems. Stems let inflected forms of
    a word share learned parameters.
    """
    data, offsets = to_utf8_buffer(texts)
    data = _BYTE_NORMALIZATION_TABLE[data]
    chunks = split_texts_at(data, offsets, np.flatnonzero(data == ord(" ")))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(chunks.distinct), r"[^\pL\pM\pN ]+", " "
    )
    words = pc.split_pattern(pc.ascii_trim(normalized, " "), " ")
    stems = pc.utf8_slice_codeunits(words.values, 0, _STEM_LENGTH)
    hashes = np.column_stack(
        [_hash_strings(words.values), _hash_strings(stems)]
    ).ravel()
    hashes_per_text = chunks.expand(
        pa.ListArray.from_arrays(2 * words.offsets.to_numpy(), hashes)
    )
    text_idx, term_hashes, _ = count_values_per_segment(
        hashes_per_text.values.to_numpy(), hashes_per_text.offsets.to_numpy()
    )
    is_term = term_hashes != 0
    offsets = np.searchsorted(text_idx[is_term], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets, term_hashes[is_term])


def _hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the CRC-32 of each string. The empty string hashes to 0."""
    encoded = strings.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, distinct), np.uint32)[encoded.indices.to_numpy()]


def _hash_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term bucket) pairs as parallel arrays."""
    hashes = hash_terms(texts)
    text_idx, bucket_ids, _ = count_values_per_segment(
        hashes.values.to_numpy() % NUM_BUCKETS, hashes.offsets.to_numpy()
    )
    return text_idx, bucket_ids


def _build_sparse_features(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and indices into ``buckets``, skipping other buckets."""
    text_idx, bucket_ids = _hash_to_buckets(texts)
    bucket_to_feature = np.full(NUM_BUCKETS, -1, np.int32)
    bucket_to_feature[buckets] = np.arange(len(buckets))
    feature_idx = bucket_to_feature[bucket_ids]
    return text_idx[feature_idx >= 0], feature_idx[feature_idx >= 0]
