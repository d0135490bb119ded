"""Predefined queries that each apply one corpus operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm import tables
from topicloom.llm.bpe import encode_documents
from topicloom.llm.exact_search import build_index, quantise, search_index
from topicloom.llm.licenses import load_builtin_licenses, scan_licenses
from topicloom.llm.mixing import mix_sources, compute_sampling_rates
from topicloom.llm.pretokens import get_tokenizer_path
from topicloom.llm.quality import score_quality
from topicloom.llm.simhash import find_near_duplicates
from topicloom.llm.token_counts import count_tokens
from topicloom.llm.token_files import read_token_files, write_token_files
from topicloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from topicloom.runtime import new_output_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
QUERY_INTERVAL = 50


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts_df = count_tokens(
        tables.read_documents(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the corpus labels, holding out a third of them."""
    train_labels_df = tables.read(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(tables.read(spark, data_dir, "documents"), train_labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those in the holdout set."""
    scored_df = score_toxicity(
        tables.read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top 5 other embeddings by inner product."""
    vectors_df = quantise(tables.read(spark, data_dir, "embeddings"))
    return search_index(
        build_index(vectors_df),
        vectors_df.filter(F.col("vec_id") % QUERY_INTERVAL == 0),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    docs_df = tables.read_documents(spark, data_dir)
    encoded_df = encode_documents(
        docs_df, get_tokenizer_path(WORD_TOKENIZER), packed=True, decode=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the documents, weighting each source by the square root of its size."""
    docs_df = tables.read(spark, data_dir, "documents")
    return mix_sources(docs_df, compute_sampling_rates(docs_df))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify documents that match a known license or contain a known license notice."""
    return scan_licenses(
        tables.read_documents(spark, data_dir), load_builtin_licenses(spark)
    )


def token_file_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset and checksum."""
    output = output or new_output_path(spark, "token-files")
    docs_df = tables.read(spark, data_dir, "documents")
    write_token_files(docs_df, get_tokenizer_path(BYTE_TOKENIZER), output)
    tokens_df = read_token_files(spark, output, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component id."""
    components_df = find_near_duplicates(tables.read_documents(spark, data_dir))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return components_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text signals, quality score and whether it passes the filter."""
    scored_df, _ = score_quality(tables.read_documents(spark, data_dir))
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored_df.select("doc_id", *signal_cols, "base_failed", "kept", "quality")
