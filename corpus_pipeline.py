"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes the SparkSession, the previous stage's output and the input table directory.
Its result is written to Parquet, so a failure loses at most one stage of work. Every stage
except the last preserves its input columns.

All stages handle empty input, nulls in any column, duplicate rows and extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm import tables
from topicloom.llm.bpe import encode_documents
from topicloom.llm.mixing import mix_sources, compute_sampling_rates
from topicloom.llm.pretokens import get_tokenizer_path
from topicloom.llm.quality import score_quality
from topicloom.llm.queries import WORD_TOKENIZER, train_toxicity_model
from topicloom.llm.selection import drop_rejected_documents
from topicloom.llm.simhash import drop_near_duplicates
from topicloom.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from topicloom.runtime import new_output_path, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and empty texts. Duplicates are treated alike."""
    quality_df, _ = score_quality(docs)
    return drop_rejected_documents(docs, quality_df.filter(~F.col("kept")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Null text counts as empty."""
    input_df = docs.select("text", F.struct("*").alias("row"))
    scored_df = score_toxicity(input_df, train_toxicity_model(spark, sf_dir))
    return scored_df.filter(F.col("score") < TOXICITY_THRESHOLD).select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest ID. Duplicate rows share a cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle, weighting each source (including null) by the square root of its size."""
    input_df = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    return mix_sources(input_df, compute_sampling_rates(docs)).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``ids``. Null text has no tokens."""
    return encode_documents(docs, get_tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages in order, writing each result to a subdirectory named after the stage."""
    output = output or new_output_path(spark, "corpus")
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into training tokens.")
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that holds no earlier result")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(),
        args.tables,
        args.output,
    )
