"""Filter documents using an operator's keep or drop decisions.

Decisions are joined to documents on ``doc_id`` and ``text_hash``, so ids may be null or non-unique.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.expressions import text_hash
from topicloom.operators.ranking import top_n_per_group


def drop_rejected_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents with no match in ``rejected``, preserving all columns."""
    return _with_join_key(docs).join(_keys(rejected), "key", "anti").select("row.*")


def select_and_deduplicate(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one row per document with a match in ``selected``, preserving all columns."""
    deduplicated = top_n_per_group(_with_join_key(docs), ["key"], ["key"], 1)
    return deduplicated.join(_keys(selected), "key", "semi").select("row.*")


def _with_join_key(docs: DataFrame) -> DataFrame:
    return docs.select(_key(text_hash()), F.struct("*").alias("row"))


def _keys(decisions: DataFrame) -> DataFrame:
    return decisions.select(_key(F.col("text_hash")))


def _key(hash_col: Column) -> Column:
    """Build a string join key. A struct key would be cast for the join, reshuffling the texts."""
    return F.concat_ws(" ", hash_col, "doc_id").alias("key")
