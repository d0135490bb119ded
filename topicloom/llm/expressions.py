"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows are repeated in chunks to avoid building an array as large as the repeat count.
_REPEATS_PER_CHUNK = 2**16


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("text_hash")


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    # Splitting on a single literal character uses Java's much faster non-regex path.
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def word_ngram(words: Column, start: Column, length: int) -> Column:
    """Join up to ``length`` words with spaces, beginning at index ``start``."""
    return F.concat_ws(" ", *(F.get(words, start + offset) for offset in range(length)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in the body reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in ``count_col`` (at least 1), then drop that column."""
    remaining_counts = F.sequence(
        F.col(count_col), F.lit(1), F.lit(-_REPEATS_PER_CHUNK)
    )
    chunk = F.sequence(F.lit(1), F.least(F.col(count_col), F.lit(_REPEATS_PER_CHUNK)))
    return (
        df.withColumn(count_col, F.explode(remaining_counts))
        .withColumn(count_col, F.explode(chunk))
        .drop(count_col)
    )
