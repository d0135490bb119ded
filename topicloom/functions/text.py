"""Column expressions for words and story text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tokenize(text: Column | str) -> Column:
    """Lower-case text and extract its maximal runs of Unicode letters in order; null for null."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def get_story_tokens(stories: DataFrame) -> Column:
    """Return the ``tokens`` column if it exists, otherwise tokenise the ``text`` column."""
    return F.col("tokens") if "tokens" in stories.columns else tokenize("text")


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""
