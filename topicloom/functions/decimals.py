"""Parse and format comma-separated lists of decimal numbers.

A valid decimal has an optional sign, ASCII digits with at most one decimal point, and an optional
exponent, and may be padded with spaces. Long lists are converted with Arrow, which is several
times faster at this than the JVM.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# When input is restricted to these characters, Spark's cast accepts only valid decimals.
DECIMAL_CHARS_PATTERN = r"^[0-9eE+\-., ]+\z"

_DECIMAL_PATTERN = r" *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
_MAX_JVM_LIST_LENGTH = 8


def parse_decimals(
    text: Column, expected_length: int, element_type: str = "double"
) -> Column:
    """Parse comma-separated decimals into an array.

    If any field is malformed, the result is null or contains a null.
    """
    if expected_length <= _MAX_JVM_LIST_LENGTH:
        numbers = F.split(text, ",").try_cast(f"array<{element_type}>")
        return F.when(text.rlike(DECIMAL_CHARS_PATTERN), numbers)

    @F.arrow_udf(f"array<{element_type}>")
    def parse(texts: pa.Array) -> pa.Array:
        is_valid = pc.match_substring_regex(
            texts, rf"^{_DECIMAL_PATTERN}(?:,{_DECIMAL_PATTERN})*\z"
        )
        fields = pc.split_pattern(pc.if_else(is_valid, texts, None), ",")
        numbers = pc.ascii_trim_whitespace(fields.values).cast(element_type)
        return pa.ListArray.from_arrays(fields.offsets, numbers, mask=fields.is_null())

    return parse(text)


def format_decimals(numbers: Column | str) -> Column:
    """Format an array as comma-separated text, using each number's shortest round-trip form."""

    @F.arrow_udf("string")
    def join(lists: pa.Array) -> pa.Array:
        return pc.binary_join(lists.cast(pa.list_(pa.string())), ",")

    return join(numbers)
