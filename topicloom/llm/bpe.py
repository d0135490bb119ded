"""Shuffle-free BPE encoding and decoding of DataFrames."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.batches import slice_by_size, pack_ids, split_text_batches
from topicloom.llm.expressions import text_or_empty
from topicloom.llm.merges import MergeTable, TokenDecoder
from topicloom.llm.pretokens import Pretokenizer, read_tokenizer_spec

_IDS_PER_BATCH = 2**21


def encode_documents(
    docs: DataFrame, tokenizer_path: str, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id``, ``n_tokens`` and the token ``ids``.

    The ids match the tokenizers library's output for ``tokenizer_path``, with no special tokens
    added. Each task applies vectorized NumPy merges to the distinct words in a few megabytes of text
    at a time. ``ids`` is an array or, if ``packed``, a binary value of little-endian uint32s.
    ``decode`` adds ``decoded``, the round-tripped text, for auditing lossy tokenization.

    Each input row produces one output row, including duplicates and rows with a null or non-unique
    ``doc_id``. Null and empty texts have no ids. Empty input produces an empty result.
    """
    spec = read_tokenizer_spec(tokenizer_path)
    pretokenizer = Pretokenizer(tokenizer_path)
    merge_table = MergeTable(spec)
    decoder = TokenDecoder(spec) if decode else None

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = pretokenizer.split(batch["text"])
            ids = words.expand(merge_table.encode(words.distinct))
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                "ids": (
                    pack_ids(ids.values.to_numpy(), ids.offsets.to_numpy())
                    if packed
                    else ids
                ),
            }
            if decode:
                columns["decoded"] = decoder.decode(ids)
            yield pa.record_batch(columns)

    schema = f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    if decode:
        schema += ", decoded string"
    return docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` array, returning ``doc_id`` and ``text`` with special tokens kept.

    As in the tokenizers library, unknown ids are skipped and invalid UTF-8 becomes U+FFFD. Null ids
    are also skipped, and a null or empty array decodes to an empty string. Each input row produces
    one output row.
    """
    decoder = TokenDecoder(read_tokenizer_spec(tokenizer_path))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for row_slice in slice_by_size(token_counts, _IDS_PER_BATCH):
                texts = decoder.decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")
