"""Test that token files store every document in order and support random access."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, collect_rows, setting
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_clean_text,
)
from topicloom.llm.elias_fano import EliasFano
from topicloom.llm.pretokens import get_tokenizer_path
from topicloom.llm.queries import BYTE_TOKENIZER
from topicloom.llm.token_files import TokenShard, read_token_files, write_token_files

GAPS = st.lists(st.integers(0, 3) | st.integers(0, 2**40), min_size=1)


@settings(deadline=None, database=None)
@given(GAPS, st.integers(1, 90), st.data())
def test_elias_fano_round_trips_any_range(gaps, repeats, data):
    values = np.cumsum(gaps * repeats)
    deserialized = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    assert deserialized.values(start, stop).tolist() == values[start:stop].tolist()


def test_elias_fano_encoded_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    bits_per_value = 8 * len(EliasFano.encode(values).to_bytes()) / len(values)
    assert bits_per_value < math.log2(values[-1] / len(values)) + 2.2


def test_elias_fano_rejects_unsorted_values_and_out_of_bounds_ranges():
    with pytest.raises(ValueError):
        EliasFano.encode([3, 2])
    with pytest.raises(IndexError):
        EliasFano.encode([2, 3]).values(1, 3)


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_documents_round_trip_in_order_with_contiguous_offsets(
    spark, tokenizer, library, output, end_id
):
    rows = make_edge_case_documents()
    docs_df = make_documents_df(spark, rows)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        manifest_df = write_token_files(
            docs_df, tokenizer, f"{output}/é b", end_id, shard_ids=400
        )
    stored_rows = collect_rows(
        read_token_files(spark, f"{output}/é b").orderBy("start")
    )
    assert manifest_df.count() > 4
    assert_same_rows(
        [(doc_id, token_ids) for doc_id, _, _, token_ids in stored_rows],
        [
            (i, library.encode(text or "", add_special_tokens=False).ids + [end_id])
            for i, text in rows
        ],
    )
    doc_ids, offsets, sizes, token_ids = zip(*stored_rows)
    assert list(doc_ids) == sorted(doc_ids, key=lambda i: -math.inf if i is None else i)
    assert list(sizes) == list(map(len, token_ids))
    assert list(offsets) == np.cumsum([0, *sizes[:-1]]).tolist()


def test_shards_are_raw_arrays_and_orphan_files_are_ignored(spark, output):
    tokenizer = get_tokenizer_path(BYTE_TOKENIZER)
    docs_df = make_documents_df(
        spark, [(i, make_clean_text(i, 20)) for i in range(600)]
    )
    manifest_entry = write_token_files(docs_df, tokenizer, str(output)).first()
    shard = TokenShard(
        f"{output}/shards/{manifest_entry.name}", manifest_entry.id_bytes
    )
    token_ids, (start, end) = shard.read(517, 518)
    shard_path = output / "shards" / f"{manifest_entry.name}.ids"
    assert (
        np.fromfile(shard_path, "<u2")[start:end].tolist() == token_ids.tolist()
        and token_ids[-1] == 0
    )

    # Simulate a partial shard left by a failed task.
    (output / "shards" / "orphan.ids").write_bytes(b"half a shard")
    assert read_token_files(spark, str(output)).count() == 600
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, tokenizer, str(output))
    shard_path.write_bytes(shard_path.read_bytes()[:-2])
    with pytest.raises(OSError, match="cut short"):
        shard.read(599, 600)


def test_empty_input_writes_no_shards(spark, output):
    manifest_df = write_token_files(
        make_documents_df(spark, []), get_tokenizer_path(BYTE_TOKENIZER), str(output)
    )
    assert manifest_df.isEmpty() and read_token_files(spark, str(output)).isEmpty()
