"""Tests for the built-in queries and the corpus pipeline on a small synthetic corpus."""

import hashlib
import struct
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    reference_simhash,
    make_low_quality_text,
    make_edge_case_documents,
    make_clean_text,
    make_toxic_text,
    table,
)
from topicloom.llm import queries, queries_sql
from topicloom.llm.pretokens import get_tokenizer_path
from topicloom.runtime import write_table

CLEAN, TOXIC = range(200), range(200, 240)
TEXTS = [
    make_clean_text(0, 2000),
    make_clean_text(1) + "\nReleased under the MIT License.",
    *(make_clean_text(i, 60) for i in CLEAN[2:]),
    *(make_toxic_text(i) for i in TOXIC),
    *(make_low_quality_text(i) for i in range(20)),
    *[None, "", "Too short."],
    *[
        make_clean_text(0, 2000) + " End.",
        make_clean_text(2, 60),
        make_clean_text(2, 60),
    ],
]
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    ids = range(len(TEXTS))
    sources = [["web", "web", "news", None][i % 4] for i in ids]
    char_counts = [len(text or "") for text in TEXTS]
    labels = pa.array([int(i in TOXIC) for i in ids], pa.int32())
    vectors = [*np.random.default_rng(0).normal(0, 0.1, (150, 8)).astype("f4"), None]
    arrow_tables = {
        "documents": pa.table(
            [ids, TEXTS, ["en"] * len(ids), sources, char_counts], COLUMNS
        ),
        "labels": pa.table({"doc_id": ids, "toxic": labels}),
        "embeddings": pa.table({"vec_id": range(151), "embedding": vectors}),
    }
    for name, arrow_table in arrow_tables.items():
        pq.write_table(arrow_table, tables_dir / f"{name}.parquet")
    return str(tables_dir)


def reference_encodings(tokenizer_name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for text in TEXTS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield ids, struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(
            ids, False
        ).encode()


def test_token_queries(spark, corpus_dir):
    counts, index_rows, offset = [], [], 0
    for i, (ids, packed, text) in enumerate(
        reference_encodings(queries.BYTE_TOKENIZER)
    ):
        counts.append((i, len(text), len(ids), len(ids) > 1024))
        index_rows.append((i, offset, len(ids) + 1, zlib.crc32(packed + bytes(4))))
        offset += len(ids) + 1
    digests = [
        (
            i,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text).hexdigest(),
        )
        for i, (ids, packed, text) in enumerate(
            reference_encodings(queries.WORD_TOKENIZER)
        )
    ]
    assert_same_rows(queries.token_counts(spark, corpus_dir), counts)
    assert_same_rows(queries.token_file_export(spark, corpus_dir), index_rows)
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir), digests)


def test_top_inner_products_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.execute(queries_sql.TOP_INNER_PRODUCTS).fetchall()
    assert len(expected) == 15
    assert_same_rows(queries.top_inner_products(spark, corpus_dir), expected)


def test_predicts_toxicity_for_training_and_held_out_documents(spark, corpus_dir):
    expected = [
        (i, zlib.crc32(b"%d" % i) % 3 == 1, int(i in TOXIC)) for i in range(len(TEXTS))
    ]
    assert_same_rows(queries.toxicity_scores(spark, corpus_dir).drop("score"), expected)


def test_simhash_fingerprints_are_hex_encoded(spark, corpus_dir):
    component_ids = {261: 260, 263: 0, 264: 2, 265: 2}
    expected = [
        (i, f"{reference_simhash(t):016x}", component_ids.get(i, i))
        for i, t in enumerate(TEXTS)
    ]
    assert_same_rows(queries.simhash_components(spark, corpus_dir), expected)


def test_quality_license_and_mixing_queries(spark, corpus_dir):
    rejected_df = (
        queries.quality_verdicts(spark, corpus_dir).filter("not kept").select("doc_id")
    )
    assert_same_rows(rejected_df, zip(range(240, 263)))
    licensed_df = queries.license_scan(spark, corpus_dir).selectExpr(
        "doc_id", "explode(licenses)"
    )
    assert_same_rows(licensed_df, [(1, "MIT")])
    assert abs(queries.source_mix(spark, corpus_dir).count() - len(TEXTS)) < 50


def test_pipeline_applies_every_stage(spark, corpus_dir, output):
    result = collect_rows(corpus_pipeline.run(spark, corpus_dir, str(output)))
    stage_outputs = [
        pq.read_table(output / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    high_quality, non_toxic, deduped, mixed = (
        sorted(rows["doc_id"].to_pylist()) for rows in stage_outputs
    )
    assert all(rows.column_names == COLUMNS for rows in stage_outputs)
    assert high_quality == [*CLEAN, *TOXIC, 263, 264, 265] and non_toxic == [
        *CLEAN,
        263,
        264,
        265,
    ]
    assert (
        deduped == [*CLEAN] and set(mixed) < set(CLEAN) and len(set(mixed)) < len(mixed)
    )
    token_ids = [ids for ids, _, _ in reference_encodings(queries.WORD_TOKENIZER)]
    assert_same_rows(result, [(i, len(token_ids[i]), token_ids[i]) for i in mixed])


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, output, name, stage
):
    schema = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    docs = table(spark, [(*row, None) for row in make_edge_case_documents()], schema)
    result_df = write_table(stage(spark, docs, corpus_dir), str(output))
    assert (
        not result_df.isEmpty()
        and stage(spark, table(spark, [], schema), corpus_dir).isEmpty()
    )
    if name != "encoding":
        assert result_df.columns == docs.columns and set(
            collect_rows(result_df)
        ) <= set(collect_rows(docs))
