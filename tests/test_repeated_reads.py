"""Test that jobs avoid redundant table scans by reusing results from earlier passes."""

from datetime import date, datetime
from functools import partial

import pytest

from tests.helpers import assert_same_rows, make_points_df, count_rows_read
from topicloom.mixture import Mixture
from topicloom.operators.lookup import LookupTable
from topicloom.operators.tagging import build_hard_lexicon
from topicloom.plans import streams
from topicloom.sources import tables
from topicloom.sources.vector_text import parse_vectors_for_model
from topicloom.streaming import stories
from topicloom.streaming.replay import run_available

MODEL = Mixture.from_means([[0.0, 0.0], [9.0, 0.0]], 1.0)
SCRAPE_SCHEMA = "story_id bigint, scraped_at timestamp_ntz, text string"
MONDAY = datetime(2025, 1, 6)
TUESDAY = datetime(2025, 1, 7)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends input scrapes and returns a callable to run the mention count."""
    lexicon = build_hard_lexicon(
        make_points_df(spark, MODEL.means, word=["left", "right"]), MODEL
    )

    def append_scrapes(rows):
        spark.createDataFrame(rows, SCRAPE_SCHEMA).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        stream_df = spark.readStream.schema(SCRAPE_SCHEMA).parquet(f"{tmp_path}/inbox")
        return partial(
            run_available, stories.count_mentions(stream_df, lexicon, str(tmp_path))
        )

    return append_scrapes


def test_lookup_table_is_sized_and_written_in_one_scan(spark):
    assert (
        count_rows_read(spark, lambda: LookupTable(spark.range(1000), "id", 8)) == 1000
    )


def test_lookup_table_size_counts_key_bytes_and_skips_null_keys(spark):
    keys_df = spark.createDataFrame([("a",), ("é",), (None,)], "key string")
    size_bytes = 3 + 2 * (8 + 128)
    assert (
        LookupTable(keys_df, "key", 8, size_bytes).fits
        and not LookupTable(keys_df, "key", 8, size_bytes - 1).fits
    )
    for empty_df in (keys_df.limit(0), keys_df.filter("key = 'absent'").distinct()):
        assert LookupTable(empty_df, "key", 8, 0).fits


def test_mention_stream_reads_lexicon_once_across_batches(spark, data_dir, tmp_path):
    points = [(i, "news", f"w{i or ''}", 0.0, 0.0, MONDAY) for i in range(5000)]
    scrapes = [(i, "site", "news", MONDAY, MONDAY, "w") for i in range(30)]
    for name, rows in [("map_points", points), ("stories", scrapes)]:
        df = spark.createDataFrame(rows, tables.SCHEMAS[name])
        df.write.parquet(tables.table_path(tmp_path, name))
    tables.read(spark, data_dir, "mixtures").write.parquet(
        tables.table_path(tmp_path, "mixtures")
    )
    rows_read = count_rows_read(
        spark, lambda: streams.stream_topic_mentions(spark, str(tmp_path))
    )
    # Expect two scans: one of the map points and one of the lexicon built from them.
    assert rows_read // len(points) == 2


def test_batch_scans_stored_keys_once_and_only_for_its_dates(spark, tmp_path, deliver):
    deliver(
        [
            (i, scraped_at, "left")
            for i in range(1000)
            for scraped_at in (MONDAY, TUESDAY)
        ]
    )()
    assert (
        count_rows_read(spark, deliver([(0, MONDAY, "left"), (-1, MONDAY, "left")]))
        // 1000
        == 1
    )
    assert spark.read.parquet(f"{tmp_path}/scrapes").count() == 2001


def test_mention_counts_handle_null_keys_and_duplicates_across_batches(
    spark, tmp_path, deliver
):
    null_key_rows = [(None, MONDAY, "left"), (1, None, "right")]
    keyed_rows = [
        (1, MONDAY, "left left"),
        (2, TUESDAY, None),
        (3, datetime(999, 1, 1), "right"),
    ]
    for batch in [
        2 * (null_key_rows + keyed_rows),
        [],
        [*null_key_rows, *keyed_rows, (4, TUESDAY, "")],
    ]:
        deliver(batch)()
    # Null keys never match stored keys, so those scrapes are deduplicated only within each batch.
    expected = [(MONDAY.date(), 0, 4, 3), (None, 1, 2, 2), (date(999, 1, 1), 1, 1, 1)]
    assert_same_rows(stories.read_mention_counts(spark, str(tmp_path)), expected)


def test_width_validation_does_not_rescan_input(spark, output):
    # Synthetic input: every tenth line is truncated.
    lines_df = spark.range(1000).selectExpr(
        "if(id % 10 = 0, 'cut,1', 'whole,1,2') as line"
    )
    assert (
        count_rows_read(
            spark, lambda: parse_vectors_for_model(lines_df, 2, str(output))
        )
        == 1000
    )


# Synthetic input: null, duplicate and malformed lines.
@pytest.mark.parametrize(
    "texts, n_good",
    [
        ([], 0),
        ([None, "", ",1,2"], 0),
        (["a,1,2", "a,1,2", "b,1", "b,1", None], 2),
        (["a,1,2", "b,1", "c,1,2,3"], 1),
        (["a,1,2", "b,x", "b,x", "c", "c"], 1),
    ],
)
def test_malformed_lines_are_tolerated_unless_another_width_dominates(
    spark, output, texts, n_good
):
    lines_df = spark.createDataFrame([(text,) for text in texts], "line string")
    assert_same_rows(
        parse_vectors_for_model(lines_df, 2, f"{output}/as-is"),
        n_good * [("a", [1.0, 2.0])],
    )
    wider_df = spark.createDataFrame((n_good + 1) * [("d,1,2,3,4",)], "line string")
    with pytest.raises(
        ValueError, match="the model has width 2, but the vectors have 4"
    ):
        parse_vectors_for_model(lines_df.union(wider_df), 2, f"{output}/wider")
