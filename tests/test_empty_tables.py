"""Test that empty input tables produce empty reports and that fit jobs raise a clear error."""

import pyarrow.parquet as pq
import pytest

from topicloom.plans import fits, models, runs, starts, stories, words
from topicloom.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        table = pq.read_table(table_path(data_dir, name))
        is_model = name in ("mixtures", "centre_lines")
        pq.write_table(table if is_model else table[:0], table_path(output_dir, name))
    return output_dir


@pytest.mark.parametrize("query", [fits.word_topics_job, starts.kmeans_centres_job])
def test_fit_job_raises_on_empty_input(spark, empty_dir, query):
    with pytest.raises(ValueError, match="no good line|at least one point"):
        query(spark, empty_dir)


@pytest.mark.parametrize(
    "query, blank",
    [
        (stories.topic_coherence, ([], None)),
        (stories.tag_holdout_accuracy, (0, 0, None, 0, None, 0)),
    ],
)
def test_reports_every_topic_when_stories_table_is_empty(
    spark, empty_dir, query, blank
):
    assert sorted(map(tuple, query(spark, empty_dir).collect())) == [
        (k, *blank) for k in range(41)
    ]
