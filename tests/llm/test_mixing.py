"""Tests that Poisson resampling is deterministic and matches the target source weights."""

import itertools
import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import make_edge_case_documents, table
from topicloom.llm.mixing import mix_sources, compute_sampling_rates

SCHEMA = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}


def make_source_documents(spark, sizes, num_partitions=3):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [(i, "text", source) for i, source in enumerate(sources)]
    return table(spark, rows, SCHEMA, num_partitions)


def poisson_quantile(probability, rate):
    cdf = 0.0
    for count in itertools.count():
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        if cdf > probability:
            return count


def test_copy_counts_match_inverse_cdf_at_small_and_large_rates(spark):
    rates = {"rare": 0.05, "even": 1.0, None: 7.5, "tiny": 2500.0}
    docs = make_source_documents(
        spark, {"rare": 200, "even": 200, None: 50, "tiny": 3, "unlisted": 5}
    )
    rates_df = spark.createDataFrame(list(rates.items()), "source string, rate double")
    mixed_df = mix_sources(docs, rates_df)
    draws = collect_rows(
        docs.selectExpr("doc_id", "source", "xxhash64(0, doc_id, xxhash64(text))")
    )
    expected = [
        (doc_id, copy + 1)
        for doc_id, source, draw in draws
        if source in rates
        for copy in range(poisson_quantile(draw % 2**64 / 2**64, rates[source]))
    ]
    assert_same_rows(mixed_df.select("doc_id", "copy"), expected)


def test_mix_matches_target_weights_and_is_globally_shuffled(spark):
    docs = make_source_documents(
        spark, {"web": 6000, "books": 1500, None: 500, "spam": 2000}
    )
    rates_df = compute_sampling_rates(
        docs, {"web": 2, "books": 5, None: 3, "absent": 9}, epochs=2
    )
    mixed_df = mix_sources(docs, rates_df)
    sources, keys = zip(*mixed_df.select("source", "shuffle_key").collect())
    assert abs(len(keys) - 20_000) < 500 and list(keys) == sorted(keys)
    for sample in (sources, sources[:3000], sources[-3000:]):
        proportions = {
            source: count / len(sample) for source, count in Counter(sample).items()
        }
        assert proportions == pytest.approx(
            {"web": 0.2, "books": 0.5, None: 0.3}, abs=0.03
        )
    assert not re.search("Python|Arrow|SortMergeJoin", get_physical_plan(mixed_df))


def test_default_weights_are_proportional_to_sqrt_of_size(spark):
    docs = make_source_documents(spark, {"a": 9, "b": 1})
    assert_same_rows(
        compute_sampling_rates(docs), [("a", 9.0, 0.75, 7.5 / 9), ("b", 1.0, 0.25, 2.5)]
    )
    assert_same_rows(
        compute_sampling_rates(docs, size=docs.doc_id - 8),
        [("a", 0.0, 0.0, 0.0), ("b", 1.0, 1.0, 1.0)],
    )
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"a": -1})


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_mix(num_partitions, seed):
        docs = make_source_documents(spark, {"a": 80, "b": 20}, num_partitions)
        return (
            mix_sources(docs, compute_sampling_rates(docs), seed)
            .select("doc_id", "copy")
            .collect()
        )

    assert collect_mix(2, seed=1) == collect_mix(7, seed=1) != collect_mix(2, seed=2)


def test_preserves_all_columns_of_edge_case_rows(spark):
    rows = [
        (doc_id, text, [None, "", "a"][i % 3])
        for i, (doc_id, text) in enumerate(make_edge_case_documents())
    ]
    docs = table(spark, rows, SCHEMA)
    mixed_df = mix_sources(docs, compute_sampling_rates(docs, epochs=30))
    assert mixed_df.columns == [*docs.columns, "shuffle_key"]
    assert_same_rows(
        mixed_df.filter("copy = 1").drop("copy", "shuffle_key"), docs.drop("copy")
    )


def test_empty_input_returns_empty_mix(spark):
    docs = make_source_documents(spark, {})
    assert mix_sources(docs, compute_sampling_rates(docs, {})).isEmpty()
