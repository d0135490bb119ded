"""Test that the text and JSON formats round-trip losslessly and reject invalid data."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tests import brute_force as bf
from tests.helpers import assert_same_rows, make_points_df, collect_rows
from topicloom.jobs.word_topics import get_current_topics_path, publish_topic_members
from topicloom.mixture import MODEL_SCHEMA, Mixture
from topicloom.operators.runs import convergence_report, recover_models
from topicloom.operators.seeding import init_from_means
from topicloom.plans import vectors as vector_plans
from topicloom.plans.runs_sql import CONVERGENCE_PER_RUN
from topicloom.sources import model_files, run_files, tables, vector_text
from topicloom.sources.score_files import read_topic_members

# Synthetic test data: two valid lines followed by deliberately malformed ones.
LINES = ["a,1,2", "a,1,2", "", "b,1", "c,1,x", "d,1,2,", "e,nan,1", ",1,2"]
REJECTION_REASONS = [
    "blank",
    "wrong_width",
    "bad_number",
    "wrong_width",
    "bad_number",
    "no_word",
]
MODEL = Mixture(
    np.array([1 / 3, 2 / 3]),
    np.array([[0.1, -1e-300], [50.0, 1 / 7]]),
    np.array([[[2.0, 0.3], [0.3, 1e-1]], [[1.0, 0.0], [0.0, 1.0]]]),
)
IDENTITY = [[1.0, 0.0], [0.0, 1.0]]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(list(enumerate(LINES)), "line_no bigint, line string")


def test_malformed_lines_are_dropped_or_raise(lines):
    valid_df = vector_text.parse_vectors(lines, 2, "drop")
    assert collect_rows(valid_df) == [(0, "a", [1, 2]), (1, "a", [1, 2])]
    with pytest.raises(SparkRuntimeException, match="bad vector line"):
        vector_text.parse_vectors(lines, 2).count()


def test_every_line_is_kept_or_quarantined(spark, lines, tmp_path):
    valid_df = vector_text.quarantine_bad_lines(lines, 2, f"{tmp_path}/lines")
    assert sorted(collect_rows(valid_df.select("line_no"))) == [(0,), (1,)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/lines/status=quarantine")
    expected = zip(range(2, 8), LINES[2:], REJECTION_REASONS)
    assert_same_rows(quarantine_df.select("line_no", "line", "reason"), expected)


@pytest.mark.parametrize("width", [1, 2, 12])
def test_parser_accepts_only_decimals_in_short_and_long_lines(spark, width):
    rng = np.random.default_rng(width)
    characters = list("0159.eE+- ,fx\t")
    fields = ["".join(rng.choice(characters, n)) for n in rng.integers(7, size=4000)]
    padding = ",1" * (width - 1)
    texts = [f"w{padding},{field}" for field in fields] + ["1", f"1{padding}"]
    lines_df = spark.createDataFrame(
        list(enumerate(texts)), "line_no bigint, line string"
    )
    expected = [
        (n, *parsed)
        for n, text in enumerate(texts)
        if (parsed := bf.parse_line(text, width))
    ]
    assert_same_rows(vector_text.parse_vectors(lines_df, width, "drop"), expected, 0, 0)


@pytest.mark.parametrize("width", [3, 30])
def test_text_format_round_trips_finite_doubles(spark, tmp_path, width):
    values = (
        np.random.default_rng(0).integers(-(2**63), 2**63, (200, width)).view(float)
    )
    words = [f' "w{i}é ' for i in range(200)]
    vectors_df = make_points_df(spark, np.nan_to_num(values), word=words).select(
        "word", "features"
    )
    vector_text.write_vector_text(vectors_df, f"{tmp_path}/vectors")
    assert_same_rows(
        vector_text.read_vector_text(spark, f"{tmp_path}/vectors"), vectors_df, 0, 0
    )


def test_write_rejects_comma_in_word_and_existing_path(spark, tmp_path):
    with pytest.raises(Exception, match="separator_in_word"):
        vector_text.write_vector_text(
            make_points_df(spark, [[1]], word=["a,b"]), f"{tmp_path}/new"
        )
    with pytest.raises(AnalysisException, match="already exists"):
        vector_text.write_vector_text(
            make_points_df(spark, [[1]], word=["a"]), str(tmp_path)
        )


def test_rerun_replaces_topic_partitions_including_empty_ones(spark, tmp_path):
    first_df = make_points_df(spark, [[0, 0], [50, 0]], word=["near", "far"])
    publish_topic_members(first_df, MODEL, str(tmp_path))
    second_df = make_points_df(spark, [[0, 0], [50, 0]], word=["new", "a,b"])
    publish_topic_members(second_df, MODEL, str(tmp_path))
    topics_path = get_current_topics_path(spark, str(tmp_path))
    members = [
        collect_rows(read_topic_members(spark, topics_path, k).select("word"))
        for k in (0, 1)
    ]
    assert members == [[("new",)], []]
    quarantine_df = spark.read.parquet(f"{topics_path}/../quarantine")
    assert collect_rows(quarantine_df.select("word", "reason")) == [
        ("a,b", "separator_in_word")
    ]


def test_models_round_trip_losslessly(spark, tmp_path):
    model_files.write_model(spark, MODEL, f"{tmp_path}/one")
    assert (
        model_files.load_model(spark, f"{tmp_path}/one").to_arrow() == MODEL.to_arrow()
    )
    model_files.write_models(
        spark, {7: MODEL, 9: MODEL.diagonal()}, "k", f"{tmp_path}/many"
    )
    loaded_models = model_files.read_models(spark, f"{tmp_path}/many", "k", "int")
    assert (
        loaded_models[7].to_arrow() == MODEL.to_arrow() != loaded_models[9].to_arrow()
    )


def test_model_without_component_ids_or_weights_is_read_in_line_order(spark, tmp_path):
    path = tmp_path / "model_params.json"
    path.write_text(
        "".join(f'{{"mean":[{x},0],"covariance":{IDENTITY}}}\n' for x in (5, 3))
    )
    model = Mixture.from_table(model_files.read_unnumbered_model(spark, str(path)))
    assert model.means[:, 0].tolist() == [5, 3] and model.weights.tolist() == [0.5, 0.5]


@pytest.mark.parametrize(
    ("second", "complaint"),
    [
        ((2, 0.5, [0.0, 0.0], IDENTITY), "numbered from 0"),
        ((1, 0.7, [0.0, 0.0], IDENTITY), "sum to 1"),
        ((1, 0.5, [0.0], IDENTITY), "one width"),
        ((1, 0.5, [0.0, 0.0], IDENTITY[:1]), "2 by 2"),
        ((1, 0.5, [0.0, 0.0], [[1.0, 0.5], [0.0, 1.0]]), "symmetric"),
        ((1, 0.5, [0.0, 0.0], [[1.0, 2.0], [2.0, 1.0]]), "semi-definite"),
    ],
)
def test_invalid_models_are_rejected(spark, second, complaint):
    model_df = spark.createDataFrame(
        [(0, 0.5, [0.0, 0.0], IDENTITY), second], MODEL_SCHEMA
    )
    with pytest.raises(ValueError, match=complaint):
        Mixture.from_table(model_df)


def test_seed_means_round_trip_and_shape_is_validated(spark, tmp_path):
    model_files.write_seed_means(spark, MODEL.means, str(tmp_path))
    seeds = model_files.read_seed_means(spark, str(tmp_path))
    assert (init_from_means(seeds, 2, 2).means == MODEL.means).all()
    for k, width in [(1, 2), (3, 2), (2, 3)]:
        with pytest.raises(ValueError, match="expected"):
            init_from_means(seeds, k, width)


def test_strict_parsing_fails_on_first_malformed_line(spark, data_dir):
    with pytest.raises(Exception, match="bad vector line"):
        vector_plans.parse_vectors(spark, data_dir, strict=True)


def test_every_vector_is_exported_or_quarantined_with_a_reason(
    spark, data_dir, local, output
):
    exported_count = vector_plans.write_vector_text(
        spark, data_dir, str(output)
    ).count()
    reasons = collect_rows(spark.read.parquet(f"{output}/quarantine").select("reason"))
    assert (
        exported_count + len(reasons) == len(local.rows("word_vectors"))
        and (None,) not in reasons
    )


def test_recovery_lists_incomplete_files_and_leaves_weights_null(spark):
    valid_line = f'{{"mean":[1,2],"covariance":{IDENTITY}}}'
    # Simulate one run interrupted mid-line and another that is missing its initial snapshot.
    lines_by_file = {
        (1, "iteration0_params.json"): [valid_line, valid_line],
        (1, "iteration1_params.json"): [valid_line, valid_line[:20]],
        (1, "model_params.json"): [valid_line],
        (2, "model_params.json"): [valid_line],
    }
    rows = [
        (*file_key, *line)
        for file_key, texts in lines_by_file.items()
        for line in enumerate(texts)
    ]
    run_lines_df = spark.createDataFrame(rows, tables.SCHEMAS["run_lines"])
    models_df, incomplete_df = recover_models(run_files.parse_model_lines(run_lines_df))
    expected = [
        (1, "iteration0_params.json", k, None, [1.0, 2.0], IDENTITY) for k in (0, 1)
    ]
    assert_same_rows(models_df, expected)
    assert_same_rows(
        incomplete_df.select("run_id", "file_name"), list(lines_by_file)[1:]
    )


def test_chunked_convergence_report_matches_reference_sql(spark, data_dir, duck):
    log_df = run_files.parse_log_lines(tables.read(spark, data_dir, "run_lines"))
    expected = duck.execute(CONVERGENCE_PER_RUN).fetchall()
    assert_same_rows(convergence_report(log_df, stretch_lines=2), expected)
