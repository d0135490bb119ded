"""End-to-end CLI tests in which each job reads the previous job's output."""

import numpy as np
import pytest

from tests.helpers import assert_same_rows, read_json_lines, read_text_lines
from topicloom.cli import main

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def vectors(tmp_path):
    """Write a header and two 3-D clusters (words a0-a19 and b0-b19), and return the file path."""
    noise = np.random.default_rng(0).normal(size=(20, 3))
    lines = [
        ",".join([f"{prefix}{i}", *map(str, row + offset)])
        for prefix, offset in [("a", 0), ("b", 12)]
        for i, row in enumerate(noise)
    ]
    (tmp_path / "vectors.txt").write_text("\n".join(["word,x,y,z", *lines]))
    return f"{tmp_path}/vectors.txt"


def test_starting_means_word_topics_and_score_pipeline(vectors, tmp_path):
    main(["starting-means", vectors, "2", f"{tmp_path}/start"])
    start_option = f"--start={tmp_path}/start/means"
    main(["word-topics", vectors, "2", "3", "10", f"{tmp_path}/fit", start_option])
    main(["score", vectors, f"{tmp_path}/fit/model", f"{tmp_path}/again"])

    partition_dirs = tmp_path.glob("fit/topics/component=*")
    topics = [{line[0] for line in read_text_lines(path)} for path in partition_dirs]
    assert topics in ([{"a"}, {"b"}], [{"b"}, {"a"}])
    assert len(read_text_lines(tmp_path / "again/scores")) == 40


def test_random_init_with_diagonal_covariances(vectors, tmp_path):
    options = ["--start", "random", "--covariance", "diag"]
    main(["word-topics", vectors, "2", "2", "5", f"{tmp_path}/fit", *options])
    assert all(
        np.count_nonzero(c["covariance"]) == 3
        for c in read_json_lines(tmp_path / "fit/model")
    )


def test_topic_count_selects_model_that_tags_new_stories(spark, vectors, tmp_path):
    main(
        [
            "topic-count",
            vectors,
            "1",
            "3",
            f"{tmp_path}/sweep",
            "--covariance=tied",
            "--passes=9",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/sweep/report").count() == 3
    assert len(read_text_lines(tmp_path / "sweep/topics")) == 40
    means = [
        component["mean"][0] for component in read_json_lines(tmp_path / "sweep/model")
    ]
    assert len(means) == 2

    (tmp_path / "words.txt").write_text("low,12,12,12\nlow,0,0,0\nhigh,12,12,12\n")
    scrapes = [(1, 1, "high"), (1, 2, "Low low high low"), (2, 1, "unknown")]
    schema = "story_id long, scraped_at long, text string"
    spark.createDataFrame(scrapes, schema).write.parquet(f"{tmp_path}/stories")
    paths = ("stories", "words.txt", "sweep/model", "tagged")
    main(["tag-stories", *(f"{tmp_path}/{path}" for path in paths)])
    expected = [(1, 4, 0, np.argsort(means)[::-1], [0.625, 0.375]), (2, 0, 1, [], [])]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/tagged/tags"), expected)


def test_review_runs_and_score_with_saved_model(spark, tmp_path):
    model_json = "".join(
        f'{{"mean":[{x},0],"covariance":[[1,0],[0,1]]}}\n' for x in (0, 2)
    )
    run_dir = tmp_path / "runs/monday"
    run_dir.mkdir(parents=True)
    (run_dir / "model_params.json").write_text(model_json)
    # Simulate a corrupt snapshot whose second line has trailing data after the JSON object.
    (run_dir / "iteration0_params.json").write_text(model_json.strip() + ",null] junk")
    (run_dir / "log_likelihoods.txt").write_text("Iteration 0 log_likelihood:-9\n")
    main(["review-runs", f"{tmp_path}/runs", f"{tmp_path}/review"])

    def read_output(name, *columns):
        return spark.read.parquet(f"{tmp_path}/review/{name}").select(
            "run_id", *columns
        )

    assert_same_rows(
        read_output("models", "mean"), [("monday", [0.0, 0.0]), ("monday", [2.0, 0.0])]
    )
    assert_same_rows(read_output("ellipses", "component"), [("monday", 0)])
    assert_same_rows(read_output("quarantine", "line_no"), [("monday", 1)])
    assert_same_rows(
        read_output("incomplete", "file_name"), [("monday", "iteration0_params.json")]
    )
    assert_same_rows(read_output("convergence"), [("monday",)])

    (tmp_path / "word.txt").write_text("origin,0,0")
    main(
        [
            "score",
            f"{tmp_path}/word.txt",
            f"{run_dir}/model_params.json",
            f"{tmp_path}/scored",
        ]
    )
    (line,) = read_text_lines(tmp_path / "scored/scores")
    assert list(map(float, line.split(",")[1:])) == pytest.approx(
        np.exp([0, -2]) / (2 * np.pi)
    )


def test_import_numbered_runs_and_assign_with_saved_model(spark, vectors, tmp_path):
    model_path = tmp_path / "runs/7/iteration0_params.json"
    model_path.parent.mkdir(parents=True)
    model_path.write_text(
        "".join(f'{{"mean":[{x},0],"covariance":[[1,0],[0,1]]}}\n' for x in (0, 2))
    )
    main(["import-runs", f"{tmp_path}/runs", f"{tmp_path}/imported"])
    history_df = spark.read.parquet(f"{tmp_path}/imported/history")
    assert_same_rows(history_df, [(7, 0, 2, 2, None, None, None)])

    (tmp_path / "word.txt").write_text("east,3,0")
    main(["assign", f"{tmp_path}/word.txt", str(model_path), f"{tmp_path}/assigned"])
    partition_dirs = sorted(tmp_path.glob("assigned/topics/component=*"))
    assert [len(read_text_lines(path)) for path in partition_dirs] == [0, 1]
    with pytest.raises(
        ValueError, match="the model has width 2, but the vectors have 3"
    ):
        main(["assign", vectors, str(model_path), f"{tmp_path}/too-wide"])


def test_non_numeric_count_exits_with_usage_error(vectors, tmp_path):
    with pytest.raises(SystemExit) as exc_info:
        main(["word-topics", vectors, "many", "3", "10", str(tmp_path)])
    assert exc_info.value.code == 2
