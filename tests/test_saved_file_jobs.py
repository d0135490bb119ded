"""Test jobs that read saved models, vector files and run folders against a brute-force reference."""

import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    read_json_lines,
    make_points_df,
    read_text_lines,
)
from topicloom.mixture import Mixture
from topicloom.operators import tagging
from topicloom.plans import models, runs, stories
from topicloom.sources.run_files import write_run_folders
from topicloom.sources.tables import SCHEMAS, table_path


def get_run_files(local):
    files = defaultdict(dict)
    for row in sorted(local.rows("run_lines"), key=lambda row: row["line_no"]):
        files[row["run_id"], row["file_name"]][row["line_no"]] = row["line"]
    return dict(files)


def gaussian(line):
    """Parse a model line into its mean and covariance, or return None if it is invalid."""
    try:
        record = json.loads(line)
        (x, y), ((xx, xy), (yx, yy)) = record["mean"], record["covariance"]
    except (ValueError, TypeError, KeyError):
        return None
    return (
        ([x, y], [[xx, xy], [xy, yy]])
        if brute_force.all_finite([x, y, xx, xy, yx, yy])
        else None
    )


def read_topic_sizes(output):
    topic_dirs = (output / "topics").glob("component=*")
    return {
        int(path.name.split("=")[1]): len(read_text_lines(path)) for path in topic_dirs
    }


def test_tags_every_story_by_mean_word_posteriors(spark, data_dir, local, output):
    posteriors, _ = brute_force.posteriors(local.layout.matrix, local.model("map41"))
    posteriors_by_word = defaultdict(list)
    for word, posterior in zip(local.layout["word"], posteriors):
        posteriors_by_word[word].append(posterior)
    lexicon = {
        word: np.mean(values, axis=0) for word, values in posteriors_by_word.items()
    }
    expected = []
    for story_id, words in local.stories.items():
        matched = [lexicon[word] for word in words if word in lexicon]
        scores = np.mean(matched, axis=0) if matched else np.empty(0)
        top_topics = np.argsort(-scores.round(9), kind="stable")[:3]
        expected.append(
            (
                story_id,
                len(matched),
                len(words) - len(matched),
                top_topics,
                scores[top_topics],
            )
        )

    assert_same_rows(
        stories.tag_new_stories_job(spark, data_dir, str(output)), expected
    )
    assert_same_rows(spark.read.parquet(f"{output}/tags"), expected)
    n_invalid = len(local.rows("layout_lines")) - len(posteriors)
    assert spark.read.parquet(f"{output}/lines/status=quarantine").count() == n_invalid


@pytest.mark.parametrize("k, broadcast_bytes", [(2, 2**20), (70, 0)])
def test_untagged_stories_are_retained_for_any_topic_count_and_join_strategy(
    spark, k, broadcast_bytes
):
    model = Mixture.from_means(100.0 * np.arange(k)[:, None], 1.0)
    vectors_df = make_points_df(spark, [[0], [100], [100], [100]], word=["a"] * 4)
    lexicon = tagging.build_averaged_lexicon(
        vectors_df, model, broadcast_bytes=broadcast_bytes
    )
    stories_df = spark.createDataFrame(
        enumerate(["A b a", "b", "", None]), "story_id long, text string"
    )
    untagged_rows = [(1, 0, 1, [], []), (2, 0, 0, [], []), (3, 0, 0, [], [])]
    tags_df = tagging.tag_all_stories(stories_df, lexicon, n=2)
    assert_same_rows(tags_df, [(0, 2, 1, [1, 0], [0.75, 0.25]), *untagged_rows])


def test_choose_topics_job_writes_model_with_lowest_bic(spark, data_dir, local, output):
    points = local.layout.matrix
    rows_by_k = defaultdict(list)
    for row in sorted(models.choose_topics_job(spark, data_dir, str(output)).collect()):
        rows_by_k[row.k].append(row)
    assert list(rows_by_k) == list(range(2, 101))
    best_k = min(rows_by_k, key=lambda k: rows_by_k[k][0].bic)
    for k, rows in rows_by_k.items():
        model = brute_force.Model(
            np.array([row.weight for row in rows]),
            np.array([[row.mean_x, row.mean_y] for row in rows]),
            np.array(
                [[[row.cov_xx, row.cov_xy], [row.cov_xy, row.cov_yy]] for row in rows]
            ),
        )
        assert model.weights @ model.means == pytest.approx(
            points.mean(axis=0), abs=1e-6
        )
        log_likelihood = brute_force.log_likelihood(points, model)
        bic, sizes = (6 * k - 1) * math.log(len(points)) - 2 * log_likelihood, [
            None
        ] * k
        if k == best_k:
            sizes = np.bincount(
                brute_force.log_densities(points, model).argmax(1), minlength=k
            )
            assert read_topic_sizes(output) == dict(enumerate(sizes))
            saved_model = brute_force.to_model(read_json_lines(output / "model"))
            assert all(map(np.allclose, saved_model, model))
            assert log_likelihood > brute_force.log_likelihood(
                points, brute_force.fit_single_gaussian(points)
            )
        expected = [(c, len(points), bic, k == best_k, sizes[c]) for c in range(k)]
        assert_same_rows([(row.component, *row[-4:]) for row in rows], expected)
    assert spark.read.parquet(f"{output}/report").count() == len(rows_by_k)
    assert Counter(line.count(",") for line in read_text_lines(output / "scores")) == {
        best_k: len(points)
    }


def test_legacy_scoring_uses_latest_completed_run(spark, data_dir, local, output):
    files = {
        key: {line_no: line for line_no, line in lines.items() if line.strip(" ")}
        for key, lines in get_run_files(local).items()
    }

    def is_completed(run_id):
        k = len(files.get((run_id, "iteration0_params.json"), {}))
        final_lines = files.get((run_id, "model_params.json"), {})
        return (
            k
            and list(final_lines) == list(range(k))
            and all(map(gaussian, final_lines.values()))
        )

    latest_run_id = max(run_id for run_id, _ in files if is_completed(run_id))
    lines = list(files[latest_run_id, "model_params.json"].values())
    model = brute_force.Model(None, *map(np.array, zip(*map(gaussian, lines))))
    log_densities = brute_force.log_densities(
        local.layout.matrix, model, brute_force.EIGENVALUE_CUTOFF
    )
    expected = [
        (
            row["file_name"],
            row["line_no"],
            row["word"],
            latest_run_id,
            values.argmax(),
            values.max(),
        )
        for row, values in zip(local.layout.rows, log_densities)
    ]
    assert_same_rows(
        runs.score_legacy_model_job(spark, data_dir, str(output)), expected
    )
    assert (output / "model_params.json").read_text().splitlines() == lines
    sizes = np.bincount(log_densities.argmax(axis=1), minlength=len(lines))
    assert read_topic_sizes(output) == dict(enumerate(sizes))
    widths = Counter(line.count(",") for line in read_text_lines(output / "scores"))
    assert widths == {len(lines): len(expected)}


def test_import_run_folders_preserves_every_line(spark, data_dir, local, output):
    snapshot_pattern = re.compile(r"iteration(0|[1-9][0-9]{0,8})_params\.json")
    files = {
        (run_id, name): list(lines.values())
        for (run_id, name), lines in get_run_files(local).items()
        if snapshot_pattern.fullmatch(name)
        or name in ("model_params.json", "log_likelihoods.txt")
    }
    expected = []
    for (run_id, name), lines in files.items():
        if not (match := snapshot_pattern.fullmatch(name)):
            continue
        i, current = int(match[1]), list(map(gaussian, lines))
        previous = map(
            gaussian, files.get((run_id, f"iteration{i - 1}_params.json"), [])
        )
        max_shift = max(
            (math.dist(a[0], b[0]) for a, b in zip(previous, current) if a and b),
            default=None,
        )
        log_likelihood = None
        for line in files.get((run_id, "log_likelihoods.txt"), []):
            label, values = brute_force.parse_line(line.replace(":", ","), 1) or (
                None,
                None,
            )
            log_likelihood = (
                values[0]
                if label == f"Iteration {i} log_likelihood"
                else log_likelihood
            )
        first_invalid = current.index(None) if None in current else None
        expected.append(
            (
                run_id,
                i,
                len(current),
                len(current) - current.count(None),
                first_invalid,
                log_likelihood,
                max_shift,
            )
        )

    assert_same_rows(
        runs.import_run_folders_job(spark, data_dir, str(output)), expected
    )
    assert_same_rows(spark.read.parquet(f"{output}/history"), expected)
    rows = [
        (*key, line_no, line)
        for key, lines in files.items()
        for line_no, line in enumerate(lines)
    ]
    assert_same_rows(spark.read.parquet(f"{output}/run_lines.parquet"), rows)
    invalid_rows = [
        row for row in rows if row[1].endswith(".json") and not gaussian(row[3])
    ]
    assert_same_rows(spark.read.parquet(f"{output}/quarantine"), invalid_rows)
    assert_same_rows(
        *(runs.run_convergence_report(spark, str(path)) for path in (output, data_dir))
    )


def test_history_skips_gaps_and_uses_last_valid_log_line(spark, tmp_path):
    def make_model_line(x, y):
        return json.dumps({"mean": [x, y], "covariance": [[1, 0], [0, 1]]})

    # Synthetic input: a run with a blank line, a missing snapshot and a repeated iteration.
    log_entries = [(1, -9), (1, -8), (1, "nan"), ("03", -1)]
    files = {
        "iteration0_params.json": [make_model_line(0, 0), "", make_model_line(1, 1)],
        "iteration1_params.json": [
            make_model_line(3, 4),
            make_model_line(90, 90),
            make_model_line(1, 2),
        ],
        "iteration3_params.json": [make_model_line(7, 7)],
        "iteration1000000000_params.json": [make_model_line(0, 0)],
        "log_likelihoods.txt": [
            f"Iteration {i} log_likelihood:{value}" for i, value in log_entries
        ],
    }
    rows = [
        (-1, name, 2 * n, line) for name in files for n, line in enumerate(files[name])
    ]
    lines_df = spark.createDataFrame(rows[::-1], SCHEMAS["run_lines"])
    lines_df.write.parquet(table_path(str(tmp_path), "run_lines"))
    expected = [
        (-1, 0, 3, 2, 1, None, None),
        (-1, 1, 3, 3, None, -8.0, 5.0),
        (-1, 3, 1, 1, None, None, None),
    ]
    assert_same_rows(runs.import_run_folders_job(spark, str(tmp_path)), expected)
    with pytest.raises(FileExistsError):
        write_run_folders(lines_df, str(tmp_path))
