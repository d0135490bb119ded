"""Small test tables with many edge cases. All words, sites and malformed lines are synthetic."""

import json
import math
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
WORDS = ["".join(parts) for parts in product("bdklmrst", "aeiou", "nvzжラ", ["", "é"])]
EDGE_CASE_WORDS = [
    None,
    "",
    " pad ",
    "Ban",
    "be\u0301n",
    'qu"ote',
    "a,b",
    "l\nf",
    "cr\r",
    "w" * 400,
]
CATEGORIES = ["technology", "technology", "sport", "Sport", "world", None]
INVALID_NUMBERS = [
    "nan",
    "inf",
    "-Infinity",
    "1e999",
    "None",
    "1.2.5",
    "",
    "1d",
    "0x1p3",
    "\t1",
    "1 2",
]
VALID_NUMBERS = ["+1.5E+01", " 2.5 ", ".5", "3.", "-0", "1e-999"]


def write_test_tables(output_dir: str) -> None:
    rng = np.random.default_rng(7)
    centres = rng.uniform(-35, 35, (41, 2))
    wide_centres = rng.normal(0, 0.9, (41, 100))
    tables = {
        "stories": _make_stories(rng),
        "map_points": _make_map_points(rng, centres),
        "word_vectors": _make_word_vectors(rng, wide_centres),
        "layout_lines": _make_vector_lines(rng, centres, 900, spread=2.0),
        "vector_lines": _make_vector_lines(rng, wide_centres[:12], 240, spread=0.8),
        "run_lines": _make_run_lines(rng),
        "centre_lines": _make_centre_lines(centres + 1),
        "mixtures": _make_mixtures(rng, centres, wide_centres),
        "embeddings": _make_embeddings(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")


def _random_timestamps(rng, count):
    """Sample timestamps from one quarter, on the hour so that some tie, skipping its third week."""
    hours = rng.choice([*range(11 * 24), *range(20 * 24, 90 * 24)], count)
    return [datetime(2025, 1, 1) + timedelta(hours=int(hour)) for hour in hours]


def _random_choices(rng, values, count):
    return [values[i] for i in rng.integers(len(values), size=count)]


def _sample_around_centres(rng, centres, count, spread):
    noise = rng.normal(0, spread, (count, centres.shape[1]))
    return centres[rng.integers(len(centres), size=count)] + noise


def _make_map_points(rng, centres):
    edge_cases = [
        (NAN, 1.0),
        (None, 2.0),
        (INF, 0.0),
        (1.0, -INF),
        (0, 0),
        (0, 0),
        (250.0, -300.0),
    ]
    points = [
        *_sample_around_centres(rng, centres[:40], 1500, 2.0).tolist(),
        *edge_cases,
    ]
    points += _sample_around_centres(
        rng, centres[:1], len(EDGE_CASE_WORDS), 0.1
    ).tolist()
    words = [
        *_random_choices(rng, WORDS[:330] + ["ban"] * 160, 1500 + len(edge_cases)),
        *EDGE_CASE_WORDS,
    ]
    return pa.table(
        {
            "point_id": rng.permutation(len(points)) * 3 - 20,
            "category": [*_random_choices(rng, CATEGORIES, len(points) - 1), "lonely"],
            "word": words,
            "x": [x for x, _ in points],
            "y": [y for _, y in points],
            "exported_at": _random_timestamps(rng, len(points)),
        }
    )


def _make_word_vectors(rng, centres):
    vectors = _sample_around_centres(rng, centres[:39], 330, 0.8).tolist()
    ones = [1.0] * 99
    vectors += [
        None,
        [],
        [1.0],
        [0.0] * 50,
        [1.0] * 101,
        [*ones, None],
        [*ones, NAN],
        [INF, *ones],
    ]
    vectors += [
        [0.0] * 100,
        [0.0] * 100,
        vectors[0],
        [4 * value for value in vectors[1]],
    ]
    return pa.table(
        {
            "vector_id": rng.permutation(len(vectors)) + 2**40,
            "category": _random_choices(rng, CATEGORIES, len(vectors)),
            "word": [
                *EDGE_CASE_WORDS,
                *_random_choices(rng, WORDS, len(vectors) - len(EDGE_CASE_WORDS)),
            ],
            "features": pa.array(vectors, pa.list_(pa.float32())),
            "exported_at": _random_timestamps(rng, len(vectors)),
        }
    )


def _make_vector_lines(rng, centres, count, spread):
    width = centres.shape[1]
    words = [" pad ", '"quoted"', "Ban", "  ", *_random_choices(rng, WORDS, count - 4)]
    vectors = _sample_around_centres(rng, centres, count, spread).round(4).tolist()
    lines = [
        ",".join([word, *map(str, vector)]) for word, vector in zip(words, vectors)
    ]
    padding = ",0.25" * (width - 1)
    lines += [f"odd,{number}{padding}" for number in INVALID_NUMBERS + VALID_NUMBERS]
    lines += [
        "",
        "   ",
        "\t",
        "bare",
        f",1{padding}",
        f"trail,1{padding},",
        f"in,side,1{padding}",
        lines[5],
    ]
    lines += ["word," + ",".join(f"v{i}" for i in range(width))]
    lines += [f"end{padding},1\u2028", f"cut{padding}"]
    order = rng.permutation(len(lines))
    return pa.table(
        {
            "file_name": [f"desk_{i % 3}.txt" for i in order],
            "line_no": order // 3,
            "category": ["technology"] * len(lines),
            "line": lines,
        }
    )


def _make_centre_lines(means):
    lines = [json.dumps({f"mean_{k}": mean}) for k, mean in enumerate(means.tolist())]
    return pa.table({"line_no": range(len(lines)), "line": lines})[::-1]


def _make_stories(rng):
    def make_text(length):
        topic_offset = int(rng.integers(10)) * 40
        words = _random_choices(
            rng, WORDS[topic_offset : topic_offset + 40] + ["ban"] * 10, length
        )
        separators = _random_choices(
            rng, [" ", " ", ", ", "\n", "-3", "\u0301", "\xa0"], length
        )
        return "".join(
            w.upper() + sep if sep == "\n" else w + sep
            for w, sep in zip(words, separators)
        )

    texts = [make_text(int(length)) for length in rng.integers(5, 120, 90)]
    texts += [None, "", "123 … 4", "nothing known here", "Ban"]
    texts += [texts[0], texts[0].upper(), make_text(2500)]
    sites = _random_choices(
        rng, ["a.example", "a.example", "b.example", "A.example", None], len(texts)
    )
    sites[90], sites[91] = "silent.example", "silent.example"
    rows = [
        {
            "story_id": story_id,
            "site": site,
            "category": "world",
            "published_at": None if story_id % 17 == 3 else timestamp,
            "scraped_at": timestamp + timedelta(hours=2),
            "text": body,
        }
        for story_id, (site, timestamp, body) in enumerate(
            zip(sites, _random_timestamps(rng, len(texts)), texts)
        )
    ]
    for story_id in range(1, 31):
        rescraped_at = rows[story_id]["scraped_at"] + timedelta(days=35)
        body = [make_text(40), None, rows[story_id]["text"]][story_id % 3]
        rows.append({**rows[story_id], "scraped_at": rescraped_at, "text": body})
    rows += rows[:6] + rows[-6:] + [rows[40]] * 20
    return pa.Table.from_pylist([rows[i] for i in rng.permutation(len(rows))])


def _make_run_lines(rng):
    def make_gaussian_line(covariance=None):
        factor = rng.normal(size=(2, 2))
        covariance = covariance or (factor @ factor.T).round(4).tolist()
        return json.dumps(
            {"mean": rng.normal(size=2).tolist(), "covariance": covariance}
        )

    def make_model_lines(k):
        return [make_gaussian_line() for _ in range(k)]

    edge_case_covariances = [
        [[2, 0], [0, 2]],
        [[1, -0.0], [-0.0, 4]],
        [[1, 2], [2, 4]],
        [[-1, 0], [0, -2]],
    ]
    malformed_lines = [
        make_gaussian_line()[:-1],
        make_gaussian_line() + "x",
        make_gaussian_line() + make_gaussian_line(),
        f"[{make_gaussian_line()}]",
        make_gaussian_line().replace('"', "'"),
        make_gaussian_line([[NAN, 0], [0, 1]]),
        make_gaussian_line([[1, 0], [None, 1]]),
        make_gaussian_line([[1, 0, 0], [0, 1, 0]]),
        make_gaussian_line([[1, 0]]),
        '{"mean":[1e999,0],"covariance":[[1,0],[0,1]]}',
        '{"mean":[1,2]}',
        '{"mean":[1,2],"covariance":[[1,0],[0,1]]},null] junk',
        '{"mean":[1,2],"covariance":[[1,0],[0,1]]},{"seal":""}]',
        "null",
    ]
    log_likelihoods = [-9, -7.5, "nan", -8, "-7e0", -7]
    log_lines = [
        f"Iteration {i} log_likelihood:{value}"
        for i, value in enumerate(log_likelihoods)
    ]
    lines_by_file = {
        (1, "iteration0_params.json"): [
            make_gaussian_line(cov) for cov in edge_case_covariances
        ],
        (1, "model_params.json"): [
            *make_model_lines(3),
            make_gaussian_line([[3, 1], [-5, 2]]),
            "  ",
        ],
        (1, "log_likelihoods.txt"): [
            *log_lines,
            "",
            "iteration 7 log_likelihood:-1",
            "Iteration 8 log_",
        ],
        (2, "iteration0_params.json"): make_model_lines(2),
        (2, "iteration9_params.json"): make_model_lines(2),
        (2, "iteration10_params.json"): make_model_lines(2),
        (2, "iteration11_params.json"): [
            make_gaussian_line(),
            "",
            make_gaussian_line(),
        ],
        (2, "iteration012_params.json"): make_model_lines(2),
        (2, "model_params.json"): make_model_lines(1),
        (2, "log_likelihoods.txt"): log_lines[:1],
        (3, "iteration0_params.json"): malformed_lines,
        (3, "log_likelihoods.txt"): [log_lines[2], "Iteration 1 log_likelihood:1e999"],
        (4, "model_params.json"): make_model_lines(3),
        (5, "iteration0_params.json"): [make_gaussian_line(), malformed_lines[0]],
        (5, "iteration1_params.json"): make_model_lines(2),
        (5, "notes.txt"): make_model_lines(2),
    }
    return pa.Table.from_pylist(
        [
            {"run_id": run_id, "file_name": file_name, "line_no": line_no, "line": line}
            for (run_id, file_name), lines in lines_by_file.items()
            for line_no, line in enumerate(lines)
        ]
    )


def _make_mixtures(rng, centres, wide_centres):
    def make_covariances(ranks, width, scale, ridge):
        factors = [rng.normal(0, scale, (width, rank)) for rank in ranks]
        return [factor @ factor.T + ridge * np.eye(width) for factor in factors]

    def make_2d_params(means):
        return means, make_covariances([2] * len(means), 2, 1.2, 1.5)

    models = {
        "map41": make_2d_params(np.vstack([centres[:40], [[-900.0, 900.0]]])),
        "map41_old": make_2d_params(centres[::-1] + 1),
        "map41_collapsed": (centres / 50, make_covariances([2] * 41, 2, 1.0, 400.0)),
        "map5": make_2d_params(centres[:5]),
        "map15": make_2d_params(centres[:15]),
        "map100": make_2d_params(rng.uniform(-35, 35, (100, 2))),
        "wide41": (wide_centres, make_covariances([3] * 41, 100, 0.2, 0.6)),
        "wide_singular": (
            wide_centres[:4],
            make_covariances([12, 40, 99, 130], 100, 0.3, 0.0),
        ),
    }
    rows = []
    for name, (means, covariances) in models.items():
        weights = rng.dirichlet(np.full(len(means), 5.0))
        for k, (weight, mean, covariance) in enumerate(
            zip(weights, means, covariances)
        ):
            rows.append(
                (
                    len(rows),
                    name,
                    np.int32(k),
                    weight,
                    mean.tolist(),
                    covariance.tolist(),
                )
            )
    column_names = [
        "gaussian_id",
        "model_name",
        "component",
        "weight",
        "mean",
        "covariance",
    ]
    return pa.table(list(map(list, zip(*reversed(rows)))), names=column_names)


def _make_embeddings(rng):
    clusters = rng.integers(3, size=120)
    vectors = (
        rng.normal(size=(3, 12))[clusters] + rng.normal(0, 1.5, (120, 12))
    ).tolist()
    vectors += [None, [], [1.0] * 5, [NAN] * 12, [None] + [1.0] * 11]
    labels = [
        None if i % 9 == 0 else [-2, 4, 30][cluster]
        for i, cluster in enumerate(clusters)
    ]
    return pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "label": pa.array([*labels, 4, 4, 77, 78, None], pa.int32()),
        }
    )
