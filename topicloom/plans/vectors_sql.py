"""DuckDB reference SQL for the queries in ``vectors``."""

from topicloom.plans.shared_sql import VALIDATED_LINES, VECTORS

LAYOUT_VECTORS = f"""
WITH {VALIDATED_LINES}
SELECT word, features FROM checked_lines WHERE width = 2 AND kind = 'good'
"""

PARSED_VECTORS = f"""
WITH {VALIDATED_LINES}
SELECT file_name, line_no, word, features FROM checked_lines WHERE width = 100 AND kind = 'good'
"""

LINE_COUNTS_PER_FILE = f"""
WITH {VALIDATED_LINES},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY width, file_name, kind, word) AS uses FROM checked_lines
)
SELECT width, file_name, count(*) AS n_lines,
       count(*) FILTER (kind = 'blank') AS blank,
       count(*) FILTER (kind = 'wrong_width') AS wrong_width,
       count(*) FILTER (kind = 'no_word') AS no_word,
       count(*) FILTER (kind = 'bad_number') AS bad_number,
       count(*) FILTER (kind = 'good') AS good,
       count(DISTINCT word) FILTER (kind = 'good' AND uses > 1) AS repeated_words
FROM counted
GROUP BY ALL
"""

EXPORTABLE_VECTORS = rf"""
WITH {VECTORS}
SELECT word, CAST(features AS FLOAT[]) AS features
FROM vectors
WHERE word <> '' AND NOT regexp_matches(word, '[,\r\n]')
"""

FIRST_TWO_FEATURES = f"""
WITH {VECTORS}
SELECT features[1:2] AS features FROM vectors
"""

UNIT_VECTORS = f"""
WITH {VECTORS},
measured AS (SELECT *, sqrt(list_dot_product(features, features)) AS norm FROM vectors)
SELECT vector_id, word, norm,
       list_transform(features, lambda v: v / if(norm > 0, norm, 1)) AS features
FROM measured
"""

SHAPES_PER_CATEGORY = """
SELECT category, CAST(coalesce(len(features), -1) AS INTEGER) AS width, count(*) AS n_rows,
       count(*) FILTER (
           len(list_filter(features, lambda v: isfinite(v))) < len(features)
       ) AS n_not_finite,
       count(*) FILTER (
           len(features) > 0 AND len(list_filter(features, lambda v: v = 0)) = len(features)
       ) AS n_zero,
       count(DISTINCT word) AS n_words
FROM word_vectors
GROUP BY 1, 2
"""

MEANS_AND_VARIANCES = f"""
WITH {VECTORS},
cells AS (SELECT category, unnest(range(100)) AS dim, unnest(features) AS v FROM vectors)
SELECT category, CAST(dim AS INTEGER) AS dim, count(*) AS n_rows, avg(v) AS mean,
       var_pop(v) AS variance
FROM cells
GROUP BY 1, 2
"""
