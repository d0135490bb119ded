"""DuckDB reference SQL for the exact two-dimensional queries in ``words``."""

from topicloom.plans.shared_sql import SCORED_POINTS, SCORED_WORDS

TOP_WORDS = f"""
WITH {SCORED_WORDS}
SELECT component, CAST(row_number() OVER (
           PARTITION BY component ORDER BY round(log_density, 9) DESC, word
       ) AS INTEGER) AS rank, word, log_density
FROM assigned
QUALIFY rank <= 10
"""

MULTI_TOPIC_WORDS = f"""
WITH {SCORED_POINTS},
topics AS (
    SELECT word, component, avg(posterior) AS membership, count(*) AS n_points
    FROM posteriors
    WHERE word <> ''
    GROUP BY ALL
    HAVING round(avg(posterior), 9) >= 0.2
)
SELECT word, component, membership,
       CAST(count(*) OVER (PARTITION BY word) AS INTEGER) AS n_topics, n_points
FROM topics
QUALIFY n_topics > 1
"""

CURRENT_WORD_TOPICS = f"""
WITH {SCORED_WORDS}
SELECT word, point_id, exported_at, component, log_density FROM assigned
"""
