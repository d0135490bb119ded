"""DuckDB reference SQL for the two-dimensional queries in ``scores``."""

from topicloom.plans.shared_sql import DENSITY, SCORED_LINES, SCORED_POINTS

POINT_DENSITIES = f"""
WITH {SCORED_POINTS}
SELECT point_id, component, log_density, {DENSITY} AS density FROM densities
"""

POINT_MEMBERSHIPS = f"""
WITH {SCORED_POINTS},
lifted AS (SELECT *, pow(2, -23) + exp(log_term) AS term FROM posteriors)
SELECT point_id, component, if(posterior < 1e-300, 0, posterior) AS posterior,
       term / sum(term) OVER (PARTITION BY point_id) AS floored
FROM lifted
"""

POINT_SOFT_SCORES = f"""
WITH {SCORED_POINTS}
SELECT point_id, word, list({DENSITY} ORDER BY component) AS scores
FROM densities
GROUP BY point_id, word
"""

LIKELIHOOD_PER_CATEGORY = f"""
WITH {SCORED_POINTS}
SELECT category, count(*) AS n_rows, sum(log_likelihood) AS log_likelihood
FROM posteriors
WHERE component = 0
GROUP BY category
"""

FIRST_TOPIC_MEMBERS = rf"""
WITH {SCORED_POINTS}
SELECT word, {DENSITY} AS density
FROM assigned
WHERE component = 0 AND word <> '' AND NOT regexp_matches(word, '[,\r\n]')
"""

LINE_SOFT_SCORES = f"""
WITH {SCORED_LINES}
SELECT word, list({DENSITY} ORDER BY component) AS scores FROM densities GROUP BY point_id, word
"""
