"""DuckDB SQL reference implementations of the queries in ``models`` that need no fitting."""

from topicloom.plans.shared_sql import GAUSSIANS, LOG_DENSITY, POINTS, SCORED_POINTS

_SCORED_BY_MODEL = f"""{POINTS},{GAUSSIANS},
terms AS (
    SELECT model_name, point_id, component, {LOG_DENSITY} AS log_density,
           ln(weight) + log_density AS log_term
    FROM points, gaussians
),
scaled AS (SELECT *, max(log_term) OVER (PARTITION BY model_name, point_id) AS top FROM terms),
per_point AS (
    SELECT model_name, point_id, top, CAST(count(*) AS INTEGER) AS k,
           first(component ORDER BY log_density DESC, component) AS densest,
           first(component ORDER BY log_term DESC, component) AS winner,
           top + ln(sum(exp(log_term - top))) AS log_total,
           sum(exp(log_term - top) * log_term) / sum(exp(log_term - top)) AS mean_log_term
    FROM scaled
    GROUP BY model_name, point_id, top
)"""

MODELS_BY_BIC = f"""
WITH {_SCORED_BY_MODEL},
totals AS (
    SELECT model_name, k, count(*) AS n_rows, sum(log_total) AS log_likelihood,
           (6 * k - 1) * ln(count(*)) - 2 * sum(log_total) AS bic
    FROM per_point
    GROUP BY model_name, k
)
SELECT *, CAST(row_number() OVER (ORDER BY bic, model_name) AS INTEGER) AS rank FROM totals
"""

COLLAPSE_DIAGNOSTICS = f"""
WITH {_SCORED_BY_MODEL},
sized AS (SELECT *, count(*) OVER (PARTITION BY model_name, winner) AS won FROM per_point)
SELECT model_name, CAST(k - count(DISTINCT winner) AS INTEGER) AS empty_topics,
       max(won) / count(*) AS largest_share, max(won) / count(*) > 0.5 AS collapsed,
       avg(log_total - mean_log_term) AS mean_entropy,
       count(*) FILTER (top < ln(pow(2, -23))) AS below_floor
FROM sized
GROUP BY model_name, k
"""

NEAREST_CENTRE_AGREEMENT = f"""
WITH {SCORED_POINTS},
choices AS (
    SELECT assigned.component AS densest,
           first(model.component ORDER BY pow(x - mx, 2) + pow(y - my, 2), model.component) AS near
    FROM assigned, model
    GROUP BY point_id, assigned.component
),
counts AS (
    SELECT component, count(*) FILTER (densest = component) AS n_mixture,
           count(*) FILTER (near = component) AS n_nearest,
           count(*) FILTER (densest = component AND near = component) AS n_both
    FROM model LEFT JOIN choices ON component IN (densest, near)
    GROUP BY component
)
SELECT *, n_both / nullif(n_mixture + n_nearest - n_both, 0) AS jaccard FROM counts
"""

TOPIC_MIGRATION = f"""
WITH {_SCORED_BY_MODEL},
moves AS (
    SELECT a.densest AS old_component, b.densest AS new_component, count(*) AS n_rows
    FROM per_point a JOIN per_point b USING (point_id)
    WHERE a.model_name = 'map41_old' AND b.model_name = 'map41'
    GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY old_component) AS share,
       1 = row_number() OVER (
           PARTITION BY old_component ORDER BY n_rows DESC, new_component
       ) AS successor
FROM moves
"""

TOPIC_OVERLAPS = f"""
WITH {SCORED_POINTS},
own AS (SELECT component, sum(posterior * posterior) AS mass FROM posteriors GROUP BY component),
shared AS (
    SELECT a.component AS component_a, b.component AS component_b,
           sum(a.posterior * b.posterior) AS shared_mass
    FROM posteriors a JOIN posteriors b ON a.point_id = b.point_id AND a.component < b.component
    GROUP BY ALL
)
SELECT shared.*, if(least(a.mass, b.mass) < 1e-9, 0, shared_mass / sqrt(a.mass * b.mass)) AS overlap
FROM shared JOIN own a ON a.component = component_a JOIN own b ON b.component = component_b
"""
