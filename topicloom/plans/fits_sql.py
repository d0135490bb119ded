"""DuckDB SQL reference implementations of the single-pass queries in ``fits``."""

from topicloom.plans.shared_sql import SCORED_POINTS, VECTORS

FLOORED_MOMENTS = f"""
WITH {SCORED_POINTS},
lifted AS (SELECT *, pow(2, -23) + weight * exp(log_density) AS term FROM densities),
totals AS (SELECT *, sum(term) OVER (PARTITION BY point_id) AS total FROM lifted),
shares AS (SELECT *, term / total AS r FROM totals)
SELECT component, sum(r) AS mass, sum(r * x) AS sum_x, sum(r * y) AS sum_y,
       sum(r * x * x) AS sum_xx, sum(r * x * y) AS sum_xy, sum(r * y * y) AS sum_yy,
       sum(ln(total)) AS log_likelihood
FROM shares
GROUP BY component
"""

DIAGONAL_UPDATE = f"""
WITH {VECTORS},
cells AS (SELECT vector_id, unnest(range(100)) AS dim, unnest(features) AS v FROM vectors),
start AS (
    SELECT component, weight, dim, mean[dim + 1] AS mu, covariance[dim + 1][dim + 1] AS s2
    FROM (SELECT *, unnest(range(100)) AS dim FROM mixtures WHERE model_name = 'wide41')
),
terms AS (
    SELECT vector_id, component,
           ln(weight) - 0.5 * sum(ln(2 * pi() * s2) + (v - mu) * (v - mu) / s2) AS log_term
    FROM cells JOIN start USING (dim)
    GROUP BY vector_id, component, weight
),
scaled AS (
    SELECT *, exp(log_term - max(log_term) OVER (PARTITION BY vector_id)) AS term FROM terms
),
shares AS (SELECT *, term / sum(term) OVER (PARTITION BY vector_id) AS r FROM scaled),
sums AS (
    SELECT component, dim, avg(r) AS share, sum(r) AS mass, sum(r * v) AS s1, sum(r * v * v) AS sq
    FROM shares JOIN cells USING (vector_id)
    GROUP BY ALL
)
SELECT component, CAST(dim AS INTEGER) AS dim, share AS weight,
       if(mass < 1e-9, mu, s1 / mass) AS mean,
       if(mass < 1e-9, s2, sq / mass - pow(s1 / mass, 2) + 1e-6) AS variance
FROM sums JOIN start USING (component, dim)
"""
