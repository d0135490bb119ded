"""DuckDB SQL reference implementations of the queries in ``runs``."""

from topicloom.plans.shared_sql import DECIMAL_PATTERN, ELLIPSES

_MODEL_LINES = r"""
named AS (
    SELECT *, TRY_CAST(
               regexp_extract(file_name, '^iteration(0|[1-9][0-9]*)_params\.json$', 1) AS INTEGER
           ) AS iteration,
           if(json_valid(line), line, 'null') AS body
    FROM run_lines
    WHERE NOT regexp_full_match(line, ' *')
),
parsed AS (
    SELECT *, TRY_CAST(json_extract(body, '$.mean') AS DOUBLE[]) AS mean,
           TRY_CAST(json_extract(body, '$.covariance') AS DOUBLE[][]) AS covariance
    FROM named
    WHERE iteration IS NOT NULL OR file_name = 'model_params.json'
),
model_lines AS (
    SELECT run_id, file_name, iteration, CAST(line_no AS INTEGER) AS component, mean,
           covariance[1][1] AS xx, covariance[1][2] AS xy, covariance[2][2] AS yy,
           coalesce(
               [len(mean), len(covariance), len(covariance[1]), len(covariance[2])] = [2, 2, 2, 2]
               AND len(list_filter(mean || flatten(covariance), lambda v: isfinite(v))) = 6,
               false
           ) AS good
    FROM parsed
)"""

SNAPSHOT_ELLIPSES = f"""
WITH {_MODEL_LINES},
spreads AS (SELECT * FROM model_lines WHERE good AND iteration IS NOT NULL),{ELLIPSES}
SELECT run_id, iteration, component, mean[1] AS centre_x, mean[2] AS centre_y,
       minor_axis, major_axis, angle
FROM ellipses
"""

LAST_COMPLETE_MODELS = f"""
WITH {_MODEL_LINES},
sizes AS (SELECT run_id, count(*) AS k FROM model_lines WHERE iteration = 0 GROUP BY run_id),
complete AS (
    SELECT run_id, file_name, iteration
    FROM model_lines JOIN sizes USING (run_id)
    GROUP BY run_id, file_name, iteration, k
    HAVING count(*) = k AND bool_and(good AND component BETWEEN 0 AND k - 1)
),
chosen AS (
    SELECT run_id, first(file_name ORDER BY iteration DESC NULLS FIRST) AS file_name
    FROM complete
    GROUP BY run_id
)
SELECT run_id, component, file_name, mean[1] AS mean_x, mean[2] AS mean_y,
       xx AS cov_xx, xy AS cov_xy, yy AS cov_yy
FROM model_lines JOIN chosen USING (run_id, file_name)
"""

CONVERGENCE_PER_RUN = f"""
WITH logged AS (
    SELECT run_id, line_no, TRY_CAST(
               regexp_extract(line, '^Iteration [0-9]+ log_likelihood:({DECIMAL_PATTERN})$', 1) AS DOUBLE
           ) AS v
    FROM run_lines
    WHERE file_name = 'log_likelihoods.txt'
),
series AS (
    SELECT run_id, count(*) AS n, coalesce(list(v ORDER BY line_no) FILTER (isfinite(v)), []) AS vs
    FROM logged
    GROUP BY run_id
)
SELECT run_id, len(vs) AS passes, n - len(vs) AS bad_lines, vs[1] AS first_value,
       vs[-1] AS last_value, vs[-1] - vs[-2] AS last_change,
       len(list_filter(range(2, len(vs) + 1), lambda i: vs[i] < vs[i - 1])) AS falls
FROM series
"""
