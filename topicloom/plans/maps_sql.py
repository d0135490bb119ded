"""DuckDB SQL reference implementations of the plotting queries in ``maps``."""

from topicloom.plans.shared_sql import ELLIPSES, SCORED_POINTS

MEMBER_ELLIPSES = f"""
WITH {SCORED_POINTS},
spreads AS (
    SELECT component, count(*) AS n_rows, avg(x) AS centre_x, avg(y) AS centre_y,
           var_pop(x) AS xx, covar_pop(x, y) AS xy, var_pop(y) AS yy
    FROM assigned
    GROUP BY component
),{ELLIPSES}
SELECT component, n_rows, centre_x, centre_y, minor_axis, major_axis, angle FROM ellipses
"""

GRID_CELLS = f"""
WITH {SCORED_POINTS},
counts AS (
    SELECT CAST(least(greatest(floor(x), -41), 40) AS INTEGER) AS cell_x,
           CAST(least(greatest(floor(y), -41), 40) AS INTEGER) AS cell_y, component, count(*) AS n
    FROM assigned
    GROUP BY ALL
)
SELECT cell_x, cell_y, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS INTEGER) AS n_topics,
       first(component ORDER BY n DESC, component) AS component, max(n) / sum(n) AS share
FROM counts
GROUP BY cell_x, cell_y
"""
