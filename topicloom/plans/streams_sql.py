"""DuckDB reference SQL for the output of the ``streams`` queries once all input is processed."""

from topicloom.plans.shared_sql import (
    DENSITY,
    SCORED_LINES,
    SCORED_POINTS,
    SCORED_WORDS,
    STORY_SCORES,
    TOKENS,
)

ASSIGNED_LINES = f"""
WITH {SCORED_LINES}
SELECT file_name, line_no, word, component, {DENSITY} AS density FROM assigned
"""

UPDATED_MAP_MODEL = f"""
WITH {SCORED_POINTS},
means AS (
    SELECT component, sum(posterior) AS mass, avg(posterior) AS share,
           sum(posterior * x) / sum(posterior) AS cx, sum(posterior * y) / sum(posterior) AS cy
    FROM posteriors
    GROUP BY component
),
scatter AS (
    SELECT component, sum(posterior * (x - cx) * (x - cx)) AS sxx,
           sum(posterior * (x - cx) * (y - cy)) AS sxy, sum(posterior * (y - cy) * (y - cy)) AS syy
    FROM posteriors JOIN means USING (component)
    GROUP BY component
)
SELECT component, mass, share AS weight,
       if(mass < 1e-9, mx, cx) AS mean_x, if(mass < 1e-9, my, cy) AS mean_y,
       if(mass < 1e-9, xx, sxx / mass + 1e-6) AS cov_xx, if(mass < 1e-9, xy, sxy / mass) AS cov_xy,
       if(mass < 1e-9, yy, syy / mass + 1e-6) AS cov_yy
FROM model JOIN means USING (component) JOIN scatter USING (component)
"""

LIKELIHOOD_PER_PERIOD = f"""
WITH {SCORED_POINTS},
fits AS (SELECT point_id, log_likelihood FROM posteriors WHERE component = 0),
periods AS (
    SELECT CAST(exported_at AS DATE) - CAST(unnest(range(7)) AS INTEGER) AS period_start,
           log_likelihood
    FROM map_points LEFT JOIN fits USING (point_id)
)
SELECT period_start, count(log_likelihood) AS n_rows, count(*) - count(log_likelihood) AS n_bad,
       avg(log_likelihood) AS mean_log_likelihood,
       count(*) FILTER (log_likelihood < ln(pow(2, -23))) AS n_unexplained
FROM periods
GROUP BY period_start
"""

LATEST_STORY_TAGS = f"""
WITH {STORY_SCORES}
SELECT story_id, rank, component, score, scraped_at FROM tags
"""

DAILY_MENTIONS = f"""
WITH {SCORED_WORDS},
scrapes AS (SELECT DISTINCT story_id, scraped_at, text FROM stories),
tokens AS (SELECT story_id, scraped_at, {TOKENS} AS word FROM scrapes)
SELECT CAST(scraped_at AS DATE) AS day, component, count(*) AS mentions,
       count(DISTINCT (story_id, scraped_at)) AS n_scrapes
FROM tokens JOIN assigned USING (word)
GROUP BY 1, 2
"""
