"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

POINTS = """
points AS (SELECT * FROM map_points WHERE isfinite(x) AND isfinite(y))"""

VECTORS = """
vectors AS (
    SELECT * REPLACE (CAST(features AS DOUBLE[]) AS features)
    FROM word_vectors
    WHERE len(features) = 100 AND len(list_filter(features, lambda v: isfinite(v))) = 100
)"""

GAUSSIANS = """
gaussians AS (
    SELECT model_name, component, weight, mean[1] AS mx, mean[2] AS my,
           covariance[1][1] AS xx, covariance[1][2] AS xy, covariance[2][2] AS yy
    FROM mixtures
    WHERE len(mean) = 2
),
model AS (SELECT * FROM gaussians WHERE model_name = 'map41')"""

# Log-density of the point (x, y) under one component from the `gaussians` CTE.
LOG_DENSITY = """-0.5 * (
    2 * ln(2 * pi()) + ln(xx * yy - xy * xy)
    + (yy * (x - mx) * (x - mx) - 2 * xy * (x - mx) * (y - my) + xx * (y - my) * (y - my))
      / (xx * yy - xy * xy)
)"""

DENSITY = "CASE WHEN log_density >= ln(1e-300) THEN exp(log_density) ELSE 0 END"

DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

# Scores a `points` CTE with the map model. Requires point_id to be a unique key.
SCORING = f"""{GAUSSIANS},
densities AS (
    SELECT points.*, component, weight, {LOG_DENSITY} AS log_density FROM points, model
),
assigned AS (
    SELECT * FROM densities
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY log_density DESC, component) = 1
),
terms AS (
    SELECT *, ln(weight) + log_density AS log_term,
           max(ln(weight) + log_density) OVER (PARTITION BY point_id) AS top
    FROM densities
),
posteriors AS (
    SELECT *,
           exp(log_term - top) / sum(exp(log_term - top)) OVER (PARTITION BY point_id) AS posterior,
           top + ln(sum(exp(log_term - top)) OVER (PARTITION BY point_id)) AS log_likelihood
    FROM terms
)"""

SCORED_POINTS = f"{POINTS},{SCORING}"

SCORED_WORDS = f"""
points AS (
    SELECT * FROM map_points
    WHERE isfinite(x) AND isfinite(y) AND word <> ''
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY exported_at DESC, point_id DESC) = 1
),{SCORING}"""

VALIDATED_LINES = f"""
split_lines AS (
    SELECT 2 AS width, *, string_split(line, ',') AS fields FROM layout_lines
    UNION ALL
    SELECT 100, *, string_split(line, ',') FROM vector_lines
),
checked_lines AS (
    SELECT width, file_name, line_no, fields[1] AS word,
           list_transform(fields[2:], lambda f: TRY_CAST(f AS DOUBLE)) AS features,
           CASE
               WHEN regexp_full_match(line, ' *') THEN 'blank'
               WHEN len(fields) <> width + 1 THEN 'wrong_width'
               WHEN fields[1] = '' THEN 'no_word'
               WHEN len(list_filter(fields[2:], lambda f:
                   regexp_full_match(f, '{DECIMAL_PATTERN}') AND isfinite(TRY_CAST(f AS DOUBLE))
               )) < width THEN 'bad_number'
               ELSE 'good'
           END AS kind
    FROM split_lines
)"""

SCORED_LINES = f"""{VALIDATED_LINES},
points AS (
    SELECT line_no || ':' || file_name AS point_id, file_name, line_no, word,
           features[1] AS x, features[2] AS y
    FROM checked_lines
    WHERE width = 2 AND kind = 'good'
),{SCORING}"""

TOKENS = r"unnest(regexp_extract_all(lower(text), '\p{L}+'))"

STORY_TOKENS = f"""
latest AS (
    SELECT * FROM stories
    QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY scraped_at DESC) = 1
),
tokens AS (SELECT story_id, site, published_at, scraped_at, {TOKENS} AS word FROM latest)"""

STORY_SCORES = f"""{SCORED_WORDS},{STORY_TOKENS},
scores AS (
    SELECT story_id, site, published_at, scraped_at, component,
           avg(posterior) AS score, count(*) AS known_tokens
    FROM tokens JOIN posteriors USING (word)
    GROUP BY ALL
),
tags AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY story_id ORDER BY round(score, 9) DESC, component
    ) AS INTEGER) AS rank
    FROM scores
    QUALIFY rank <= 3
)"""

# Adds ellipse axes and angle to a `spreads` CTE with covariance columns xx, xy and yy.
ELLIPSES = """
eigenvalues AS (
    SELECT *, (xx + yy - sqrt(pow(xx - yy, 2) + 4 * xy * xy)) / 2 AS smaller,
           greatest((xx + yy + sqrt(pow(xx - yy, 2) + 4 * xy * xy)) / 2, 0) AS larger,
           degrees(atan2(2 * xy, xx - yy)) / 2 AS tilt
    FROM spreads
),
ellipses AS (
    SELECT *,
           2 * sqrt(2 * if(smaller > 1e6 * pow(2, -52) * larger, smaller, 0)) AS minor_axis,
           2 * sqrt(2 * larger) AS major_axis,
           CASE WHEN minor_axis = major_axis THEN 0 WHEN tilt <= -90 THEN 90 ELSE tilt END AS angle
    FROM eigenvalues
)"""
