"""DuckDB reference SQL for the queries in ``stories`` that use the word map."""

from topicloom.plans.shared_sql import (
    POINTS,
    SCORED_WORDS,
    STORY_SCORES,
    STORY_TOKENS,
    TOKENS,
)

WORD_COUNTS = f"""
WITH {STORY_TOKENS}
SELECT word, count(*) AS occurrences, count(DISTINCT story_id) AS n_stories, count(*) >= 5 AS kept
FROM tokens
GROUP BY word
"""

STORY_TAGS = f"""
WITH {STORY_SCORES}
SELECT story_id, rank, component, score, known_tokens FROM tags
"""

EVIDENCE_WORDS = f"""
WITH {STORY_SCORES},
contributions AS (
    SELECT story_id, component, word, sum(posterior) / known_tokens AS contribution
    FROM tags JOIN tokens USING (story_id) JOIN posteriors USING (word, component)
    WHERE rank = 1
    GROUP BY story_id, component, word, known_tokens
)
SELECT story_id, CAST(row_number() OVER (
           PARTITION BY story_id ORDER BY round(contribution, 9) DESC, word
       ) AS INTEGER) AS rank, component, word, contribution
FROM contributions
QUALIFY rank <= 5
"""

COVERAGE_PER_SITE = f"""
WITH {POINTS},{STORY_TOKENS},
marked AS (
    SELECT *, EXISTS (SELECT 1 FROM points WHERE points.word = tokens.word) AS is_known FROM tokens
),
missing AS (SELECT site, word, count(*) AS uses FROM marked WHERE NOT is_known GROUP BY ALL),
worst AS (SELECT site, first(word ORDER BY uses DESC, word) AS word FROM missing GROUP BY site),
sites AS (
    SELECT latest.site, count(DISTINCT story_id) AS n_stories,
           count(DISTINCT story_id) - count(DISTINCT story_id) FILTER (is_known) AS untagged,
           count(word) AS tokens, count(word) FILTER (is_known) AS known_tokens
    FROM latest LEFT JOIN marked USING (story_id)
    GROUP BY latest.site
)
SELECT sites.*, known_tokens / nullif(sites.tokens, 0) AS coverage, worst.word AS top_unknown
FROM sites LEFT JOIN worst ON sites.site IS NOT DISTINCT FROM worst.site
"""

MAIN_TOPIC_CHANGES = f"""
WITH {STORY_SCORES},
earlier AS (
    SELECT * FROM stories
    WHERE scraped_at < TIMESTAMP '2025-03-01'
    QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY scraped_at DESC) = 1
),
earlier_scores AS (
    SELECT story_id, component, avg(posterior) AS score
    FROM (SELECT story_id, {TOKENS} AS word FROM earlier) JOIN posteriors USING (word)
    GROUP BY ALL
),
stored AS (
    SELECT story_id, first(component ORDER BY round(score, 9) DESC, component) AS old_component
    FROM earlier_scores
    GROUP BY story_id
),
merged AS (SELECT story_id, component AS new_component FROM tags WHERE rank = 1)
SELECT story_id, old_component, new_component,
       CASE WHEN old_component IS NULL THEN 'inserted'
            WHEN new_component IS NULL THEN 'deleted'
            WHEN old_component <> new_component THEN 'changed'
            ELSE 'same' END AS outcome
FROM stored FULL JOIN merged USING (story_id)
"""

KEYWORDS = f"""
WITH {SCORED_WORDS},{STORY_TOKENS},
counts AS (SELECT word, count(*) AS occurrences FROM tokens GROUP BY word)
SELECT component, CAST(row_number() OVER (
           PARTITION BY component ORDER BY round(posterior * occurrences, 6) DESC, word
       ) AS INTEGER) AS rank, word, occurrences, posterior * occurrences AS mass
FROM counts JOIN posteriors USING (word)
WHERE posterior >= 0.2
QUALIFY rank <= 10
"""

TOP_STORIES = f"""
WITH {STORY_SCORES}
SELECT component, CAST(row_number() OVER (
           PARTITION BY component ORDER BY round(score, 9) DESC, story_id
       ) AS INTEGER) AS rank, story_id, site, score
FROM scores
QUALIFY rank <= 10
"""

WEEKLY_SHARES = f"""
WITH {STORY_SCORES},
weekly AS (
    SELECT CAST(date_trunc('week', published_at) AS DATE) AS week, component,
           count(*) AS n_stories, avg(score) AS share
    FROM scores
    WHERE published_at IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, a.share - b.share AS share_change
FROM weekly a LEFT JOIN weekly b ON a.component = b.component AND b.week = a.week - 7
"""

TAG_COOCCURRENCE = f"""
WITH {STORY_SCORES},
sized AS (SELECT *, count(*) OVER (PARTITION BY component) AS own FROM tags)
SELECT a.component AS component_a, b.component AS component_b, count(*) AS n_stories,
       count(*) * (SELECT count(DISTINCT story_id) FROM tags) / (a.own * b.own) AS lift
FROM sized a JOIN sized b ON a.story_id = b.story_id AND a.component < b.component
GROUP BY a.component, b.component, a.own, b.own
"""

SITE_SHARES = f"""
WITH {STORY_SCORES},
overall AS (SELECT component, avg(score) AS usual FROM scores GROUP BY component)
SELECT site, component, count(*) AS n_stories, avg(score) AS share, avg(score) - usual AS excess
FROM scores JOIN overall USING (component)
GROUP BY site, component, usual
"""
