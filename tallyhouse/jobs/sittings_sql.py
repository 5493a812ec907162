"""DuckDB reference queries for the test sitting jobs."""

DISTINCT_SUBJECT_TESTS = "SELECT DISTINCT subject_id, test_id FROM subject_tests"

SCORE_DENSE_RANKS = """
SELECT *, dense_rank() OVER (ORDER BY score DESC NULLS LAST) AS score_rank
FROM (SELECT subject_id, test_id, if(isnan(score), NULL, score) AS score FROM subject_tests)
"""

MERGED_TEST_INTERVALS = """
WITH sittings AS (
    SELECT * FROM subject_tests WHERE subject_id IS NOT NULL AND started_at <= ended_at
),
starts AS (
    SELECT DISTINCT subject_id, started_at AS period_start FROM sittings s
    WHERE NOT EXISTS (
        SELECT 1 FROM sittings o
        WHERE o.subject_id = s.subject_id
          AND o.started_at < s.started_at AND o.ended_at >= s.started_at
    )
)
SELECT s.subject_id, period_start, max(ended_at) AS period_end, count(*) AS sitting_count
FROM sittings s ASOF JOIN starts p ON s.subject_id = p.subject_id AND started_at >= period_start
GROUP BY 1, 2
"""
