"""DuckDB reference queries for the log series jobs."""

_SERIES = "(SELECT DISTINCT series_id FROM log_entries WHERE series_id IS NOT NULL)"
_SERIES_WINDOW = "PARTITION BY series_id ORDER BY log_id"

_SYMBOLS = f"""
symbols AS (
    SELECT series_id, log_id, symbol, row_number() OVER ({_SERIES_WINDOW}) AS pos,
           count(*) OVER (PARTITION BY series_id) AS n
    FROM log_entries WHERE symbol IS NOT NULL
)"""

CONSECUTIVE_LOG_NUMBERS = """
SELECT DISTINCT num FROM log_entries WHERE num IS NOT NULL
QUALIFY log_id::HUGEINT - lag(log_id, 2) OVER (PARTITION BY num ORDER BY log_id) = 2
"""

SERIES_MAX_GAIN = f"""
SELECT series_id, count(price) AS quote_count, coalesce(max(price - low), 0) AS max_gain
FROM (SELECT *, min(price) OVER ({_SERIES_WINDOW}) AS low FROM log_entries)
WHERE series_id IS NOT NULL GROUP BY series_id
"""

SERIES_BEST_SEGMENT = f"""
WITH sums AS (
    SELECT *, sum(num) OVER ({_SERIES_WINDOW}) AS total FROM log_entries WHERE num IS NOT NULL
),
stretches AS (SELECT series_id, total - min(total - num) OVER ({_SERIES_WINDOW}) AS best FROM sums)
SELECT series_id, max(best)::BIGINT AS best_sum
FROM {_SERIES} LEFT JOIN stretches USING (series_id) GROUP BY series_id
"""

SERIES_LONGEST_DISTINCT_RUN = f"""
WITH {_SYMBOLS},
repeats AS (
    SELECT *, lag(pos, 1, 0) OVER (PARTITION BY series_id, symbol ORDER BY pos) AS previous
    FROM symbols
),
runs AS (SELECT series_id, pos - max(previous) OVER ({_SERIES_WINDOW}) AS run FROM repeats)
SELECT series_id, coalesce(max(run), 0) AS run_length
FROM {_SERIES} LEFT JOIN runs USING (series_id) GROUP BY series_id
"""

SERIES_TOLERANT_STREAK = f"""
WITH {_SYMBOLS},
gaps AS (
    SELECT *, pos - row_number() OVER (PARTITION BY series_id, symbol ORDER BY pos) AS gap
    FROM symbols
),
streaks AS (
    SELECT series_id, least(n, 2 + count(*) OVER (
        PARTITION BY series_id, symbol ORDER BY gap RANGE 2 PRECEDING)) AS streak
    FROM gaps
)
SELECT series_id, coalesce(max(streak), 0) AS streak_length
FROM {_SERIES} LEFT JOIN streaks USING (series_id) GROUP BY series_id
"""

# Recursively remove the innermost bracket pairs; a valid series reduces to an empty string.
SERIES_BRACKET_VALIDATION = r"""
WITH RECURSIVE brackets AS (
    SELECT series_id, coalesce(string_agg(symbol, '' ORDER BY log_id)
                               FILTER (symbol IN ('(', ')', '[', ']', '{', '}')), '') AS text
    FROM log_entries WHERE series_id IS NOT NULL GROUP BY series_id
    UNION ALL
    SELECT series_id, regexp_replace(text, '\(\)|\[\]|\{\}', '', 'g')
    FROM brackets WHERE regexp_matches(text, '\(\)|\[\]|\{\}')
)
SELECT series_id, max(length(text)) AS bracket_count, bool_or(text = '') AS is_valid
FROM brackets GROUP BY series_id
"""

SERIES_DROP_NTH_LATEST = f"""
SELECT * FROM log_entries QUALIFY series_id IS NULL OR row_number() OVER ({_SERIES_WINDOW} DESC) <> 3
"""

SERIES_DUPLICATE_CHECK = """
SELECT series_id, count(num) AS value_count, count(DISTINCT num) AS distinct_count,
       count(num) > count(DISTINCT num) AS has_duplicates
FROM log_entries WHERE series_id IS NOT NULL GROUP BY series_id
"""

SERIES_PAIR_SUM_MATCH = """
SELECT a.series_id, a.log_id AS first_log_id, a.num AS first_num,
       b.log_id AS second_log_id, b.num AS second_num
FROM log_entries a JOIN log_entries b
  ON a.series_id = b.series_id AND a.num = 100 - b.num::BIGINT AND a.log_id < b.log_id
QUALIFY row_number() OVER (PARTITION BY a.series_id ORDER BY b.log_id, a.log_id DESC) = 1
"""

SERIES_ZERO_SUM_TRIPLES = """
WITH amounts AS (SELECT series_id, num, count(*) AS n FROM log_entries GROUP BY 1, 2)
SELECT a.series_id, a.num AS low_num, b.num AS mid_num, c.num AS high_num
FROM amounts a
JOIN amounts b ON b.series_id = a.series_id AND b.num >= a.num
JOIN amounts c ON c.series_id = a.series_id AND c.num = -(a.num::BIGINT + b.num)
WHERE c.num >= b.num AND b.n >= 1 + (a.num = b.num)::INTEGER + (b.num = c.num)::INTEGER
"""
