"""DuckDB reference queries for the baby name jobs."""

from tallyhouse.jobs.rosters_sql import SIGNATURE

_BIRTHS = "coalesce(sum(births), 0)::BIGINT"

_COHORT_TOTALS = f"""
totals AS (
    SELECT state_code, gender, birth_year, baby_name, {_BIRTHS} AS total_births
    FROM baby_names
    WHERE state_code IS NOT NULL AND gender IS NOT NULL
      AND birth_year IS NOT NULL AND baby_name IS NOT NULL
    GROUP BY 1, 2, 3, 4
)"""

BABY_NAME_REPORT = f"""
WITH totals AS (
    SELECT baby_name, {_BIRTHS} AS total FROM baby_names WHERE baby_name <> '' GROUP BY 1
)
SELECT (SELECT birth_year FROM baby_names WHERE birth_year IS NOT NULL
        GROUP BY 1 ORDER BY {_BIRTHS} DESC, 1 LIMIT 1) AS top_year,
       (SELECT gender FROM baby_names WHERE gender <> ''
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_gender,
       count(*) AS name_count,
       first(baby_name ORDER BY total DESC, baby_name) AS top_name,
       avg(total) AS mean_total, stddev_samp(total) AS stddev_total, min(total) AS min_total,
       quantile_cont(total, 0.25) AS q1_total, quantile_cont(total, 0.5) AS median_total,
       quantile_cont(total, 0.75) AS q3_total, max(total) AS max_total,
       count(*) FILTER (total = (SELECT min(total) FROM totals)) AS names_at_min,
       count(*) FILTER (total = (SELECT quantile_cont(total, 0.5) FROM totals)) AS names_at_median
FROM totals
"""

BABY_NAMES_REINDEXED = """
SELECT row_number() OVER (ORDER BY row_no) - 1 AS row_index, * EXCLUDE (row_no, record_id)
FROM baby_names
"""

NAMES_AT_MINIMUM_AND_MEDIAN = f"""
WITH totals AS (
    SELECT baby_name, {_BIRTHS} AS total_births FROM baby_names
    WHERE baby_name IS NOT NULL GROUP BY 1
)
SELECT 'minimum' AS statistic, * FROM totals
WHERE total_births = (SELECT min(total_births) FROM totals)
UNION ALL
SELECT 'median', * FROM totals
WHERE total_births = (SELECT quantile_cont(total_births, 0.5) FROM totals)
"""

LEADING_NAMES_BY_STATE_YEAR = f"""
WITH {_COHORT_TOTALS}
SELECT *, total_births / nullif(sum(total_births) OVER cohort, 0) AS share
FROM totals WINDOW cohort AS (PARTITION BY state_code, gender, birth_year)
QUALIFY total_births = max(total_births) OVER cohort
"""

TOP_NAME_STREAKS = f"""
WITH {_COHORT_TOTALS},
on_top AS (
    SELECT * FROM totals
    QUALIFY dense_rank() OVER (
        PARTITION BY state_code, gender, birth_year ORDER BY total_births DESC) <= 10
),
runs AS (
    SELECT *, birth_year::HUGEINT - row_number() OVER (
        PARTITION BY state_code, gender, baby_name ORDER BY birth_year) AS run
    FROM on_top
)
SELECT state_code, gender, baby_name, min(birth_year) AS first_year, max(birth_year) AS last_year
FROM runs GROUP BY state_code, gender, baby_name, run HAVING count(*) >= 3
"""

NAME_POPULARITY_RISE = f"""
WITH yearly AS (
    SELECT baby_name, birth_year, {_BIRTHS} AS total FROM baby_names
    WHERE baby_name IS NOT NULL AND birth_year IS NOT NULL GROUP BY 1, 2
)
SELECT baby_name, count(*) AS year_count,
       first(birth_year ORDER BY total DESC, birth_year) AS peak_year,
       max(total) AS peak_births, max(total - low) AS max_rise
FROM (SELECT *, min(total) OVER (PARTITION BY baby_name ORDER BY birth_year) AS low FROM yearly)
GROUP BY baby_name
"""

ANAGRAM_NAME_GROUPS = f"""
SELECT row_no, baby_name, min(row_no) OVER alike AS group_id,
       row_number() OVER (alike ORDER BY row_no) AS member_no, count(*) OVER alike AS group_size,
       count(DISTINCT baby_name) OVER alike AS spelling_count
FROM baby_names WHERE baby_name IS NOT NULL
WINDOW alike AS (PARTITION BY {SIGNATURE.format("baby_name")})
"""
