"""DuckDB reference queries for the wine statistics jobs."""

# Unpivot to one row per sample and column, replacing non-finite values with null. An extra all-null
# row ensures that every column appears even if the table is empty.
_CELLS = """
cells AS (
    SELECT sample_id, name, if(isfinite(value), value, NULL) AS value
    FROM (SELECT * REPLACE (target::DOUBLE AS target) FROM wine_samples
          UNION ALL BY NAME SELECT NULL AS sample_id)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (sample_id))))
)"""

WINE_NUMERIC_SUMMARY = f"""
WITH {_CELLS}
SELECT name AS column_name, count(value) AS value_count, coalesce(sum(value), 0) AS total,
       avg(value) AS mean_value, stddev_samp(value) AS stddev_value, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM cells WHERE name <> 'target' GROUP BY name
"""

WINE_CORRELATION_MATRIX = f"""
WITH {_CELLS},
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells a JOIN cells b ON a.sample_id IS NOT DISTINCT FROM b.sample_id
)
SELECT column_a, column_b, count(x) AS pair_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs GROUP BY 1, 2
"""

WINE_FEATURE_SELECTION = f"""
SELECT column_a AS feature, correlation, coalesce(abs(correlation) > 0.4, false) AS selected
FROM ({WINE_CORRELATION_MATRIX}) WHERE column_b = 'target' AND column_a <> 'target'
"""
