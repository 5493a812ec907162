"""DuckDB reference queries for the roster jobs."""

# Anagram signature (sorted characters); format the template with a column name.
SIGNATURE = "list_sort(string_split({}, ''))"

_ROSTERS = """
x AS (SELECT * FROM subjects WHERE roster = 1),
y AS (SELECT * FROM subjects WHERE roster = 2)"""

SUBJECT_TEST_MERGE = """
SELECT row_no, s.subject_id, first_name, last_name, test_id
FROM subjects s JOIN subject_tests t ON s.subject_id IS NOT DISTINCT FROM t.subject_id
WHERE roster IN (1, 2)
"""

ROSTER_OUTER_MERGE = f"""
WITH {_ROSTERS}
SELECT coalesce(x.subject_id, y.subject_id) AS subject_id,
       x.row_no AS row_no_x, x.first_name AS first_name_x, x.last_name AS last_name_x,
       y.row_no AS row_no_y, y.first_name AS first_name_y, y.last_name AS last_name_y
FROM x FULL JOIN y ON x.subject_id IS NOT DISTINCT FROM y.subject_id
"""

ROSTER_INNER_MERGE = f"""
SELECT * FROM ({ROSTER_OUTER_MERGE}) WHERE row_no_x IS NOT NULL AND row_no_y IS NOT NULL
"""

ROSTER_SIDE_BY_SIDE = f"""
WITH {_ROSTERS}
SELECT row_index,
       a.subject_id AS subject_id_x, a.first_name AS first_name_x, a.last_name AS last_name_x,
       b.subject_id AS subject_id_y, b.first_name AS first_name_y, b.last_name AS last_name_y
FROM (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS row_index FROM x) a
FULL JOIN (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS row_index FROM y) b
USING (row_index)
"""

ROSTER_UPSERT = """
WITH kept AS (
    SELECT * FROM subjects WHERE subject_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY roster, subject_id ORDER BY row_no) = 1
)
SELECT subject_id,
       if(y.roster IS NULL, x.first_name, y.first_name) AS first_name,
       if(y.roster IS NULL, x.last_name, y.last_name) AS last_name,
       CASE WHEN y.roster IS NULL THEN 'kept'
            WHEN x.roster IS NULL THEN 'inserted'
            WHEN x.first_name IS NOT DISTINCT FROM y.first_name
                 AND x.last_name IS NOT DISTINCT FROM y.last_name THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM (SELECT * FROM kept WHERE roster = 1) x
FULL JOIN (SELECT * FROM kept WHERE roster = 2) y USING (subject_id)
"""

ANAGRAM_SURNAME_LINKS = f"""
WITH names AS (
    SELECT roster, last_name, {SIGNATURE.format("last_name")} AS signature, count(*) AS n
    FROM subjects WHERE last_name IS NOT NULL GROUP BY roster, last_name
)
SELECT x.last_name AS left_name, y.last_name AS right_name, x.n AS left_rows, y.n AS right_rows
FROM names x JOIN names y USING (signature) WHERE x.roster = 1 AND y.roster = 2
"""
