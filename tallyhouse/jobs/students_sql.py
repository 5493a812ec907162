"""DuckDB reference queries for the student jobs."""

# DuckDB has no title-case function, so results differ for a few letters, such as sharp s
# (U+00DF) and final sigma.
STUDENT_TABLE_CLEANUP = """
SELECT seat_id, nullif(school, '') AS school, nullif(sex, '') AS sex,
       TRY_CAST(age::HUGEINT * 10 AS BIGINT) AS age, siblings::BIGINT * 10 AS siblings,
       CASE WHEN NOT isnan(commute_km) THEN commute_km END AS commute_km, boarder,
       nullif(upper(mjob[:1]) || lower(mjob[2:]), '') AS mjob,
       nullif(upper(fjob[:1]) || lower(fjob[2:]), '') AS fjob,
       nullif(guardian, '') AS guardian, coalesce(students.age > 17, false) AS legal_drinker
FROM students
"""

LONG_COMMUTE_DAY_PUPILS = """
SELECT seat_id, student, school, commute_km FROM students
WHERE NOT boarder AND commute_km > 10 AND NOT isnan(commute_km)
"""

SEAT_SWAP = """
SELECT seat_id,
       seat_id + if(seat_id % 2 = 0, -1, (seat_id <> count(*) OVER ())::INTEGER) AS new_seat_id,
       student
FROM students
"""
