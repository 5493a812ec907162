"""DuckDB reference queries for the customer account jobs."""

from tallyhouse.jobs.orders_sql import PRICE

_IS_MALE = "CASE gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END"

OCCUPATION_REPORT = f"""
SELECT *, row_number() OVER (ORDER BY male_ratio DESC NULLS LAST, occupation) AS place
FROM (
    SELECT occupation, count(*) AS user_count, avg(age) AS mean_age, min(age) AS min_age,
           max(age) AS max_age, avg({_IS_MALE}) AS male_ratio
    FROM site_users WHERE occupation <> '' GROUP BY occupation
)
"""

OCCUPATION_GENDER_BREAKDOWN = """
SELECT occupation, gender, count(*) AS user_count, avg(age) AS mean_age,
       count(*) / sum(count(*)) OVER (PARTITION BY occupation) AS share
FROM site_users WHERE occupation IS NOT NULL AND gender IS NOT NULL GROUP BY 1, 2
"""

OCCUPATION_AGE_RANGES = """
SELECT occupation, gender, min(age) AS min_age, max(age) AS max_age
FROM site_users WHERE occupation IS NOT NULL AND gender IS NOT NULL GROUP BY 1, 2
"""

MALE_RATIO_BY_AGE = f"""
SELECT age, avg({_IS_MALE}) AS male_ratio FROM site_users WHERE age IS NOT NULL GROUP BY age
"""

OCCUPATION_ORDER_VALUE = f"""
SELECT *, CAST(revenue AS DOUBLE) / nullif(order_count, 0) AS mean_order_value
FROM (
    SELECT occupation, count(DISTINCT user_id) AS user_count,
           count(DISTINCT customer_id) AS buyer_count, count(DISTINCT order_id) AS order_count,
           coalesce(sum(CAST({PRICE} AS DECIMAL(38, 2)) * quantity), 0)::DECIMAL(38, 2) AS revenue
    FROM site_users LEFT JOIN order_lines ON customer_id = user_id AND order_id IS NOT NULL
    WHERE occupation IS NOT NULL GROUP BY occupation
)
"""

DUPLICATE_EMAILS = """
SELECT email, count(*) AS user_count FROM site_users GROUP BY email HAVING count(*) > 1
"""

CUSTOMERS_WITHOUT_ORDERS = """
SELECT user_id, user_name FROM site_users
WHERE NOT EXISTS (SELECT 1 FROM order_lines WHERE customer_id = user_id)
"""

USER_GENDER_RECODE = f"SELECT user_id, gender, {_IS_MALE} AS is_male FROM site_users"

# DuckDB has no title case, so this differs from Python for a few letters, such as U+00DF (sharp s)
# and final sigma.
USER_FUNCTION_APPLY = """
SELECT user_id, upper(user_name[:1]) || lower(user_name[2:]) AS capitalized_name,
       coalesce(age > 17, false) AS is_adult
FROM site_users
"""

DUPLICATE_ACCOUNT_MERGE = """
WITH accounts AS (
    SELECT user_id, email, if(email NOT IN ('', 'nobody@unknown.example'), NULL, user_id) AS alone,
           (SELECT count(*) FROM order_lines WHERE customer_id = user_id) AS lines_before
    FROM site_users
)
SELECT user_id, min(user_id) OVER merged AS kept_user_id, count(*) OVER merged AS account_count,
       lines_before,
       if(user_id = kept_user_id, sum(lines_before) OVER merged, 0)::BIGINT AS lines_after
FROM accounts WINDOW merged AS (PARTITION BY email, alone)"""
