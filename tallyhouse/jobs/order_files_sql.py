"""DuckDB reference queries for the order file jobs."""

from tallyhouse.jobs.orders_sql import INGREDIENT, PRICE

_LINES_FROM_TEXT = f"""
lines AS (
    SELECT line_no, order_id, quantity, nullif(item_name, '') AS item_name,
           nullif(choice_description, '') AS choice_description,
           nullif(item_price, '') AS price_text, {PRICE} AS price,
           CAST(price AS DECIMAL(38, 2)) * quantity AS revenue,
           CAST(price AS DOUBLE) / nullif(quantity, 0) AS unit_price
    FROM order_lines
)"""

ORDER_LINES_LOAD = f"""
WITH {_LINES_FROM_TEXT}
SELECT line_no, order_id, quantity, item_name, choice_description, price, revenue, unit_price,
       CASE WHEN price_text IS NULL THEN 'missing_price'
            WHEN price IS NULL THEN 'bad_price'
            ELSE 'ok' END AS status
FROM lines
"""

ORDER_OVERVIEW_REPORT = f"""
WITH {_LINES_FROM_TEXT},
best_item AS (
    SELECT item_name, coalesce(sum(quantity), 0)::BIGINT AS total FROM lines
    WHERE item_name IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
),
per_order AS (
    SELECT coalesce(sum(revenue), 0) AS total FROM lines
    WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(revenue), 0)::DECIMAL(38, 2) AS revenue,
       (SELECT item_name FROM best_item) AS top_item,
       (SELECT total FROM best_item) AS top_item_quantity,
       (SELECT choice_description FROM lines WHERE choice_description IS NOT NULL
        GROUP BY 1 ORDER BY coalesce(sum(quantity), 0) DESC, 1 LIMIT 1) AS top_choice,
       (SELECT ingredient FROM (SELECT {INGREDIENT} AS ingredient FROM lines)
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_ingredient,
       max(order_id) AS max_order_id,
       count(DISTINCT order_id) AS order_count,
       (SELECT avg(total) FROM per_order) AS mean_order_revenue,
       (SELECT count(*) FROM (SELECT DISTINCT item_name FROM lines)) AS distinct_items
FROM lines
"""

ORDER_PRICE_REPORT = f"""
WITH {_LINES_FROM_TEXT},
products AS (
    SELECT unit_price FROM lines
    QUALIFY row_number() OVER (PARTITION BY item_name, choice_description ORDER BY line_no) = 1
),
dearest AS (SELECT * FROM lines WHERE price IS NOT NULL ORDER BY price DESC, line_no LIMIT 1)
SELECT (SELECT count(*) FROM products) AS product_count,
       (SELECT count(*) FROM products WHERE unit_price > 10) AS products_over_10,
       (SELECT line_no FROM dearest) AS dearest_line_no,
       (SELECT quantity FROM dearest) AS dearest_quantity,
       coalesce(sum(quantity) FILTER (item_name = 'Garden Millet Pot'), 0)::BIGINT AS pot_quantity,
       count(*) FILTER (item_name = 'Bottled Fizz' AND quantity > 1) AS multi_fizz_lines
FROM lines
"""

ORDER_CHART_DATA = f"""
WITH {_LINES_FROM_TEXT},
items AS (
    SELECT item_name, coalesce(sum(quantity), 0)::BIGINT AS total, avg(price) AS mean_price
    FROM lines WHERE item_name IS NOT NULL GROUP BY 1
)
SELECT 'top_quantity' AS chart, item_name AS label,
       (row_number() OVER (ORDER BY total DESC, item_name))::INTEGER AS place,
       total AS quantity, NULL::DOUBLE AS amount
FROM items QUALIFY place <= 5
UNION ALL
SELECT 'top_mean_price', item_name,
       (row_number() OVER (ORDER BY mean_price DESC, item_name))::INTEGER AS place, NULL, mean_price
FROM items WHERE mean_price IS NOT NULL QUALIFY place <= 5
UNION ALL
SELECT 'order_scatter', order_id::VARCHAR, NULL, coalesce(sum(quantity), 0)::BIGINT,
       coalesce(sum(price), 0)::DOUBLE
FROM lines WHERE order_id IS NOT NULL GROUP BY order_id
"""
