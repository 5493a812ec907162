"""DuckDB reference queries for the order line jobs."""

# Expressions over order_lines: parse the price, and explode choices into one row per ingredient.
PRICE = r"""
CASE WHEN regexp_full_match(trim(item_price, '$ '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
     THEN TRY_CAST(trim(item_price, '$ ') AS DECIMAL(18, 2)) END"""
INGREDIENT = "trim(unnest(string_split(choice_description, ',')), ' ''[]')"

SORTED_PRICE_LIST = f"""
SELECT line_no, row_number() OVER (ORDER BY item_name NULLS LAST, line_no) AS place,
       item_name, choice_description,
       CAST({PRICE} AS DOUBLE) / nullif(quantity, 0) AS product_price
FROM order_lines
"""

ORDER_LINES_PREVIEW = """
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY line_no))::INTEGER AS place,
       * EXCLUDE (side)
FROM ((SELECT 'head' AS side, * FROM order_lines ORDER BY line_no LIMIT 10)
      UNION ALL
      (SELECT 'tail', * FROM order_lines ORDER BY line_no DESC LIMIT 5))
"""

FIRST_LINE_PER_PRODUCT = """
SELECT line_no, order_id, quantity, item_name, choice_description, item_price
FROM order_lines
QUALIFY row_number() OVER (PARTITION BY item_name, choice_description ORDER BY line_no) = 1
"""

ITEM_QUANTITY_RANKING = """
SELECT item_name, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       row_number() OVER (ORDER BY coalesce(sum(quantity), 0) DESC, item_name) AS place
FROM order_lines WHERE item_name IS NOT NULL GROUP BY item_name
"""

BEST_SELLING_ITEMS = f"""
SELECT place::INTEGER AS place, item_name, total_quantity
FROM ({ITEM_QUANTITY_RANKING}) WHERE place <= 5
"""

INGREDIENT_COUNTS = f"""
SELECT ingredient, count(*) AS mentions,
       row_number() OVER (ORDER BY count(*) DESC, ingredient) AS place
FROM (SELECT {INGREDIENT} AS ingredient FROM order_lines) GROUP BY ingredient
"""

TOP_INGREDIENTS_PER_ITEM = f"""
WITH counted AS (
    SELECT item_name, ingredient, count(*) AS mentions
    FROM (SELECT item_name, {INGREDIENT} AS ingredient FROM order_lines)
    WHERE item_name IS NOT NULL GROUP BY 1, 2
)
SELECT *, mentions / sum(mentions) OVER (PARTITION BY item_name) AS share,
       (dense_rank() OVER (PARTITION BY item_name ORDER BY mentions DESC))::INTEGER
           AS ingredient_rank
FROM counted QUALIFY ingredient_rank <= 3
"""

ITEMS_ORDERED_TOGETHER = """
WITH held AS (
    SELECT order_id, item_name, count(*) OVER (PARTITION BY item_name) AS orders
    FROM (SELECT DISTINCT order_id, item_name FROM order_lines)
    WHERE order_id IS NOT NULL AND item_name IS NOT NULL
)
SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM held) / (a.orders * b.orders) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.item_name < b.item_name
GROUP BY a.item_name, b.item_name, a.orders, b.orders"""
