"""DuckDB reference queries for the final results of the streaming jobs."""

from tallyhouse.jobs.orders_sql import PRICE

ITEM_TOTALS_STREAM = f"""
SELECT item_name, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(CAST({PRICE} AS DECIMAL(38, 2)) * quantity), 0)::DECIMAL(38, 2) AS revenue
FROM order_lines WHERE item_name IS NOT NULL GROUP BY item_name
"""

ORDER_TOTALS_STREAM = f"""
SELECT order_id, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum({PRICE}), 0)::DECIMAL(38, 2) AS total_price
FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
"""

SERIES_MAX_GAIN_STREAM = """
SELECT series_id, arg_max(price, log_id) AS last_price, min(price) AS min_price,
       max(price - low) AS max_gain
FROM (SELECT *, min(price) OVER (PARTITION BY series_id ORDER BY log_id) AS low FROM log_entries)
WHERE series_id IS NOT NULL AND price IS NOT NULL GROUP BY series_id
"""

UPLOAD_OUTCOMES_HOURLY_STREAM = r"""
SELECT date_trunc('hour', received_at) AS hour_start,
       CASE WHEN coalesce(content_length, octet_length(file_bytes)) > 16000000 THEN 'too_large'
            WHEN file_bytes IS NULL THEN 'no_file'
            WHEN coalesce(file_name, '') = '' THEN 'no_name'
            WHEN regexp_matches(lower(file_name), '\.(txt|json|png|jpg|jpeg|pdf)$') THEN 'accepted'
            ELSE 'bad_type' END AS status,
       count(*) AS upload_count, coalesce(sum(octet_length(file_bytes)), 0)::BIGINT AS byte_count
FROM (SELECT DISTINCT * FROM web_requests WHERE route = 'upload') GROUP BY 1, 2
"""
