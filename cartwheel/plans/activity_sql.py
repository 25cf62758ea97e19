"""Reference SQL (DuckDB dialect) for the activity jobs, over the tables
``web_logs``, ``products`` and ``customers``.

``LOGS_SQL`` conforms the raw logs exactly as the Spark jobs do; the others
build on it.
"""

# Conformed logs: product number from the last three characters of the code,
# trimmed, when they are an integer; event time when the text is a valid
# yyyy-MM-dd HH:mm:ss time.
LOGS_SQL = r"""
logs AS (
  SELECT log_id,
         CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_ts,
         customer_id,
         CASE WHEN regexp_full_match(trim(right(product_id, 3)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(right(product_id, 3)) AS INTEGER) END AS product_id,
         action, quantity
  FROM web_logs
)"""

ACTIVITY_SQL = LOGS_SQL + r""",
activity AS (
  SELECT l.log_id, l.event_ts, l.customer_id, l.product_id, l.action, l.quantity,
         p.product_name, p.category, p.price,
         c.first_name, c.last_name, c.email, c.phone
  FROM logs l
  JOIN products p ON p.product_id = l.product_id
  JOIN customers c ON c.customer_id = l.customer_id
)"""

# Per product number: sales of purchases joined to the catalog only.
PRODUCT_SALES_CTE = r""",
ps AS (
  SELECT l.product_id, SUM(p.price * l.quantity) AS product_sales
  FROM logs l JOIN products p ON p.product_id = l.product_id
  WHERE l.action = 'purchase'
  GROUP BY l.product_id
)"""


def with_activity(body: str) -> str:
    return "WITH " + ACTIVITY_SQL + "\n" + body


def with_product_sales(body: str) -> str:
    return "WITH " + ACTIVITY_SQL + PRODUCT_SALES_CTE + "\n" + body


ACTION_COUNTS_SQL = with_activity("""
SELECT action, COUNT(*) AS n FROM activity WHERE action IS NOT NULL
GROUP BY action ORDER BY n DESC, action""")

ACTION_SHARE_SQL = with_activity("""
SELECT action, n, CAST(ROUND(CAST(n AS DECIMAL(38,10)) * 100 / SUM(n) OVER (), 2) AS DOUBLE) AS pct
FROM (SELECT action, COUNT(*) AS n FROM activity WHERE action IS NOT NULL GROUP BY action)
ORDER BY n DESC, action""")

TOTAL_SALES_SQL = with_activity("""
SELECT CAST(SUM(quantity * price) AS DECIMAL(38,2)) AS total_sales
FROM activity WHERE action = 'purchase'""")

PRODUCT_SALES_SQL = "WITH " + LOGS_SQL + """
SELECT CAST(SUM(p.price * l.quantity) AS DECIMAL(38,2)) AS sales, p.product_id, p.product_name
FROM logs l JOIN products p ON p.product_id = l.product_id
WHERE l.action = 'purchase'
GROUP BY p.product_id, p.product_name"""

REVENUE_BY_PRODUCT_SQL = with_activity("""
SELECT product_id, CAST(SUM(quantity * price) AS DECIMAL(38,2)) AS total_sale
FROM activity WHERE action = 'purchase' GROUP BY product_id ORDER BY product_id""")

REVENUE_BY_CATEGORY_SQL = with_activity("""
SELECT category, CAST(SUM(quantity * price) AS DECIMAL(38,2)) AS total_sale_by_category
FROM activity WHERE action = 'purchase' GROUP BY category ORDER BY category NULLS FIRST""")

SPEND_BY_CUSTOMER_SQL = with_activity("""
SELECT customer_id, CAST(SUM(quantity * price) AS DECIMAL(38,2)) AS total_purchase
FROM activity WHERE action = 'purchase' GROUP BY customer_id""")

TOP_PRODUCTS_SQL = with_activity("""
SELECT product_id, CAST(SUM(quantity * price) AS DECIMAL(38,2)) AS total_sale
FROM activity WHERE action = 'purchase' GROUP BY product_id
ORDER BY total_sale DESC NULLS LAST, product_id LIMIT 1""")

TOP_CUSTOMERS_SQL = with_activity("""
SELECT customer_id, CAST(SUM(quantity * price) AS DECIMAL(38,2)) AS total_purchase
FROM activity WHERE action = 'purchase' GROUP BY customer_id
ORDER BY total_purchase DESC NULLS LAST, customer_id LIMIT 10""")

TOP_CATEGORIES_SQL = with_activity("""
SELECT category, CAST(SUM(quantity * price) AS DECIMAL(38,2)) AS revenue
FROM activity WHERE action = 'purchase' GROUP BY category
ORDER BY revenue DESC NULLS LAST, category NULLS LAST LIMIT 1""")

TOP_CUSTOMERS_NAMED_SQL = with_activity("""
SELECT customer_id, first_name, last_name,
       CAST(SUM(quantity * price) AS DECIMAL(38,2)) AS total_spending
FROM activity WHERE action = 'purchase' GROUP BY customer_id, first_name, last_name
ORDER BY total_spending DESC NULLS LAST, customer_id NULLS LAST, first_name NULLS LAST,
         last_name NULLS LAST LIMIT 10""")

PREVIEW_ACTIVITY_SQL = with_activity("""
SELECT log_id, event_ts, customer_id, product_id, action, quantity, product_name, category, price
FROM activity
ORDER BY log_id NULLS FIRST, event_ts NULLS FIRST, customer_id NULLS FIRST,
         product_id NULLS FIRST, action NULLS FIRST, quantity NULLS FIRST,
         product_name NULLS FIRST, category NULLS FIRST, price NULLS FIRST,
         first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST
LIMIT 20""")

CONFORM_WEB_LOGS_SQL = "WITH " + LOGS_SQL + """
SELECT log_id, event_ts, customer_id, product_id, action, quantity FROM logs"""

WEB_LOG_REJECTS_SQL = r"""
SELECT * FROM (
  SELECT log_id, "timestamp", customer_id, product_id, action, quantity,
         CASE WHEN NOT coalesce(regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false)
                   OR try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
              WHEN NOT coalesce(regexp_full_match(trim(right(product_id, 3)), '[+-]?[0-9]+'), false)
                   OR TRY_CAST(trim(right(product_id, 3)) AS INTEGER) IS NULL THEN 'bad_product'
         END AS reason
  FROM web_logs) WHERE reason IS NOT NULL"""

CLEAN_WEB_LOGS_SQL = r"""
SELECT DISTINCT * FROM (
  SELECT log_id,
         CASE WHEN regexp_full_match(trim("timestamp"), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(replace(trim("timestamp"), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_ts,
         translate(trim(customer_id), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS customer_id,
         TRY_CAST(nullif(regexp_extract(trim(product_id), '[0-9]+$'), '') AS INTEGER) AS product_id,
         translate(trim(action), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ-', 'abcdefghijklmnopqrstuvwxyz_') AS action,
         quantity
  FROM web_logs)
WHERE event_ts IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND action IN ('view', 'add_to_cart', 'purchase')"""

LOGS_WITH_PRODUCTS_SQL = "WITH " + LOGS_SQL + """
SELECT l.log_id, l.event_ts, l.customer_id, l.product_id, l.action, l.quantity,
       p.product_name, p.category, p.price
FROM logs l JOIN products p ON p.product_id = l.product_id"""

PURCHASE_DETAILS_SQL = "WITH " + LOGS_SQL + """
SELECT l.log_id, l.event_ts, l.customer_id, l.product_id, l.action, l.quantity,
       p.product_name, p.category, p.price
FROM logs l JOIN products p ON p.product_id = l.product_id
WHERE l.action = 'purchase' ORDER BY p.product_name"""

LINE_SALES_SQL = "WITH " + LOGS_SQL + """
SELECT CAST(p.price * l.quantity AS DECIMAL(38,2)) AS sales, p.product_id, p.product_name
FROM logs l JOIN products p ON p.product_id = l.product_id
WHERE l.action = 'purchase'"""

PURCHASE_AMOUNTS_SQL = with_activity("""
SELECT log_id, event_ts, customer_id, product_id, category, quantity, price,
       CAST(quantity * price AS DECIMAL(38,2)) AS amount
FROM activity WHERE action = 'purchase'""")

ACTIVITY_WITH_PRODUCT_SALES_SQL = with_product_sales("""
SELECT a.log_id, a.customer_id, a.first_name, a.last_name, a.product_id, a.category, a.action,
       CAST(ps.product_sales AS DECIMAL(38,2)) AS product_sales
FROM activity a JOIN ps ON ps.product_id = a.product_id""")

TOP_CATEGORIES_WEIGHTED_SQL = with_product_sales("""
SELECT a.category, CAST(SUM(ps.product_sales) AS DECIMAL(38,2)) AS revenue
FROM activity a JOIN ps ON ps.product_id = a.product_id
GROUP BY a.category ORDER BY revenue DESC NULLS LAST, a.category NULLS LAST LIMIT 1""")

TOP_CUSTOMERS_WEIGHTED_SQL = with_product_sales("""
SELECT a.customer_id, a.first_name, a.last_name,
       CAST(SUM(ps.product_sales) AS DECIMAL(38,2)) AS total_spending
FROM activity a JOIN ps ON ps.product_id = a.product_id
GROUP BY a.customer_id, a.first_name, a.last_name
ORDER BY total_spending DESC NULLS LAST, a.customer_id NULLS LAST, a.first_name NULLS LAST,
         a.last_name NULLS LAST LIMIT 10""")

DISTINCT_VIEWERS_SQL = with_activity("""
SELECT DISTINCT customer_id FROM activity WHERE action = 'view'""")

UNIQUE_CUSTOMERS_SQL = with_activity("""
SELECT COUNT(DISTINCT customer_id) AS unique_customers FROM activity WHERE action = 'view'""")

_FUNNEL = """COUNT(*) FILTER (WHERE action = 'view') AS views,
       COUNT(*) FILTER (WHERE action = 'add_to_cart') AS carts,
       COUNT(*) FILTER (WHERE action = 'purchase') AS purchases,
       CAST(SUM(quantity) FILTER (WHERE action = 'purchase') AS BIGINT) AS units,
       CAST(SUM(quantity * price) FILTER (WHERE action = 'purchase') AS DECIMAL(38,2)) AS revenue"""

PRODUCT_FUNNEL_SQL = with_activity(f"""
SELECT product_id, {_FUNNEL} FROM activity GROUP BY product_id""")

CATEGORY_FUNNEL_SQL = with_activity(f"""
SELECT category, {_FUNNEL} FROM activity GROUP BY category""")

CUSTOMER_ACTIVITY_SUMMARY_SQL = with_activity("""
SELECT customer_id, COUNT(*) AS actions,
       COUNT(*) FILTER (WHERE action = 'view') AS views,
       COUNT(*) FILTER (WHERE action = 'add_to_cart') AS carts,
       COUNT(*) FILTER (WHERE action = 'purchase') AS purchases,
       CAST(SUM(quantity * price) FILTER (WHERE action = 'purchase') AS DECIMAL(38,2)) AS spend,
       MIN(event_ts) AS first_event, MAX(event_ts) AS last_event
FROM activity GROUP BY customer_id""")

UNMATCHED_LOG_KEYS_SQL = "WITH " + LOGS_SQL + """
SELECT product_matched, customer_matched, COUNT(*) AS n_logs,
       COUNT(*) FILTER (WHERE action = 'purchase') AS n_purchases
FROM (SELECT l.action,
             EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) AS product_matched,
             EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = l.customer_id) AS customer_matched
      FROM logs l)
GROUP BY product_matched, customer_matched"""

PRODUCT_SALES_GAP_SQL = with_product_sales("""
SELECT ps.product_id, CAST(ps.product_sales AS DECIMAL(38,2)) AS sales_all,
       CAST(k.sales_known AS DECIMAL(38,2)) AS sales_known,
       CAST(COALESCE(ps.product_sales, 0) - COALESCE(k.sales_known, 0) AS DECIMAL(38,2)) AS gap
FROM ps LEFT JOIN (
  SELECT product_id, SUM(quantity * price) AS sales_known
  FROM activity WHERE action = 'purchase' GROUP BY product_id) k
ON k.product_id = ps.product_id""")

SHARED_LOG_IDS_SQL = """
SELECT log_id, COUNT(*) AS n_rows,
       COUNT(DISTINCT {'t': "timestamp", 'c': customer_id, 'p': product_id, 'a': action, 'q': quantity}) AS n_distinct
FROM web_logs GROUP BY log_id HAVING COUNT(*) > 1"""

REPEATED_DIMENSION_KEYS_SQL = """
SELECT 'products' AS table_name, CAST(product_id AS VARCHAR) AS key, COUNT(*) AS n_rows,
       COUNT(DISTINCT {'n': product_name, 'c': category, 'p': price}) AS n_variants
FROM products GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'customers', customer_id, COUNT(*),
       COUNT(DISTINCT {'f': first_name, 'l': last_name, 'e': email, 'p': phone})
FROM customers GROUP BY customer_id HAVING COUNT(*) > 1"""

PRODUCT_CODE_VALUES_SQL = r"""
SELECT product_code, n, product_number, product_number_wide,
       CASE WHEN product_number IS NOT NULL THEN printf('PROD%03d', product_number) END AS canonical_code
FROM (
  SELECT product_id AS product_code, COUNT(*) AS n,
         CASE WHEN regexp_full_match(trim(right(product_id, 3)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(right(product_id, 3)) AS INTEGER) END AS product_number,
         TRY_CAST(NULLIF(regexp_extract(trim(product_id), '([0-9]+)$', 1), '') AS INTEGER) AS product_number_wide
  FROM web_logs GROUP BY product_id)"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'web_logs' AS table_name, COUNT(*) AS n FROM web_logs
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'customers', COUNT(*) FROM customers
UNION ALL SELECT 'customer_registry', COUNT(*) FROM customer_registry
UNION ALL SELECT 'queue_messages', COUNT(*) FROM queue_messages
UNION ALL SELECT 'landed_files', COUNT(*) FROM landed_files"""

BUILD_ACTIVITY_TABLE_SQL = with_activity("SELECT * FROM activity")

DAILY_ACTIVITY_ROLLUP_SQL = with_activity("""
SELECT CAST(event_ts AS DATE) AS event_date, COUNT(*) AS actions,
       COUNT(*) FILTER (WHERE action = 'view') AS views,
       COUNT(*) FILTER (WHERE action = 'add_to_cart') AS carts,
       COUNT(*) FILTER (WHERE action = 'purchase') AS purchases,
       COUNT(DISTINCT customer_id) FILTER (WHERE action = 'view') AS visitors,
       CAST(SUM(quantity * price) FILTER (WHERE action = 'purchase') AS DECIMAL(38,2)) AS revenue
FROM activity GROUP BY 1""")

HOURLY_ACTION_MIX_SQL = with_activity("""
SELECT CAST(hour(event_ts) AS INTEGER) AS event_hour, action, COUNT(*) AS n
FROM activity WHERE event_ts IS NOT NULL AND action IS NOT NULL
GROUP BY 1, 2 ORDER BY event_hour, n DESC, action""")

ABANDONED_CARTS_SQL = "WITH " + LOGS_SQL + """
SELECT customer_id, product_id, COUNT(*) AS additions, CAST(SUM(quantity) AS BIGINT) AS units,
       MIN(event_ts) AS first_added, MAX(event_ts) AS last_added
FROM logs a
WHERE action = 'add_to_cart' AND customer_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM logs b WHERE b.action = 'purchase' AND b.customer_id = a.customer_id
                  AND b.product_id = a.product_id AND b.event_ts >= a.event_ts)
GROUP BY customer_id, product_id"""
