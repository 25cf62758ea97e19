"""Reference SQL (DuckDB dialect) for the queue jobs, over ``queue_messages``,
``products`` and ``customers``.

``VALID_SQL`` keeps one row per message_id and decodes bodies that are a
single JSON object with an integer log_id, an integer/null/absent quantity
and string/null/absent text fields.
"""

VALID_SQL = r"""
m AS (
  SELECT DISTINCT ON (message_id) message_id, enqueued_at, body FROM queue_messages
), v AS (
  SELECT message_id, enqueued_at,
         CAST(json_extract_string(body, '$.log_id') AS BIGINT) AS log_id,
         json_extract_string(body, '$.timestamp') AS ts_text,
         json_extract_string(body, '$.customer_id') AS customer_id,
         json_extract_string(body, '$.product_id') AS product_id,
         json_extract_string(body, '$.action') AS action,
         TRY_CAST(json_extract_string(body, '$.quantity') AS INTEGER) AS quantity
  FROM m
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.log_id') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract_string(body, '$.log_id') AS BIGINT) IS NOT NULL
    AND (coalesce(json_type(body, '$.quantity'), 'NULL') = 'NULL'
         OR (json_type(body, '$.quantity') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(json_extract_string(body, '$.quantity') AS INTEGER) IS NOT NULL))
    AND coalesce(json_type(body, '$.timestamp'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(body, '$.customer_id'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(body, '$.product_id'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(body, '$.action'), 'NULL') IN ('VARCHAR', 'NULL')
), d AS (
  SELECT message_id, enqueued_at, log_id,
         CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END AS event_ts,
         customer_id, product_id, action, quantity,
         CASE WHEN regexp_full_match(trim(right(product_id, 3)), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(right(product_id, 3)) AS INTEGER) END AS product_number
  FROM v
)"""


def with_valid(body: str) -> str:
    return "WITH " + VALID_SQL + "\n" + body


DECODE_QUEUE_MESSAGES_SQL = with_valid("""
SELECT message_id, enqueued_at, log_id, event_ts, customer_id, product_id, action, quantity FROM d""")

QUEUE_MESSAGE_REJECTS_SQL = with_valid("""
SELECT message_id, enqueued_at, body FROM m WHERE message_id NOT IN (SELECT message_id FROM d)""")

LOAD_QUEUE_TO_WEB_LOGS_SQL = with_valid("""
SELECT message_id, log_id, event_ts, customer_id, product_id, action, quantity FROM d""")

STREAM_ACTION_COUNTS_SQL = with_valid("""
SELECT action, COUNT(*) AS n FROM d WHERE action IS NOT NULL GROUP BY action""")

STREAM_REVENUE_BY_PRODUCT_SQL = with_valid("""
SELECT p.product_id, COUNT(*) AS purchases, CAST(SUM(d.quantity) AS BIGINT) AS units,
       CAST(SUM(p.price * d.quantity) AS DECIMAL(38,2)) AS revenue
FROM d JOIN products p ON p.product_id = d.product_number
WHERE d.action = 'purchase' GROUP BY p.product_id""")

STREAM_SPEND_BY_CUSTOMER_SQL = with_valid("""
SELECT d.customer_id, COUNT(*) AS purchases, CAST(SUM(p.price * d.quantity) AS DECIMAL(38,2)) AS spend
FROM d JOIN products p ON p.product_id = d.product_number
       JOIN customers c ON c.customer_id = d.customer_id
WHERE d.action = 'purchase' GROUP BY d.customer_id""")

STREAM_UNIQUE_VIEWERS_SQL = with_valid("""
SELECT COUNT(DISTINCT customer_id) AS viewers FROM d
WHERE action = 'view'
  AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_number)
  AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = d.customer_id)""")

ARCHIVE_QUEUE_BATCHES_SQL = with_valid("""
SELECT CAST(ceil(i / 51.0) AS BIGINT) AS batch_no, message_id, enqueued_at FROM (
  SELECT message_id, enqueued_at, row_number() OVER (ORDER BY enqueued_at, message_id) AS i,
         COUNT(*) OVER () AS n
  FROM d)
WHERE i <= (n // 51) * 51""")
