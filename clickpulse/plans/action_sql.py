"""DuckDB statements of the action-log jobs' expected results, for tests.

Each query reads the raw tables under their own names and states the result
independently of the Spark plans: classification by CASE, token expansion by
string_split and unnest, rankings by row_number.
"""

# Rows labelled with their action kind (first match wins).
CLASSIFIED_ACTIONS_SQL = r"""
SELECT *,
  CASE
    WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
    WHEN coalesce(regexp_matches(order_category_ids, '[^\x00-\x20]'), false) THEN 'order'
    WHEN coalesce(regexp_matches(pay_category_ids, '[^\x00-\x20]'), false) THEN 'pay'
    ELSE 'none'
  END AS action_kind
FROM user_visit_action
"""

# One row per category token of a classified action.
CATEGORY_TOKENS_SQL = f"""
WITH a AS ({CLASSIFIED_ACTIONS_SQL})
SELECT date, session_id, action_kind, CAST(click_category_id AS VARCHAR) AS category_id
FROM a WHERE action_kind = 'click'
UNION ALL
SELECT date, session_id, action_kind, tok FROM (
  SELECT date, session_id, action_kind, unnest(string_split(order_category_ids, ',')) AS tok
  FROM a WHERE action_kind = 'order') WHERE tok <> ''
UNION ALL
SELECT date, session_id, action_kind, tok FROM (
  SELECT date, session_id, action_kind, unnest(string_split(pay_category_ids, ',')) AS tok
  FROM a WHERE action_kind = 'pay') WHERE tok <> ''
"""

# Clicks, orders and payments per category.
CATEGORY_METRICS_SQL = f"""
SELECT category_id,
  count(*) FILTER (WHERE action_kind = 'click') AS click_count,
  count(*) FILTER (WHERE action_kind = 'order') AS order_count,
  count(*) FILTER (WHERE action_kind = 'pay') AS pay_count
FROM ({CATEGORY_TOKENS_SQL}) GROUP BY category_id
"""

# The ten categories first by clicks, orders, payments, then id text.
TOP_CATEGORIES_SQL = f"""
SELECT * FROM ({CATEGORY_METRICS_SQL})
ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
LIMIT 10
"""

# Clicks per category and whole session id.
SESSION_CATEGORY_CLICKS_SQL = """
SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
FROM user_visit_action
WHERE click_category_id IS NOT NULL AND click_category_id <> -1
GROUP BY 1, 2
"""

# The ten busiest sessions of each of the ten top categories.
TOP_CATEGORY_SESSIONS_SQL = f"""
SELECT category_id, session_id, click_count FROM (
  SELECT s.*, row_number() OVER (PARTITION BY s.category_id
                                 ORDER BY s.click_count DESC, s.session_id) AS rnk
  FROM ({SESSION_CATEGORY_CLICKS_SQL}) s
  WHERE s.category_id IN (SELECT category_id FROM ({TOP_CATEGORIES_SQL}))
) WHERE rnk <= 10
"""

# The ten busiest sessions of every clicked category, with their rank.
CATEGORY_TOP_SESSIONS_ALL_SQL = f"""
SELECT category_id, rnk AS rank, session_id, click_count FROM (
  SELECT s.*, row_number() OVER (PARTITION BY s.category_id
                                 ORDER BY s.click_count DESC, s.session_id) AS rnk
  FROM ({SESSION_CATEGORY_CLICKS_SQL}) s
) WHERE rnk <= 10
"""

# Top ten categories of each filed day.
DAILY_TOP_CATEGORIES_SQL = f"""
SELECT date, rnk AS rank, category_id, click_count, order_count, pay_count FROM (
  SELECT m.*, row_number() OVER (PARTITION BY date ORDER BY click_count DESC,
           order_count DESC, pay_count DESC, category_id) AS rnk
  FROM (
    SELECT date, category_id,
      count(*) FILTER (WHERE action_kind = 'click') AS click_count,
      count(*) FILTER (WHERE action_kind = 'order') AS order_count,
      count(*) FILTER (WHERE action_kind = 'pay') AS pay_count
    FROM ({CATEGORY_TOKENS_SQL}) GROUP BY date, category_id) m
) WHERE rnk <= 10
"""

# Click rows whose category is among the ten top categories.
CLICKS_IN_TOP_CATEGORIES_SQL = f"""
SELECT date, session_id, page_id, action_time, click_category_id
FROM user_visit_action
WHERE click_category_id IS NOT NULL AND click_category_id <> -1
  AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM ({TOP_CATEGORIES_SQL}))
"""

# Click rows with their listed columns.
CLICK_ACTIONS_SQL = """
SELECT date, user_id, session_id, page_id, action_time, click_category_id, click_product_id, city_id
FROM user_visit_action
WHERE click_category_id IS NOT NULL AND click_category_id <> -1
"""

# Classified rows with the listed columns.
CLASSIFY_ACTIONS_SQL = f"""
SELECT date, session_id, page_id, action_time, click_category_id, order_category_ids,
       pay_category_ids, action_kind
FROM ({CLASSIFIED_ACTIONS_SQL})
"""

# Every row, as no bounds are given.
ACTIONS_IN_DATE_RANGE_SQL = "SELECT * FROM user_visit_action"

# Consecutive actions of a session and the gap between them in milliseconds.
PAGE_DWELL_SAMPLES_SQL = r"""
WITH t AS (
  SELECT session_id, page_id, CAST(strptime(action_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts
  FROM user_visit_action
  WHERE regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), p AS (
  SELECT session_id, page_id, ts AS action_time,
         lead(ts) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS next_action_time
  FROM t
)
SELECT session_id, page_id, action_time, next_action_time,
       (epoch_us(next_action_time) - epoch_us(action_time)) // 1000 AS dwell_ms
FROM p WHERE next_action_time IS NOT NULL
"""

# Mean dwell per page, truncated.
PAGE_AVG_DWELL_SQL = f"""
SELECT page_id, sum(dwell_ms) // count(dwell_ms) AS avg_dwell_ms
FROM ({PAGE_DWELL_SAMPLES_SQL}) GROUP BY page_id
"""
