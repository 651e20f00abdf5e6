"""DuckDB statements of the behaviour reports' expected results, for tests."""

from clickpulse.plans.action_sql import CLASSIFIED_ACTIONS_SQL, DAILY_TOP_CATEGORIES_SQL, PAGE_DWELL_SAMPLES_SQL

# The ten busiest sessions of each day's ten top categories.
TOP_CATEGORY_SESSIONS_DAILY_SQL = f"""
SELECT date, category_id, rnk AS session_rank, session_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY date, category_id ORDER BY click_count DESC, session_id) AS rnk
  FROM (
    SELECT date, CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
    FROM user_visit_action WHERE click_category_id <> -1 GROUP BY ALL)
  WHERE (date, category_id) IN (SELECT (date, category_id) FROM ({DAILY_TOP_CATEGORIES_SQL}))
) WHERE rnk <= 10
"""

# Mean dwell per page without gaps over half an hour, and over all gaps.
PAGE_AVG_DWELL_CAPPED_SQL = f"""
SELECT page_id,
  sum(dwell_ms) FILTER (WHERE dwell_ms <= 1800000) // count(*) FILTER (WHERE dwell_ms <= 1800000) AS avg_dwell_ms,
  sum(dwell_ms) // count(*) AS avg_dwell_all_ms, count(*) AS sample_count,
  count(*) FILTER (WHERE dwell_ms > 1800000) AS idle_count
FROM ({PAGE_DWELL_SAMPLES_SQL}) GROUP BY page_id
"""

# Traffic per filed day.
DAILY_TRAFFIC_SQL = f"""
SELECT CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(date AS DATE) END AS date,
  count(*) AS action_count, count(DISTINCT session_id) AS session_count, count(DISTINCT user_id) AS user_count,
  count(*) FILTER (WHERE action_kind = 'click') AS click_actions,
  count(*) FILTER (WHERE action_kind = 'order') AS order_actions,
  count(*) FILTER (WHERE action_kind = 'pay') AS pay_actions
FROM ({CLASSIFIED_ACTIONS_SQL}) GROUP BY 1
"""

# Rows with a valid action time, as timestamp ts.
TIMED_ACTIONS_SQL = rf"""
SELECT * FROM (
  SELECT *, try_strptime(CASE WHEN regexp_full_match(action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                         THEN action_time END, '%Y-%m-%d %H:%M:%S') AS ts
  FROM ({CLASSIFIED_ACTIONS_SQL})) WHERE ts IS NOT NULL
"""

# Shares of each page's visits that continue to each next page.
PAGE_HOPS_SQL = f"""
WITH p AS (
  SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS next_page_id
  FROM ({TIMED_ACTIONS_SQL})
), v AS (SELECT page_id, count(*) AS visits FROM p GROUP BY page_id)
SELECT page_id, next_page_id, count(*) AS hop_count, any_value(visits) AS visit_count,
  count(*) / any_value(visits) AS conversion_rate
FROM p JOIN v USING (page_id) WHERE next_page_id IS NOT NULL GROUP BY page_id, next_page_id
"""

# The three most-clicked products of each area.
AREA_TOP_PRODUCTS_SQL = """
SELECT area, rnk AS rank, product_id, product_name, clicks AS click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY clicks DESC, product_id) AS rnk FROM (
    SELECT area, click_product_id AS product_id, count(*) AS clicks
    FROM user_visit_action LEFT JOIN city_info USING (city_id)
    WHERE click_category_id <> -1 AND click_product_id <> -1 GROUP BY ALL)
) LEFT JOIN product_info USING (product_id) WHERE rnk <= 3
"""

# Sessions that clicked, then ordered, then paid for each category.
CATEGORY_FUNNEL_SQL = f"""
WITH t AS (
  SELECT * FROM (
    SELECT session_id AS s, ts, action_kind AS kind, unnest(CASE action_kind
      WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
      WHEN 'order' THEN string_split(order_category_ids, ',')
      WHEN 'pay' THEN string_split(pay_category_ids, ',') END) AS c
    FROM ({TIMED_ACTIONS_SQL})) WHERE c <> ''
), ordered AS (
  SELECT DISTINCT o.c, o.s, o.ts FROM t o JOIN t k USING (c, s)
  WHERE o.kind = 'order' AND k.kind = 'click' AND o.ts >= k.ts
), paid AS (
  SELECT DISTINCT c, s FROM ordered o JOIN t p USING (c, s) WHERE p.kind = 'pay' AND p.ts >= o.ts
)
SELECT c AS category_id, count(DISTINCT s) AS clicked_sessions,
  (SELECT count(DISTINCT s) FROM ordered WHERE ordered.c = t.c) AS ordered_sessions,
  (SELECT count(*) FROM paid WHERE paid.c = t.c) AS paid_sessions
FROM t WHERE kind = 'click' GROUP BY c
"""

# Users of each first day that were active on each later day.
USER_RETENTION_SQL = """
WITH d AS (
  SELECT DISTINCT user_id, try_cast(date AS DATE) AS day FROM user_visit_action
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL
), f AS (SELECT user_id, min(day) AS first_date FROM d GROUP BY user_id),
size AS (SELECT first_date, count(*) AS users FROM f GROUP BY first_date)
SELECT first_date, day - first_date AS day_number, count(*) AS active_users, any_value(users) AS cohort_users
FROM d JOIN f USING (user_id) JOIN size USING (first_date) GROUP BY 1, 2
"""

# Pairs of products in the same orders, with their lift.
PRODUCTS_ORDERED_TOGETHER_SQL = rf"""
WITH o AS (
  SELECT row_number() OVER () AS id, order_product_ids AS ids FROM ({CLASSIFIED_ACTIONS_SQL}) WHERE action_kind = 'order'
), p AS (
  SELECT DISTINCT id, product FROM (
    SELECT id, regexp_replace(unnest(string_split(ids, ',')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS product FROM o)
  WHERE product <> ''
), n AS (SELECT product, count(*) AS orders FROM p GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS order_count,
  count(*) * (SELECT count(DISTINCT id) FROM p) / (any_value(na.orders) * any_value(nb.orders)) AS lift
FROM p a JOIN p b ON a.id = b.id AND a.product < b.product
JOIN n na ON na.product = a.product JOIN n nb ON nb.product = b.product
GROUP BY a.product, b.product
"""

# Searches by keyword, and those with a click or an order before the session's next search.
SEARCH_OUTCOMES_SQL = rf"""
WITH a AS ({TIMED_ACTIONS_SQL}),
s AS (SELECT session_id, ts, trim(regexp_replace(lower(search_keyword), '[\x00-\x20]+', ' ', 'g'), ' ') AS keyword
      FROM a WHERE regexp_matches(search_keyword, '[^\x00-\x20]')),
p AS (SELECT session_id, ts, lead(ts) OVER (PARTITION BY session_id ORDER BY ts) AS until FROM (SELECT DISTINCT session_id, ts FROM s)),
o AS (SELECT p.session_id, p.ts, bool_or(a.action_kind = 'click') AS clicked, bool_or(a.action_kind = 'order') AS ordered
      FROM p JOIN a ON a.session_id = p.session_id AND a.ts >= p.ts AND (p.until IS NULL OR a.ts < p.until) GROUP BY ALL)
SELECT keyword, count(*) AS search_count, count(*) FILTER (clicked) AS clicked_count, count(*) FILTER (ordered) AS ordered_count
FROM s JOIN o USING (session_id, ts) GROUP BY keyword
"""

# Clicks of each category by what is known of the user, and the share against the category's share of all clicks.
CATEGORY_AUDIENCE_SQL = r"""
WITH c AS (SELECT user_id, click_category_id AS category_id FROM user_visit_action WHERE click_category_id <> -1),
u AS (SELECT user_id, CASE WHEN age BETWEEN 1 AND 120 THEN CAST(age // 10 * 10 AS VARCHAR) END AS age,
        nullif(regexp_replace(lower(gender), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS gender,
        nullif(regexp_replace(lower(professional), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS professional FROM user_info),
x AS (SELECT category_id, unnest([{'attribute': 'age', 'label': age},
        {'attribute': 'gender', 'label': CASE gender WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE gender END},
        {'attribute': 'professional', 'label': professional}]) AS part FROM c LEFT JOIN u USING (user_id)),
n AS (SELECT part.attribute AS attribute, part.label AS label, category_id, count(*) AS click_count FROM x GROUP BY ALL)
SELECT *, click_count / sum(click_count) OVER (PARTITION BY attribute, label)
  / (sum(click_count) OVER (PARTITION BY attribute, category_id) / sum(click_count) OVER (PARTITION BY attribute)) AS affinity
FROM n
"""
