"""DuckDB statements of the ad-click jobs' expected results, for tests.

Decoding splits on single spaces with string_split, which keeps empty fields,
and tests the first field with a full-match pattern.  Event times are epoch
milliseconds read as UTC.
"""

# Accepted clicks of the ad-click log.
DECODED_CLICKS_SQL = r"""
SELECT log_offset, arrival_ts, epoch_ms(CAST(f[1] AS BIGINT)) AS event_ts,
       CAST(epoch_ms(CAST(f[1] AS BIGINT)) AS DATE) AS date,
       f[2] AS area, f[3] AS city, f[4] AS userid, f[5] AS adid
FROM (SELECT *, string_split(value, ' ') AS f FROM ads_log WHERE value IS NOT NULL)
WHERE len(f) >= 5 AND regexp_full_match(f[1], '-?[0-9]+')
"""

# Records that do not decode, with the first failing check.
ADS_LOG_REJECTS_SQL = r"""
SELECT log_offset, arrival_ts, value,
  CASE WHEN value IS NULL THEN 'null'
       WHEN len(string_split(value, ' ')) < 5 THEN 'too_few_fields'
       ELSE 'bad_timestamp' END AS reason
FROM ads_log
WHERE value IS NULL OR len(string_split(value, ' ')) < 5
   OR NOT regexp_full_match(string_split(value, ' ')[1], '-?[0-9]+')
"""

# Clicks per day, ad and user.
AD_USER_DAILY_COUNTS_SQL = f"""
SELECT date, adid, userid, count(*) AS click_count FROM ({DECODED_CLICKS_SQL}) GROUP BY ALL
"""

USERS_OVER_CLICK_THRESHOLD_SQL = f"""
SELECT * FROM ({AD_USER_DAILY_COUNTS_SQL}) WHERE click_count >= 10
"""

BLACKLIST_DETECT_SQL = f"""
SELECT DISTINCT userid FROM ({USERS_OVER_CLICK_THRESHOLD_SQL})
"""

BLACKLIST_MERGE_SQL = f"""
SELECT userid FROM blacklist UNION SELECT userid FROM ({USERS_OVER_CLICK_THRESHOLD_SQL})
"""

CLICKS_NOT_BLACKLISTED_SQL = f"""
SELECT log_offset, event_ts, date, area, city, userid, adid FROM ({DECODED_CLICKS_SQL})
WHERE userid NOT IN (SELECT userid FROM blacklist)
"""

GEO_DAILY_COUNTS_SQL = f"""
SELECT date, area, city, adid, count(*) AS click_count FROM ({DECODED_CLICKS_SQL}) GROUP BY ALL
"""

AREA_AD_DAILY_COUNTS_SQL = f"""
SELECT date, area, adid, count(*) AS click_count FROM ({DECODED_CLICKS_SQL}) GROUP BY ALL
"""

AREA_DAILY_CLICKS_SQL = f"""
SELECT date, area, count(*) AS click_count FROM ({DECODED_CLICKS_SQL}) GROUP BY ALL
"""

# Top three ads of each day and area as ranked rows.
AREA_TOP_ADS_RANKED_SQL = f"""
SELECT date, area, rnk AS rank, adid, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY date, area ORDER BY click_count DESC, adid) AS rnk
  FROM ({AREA_AD_DAILY_COUNTS_SQL})) WHERE rnk <= 3
"""

# The same as compact JSON objects, keys in rank order.
AREA_TOP_ADS_SQL = f"""
SELECT date, area,
  '{{' || string_agg('"' || adid || '":' || CAST(click_count AS VARCHAR), ',' ORDER BY rank) || '}}' AS top_ads_json
FROM ({AREA_TOP_ADS_RANKED_SQL}) GROUP BY date, area
"""

AREA_TOP_ADS_DOCUMENTS_SQL = f"""
SELECT 'top3_ads_per_day:' || strftime(date, '%Y-%m-%d') AS store_key, area AS field, top_ads_json AS value
FROM ({AREA_TOP_ADS_SQL})
"""

AD_GEO_COUNTER_FIELDS_SQL = f"""
SELECT 'date:area:city:ads' AS store_key,
       strftime(date, '%Y-%m-%d') || '_' || area || '_' || city || '_' || adid AS field,
       click_count AS value
FROM ({GEO_DAILY_COUNTS_SQL})
"""

AD_USER_COUNTER_FIELDS_SQL = f"""
SELECT 'date:ads:user:click' AS store_key,
       strftime(date, '%Y-%m-%d') || '_' || adid || '_' || userid AS field,
       click_count AS value
FROM ({AD_USER_DAILY_COUNTS_SQL})
"""

# Clicks per 10-second event-time bucket.
# The whole keyed store: both hashes of counters, and the documents.
AD_STORE_SQL = f"""
SELECT store_key, field, CAST(sum(value) AS VARCHAR) AS value
FROM (SELECT * FROM ({AD_GEO_COUNTER_FIELDS_SQL}) UNION ALL SELECT * FROM ({AD_USER_COUNTER_FIELDS_SQL}))
GROUP BY ALL
UNION ALL SELECT store_key, field, value FROM ({AREA_TOP_ADS_DOCUMENTS_SQL})
"""

# Clicks that arrived before their day closed, one day after its end, and later ones.
AD_DAILY_CLOSING_SQL = f"""
SELECT date, adid, count(*) FILTER (arrival_ts < closing) AS on_time_count, count(*) FILTER (arrival_ts >= closing) AS late_count
FROM (SELECT *, CAST(date + 2 AS TIMESTAMP) AT TIME ZONE 'UTC' AS closing FROM ({DECODED_CLICKS_SQL}))
GROUP BY ALL
"""

CLICK_BUCKETS_SQL = f"""
SELECT make_timestamp((epoch_us(event_ts) // 10000000) * 10000000) AS bucket, count(*) AS click_count
FROM ({DECODED_CLICKS_SQL}) GROUP BY 1
"""

# Every bucket within each of the six 60-second windows that contain it.
AD_CLICK_TREND_SQL = f"""
SELECT bucket + k * INTERVAL 10 SECOND AS window_end, bucket, click_count
FROM ({CLICK_BUCKETS_SQL}), range(1, 7) r(k)
"""

AD_CLICK_TREND_BY_AD_SQL = f"""
SELECT b + k * INTERVAL 10 SECOND AS window_end, adid, b AS bucket, click_count FROM (
  SELECT adid, make_timestamp((epoch_us(event_ts) // 10000000) * 10000000) AS b, count(*) AS click_count
  FROM ({DECODED_CLICKS_SQL}) GROUP BY 1, 2), range(1, 7) r(k)
"""

# Windows by arrival time, buckets by event time.
AD_CLICK_TREND_ARRIVAL_SQL = f"""
SELECT make_timestamp((epoch_us(arrival_ts) // 10000000) * 10000000) + k * INTERVAL 10 SECOND AS window_end,
       make_timestamp((epoch_us(event_ts) // 10000000) * 10000000) AS bucket,
       count(*) AS click_count
FROM ({DECODED_CLICKS_SQL}), range(1, 7) r(k)
GROUP BY 1, 2
"""

# Clicks of the 5-second arrival batches under the enforced blacklist, stated
# as a closed form: each user's ban batch is the first batch where a running
# daily count of one ad reaches ten; clicks after it are refused.
ENFORCED_ADMITTED_SQL = f"""
WITH c AS (SELECT *, epoch_us(arrival_ts) // 5000000 AS batch FROM ({DECODED_CLICKS_SQL})),
o AS (SELECT * FROM c WHERE userid NOT IN (SELECT userid FROM blacklist)),
pb AS (SELECT userid, date, adid, batch, count(*) AS n FROM o GROUP BY ALL),
cum AS (SELECT *, sum(n) OVER (PARTITION BY userid, date, adid ORDER BY batch
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tot FROM pb),
bans AS (SELECT userid, min(batch) AS ban_batch FROM cum WHERE tot >= 10 GROUP BY userid)
SELECT o.*, b.ban_batch FROM o LEFT JOIN bans b USING (userid)
WHERE b.ban_batch IS NULL OR o.batch <= b.ban_batch
"""

AD_BLACKLIST_ENFORCED_SQL = f"""
SELECT date, adid, userid, count(*) AS click_count FROM ({ENFORCED_ADMITTED_SQL}) GROUP BY ALL
"""

AD_BLACKLIST_ENFORCED_BANS_SQL = f"""
SELECT DISTINCT userid, make_timestamp(ban_batch * 5000000) AS ban_batch_start
FROM ({ENFORCED_ADMITTED_SQL}) WHERE ban_batch IS NOT NULL
"""

AD_BLACKLIST_DROPPED_COUNTS_SQL = f"""
SELECT userid, count(*) AS dropped_count FROM (
  SELECT log_offset, userid FROM ({DECODED_CLICKS_SQL})
  EXCEPT ALL SELECT log_offset, userid FROM ({ENFORCED_ADMITTED_SQL}))
GROUP BY userid
"""

AD_GEO_DAILY_COUNTS_ADMITTED_SQL = f"""
SELECT date, area, city, adid, count(*) AS click_count FROM ({ENFORCED_ADMITTED_SQL}) GROUP BY ALL
"""

AREA_TOP_ADS_ADMITTED_SQL = f"""
SELECT date, area,
  '{{' || string_agg('"' || adid || '":' || CAST(click_count AS VARCHAR), ',' ORDER BY rnk) || '}}' AS top_ads_json
FROM (
  SELECT *, row_number() OVER (PARTITION BY date, area ORDER BY click_count DESC, adid) AS rnk
  FROM (SELECT date, area, adid, count(*) AS click_count FROM ({ENFORCED_ADMITTED_SQL}) GROUP BY ALL))
WHERE rnk <= 3 GROUP BY date, area
"""

# Whole-feed line counts.
LINE_COUNTS_TOTAL_SQL = "SELECT value AS line, count(*) AS line_count FROM socket_lines GROUP BY value"

# Line counts of each 3-second arrival batch.
LINE_COUNTS_SQL = """
SELECT make_timestamp((epoch_us(arrival_ts) // 3000000) * 3000000) AS batch_start,
       value AS line, count(*) AS line_count
FROM socket_lines GROUP BY 1, 2
"""

# Top three of every (day, area) after each 5-second arrival batch that
# touched it, by brute force: every ad's clicks up to that batch are summed
# again for each touched batch.
AREA_TOP_ADS_UPDATES_SQL = f"""
WITH c AS (SELECT epoch_us(arrival_ts) // 5000000 AS b, date, area, adid FROM ({DECODED_CLICKS_SQL})),
touched AS (SELECT DISTINCT b, date, area FROM c),
per AS (SELECT b, date, area, adid, count(*) AS n FROM c GROUP BY ALL),
cum AS (
  SELECT t.b, t.date, t.area, p.adid, sum(p.n) AS total
  FROM touched t JOIN per p ON p.date = t.date AND p.area = t.area AND p.b <= t.b
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY b, date, area ORDER BY total DESC, adid) AS rnk FROM cum)
SELECT make_timestamp(b * 5000000) AS batch_start, date, area,
  '{{' || string_agg('"' || adid || '":' || CAST(total AS VARCHAR), ',' ORDER BY rnk) || '}}' AS top_ads_json
FROM r WHERE rnk <= 3 GROUP BY b, date, area
"""
