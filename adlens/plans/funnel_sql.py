"""Expected-result SQL (DuckDB dialect) stating what the funnel reports return.

The tests run these over the same tables, registered as views under their
table names, and compare them with the DataFrame jobs.
"""

from adlens.plans.identity_sql import REQUEST_TIME_SQL

# The funnel measures, shared by every report below.
FUNNEL_MEASURES_SQL = """
    count_if(requestmode = 1 AND processnode >= 1)::BIGINT AS raw_requests,
    count_if(requestmode = 1 AND processnode >= 2)::BIGINT AS valid_requests,
    count_if(requestmode = 1 AND processnode = 3)::BIGINT AS ad_requests,
    count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1)::BIGINT AS bids,
    count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0)::BIGINT AS wins,
    count_if(requestmode = 2 AND iseffective = 1)::BIGINT AS impressions,
    count_if(requestmode = 3 AND iseffective = 1)::BIGINT AS clicks,
    count_if(iseffective = 1 AND isbilling = 1 AND iswin = 1)::BIGINT AS billed_wins,
    COALESCE(SUM(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice END), 0)::DOUBLE / 1000 AS ad_spend,
    COALESCE(SUM(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment END), 0)::DOUBLE / 1000 AS ad_cost
"""

FUNNEL_BY_REGION_SQL = f"""
SELECT provincename, cityname, {FUNNEL_MEASURES_SQL}
FROM ad_events GROUP BY provincename, cityname
"""

FUNNEL_BY_KEYS_SQL = f"""
SELECT provincename, ispname, networkmannername, {FUNNEL_MEASURES_SQL}
FROM ad_events GROUP BY provincename, ispname, networkmannername
"""

FUNNEL_BY_CARRIER_SQL = f"SELECT ispname, {FUNNEL_MEASURES_SQL} FROM ad_events GROUP BY ispname"

FUNNEL_BY_NETWORK_SQL = f"SELECT networkmannername, {FUNNEL_MEASURES_SQL} FROM ad_events GROUP BY networkmannername"

FUNNEL_BY_PROVIDER_SQL = f"SELECT adplatformproviderid, {FUNNEL_MEASURES_SQL} FROM ad_events GROUP BY adplatformproviderid"

FUNNEL_BY_SLOT_NAME_SQL = f"SELECT adspacetypename, {FUNNEL_MEASURES_SQL} FROM ad_events GROUP BY adspacetypename"

FUNNEL_BY_DEVICE_SQL = f"""
SELECT CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS device, {FUNNEL_MEASURES_SQL}
FROM ad_events GROUP BY 1
"""

FUNNEL_BY_OS_SQL = f"""
SELECT CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE 'others' END AS os, {FUNNEL_MEASURES_SQL}
FROM ad_events GROUP BY 1
"""

FUNNEL_DAILY_BY_REGION_SQL = f"""
SELECT ({REQUEST_TIME_SQL})::DATE AS day,
       provincename, {FUNNEL_MEASURES_SQL}
FROM ad_events GROUP BY 1, 2
"""

FUNNEL_REGION_PREVIEW_SQL = f"""
SELECT provincename, cityname, {FUNNEL_MEASURES_SQL}
FROM ad_events GROUP BY provincename, cityname
ORDER BY provincename, cityname LIMIT 5
"""

FUNNEL_REGION_OS_ROLLUP_SQL = f"""
SELECT (CASE grouping(provincename, os) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END)::INTEGER AS level,
       provincename, os, {FUNNEL_MEASURES_SQL}
FROM (SELECT *, CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE 'others' END AS os FROM ad_events)
GROUP BY ROLLUP (provincename, os)
"""

FUNNEL_REPORT_SUITE_SQL = f"""
SELECT CASE grouping(provincename, cityname, ispname, networkmannername)
         WHEN 3 THEN 'region' WHEN 13 THEN 'carrier' ELSE 'network' END AS report,
       provincename, cityname, ispname, networkmannername, {FUNNEL_MEASURES_SQL}
FROM ad_events
GROUP BY GROUPING SETS ((provincename, cityname), (ispname), (networkmannername))
"""

EVENT_FUNNEL_FLAGS_SQL = """
SELECT sessionid,
  (requestmode = 1 AND processnode >= 1)::INTEGER AS raw_request,
  (requestmode = 1 AND processnode >= 2)::INTEGER AS valid_request,
  (requestmode = 1 AND processnode = 3)::INTEGER AS ad_request,
  (iseffective = 1 AND isbilling = 1 AND isbid = 1)::INTEGER AS bid,
  (iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0)::INTEGER AS win,
  (requestmode = 2 AND iseffective = 1)::INTEGER AS impression,
  (requestmode = 3 AND iseffective = 1)::INTEGER AS click,
  (iseffective = 1 AND isbilling = 1 AND iswin = 1)::INTEGER AS billed_win,
  CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice / 1000 ELSE 0.0 END AS spend,
  CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment / 1000 ELSE 0.0 END AS cost
FROM ad_events
"""

REGION_COUNTS_SQL = """
SELECT count(*)::BIGINT AS ct, provincename, cityname FROM ad_events GROUP BY provincename, cityname
"""

TOP_APPS_BY_SPEND_SQL = """
SELECT provincename, rank::INTEGER AS rank, appid, ad_spend FROM (
  SELECT provincename, appid, ad_spend,
         row_number() OVER (PARTITION BY provincename ORDER BY ad_spend DESC, appid) AS rank
  FROM (SELECT provincename, appid, SUM(winprice)::DOUBLE / 1000 AS ad_spend
        FROM ad_events WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1
        GROUP BY provincename, appid))
WHERE rank <= 3
"""

ADHOC_LOG_SQL_SQL = "SELECT adplatformproviderid FROM ad_events"

FUNNEL_BY_APP_SQL = f"""
WITH pairs AS (
  SELECT regexp_replace(f[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS appname,
         regexp_replace(f[5], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS app_key
  FROM (SELECT string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f FROM app_catalog)
  WHERE len(f) >= 5),
dict AS (SELECT app_key, max(appname) AS dict_name FROM pairs GROUP BY app_key)
SELECT COALESCE(NULLIF(e.appname, ''), d.dict_name, 'others') AS appname, {FUNNEL_MEASURES_SQL}
FROM ad_events e LEFT JOIN dict d ON e.appid = d.app_key
GROUP BY 1
"""

FUNNEL_RATES_BY_REGION_SQL = f"""
SELECT *,
       CASE WHEN bids <> 0 THEN wins::DOUBLE / bids END AS win_rate,
       CASE WHEN impressions <> 0 THEN clicks::DOUBLE / impressions END AS click_rate,
       CASE WHEN clicks <> 0 THEN ad_cost / clicks END AS cost_per_click,
       CASE WHEN impressions <> 0 THEN ad_spend * 1000 / impressions END AS spend_per_mille
FROM ({FUNNEL_BY_REGION_SQL})
"""

FUNNEL_BY_HOUR_OF_DAY_SQL = f"""
SELECT hour(ts)::INTEGER AS hour_of_day,
       CASE client WHEN 1 THEN 'android' WHEN 2 THEN 'ios' ELSE 'others' END AS os, {FUNNEL_MEASURES_SQL}
FROM (SELECT *, {REQUEST_TIME_SQL} AS ts FROM ad_events) WHERE ts IS NOT NULL GROUP BY 1, 2
"""

# The rate at a price is the largest, over all first prices up to it, of the smallest
# mean, over all last prices from it on, of the outcomes between the two.
BID_WIN_CURVE_SQL = """
WITH prices AS (
  SELECT adplatformproviderid, bidprice, count(*) AS bids, count_if(iswin = 1 AND adorderid <> 0)::BIGINT AS wins
  FROM ad_events WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND bidprice > 0 AND isfinite(bidprice) GROUP BY ALL),
sums AS (
  SELECT *, sum(bids) OVER up AS all_bids, sum(wins) OVER up AS all_wins
  FROM prices WINDOW up AS (PARTITION BY adplatformproviderid ORDER BY bidprice)),
means AS (
  SELECT a.adplatformproviderid, a.bidprice AS first, b.bidprice AS last,
         (b.all_wins - a.all_wins + a.wins) / (b.all_bids - a.all_bids + a.bids) AS mean
  FROM sums a JOIN sums b ON a.adplatformproviderid = b.adplatformproviderid AND a.bidprice <= b.bidprice),
least AS (
  SELECT p.adplatformproviderid, p.bidprice, first, min(mean) AS mean
  FROM prices p JOIN means m ON p.adplatformproviderid = m.adplatformproviderid AND p.bidprice BETWEEN first AND last
  GROUP BY ALL)
SELECT adplatformproviderid, bidprice, any_value(bids) AS bids, any_value(wins) AS wins, max(mean) AS win_rate
FROM least JOIN prices USING (adplatformproviderid, bidprice) GROUP BY ALL
"""

INVENTORY_FORECAST_SQL = f"""
WITH requests AS (
  SELECT provincename, ts::DATE AS day, hour(ts) AS hour
  FROM (SELECT *, {REQUEST_TIME_SQL} AS ts FROM ad_events WHERE requestmode = 1 AND processnode = 3) WHERE ts IS NOT NULL),
target AS (SELECT max(day) AS target FROM requests),
past AS (SELECT *, 0.5::DOUBLE ** ((target - day) / 7) AS weight FROM requests, target WHERE day < target),
days AS (SELECT sum(weight) AS days FROM (SELECT DISTINCT day, weight FROM past)),
usual AS (SELECT hour, sum(weight) / (SELECT sum(weight) FROM past) AS usual FROM past GROUP BY hour),
provinces AS (SELECT provincename, sum(weight) AS requests FROM past GROUP BY ALL),
own AS (SELECT provincename, hour, sum(weight) AS own FROM past GROUP BY ALL)
SELECT target AS day, provincename, hour::INTEGER AS hour,
       requests / days * (COALESCE(own, 0) + 240 * COALESCE(usual, 0)) / (requests + 240) AS ad_requests
FROM (SELECT * FROM provinces, target, days, (SELECT range AS hour FROM range(24)))
LEFT JOIN usual USING (hour) LEFT JOIN own USING (provincename, hour)
"""
