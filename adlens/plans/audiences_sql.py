"""Expected-result SQL (DuckDB dialect) for the audience jobs."""

from adlens.plans.identity_sql import NOT_BLANK, REQUEST_TIME_SQL, USER_KEY_SQL
from adlens.plans.ingest_sql import CATALOG_PAIRS_SQL
from adlens.plans.profiles_sql import USER_PROFILES_SQL
from adlens.plans.responses_sql import BUSINESS_AREA_TAGGING_SQL, POI_AREA_TYPE_MATRIX_SQL

ADVERTISER_REACH_FREQUENCY_SQL = f"""
WITH devices AS (
  SELECT advertisersid, {USER_KEY_SQL} AS user_key, count(DISTINCT sessionid) FILTER (requestmode = 2) AS exposures,
         count(*) FILTER (requestmode = 3) > 0 AS clicked
  FROM ad_events WHERE adorderid <> 0 AND iseffective = 1 AND requestmode IN (2, 3) GROUP BY ALL)
SELECT advertisersid, exposures, count(*) AS devices, count(*) FILTER (clicked) AS clickers
FROM devices WHERE user_key IS NOT NULL AND exposures > 0 GROUP BY ALL
"""

DEVICE_VISITS_SQL = f"""
WITH rows AS (SELECT {USER_KEY_SQL} AS user_key, {REQUEST_TIME_SQL} AS ts, appid FROM ad_events),
gaps AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY user_key ORDER BY ts) AS gap FROM rows
  WHERE user_key IS NOT NULL AND ts IS NOT NULL),
visits AS (
  SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE)
    OVER (PARTITION BY user_key ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM gaps)
SELECT user_key, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
       count(DISTINCT CASE WHEN regexp_matches(appid, '{NOT_BLANK}') THEN appid END) AS apps
FROM visits GROUP BY user_key, visit
"""

DEVICE_APP_INTEREST_SQL = f"""
WITH names AS (SELECT app_key, max(appname) AS listed FROM ({CATALOG_PAIRS_SQL}) GROUP BY app_key),
named AS (
  SELECT {USER_KEY_SQL} AS user_key, COALESCE(NULLIF(appname, ''), listed) AS appname
  FROM ad_events LEFT JOIN names ON appid = app_key)
SELECT user_key, appname, 'APP' || appname AS tag, count(*) AS events
FROM named WHERE user_key IS NOT NULL AND regexp_matches(appname, '{NOT_BLANK}') GROUP BY user_key, appname
"""

DEVICE_PLACE_INTERESTS_SQL = f"""
WITH areas AS ({BUSINESS_AREA_TAGGING_SQL}), types AS (SELECT * FROM ({POI_AREA_TYPE_MATRIX_SQL}) WHERE token <> ''),
shares AS (SELECT businessarea, token, n / sum(n) OVER (PARTITION BY businessarea) AS share FROM types)
SELECT user_key, token AS place_type, sum(events * share) AS score
FROM areas JOIN shares ON area = businessarea GROUP BY ALL
"""

TAG_ASSOCIATIONS_SQL = f"""
WITH profiles AS ({USER_PROFILES_SQL}), total AS (SELECT count(DISTINCT user_key) AS n FROM profiles),
single AS (SELECT tag, count(*) AS devices FROM profiles GROUP BY tag HAVING 10 * count(*) >= (SELECT n FROM total)),
held AS (SELECT user_key, tag, devices / n AS share FROM profiles JOIN single USING (tag), total),
sets AS (
  SELECT [a.tag, b.tag] AS tags, a.share * b.share AS chance FROM held a JOIN held b ON a.user_key = b.user_key AND a.tag < b.tag
  UNION ALL
  SELECT [a.tag, b.tag, c.tag], a.share * b.share * c.share FROM held a
  JOIN held b ON a.user_key = b.user_key AND a.tag < b.tag JOIN held c ON a.user_key = c.user_key AND b.tag < c.tag)
SELECT tags, count(*) AS devices, count(*) / any_value(n) / any_value(chance) AS lift
FROM sets, total GROUP BY tags HAVING 10 * count(*) >= any_value(n)
"""
