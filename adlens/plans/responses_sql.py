"""Expected-result SQL (DuckDB dialect) stating what the POI and geocoding-response jobs return.

JSON values are read with DuckDB's JSON functions, which keep each value's
JSON type, so a string and an array with the same text stay apart. Paths are
read only inside ``CASE WHEN json_valid(...)``, since DuckDB raises an error
on invalid JSON and does not short-circuit ``AND``.
"""

from adlens.plans.identity_sql import NOT_BLANK, USER_KEY_SQL


def _as_text(j: str) -> str:
    """A JSON value as text: strings as they are, null or missing as NULL, others as compact JSON."""
    return (
        f"CASE WHEN {j} IS NULL OR json_type({j}) = 'NULL' THEN NULL "
        f"WHEN json_type({j}) = 'VARCHAR' THEN json_extract_string({j}, '$') "
        f"ELSE CAST({j} AS VARCHAR) END"
    )


# ---- POI responses -------------------------------------------------------

_POI_FIELDS_CTE = f"""
parsed AS (
  SELECT resp_id, json_extract(body, '$.status') AS st, json_extract(body, '$.regeocode.pois') AS pois
  FROM poi_responses WHERE json_valid(body)
),
poi_rows AS (
  SELECT resp_id, st, pos, json_extract(pois, pos) AS poi
  FROM (SELECT resp_id, st, pois, unnest(range(json_array_length(pois)::BIGINT)) AS pos
        FROM parsed WHERE json_type(pois) = 'ARRAY')
),
fields AS (
  SELECT resp_id, pos,
         {_as_text('st')} AS status,
         COALESCE((json_type(st) = 'VARCHAR' AND json_extract_string(st, '$') = '1')
                  OR (json_type(st) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(st AS DOUBLE) = 1), false) AS ok,
         {_as_text("json_extract(poi, '$.id')")} AS poi_id,
         {_as_text("json_extract(poi, '$.businessarea')")} AS businessarea,
         COALESCE(json_type(poi, '$.businessarea') = 'VARCHAR', false) AS area_is_string,
         {_as_text("json_extract(poi, '$.type')")} AS type,
         COALESCE(json_type(poi, '$.type') = 'VARCHAR', false) AS type_is_string,
         COALESCE(json_type(poi, '$.type') = 'ARRAY', false) AS type_is_array
  FROM poi_rows
),
typed AS (
  SELECT *, CASE
      WHEN NOT type_is_string OR NOT regexp_matches(type, '{NOT_BLANK}') THEN []::VARCHAR[]
      WHEN regexp_replace(type, ';+$', '') = '' THEN []::VARCHAR[]
      ELSE string_split(regexp_replace(type, ';+$', ''), ';') END AS tokens
  FROM fields
),
tokens AS (
  SELECT resp_id, poi_id, ok, businessarea, area_is_string, unnest(tokens) AS token,
         unnest(range(len(tokens))) AS idx
  FROM typed
)"""

POI_FLATTEN_SQL = f"""WITH {_POI_FIELDS_CTE}
SELECT resp_id, status, pos::INTEGER AS pos, poi_id, businessarea, type FROM fields
"""

POI_TYPE_TOKENS_SQL = f"""WITH {_POI_FIELDS_CTE}
SELECT resp_id, poi_id, idx::INTEGER AS idx, token FROM tokens WHERE ok
"""

POI_REPORT_SQL = f"""WITH {_POI_FIELDS_CTE}
SELECT 'area' AS kind, businessarea AS name, count(*)::BIGINT AS n FROM fields
WHERE ok AND area_is_string GROUP BY businessarea
UNION ALL
SELECT 'type' AS kind, token AS name, count(*)::BIGINT AS n FROM tokens WHERE ok GROUP BY token
"""

POI_AREA_TYPE_MATRIX_SQL = f"""WITH {_POI_FIELDS_CTE}
SELECT businessarea, token, count(*)::BIGINT AS n FROM tokens
WHERE ok AND area_is_string GROUP BY businessarea, token
"""

POI_ID_AREA_COUNTS_SQL = f"""WITH {_POI_FIELDS_CTE}
SELECT poi_id, businessarea, count(*)::BIGINT AS n FROM fields GROUP BY poi_id, businessarea
"""

# Rows sharing a resp_id are copies: one of them stands for the response.
RESPONSE_TYPE_COUNTS_SQL = "WITH " + _POI_FIELDS_CTE.replace(
    "FROM poi_responses WHERE json_valid(body)",
    "FROM (SELECT resp_id, min(body) AS body FROM poi_responses GROUP BY resp_id) WHERE json_valid(body)",
) + """,
histogram AS (
  SELECT resp_id, token FROM tokens
  UNION ALL
  SELECT resp_id, '[]' AS token FROM fields WHERE type_is_array
)
SELECT resp_id, token, count(*)::BIGINT AS n FROM histogram GROUP BY resp_id, token
"""

# ---- Business-area lookups by coordinate ---------------------------------

_UNWRAP = (
    "CASE WHEN starts_with(body, 'renderReverse&&renderReverse(') AND ends_with(body, ')') "
    "THEN substring(body, 30, length(body) - 30) ELSE body END"
)

# A finite decimal or exponent number after trimming spaces, else NULL.
_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _number(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({c}), '{_NUMBER_RE}') AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)) "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    )


_GEO_AREAS_CTE = f"""
unwrapped AS (
  SELECT *, {_UNWRAP} AS u FROM geo_responses
),
judged AS (
  SELECT *, CASE WHEN json_valid(u) THEN COALESCE(json_type(u, '$.status') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     AND CAST(json_extract(u, '$.status') AS DOUBLE) = 0, false) ELSE false END AS ok
  FROM unwrapped
),
geo_areas AS (
  SELECT *, CASE WHEN NOT ok THEN '' ELSE COALESCE(NULLIF(
      replace(COALESCE(json_extract_string(u, '$.result.business'), ''), ',', ';'), ''),
      array_to_string(list_sort(list_distinct(list_filter(
          COALESCE(json_extract_string(u, '$.result.pois[*].tag'), []::VARCHAR[]),
          lambda x: x IS NOT NULL AND x <> ''))), ';'), '') END AS areas
  FROM judged
)"""

BUSINESS_AREA_EXTRACT_SQL = f"""WITH {_GEO_AREAS_CTE}
SELECT lng, lat, fetched_at, areas FROM geo_areas
"""

JSON_PATH_EXTRACT_SQL = f"""
SELECT lng, lat, CASE WHEN json_valid(body) THEN {_as_text("json_extract(body, '$.result.business')")} END AS value
FROM geo_responses
"""

_LATEST_CTE = f"""{_GEO_AREAS_CTE},
latest AS (
  SELECT lng_d AS lng, lat_d AS lat, fetched_at, areas FROM (
    SELECT *, {_number('lng')} AS lng_d, {_number('lat')} AS lat_d FROM geo_areas
  ) WHERE lng_d IS NOT NULL AND lat_d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lng_d, lat_d ORDER BY fetched_at DESC, body DESC NULLS LAST) = 1
)"""

GEO_CACHE_LATEST_SQL = f"WITH {_LATEST_CTE}\nSELECT lng, lat, fetched_at, areas FROM latest"

_POSITIVE_LNG = f"CASE WHEN {_number('long')} > 0 THEN {_number('long')} END"
_POSITIVE_LAT = f"CASE WHEN {_number('lat')} > 0 THEN {_number('lat')} END"

_ID_PRESENT = " OR ".join(
    f"COALESCE({c} <> '', false)"
    for c in ("imei", "mac", "idfa", "openudid", "androidid", "imeimd5", "macmd5", "idfamd5", "openudidmd5",
              "androididmd5", "imeisha1", "idfasha1", "macsha1", "openudidsha1", "androididsha1")
)

VALID_EVENT_COORDINATES_SQL = f"""
SELECT sessionid, lng, lat FROM (
  SELECT sessionid, {_POSITIVE_LNG} AS lng, {_POSITIVE_LAT} AS lat FROM ad_events WHERE {_ID_PRESENT}
) WHERE lng IS NOT NULL AND lat IS NOT NULL
"""

EVENT_AREAS_CTE = f"""{_LATEST_CTE},
located AS (
  SELECT row_number() OVER () AS row_id, user_key, lng, lat FROM (
    SELECT {USER_KEY_SQL} AS user_key, {_POSITIVE_LNG} AS lng, {_POSITIVE_LAT} AS lat FROM ad_events
  ) WHERE user_key IS NOT NULL AND lng IS NOT NULL AND lat IS NOT NULL
),
event_areas AS (
  SELECT DISTINCT row_id, user_key, area FROM (
    SELECT e.row_id, e.user_key, unnest(string_split(l.areas, ';')) AS area
    FROM located e JOIN latest l ON e.lng = l.lng AND e.lat = l.lat
  ) WHERE area <> ''
)"""

BUSINESS_AREA_TAGGING_SQL = f"""WITH {EVENT_AREAS_CTE}
SELECT user_key, area, 'BA' || area AS tag, count(*)::BIGINT AS events FROM event_areas GROUP BY user_key, area
"""

BUSINESS_AREA_EVENT_COUNTS_SQL = f"""WITH {EVENT_AREAS_CTE}
SELECT area, count(*)::BIGINT AS events, count(DISTINCT user_key)::BIGINT AS users FROM event_areas GROUP BY area
"""

GEO_LOOKUP_BACKLOG_SQL = f"""WITH {_GEO_AREAS_CTE},
covered AS (
  SELECT DISTINCT lng_d AS lng, lat_d AS lat FROM (
    SELECT {_number('lng')} AS lng_d, {_number('lat')} AS lat_d FROM judged WHERE ok
  ) WHERE lng_d IS NOT NULL AND lat_d IS NOT NULL
),
coords AS (
  SELECT lng, lat, count(*)::BIGINT AS events FROM (
    SELECT {_POSITIVE_LNG} AS lng, {_POSITIVE_LAT} AS lat FROM ad_events
  ) WHERE lng IS NOT NULL AND lat IS NOT NULL GROUP BY lng, lat
)
SELECT c.lng, c.lat, c.events FROM coords c ANTI JOIN covered v ON c.lng = v.lng AND c.lat = v.lat
"""

NEAREST_BUSINESS_AREAS_SQL = f"""
WITH known AS (SELECT lng AS near_lng, lat AS near_lat, areas FROM ({GEO_CACHE_LATEST_SQL})
  WHERE replace(areas, ';', '') <> '' AND lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90),
pairs AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1, sin(radians(near_lat - lat) / 2) ** 2
              + cos(radians(lat)) * cos(radians(near_lat)) * sin(radians(near_lng - lng) / 2) ** 2))) AS distance_km
  FROM ({GEO_LOOKUP_BACKLOG_SQL}), known WHERE lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90)
SELECT lng, lat, events, near_lng, near_lat, areas, distance_km FROM pairs
QUALIFY row_number() OVER (PARTITION BY lng, lat ORDER BY round(distance_km, 9), near_lng, near_lat) = 1
"""
