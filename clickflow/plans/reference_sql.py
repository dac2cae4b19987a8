"""Reference SQL for the table queries, in DuckDB's dialect, as an independent statement of
what each query returns. Tests run it over the same tables (registered as views under their
own names) and compare with the Spark result.

Each constant is named for what it computes. Shared steps are common table expressions.
"""

from __future__ import annotations

# Hits of loadable daily files, with file date and date label taken from the name.
LOADABLE_HITS = r"""
loadable AS (
  SELECT *,
    CAST(strptime(regexp_extract(source_file, '^apache_access-p-pal-(\d{4}\.\d{2}\.\d{2})\.csv(\.gz)?$', 1), '%Y.%m.%d') AS DATE) AS file_date,
    regexp_extract(source_file, '^apache_access-p-pal-(\d{4}\.\d{2}\.\d{2})\.csv(\.gz)?$', 1) || '.' AS date_label
  FROM access_hits
  WHERE regexp_matches(source_file, '^apache_access-p-pal-\d{4}\.\d{2}\.\d{2}\.csv(\.gz)?$')
)"""

# Session token, session id, page, step and channel of every loadable hit.
ENRICHED_HITS = LOADABLE_HITS + r""",
tokens AS (
  SELECT *, nullif(regexp_extract(cookie, 'JSESSIONID=([\p{L}\p{Nd}_]{32})', 1), '') AS session_token
  FROM loadable
),
paged AS (
  SELECT *,
    coalesce(session_token, 'Unknown_' || date_label) AS session_id,
    CASE
      WHEN contains(url_path, 'ApplicationStartAction.do') THEN 'CUI-Start'
      WHEN contains(url_path, 'AirFareFamiliesForward.do') THEN 'CUI-AirFareFamilies'
      WHEN contains(url_path, 'AirFareFamiliesFlexibleForward.do') THEN 'CUI-AirFareFamilies'
      WHEN contains(url_path, 'ItinerarySummary.do') THEN 'CUI-ItinerarySummary'
      WHEN contains(url_path, 'TravelersDetailsForwardAction.do') THEN 'CUI-TravelersDetails'
      WHEN contains(url_path, 'PaymentExternal.do') THEN 'CUI-Payment'
      WHEN contains(url_path, 'PaymentForward.do') THEN 'CUI-Payment'
      WHEN contains(url_path, 'ConfirmationForward.do') THEN 'CUI-Confirmation'
      WHEN contains(url_path, 'palmobile/air-shopping/') THEN 'Mobile-AirFareFamilies'
      WHEN contains(url_path, 'palmobile/cart/') THEN 'Mobile-ItinerarySummary'
      WHEN contains(url_path, 'palmobile/reservations/') AND contains(url_path, '/payment') THEN 'Mobile-Payment'
      WHEN contains(url_path, 'palmobile/reservations/') AND contains(url_path, '/confirmation') THEN 'Mobile-Confirmation'
      ELSE 'na'
    END AS page
  FROM tokens
),
enriched AS (
  SELECT *,
    CAST(CASE page
      WHEN 'CUI-Start' THEN 1
      WHEN 'CUI-AirFareFamilies' THEN 2 WHEN 'Mobile-AirFareFamilies' THEN 2
      WHEN 'CUI-ItinerarySummary' THEN 3 WHEN 'Mobile-ItinerarySummary' THEN 3
      WHEN 'CUI-TravelersDetails' THEN 4
      WHEN 'CUI-Payment' THEN 5 WHEN 'Mobile-Payment' THEN 5
      WHEN 'CUI-Confirmation' THEN 6 WHEN 'Mobile-Confirmation' THEN 6
      ELSE 0 END AS INTEGER) AS accessed_step,
    CASE
      WHEN starts_with(page, 'CUI-') THEN 'CUI'
      WHEN starts_with(page, 'Mobile-') THEN 'Mobile'
      WHEN coalesce(contains(url_path, 'palmobile/reservations/'), false) THEN 'na'
      ELSE 'Unknown'
    END AS channel
  FROM paged
)"""


def _first(col: str, order: str = "hit_seq") -> str:
    return f"arg_min({col}, {order}) FILTER (WHERE {col} IS NOT NULL) AS {col}"


_ATTRS = (
    "channel",
    "continent_code",
    "country_code",
    "country_name",
    "city_name",
    "latitude",
    "longitude",
    "timezone",
)

# Sessions per (file, address, session id) of loadable hits with an address.
SESSIONS = ENRICHED_HITS + ",\nsessions AS (\n  SELECT source_file, ip_address, session_id,\n    " + ",\n    ".join(
    [
        "min(ts) AS session_start_time",
        "max(ts) AS session_end_time",
        "CAST((epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS BIGINT) AS session_duration",
        "CAST(min(accessed_step) AS INTEGER) AS first_step",
        "CAST(max(accessed_step) AS INTEGER) AS last_step",
        "CAST(count(*) AS BIGINT) AS num_pages_accessed",
    ]
    + [_first(c) for c in _ATTRS]
) + "\n  FROM enriched WHERE ip_address IS NOT NULL\n  GROUP BY source_file, ip_address, session_id\n)"

DISCOVERED_LOG_FILES_SQL = r"""
SELECT file_name FROM log_files
WHERE folder = '' AND NOT is_dir
  AND regexp_matches(file_name, '^apache_access-p-pal-\d{4}\.\d{2}\.\d{2}\.csv(\.gz)?$')
"""

LOG_FILE_DATES_SQL = r"""
SELECT file_name,
  CAST(strptime(regexp_extract(file_name, '^apache_access-p-pal-(\d{4}\.\d{2}\.\d{2})', 1), '%Y.%m.%d') AS DATE) AS file_date,
  regexp_extract(file_name, '^apache_access-p-pal-(\d{4}\.\d{2}\.\d{2})', 1) || '.' AS date_label
FROM (""" + DISCOVERED_LOG_FILES_SQL + ")"

PENDING_FILES_SQL = r"""
SELECT file_name, file_date, CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS load_order
FROM (""" + LOG_FILE_DATES_SQL + """) f
WHERE file_name NOT IN (SELECT loaded_file FROM load_ledger WHERE loaded_file IS NOT NULL)
"""

HEADER_CHECK_SQL = r"""
WITH f AS (
  SELECT l.file_name, coalesce(string_split(l.header, ','), []) AS names
  FROM log_files l JOIN (""" + DISCOVERED_LOG_FILES_SQL + r""") d ON l.file_name = d.file_name
  WHERE l.folder = ''
), req AS (
  SELECT ['@timestamp', '_id', 'url_path', 'referer', 'geoip.ip', 'cookie', 'user_agent_string',
    'geoip.city_name', 'geoip.country_code2', 'geoip.country_name', 'geoip.continent_code',
    'geoip.latitude', 'geoip.longitude', 'geoip.timezone', 'http_method', 'response_code',
    'response_size_bytes', 'response_time_microseconds'] AS r
)
SELECT file_name,
  list_sort(list_distinct(list_filter(r, lambda x: NOT list_contains(names, x)))) AS missing_columns,
  list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains(r, x)))) AS extra_columns,
  len(list_filter(r, lambda x: NOT list_contains(names, x))) = 0 AS valid
FROM f, req
"""

SESSION_TOKENS_SQL = "WITH " + ENRICHED_HITS + "\nSELECT source_file, hit_seq, session_token FROM tokens"
SESSION_IDS_SQL = "WITH " + ENRICHED_HITS + "\nSELECT source_file, hit_seq, session_id FROM enriched"
HIT_PAGES_SQL = "WITH " + ENRICHED_HITS + "\nSELECT source_file, hit_seq, page FROM enriched"
HIT_STEPS_SQL = "WITH " + ENRICHED_HITS + "\nSELECT source_file, hit_seq, accessed_step FROM enriched"
HIT_CHANNELS_SQL = "WITH " + ENRICHED_HITS + "\nSELECT source_file, hit_seq, channel FROM enriched"
ENRICHED_HITS_SQL = (
    "WITH " + ENRICHED_HITS + "\nSELECT source_file, hit_seq, file_date, ts, hit_id, ip_address, url_path, "
    "session_id, page, accessed_step, channel FROM enriched"
)
HITS_WITH_IP_SQL = "WITH " + LOADABLE_HITS + "\nSELECT source_file, hit_seq, ip_address FROM loadable WHERE ip_address IS NOT NULL"

REPEATED_HIT_IDS_SQL = "WITH " + LOADABLE_HITS + r"""
SELECT hit_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
  min(source_file) AS first_file, max(source_file) AS last_file,
  count(DISTINCT struct_pack(ts, url_path, referer, ip_address, cookie, user_agent, city_name, country_code,
    country_name, continent_code, latitude, longitude, timezone, http_method, response_code,
    response_size_bytes, response_time_microseconds, customer, env)) = 1 AS identical
FROM loadable GROUP BY hit_id HAVING count(*) >= 2
"""

LATE_HITS_SQL = "WITH " + LOADABLE_HITS + r"""
SELECT source_file, any_value(file_date) AS file_date, CAST(count(*) AS BIGINT) AS hits,
  CAST(count(*) FILTER (WHERE CAST(ts AS DATE) < file_date) AS BIGINT) AS late_hits,
  CAST(count(*) FILTER (WHERE CAST(ts AS DATE) > file_date) AS BIGINT) AS early_hits,
  CAST(max((epoch_us(CAST(file_date AS TIMESTAMP)) - epoch_us(ts)) // 1000000) FILTER (WHERE CAST(ts AS DATE) < file_date) AS BIGINT) AS max_late_seconds
FROM loadable GROUP BY source_file
"""

_SESSION_COLS = (
    "source_file, ip_address, session_id, channel, session_start_time, session_end_time, session_duration, "
    "first_step, last_step, num_pages_accessed, continent_code, country_code, country_name, city_name, "
    "latitude, longitude, timezone"
)

FINAL_SESSIONS_SQL = "WITH " + SESSIONS + f"\nSELECT {_SESSION_COLS} FROM sessions"
SESSION_SPANS_SQL = (
    "WITH " + SESSIONS + "\nSELECT source_file, ip_address, session_id, session_start_time, session_end_time, "
    "first_step, last_step, num_pages_accessed FROM sessions"
)
SESSION_ATTRIBUTES_SQL = (
    "WITH " + SESSIONS + "\nSELECT source_file, ip_address, session_id, channel, continent_code, country_code, "
    "country_name, city_name, latitude, longitude, timezone FROM sessions"
)
SESSION_DURATIONS_SQL = (
    "WITH " + SESSIONS + "\nSELECT source_file, ip_address, session_id, session_duration, "
    "CAST(session_duration % 86400 AS BIGINT) AS wrapped_duration FROM sessions"
)
SESSION_ROW_IDS_SQL = (
    "WITH " + SESSIONS + "\nSELECT source_file, CAST(row_number() OVER (PARTITION BY source_file "
    "ORDER BY ip_address, session_id) AS BIGINT) AS id, ip_address, session_id FROM sessions"
)
BOOKING_SESSIONS_SQL = "WITH " + SESSIONS + f"\nSELECT {_SESSION_COLS} FROM sessions WHERE last_step = 6"
REGION_SESSIONS_SQL = (
    "WITH " + SESSIONS + "\nSELECT source_file, ip_address, session_id, continent_code, country_code, country_name "
    "FROM sessions WHERE continent_code IN ('AS', 'OC') AND country_code IS NOT NULL"
)
LOCAL_SESSION_TIMES_SQL = "WITH " + SESSIONS + r"""
SELECT source_file, ip_address, session_id,
  session_start_time + INTERVAL 13 HOUR AS local_start, session_end_time + INTERVAL 13 HOUR AS local_end,
  CAST(hour(session_start_time + INTERVAL 13 HOUR) AS INTEGER) AS start_hour,
  CAST(session_start_time + INTERVAL 13 HOUR AS DATE) AS start_date,
  CAST(session_end_time + INTERVAL 13 HOUR AS DATE) AS end_date
FROM sessions
"""
NAMED_LAST_STEPS_SQL = "WITH " + SESSIONS + r"""
SELECT s.source_file, s.ip_address, s.session_id, s.channel, s.last_step, b.step_name
FROM sessions s JOIN booking_steps b ON s.last_step = b.step_number
"""
SESSION_ALPHA3_SQL = "WITH " + SESSIONS + r"""
SELECT s.source_file, s.ip_address, s.session_id, s.country_code, c.alpha3 AS alpha3_country_code
FROM sessions s LEFT JOIN country_codes c ON s.country_code = c.alpha2
"""
SESSIONS_IN_SEVERAL_FILES_SQL = "WITH " + SESSIONS + r"""
SELECT ip_address, session_id, CAST(count(*) AS BIGINT) AS files, min(source_file) AS first_file,
  max(source_file) AS last_file, CAST(sum(num_pages_accessed) AS BIGINT) AS total_hits,
  min(session_start_time) AS first_start, max(session_end_time) AS last_end
FROM sessions WHERE NOT starts_with(session_id, 'Unknown_')
GROUP BY ip_address, session_id HAVING count(*) >= 2
"""
STITCHED_SESSIONS_SQL = "WITH " + ENRICHED_HITS + r"""
SELECT ip_address, session_id, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
  first(channel ORDER BY source_file, hit_seq) FILTER (WHERE channel IS NOT NULL) AS channel,
  min(ts) AS session_start_time, max(ts) AS session_end_time,
  CAST((epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS BIGINT) AS session_duration,
  CAST(min(accessed_step) AS INTEGER) AS first_step, CAST(max(accessed_step) AS INTEGER) AS last_step,
  CAST(count(*) AS BIGINT) AS num_pages_accessed,
  first(country_code ORDER BY source_file, hit_seq) FILTER (WHERE country_code IS NOT NULL) AS country_code,
  first(city_name ORDER BY source_file, hit_seq) FILTER (WHERE city_name IS NOT NULL) AS city_name
FROM enriched WHERE ip_address IS NOT NULL AND NOT starts_with(session_id, 'Unknown_')
GROUP BY ip_address, session_id
"""
GAP_VISITS_SQL = "WITH " + ENRICHED_HITS + r""",
ordered AS (
  SELECT source_file, ip_address, hit_seq, ts, accessed_step,
    CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
  FROM enriched
  WHERE ip_address IS NOT NULL AND starts_with(session_id, 'Unknown_')
  WINDOW w AS (PARTITION BY source_file, ip_address ORDER BY ts, hit_seq)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY source_file, ip_address ORDER BY ts, hit_seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
  FROM ordered
)
SELECT source_file, ip_address, CAST(visit_no AS BIGINT) AS visit_no, min(ts) AS visit_start, max(ts) AS visit_end,
  CAST(count(*) AS BIGINT) AS hits, CAST(max(accessed_step) AS INTEGER) AS last_step
FROM numbered GROUP BY source_file, ip_address, visit_no
"""

SESSIONS_PER_LOCAL_HOUR_SQL = "WITH " + SESSIONS + r"""
SELECT CAST(hour(session_start_time + INTERVAL 13 HOUR) AS INTEGER) AS session_time,
  CAST(count(*) // 7 AS BIGINT) AS avg_number_of_sessions
FROM sessions GROUP BY 1
"""
BOOKINGS_PER_LOCAL_HOUR_SQL = "WITH " + SESSIONS + r"""
SELECT CAST(hour(session_start_time + INTERVAL 13 HOUR) AS INTEGER) AS session_time,
  CAST(count(*) // 7 AS BIGINT) AS avg_number_of_bookings
FROM sessions WHERE last_step = 6 GROUP BY 1
"""
VISITORS_PER_CHANNEL_SQL = "WITH " + SESSIONS + "\nSELECT channel, CAST(count(*) AS BIGINT) AS visitors FROM sessions GROUP BY channel"
BOOKINGS_PER_CHANNEL_SQL = (
    "WITH " + SESSIONS + "\nSELECT channel, CAST(count(*) AS BIGINT) AS bookings FROM sessions WHERE last_step = 6 GROUP BY channel"
)
EXITS_PER_STEP_SQL = "WITH " + SESSIONS + r""",
exits AS (
  SELECT s.channel, s.last_step, b.step_name, CAST(count(*) AS BIGINT) AS count_per_step
  FROM sessions s JOIN booking_steps b ON s.last_step = b.step_number
  GROUP BY s.channel, s.last_step, b.step_name
)"""
EXITS_BY_STEP_SQL = "WITH " + EXITS_PER_STEP_SQL[len("WITH "):] + "\nSELECT * FROM exits ORDER BY channel, last_step"
BOOKINGS_PER_LOCAL_DAY_SQL = "WITH " + SESSIONS + r"""
SELECT CAST(session_end_time + INTERVAL 13 HOUR AS DATE) AS booking_date, channel, CAST(count(*) AS BIGINT) AS count
FROM sessions WHERE last_step = 6 GROUP BY 1, 2
"""
MINUTES_PER_LAST_STEP_SQL = "WITH " + SESSIONS + r"""
SELECT b.step_name, s.last_step, CAST(round(avg(s.session_duration // 60)) AS BIGINT) AS avg_session_in_mins
FROM sessions s JOIN booking_steps b ON s.last_step = b.step_number
WHERE s.last_step > 0 GROUP BY b.step_name, s.last_step ORDER BY s.last_step
"""
VISITORS_PER_COUNTRY_SQL = "WITH " + SESSIONS + r"""
SELECT g.country_code, g.country_name, g.number_of_visitors, c.alpha3 AS alpha3_country_code
FROM (
  SELECT country_code, country_name, CAST(count(*) AS BIGINT) AS number_of_visitors
  FROM sessions WHERE continent_code IN ('AS', 'OC') AND country_code IS NOT NULL
  GROUP BY country_code, country_name
) g LEFT JOIN country_codes c ON g.country_code = c.alpha2
ORDER BY number_of_visitors DESC, country_code, country_name NULLS FIRST
"""
BOOKINGS_PER_COUNTRY_SQL = "WITH " + SESSIONS + r"""
SELECT g.country_code, c.alpha3 AS alpha3_country_code, g.sessions, g.bookings,
  CAST(g.bookings AS DOUBLE) / g.sessions AS booking_rate
FROM (
  SELECT country_code, CAST(count(*) AS BIGINT) AS sessions,
    CAST(count(*) FILTER (WHERE last_step = 6) AS BIGINT) AS bookings
  FROM sessions WHERE country_code IS NOT NULL GROUP BY country_code
) g LEFT JOIN country_codes c ON g.country_code = c.alpha2
"""
CHANNEL_SHARES_SQL = "WITH " + SESSIONS + r"""
SELECT channel, visitors, bookings,
  CAST(sum(visitors) OVER () AS BIGINT) AS total_visitors, CAST(sum(bookings) OVER () AS BIGINT) AS total_bookings,
  CAST(visitors AS DOUBLE) / sum(visitors) OVER () AS visitor_share,
  CASE WHEN sum(bookings) OVER () = 0 THEN NULL ELSE CAST(bookings AS DOUBLE) / sum(bookings) OVER () END AS booking_share
FROM (
  SELECT channel, CAST(count(*) AS BIGINT) AS visitors, CAST(count(*) FILTER (WHERE last_step = 6) AS BIGINT) AS bookings
  FROM sessions GROUP BY channel
)
"""
FUNNEL_REACH_SQL = "WITH " + EXITS_PER_STEP_SQL[len("WITH "):] + r""",
reach AS (
  SELECT channel, last_step, step_name,
    CAST(sum(count_per_step) OVER (PARTITION BY channel ORDER BY last_step
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS BIGINT) AS reached
  FROM exits WHERE channel IN ('CUI', 'Mobile')
)"""
FUNNEL_REACHED_SQL = "WITH " + FUNNEL_REACH_SQL[len("WITH "):] + "\nSELECT * FROM reach"
FUNNEL_PERCENT_SQL = "WITH " + FUNNEL_REACH_SQL[len("WITH "):] + r"""
SELECT channel, last_step, step_name, reached,
  100.0 * reached / first_value(reached) OVER (PARTITION BY channel ORDER BY last_step) AS percent_initial
FROM reach
"""
FUNNELS_SIDE_BY_SIDE_SQL = "WITH " + SESSIONS + r"""
SELECT b.step_number, b.step_name,
  CAST(count(s.session_id) FILTER (WHERE s.channel = 'CUI') AS BIGINT) AS cui_reached,
  CAST(count(s.session_id) FILTER (WHERE s.channel = 'Mobile') AS BIGINT) AS mobile_reached
FROM booking_steps b LEFT JOIN sessions s ON s.last_step >= b.step_number AND s.channel IN ('CUI', 'Mobile')
WHERE b.step_number >= 2
GROUP BY b.step_number, b.step_name
"""
DAILY_FUNNELS_SQL = "WITH " + SESSIONS + r""",
days AS (
  SELECT CAST(session_start_time + INTERVAL 13 HOUR AS DATE) AS start_date, channel, last_step
  FROM sessions WHERE channel IN ('CUI', 'Mobile')
)
SELECT d.start_date, d.channel, b.step_number, b.step_name, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE d.last_step >= b.step_number) AS BIGINT) AS reached
FROM days d CROSS JOIN booking_steps b
GROUP BY d.start_date, d.channel, b.step_number, b.step_name
"""

ENTRY_PAGE_CONVERSION_SQL = "WITH " + ENRICHED_HITS + r""",
per_session AS (
  SELECT source_file, ip_address, session_id, arg_min(channel, hit_seq) AS channel,
    arg_min(page, hit_seq) AS entry_page, max(accessed_step) AS last_step
  FROM enriched WHERE ip_address IS NOT NULL
  GROUP BY source_file, ip_address, session_id
)
SELECT channel, entry_page, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE last_step = 6) AS BIGINT) AS bookings,
  CAST(count(*) FILTER (WHERE last_step = 6) AS DOUBLE) / count(*) AS booking_rate
FROM per_session GROUP BY channel, entry_page
"""

PAGE_RESPONSE_TIMES_SQL = "WITH " + ENRICHED_HITS + r"""
SELECT page, accessed_step, CAST(count(*) AS BIGINT) AS hits,
  avg(response_time_microseconds) / 1000.0 AS avg_response_ms,
  max(response_time_microseconds) / 1000.0 AS max_response_ms,
  CAST(count(*) FILTER (WHERE response_code >= 500) AS DOUBLE) / count(*) AS server_error_share
FROM enriched GROUP BY page, accessed_step
"""

PAGE_MOVES_SQL = "WITH " + ENRICHED_HITS + r""",
viewed AS (
  SELECT ip_address, session_id, page, row_number() OVER w AS n, lag(page) OVER w AS previous
  FROM enriched
  WHERE ip_address IS NOT NULL AND NOT starts_with(session_id, 'Unknown_') AND page != 'na'
  WINDOW w AS (PARTITION BY ip_address, session_id ORDER BY ts, source_file, hit_seq)
),
moves AS (
  SELECT coalesce(previous, '(start)') AS from_page, page AS to_page FROM viewed WHERE previous IS DISTINCT FROM page
  UNION ALL
  SELECT arg_max(page, n), '(exit)' FROM viewed GROUP BY ip_address, session_id
)
SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves GROUP BY from_page, to_page
"""

RECOVERED_SESSIONS_SQL = "WITH stitched AS (" + STITCHED_SESSIONS_SQL + r"""),
followed AS (
  SELECT a.ip_address, a.session_id, a.channel, a.last_step, min(b.session_start_time) - a.session_end_time AS wait,
    coalesce(bool_or(b.channel != a.channel), false) AS elsewhere
  FROM stitched a LEFT JOIN stitched b ON b.last_step = 6 AND b.ip_address = a.ip_address
    AND b.session_start_time > a.session_end_time AND b.session_start_time <= a.session_end_time + INTERVAL 7 DAY
  WHERE a.last_step BETWEEN 1 AND 5
  GROUP BY a.ip_address, a.session_id, a.channel, a.last_step, a.session_end_time
)
SELECT channel, last_step, CAST(count(*) AS BIGINT) AS abandoned, CAST(count(wait) AS BIGINT) AS recovered,
  CAST(count(*) FILTER (WHERE elsewhere) AS BIGINT) AS recovered_elsewhere, avg(epoch_us(wait)) / 3600000000 AS avg_hours
FROM followed GROUP BY channel, last_step
"""

RESTATED_TRAFFIC_SQL = "WITH " + SESSIONS + r""",
content AS (
  SELECT * EXCLUDE (file_date, date_label, session_token, session_id, page, accessed_step, channel),
    session_id AS sid, accessed_step AS step, channel AS ch
  FROM enriched WHERE ip_address IS NOT NULL AND NOT coalesce(contains(user_agent, 'uptime monitor'), false)
),
once AS (
  SELECT * EXCLUDE (source_file, hit_seq, sid, step, ch),
    min({'source_file': source_file, 'hit_seq': hit_seq, 'sid': sid, 'step': step, 'ch': ch}) AS line
  FROM content GROUP BY ALL
),
restated AS (
  SELECT min(line).ch AS channel, max(ts) AS last_time, max(line.step) AS last_step FROM once GROUP BY ip_address, line.sid
),
sides AS (
  SELECT CAST(session_end_time + INTERVAL 13 HOUR AS DATE) AS day, channel, 1 AS a, CAST(last_step = 6 AS INT) AS b, 0 AS c, 0 AS d FROM sessions
  UNION ALL
  SELECT CAST(last_time + INTERVAL 13 HOUR AS DATE), channel, 0, 0, 1, CAST(last_step = 6 AS INT) FROM restated
)
SELECT day, channel, CAST(sum(a) AS BIGINT) AS reported_sessions, CAST(sum(b) AS BIGINT) AS reported_bookings,
  CAST(sum(c) AS BIGINT) AS restated_sessions, CAST(sum(d) AS BIGINT) AS restated_bookings
FROM sides GROUP BY day, channel
"""

GAP_VISIT_FUNNEL_SQL = "WITH " + ENRICHED_HITS + r""",
traffics AS (
  SELECT 'all' AS traffic, * FROM enriched
  UNION ALL
  SELECT 'no_monitor', * FROM enriched WHERE NOT coalesce(contains(user_agent, 'uptime monitor'), false)
),
opened AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
  FROM traffics WHERE ip_address IS NOT NULL AND starts_with(session_id, 'Unknown_')
  WINDOW w AS (PARTITION BY traffic, source_file, ip_address ORDER BY ts, hit_seq)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY traffic, source_file, ip_address ORDER BY ts, hit_seq ROWS UNBOUNDED PRECEDING) AS visit
  FROM opened
),
visits AS (
  SELECT traffic, arg_min(channel, hit_seq) AS channel, max(accessed_step) AS last_step
  FROM numbered GROUP BY traffic, source_file, ip_address, visit
)
SELECT t.traffic, c.channel, CAST(step_number AS INTEGER) AS step_number, step_name, CAST(count(v.last_step) AS BIGINT) AS visits,
  CAST(count(*) FILTER (WHERE v.last_step >= step_number) AS BIGINT) AS reached
FROM booking_steps CROSS JOIN (VALUES ('all'), ('no_monitor')) AS t(traffic) CROSS JOIN (VALUES ('CUI'), ('Mobile')) AS c(channel)
LEFT JOIN visits v ON v.traffic = t.traffic AND v.channel = c.channel
GROUP BY ALL
"""

HOURLY_LOAD_SQL = "WITH " + LOADABLE_HITS + r"""
SELECT source_file, date_trunc('hour', ts) AS server_hour, CAST(count(*) AS BIGINT) AS hits,
  CAST(count(DISTINCT ip_address) AS BIGINT) AS addresses,
  CAST(count(*) FILTER (WHERE contains(user_agent, 'uptime monitor')) AS BIGINT) AS monitor_hits,
  count(*) FILTER (WHERE contains(user_agent, 'uptime monitor')) / count(*) AS monitor_share
FROM loadable GROUP BY 1, 2
"""
