"""DuckDB SQL that states what the report jobs return, used as an independent check.

Each constant is a complete query over views named after the tables
(``access_lines``, ``servers``, ``ip_labels``, ...).  The SQL shares no code with
the Spark jobs: the grammar is restated for RE2, where ``\\s`` lacks the
vertical tab that Java's ``\\s`` includes, so Java's ``\\S`` becomes ``[^\\s\\x0B]``.
"""

#: Common table expressions: ``logged`` (earliest delivery per logged line),
#: ``fields`` (the grammar applied) and ``requests`` (the request table).
REQUESTS_CTE = r"""
WITH logged AS (
  SELECT * FROM access_lines
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY ingested_at) = 1
),
fields AS (
  SELECT file_path, line_no, ingested_at, server, value,
    regexp_extract(value, '^([^\s\x0B]+) [^\s\x0B]+ [^\s\x0B]+ \[([\w:/]+[\s\x0B][+\-]\d{4})\] "([^\s\x0B]+) ([^\s\x0B]+)[\s\x0B]*[^\s\x0B]*" (\d{3}) (\d+)', 1) AS ip,
    regexp_extract(value, '^([^\s\x0B]+) [^\s\x0B]+ [^\s\x0B]+ \[([\w:/]+[\s\x0B][+\-]\d{4})\] "([^\s\x0B]+) ([^\s\x0B]+)[\s\x0B]*[^\s\x0B]*" (\d{3}) (\d+)', 2) AS timestamp_str,
    regexp_extract(value, '^([^\s\x0B]+) [^\s\x0B]+ [^\s\x0B]+ \[([\w:/]+[\s\x0B][+\-]\d{4})\] "([^\s\x0B]+) ([^\s\x0B]+)[\s\x0B]*[^\s\x0B]*" (\d{3}) (\d+)', 3) AS method,
    regexp_extract(value, '^([^\s\x0B]+) [^\s\x0B]+ [^\s\x0B]+ \[([\w:/]+[\s\x0B][+\-]\d{4})\] "([^\s\x0B]+) ([^\s\x0B]+)[\s\x0B]*[^\s\x0B]*" (\d{3}) (\d+)', 4) AS url,
    TRY_CAST(regexp_extract(value, '^([^\s\x0B]+) [^\s\x0B]+ [^\s\x0B]+ \[([\w:/]+[\s\x0B][+\-]\d{4})\] "([^\s\x0B]+) ([^\s\x0B]+)[\s\x0B]*[^\s\x0B]*" (\d{3}) (\d+)', 5) AS INTEGER) AS status,
    TRY_CAST(regexp_extract(value, '^([^\s\x0B]+) [^\s\x0B]+ [^\s\x0B]+ \[([\w:/]+[\s\x0B][+\-]\d{4})\] "([^\s\x0B]+) ([^\s\x0B]+)[\s\x0B]*[^\s\x0B]*" (\d{3}) (\d+)', 6) AS BIGINT) AS bytes
  FROM logged
),
requests AS (
  SELECT file_path, line_no, ip, timestamp_str, method, url, status, bytes, ts AS timestamp,
         CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
         server, ingested_at
  FROM (
    SELECT *, CASE WHEN regexp_matches(timestamp_str, '^\d\d/[A-Za-z]{3}/\d{4}:\d\d:\d\d:\d\d [+\-]\d{4}$')
                   THEN timezone('UTC', try_strptime(timestamp_str, '%d/%b/%Y:%H:%M:%S %z')) END AS ts
    FROM fields WHERE ip IS NOT NULL AND ip <> ''
  )
)
"""

#: The request table as stored by ingest (also what incremental, streaming and backfilled ingest converge to).
REQUEST_TABLE_SQL = REQUESTS_CTE + """
SELECT file_path, line_no, ip, timestamp_str, method, url, status, bytes, timestamp, hour, minute FROM requests
"""

#: Every stored row split into fields, before any line is dropped.
EXTRACTED_FIELDS_SQL = REQUESTS_CTE.replace("FROM logged\n),", "FROM access_lines\n),", 1) + """
SELECT file_path, line_no, timezone('UTC', ingested_at) AS ingested_at, ip, timestamp_str, method, url, status, bytes
FROM fields
"""

#: Extracted rows whose line matched, copies kept.
MATCHED_FIELDS_SQL = EXTRACTED_FIELDS_SQL.rstrip() + "\nWHERE ip IS NOT NULL AND ip <> ''\n"

#: Matched rows with the parsed instant.
MATCHED_WITH_TIME_SQL = ("SELECT *, CASE WHEN regexp_matches(timestamp_str, '^\\d\\d/[A-Za-z]{3}/\\d{4}:\\d\\d:\\d\\d:\\d\\d "
                         "[+\\-]\\d{4}$') THEN timezone('UTC', try_strptime(timestamp_str, '%d/%b/%Y:%H:%M:%S %z')) "
                         "END AS timestamp FROM (" + MATCHED_FIELDS_SQL + ")")

#: Matched rows with instant, hour and minute.
MATCHED_WITH_TIME_PARTS_SQL = ("SELECT *, CAST(hour(timestamp) AS INTEGER) AS hour, "
                               "CAST(minute(timestamp) AS INTEGER) AS minute FROM (" + MATCHED_WITH_TIME_SQL + ")")

#: Request count.
REQUEST_COUNT_SQL = REQUESTS_CTE + "SELECT count(*) AS request_count FROM requests"

#: Requests per exact status code.
STATUS_DISTRIBUTION_SQL = REQUESTS_CTE + "SELECT status, count(*) AS count FROM requests GROUP BY status ORDER BY status"

#: Status share with display label.
STATUS_SHARE_SQL = REQUESTS_CTE + """
, dist AS (SELECT status, count(*) AS count FROM requests GROUP BY status),
shares AS (SELECT status, count, coalesce(CAST(count AS DOUBLE) / nullif(sum(count) OVER (), 0) * 100.0, 0.0) AS pct FROM dist)
SELECT status, count, pct,
       'HTTP ' || CAST(status AS VARCHAR) || ' — ' || format('{:,}', count) || ' (' || printf('%.1f', pct) || '%)' AS label
FROM shares ORDER BY count DESC, status
"""

#: The 20 most requested URLs.
TOP_URLS_SQL = REQUESTS_CTE + """
SELECT url, count(*) AS request_count FROM requests GROUP BY url ORDER BY request_count DESC, url LIMIT 20
"""

#: The 20 busiest client addresses.
TOP_IPS_SQL = REQUESTS_CTE + """
SELECT ip, count(*) AS request_count FROM requests GROUP BY ip ORDER BY request_count DESC, ip LIMIT 20
"""

#: Requests and errors per method.
METHOD_DISTRIBUTION_SQL = REQUESTS_CTE + """
SELECT method, count(*) AS request_count, count(*) FILTER (WHERE status >= 400) AS error_count
FROM requests GROUP BY method
"""

#: The 20 most requested paths.
TOP_PATHS_SQL = REQUESTS_CTE + """
SELECT split_part(url, '?', 1) AS path, count(*) AS request_count, count(DISTINCT url) AS distinct_urls
FROM requests GROUP BY path ORDER BY request_count DESC, path LIMIT 20
"""

#: Bytes per URL.
BYTES_PER_URL_SQL = REQUESTS_CTE + """
SELECT url, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes, avg(bytes) AS avg_bytes
FROM requests GROUP BY url
"""

#: Five most requested URLs per server.
TOP_URLS_PER_SERVER_SQL = REQUESTS_CTE + """
, c AS (SELECT lower(trim(server)) AS server, url, count(*) AS request_count FROM requests
        WHERE server IS NOT NULL GROUP BY 1, 2)
SELECT server, CAST(rank AS INTEGER) AS rank, url, request_count FROM (
  SELECT *, row_number() OVER (PARTITION BY server ORDER BY request_count DESC, url) AS rank FROM c)
WHERE rank <= 5
"""

#: Requests, errors and clients per UTC hour of day.
HOURLY_REQUESTS_SQL = REQUESTS_CTE + """
SELECT hour, count(*) AS request_count, count(*) FILTER (WHERE status >= 400) AS error_count,
       count(DISTINCT ip) AS distinct_ips
FROM requests WHERE hour IS NOT NULL GROUP BY hour ORDER BY hour
"""

#: Requests per UTC hour and status class.
STATUS_CLASS_BY_HOUR_SQL = REQUESTS_CTE + """
SELECT date_trunc('hour', timestamp) AS hour_start, substr(CAST(status AS VARCHAR), 1, 1) || 'xx' AS status_class,
       count(*) AS requests
FROM requests WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

#: Daily summary.
DAILY_TRAFFIC_SUMMARY_SQL = REQUESTS_CTE + """
SELECT CAST(timestamp AS DATE) AS day, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
       CAST(sum(bytes) AS BIGINT) AS total_bytes, count(DISTINCT ip) AS distinct_ips, count(DISTINCT url) AS distinct_urls
FROM requests WHERE timestamp IS NOT NULL GROUP BY 1
"""

#: The 20 URLs with most errors.
TOP_ERROR_URLS_SQL = REQUESTS_CTE + """
SELECT url, errors, requests, errors / requests AS error_rate FROM (
  SELECT url, count(*) FILTER (WHERE status >= 400) AS errors, count(*) AS requests FROM requests GROUP BY url)
WHERE errors > 0 ORDER BY errors DESC, url LIMIT 20
"""

#: The 20 addresses receiving most bytes.
TOP_BANDWIDTH_IPS_SQL = REQUESTS_CTE + """
SELECT ip, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes, count(*) AS requests
FROM requests GROUP BY ip ORDER BY total_bytes DESC, ip LIMIT 20
"""

#: First five requests.
PREVIEW_REQUESTS_SQL = REQUESTS_CTE + """
SELECT ip, timestamp, method, url, status FROM requests
ORDER BY timestamp ASC NULLS LAST, ip, method, url, status LIMIT 5
"""

#: Traffic per site.
SITE_TRAFFIC_SUMMARY_SQL = REQUESTS_CTE + """
SELECT CASE WHEN s.server IS NULL THEN 'unknown' WHEN s.site IS NULL THEN 'unassigned' ELSE s.site END AS site,
       count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes, count(DISTINCT r.ip) AS distinct_ips
FROM requests r LEFT JOIN servers s ON lower(trim(r.server)) = s.server
GROUP BY 1
"""

#: Per-client profile.
IP_ERROR_PROFILE_SQL = REQUESTS_CTE + """
SELECT ip, count(*) AS total_requests, count(*) FILTER (WHERE status >= 400) AS error_count,
       count(*) FILTER (WHERE status >= 400) / count(*) AS error_rate
FROM requests GROUP BY ip
"""

_PROFILE_CTE = REQUESTS_CTE + ", profile AS (" + IP_ERROR_PROFILE_SQL.replace(REQUESTS_CTE, "") + ")\n"

#: High-volume clients.
HIGH_VOLUME_IPS_SQL = _PROFILE_CTE + """
SELECT * FROM profile WHERE total_requests > 100 ORDER BY total_requests DESC, ip
"""

#: High-error clients.
HIGH_ERROR_IPS_SQL = _PROFILE_CTE + """
SELECT * FROM profile WHERE error_rate > 0.3 AND total_requests > 10 ORDER BY error_rate DESC, ip
"""

#: Detector counts.
ANOMALY_COUNTS_SQL = _PROFILE_CTE + """
SELECT count(*) FILTER (WHERE total_requests > 100) AS high_volume_count,
       count(*) FILTER (WHERE error_rate > 0.3 AND total_requests > 10) AS high_error_count
FROM profile
"""

#: Both detectors in one table.
DETECTIONS_SQL = _PROFILE_CTE + """
SELECT 'high_volume' AS detector, ip, total_requests, error_count, error_rate FROM profile WHERE total_requests > 100
UNION ALL
SELECT 'high_error', ip, total_requests, error_count, error_rate FROM profile
WHERE error_rate > 0.3 AND total_requests > 10
"""

#: Flag counts over the threshold grid.
THRESHOLD_SWEEP_SQL = _PROFILE_CTE + """
, grid AS (SELECT CAST(t AS BIGINT) AS ip_threshold, CAST(r AS DOUBLE) AS error_rate_threshold
           FROM (VALUES (10), (50), (100), (200), (500), (1000)) a(t), (VALUES (0.1), (0.3), (0.5), (0.9)) b(r))
SELECT g.ip_threshold, g.error_rate_threshold,
       count(p.ip) FILTER (WHERE p.total_requests > g.ip_threshold) AS high_volume_count,
       count(p.ip) FILTER (WHERE p.error_rate > g.error_rate_threshold AND p.total_requests > 10) AS high_error_count,
       count(p.ip) FILTER (WHERE p.total_requests > g.ip_threshold AND p.error_rate > g.error_rate_threshold
                                 AND p.total_requests > 10) AS both_count
FROM grid g LEFT JOIN profile p ON TRUE GROUP BY 1, 2
"""

#: Detectors per UTC hour.
HOURLY_IP_DETECTION_SQL = REQUESTS_CTE + """
SELECT * FROM (
  SELECT window_start, ip, total_requests, error_count, error_count / total_requests AS error_rate,
         total_requests > 100 AS high_volume, error_count / total_requests > 0.3 AND total_requests > 10 AS high_error
  FROM (SELECT date_trunc('hour', timestamp) AS window_start, ip, count(*) AS total_requests,
               count(*) FILTER (WHERE status >= 400) AS error_count
        FROM requests WHERE timestamp IS NOT NULL GROUP BY 1, 2))
WHERE high_volume OR high_error
"""

#: Requests and errors per flagged (ip, url).
FLAGGED_IP_URL_BREAKDOWN_SQL = _PROFILE_CTE + """
SELECT r.ip, r.url, count(*) AS requests, count(*) FILTER (WHERE r.status >= 400) AS errors
FROM requests r JOIN profile p ON r.ip = p.ip
WHERE p.total_requests > 100 OR (p.error_rate > 0.3 AND p.total_requests > 10)
GROUP BY 1, 2
"""

#: Per-minute activity of high-error clients.
ATTACK_TIMELINE_SQL = _PROFILE_CTE + """
SELECT date_trunc('minute', r.timestamp) AS minute_start, count(*) AS requests,
       count(*) FILTER (WHERE r.status >= 400) AS errors, count(DISTINCT r.ip) AS active_ips
FROM requests r JOIN profile p ON r.ip = p.ip
WHERE p.error_rate > 0.3 AND p.total_requests > 10 AND r.timestamp IS NOT NULL
GROUP BY 1
"""

#: (ip, minute) pairs above 60 requests.
RATE_LIMIT_VIOLATIONS_SQL = REQUESTS_CTE + """
SELECT ip, date_trunc('minute', timestamp) AS minute_start, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400) AS errors
FROM requests WHERE timestamp IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 60
"""

#: 404 profile per client.
NOT_FOUND_PROFILE_SQL = REQUESTS_CTE + """
SELECT ip, not_found, distinct_not_found_urls, requests, not_found / requests AS not_found_share FROM (
  SELECT ip, count(*) FILTER (WHERE status = 404) AS not_found,
         count(DISTINCT CASE WHEN status = 404 THEN url END) AS distinct_not_found_urls, count(*) AS requests
  FROM requests GROUP BY ip)
WHERE not_found > 0
"""

_MINUTES_CTE = REQUESTS_CTE + """
, per_minute AS (SELECT date_trunc('minute', timestamp) AS minute_start, count(*) AS requests,
                        count(*) FILTER (WHERE status >= 400) AS errors, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
                 FROM requests WHERE timestamp IS NOT NULL GROUP BY 1),
grid AS (SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start
         FROM per_minute),
series AS (SELECT g.minute_start, coalesce(p.requests, 0) AS requests, coalesce(p.errors, 0) AS errors,
                  coalesce(p.total_bytes, 0) AS total_bytes
           FROM grid g LEFT JOIN per_minute p USING (minute_start))
"""

#: Gap-filled per-minute series.
REQUESTS_PER_MINUTE_SQL = _MINUTES_CTE + "SELECT * FROM series ORDER BY minute_start"

_BUCKETS_CTE = REQUESTS_CTE + """
, per_bucket AS (SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) AS bucket_start, count(*) AS requests,
                        count(*) FILTER (WHERE status >= 400) AS errors
                 FROM requests WHERE timestamp IS NOT NULL GROUP BY 1),
grid AS (SELECT unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 5 MINUTE)) AS bucket_start
         FROM per_bucket),
series AS (SELECT g.bucket_start, coalesce(p.requests, 0) AS requests, coalesce(p.errors, 0) AS errors
           FROM grid g LEFT JOIN per_bucket p USING (bucket_start))
"""

#: Volume spikes against the previous hour.
REQUEST_VOLUME_SPIKES_SQL = _BUCKETS_CTE + """
SELECT bucket_start, requests, baseline_mean, baseline_sd,
       coalesce(requests > baseline_mean + 3 * baseline_sd, false) AS is_spike
FROM (SELECT bucket_start, requests,
             CASE WHEN count(*) OVER w = 12 THEN avg(requests) OVER w END AS baseline_mean,
             CASE WHEN count(*) OVER w = 12 THEN stddev_pop(requests) OVER w END AS baseline_sd
      FROM series WINDOW w AS (ORDER BY bucket_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
"""

#: Error-rate surges against the previous hour.
ERROR_RATE_SURGES_SQL = _BUCKETS_CTE + """
SELECT bucket_start, requests, errors, error_rate, baseline_rate,
       coalesce(requests >= 50 AND baseline_rate IS NOT NULL AND error_rate >= baseline_rate + 0.2, false) AS is_surge
FROM (SELECT bucket_start, requests, errors,
             CASE WHEN requests > 0 THEN errors / requests END AS error_rate,
             CASE WHEN count(*) OVER w = 12 AND sum(requests) OVER w > 0
                  THEN sum(errors) OVER w / sum(requests) OVER w END AS baseline_rate
      FROM series WINDOW w AS (ORDER BY bucket_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
"""

#: Error-rate surges per server.
SERVER_ERROR_SURGES_SQL = REQUESTS_CTE + """
, per_bucket AS (SELECT lower(trim(server)) AS server, time_bucket(INTERVAL 5 MINUTE, timestamp) AS bucket_start,
                        count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors
                 FROM requests WHERE timestamp IS NOT NULL AND server IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT server, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 5 MINUTE)) AS bucket_start
         FROM per_bucket GROUP BY server),
series AS (SELECT g.server, g.bucket_start, coalesce(p.requests, 0) AS requests, coalesce(p.errors, 0) AS errors
           FROM grid g LEFT JOIN per_bucket p USING (server, bucket_start))
SELECT server, bucket_start, requests, errors, error_rate, baseline_rate FROM (
  SELECT server, bucket_start, requests, errors,
         CASE WHEN requests > 0 THEN errors / requests END AS error_rate,
         CASE WHEN count(*) OVER w = 12 AND sum(requests) OVER w > 0
              THEN sum(errors) OVER w / sum(requests) OVER w END AS baseline_rate
  FROM series WINDOW w AS (PARTITION BY server ORDER BY bucket_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
WHERE requests >= 20 AND baseline_rate IS NOT NULL AND error_rate >= baseline_rate + 0.2
"""

#: Exponentially weighted moving average per minute, by exact recursion.
EWMA_TRAFFIC_ALERTS_SQL = _MINUTES_CTE.replace("WITH logged AS", "WITH RECURSIVE logged AS", 1) + """
, numbered AS (SELECT row_number() OVER (ORDER BY minute_start) AS i, minute_start, requests FROM series),
rec(i, minute_start, requests, ewma, prev) AS (
  SELECT i, minute_start, requests, CAST(requests AS DOUBLE), CAST(NULL AS DOUBLE) FROM numbered WHERE i = 1
  UNION ALL
  SELECT n.i, n.minute_start, n.requests, 0.1 * n.requests + 0.9 * r.ewma, r.ewma
  FROM rec r JOIN numbered n ON n.i = r.i + 1)
SELECT minute_start, requests, ewma, coalesce(requests > 3 * prev AND requests >= 20, false) AS is_alert FROM rec
"""

_SESSIONS_CTE = REQUESTS_CTE + """
, timed AS (SELECT *, epoch(timestamp) AS sec FROM requests WHERE timestamp IS NOT NULL),
marked AS (SELECT *, lag(sec) OVER (PARTITION BY ip ORDER BY sec, file_path, line_no) AS prev_sec FROM timed),
numbered AS (SELECT *, sum(CASE WHEN prev_sec IS NULL OR sec - prev_sec > 1800 THEN 1 ELSE 0 END)
                         OVER (PARTITION BY ip ORDER BY sec, file_path, line_no ROWS UNBOUNDED PRECEDING) AS sid
             FROM marked)
"""

#: Client sessions.
IP_SESSIONS_SQL = _SESSIONS_CTE + """
SELECT ip, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS requests,
       count(*) FILTER (WHERE status >= 400) AS errors, count(DISTINCT url) AS distinct_urls,
       CAST(epoch(max(timestamp)) - epoch(min(timestamp)) AS BIGINT) AS duration_seconds
FROM numbered GROUP BY ip, sid
"""

#: Consecutive URL pairs within sessions.
URL_TRANSITIONS_SQL = _SESSIONS_CTE + """
, pairs AS (SELECT ip, lag(url) OVER (PARTITION BY ip, sid ORDER BY sec, file_path, line_no) AS from_url, url AS to_url
            FROM numbered)
SELECT from_url, to_url, count(*) AS transitions, count(DISTINCT ip) AS ips
FROM pairs WHERE from_url IS NOT NULL GROUP BY 1, 2
"""

#: Exact distinct clients per UTC hour.
DISTINCT_IPS_PER_HOUR_SQL = REQUESTS_CTE + """
SELECT date_trunc('hour', timestamp) AS hour_start, count(*) AS requests, count(DISTINCT ip) AS distinct_ips
FROM requests WHERE timestamp IS NOT NULL GROUP BY 1
"""

#: First and last sightings per client.
IP_FIRST_LAST_SEEN_SQL = REQUESTS_CTE + """
SELECT ip, count(*) AS requests, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       count(DISTINCT CAST(timestamp AS DATE)) AS active_days
FROM requests GROUP BY ip
"""

#: Active and new clients per day.
NEW_IPS_PER_DAY_SQL = REQUESTS_CTE + """
, firsts AS (SELECT ip, CAST(min(timestamp) AS DATE) AS day FROM requests WHERE timestamp IS NOT NULL GROUP BY ip),
active AS (SELECT CAST(timestamp AS DATE) AS day, count(DISTINCT ip) AS active_ips FROM requests
           WHERE timestamp IS NOT NULL GROUP BY 1)
SELECT a.day, a.active_ips, count(f.ip) AS new_ips FROM active a LEFT JOIN firsts f USING (day)
GROUP BY a.day, a.active_ips
"""

#: One row per logged line with its delivery count.
DELIVERED_LINES_SQL = """
SELECT file_path, line_no, value, server, timezone('UTC', ingested_at) AS ingested_at, deliveries FROM (
  SELECT *, count(*) OVER (PARTITION BY file_path, line_no) AS deliveries,
         row_number() OVER (PARTITION BY file_path, line_no ORDER BY ingested_at) AS rn
  FROM access_lines)
WHERE rn = 1
"""

#: Dropped and impossible-date lines per server.
MALFORMED_LINE_REPORT_SQL = REQUESTS_CTE.replace("\nrequests AS (", "\nreq_unused AS (", 1) + """
, tagged AS (SELECT lower(trim(server)) AS server, ip IS NOT NULL AND ip <> '' AS kept,
                    CASE WHEN regexp_matches(timestamp_str, '^\\d\\d/[A-Za-z]{3}/\\d{4}:\\d\\d:\\d\\d:\\d\\d [+\\-]\\d{4}$')
                         THEN try_strptime(timestamp_str, '%d/%b/%Y:%H:%M:%S %z') END AS ts
             FROM fields)
SELECT server, count(*) AS lines, count(*) FILTER (WHERE NOT kept) AS dropped,
       count(*) FILTER (WHERE kept AND ts IS NULL) AS bad_time,
       count(*) FILTER (WHERE NOT kept) / count(*) AS dropped_share
FROM tagged GROUP BY server
"""

#: Late deliveries per server and day.
LATE_ARRIVAL_REPORT_SQL = REQUESTS_CTE + """
SELECT lower(trim(server)) AS server, CAST(timestamp AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE epoch_us(timezone('UTC', ingested_at)) - epoch_us(timestamp) > 3600000000) AS late,
       CAST(floor(max(epoch_us(timezone('UTC', ingested_at)) - epoch_us(timestamp)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM requests WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

#: Declared against logged clock offsets.
SERVER_OFFSET_CHECK_SQL = REQUESTS_CTE + """
SELECT s.server, s.utc_offset, count(r.ip) AS requests,
       count(r.ip) FILTER (WHERE right(r.timestamp_str, 5) <> s.utc_offset) AS offset_mismatch
FROM servers s LEFT JOIN requests r ON lower(trim(r.server)) = s.server
GROUP BY s.server, s.utc_offset
"""

#: Lines whose server tag is missing or unknown.
UNKNOWN_SERVER_LINES_SQL = """
WITH logged AS (
  SELECT * FROM access_lines
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY ingested_at) = 1
)
SELECT l.server, count(*) AS lines, max(n.server) AS normalized
FROM logged l LEFT JOIN servers n ON lower(trim(l.server)) = n.server
WHERE l.server IS NULL OR l.server NOT IN (SELECT server FROM servers)
GROUP BY l.server
"""

_LABELS_CTE = """
WITH clean AS (SELECT label_id, lower(trim(ip)) AS ip, lower(trim(verdict)) AS verdict, labeled_at, source
               FROM ip_labels WHERE verdict IS NOT NULL),
latest AS (SELECT ip, verdict, timezone('UTC', labeled_at) AS labeled_at, source, label_id, labels, changed FROM (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY labeled_at DESC, label_id DESC) AS rn,
         count(*) OVER (PARTITION BY ip) AS labels,
         count(DISTINCT verdict) OVER (PARTITION BY ip) > 1 AS changed
  FROM clean) WHERE rn = 1)
"""

#: Current verdict per address.
LATEST_IP_LABELS_SQL = _LABELS_CTE + "SELECT * FROM latest"

#: Addresses with disagreeing labels.
LABEL_CONFLICTS_SQL = _LABELS_CTE + """
SELECT ip, list_sort(list(DISTINCT verdict)) AS verdicts, count(*) AS labels,
       timezone('UTC', min(labeled_at)) AS first_labeled_at, timezone('UTC', max(labeled_at)) AS last_labeled_at
FROM clean GROUP BY ip HAVING count(DISTINCT verdict) > 1
"""

_LABELS_AND_PROFILE = _PROFILE_CTE + "," + _LABELS_CTE.replace("WITH", "", 1)

#: Labels with the traffic of their address.
LABELED_IP_ACTIVITY_SQL = _LABELS_AND_PROFILE + """
, traffic AS (SELECT lower(ip) AS ip, sum(total_requests) AS t, sum(error_count) AS e FROM profile GROUP BY 1)
SELECT l.ip, l.verdict, CAST(coalesce(t.t, 0) AS BIGINT) AS total_requests, CAST(coalesce(t.e, 0) AS BIGINT) AS error_count,
       CASE WHEN coalesce(t.t, 0) > 0 THEN CAST(t.e AS DOUBLE) / t.t END AS error_rate
FROM latest l LEFT JOIN traffic t ON l.ip = t.ip
"""

#: Detector scores against current verdicts.
DETECTOR_EVALUATION_SQL = _LABELS_AND_PROFILE + """
, flags AS (SELECT lower(ip) AS ip, bool_or(total_requests > 100) AS hv,
                   bool_or(error_rate > 0.3 AND total_requests > 10) AS he FROM profile GROUP BY 1),
scored AS (SELECT l.verdict = 'malicious' AS pos, coalesce(f.hv, false) AS hv, coalesce(f.he, false) AS he
           FROM latest l LEFT JOIN flags f ON l.ip = f.ip),
counts AS (
  SELECT 'high_volume' AS detector, count(*) FILTER (WHERE hv AND pos) AS tp, count(*) FILTER (WHERE hv AND NOT pos) AS fp,
         count(*) FILTER (WHERE NOT hv AND pos) AS fn FROM scored
  UNION ALL
  SELECT 'high_error', count(*) FILTER (WHERE he AND pos), count(*) FILTER (WHERE he AND NOT pos),
         count(*) FILTER (WHERE NOT he AND pos) FROM scored)
SELECT detector, tp AS true_pos, fp AS false_pos, fn AS false_neg,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM counts
"""

#: Crawler share of traffic per site.
CRAWLER_TRAFFIC_SHARE_SQL = REQUESTS_CTE + "," + _LABELS_CTE.replace("WITH", "", 1) + """
SELECT site, count(*) AS requests, count(*) FILTER (WHERE crawler) AS crawler_requests,
       count(*) FILTER (WHERE crawler) / count(*) AS crawler_share
FROM (SELECT CASE WHEN s.server IS NULL THEN 'unknown' WHEN s.site IS NULL THEN 'unassigned' ELSE s.site END AS site,
             lower(r.ip) IN (SELECT ip FROM latest WHERE verdict = 'crawler') AS crawler
      FROM requests r LEFT JOIN servers s ON lower(trim(r.server)) = s.server)
GROUP BY site
"""

_EXTENDED_CTE = REQUESTS_CTE + r"""
, ext AS (
  SELECT r.*, l.value,
    regexp_extract(l.value, '^([^\s\x0B]+) [^\s\x0B]+ [^\s\x0B]+ \[([\w:/]+[\s\x0B][+\-]\d{4})\] "([^\s\x0B]+) ([^\s\x0B]+)[\s\x0B]*[^\s\x0B]*" (\d{3}) (\d+) "([^"]*)" "([^"]*)"', 0) <> '' AS has_pair,
    regexp_extract(l.value, '^([^\s\x0B]+) [^\s\x0B]+ [^\s\x0B]+ \[([\w:/]+[\s\x0B][+\-]\d{4})\] "([^\s\x0B]+) ([^\s\x0B]+)[\s\x0B]*[^\s\x0B]*" (\d{3}) (\d+) "([^"]*)" "([^"]*)"', 7) AS ref_raw,
    regexp_extract(l.value, '^([^\s\x0B]+) [^\s\x0B]+ [^\s\x0B]+ \[([\w:/]+[\s\x0B][+\-]\d{4})\] "([^\s\x0B]+) ([^\s\x0B]+)[\s\x0B]*[^\s\x0B]*" (\d{3}) (\d+) "([^"]*)" "([^"]*)"', 8) AS ua_raw,
    regexp_extract(l.value, '^([^\s\x0B]+) [^\s\x0B]+ [^\s\x0B]+ \[([\w:/]+[\s\x0B][+\-]\d{4})\] "([^\s\x0B]+) ([^\s\x0B]+)[\s\x0B]*[^\s\x0B]*" (\d{3}) (\d+) "[^"]*" "[^"]*" (\d+(?:\.\d+)?|\.\d+)[\s\x0B]*$', 7) AS rt_raw
  FROM requests r JOIN logged l USING (file_path, line_no)
),
extended AS (
  SELECT file_path, line_no, ip, timestamp_str, method, url, status, bytes, timestamp, hour, minute,
         CASE WHEN has_pair AND ref_raw <> '-' THEN ref_raw END AS referrer,
         CASE WHEN has_pair AND ua_raw <> '-' THEN ua_raw END AS user_agent,
         CASE WHEN rt_raw <> '' THEN TRY_CAST(rt_raw AS DOUBLE) END AS response_time,
         server
  FROM ext)
"""

#: Requests with referrer, user agent and response time.
EXTENDED_REQUESTS_SQL = _EXTENDED_CTE + """
SELECT file_path, line_no, ip, timestamp_str, method, url, status, bytes, timestamp, hour, minute,
       referrer, user_agent, response_time FROM extended
"""

#: Requests per user agent.
USER_AGENT_BREAKDOWN_SQL = _EXTENDED_CTE + """
SELECT user_agent, count(*) AS requests, count(DISTINCT ip) AS distinct_ips,
       count(*) FILTER (WHERE status >= 400) / count(*) AS error_rate
FROM extended WHERE user_agent IS NOT NULL GROUP BY 1
"""

#: Requests per referring host.
REFERRER_HOSTS_SQL = _EXTENDED_CTE + """
SELECT CASE WHEN strpos(referrer, '://') > 0 THEN lower(regexp_extract(referrer, '(?s)^.*?://([^/?#:]*)', 1)) END AS host,
       count(*) AS requests, count(DISTINCT ip) AS distinct_ips
FROM extended WHERE referrer IS NOT NULL GROUP BY 1
"""

#: Requests with a size of '-' kept.
KEEP_MISSING_SIZE_SQL = REQUESTS_CTE.replace(r"(\d{3}) (\d+)'", r"(\d{3}) (\d+|-)'") + """
SELECT file_path, line_no, ip, timestamp_str, method, url, status, bytes, timestamp, hour, minute FROM requests
"""

#: Quarantined lines.
QUARANTINE_SQL = REQUESTS_CTE + """
SELECT file_path, line_no, value, CASE WHEN value IS NULL THEN 'null_line' ELSE 'no_match' END AS reason,
       timezone('UTC', ingested_at) AS ingested_at
FROM fields WHERE ip IS NULL OR ip = ''
"""

#: Run request validation.
VALIDATE_SYNTH_RUNS_SQL = """
WITH known AS (SELECT profile FROM traffic_profiles GROUP BY profile
               HAVING count(*) FILTER (WHERE field = 'url' AND weight > 0) > 0
                  AND count(*) FILTER (WHERE field = 'method' AND weight > 0) > 0
                  AND count(*) FILTER (WHERE field = 'status' AND weight > 0) > 0),
checked AS (
  SELECT run_id, CASE
    WHEN profile NOT IN (SELECT profile FROM known) THEN 'unknown_profile'
    WHEN num_requests < 0 THEN 'negative_requests'
    WHEN attack_profile IS NOT NULL AND attack_profile NOT IN (SELECT profile FROM known) THEN 'unknown_attack_profile'
    WHEN attack_profile IS NOT NULL AND (attack_share IS NULL OR attack_share < 0 OR attack_share > 1) THEN 'bad_attack_share'
    WHEN attack_profile IS NOT NULL AND (attacker_count IS NULL OR attacker_count < 1) THEN 'no_attackers'
    WHEN attack_profile IS NOT NULL AND (attack_duration_seconds IS NULL OR attack_duration_seconds > duration_seconds)
      THEN 'attack_longer_than_run'
    WHEN attack_profile IS NOT NULL AND attack_offset_seconds IS NOT NULL
         AND (attack_offset_seconds < 0 OR attack_offset_seconds + attack_duration_seconds > duration_seconds)
      THEN 'attack_outside_run'
  END AS reason FROM synth_runs)
SELECT run_id, reason IS NULL AS valid, reason FROM checked
"""

#: Per-address features with current verdict.
IP_FEATURE_TABLE_SQL = REQUESTS_CTE + "," + _LABELS_CTE.replace("WITH", "", 1) + """
, per_minute AS (SELECT ip, date_trunc('minute', timestamp) AS m, count(*) AS n FROM requests GROUP BY 1, 2),
peaks AS (SELECT ip, count(m) AS active_minutes, coalesce(max(n) FILTER (WHERE m IS NOT NULL), 0) AS peak
          FROM per_minute GROUP BY ip),
f AS (SELECT ip, count(*) AS requests,
             count(*) FILTER (WHERE status >= 400) / count(*) AS error_rate,
             count(*) FILTER (WHERE status BETWEEN 400 AND 499) / count(*) AS client_error_rate,
             count(*) FILTER (WHERE status >= 500) / count(*) AS server_error_rate,
             count(*) FILTER (WHERE method = 'POST') / count(*) AS post_share,
             count(DISTINCT url) AS distinct_urls, avg(bytes) AS avg_bytes
      FROM requests GROUP BY ip)
SELECT f.ip, f.requests, f.error_rate, f.client_error_rate, f.server_error_rate, f.post_share, f.distinct_urls,
       f.avg_bytes, p.active_minutes, p.peak AS peak_minute_requests, l.verdict AS label
FROM f JOIN peaks p USING (ip) LEFT JOIN latest l ON lower(f.ip) = l.ip
"""

#: The summary bundle in one table.
TRAFFIC_SUMMARY_SQL = REQUESTS_CTE + """
SELECT 'top_urls' AS summary, CAST(row_number() OVER (ORDER BY count(*) DESC, url) AS INTEGER) AS rank,
       url AS item, count(*) AS request_count
FROM requests GROUP BY url QUALIFY rank <= 20
UNION ALL
SELECT 'top_ips', CAST(row_number() OVER (ORDER BY count(*) DESC, ip) AS INTEGER), ip, count(*)
FROM requests GROUP BY ip QUALIFY row_number() OVER (ORDER BY count(*) DESC, ip) <= 20
UNION ALL
SELECT 'status_distribution', CAST(row_number() OVER (ORDER BY status) AS INTEGER), CAST(status AS VARCHAR), count(*)
FROM requests GROUP BY status
"""

#: Headline counts of a whole analysis run.
LOG_ANALYSIS_RUN_SQL = _PROFILE_CTE + """
SELECT (SELECT count(*) FROM requests) AS request_count, (SELECT count(*) FROM profile) AS distinct_ips,
       (SELECT count(DISTINCT status) FROM requests) AS status_codes,
       (SELECT count(*) FROM profile WHERE total_requests > 100) AS high_volume_count,
       (SELECT count(*) FROM profile WHERE error_rate > 0.3 AND total_requests > 10) AS high_error_count
"""

#: Requests dated 2026-03-04 or 2026-03-05.
BACKFILLED_DATES_SQL = REQUEST_TABLE_SQL.rstrip() + """
WHERE CAST(timestamp AS DATE) BETWEEN DATE '2026-03-04' AND DATE '2026-03-05'
"""

_DAILY_FLAGS_CTE = REQUESTS_CTE + """
, per_day AS (SELECT CAST(timestamp AS DATE) AS day, ip, count(*) AS n, count(*) FILTER (WHERE status >= 400) AS e
              FROM requests WHERE timestamp IS NOT NULL GROUP BY 1, 2),
flags AS (SELECT day, ip, n > 100 AS hv, e / n > 0.3 AND n > 10 AS he FROM per_day WHERE n > 100 OR (e / n > 0.3 AND n > 10))
"""

#: Registry of daily flags.
FLAGGED_IP_REGISTRY_SQL = _DAILY_FLAGS_CTE + """
SELECT ip, min(day) AS first_flag_day, max(day) AS last_flag_day, count(*) AS flagged_days,
       bool_or(hv) AS ever_high_volume, bool_or(he) AS ever_high_error
FROM flags GROUP BY ip
"""

#: Periods of consecutive flagged days.
IP_FLAG_HISTORY_SQL = _DAILY_FLAGS_CTE + """
SELECT ip, min(day) AS valid_from, max(day) AS valid_to, count(*) AS days
FROM (SELECT ip, day, day - CAST(row_number() OVER (PARTITION BY ip ORDER BY day) AS INTEGER) AS island FROM flags)
GROUP BY ip, island
"""

#: Hourly rollup by server and status.
HOURLY_ROLLUP_SQL = REQUESTS_CTE + """
SELECT date_trunc('hour', timestamp) AS hour_start, lower(trim(server)) AS server, status, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM requests WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

#: Per-day client profile.
IP_DAILY_PROFILE_SQL = REQUESTS_CTE + """
SELECT CAST(timestamp AS DATE) AS day, ip, count(*) AS requests, count(*) FILTER (WHERE status >= 400) AS errors,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM requests WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

#: Display report of the ten busiest high-volume clients.
ANOMALOUS_IP_REPORT_SQL = _PROFILE_CTE + """
SELECT ip AS "IP Address", format('{:,}', total_requests) AS "Total Requests", format('{:,}', error_count) AS "Error Count",
       printf('%.1f', error_rate * 100.0) || '%' AS "Error Rate"
FROM profile WHERE total_requests > 100 ORDER BY total_requests DESC, ip LIMIT 10
"""

#: Log files and their lines that never arrived.
MISSING_LOG_LINES_SQL = """
WITH arrived AS (SELECT DISTINCT file_path, line_no FROM access_lines WHERE line_no >= 1),
files AS (SELECT file_path, count(*) AS lines, max(line_no) AS last_line_no FROM arrived GROUP BY file_path),
missing AS (SELECT file_path, min(n) AS first_missing
            FROM (SELECT file_path, unnest(range(1, last_line_no + 1)) AS n FROM files) f
            WHERE NOT EXISTS (SELECT 1 FROM arrived a WHERE a.file_path = f.file_path AND a.line_no = f.n) GROUP BY file_path)
SELECT file_path, lines, last_line_no, last_line_no - lines AS missing_lines, first_missing FROM files LEFT JOIN missing USING (file_path)
"""

#: Requests of addresses while the verdict in force was malicious.
UNBLOCKED_MALICIOUS_IPS_SQL = REQUESTS_CTE + """
, labels AS (SELECT lower(trim(ip)) AS ip, lower(trim(verdict)) AS verdict, labeled_at, label_id FROM ip_labels WHERE verdict IS NOT NULL),
judged AS (SELECT lower(r.ip) AS ip, r.status, r.timestamp,
             (SELECT arg_max(l.verdict, (l.labeled_at, l.label_id)) FROM labels l WHERE l.ip = lower(r.ip) AND l.labeled_at <= r.timestamp) AS verdict
           FROM requests r WHERE r.timestamp IS NOT NULL)
SELECT ip, count(*) AS requests, count(*) FILTER (WHERE status < 400) AS served, min(timestamp) AS first_request, max(timestamp) AS last_request
FROM judged WHERE verdict = 'malicious' GROUP BY ip
"""


def _top(column: str) -> str:
    return (f"(SELECT {{'v': {column}, 'n': count(*)}} FROM involved i WHERE i.kind = s.kind AND i.scope IS NOT DISTINCT FROM s.scope "
            f"AND i.first = s.first AND i.counted AND {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)")


#: Runs of surge and spike buckets with the values most involved in each.
INCIDENT_REPORT_SQL = REQUESTS_CTE + f"""
, flags AS (
  SELECT 'error_surge' AS kind, NULL AS scope, bucket_start FROM ({ERROR_RATE_SURGES_SQL}) WHERE is_surge
  UNION ALL SELECT 'traffic_spike', NULL, bucket_start FROM ({REQUEST_VOLUME_SPIKES_SQL}) WHERE is_spike
  UNION ALL SELECT 'server_error_surge', server, bucket_start FROM ({SERVER_ERROR_SURGES_SQL})),
runs AS (SELECT *, bucket_start - INTERVAL 5 MINUTE * row_number() OVER (PARTITION BY kind, scope ORDER BY bucket_start) AS run FROM flags),
spans AS (SELECT kind, scope, min(bucket_start) AS first, max(bucket_start) + INTERVAL 5 MINUTE AS past FROM runs GROUP BY kind, scope, run),
involved AS MATERIALIZED (
  SELECT s.kind, s.scope, s.first, r.status, r.url, r.ip, lower(trim(r.server)) AS server, s.kind = 'traffic_spike' OR r.status >= 400 AS counted
  FROM spans s JOIN requests r ON r.timestamp >= s.first AND r.timestamp < s.past AND (s.scope IS NULL OR s.scope = lower(trim(r.server)))),
tops AS (SELECT kind, first, past,
    (SELECT count(*) FROM involved i WHERE i.kind = s.kind AND i.scope IS NOT DISTINCT FROM s.scope AND i.first = s.first) AS requests,
    (SELECT count(*) FROM involved i WHERE i.kind = s.kind AND i.scope IS NOT DISTINCT FROM s.scope AND i.first = s.first AND status >= 400) AS errors,
    {_top('server')} AS a, {_top('url')} AS b, {_top('status')} AS c, {_top('ip')} AS d FROM spans s)
SELECT kind, first AS incident_start, past AS incident_end, requests, errors, a.v AS top_server, coalesce(a.n, 0) AS top_server_count,
       b.v AS top_url, b.n AS top_url_count, c.v AS top_status, c.n AS top_status_count, d.v AS top_ip, d.n AS top_ip_count
FROM tops
"""

#: Arrivals by date: stored rows, lines that no earlier date brought, and the rest.
SEEN_LINES_SQL = """
WITH arrivals AS (SELECT file_path, line_no, CAST(ingested_at AS DATE) AS day FROM access_lines),
     firsts AS (SELECT min(day) AS day FROM arrivals GROUP BY file_path, line_no),
     fresh AS (SELECT day, count(*) AS n FROM firsts GROUP BY day),
     delivered AS (SELECT day, count(*) AS n FROM arrivals GROUP BY day)
SELECT d.day AS arrival_date, d.n AS delivered_rows, coalesce(f.n, 0) AS new_lines, d.n - coalesce(f.n, 0) AS repeated_rows
FROM delivered d LEFT JOIN fresh f ON d.day = f.day
"""

#: All requests of clients whose current verdict is malicious.
MALICIOUS_REQUESTS_SQL = REQUESTS_CTE + "," + _LABELS_CTE.replace("WITH", "", 1) + """
SELECT file_path, line_no, ip, timestamp_str, method, url, status, bytes, timestamp, hour, minute
FROM requests WHERE lower(trim(ip)) IN (SELECT ip FROM latest WHERE verdict = 'malicious')
"""

#: Traffic per day, and the part of it that clients flagged on the day before sent.
BLOCKLIST_BACKTEST_SQL = _DAILY_FLAGS_CTE + "," + _LABELS_CTE.replace("WITH", "", 1) + """
SELECT p.day AS request_date, CAST(sum(p.n) AS BIGINT) AS requests, CAST(sum(p.e) AS BIGINT) AS errors,
       (SELECT count(*) FROM flags g WHERE g.day + 1 = p.day) AS blocked_ips,
       CAST(coalesce(sum(p.n) FILTER (WHERE f.ip IS NOT NULL), 0) AS BIGINT) AS blocked_requests,
       CAST(coalesce(sum(p.e) FILTER (WHERE f.ip IS NOT NULL), 0) AS BIGINT) AS blocked_errors,
       CAST(coalesce(sum(p.n) FILTER (WHERE f.ip IS NOT NULL AND l.verdict IN ('benign', 'crawler')), 0) AS BIGINT) AS trusted_requests
FROM per_day p LEFT JOIN flags f ON f.ip = p.ip AND f.day + 1 = p.day LEFT JOIN latest l ON l.ip = lower(p.ip)
GROUP BY p.day
"""
