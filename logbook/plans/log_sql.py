"""Reference SQL (DuckDB dialect) stating what each exact access-log job returns.

Each constant is a complete query over the stored tables, registered as views
under their own names.  The test suite runs them in DuckDB and compares the
Spark jobs' results with theirs.  Shared pieces are defined once below.
"""

from logbook.functions.access import LOG_LINE_PATTERN

_P = LOG_LINE_PATTERN.replace("'", "''")
# Names of the grammar's capture groups, in order.
_NAMES = "['ip', 'ident', 'user', 'time', 'offset', 'request', 'status', 'size', 'referrer', 'agent']"

# Parsed requests: every well-formed line, re-deliveries included.
_PARSED = f"""
matched AS (
    SELECT file_name, line_no, received_at, regexp_extract(value, '{_P}', {_NAMES}) AS g
    FROM access_lines
),
parsed AS (
    SELECT file_name, line_no, received_at, g.ip AS ip, g.size AS size, g.agent AS agent
    FROM matched WHERE g.ip <> ''
),
requests AS (
    SELECT *,
           COALESCE(CASE WHEN regexp_full_match(size, '[+-]?[0-9]+') THEN TRY_CAST(size AS INTEGER) END, 0) AS bytes,
           CASE WHEN contains(agent, 'MSIE') THEN 'ie'
                WHEN contains(agent, 'Firefox') THEN 'firefox'
                ELSE 'other' END AS browser
    FROM parsed
)"""

# First deliveries: each (file_name, line_no) once, earliest time, then smallest text.
_FIRST = """
first_delivery AS (
    SELECT file_name, line_no, received_at, value FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_at, value) AS rn
        FROM access_lines
    ) WHERE rn = 1
)"""

# Ingested requests: first deliveries with a well-formed line and a readable time.
_INGESTED = f"""{_FIRST},
fields AS (
    SELECT file_name, line_no, received_at, g.ip AS ip, g.time AS time_text, g.offset AS offset_text,
           g.request AS request, g.status AS status_text, g.size AS size, g.referrer AS referrer, g.agent AS agent
    FROM (SELECT *, regexp_extract(value, '{_P}', {_NAMES}) AS g FROM first_delivery)
),
timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text,
                    '[0-9]{{2}}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN try_strptime(time_text || ' ' || offset_text, '%d/%b/%Y:%H:%M:%S %z') END AS event_time
    FROM fields WHERE ip <> ''
),
requests AS (
    SELECT file_name, line_no, received_at, ip, event_time,
           CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
           date_trunc('hour', event_time AT TIME ZONE 'UTC') AS event_hour,
           request, CAST(status_text AS INTEGER) AS status, size,
           COALESCE(CASE WHEN regexp_full_match(size, '[+-]?[0-9]+') THEN TRY_CAST(size AS INTEGER) END, 0) AS bytes,
           referrer, agent,
           CASE WHEN contains(agent, 'MSIE') THEN 'ie'
                WHEN contains(agent, 'Firefox') THEN 'firefox'
                ELSE 'other' END AS browser
    FROM timed WHERE event_time IS NOT NULL
)"""

PARSED_REQUESTS_SQL = f"""WITH {_PARSED}
SELECT file_name, line_no, received_at, ip, size, bytes, agent, browser FROM requests"""

CLIENT_TRAFFIC_SQL = f"""WITH {_PARSED}
SELECT ip, CAST(sum(bytes) AS BIGINT) AS total_bytes, CAST(sum(bytes) AS DOUBLE) / count(*) AS avg_bytes
FROM requests GROUP BY ip"""

BROWSER_FAMILY_COUNTS_SQL = f"""WITH {_PARSED}
SELECT CAST(count_if(browser = 'ie') AS BIGINT) AS ie,
       CAST(count_if(browser = 'firefox') AS BIGINT) AS firefox,
       CAST(count_if(browser = 'other') AS BIGINT) AS other
FROM requests"""

QUARANTINED_LINES_SQL = f"""SELECT file_name, line_no, received_at, value FROM access_lines
WHERE value IS NULL OR regexp_extract(value, '{_P}', 1) = ''"""

DEDUPLICATED_LINES_SQL = f"""WITH {_FIRST}
SELECT file_name, line_no, received_at, value FROM first_delivery"""

MALFORMED_RATE_BY_FILE_SQL = f"""WITH {_FIRST}
SELECT file_name, count(*) AS lines,
       CAST(count_if(value IS NULL OR regexp_extract(value, '{_P}', 1) = '') AS BIGINT) AS malformed,
       CAST(count_if(value IS NULL OR regexp_extract(value, '{_P}', 1) = '') AS DOUBLE) / count(*) AS malformed_rate
FROM first_delivery GROUP BY file_name"""

INGESTED_REQUESTS_SQL = f"""WITH {_INGESTED}
SELECT file_name, line_no, received_at, ip, event_time, event_date, request, status, size, bytes,
       referrer, agent, browser FROM requests"""

REQUESTS_BY_STATUS_SQL = f"""WITH {_INGESTED}
SELECT status, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM requests GROUP BY status"""

HOURLY_TRAFFIC_SQL = f"""WITH {_INGESTED}
SELECT event_hour, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       count(DISTINCT ip) AS clients
FROM requests GROUP BY event_hour"""

DAILY_CLIENT_TRAFFIC_SQL = f"""WITH {_INGESTED}
SELECT event_date, ip, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM requests GROUP BY event_date, ip"""

TOP_CLIENTS_BY_BYTES_SQL = f"""WITH {_INGESTED},
per_client AS (SELECT ip, CAST(sum(bytes) AS BIGINT) AS total_bytes, count(*) AS requests FROM requests GROUP BY ip)
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, ip) AS INTEGER) AS rank, ip, total_bytes, requests
FROM per_client ORDER BY total_bytes DESC, ip LIMIT 10"""

TOP_REQUEST_TARGETS_SQL = f"""WITH {_INGESTED},
targets AS (
    SELECT regexp_extract(request, '(?s)^[^ ]* (.*) [^ ]*$', 1) AS target, bytes
    FROM requests WHERE regexp_matches(request, '(?s)^[^ ]* .* [^ ]*$')
),
per_target AS (SELECT target, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes FROM targets GROUP BY target)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, target) AS INTEGER) AS rank, target, requests, total_bytes
FROM per_target ORDER BY requests DESC, target LIMIT 20"""

ERROR_RATE_BY_HOUR_SQL = f"""WITH {_INGESTED}
SELECT event_hour, count(*) AS requests, CAST(count_if(status >= 400) AS BIGINT) AS errors,
       CAST(count_if(status >= 400) AS DOUBLE) / count(*) AS error_rate
FROM requests GROUP BY event_hour"""

CLIENT_SESSIONS_SQL = f"""WITH {_INGESTED},
ordered AS (
    SELECT ip, event_time, bytes,
           lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS prev_time
    FROM requests
),
flagged AS (
    SELECT *, sum(CASE WHEN prev_time IS NULL OR event_time - prev_time > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session_no
    FROM ordered
)
SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM flagged GROUP BY ip, session_no"""

BROWSER_SHARE_BY_DAY_SQL = f"""WITH {_INGESTED}
SELECT event_date, CAST(count_if(browser = 'ie') AS BIGINT) AS ie,
       CAST(count_if(browser = 'firefox') AS BIGINT) AS firefox,
       CAST(count_if(browser = 'other') AS BIGINT) AS other
FROM requests GROUP BY event_date"""

RESPONSE_SIZE_HISTOGRAM_SQL = f"""WITH {_INGESTED},
sized AS (
    SELECT CASE WHEN bytes <= 0 THEN 0 ELSE CAST(floor(log2(bytes)) AS INTEGER) + 1 END AS b0, bytes FROM requests
),
fixed AS (
    SELECT CASE WHEN b0 > 0 AND (CAST(1 AS BIGINT) << (b0 - 1)) > bytes THEN b0 - 1
                WHEN b0 > 0 AND (CAST(1 AS BIGINT) << b0) <= bytes THEN b0 + 1
                ELSE b0 END AS bucket, bytes
    FROM sized
)
SELECT CAST(bucket AS INTEGER) AS bucket,
       CAST(CASE WHEN bucket = 0 THEN 0 ELSE CAST(1 AS BIGINT) << (bucket - 1) END AS BIGINT) AS lower_bytes,
       count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM fixed GROUP BY bucket"""

STATUS_BROWSER_ROLLUP_SQL = f"""WITH {_INGESTED},
classed AS (SELECT browser, substr(CAST(status AS VARCHAR), 1, 1) || 'xx' AS status_class, bytes FROM requests)
SELECT 'browser_status' AS level, browser, status_class, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM classed GROUP BY browser, status_class
UNION ALL
SELECT 'browser', browser, NULL, count(*), CAST(sum(bytes) AS BIGINT) FROM classed GROUP BY browser
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(sum(bytes) AS BIGINT) FROM classed"""

TOP_CLIENTS_PER_DAY_SQL = f"""WITH {_INGESTED},
per_day AS (SELECT event_date, ip, count(*) AS requests FROM requests GROUP BY event_date, ip),
ranked AS (
    SELECT event_date, CAST(row_number() OVER (PARTITION BY event_date ORDER BY requests DESC, ip) AS INTEGER) AS rank,
           ip, requests FROM per_day
)
SELECT * FROM ranked WHERE rank <= 3"""

CLIENT_TRAFFIC_UPSERT_SQL = f"""WITH {_INGESTED}
SELECT ip, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM requests GROUP BY ip"""

HOURLY_WINDOWS_SQL = f"""WITH {_INGESTED}
SELECT event_hour AS window_start, event_hour + INTERVAL 1 HOUR AS window_end, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM requests GROUP BY event_hour"""

DAILY_STATUS_TREND_SQL = f"""WITH {_INGESTED}
SELECT event_date, substr(CAST(status AS VARCHAR), 1, 1) || 'xx' AS status_class, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM requests GROUP BY 1, 2"""

_TARGETED = f"""{_INGESTED},
targeted AS (
    SELECT *, CASE WHEN regexp_matches(request, '(?s)^[^ ]* .* [^ ]*$')
                   THEN regexp_extract(request, '(?s)^[^ ]* (.*) [^ ]*$', 1) END AS target
    FROM requests
)"""

PAGE_TRANSITIONS_SQL = f"""WITH {_TARGETED},
gaps AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) > INTERVAL 30 MINUTE, false) AS new_visit
    FROM targeted
),
visits AS (
    SELECT *, count_if(new_visit) OVER (PARTITION BY ip ORDER BY event_time) AS visit FROM gaps
),
steps AS (
    SELECT ip, target AS from_target,
           lead(target) OVER (PARTITION BY ip, visit ORDER BY event_time, file_name, line_no) AS to_target
    FROM visits WHERE target IS NOT NULL
)
SELECT from_target, to_target, count(*) AS steps, count(DISTINCT ip) AS clients
FROM steps WHERE to_target IS NOT NULL GROUP BY from_target, to_target"""

CLIENT_RETENTION_SQL = f"""WITH {_INGESTED},
first_days AS (SELECT ip, min(event_date) AS cohort_date FROM requests GROUP BY ip),
cohorts AS (SELECT cohort_date, count(*) AS members FROM first_days GROUP BY cohort_date)
SELECT cohort_date, CAST(event_date - cohort_date AS INTEGER) AS days_later, count(DISTINCT ip) AS clients,
       count(DISTINCT ip) / any_value(members) AS share
FROM requests JOIN first_days USING (ip) JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, event_date"""

BROKEN_LINKS_SQL = f"""WITH {_TARGETED}
SELECT target, referrer, count(*) AS requests, count(DISTINCT ip) AS clients, max(event_time) AS last_seen
FROM targeted WHERE status = 404 AND target IS NOT NULL AND referrer NOT IN ('', '-')
GROUP BY target, referrer"""

PEAK_CONCURRENT_VISITS_SQL = f"""WITH sessions AS ({CLIENT_SESSIONS_SQL}),
on_date AS (
    SELECT CAST(unnest(generate_series(date_trunc('day', session_start AT TIME ZONE 'UTC'), session_end AT TIME ZONE 'UTC', INTERVAL 1 DAY)) AS DATE) AS visit_date,
           session_start, session_end
    FROM sessions
),
moments AS (
    SELECT DISTINCT visit_date, greatest(session_start, CAST(visit_date AS TIMESTAMP) AT TIME ZONE 'UTC') AS moment FROM on_date
),
levels AS (
    SELECT m.visit_date, moment, count(*) AS n FROM moments m
    JOIN on_date d ON d.visit_date = m.visit_date AND session_start <= moment AND session_end >= moment GROUP BY m.visit_date, moment
)
SELECT visit_date, (SELECT count(*) FROM on_date d WHERE d.visit_date = levels.visit_date) AS visits,
       max(n) AS peak_visits, arg_min(moment, (-n, moment)) AS peak_at
FROM levels GROUP BY visit_date"""

NIGHTLY_PUBLICATION_SQL = f"""WITH {_INGESTED},
received AS (SELECT *, CAST(timezone('UTC', CAST(received_at AS TIMESTAMPTZ)) AS DATE) AS run_date FROM requests),
nights AS (SELECT run_date, event_date, count(*) AS n, sum(bytes) AS b FROM received GROUP BY run_date, event_date)
SELECT run_date, event_date, CAST(row_number() OVER w - 1 AS INTEGER) AS revision,
       CAST(sum(n) OVER w AS BIGINT) AS requests, CAST(sum(b) OVER w AS BIGINT) AS total_bytes
FROM nights WINDOW w AS (PARTITION BY event_date ORDER BY run_date)"""

CLIENT_ERASURE_SQL = f"""WITH {_INGESTED},
stored AS (SELECT 'requests' AS stored_in, event_date, ip = 'ip1' AS listed FROM requests),
quarantine AS (
    SELECT coalesce(split_part(value, ' ', 1) = 'ip1', false) AS listed
    FROM first_delivery ANTI JOIN requests USING (file_name, line_no)
)
SELECT stored_in, event_date, CAST(count_if(listed) AS BIGINT) AS erased, CAST(count_if(NOT listed) AS BIGINT) AS remaining
FROM stored GROUP BY stored_in, event_date
UNION ALL
SELECT 'quarantine', NULL, coalesce(CAST(count_if(listed) AS BIGINT), 0), coalesce(CAST(count_if(NOT listed) AS BIGINT), 0) FROM quarantine"""
