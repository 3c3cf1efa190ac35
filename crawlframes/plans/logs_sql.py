"""DuckDB SQL equivalents of the exact log jobs."""

from crawlframes.plans.shared_sql import (
    ENTRIES,
    ENTRY_LINE,
    LABEL,
    RUNS,
    host_sql,
    timings_cte,
)

CRAWL_LOG_ENTRIES = f"""
WITH {ENTRIES}
SELECT entry_id, run_id, depth, url, keyword_found, links_found,
       IF({LABEL} = 'ERR', NULL, status)::INT AS status_code, IF({LABEL} = 'ERR', status, NULL) AS error
FROM entries
"""

CLASSIFY_STATUS = (
    f"WITH {ENTRIES} SELECT entry_id, status, {LABEL} AS label FROM entries"
)

FORMAT_LOG_LINES = f"WITH {ENTRIES} SELECT entry_id, {ENTRY_LINE} AS line FROM entries"

DEPTH_SECTIONS = f"""
WITH {ENTRIES}
SELECT entry_id, run_id, depth, url,
       row_number() OVER (PARTITION BY run_id, depth ORDER BY url, entry_id) = 1 AS is_first,
       count(*) OVER (PARTITION BY run_id, depth) AS depth_count
FROM entries
"""

DEPTH_STATS = f"""
WITH {ENTRIES},
depths AS (
    SELECT run_id, depth, count(*) AS pages_crawled, count(*) FILTER (keyword_found) AS keyword_hits,
           sum(links_found)::BIGINT AS links_found
    FROM entries GROUP BY ALL)
SELECT *, (sum(pages_crawled) OVER so_far)::BIGINT AS total_pages, (sum(keyword_hits) OVER so_far)::BIGINT AS total_hits
FROM depths WINDOW so_far AS (PARTITION BY run_id ORDER BY depth)
"""

CRAWL_TOTALS = f"""
WITH {ENTRIES}, {RUNS}
SELECT run_id, count(entry_id) AS total_pages, count(*) FILTER (keyword_found) AS total_hits
FROM entries FULL JOIN runs USING (run_id) GROUP BY ALL
"""

ACCUMULATE_VISITS = """
SELECT run_id, url, min(depth) AS depth, bool_or(keyword_found) AS keyword_found FROM crawl_log GROUP BY ALL
"""

THROTTLED_RUNS = f"""
WITH {ENTRIES}, {RUNS},
counted AS (
    SELECT run_id, study_id, cores, bool_or(status = '429' AND depth = 0) AS start_limited, count(*) AS pages,
           count(*) FILTER (keyword_found) AS hits, count(*) FILTER (status = '429') AS limited
    FROM entries JOIN runs USING (run_id) GROUP BY ALL),
marked AS (SELECT *, start_limited OR limited >= pages / 4 AS throttled FROM counted)
SELECT * EXCLUDE (throttled),
       avg(pages) FILTER (NOT throttled) OVER study AS usual_pages,
       avg(hits) FILTER (NOT throttled) OVER study AS usual_hits
FROM marked WINDOW study AS (PARTITION BY study_id) QUALIFY throttled
"""

CRAWL_LOG_AUDIT = f"""
WITH {ENTRIES}, {RUNS},
known AS (SELECT * FROM entries JOIN runs USING (run_id) JOIN studies USING (study_id)),
problems(run_id, problem, amount) AS (
    SELECT run_id, 'repeated_url', count(*) - count(DISTINCT url) FROM entries GROUP BY run_id
    UNION ALL
    SELECT run_id, 'missing_depth', count(*)
    FROM (SELECT run_id, unnest(range(max(depth) + 1)) AS depth FROM entries GROUP BY run_id)
    ANTI JOIN entries USING (run_id, depth) GROUP BY run_id
    UNION ALL
    SELECT run_id, 'unknown_run', count(*) FROM entries ANTI JOIN runs USING (run_id) GROUP BY run_id
    UNION ALL
    SELECT run_id, 'unknown_study', count(*)
    FROM entries JOIN runs USING (run_id) ANTI JOIN studies USING (study_id) GROUP BY run_id
    UNION ALL
    SELECT run_id, 'too_deep', count(*) FROM known WHERE depth >= max_depth GROUP BY run_id
    UNION ALL
    SELECT run_id, 'over_cap', count(*)
    FROM (SELECT run_id FROM known WHERE max_urls > 0 GROUP BY run_id, depth, max_urls HAVING count(*) > max_urls)
    GROUP BY run_id)
SELECT * FROM problems WHERE amount > 0
"""

LEVEL_STRAGGLERS = f"""
WITH {ENTRIES},
timed AS (SELECT *, epoch_us(logged_at) AS end_us FROM entries WHERE fetch_ms >= 0)
SELECT run_id, depth, count(*) AS fetches,
       (max(end_us) - min(end_us - fetch_ms::BIGINT * 1000)) / 1000 AS span_ms,
       median(fetch_ms) AS median_ms,
       first(url ORDER BY fetch_ms DESC, entry_id) AS slowest_url,
       max(fetch_ms) AS slowest_ms,
       (max(end_us) - list(end_us ORDER BY end_us)[ceil(9 * count(*) / 10)::BIGINT]) / 1000 AS tail_ms
FROM timed GROUP BY run_id, depth
"""

ERRORS_BY_CONCURRENCY = f"""
WITH {ENTRIES}, {RUNS}
SELECT async_mode, cores, status, {LABEL} AS label, count(*) AS entries, count(DISTINCT run_id) AS runs,
       count(*) / sum(count(*)) OVER (PARTITION BY async_mode, cores) AS share
FROM entries JOIN runs USING (run_id) JOIN studies USING (study_id) GROUP BY async_mode, cores, status
"""

HOST_STATUS_PROFILE = f"""
WITH {ENTRIES}
SELECT {host_sql("url")} AS host, count(*) AS fetches, count(DISTINCT url) AS urls,
       count(*) FILTER ({LABEL} = 'OK') AS ok_count, count(*) FILTER ({LABEL} = 'FAIL') AS fail_count,
       count(*) FILTER ({LABEL} = 'ERR') AS err_count, count(*) FILTER (status = '429') AS limited,
       avg(fetch_ms) AS avg_ms
FROM entries GROUP BY ALL
"""

RATE_LIMIT_EPISODES = f"""
WITH {ENTRIES},
placed AS (SELECT *, {host_sql("url")} AS host FROM entries),
marked AS (
    SELECT *, logged_at > lag(logged_at) OVER (PARTITION BY host ORDER BY logged_at) + INTERVAL 60 SECOND AS opens
    FROM placed WHERE status = '429'),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host ORDER BY logged_at) AS episode FROM marked),
episodes AS (
    SELECT host, min(logged_at) AS began_at, max(logged_at) AS ended_at, count(*) AS limited,
           count(DISTINCT run_id) AS runs
    FROM numbered GROUP BY host, episode)
SELECT e.*, count(*) AS fetches
FROM episodes e JOIN placed p ON p.host = e.host AND logged_at BETWEEN began_at AND ended_at GROUP BY ALL
"""

HOST_PEAK_CONCURRENCY = f"""
WITH {ENTRIES},
changes AS (
    SELECT {host_sql("url")} AS host, unnest([logged_at - to_milliseconds(fetch_ms), logged_at]) AS instant,
           unnest([1, -1]) AS change
    FROM entries WHERE fetch_ms > 0),
levels AS (
    SELECT host, instant, sum(change) OVER in_time AS in_flight,
           epoch_us(lead(instant) OVER in_time) - epoch_us(instant) AS lasts_us
    FROM changes WINDOW in_time AS (PARTITION BY host ORDER BY instant))
SELECT host, max(in_flight)::BIGINT AS peak, first(instant ORDER BY in_flight DESC, instant) AS peak_at,
       sum(lasts_us) FILTER (in_flight > 0) / 1e6 AS busy_seconds
FROM levels GROUP BY host
"""

RETRY_QUEUE = f"""
WITH {ENTRIES},
marked AS (
    SELECT *, bool_and(status = '429' OR {LABEL} = 'ERR' OR status LIKE '5__')
                  OVER (PARTITION BY url ORDER BY logged_at DESC, entry_id DESC) AS in_series
    FROM entries)
SELECT url, last(status ORDER BY logged_at, entry_id) AS last_status, max(logged_at) AS last_tried,
       count(*) FILTER (in_series) AS failures, min(logged_at) FILTER (in_series) AS failing_since,
       bool_or({LABEL} = 'OK') AS ever_ok
FROM marked GROUP BY url HAVING failures > 0
"""

DAILY_DISCOVERY = f"""
WITH {ENTRIES},
dated AS (SELECT url, timezone('UTC', logged_at)::DATE AS log_date FROM entries),
days AS (
    SELECT log_date, count(*) AS fetches, count(DISTINCT url) AS urls,
           count(DISTINCT url) FILTER (log_date = first_date) AS new_urls
    FROM (SELECT *, min(log_date) OVER (PARTITION BY url) AS first_date FROM dated) GROUP BY log_date)
SELECT *, (sum(new_urls) OVER (ORDER BY log_date))::BIGINT AS known_urls, 1 - new_urls / fetches AS repeat_share
FROM days
"""

_PARSED_LINES = r"""
matched AS (
    SELECT file_id, line_no, regexp_replace(line, '\r$', '') AS text, starts_with(text, 'Finished: ') AS closes,
           regexp_extract(text, '^  CORES: (\d{1,9})(?: \| RUN: (\d{1,9})/(\d{1,9}))?$',
                          ['cores', 'run_no', 'runs']) AS banner,
           regexp_extract(text, '^\[DEPTH (\d{1,9})\] Processing \d{1,9} URLs$', 1) AS header,
           regexp_extract(text, '(?s)^  (?:OK  |FAIL) (\d{3})  (.+)  keyword=(YES|NO)  links=(\d{1,9})$',
                          ['status', 'url', 'found', 'links']) AS answer,
           regexp_extract(text, '(?s)^  ERR  ---  (.+)  ([^ ]+)$', ['url', 'status']) AS failure,
           regexp_extract(text, '^Finished: (\d{1,9}\.\d{1,9})s \| Pages: (\d{1,9}) \| Hits: (\d{1,9})$',
                          ['seconds', 'pages', 'hits']) AS footer
    FROM log_lines),
parsed AS (
    SELECT *, answer.url || failure.url AS url, answer.found = 'YES' AS keyword_found,
           coalesce(IF(banner.cores != '', line_no, NULL),
                    max(line_no) FILTER (banner.cores != '' OR closes) OVER above) AS section_line,
           arg_max(header, line_no) FILTER (banner.cores != '' OR closes OR header != '') OVER above AS depth
    FROM matched
    WINDOW above AS (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
sections AS (
    SELECT file_id, line_no AS section_line, TRY_CAST(banner.cores AS INT) AS cores,
           coalesce(TRY_CAST(banner.run_no AS INT), 1) AS run_no,
           coalesce(TRY_CAST(banner.runs AS INT), 1) AS total_runs
    FROM matched WHERE banner.cores != '')"""

IMPORT_CRAWL_LOGS = f"""
WITH {_PARSED_LINES}
SELECT file_id, line_no, cores, run_no, TRY_CAST(depth AS INT) AS depth, url, answer.status || failure.status AS status,
       keyword_found, coalesce(TRY_CAST(answer.links AS INT), 0) AS links_found
FROM parsed LEFT JOIN sections USING (file_id, section_line) WHERE url != ''
"""

IMPORT_RUN_RECORDS = f"""
WITH {_PARSED_LINES},
records AS (
    SELECT file_id, section_line AS line_no, cores, run_no, total_runs,
           max(TRY_CAST(footer.seconds AS DOUBLE)) AS elapsed_time,
           max(TRY_CAST(footer.pages AS BIGINT)) AS stated_pages, max(TRY_CAST(footer.hits AS BIGINT)) AS stated_hits,
           count(*) FILTER (url != '') AS entries, count(*) FILTER (keyword_found) AS hits
    FROM sections JOIN parsed USING (file_id, section_line) GROUP BY ALL)
SELECT *, coalesce(stated_pages = entries AND stated_hits = hits, false) AS complete FROM records
"""

IMPORTED_SCALING_REPORT = f"""
WITH {_PARSED_LINES},
study_sections AS (
    SELECT file_id, section_line AS line_no, count(*) FILTER (text = repeat('=', 60)) AS rules
    FROM parsed GROUP BY ALL HAVING bool_or(banner.run_no != '')),
imported AS (
    SELECT file_id AS study_id, line_no AS run_id, cores, run_no,
           IF(complete AND rules <= 1, elapsed_time, NULL) AS elapsed_time,
           [max(cores) FILTER (line_no <= 3 AND run_no = 1) OVER (PARTITION BY file_id)] AS core_configs
    FROM ({IMPORT_RUN_RECORDS}) JOIN study_sections USING (file_id, line_no) WHERE cores >= 1),
{timings_cte("imported")}
SELECT study_id AS file_id, cores, list_count(run_times) AS runs,
       len(run_times) - list_count(run_times) AS doubtful_runs,
       avg_time, IF(avg_time IS NULL, NULL, std_time) AS std_time, speedup, karp_flatt
FROM timings
"""
