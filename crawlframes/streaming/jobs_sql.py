"""DuckDB SQL equivalents for the final output of the streaming jobs that do not parse HTML."""

from crawlframes.plans.shared_sql import ENTRIES, LABEL, LINKS, RUNS, host_sql

STREAM_CRAWL_PROGRESS = f"""
WITH {ENTRIES}, {RUNS},
counted AS (
    SELECT run_id, count(*) AS pages, count(*) FILTER (keyword_found) AS hits,
           count(*) FILTER ({LABEL} != 'OK') AS failures, max(depth) AS depth, max(logged_at) AS last_logged_at
    FROM entries GROUP BY run_id)
SELECT counted.*, IF(max_urls >= 1 AND max_depth >= 1, 1 + max_urls::BIGINT * (max_depth - 1), NULL) AS page_budget,
       pages / page_budget AS progress
FROM counted LEFT JOIN runs USING (run_id) LEFT JOIN studies USING (study_id)
"""

STREAM_RATE_LIMIT_ALERTS = f"""
WITH {ENTRIES},
slotted AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, logged_at) AS slot FROM entries),
windowed AS (
    SELECT {host_sql("url")} AS host, status, unnest([slot, slot - INTERVAL 5 MINUTE]) AS window_start FROM slotted)
SELECT host, window_start, count(*) AS fetches, count(*) FILTER (status = '429') AS limited
FROM windowed GROUP BY ALL HAVING limited >= 5 AND limited * 5 >= fetches
"""

STREAM_FRONTIER = f"""
WITH {LINKS},
nodes AS (SELECT url FROM link_lists UNION SELECT dst FROM links),
found AS (
    SELECT dst AS url, min(seen_at) AS discovered_at, first(src ORDER BY seen_at, src) AS found_on
    FROM links WHERE src != dst GROUP BY dst),
visited AS (SELECT url, min(seen_at) AS visited_at FROM link_lists GROUP BY url)
SELECT *, IF(visited_at IS NULL, 'pending', 'visited') AS state
FROM nodes LEFT JOIN found USING (url) LEFT JOIN visited USING (url)
"""

STREAM_RUN_TIME_STATS = f"""
WITH {RUNS},
timed AS (SELECT *, IF(isfinite(elapsed_time) AND elapsed_time >= 0, elapsed_time, NULL) AS seconds FROM runs)
SELECT study_id, cores, count(seconds) AS runs, count(*) - count(seconds) AS failed_runs, avg(seconds) AS avg_time,
       IF(count(seconds) = 1, 0, stddev_samp(seconds)) AS std_time
FROM timed GROUP BY study_id, cores
"""
