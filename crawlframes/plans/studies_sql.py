"""DuckDB reference queries for the scaling jobs."""

from crawlframes.plans.shared_sql import ENTRIES, ENTRY_LINE, RUNS, timings_cte

_VALID = f"""{RUNS},
valid AS (
    SELECT runs.*, studies.* EXCLUDE (study_id, started_at) FROM runs JOIN studies USING (study_id)
    WHERE cores >= 1 AND isfinite(elapsed_time) AND elapsed_time >= 0)"""

_TIMINGS = f"{_VALID}, {timings_cte('valid')}"

_SCALING = f"""{ENTRIES}, {_TIMINGS},
scaling AS (
    SELECT *, (SELECT count(*) FROM entries WHERE run_id = first_run_id) AS total_pages,
           (SELECT count(*) FROM entries WHERE run_id = first_run_id AND keyword_found) AS total_hits
    FROM timings)"""

_MEASURES = "cores, run_times, avg_time, std_time, total_pages, total_hits, speedup, karp_flatt, ideal_speedup"

_PRINTED = """printf('%.2f', avg_time) AS avg_time, printf('%.2f', std_time) AS std_time,
       printf('%.4f', speedup) AS speedup, printf('%.1f', ideal_speedup) AS ideal_speedup,
       printf('%.6f', karp_flatt) AS karp_flatt"""

SCALING_REPORT = f"WITH {_SCALING} SELECT study_id, {_MEASURES} FROM scaling"

SCALING_CSV_EXPORT = f"""
WITH {_SCALING}
SELECT study_id, cores, printf('%.2f', run_1) AS run_1, printf('%.2f', run_2) AS run_2, printf('%.2f', run_3) AS run_3,
       {_PRINTED}, total_pages, total_hits
FROM scaling
"""

SCALING_JSON_EXPORT = f"""
WITH {_SCALING}
SELECT study_id, (row_number() OVER planned - 1)::INT AS pos, {_MEASURES}
FROM scaling WINDOW planned AS (PARTITION BY study_id ORDER BY list_position(core_configs, cores) NULLS LAST, cores)
"""

SCALING_CHART_SERIES = f"""
WITH {_TIMINGS}
SELECT study_id, series, cores, y
FROM (UNPIVOT timings ON speedup, ideal_speedup, avg_time, karp_flatt INTO NAME series VALUE y)
WHERE series != 'karp_flatt' OR cores > 1
"""

RUN_TIME_STATS = (
    f"WITH {_TIMINGS} SELECT study_id, cores, runs, avg_time, std_time FROM timings"
)

COLLECT_RUN_TIMES = f"WITH {_TIMINGS} SELECT study_id, cores, run_times FROM timings"

PIVOT_RUN_TIMES = (
    f"WITH {_TIMINGS} SELECT study_id, cores, run_1, run_2, run_3 FROM timings"
)

FIRST_RUN_TOTALS = (
    f"WITH {_SCALING} SELECT study_id, cores, total_pages, total_hits FROM scaling"
)

BASELINE_TIME = (
    f"WITH {_TIMINGS} SELECT study_id, cores, avg_time, baseline_time FROM timings"
)

SPEEDUP = f"WITH {_TIMINGS} SELECT study_id, cores, speedup FROM timings"

IDEAL_SPEEDUP = f"WITH {_TIMINGS} SELECT study_id, cores, ideal_speedup, speedup / cores AS efficiency FROM timings"

KARP_FLATT = f"WITH {_TIMINGS} SELECT study_id, cores, karp_flatt FROM timings"

FORMAT_SCALING_SUMMARY = (
    f"WITH {_TIMINGS} SELECT study_id, cores, {_PRINTED} FROM timings"
)

COMBINE_RUN_LOGS = f"""
WITH {ENTRIES}, {_VALID}
SELECT run_id, entry_id, depth, url, status, keyword_found, links_found, study_id, started_at, cores, run_no, num_runs
FROM entries JOIN valid USING (run_id)
"""

RUN_LOGS_EXPORT = f"""
WITH {ENTRIES}, {_VALID},
depths AS (
    SELECT run_id, depth, count(*) AS pages, count(*) FILTER (keyword_found) AS hits,
           [printf('[DEPTH %d] Processing %d URLs', depth, count(*))]
           || list({ENTRY_LINE} ORDER BY url, entry_id) AS lines
    FROM entries GROUP BY run_id, depth),
bodies AS (
    SELECT run_id, sum(pages) AS pages, sum(hits) AS hits, flatten(list(lines ORDER BY depth)) AS lines
    FROM depths GROUP BY run_id),
sections AS (
    SELECT study_id, started_at, run_id,
           ['', repeat('=', 60), printf('  CORES: %d | RUN: %d/%d', cores, run_no, num_runs), repeat('=', 60)]
           || coalesce(lines, [])
           || [printf('Finished: %.2fs | Pages: %d | Hits: %d', elapsed_time, coalesce(pages, 0), coalesce(hits, 0))]
           AS lines
    FROM valid LEFT JOIN bodies USING (run_id))
SELECT study_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (SELECT study_id, flatten(list(lines ORDER BY started_at, run_id)) AS lines FROM sections GROUP BY study_id)
"""

WARM_SCALING_REPORT = f"""
WITH {_VALID}, {timings_cte("valid WHERE run_no > 1")},
cold AS (SELECT study_id, cores, avg(elapsed_time) AS cold_time FROM valid WHERE run_no = 1 GROUP BY ALL)
SELECT study_id, cores, runs AS warm_runs, avg_time, std_time, speedup, karp_flatt,
       cold_time / nullif(avg_time, 0) AS cold_factor
FROM timings LEFT JOIN cold USING (study_id, cores)
"""

ASYNC_GAIN = f"""
WITH {_VALID},
modes AS (
    SELECT start_url, keyword, max_depth, max_urls, cores, async_mode, count(*) AS runs, avg(elapsed_time) AS seconds
    FROM valid GROUP BY ALL)
SELECT start_url, keyword, max_depth, max_urls, cores, s.runs AS sync_runs, s.seconds AS sync_time,
       a.runs AS async_runs, a.seconds AS async_time, s.seconds / nullif(a.seconds, 0) AS gain
FROM modes s JOIN modes a USING (start_url, keyword, max_depth, max_urls, cores)
WHERE a.async_mode AND NOT s.async_mode
"""

SCALING_LIMITS = f"""
WITH {_TIMINGS},
listed AS (
    SELECT study_id, first(cores ORDER BY avg_time, cores) AS best_cores, min(avg_time) AS best_time,
           list(cores ORDER BY cores) AS counts, list(avg_time ORDER BY cores) AS times,
           (count(*) FILTER (cores > 1 AND speedup > cores))::INT AS superlinear,
           list(karp_flatt ORDER BY cores) FILTER (cores > 1 AND karp_flatt NOT NULL) AS overheads
    FROM timings GROUP BY study_id)
SELECT study_id, best_cores, best_time,
       [counts[i] FOR i IN range(2, len(times) + 1) IF times[i] > times[i - 1]][1] AS first_slower_cores, superlinear,
       list_bool_and([overheads[i] > overheads[i - 1] FOR i IN range(2, len(overheads) + 1)]) AS overhead_grows
FROM listed
"""

AMDAHL_FIT = f"""
WITH {_VALID},
fits AS (
    SELECT study_id, count(*) AS runs, regr_intercept(elapsed_time, 1 / cores) AS a,
           regr_slope(elapsed_time, 1 / cores) AS b
    FROM valid GROUP BY study_id HAVING count(DISTINCT cores) >= 2)
SELECT study_id, runs, a AS serial_seconds, b AS parallel_seconds, IF(a + b < 0.001, NULL, a / (a + b)) AS serial_share,
       a + b / 64 AS time_at_64
FROM fits
"""

RUN_PAGE_OVERLAP = f"""
WITH {_VALID},
seen AS (SELECT run_id, url, bool_or(keyword_found) AS hit FROM crawl_log GROUP BY ALL),
sets AS (
    SELECT run_id, study_id, started_at, coalesce(list(url) FILTER (url NOT NULL), []) AS urls,
           coalesce(list(url) FILTER (hit), []) AS hits, coalesce(list(url) FILTER (NOT hit), []) AS misses
    FROM valid LEFT JOIN seen USING (run_id) GROUP BY ALL),
bases AS (FROM sets QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY started_at, run_id) = 1)
SELECT r.run_id, study_id, b.run_id AS base_run_id, len(r.urls) AS pages,
       len(list_intersect(r.urls, b.urls)) AS shared_pages,
       coalesce(shared_pages / nullif(list_unique(r.urls || b.urls), 0), 1) AS jaccard,
       len(list_intersect(r.hits, b.misses)) + len(list_intersect(r.misses, b.hits)) AS hit_conflicts
FROM sets r JOIN bases b USING (study_id)
"""
