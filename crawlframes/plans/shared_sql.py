"""Shared fragments of the DuckDB reference queries in the ``*_sql`` modules, which tests compare with job output."""

ENTRIES = "entries AS (SELECT DISTINCT * FROM crawl_log)"

RUNS = "runs AS (SELECT DISTINCT * FROM crawl_runs)"

SNAPSHOT = """snapshot AS (
    SELECT * FROM responses
    WHERE (status_code IS NULL) != (error IS NULL)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1)"""

LINKS = "links AS (SELECT * FROM (SELECT url AS src, seen_at, unnest(links) AS dst FROM link_lists) WHERE dst NOT NULL)"

LABEL = """CASE WHEN NOT regexp_full_match(status, '[0-9]{3}') THEN 'ERR'
                WHEN status < '400' THEN 'OK' ELSE 'FAIL' END"""

ENTRY_LINE = f"""translate(
    CASE WHEN {LABEL} = 'ERR' THEN '  ERR  ---  ' || url || '  ' || status
         ELSE '  ' || rpad({LABEL}, 5, ' ') || status || '  ' || url
              || '  keyword=' || IF(keyword_found, 'YES', 'NO') || '  links=' || links_found END,
    chr(13) || chr(10), '  ')"""


def host_sql(url_expr: str) -> str:
    authority = f"regexp_extract({url_expr}, '://([^/?#]*)', 1)"
    return f"lower(replace(regexp_replace(split_part({authority}, '@', -1), ':[0-9]+$', ''), 'İ', 'i' || chr(775)))"


def timings_cte(runs: str) -> str:
    """Build the ``timings`` CTE with the mean time, speedup and serial fraction of the given runs."""
    return f"""
means AS (
    SELECT study_id, cores, core_configs, count(*) AS runs, list(elapsed_time ORDER BY run_no, run_id) AS run_times,
           avg(elapsed_time) AS avg_time, coalesce(stddev_samp(elapsed_time), 0) AS std_time,
           first(run_id ORDER BY run_no, run_id) AS first_run_id,
           first(elapsed_time ORDER BY run_id) FILTER (run_no = 1) AS run_1,
           first(elapsed_time ORDER BY run_id) FILTER (run_no = 2) AS run_2,
           first(elapsed_time ORDER BY run_id) FILTER (run_no = 3) AS run_3
    FROM {runs} GROUP BY ALL),
timings AS (
    SELECT m.*, b.avg_time AS baseline_time, m.cores::DOUBLE AS ideal_speedup,
           CASE WHEN b.avg_time IS NULL THEN NULL WHEN m.avg_time = 0 THEN 'inf'::DOUBLE
                ELSE b.avg_time / m.avg_time END AS speedup,
           IF(m.cores = 1, 0, (1 / nullif(speedup, 0) - 1 / m.cores) / nullif(1 - 1 / m.cores, 0)) AS karp_flatt
    FROM means m LEFT JOIN means b ON b.study_id = m.study_id AND b.cores = m.core_configs[1])"""
