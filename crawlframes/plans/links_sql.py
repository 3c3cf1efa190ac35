"""DuckDB SQL equivalents of the exact, non-iterative link jobs."""

from crawlframes.plans.shared_sql import LINKS, RUNS, host_sql

_GRAPH = f"""{LINKS},
edges AS (SELECT DISTINCT src, dst, {host_sql("src")} AS src_host, {host_sql("dst")} AS dst_host FROM links WHERE src != dst),
nodes AS (SELECT url FROM link_lists UNION SELECT dst FROM links)"""

DISTINCT_LINKS = f"WITH {LINKS} SELECT DISTINCT dst AS url FROM links"

DROP_VISITED = "SELECT start_id, url FROM start_urls ANTI JOIN link_lists USING (url)"

NEXT_FRONTIER = (
    f"WITH {LINKS} SELECT dst AS url FROM links EXCEPT SELECT url FROM link_lists"
)

CAP_FRONTIER = f"""
SELECT {host_sql("url")} AS host, url FROM ({NEXT_FRONTIER})
QUALIFY row_number() OVER (PARTITION BY host ORDER BY url) <= 100
"""

POLITE_FETCH_SCHEDULE = f"""
WITH {LINKS},
pending AS (
    SELECT dst AS url, {host_sql("dst")} AS host, count(DISTINCT src) AS referrers
    FROM links WHERE dst NOT IN (SELECT url FROM link_lists) GROUP BY dst)
SELECT *, (row_number() OVER (PARTITION BY host ORDER BY referrers DESC, url) - 1) // 10 AS wave FROM pending
"""

RUN_NEXT_LEVEL = f"""
WITH {LINKS}, {RUNS},
last_level AS (SELECT * FROM crawl_log QUALIFY depth = max(depth) OVER (PARTITION BY run_id)),
candidates AS (SELECT DISTINCT run_id, dst AS url, depth + 1 AS depth FROM last_level JOIN links ON src = url)
SELECT run_id, url, depth
FROM (FROM candidates ANTI JOIN crawl_log USING (run_id, url)) JOIN runs USING (run_id) JOIN studies USING (study_id)
QUALIFY max_urls <= 0 OR row_number() OVER (PARTITION BY run_id ORDER BY url) <= max_urls
"""

URL_VARIANTS = rf"""
WITH {_GRAPH},
parts AS (
    SELECT url, unnest(regexp_extract(url, '^(\w+)://([^/?#]*)([^?#]*)\??([^#]*)', ['scheme', 'site', 'path', 'args']))
    FROM nodes WHERE regexp_matches(url, '^https?://'))
SELECT scheme || '://' || regexp_replace(lower(site), IF(scheme = 'http', ':80$', ':443$'), '') || rtrim(path, '/')
           || IF(args = '', '', '?' || array_to_string(list_sort(string_split(args, '&')), '&')) AS canonical,
       count(*) AS variants, list(url ORDER BY url) AS urls
FROM parts GROUP BY canonical HAVING count(*) > 1
"""

LINK_DEGREES = f"""
WITH {_GRAPH}
SELECT url,
       (SELECT count(*) FROM edges WHERE dst = url) AS in_degree,
       (SELECT count(*) FROM edges WHERE src = url) AS out_degree,
       (SELECT count(DISTINCT src_host) FROM edges WHERE dst = url AND src_host != dst_host) AS linking_hosts,
       url IN (SELECT url FROM link_lists) AS visited
FROM nodes
"""

TOP_LINKED_PAGES = f"""
WITH {_GRAPH}
SELECT dst_host AS host, (row_number() OVER (PARTITION BY dst_host ORDER BY count(*) DESC, dst))::INT AS place,
       dst AS url, count(*) AS outside_links
FROM edges WHERE src_host != dst_host GROUP BY dst_host, dst QUALIFY place <= 3
"""

HOST_LINK_GRAPH = f"""
WITH {_GRAPH}
SELECT src_host, dst_host, count(*) AS edges, count(DISTINCT src) AS src_pages, count(DISTINCT dst) AS dst_pages,
       count(*) / sum(count(*)) OVER (PARTITION BY src_host) AS share
FROM edges GROUP BY src_host, dst_host
"""
