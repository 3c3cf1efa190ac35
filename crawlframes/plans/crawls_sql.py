"""DuckDB SQL equivalents of the crawl jobs that do not parse HTML."""

from crawlframes.plans.shared_sql import SNAPSHOT

SEED_FRONTIER = "SELECT DISTINCT url FROM start_urls WHERE url != ''"

FETCH_FRONTIER = f"""
WITH {SNAPSHOT}
SELECT f.url, response_id, status_code, IF(response_id IS NULL, 'NotInSnapshot', error) AS error, content_type, html
FROM ({SEED_FRONTIER}) f LEFT JOIN snapshot s ON s.url = split_part(f.url, '#', 1)
"""

CAPTURE_FETCH_ERRORS = f"""
SELECT url, coalesce(error, status_code::VARCHAR) AS status FROM ({FETCH_FRONTIER})
WHERE error NOT NULL OR status_code BETWEEN 400 AND 599
"""
