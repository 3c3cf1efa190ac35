"""DuckDB reference queries for the page jobs that do not parse HTML."""

from crawlframes.plans.shared_sql import SNAPSHOT

PAGE_SNAPSHOT = f"""
WITH {SNAPSHOT}
SELECT url, response_id, host, fetched_at, status_code, error, content_type, final_url, html FROM snapshot
"""

HTTP_STATUS_GATE = """
SELECT DISTINCT response_id, status_code,
       coalesce(error IS NULL AND status_code NOT BETWEEN 400 AND 599, false) AS status_ok
FROM responses
"""

HTML_CONTENT_GATE = """
SELECT DISTINCT response_id, content_type, coalesce(contains(content_type, 'text/html'), false) AS is_html
FROM responses
"""
