"""Parse legacy text logs, given as numbered lines per file, into tables. Any part of a file may be corrupt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframes.functions import log_layout as layout
from crawlframes.operators.skew import forward_fill, with_group_totals

_IS_ENTRY = "kind IN ('answered', 'unanswered')"
# A study's log begins with an empty line, a separator line and the first run's banner.
_FIRST_BANNER_LINE = 3


def find_unparseable_lines(log_lines: DataFrame) -> DataFrame:
    """Return the lines that match no known log line format."""
    lines = _classify_lines(log_lines)
    is_malformed_footer = F.expr("kind = 'footer'") & ~F.col("line").rlike(
        layout.FOOTER_PATTERN
    )
    return lines.filter(F.isnull("kind") | is_malformed_footer).drop("kind")


def parse_entries(log_lines: DataFrame) -> DataFrame:
    """Return one row per entry line, with the core count, run and depth forward-filled within its file."""
    line = F.col("line")
    has_response = F.expr("kind = 'answered'")
    # Footers are forward-filled as banners, and both as depth headers. They don't match those patterns, so yield nulls.
    is_section_boundary = line.rlike(layout.BANNER_PATTERN) | line.rlike(
        layout.FOOTER_START_PATTERN
    )
    fill_columns = {
        "banner": F.when(is_section_boundary, line),
        "header": F.when(is_section_boundary | line.rlike(layout.DEPTH_PATTERN), line),
    }
    entries = forward_fill(
        _classify_lines(log_lines), ["file_id"], "line_no", fill_columns
    ).filter(_IS_ENTRY)

    def extract_field(answered_group: int, unanswered_group: int) -> Column:
        return F.when(
            has_response,
            F.regexp_extract(line, layout.ANSWERED_PATTERN, answered_group),
        ).otherwise(F.regexp_extract(line, layout.UNANSWERED_PATTERN, unanswered_group))

    cores = layout.captured("banner", layout.BANNER_PATTERN, 1, "int")
    return entries.select(
        "file_id",
        "line_no",
        cores.alias("cores"),
        F.when(cores.isNotNull(), _banner_count("banner", 2)).alias("run_no"),
        layout.captured("header", layout.DEPTH_PATTERN, 1, "int").alias("depth"),
        extract_field(2, 1).alias("url"),
        extract_field(1, 2).alias("status"),
        _is_keyword_hit().alias("keyword_found"),
        F.zeroifnull(layout.captured(line, layout.ANSWERED_PATTERN, 4, "int")).alias(
            "links_found"
        ),
    )


def parse_run_records(log_lines: DataFrame) -> DataFrame:
    """Return one row per section, with the totals reported in its footer and those computed from its lines."""
    return parse_sections(log_lines).drop("names_run", "rules")


def study_runs(sections: DataFrame) -> DataFrame:
    """Extract study runs from ``parse_sections`` output, in the same format as valid runs. Each file is one study.

    ``elapsed_time`` is set to null unless the section's footer matches its lines and it contains no separator line from
    another banner. Otherwise a footer and the next banner may be missing, and the time may belong to the next run.
    The baseline comes from the first section, so a file truncated at the start has none.
    """
    baseline = F.expr(
        f"array(max(IF(line_no <= {_FIRST_BANNER_LINE} AND run_no = 1, cores, NULL))) AS core_configs"
    )
    runs = with_group_totals(
        sections.filter("names_run AND cores >= 1"), ["file_id"], baseline
    )
    validated = runs.withColumn(
        "elapsed_time", F.expr("IF(complete AND rules <= 1, elapsed_time, NULL)")
    )
    return validated.withColumnsRenamed({"file_id": "study_id", "line_no": "run_id"})


def parse_sections(log_lines: DataFrame) -> DataFrame:
    """Like ``parse_run_records``, plus ``names_run`` (the banner has a run number) and ``rules`` (separator count)."""
    # Place the section boundary just after the footer, since the footer belongs to the section that it closes.
    lines = (
        _classify_lines(log_lines)
        .withColumns({"hit": _is_keyword_hit(), "rule": F.col("line") == layout.RULE})
        .selectExpr("*", "explode(IF(kind = 'footer', array(0, 1), array(0))) AS after")
        .selectExpr(
            "file_id",
            "2L * line_no + after AS place",
            "IF(after = 1, 'outside', kind) AS kind",
            "IF(kind IN ('banner', 'footer'), line, NULL) AS line",
            "hit",
            "rule",
        )
    )
    fill_columns = {
        "opened_at": F.expr("IF(kind IN ('banner', 'outside'), place, NULL)")
    }
    sections = (
        forward_fill(lines, ["file_id"], "place", fill_columns)
        .groupBy("file_id", "opened_at")
        .agg(
            F.expr("max(line) FILTER (WHERE kind = 'banner') AS banner"),
            F.expr("max(line) FILTER (WHERE kind = 'footer') AS footer"),
            F.expr(f"count_if({_IS_ENTRY}) AS entries"),
            F.expr("count_if(hit) AS hits"),
            F.expr("count_if(rule) AS rules"),
        )
        .filter("banner IS NOT NULL")
    )
    return sections.select(
        "file_id",
        F.expr("CAST(opened_at DIV 2 AS int) AS line_no"),
        layout.captured("banner", layout.BANNER_PATTERN, 1, "int").alias("cores"),
        _banner_count("banner", 2).alias("run_no"),
        _banner_count("banner", 3).alias("total_runs"),
        layout.captured("footer", layout.FOOTER_PATTERN, 1, "double").alias(
            "elapsed_time"
        ),
        layout.captured("footer", layout.FOOTER_PATTERN, 2, "bigint").alias(
            "stated_pages"
        ),
        layout.captured("footer", layout.FOOTER_PATTERN, 3, "bigint").alias(
            "stated_hits"
        ),
        "entries",
        "hits",
        "rules",
        (F.regexp_extract("banner", layout.BANNER_PATTERN, 2) != "").alias("names_run"),
    ).selectExpr("*", "stated_pages <=> entries AND stated_hits <=> hits AS complete")


def _classify_lines(log_lines: DataFrame) -> DataFrame:
    """Strip each line's trailing carriage return and add its ``kind``."""
    lines = log_lines.withColumn(
        "line", F.expr(r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)")
    )
    return lines.withColumn("kind", layout.line_kind(F.col("line")))


def _banner_count(banner_col: str, group: int) -> Column:
    """Extract the run number or total run count. Defaults to 1, since a single crawl's banner includes neither."""
    return F.coalesce(
        layout.captured(banner_col, layout.BANNER_PATTERN, group, "int"), F.lit(1)
    )


def _is_keyword_hit() -> Column:
    return F.regexp_extract("line", layout.ANSWERED_PATTERN, 3) == "YES"
