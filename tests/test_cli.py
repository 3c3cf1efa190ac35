"""Tests for the command-line interface."""

import inspect

import pytest

from crawlframes import cli
from crawlframes.plans import links
from tests import small_site
from tests.support import (
    assert_rows,
    timestamp_at,
    collect_rows,
    read_text_lines,
    write_tables,
)


def test_jobs_take_spark_session_and_appear_in_help():
    assert all(
        next(iter(inspect.signature(job).parameters)) == "spark"
        for job in cli.get_jobs().values()
    )
    assert "stream-frontier" in cli.build_parser().format_help()


def test_options_are_derived_from_job_parameters():
    command = "scaling-study --start-url u --keyword k --output-dir o --cores 1,4 --async-mode --timeout 2.5"
    options = cli.build_parser().parse_args(command.split())
    assert (options.cores, options.async_mode, options.timeout, options.num_runs) == (
        (1, 4),
        True,
        2.5,
        3,
    )


def test_missing_input_dir_option_is_reported(capsys):
    with pytest.raises(SystemExit):
        cli.main(["depth-stats", "--output-dir", "o"])
    assert "--input-dir" in capsys.readouterr().err


def test_report_is_written_as_parquet(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "top-linked-pages",
            "--input-dir",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
            "--per-host",
            "1",
        ]
    )
    output_df = spark.read.parquet(str(next(tmp_path.glob("*/top_linked_pages"))))
    assert_rows(
        output_df, collect_rows(links.top_linked_pages(spark, awkward_dir, per_host=1))
    )


def test_single_crawl_writes_log(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", responses=small_site.make_response_rows(timestamp_at(0))
    )
    crawl_args = (
        f"--start-url {small_site.ORIGIN}/ --keyword lantern --max-urls 2 --tasks 4"
    )
    cli.main(
        [
            "single-crawl",
            "--input-dir",
            input_dir,
            "--output-dir",
            f"{tmp_path}/out",
            *crawl_args.split(),
        ]
    )
    lines = read_text_lines(next(tmp_path.glob("out/*/logs")))
    assert lines[1] == "  CORES: 4"
    assert lines[-1].endswith("s | Pages: 3 | Hits: 2")
