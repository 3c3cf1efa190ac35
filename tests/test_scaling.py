"""Test the scaling report and its export formats against a study with known results."""

import json

import pytest

from crawlframes.plans import logs, studies
from tests.support import assert_rows, timestamp_at, read_text_lines, write_tables

INFINITY = float("inf")
# Elapsed seconds of three runs per core count, and the expected mean, standard deviation, speedup and serial fraction.
TIMES = {
    1: [33.98806691169739, 10.520528554916382, 11.476989030838013],
    2: [14.600870370864868, 6.488085031509399, 6.347467422485352],
    8: [8.380279541015625, 3.042651653289795, 3.0561606884002686],
}
MEASURES = {
    1: (18.661861499150593, 13.281495902991653, 1.0, 0.0),
    2: (
        9.145474274953207,
        4.725034735370531,
        2.0405569944316615,
        -0.019875452899543955,
    ),
    8: (4.8263639609018965, 3.077788587027824, 3.866650267225863, 0.15271061317813167),
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return the directory of a report with all exports. Study 2 has a four-core baseline and a zero-second run."""
    base_dir = tmp_path_factory.mktemp("study")
    runs = [
        (10 * cores + n, 1, cores, n, timestamp_at(n), seconds)
        for cores in TIMES
        for n, seconds in enumerate(TIMES[cores], 1)
    ]
    runs += [(1, 2, 4, 1, timestamp_at(0), 6.0), (2, 2, 2, 1, timestamp_at(0), 0.0)]
    runs += [
        (3, 2, 2, 2, timestamp_at(0), None),
        (4, 2, 0, 1, timestamp_at(0), 1.0),
        (5, 2, 2, 3, timestamp_at(0), -1.0),
        (6, 9, 1, 1, timestamp_at(0), 1.0),
    ]
    input_dir = write_tables(
        base_dir / "in",
        studies=[
            (study_id, timestamp_at(0), "u", "k", 2, 50, False, cores, 3)
            for study_id, cores in [(1, [1, 2, 8]), (2, [4, 2])]
        ],
        crawl_runs=runs,
        crawl_log=[
            (1, 21, 0, "https://a.test/a b", "200", True, 2, timestamp_at(0), 1),
            (2, 21, 1, "https://a.test/b", "404", False, 0, timestamp_at(1), 1),
            (3, 21, 1, "https://a.test/c", "Timeout", False, 0, timestamp_at(1), 1),
        ],
    )
    studies.scaling_report(
        spark,
        input_dir,
        base_dir / "out",
        csv=True,
        json=True,
        chart_series=True,
        run_logs=True,
    )
    return next((base_dir / "out").iterdir())


def test_scaling_metrics(spark, report):
    scaling_df = spark.read.parquet(f"{report}/scaling")
    expected = [(1, cores, *metrics) for cores, metrics in MEASURES.items()]
    expected += [(2, 4, 6.0, 0.0, 1.0, 1.0), (2, 2, 0.0, 0.0, INFINITY, -1.0)]
    assert_rows(
        scaling_df.select(
            "study_id", "cores", "avg_time", "std_time", "speedup", "karp_flatt"
        ),
        expected,
    )


def test_invalid_runs_are_quarantined(spark, report):
    expected = [
        (3, "no_time"),
        (4, "no_cores"),
        (5, "impossible_time"),
        (6, "unknown_study"),
    ]
    assert_rows(
        spark.read.parquet(f"{report}/invalid_runs").select("run_id", "reason"),
        expected,
    )


def test_csv_export(report):
    header, *lines = read_text_lines(report / "csv")
    assert header.startswith(
        "study_id,cores,run_1,run_2,run_3,avg_time,std_time,speedup,ideal_speedup,karp_flatt,"
    )
    assert "1,2,14.60,6.49,6.35,9.15,4.73,2.0406,2.0,-0.019875,3,1" in lines
    assert "2,2,0.00,,,0.00,0.00,inf,2.0,-1.000000,0,0" in lines


def test_json_export(report):
    results_by_study = {
        document["study_id"]: document["results"]
        for document in map(json.loads, read_text_lines(report / "json"))
    }
    assert [result["run_times"] for result in results_by_study[1]] == list(
        TIMES.values()
    )
    assert [(result["cores"], result["speedup"]) for result in results_by_study[2]] == [
        (4, 1.0),
        (2, "Infinity"),
    ]


def test_exported_logs_can_be_imported(spark, report, tmp_path):
    lines = [
        (1, *numbered_line)
        for numbered_line in enumerate(read_text_lines(report / "logs"), 1)
    ]
    input_dir = write_tables(tmp_path, log_lines=lines)
    assert_rows(
        logs.import_crawl_logs(spark, input_dir).drop("file_id", "line_no"),
        [
            (2, 1, 0, "https://a.test/a b", "200", True, 2),
            (2, 1, 1, "https://a.test/b", "404", False, 0),
            (2, 1, 1, "https://a.test/c", "Timeout", False, 0),
        ],
    )
    runs_df = logs.import_run_records(spark, input_dir)
    assert_rows(
        runs_df.selectExpr("count(*)", "bool_and(complete)", "max(elapsed_time)"),
        [(11, True, 33.99)],
    )
