"""Boundary tests for the log and study reports, with hand-computed expected results. All rows are synthetic."""

from crawlframes.plans import links, logs, studies
from tests.support import assert_rows, timestamp_at, write_tables


def make_log_entry(
    entry_id,
    run_id=1,
    depth=1,
    url="http://a.test/",
    status="200",
    hit=False,
    time=0.0,
    ms=None,
) -> tuple:
    return entry_id, run_id, depth, url, status, hit, 0, timestamp_at(time), ms


def study(study_id, cap=0, cores=(1, 2, 4, 8)) -> tuple:
    return (
        study_id,
        timestamp_at(0),
        "http://a.test/",
        "word",
        2,
        cap,
        False,
        list(cores),
        3,
    )


def run(run_id, study_id=1, cores=1, seconds=1.0, started=0) -> tuple:
    return run_id, study_id, cores, 1, timestamp_at(started), seconds


def write_timed_studies(base_dir, times_by_study: dict[int, list[tuple]]) -> str:
    timings = [
        (study_id, *timing)
        for study_id, times in times_by_study.items()
        for timing in times
    ]
    runs = [run(run_id, *timing) for run_id, timing in enumerate(timings)]
    return write_tables(
        base_dir, studies=list(map(study, times_by_study)), crawl_runs=runs * 2
    )


def test_next_frontier_is_capped_after_excluding_visited_urls(spark, tmp_path):
    visits = [(0, "a", "200"), (5, "b", "Timeout"), (5, "c", "200"), (1, "c", "200")]
    log = [
        make_log_entry(10 * run_id + n, run_id, *visit)
        for run_id in (1, 2, 3, 4, 5)
        for n, visit in enumerate(visits)
    ]
    link_lists = [
        ("a", ["from a"]),
        ("b", ["a", "c", "z", None, "é"]),
        ("b", ["Z", "z"]),
        ("c", ["d"]),
        ("c", None),
    ]
    input_dir = write_tables(
        tmp_path,
        studies=[study(1, cap=2), study(2, cap=-1), study(3, cap=9_000)],
        crawl_runs=[run(1, 1, seconds=None), run(2, 2), run(3, 3), run(4, 99)],
        crawl_log=log * 2,
        link_lists=[
            (n, url, timestamp_at(0), outlinks)
            for n, (url, outlinks) in enumerate(link_lists)
        ],
    )
    expected = [
        (1, "Z", 6),
        (1, "d", 6),
        *((run_id, url, 6) for run_id in (2, 3) for url in "Zdzé"),
    ]
    assert_rows(links.run_next_level(spark, input_dir), expected)


def test_next_frontier_counts_unknown_urls_toward_depth_and_deduplicates_entries(
    spark, tmp_path
):
    visits = {
        1: [(0, "a"), (1, "unknown")],
        2: [(0, "a"), (1, None)],
        3: [(0, "b"), *[(1, "a")] * 600],
        4: [(2, "a"), (2, "unknown"), (2, None), (0, "c")],
    }
    log = [
        make_log_entry(1000 * run_id + n, run_id, *visit)
        for run_id in visits
        for n, visit in enumerate(visits[run_id])
    ]
    link_lists = [
        ("a", ["a", "e", None, "b", "c", "d", "c"]),
        (None, ["0"]),
        ("b", []),
        ("c", None),
    ]
    input_dir = write_tables(
        tmp_path,
        studies=[study(1, cap=2)],
        crawl_runs=[run(run_id, 1) for run_id in range(1, 6)] * 2,
        crawl_log=log,
        link_lists=[
            (n, url, timestamp_at(0), outlinks)
            for n, (url, outlinks) in enumerate(link_lists)
        ]
        * 2,
    )
    assert_rows(
        links.run_next_level(spark, input_dir),
        [(3, "c", 2), (3, "d", 2), (4, "b", 3), (4, "d", 3)],
    )


def test_straggler_tail_starts_at_nearest_rank_p90(spark, tmp_path):
    ten_entries = [
        make_log_entry(n, 1, url=f"u{n}", time=n, ms=100 * min(n, 9))
        for n in range(1, 11)
    ]
    nine_entries = [
        make_log_entry(20 + n, 2, url=f"u{n}", time=n, ms=0) for n in range(1, 10)
    ]
    eleven_entries = [
        make_log_entry(40 + n, 3, url=f"u{n}", time=min(n, 10), ms=n)
        for n in range(1, 12)
    ]
    untimed_entries = [
        make_log_entry(60, 2, time=99),
        make_log_entry(61, 2, time=99, ms=-1),
        make_log_entry(62, 4),
    ]
    assert_rows(
        logs.level_stragglers(
            spark,
            write_tables(
                tmp_path,
                crawl_log=ten_entries * 2
                + nine_entries
                + eleven_entries
                + untimed_entries,
            ),
        ),
        [
            (1, 1, 10, 9100.0, 550.0, "u9", 900, 1000.0),
            (2, 1, 9, 8000.0, 0.0, "u1", 0, 0.0),
            (3, 1, 11, 9001.0, 6.0, "u11", 11, 0.0),
        ],
    )


def test_rate_limit_episode_splits_only_when_gap_exceeds_60_seconds(spark, tmp_path):
    rate_limited = [
        make_log_entry(n, run_id, status="429", time=60 * n)
        for n, run_id in enumerate([1, 2, 2])
    ]
    rate_limited += [
        make_log_entry(3, status="429", time=180.000001),
        make_log_entry(4, url="http://b.test/", status="429", time=150),
    ]
    successful = [
        make_log_entry(10 + n, 7, time=time)
        for n, time in enumerate([-0.000001, 0, 90, 120, 120.000001])
    ]
    assert_rows(
        logs.rate_limit_episodes(
            spark, write_tables(tmp_path, crawl_log=(rate_limited + successful) * 2)
        ),
        [
            ("a.test", timestamp_at(0), timestamp_at(120), 3, 2, 6),
            ("a.test", timestamp_at(180.000001), timestamp_at(180.000001), 1, 1, 1),
            ("b.test", timestamp_at(150), timestamp_at(150), 1, 1, 1),
        ],
    )


def test_back_to_back_fetches_are_not_concurrent(spark, tmp_path):
    fetch_intervals = [(0, 1), (1, 2), (1.5, 3), (10, 12), (11, 12), (11.5, 11.5)]
    log = [
        make_log_entry(n, time=end, ms=round(1000 * (end - start)))
        for n, (start, end) in enumerate(fetch_intervals)
    ]
    input_dir = write_tables(
        tmp_path, crawl_log=[*log, *log, make_log_entry(9, url="http://b.test/")]
    )
    assert_rows(
        logs.host_peak_concurrency(spark, input_dir),
        [("a.test", 2, timestamp_at(1.5), 5.0)],
    )


def test_retry_queue_counts_only_trailing_consecutive_transient_failures(
    spark, tmp_path
):
    attempts_by_url = {
        "broken series": [("399", 0), ("500", 1), ("400", 2), ("599", 2), ("20", 3)],
        "never ok": [("404", 0), ("429", 1)],
        "answered on a tie": [("503", 0), ("600", 0)],
        "late row": [("200", 5), ("Timeout", 4)],
    }
    attempts = [
        (url, *attempt)
        for url, history in attempts_by_url.items()
        for attempt in history
    ]
    log = [
        make_log_entry(n, n, url=url, status=status, time=time)
        for n, (url, status, time) in enumerate(attempts)
    ]
    assert_rows(
        logs.retry_queue(spark, write_tables(tmp_path, crawl_log=log * 2)),
        [
            ("broken series", "20", timestamp_at(3), 2, timestamp_at(2), True),
            ("never ok", "429", timestamp_at(1), 1, timestamp_at(1), False),
        ],
    )


def test_run_is_throttled_when_quarter_of_entries_or_start_url_is_rate_limited(
    spark, tmp_path
):
    # Each spec is (run ID, entry count, depth of the run's single 429 response).
    run_specs = [(1, 4, 1), (2, 5, 1), (3, 9, 0), (4, 8, 1), (5, 1, 1), (99, 1, 0)]
    log = [
        make_log_entry(100 * run_id, run_id, depth, status="429")
        for run_id, _, depth in run_specs
    ]
    log += [
        make_log_entry(100 * run_id + n, run_id, hit=n % 2 == 1)
        for run_id, entry_count, _ in run_specs
        for n in range(1, entry_count)
    ]
    runs = [run(1, seconds=None), run(2), run(3), run(4), run(5, study_id=2), run(6)]
    assert_rows(
        logs.throttled_runs(
            spark, write_tables(tmp_path, crawl_log=log * 2, crawl_runs=runs * 2)
        ),
        [
            (1, 1, 1, False, 4, 2, 1, 6.5, 3.0),
            (3, 1, 1, True, 9, 4, 1, 6.5, 3.0),
            (5, 2, 1, False, 1, 0, 1, None, None),
        ],
    )


def test_overlap_is_measured_against_earliest_valid_run(spark, tmp_path):
    runs = [
        run(1, seconds=None),
        run(2, started=9),
        run(3, started=5),
        run(4, started=5),
        run(5, 2),
        run(6, 2),
    ]
    visits = [
        (3, "a", False),
        (3, "a", True),
        (3, "b", False),
        (3, "c", True),
        *((2, url, True) for url in "abC"),
    ]
    log = [
        make_log_entry(n, run_id, url=url, hit=hit)
        for n, (run_id, url, hit) in enumerate(visits)
    ]
    input_dir = write_tables(
        tmp_path, studies=[study(1), study(2)], crawl_runs=runs, crawl_log=log
    )
    assert_rows(
        studies.run_page_overlap(spark, input_dir),
        [
            (2, 1, 3, 3, 2, 0.5, 1),
            (3, 1, 3, 3, 3, 1.0, 0),
            (4, 1, 3, 0, 0, 0.0, 0),
            *((run_id, 2, 5, 0, 0, 1.0, 0) for run_id in (5, 6)),
        ],
    )


def test_scaling_limits_use_strict_comparisons(spark, tmp_path):
    times_by_study = {
        1: [(1, 8.0), (2, 4.0), (4, 4.0), (8, 6.0)],
        2: [(1, 8.0), (2, 4.0), (4, 2.0)],
        3: [(1, 8.0), (2, 0.0)],
        4: [(2, 1.0), (4, 2.0), (8, 3.0)],
    }
    assert_rows(
        studies.scaling_limits(spark, write_timed_studies(tmp_path, times_by_study)),
        [
            (1, 2, 4.0, 8, 0, True),
            (2, 4, 2.0, None, 0, False),
            (3, 2, 0.0, None, 1, None),
            (4, 2, 1.0, 4, 0, None),
        ],
    )


def test_amdahl_fit_weights_runs_equally_and_is_unconstrained(spark, tmp_path):
    times_by_study = {
        1: [(1, 9.0), (1, 11.0), (2, 6.0), (4, 4.0), (8, None)],
        2: [(1, 1.0), (2, 2.0)],
        3: [(1, 0.0008), (2, 0.0008)],
        4: [(2, 1.0), (2, 2.0), (4, -1.0)],
    }
    assert_rows(
        studies.amdahl_fit(spark, write_timed_studies(tmp_path, times_by_study)),
        [
            (1, 4, 2.0, 8.0, 0.2, 2.125),
            (2, 2, 3.0, -2.0, 3.0, 2.96875),
            (3, 2, 0.0008, 0.0, None, 0.0008),
        ],
    )


def test_malformed_text_log_does_not_attribute_time_to_wrong_core_count(
    spark, tmp_path
):
    def make_section(
        cores: int, seconds: int, pages: int = 1, header_suffix: str = " | RUN: 1/1"
    ) -> list[str]:
        visit_lines = ["  OK   200  http://a.test/  keyword=NO  links=0"] * pages
        footer = f"Finished: {seconds}.00s | Pages: {pages} | Hits: 0"
        return [
            "",
            "=" * 60,
            f"  CORES: {cores}{header_suffix}",
            "=" * 60,
            *visit_lines,
            footer,
        ]

    headerless_section = [line for line in make_section(4, 2) if "CORES" not in line]
    files = {
        1: make_section(1, 8) + make_section(2, 4),
        2: make_section(1, 8) + make_section(2, 4)[:-1] + headerless_section,
        3: make_section(1, 8) + make_section(2, 4, pages=0)[:-1] + headerless_section,
        4: (make_section(1, 8) + make_section(2, 4))[4:],
        5: make_section(1, 8, header_suffix=""),
    }
    lines = [
        (file_id, *numbered_line)
        for file_id, file_lines in files.items()
        for numbered_line in enumerate(file_lines, 1)
    ]
    assert_rows(
        logs.imported_scaling_report(spark, write_tables(tmp_path, log_lines=lines)),
        [
            *((file_id, 1, 1, 0, 8.0, 0.0, 1.0, 0.0) for file_id in (1, 2, 3)),
            (1, 2, 1, 0, 4.0, 0.0, 2.0, 0.0),
            *((file_id, 2, 0, 1, None, None, None, None) for file_id in (2, 3)),
            (4, 2, 1, 0, 4.0, 0.0, None, None),
        ],
    )
