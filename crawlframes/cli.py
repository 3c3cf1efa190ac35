"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from crawlframes.plans import (
    crawls,
    links,
    logs,
    measurements,
    pages,
    predictions,
    studies,
)
from crawlframes.session import build_session
from crawlframes.sources.folders import new_run_folder
from crawlframes.sources.http import HttpClient
from crawlframes.sources.scratch import save_table
from crawlframes.streaming import jobs as streams

log = logging.getLogger(__name__)

_JOB_MODULES = (crawls, pages, links, logs, studies, measurements, predictions, streams)
_CLIENT_OPTIONS = ("user_agent", "timeout", "tasks", "max_body_bytes")
_OPTION_HELP = {
    "async_mode": "fetch ten pages at once per task, and also search HTML error pages",
    "chart_series": "also write the points of the charts",
    "cores": "comma-separated numbers of fetching tasks; the first is the baseline",
    "csv": "also write the table as CSV",
    "damping": "share of its score that a page passes along its links",
    "fetch_table": "Parquet table of new fetches, in place of raw_fetches",
    "gap_seconds": "longest pause between two 429 answers of one episode",
    "hash_bits": "the model has 2 to this power weights",
    "input_dir": "folder of the input tables",
    "iterations": "number of power iterations",
    "json": "also write the table as JSON",
    "k": "number of neighbours per query",
    "keyword": "text to look for, case ignored",
    "load": "name of this delivery; a name that was merged before has no effect",
    "max_body_bytes": "largest page to accept; a larger one gives an error",
    "max_concurrent": "most requests in flight per task",
    "max_depth": "number of levels, the start URLs included",
    "max_iterations": "most steps of the optimizer; a fit that has not converged by then is reported",
    "max_urls": "most URLs per level, 0 for no cap",
    "min_gain": "least rise in modularity for which the search goes on",
    "min_limited": "least number of 429 answers in a window",
    "num_runs": "runs per core count",
    "on_bad_link": "what a malformed href does: fail_page or skip",
    "one_in": "least share to report, as one in this many",
    "parse_error_pages": "also parse responses with codes from 400 to 599",
    "per_host": "number of URLs per host",
    "poll_seconds": "keep running and look for new files at this interval",
    "reuse_summary": "use the summary that an earlier run saved",
    "run_logs": "also write the text logs",
    "seed": "chooses the sample",
    "start_table": "Parquet table with a url column, in place of start_urls",
    "start_url": "where the crawl begins",
    "store_dir": "folder of a page store, as page-snapshot writes it",
    "tasks": "number of fetching tasks, one per core if left out",
    "timeout": "seconds that one whole fetch may take",
    "tokenizer_dir": "folder of the tokenizer files, TOKENIZER_DIR if left out",
    "train_before": "ISO date or time, in UTC, that divides training rows from scored rows",
    "user_agent": "User-Agent header of every request",
}


def get_jobs() -> dict[str, Callable]:
    """Return the public functions of the job modules, keyed by command name."""
    return {
        name.replace("_", "-"): func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crawlframes", description="Run a crawl or an analysis of crawls on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or get_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output-dir", required=True, help="where results and state are written"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is HttpClient:
                for option in _CLIENT_OPTIONS:
                    _add_option(
                        subparser, inspect.signature(HttpClient).parameters[option]
                    )
            elif parameter.name not in ("spark", "output_dir"):
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Parse the arguments and run the selected job from ``offered``, which defaults to ``get_jobs()``."""
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    parameters = inspect.signature(job).parameters
    if "client" in parameters:
        options["client"] = HttpClient(
            **{name: options.pop(name) for name in _CLIENT_OPTIONS}
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("crawlframes").setLevel(logging.INFO)
    spark = build_session()
    output_dir = options["output_dir"]
    if "output_dir" in parameters:
        result = job(spark, **options)
    else:
        del options["output_dir"]
        result = save_table(
            job(spark, **options), f"{new_run_folder(spark, output_dir)}/{job.__name__}"
        )
    result.show(truncate=80)
    log.info("Results are in %s", output_dir)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    converters = {int: int, int | None: int, float: float, tuple[int, ...]: _integers}
    converter = converters.get(parameter.annotation, str)
    help_text = _OPTION_HELP[parameter.name]
    required = parameter.default is parameter.empty
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif required or parameter.default is None:
        parser.add_argument(flag, type=converter, required=required, help=help_text)
    else:
        parser.add_argument(
            flag,
            type=converter,
            default=parameter.default,
            help=f"{help_text} (default: %(default)s)",
        )


def _integers(text: str) -> tuple[int, ...]:
    return tuple(int(number) for number in text.split(","))
