"""Jobs that train on data before a cutoff time, save the model, and score later data with the reloaded model."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.defaults import TRAIN_BEFORE
from crawlframes.operators import models
from crawlframes.operators.entries import join_run_options
from crawlframes.operators.scaling import get_valid_runs
from crawlframes.sources.folders import new_run_folder
from crawlframes.sources.scratch import resolve_output_folder, save_table
from crawlframes.sources.tables import read_tables


def predict_keyword_hits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_before: str = TRAIN_BEFORE,
    hash_bits: int = models.HASH_BITS,
    max_iterations: int = models.MAX_ITERATIONS,
) -> DataFrame:
    """Predict the probability of a keyword hit for each URL, to rank the crawl frontier before fetching."""
    task = models.keyword_examples, models.KEYWORD_FEATURES
    return _train_and_predict(
        spark, input_dir, output_dir, train_before, *task, hash_bits, max_iterations
    )


def predict_rate_limits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_before: str = TRAIN_BEFORE,
    hash_bits: int = models.HASH_BITS,
    max_iterations: int = models.MAX_ITERATIONS,
) -> DataFrame:
    """Predict the probability of HTTP 429 for a host, fetch mode and core count, to choose a safe concurrency."""
    task = models.rate_limit_examples, models.RATE_LIMIT_FEATURES
    return _train_and_predict(
        spark, input_dir, output_dir, train_before, *task, hash_bits, max_iterations
    )


def predict_run_time(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_before: str = TRAIN_BEFORE,
) -> DataFrame:
    """Predict a crawl's run time from its options alone."""
    runs = get_valid_runs(*read_tables(spark, input_dir, "crawl_runs", "studies"))
    eligible_runs = runs.filter(F.col("elapsed_time") >= models.MIN_DURATION)
    is_train = _is_before("started_at", train_before)
    folder = new_run_folder(spark, resolve_output_folder(spark, output_dir))
    model = models.save_and_reload_model(
        models.fit_run_time(eligible_runs.filter(is_train)), f"{folder}/model"
    )
    predictions = models.with_predicted_time(eligible_runs.filter(~is_train), model)
    return save_table(
        predictions.select("run_id", "predicted_time"), f"{folder}/predictions"
    )


def _train_and_predict(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    train_before: str,
    make_examples: Callable[[DataFrame, DataFrame], DataFrame],
    features: Sequence[str],
    hash_bits: int,
    max_iterations: int,
) -> DataFrame:
    crawl_log, runs, studies = read_tables(
        spark, input_dir, "crawl_log", "crawl_runs", "studies"
    )
    examples = make_examples(crawl_log, join_run_options(runs, studies))
    is_train = _is_before("logged_at", train_before)
    folder = new_run_folder(spark, resolve_output_folder(spark, output_dir))
    fitted_model = models.fit_classifier(
        examples.filter(is_train), features, hash_bits, max_iterations
    )
    model = models.save_and_reload_model(fitted_model, f"{folder}/model")
    return save_table(
        models.predict_probabilities(examples.filter(~is_train), features, model),
        f"{folder}/predictions",
    )


def _is_before(column: str, iso_time: str) -> Column:
    cutoff = datetime.fromisoformat(iso_time)
    return F.col(column) < F.lit(
        cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC)
    )
