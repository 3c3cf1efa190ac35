"""Models trained on past runs to predict keyword hits, rate limiting and crawl duration."""

import logging
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframes.functions.status import IS_RATE_LIMITED
from crawlframes.functions.urls import extract_host, extract_section
from crawlframes.operators.entries import deduplicate_entries
from crawlframes.operators.skew import shuffle_hash_lookup
from crawlframes.sources.http import CONCURRENT_REQUESTS
from crawlframes.sources.scratch import drop_scratch_table, materialize_with_metrics

KEYWORD_FEATURES = ["host", "section", "topic", "depth"]
RATE_LIMIT_FEATURES = ["host", "depth", "load"]
MIN_DURATION = 0.1
# The model must fit on one machine, so feature hashing bounds its size regardless of the number of hosts.
HASH_BITS = 18
MAX_ITERATIONS = 100

_CONCURRENCY_EXPR = f"(greatest(cores, 1) * IF(async_mode, {CONCURRENT_REQUESTS}D, 1D))"
_TOLERANCE = 1e-3

# Duration features derived from the crawl options. Each depth takes ceil(URL cap / concurrency) waves of requests.
_LINK_DEPTH_EXPR = "greatest(max_depth - 1D, 0)"
_EFFECTIVE_CAP_EXPR = "IF(max_urls > 0, max_urls, 100)"
_TIME_FEATURES = {
    "levels": "log1p(greatest(max_depth, 0))",
    "pages": f"log1p({_EFFECTIVE_CAP_EXPR} * {_LINK_DEPTH_EXPR})",
    "waves": f"log1p(ceil({_EFFECTIVE_CAP_EXPR} / {_CONCURRENCY_EXPR}) * {_LINK_DEPTH_EXPR})",
    "workers": "ln(cores)",
    "concurrent": "CAST(async_mode AS double)",
    "concurrent_workers": "IF(async_mode, ln(cores), 0)",
    "concurrent_pages": f"IF(async_mode, log1p({_EFFECTIVE_CAP_EXPR} * {_LINK_DEPTH_EXPR}), 0)",
    "uncapped": "CAST(max_urls <= 0 AS double)",
    "uncapped_growth": f"IF(max_urls <= 0, {_LINK_DEPTH_EXPR}, 0)",
    "cold": "CAST(run_no = 1 AS double)",
}


def keyword_examples(log: DataFrame, options: DataFrame) -> DataFrame:
    """Add ``KEYWORD_FEATURES``, all known before the fetch, and label log rows by whether the keyword was found."""
    labelled = log.withColumns(
        {
            "host": extract_host("url"),
            "section": extract_section("url"),
            "label": F.col("keyword_found"),
        }
    )
    return shuffle_hash_lookup(
        labelled, options.selectExpr("run_id", "lower(keyword) AS topic"), "run_id"
    )


def rate_limit_examples(log: DataFrame, options: DataFrame) -> DataFrame:
    """Add ``RATE_LIMIT_FEATURES`` and an HTTP 429 label to log rows. ``load`` is the logarithm of the concurrency."""
    loads = options.selectExpr("run_id", f"ln{_CONCURRENCY_EXPR} AS load")
    return shuffle_hash_lookup(
        log.withColumns(
            {"host": extract_host("url"), "label": F.expr(IS_RATE_LIMITED)}
        ),
        loads,
        "run_id",
    )


def fit_classifier(
    examples: DataFrame,
    features: Sequence[str],
    hash_bits: int = HASH_BITS,
    max_iterations: int = MAX_ITERATIONS,
) -> PipelineModel:
    """Fit a logistic regression on hashed features and pairwise crosses of the string features.

    Returns a constant model unless both classes are present. Identical examples are first aggregated into weighted
    rows, so each optimizer pass reads a fraction of the log. The model has ``2 ** hash_bits`` weights regardless of
    input size. Logs a warning if training reaches ``max_iterations`` before converging.
    """
    deduplicated = deduplicate_entries(
        examples, *features, F.expr("CAST(label AS double) AS label")
    )
    aggregated = deduplicated.groupBy(*features, "label").agg(
        F.expr("count(*) AS entries")
    )
    weighted, metrics = materialize_with_metrics(
        aggregated, total=F.sum("entries"), positive=F.expr("sum(entries * label)")
    )
    if not metrics["rows"]:
        return _build_constant_model("probability", 0.5)
    if metrics["positive"] in (0, metrics["total"]):
        return _build_constant_model(
            "probability", metrics["positive"] / metrics["total"]
        )
    string_columns = [
        name for name, data_type in weighted.dtypes if data_type == "string"
    ]
    crosses = {
        f"{first}_{second}": f"concat_ws('/', {first}, {second})"
        for first, second in combinations(string_columns, 2)
    }
    columns = ", ".join(
        ["*", *(f"{expression} AS {name}" for name, expression in crosses.items())]
    )
    stages = [
        SQLTransformer(statement=f"SELECT {columns} FROM __THIS__"),
        FeatureHasher(
            inputCols=[*features, *crosses],
            categoricalCols=["depth"],
            outputCol="features",
            numFeatures=1 << hash_bits,
        ),
        # Without standardization the penalty is the same prior on every feature, so rare hosts stay near the mean.
        LogisticRegression(
            weightCol="entries",
            probabilityCol="chances",
            regParam=5 / metrics["total"],
            standardization=False,
            maxIter=max_iterations,
            tol=_TOLERANCE,
        ),
    ]
    model = Pipeline(stages=stages).fit(weighted)
    if model.stages[-1].summary.totalIterations >= max_iterations:
        logging.getLogger(__name__).warning(
            "The fit has not converged in %d iterations", max_iterations
        )
    drop_scratch_table(weighted)
    return model


def predict_probabilities(
    examples: DataFrame, features: Sequence[str], model: PipelineModel
) -> DataFrame:
    """Predict a ``probability`` for each ``entry_id`` from its features alone, using a ``fit_classifier`` model.

    Hashing is the expensive step, so each distinct combination of features is scored once.
    """
    deduplicated = deduplicate_entries(examples, *features)
    scored = model.transform(deduplicated.select(*features).distinct())
    probability = (
        vector_to_array("chances")[1]
        if "chances" in scored.columns
        else F.col("probability")
    )
    predictions = scored.select(*features, probability.alias("probability"))
    return shuffle_hash_lookup(deduplicated, predictions, features, "left").select(
        "entry_id", "probability"
    )


def fit_run_time(runs: DataFrame) -> PipelineModel:
    """Fit a single-pass least squares regression of log run time on run options. With no runs, it predicts 1 second."""
    labelled = _with_time_features(runs).selectExpr(
        *_TIME_FEATURES, "ln(elapsed_time) AS label"
    )
    examples, metrics = materialize_with_metrics(labelled)
    if not metrics["rows"]:
        return _build_constant_model("log_time", 0.0)
    assembler = VectorAssembler(inputCols=list(_TIME_FEATURES), outputCol="features")
    regression = LinearRegression(
        predictionCol="log_time", solver="normal", regParam=0.001
    )
    return Pipeline(stages=[assembler, regression]).fit(examples)


def with_predicted_time(runs: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_time`` in seconds, clamped to stay positive and finite for options far from the training data."""
    scored = model.transform(_with_time_features(runs))
    return scored.selectExpr(
        *runs.columns,
        f"greatest(exp(least(log_time, 20)), {MIN_DURATION}D) AS predicted_time",
    )


def save_and_reload_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save and reload a model, so that this job scores with the same model that a later job would load."""
    model.save(path)
    return PipelineModel.load(path)


def _with_time_features(runs: DataFrame) -> DataFrame:
    return runs.selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in _TIME_FEATURES.items())
    )


def _build_constant_model(column: str, value: float) -> PipelineModel:
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {value!r}D AS {column} FROM __THIS__")]
    )
