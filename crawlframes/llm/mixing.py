"""Mix sources to target weights using capped water-filling, with full epochs and a seeded fractional epoch.

The mix is planned from ids and sizes alone, producing one small sampling rule per source. The rules are applied by
joining them to the documents on source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframes.operators.skew import lookup, number_rows, with_running_total
from crawlframes.sources.scratch import Scratch, materialize


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to distinct sources, in code point order with nulls last."""
    single_group = sources.selectExpr("source", "true AS every")
    ranked = number_rows(single_group, ["every"], [F.asc_nulls_last("source")], "place")
    weight_array = F.lit([float(weight) for weight in weights])
    return ranked.select(
        "source",
        weight_array[((F.col("place") - 1) % len(weights)).cast("int")].alias("weight"),
    )


def water_fill(
    sources: DataFrame, budget_fraction: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column to a DataFrame of ``source_size`` and ``weight``. Scans the input once per iteration.

    A budget of ``budget_fraction`` times the total size is allocated by weight. Each iteration clamps targets above
    ``max_epochs`` times the source size and redistributes the excess, until none exceeds its cap. If every source is
    clamped, the remaining budget is unused.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, num_clamped = 0.0, -1
    while True:
        is_clamped = weight * level > cap
        totals = sources.agg(
            F.count_if(is_clamped).alias("clamped"),
            (
                F.sum("source_size") * budget_fraction
                - F.sum(F.when(is_clamped, cap).otherwise(0))
            ).alias("budget"),
            F.sum(F.when(~is_clamped, weight)).alias("weight"),
        ).first()
        if totals.clamped <= num_clamped or not totals.weight:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = max(level, totals.budget / totals.weight)
        num_clamped = totals.clamped


class SourceMixer:
    """Mixes documents that have a ``doc_id`` and a ``source``. ``size`` defaults to the word count of ``text``.

    A null source is treated as its own source, and null or negative sizes count as 0. Rows with the same id (including
    null) and source are sampled together, and each is counted. Empty input produces empty results.
    """

    def __init__(self, documents: DataFrame, size: Column | None = None, seed: int = 0):
        self._documents = documents
        self._draw = F.xxhash64(F.lit(seed), "doc_id").alias("draw")
        size = F.greatest(
            word_count("text") if size is None else size.cast("bigint"), F.lit(0)
        ).alias("size")
        self._sizes = materialize(documents.select("doc_id", "source", size)).select(
            "*", _source_join_key(), self._draw
        )
        self.sources = materialize(
            self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )

    def rules(
        self, weights: DataFrame, budget_fraction: float, max_epochs: float
    ) -> DataFrame:
        """Return one row per source with its ``target`` from ``water_fill`` and the sampling rule to reach it.

        ``weights`` has ``source`` and ``weight``; duplicates are summed, and a missing, null or negative weight is 0.
        Every document is repeated ``epochs`` times. The fractional epoch takes documents in a seeded random order up to
        ``last_draw``, plus the one at ``extra_draw``, which best closes the remaining gap. Each source therefore misses
        its target by at most half a document, and no document is truncated.
        """
        source_weights = weights.groupBy(_source_join_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        weighted = self.sources.select("*", _source_join_key()).join(
            source_weights, "key", "left"
        )
        with Scratch(weights.sparkSession) as scratch:
            weighted = scratch.table(
                weighted.withColumn("weight", F.expr("greatest(weight, 0)"))
            )
            targets = (
                water_fill(weighted, budget_fraction, max_epochs)
                .withColumn(
                    "epochs",
                    F.expr("coalesce(floor(try_divide(target, source_size)), 0)"),
                )
                .withColumn("rest", F.expr("target - epochs * source_size"))
            )
            return materialize(
                targets.join(self._fractions(targets, scratch), "key", "left").drop(
                    "key", "rest"
                )
            )

    def repetitions(self, rules: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size`` and ``copies`` per document, with its source's size and target."""
        return _with_copy_counts(self._sizes, rules).select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def sample(self, rules: DataFrame) -> DataFrame:
        """Return one row per sampled copy of each document, preserving all input columns regardless of name."""
        rows = _with_copy_counts(
            self._documents.select(
                F.struct("*").alias("row"), _source_join_key(), self._draw
            ),
            rules,
        )
        return rows.selectExpr(
            "row", "explode(array_repeat(0, CAST(copies AS int)))"
        ).select("row.*")

    def _fractions(self, targets: DataFrame, scratch: Scratch) -> DataFrame:
        draw_sizes = self._sizes.groupBy("key", "draw").agg(F.sum("size").alias("size"))
        running_totals = with_running_total(
            draw_sizes, ["key"], "draw", "size", chunk_bits=52
        )
        running_totals = scratch.table(
            lookup(
                running_totals, targets.filter("rest > 0").select("key", "rest"), "key"
            )
        )
        cutoffs = running_totals.groupBy("key").agg(
            F.expr("max(IF(running <= rest, draw, NULL)) AS last_draw"),
            F.expr("min(IF(running <= rest, rest - running, rest)) AS gap"),
        )
        candidates = lookup(
            running_totals.filter("running > rest"), cutoffs, "key"
        ).filter("size < 2 * gap")
        extra_draws = candidates.groupBy("key").agg(
            F.expr("min_by(draw, struct(abs(size - gap), draw)) AS extra_draw")
        )
        return cutoffs.drop("gap").join(extra_draws, "key", "left")


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.expr("coalesce(concat('=', CAST(source AS string)), '') AS key")


def _with_copy_counts(df: DataFrame, rules: DataFrame) -> DataFrame:
    copies = F.expr("epochs + IF(draw <= last_draw OR draw = extra_draw, 1, 0)")
    return lookup(
        df, rules.select("*", _source_join_key()).drop("source"), "key"
    ).withColumn("copies", copies)
