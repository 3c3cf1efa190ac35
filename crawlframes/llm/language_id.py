"""Language identification by prediction by partial matching (Cleary and Witten, 1984; escape method C, Moffat, 1990).

Each language is modelled as a tree of byte contexts with next-byte counts. A text is assigned to the language whose
static tree encodes it in the fewest bits. Counts are computed over all labelled text. Trees that fit in memory are
broadcast; larger models stay in a DataFrame and produce the same code lengths using joins.

A byte n-gram is encoded as an integer: a leading 1 followed by its bytes, so ``gram >> 8`` is its last byte's context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframes.llm.arrays import LOW_BYTE_MASKS, TextBuffer, release_memory, find_runs
from crawlframes.operators.skew import lookup, top_per_group
from crawlframes.sources.scratch import Scratch, materialize, materialize_with_metrics

UNDETERMINED = "und"
MAX_ORDER = 4
BROADCAST_NODES = 1 << 22

_SLICE_BYTES = 1 << 20
_COUNTED_GRAMS = 1 << 19
# Code lengths are summed as fixed-point integers so that totals don't depend on batch boundaries.
_UNITS_PER_BIT = 1 << 24
_BEYOND = np.iinfo(np.int64).max
_COUNTS = pa.schema(
    [("lang", pa.string()), ("gram", pa.int64()), ("count", pa.int64())]
)
_FIELDS = ["lang", "score", "bits_per_byte"]
# SQL expression for all non-empty suffixes of an n-gram, including the n-gram itself.
_ENDINGS = "array_compact(array({}))".format(
    ", ".join(
        f"IF(gram >= {1 << n}L, gram % {1 << n}L + {1 << n}L, NULL)"
        for n in range(8, 57, 8)
    )
)


class ContextTree:
    """Static n-gram statistics for one language. ``grams`` must also contain every suffix of each n-gram."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        run_starts, num_successors = find_runs(grams >> 8)
        # Lookups of missing keys resolve to a trailing sentinel entry with zero counts.
        self._grams = np.append(grams, _BEYOND)
        self._counts = np.append(counts, 0)
        self._contexts = np.append(grams[run_starts] >> 8, _BEYOND)
        self._escapes = np.append(num_successors, 0)
        self._totals = np.append(np.add.reduceat(counts, run_starts), 0)
        suffix_counts = self._counts[
            _find_indices(self._grams, _drop_first_byte(grams))
        ]
        self._ruled_out = np.append(np.add.reduceat(suffix_counts, run_starts), 0)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context.

        If the byte is unseen in a context, the model escapes to the next shorter one, with an escape count equal to the
        number of distinct successors. Those successors are then excluded so that the probabilities sum to 1.
        """
        probs = np.ones(len(grams))
        pending = np.arange(len(grams))
        excluded = 0
        while len(pending):
            contexts = _find_indices(self._contexts, grams >> 8)
            counts = self._counts[_find_indices(self._grams, grams)]
            escapes = self._escapes[contexts]
            escaped = counts == 0
            total = self._totals[contexts] - excluded + escapes
            probs[pending] *= np.maximum(
                np.where(escaped, escapes, counts), 1
            ) / np.maximum(total, 1)
            unseen = escaped & (grams >> 8 == 1)
            probs[pending[unseen]] /= 256 - escapes[unseen]
            backoff = escaped & ~unseen
            pending = pending[backoff]
            grams = _drop_first_byte(grams[backoff])
            excluded = self._ruled_out[contexts[backoff]]
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by name, or a ``counts`` DataFrame if too large to broadcast."""

    trees: dict[str, ContextTree]
    max_order: int
    counts: DataFrame | None = None

    @property
    def is_empty(self) -> bool:
        return not self.trees and self.counts is None

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_order: int = MAX_ORDER,
        max_nodes: int | None = None,
        broadcast_nodes: int = BROADCAST_NODES,
    ) -> "LanguageModel":
        """Fit a model with contexts of up to ``max_order`` bytes on the full ``text`` of every row with a ``lang``.

        All n-grams are kept by default. Models with up to ``broadcast_nodes`` n-grams are collected into trees (at most
        48 bytes per node); larger ones stay in a DataFrame, which makes scoring much slower. If ``max_nodes`` is set,
        it is split equally across languages and each keeps its most frequent n-grams, preferring shorter ones on ties.
        Rows with null or empty text contribute nothing, duplicate rows are each counted, and other columns are ignored.
        """
        if not 0 <= max_order <= 6:
            raise ValueError("max_order must be from 0 to 6")
        texts = labelled.selectExpr(
            "CAST(lang AS string) AS lang", "CAST(text AS binary) AS text"
        ).dropna()
        counts = (
            texts.mapInArrow(
                partial(_count_grams, max_order),
                "lang string, gram bigint, count bigint",
            )
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
            .selectExpr("lang", f"explode({_ENDINGS}) AS gram", "count")
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
        )
        with Scratch(labelled.sparkSession) as scratch:
            if max_nodes is not None:
                counts = scratch.table(counts)
                nodes_per_lang = max_nodes // max(
                    1, counts.select("lang").distinct().count()
                )
                counts = top_per_group(
                    counts, ["lang"], [F.desc("count"), "gram"], nodes_per_lang, "place"
                ).drop("place")
            counts, metrics = materialize_with_metrics(counts)
            if metrics["rows"] > broadcast_nodes:
                return cls({}, max_order, counts)
            nodes = scratch.adopt(counts).toArrow().sort_by("lang")
        run_starts, run_lengths = find_runs(
            nodes["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        lang_tables = (
            nodes.slice(start, length) for start, length in zip(run_starts, run_lengths)
        )
        trees = {
            t["lang"][0].as_py(): ContextTree(
                t["gram"].to_numpy(), t["count"].to_numpy()
            )
            for t in lang_tables
        }
        return cls(trees, max_order)

    def identify(self, documents: DataFrame, output_col: str = "language") -> DataFrame:
        """Add or replace ``output_col`` with a struct of ``lang``, ``score`` and ``bits_per_byte`` for each ``text``.

        ``score`` is the full text's likelihood under the best language, normalized over all languages; ties go to the
        first language by name. Null text, text without letters, and any text if the model is empty get 'und', a score
        of 0 and null ``bits_per_byte``. Rows and other columns are preserved. Broadcast trees require no shuffle.
        """
        fallback = F.struct(
            *map(
                Column.alias,
                (F.lit(UNDETERMINED), F.lit(0.0), F.lit(None).cast("double")),
                _FIELDS,
            )
        )
        if self.is_empty:
            return documents.withColumn(output_col, fallback)
        if self.counts is not None:
            return self._identify_by_joins(documents, output_col, fallback)
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("lang string, score double, bits_per_byte double")
        def predict_language(texts: pa.Array) -> pa.Array:
            predictions = broadcast_model.value._best(TextBuffer(texts))
            release_memory()
            return predictions

        text = F.col("text")
        return documents.withColumn(
            output_col,
            F.when(has_letter(text), predict_language(text)).otherwise(fallback),
        )

    def code_lengths(self, texts: TextBuffer) -> np.ndarray:
        """Return code lengths in bits, shaped (languages, texts). Each distinct n-gram is looked up once per slice."""
        units = np.zeros((len(self.trees), len(texts.lengths)), np.int64)
        for offset, grams in _gram_slices(texts, self.max_order):
            bounds = np.clip(texts.offsets - offset, 0, len(grams))
            text_indices = np.flatnonzero(np.diff(bounds))
            units[:, text_indices] += self._summed_units(grams, bounds[text_indices])
        return units / _UNITS_PER_BIT

    def _identify_by_joins(
        self, documents: DataFrame, output_col: str, fallback: Column
    ) -> DataFrame:
        """Compute each distinct n-gram's cost once per language, then join and sum the costs per document."""
        rows = materialize(
            documents.selectExpr(
                "struct(*) AS columns", "monotonically_increasing_id() AS row"
            )
        )
        texts = rows.filter(has_letter(F.col("columns.text"))).selectExpr(
            "row", "CAST(columns.text AS binary) AS text"
        )
        gram_counts = texts.mapInArrow(
            partial(_count_grams_by_row, self.max_order),
            "row bigint, gram bigint, times bigint",
        )
        with Scratch(documents.sparkSession) as scratch:
            costs = scratch.table(
                _compute_gram_costs(
                    scratch.table(gram_counts.select("gram").distinct()), self.counts
                )
            )
            predictions = materialize(
                _select_best_language(lookup(gram_counts, costs, "gram"))
            )
        columns = {name: F.col("columns")[name] for name in documents.columns}
        columns[output_col] = F.coalesce("best", fallback)
        return rows.join(predictions, "row", "left").select(
            [column.alias(name) for name, column in columns.items()]
        )

    def _summed_units(self, grams: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        encoded = pa.array(grams).dictionary_encode()
        distinct, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        costs = (
            np.rint(tree.code_lengths(distinct) * _UNITS_PER_BIT).astype(np.int64)
            for tree in self.trees.values()
        )
        return [
            np.add.reduceat(cost[inverse][encoded.indices.to_numpy()], starts)
            for cost in costs
        ]

    def _best(self, texts: TextBuffer) -> pa.Array:
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=0)
        langs = pa.array(list(self.trees)).take(bits.argmin(axis=0))
        scores = 1 / np.exp2(min_bits - bits).sum(axis=0)
        return pa.StructArray.from_arrays(
            [langs, scores, min_bits / np.maximum(texts.lengths, 1)], _FIELDS
        )


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}").eqNullSafe(True)


def _compute_gram_costs(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the cost in ``units`` per ``gram`` and ``lang``. DataFrame equivalent of ``ContextTree.code_lengths``."""
    suffix_counts = counts.selectExpr(
        "lang", "gram AS shorter", "count AS in_shorter_context"
    )
    nodes = counts.withColumn("shorter", F.expr(f"try_element_at({_ENDINGS}, -2)"))
    context_stats = (
        lookup(nodes, suffix_counts, ["lang", "shorter"], "left")
        .groupBy("lang", F.expr("gram >> 8").alias("context"))
        .agg(
            *map(
                F.expr,
                [
                    "sum(count) AS total",
                    "count(*) AS escapes",
                    "sum(in_shorter_context) AS rules_out",
                ],
            )
        )
    )
    suffixes = (
        grams.crossJoin(F.broadcast(counts.select("lang").distinct()))
        .selectExpr("*", f"explode({_ENDINGS}) AS ending")
        .withColumn("context", F.expr("ending >> 8"))
    )
    with_counts = lookup(
        suffixes, counts.withColumnRenamed("gram", "ending"), ["lang", "ending"], "left"
    )
    longest_first = Window.partitionBy("lang", "gram").orderBy(F.desc("ending"))
    prob_sql = """greatest(IF(count = 0, escapes, count), 1) / greatest(total - ruled_out + escapes, 1)
                / IF(count = 0 AND context = 1, 256 - escapes, 1)"""
    return (
        lookup(with_counts, context_stats, ["lang", "context"], "left")
        .fillna(0, ["count", "total", "escapes", "rules_out"])
        .withColumn("ruled_out", F.lag("rules_out", 1, 0).over(longest_first))
        .withColumn("reached", F.lag("count", 1, 0).over(longest_first) == 0)
        .filter("reached")
        .groupBy("lang", "gram")
        .agg(
            F.expr(
                f"CAST(rint(-sum(log2({prob_sql})) * {_UNITS_PER_BIT}) AS bigint) AS units"
            )
        )
    )


def _select_best_language(gram_costs: DataFrame) -> DataFrame:
    """Select the ``best`` language per ``row`` from its n-gram counts (``times``) and costs (``units``)."""
    likelihood_ratio_sql = (
        f"power(2, (ranked[0].units - other.units) / {_UNITS_PER_BIT})"
    )
    return (
        gram_costs.groupBy("row", "lang")
        .agg(F.expr("sum(times * units) AS units"), F.expr("sum(times) AS bytes"))
        .groupBy("row")
        .agg(
            F.expr("sort_array(collect_list(struct(units, lang))) AS ranked"),
            F.expr("max(bytes) AS bytes"),
        )
        .selectExpr(
            "row",
            "ranked[0].lang AS lang",
            f"1 / aggregate(ranked, 0D, (so_far, other) -> so_far + {likelihood_ratio_sql}) AS score",
            f"ranked[0].units / {_UNITS_PER_BIT} / bytes AS bits_per_byte",
        )
        .select("row", F.struct(*_FIELDS).alias("best"))
    )


def _count_grams_by_row(
    max_order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per row, one slice at a time."""
    for batch in batches:
        release_memory()
        texts = TextBuffer(batch["text"])
        for offset, grams in _gram_slices(texts, max_order):
            row_ids = np.repeat(
                batch["row"].to_numpy(),
                np.diff(np.clip(texts.offsets - offset, 0, len(grams))),
            )
            grouped = pa.table({"row": row_ids, "gram": grams}).group_by(
                ["row", "gram"], use_threads=False
            )
            yield from grouped.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "times"}
            ).to_batches()


def _gram_slices(texts: TextBuffer, max_order: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each slice's start offset and the n-gram ending at each byte. N-grams never cross text boundaries."""
    for start in range(0, len(texts.data), _SLICE_BYTES):
        end = min(start + _SLICE_BYTES, len(texts.data))
        grams = np.empty(end - start, np.int64)
        first = max(start, max_order)
        grams[first - start :] = _grams(
            texts.words[first - max_order : max(end, first) - max_order], max_order + 1
        )
        for order in range(max_order):
            positions = texts.offsets[:-1][texts.lengths > order] + order
            positions = positions[(positions >= start) & (positions < end)]
            grams[positions - start] = _grams(texts.words[positions - order], order + 1)
        yield start, grams


def _grams(words: np.ndarray, length: int) -> np.ndarray:
    return (words.byteswap() >> (64 - 8 * length) | 1 << 8 * length).view(np.int64)


def _drop_first_byte(grams: np.ndarray) -> np.ndarray:
    suffix_mask = LOW_BYTE_MASKS[
        np.searchsorted(LOW_BYTE_MASKS, grams.view(np.uint64)) - 2
    ].view(np.int64)
    return (grams & suffix_mask) + suffix_mask + 1


def _find_indices(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(sorted_keys, queries)
    return np.where(sorted_keys[indices] == queries, indices, -1)


def _count_grams(
    max_order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the longest n-gram at each byte, pre-aggregating within the task and flushing when the buffer is full."""
    counts_by_lang: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            lang, (grams, counts) = counts_by_lang.popitem()
            yield pa.record_batch([pa.repeat(lang, len(grams)), grams, counts], _COUNTS)

    for batch in batches:
        release_memory()
        langs = batch["lang"].dictionary_encode()
        for index, lang in enumerate(langs.dictionary.to_pylist()):
            for _, grams in _gram_slices(
                TextBuffer(batch["text"].filter(langs.indices.to_numpy() == index)),
                max_order,
            ):
                counts_by_lang[lang] = _merge_gram_counts(
                    counts_by_lang.get(lang, np.zeros((2, 0), np.int64)), grams
                )
                if (
                    sum(table.shape[1] for table in counts_by_lang.values())
                    > _COUNTED_GRAMS
                ):
                    yield from flush()
    yield from flush()


def _merge_gram_counts(gram_counts: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Merge ``grams`` into a two-row array of distinct n-grams and their counts."""
    grams.sort()
    run_starts, counts = find_runs(grams)
    combined = np.concatenate([gram_counts, [grams[run_starts], counts]], axis=1)
    grams, counts = combined[:, np.argsort(combined[0], kind="stable")]
    run_starts, _ = find_runs(grams)
    return np.stack([grams[run_starts], np.add.reduceat(counts, run_starts)])
