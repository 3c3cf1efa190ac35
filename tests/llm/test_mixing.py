import random
from collections import Counter

import pytest

from crawlframes.llm import jobs
from crawlframes.llm.mixing import SourceMixer, assign_cyclic_weights, water_fill
from tests.llm.support import table

SCHEMA = "doc_id bigint, text string, source string"


def cap_and_redistribute(
    sizes: dict, weights: dict, budget_ratio: float, max_epochs: float
) -> dict:
    targets, uncapped = {}, set(sizes)
    while uncapped:
        scale = (budget_ratio * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        if not (
            capped := {
                source
                for source in uncapped
                if weights[source] * scale > max_epochs * sizes[source]
            }
        ):
            return targets | {source: weights[source] * scale for source in uncapped}
        targets |= {source: max_epochs * sizes[source] for source in capped}
        uncapped -= capped
    return targets


@pytest.mark.parametrize(
    ("share", "expected"),
    [(1.5, [0, 20, 200, 1445]), (0.01, [0, 3.7, 3.7, 3.7]), (3, [0, 20, 200, 2000])],
)
def test_water_fill_matches_known_values(spark, share, expected):
    sources = spark.createDataFrame(
        [(size, 1.0) for size in (0, 10, 100, 1000)],
        "source_size bigint, weight double",
    )
    assert [
        row.target for row in water_fill(sources, share, 2).collect()
    ] == pytest.approx(expected)


def test_job_meets_targets_with_whole_documents(spark, tmp_path):
    rng = random.Random(8)
    source_order = ["", "B", "a", "empty", "hot", "é", "￿", "\U0001f600", None]
    sources = [
        *rng.choices(
            source_order[:3] + source_order[4:], [1, 3, 9, 30, 1, 5, 2, 4], k=900
        ),
        "empty",
        "empty",
    ]
    sizes = [rng.choice([0, 1, 5, 40, 300]) for _ in range(899)] + [20_000, 0, 0]
    texts = ["x\xa0y\t" * size or rng.choice([None, "", " "]) for size in sizes]
    rows = list(zip(range(len(texts)), texts, sources))
    table(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    totals = {
        source: sum(n for n, doc_source in zip(sizes, sources) if doc_source == source)
        for source in source_order
    }
    targets = cap_and_redistribute(
        totals, dict(zip(source_order, [3, 1, 2] * 3)), 1.5, 2
    )
    result = sorted(jobs.source_mix(spark, str(tmp_path)).collect())
    assert [(row.size, row.source_size) for row in result] == [
        (n, totals[source]) for n, source in zip(sizes, sources)
    ]
    assert [row.target for row in result] == pytest.approx(
        [targets[source] for source in sources]
    )
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert {row.copies for row in source_rows} in ({0}, {1}, {2}, {0, 1}, {1, 2})


def test_sample_matches_plan_in_any_row_order_and_preserves_columns(spark):
    rows = [(i, "w " * (i % 7), "ab"[i % 2]) for i in range(200)]
    rows += [(None, "w", None), (5, "w w w w w", "b"), (999, "w", "c")]
    weights = spark.createDataFrame(
        [("a", 1.0), ("a", 1.0), ("b", 1.0), (None, 1.0)],
        "source string, weight double",
    )
    documents = table(spark, rows, SCHEMA)
    mixer = SourceMixer(documents)
    repartitioned_mixer = SourceMixer(documents.repartition(5))
    planned_copies = Counter()
    for row in mixer.repetitions(mixer.rules(weights, 1.2, 3)).collect():
        planned_copies[row.doc_id] += row.copies
    sample = repartitioned_mixer.sample(repartitioned_mixer.rules(weights, 1.2, 3))
    assert sample.columns == documents.columns
    assert Counter(row.doc_id for row in sample.collect()) == planned_copies
    assert (planned_copies[None], planned_copies[999]) == (3, 0)


def test_empty_input_returns_no_rows(spark):
    mixer = SourceMixer(table(spark, [], SCHEMA))
    assert (
        mixer.repetitions(
            mixer.rules(assign_cyclic_weights(mixer.sources, [1]), 1.5, 2)
        ).collect()
        == []
    )
