import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from crawlframes.sources.scratch import materialize
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, table

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

PASSAGE = generate_text(random.Random(17), 60, "fr")


def make_corpus() -> list[tuple]:
    rng = random.Random(18)
    rows = [
        (i, generate_text(rng, 200, lang), lang, f"s{i % 4}")
        for i, lang in enumerate(["en", "de", "fr"] * 10)
    ]
    rows += [
        (30, f"{generate_text(rng, 150, 'fr')}\n{PASSAGE}", "fr", None),
        (31, f"{PASSAGE}\n{generate_text(rng, 150, 'fr')}", None, None),
        (32, generate_text(rng, 20_000), "en", "s1"),
        (None, generate_text(rng, 50), "en", "s1"),
        rows[0],
        (40, rows[1][1], "de", "s0"),
        (41, rows[2][1] + " " + generate_text(rng, 3, "fr"), "fr", "s0"),
        *(
            (doc_id, text, "en", "s0")
            for doc_id, text in [(50, None), (51, ""), (52, "1234 5678")]
        ),
        (53, "日本語の文章です", None, "s0"),
    ]
    return [(*row, len(row[1] or "")) for row in rows]


@pytest.fixture(scope="module")
def results(spark) -> dict[str, list]:
    input_df = df = table(spark, make_corpus(), DOCUMENTS_SCHEMA)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, ""))
        assert name == "packing" or df.dtypes == input_df.dtypes
        rows_by_stage[name] = df.collect()
    return rows_by_stage


def test_drops_only_documents_with_unidentified_language(results):
    lang_by_doc_id = {row.doc_id: row.lang for row in results["language_id"]}
    assert (
        lang_by_doc_id.keys() == {*range(33), None, 40, 41}
        and lang_by_doc_id[31] == "fr"
    )


def test_keeps_one_document_per_near_duplicate_group(results):
    assert Counter(row.doc_id for row in results["near_duplicates"]) == Counter(
        [*range(33), None]
    )


def test_removes_only_later_occurrence_of_repeated_passage(results):
    before, after = (
        {row.doc_id: row for row in results[name]}
        for name in ("near_duplicates", "repeated_passages")
    )
    deduped, original = after.pop(31), before.pop(31)
    assert (deduped.text, deduped.n_chars) == (
        original.text.removeprefix(PASSAGE),
        original.n_chars - len(PASSAGE),
    )
    assert after == before


def test_source_mix_repeats_whole_rows_and_all_tokens_are_packed(results):
    copies = Counter(row.doc_id for row in results["source_mix"])
    assert (
        set(results["source_mix"]) <= set(results["repeated_passages"])
        and max(copies.values()) == 2
    )
    first_chunks = [chunk for chunk in results["packing"] if chunk.start == 0]
    assert Counter(chunk.doc_id for chunk in first_chunks) == copies
    assert sum(len(chunk.ids) // 4 for chunk in results["packing"]) == sum(
        chunk.doc_tokens for chunk in first_chunks
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
