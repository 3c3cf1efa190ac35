import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from crawlframes.llm import jobs, language_id
from crawlframes.llm.arrays import TextBuffer
from crawlframes.llm.language_id import LanguageModel
from tests.llm.support import generate_text, table

LABELLED_SCHEMA = "lang string, text string"


def compute_reference_bits(training: list[str], text: str, order: int) -> float:
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, training):
        for pos, byte in enumerate(data):
            for length in range(min(order, pos) + 1):
                counts_by_context[data[pos - length : pos]][byte] += 1
    data, bits = text.encode(), 0.0
    for pos, byte in enumerate(data):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            counts = counts_by_context[data[pos - length : pos]]
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total) if counts else 0
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rng = random.Random(13)
    rows = [
        (lang, generate_text(rng, rng.choice([1, 5, 200]), lang))
        for lang in ("de", "en", "fr") * 12
    ]
    return [
        *rows,
        rows[0],
        ("en", "\0\0a"),
        ("en", ""),
        ("xx", ""),
        ("yy", None),
        (None, "unlabelled"),
    ]


@pytest.fixture(scope="module")
def model(spark, training) -> LanguageModel:
    return LanguageModel.fit(table(spark, training, LABELLED_SCHEMA))


@pytest.mark.parametrize("slice_bytes", [3, 1 << 20])
def test_code_lengths_match_reference_implementation(
    model, training, monkeypatch, slice_bytes
):
    monkeypatch.setattr(language_id, "_SLICE_BYTES", slice_bytes)
    texts = [
        "t",
        "",
        "th",
        "\0\0a\0",
        "日本語 unseen!",
        *(generate_text(random.Random(14), 30, lang) for lang in model.trees),
    ]
    training_by_lang = {
        lang: [text for label, text in training if label == lang]
        for lang in ("de", "en", "fr")
    }
    expected = [
        [compute_reference_bits(training_by_lang[lang], text, 4) for text in texts]
        for lang in training_by_lang
    ]
    assert model.code_lengths(TextBuffer(pa.array(texts))) == pytest.approx(
        np.array(expected), abs=1e-4
    )


def test_pruned_tree_is_bounded_and_probabilities_sum_to_one(spark, training):
    for tree in LanguageModel.fit(
        table(spark, training, LABELLED_SCHEMA), max_order=3, max_nodes=600
    ).trees.values():
        assert len(tree._grams) <= 201
        for context in (b"", b"th", b"ing", b"sch", b"eau", b"zzz"):
            ngrams = np.array(
                [int.from_bytes(b"\1" + context + bytes([byte])) for byte in range(256)]
            )
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_large_language_among_many_small_ones_is_not_pruned(spark):
    # The texts and labels are synthetic.
    text = "".join(random.Random(16).choices("abcdefghijklmnop", k=6_000))
    model = LanguageModel.fit(
        table(
            spark,
            [("big", text), *((f"small{n}", "ab") for n in range(255))],
            LABELLED_SCHEMA,
        )
    )
    assert model.code_lengths(TextBuffer(pa.array([text])))[0, 0] == pytest.approx(
        compute_reference_bits([text], text, 4)
    )


def test_non_broadcast_model_matches_broadcast_model(spark, model, training):
    distributed_model = LanguageModel.fit(
        table(spark, training, LABELLED_SCHEMA), broadcast_nodes=100
    )
    assert not distributed_model.trees and not distributed_model.is_empty
    texts = [None, "", "12 ?!", "t", "t", "e", "\0\0a\0", "日本語 unseen!"]
    texts += [generate_text(random.Random(14), 300, lang) for lang in model.trees]
    documents = table(spark, list(enumerate(texts)))
    actual, expected = (
        sorted(lang_model.identify(documents).collect())
        for lang_model in (distributed_model, model)
    )
    for row, expected_row in zip(actual, expected, strict=True):
        assert tuple(row.language) == pytest.approx(tuple(expected_row.language))
        assert row.asDict() | {"language": None} == expected_row.asDict() | {
            "language": None
        }


def test_handles_edge_case_texts(spark, model):
    long_text = (
        generate_text(random.Random(15), 3, "fr")
        + " "
        + generate_text(random.Random(15), 50_000, "de")
    )
    documents = table(
        spark,
        [
            (None, text)
            for text in (None, "", "12 ?! 😀", long_text, long_text, "日本語")
        ],
    )
    result_df = model.identify(documents)
    predictions = [row.language for row in result_df.collect()]
    assert result_df.columns == documents.columns
    assert predictions[:3] == [("und", 0.0, None)] * 3
    assert predictions[3] == predictions[4] and predictions[3][:2] == ("de", 1.0)
    assert predictions[5].lang in model.trees and predictions[5].bits_per_byte > 8
    assert model.identify(table(spark, [])).collect() == []


def test_ties_break_alphabetically_and_empty_model_returns_und(spark):
    tied_df = table(spark, [("b", "same"), ("a", "same")], LABELLED_SCHEMA)
    documents = table(spark, [(1, "some")])
    assert LanguageModel.fit(tied_df).identify(documents).first().language[:2] == (
        "a",
        0.5,
    )
    assert (
        LanguageModel.fit(table(spark, [], LABELLED_SCHEMA))
        .identify(documents)
        .first()
        .language.lang
        == "und"
    )


def test_job_is_accurate_on_held_out_documents(spark, data_root):
    sample_dir = f"{data_root}/sf0.01"
    rows = (
        jobs.document_languages(spark, sample_dir)
        .join(jobs.read(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.95
