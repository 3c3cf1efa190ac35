import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlframes.llm import jobs
from crawlframes.llm.deep_shallow import sort_suffixes
from crawlframes.llm.suffix_dedup import remove_repeats
from tests.llm.support import get_physical_plan, generate_text, table


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, (row[1] or "").encode())
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return sorted(results, key=repr)


def collect_sorted(df) -> list[tuple]:
    return sorted(
        (
            (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept))
            for r in df.collect()
        ),
        key=repr,
    )


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    passage = generate_text(rng, 60, "fr")
    line = generate_text(rng, 9)
    long_text = generate_text(rng, 30_000, "de")
    window = "".join(rng.choices("abcdefgh", k=100))
    texts = [
        None,
        "",
        "short",
        window,
        window[:99],
        f"<{window}>",
        f"<{window[:99]}>",
        window[:50],
        window[50:],
        window * 2,
    ]
    texts += ["a" * 300_000, "a" * 100, "ab" * 400, "\0" * 300]
    texts += [long_text, long_text[5_000:90_000] + "!" + long_text[:999]]
    texts += [
        f"{generate_text(rng, rng.randrange(30))} {passage[rng.randrange(99) :]} {generate_text(rng, 5)}"
        for _ in range(60)
    ]
    texts += [
        f"{rng.choice('xyz') * 40}{line}{generate_text(rng, 1)}{rng.choice('uv') * 40}"
        for _ in range(150)
    ]
    texts += [passage] * 40
    ids = rng.sample(range(-(2**62), 2**62 - 1), len(texts))
    duplicate_text = generate_text(rng, 40)
    return [
        *zip(ids, texts),
        (7, duplicate_text),
        (7, duplicate_text),
        (7, "another " + duplicate_text),
        (None, passage),
        (None, None),
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"\xff", b"a" * 30]), min_size=1),
    st.integers(1, 70),
    st.integers(1, 40),
)
def test_deep_shallow_sort_is_stable(parts, length, shallow_depth):
    data = b"".join(parts)
    starts = np.arange(len(data))
    lengths = np.minimum(len(data) - starts, length)
    order, differs_from_previous = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, lengths, lengths, shallow_depth
    )
    keys = [
        (len(suffix), suffix)
        for suffix in (data[start : start + length] for start in starts)
    ]
    assert order.tolist() == sorted(starts.tolist(), key=keys.__getitem__)
    assert differs_from_previous.tolist() == [
        not rank or keys[offset] != keys[order[rank - 1]]
        for rank, offset in enumerate(order)
    ]


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (100, {}),
        (100, {"hot_level": 1, "shard_bytes": 20_000}),
        (100, {"hot_level": 4, "shard_bytes": 40_000, "fan_in": 3}),
        (13, {}),
    ],
)
def test_matches_brute_force(spark, length, options):
    rows = make_edge_case_corpus()
    assert collect_sorted(
        remove_repeats(table(spark, rows), length, **options)
    ) == brute_force(rows, length)


def test_whole_characters_option_preserves_partially_duplicated_characters(spark):
    # In UTF-8, 'é' and 'ũ' share their last byte, and 'é' and 'è' share their first byte.
    shared_text = "".join(random.Random(2).choices("abcdefgh", k=120))
    documents_df = table(spark, [(1, f"é{shared_text}é"), (2, f"ũ{shared_text}è")])
    assert collect_sorted(remove_repeats(documents_df))[1] == (
        2,
        124,
        [(1, 123)],
        b"\xc5\xa8",
    )
    assert collect_sorted(remove_repeats(documents_df, whole_characters=True))[1] == (
        2,
        124,
        [(2, 122)],
        "ũè".encode(),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).collect() == []


def test_job_matches_brute_force_and_scans_input_once(spark, data_root):
    input_dir = f"{data_root}/sf0.001"
    rows = [
        tuple(row)
        for row in jobs.read(spark, input_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
    expected = {
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force(rows, 100)
    }
    report_df = jobs.repeated_passages(spark, input_dir)
    assert set(map(tuple, report_df.collect())) == expected
    assert get_physical_plan(report_df).count("FileScan") == 1
