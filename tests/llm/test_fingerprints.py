import base64
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from crawlframes.llm.arrays import GOLDEN_GAMMA, mix64
from crawlframes.llm.fingerprints import fingerprint, fingerprint_similarity
from tests.llm.support import generate_text, table


def byte_by_byte(text: str | None) -> str:
    data = (text or "").encode()
    window = 0
    windows = []
    for byte in data[:-1]:
        window = window >> 8 | byte << 48
        windows.append(window)
    hashes = list(
        enumerate(
            (mix64(np.array(windows, np.uint64) + GOLDEN_GAMMA) % 2**32).tolist(), 1
        )
    )[6:]

    def find_boundaries(block_size: int) -> list[int]:
        bounds, candidates, pos = [0], [], 0
        while pos < len(hashes):
            end, value = hashes[pos]
            pos += 1
            if end - bounds[-1] >= block_size // 2:
                candidates.append((value, end, pos))
                if value < 2**32 // block_size or len(candidates) == 2 * block_size:
                    _, end, pos = min(candidates)
                    bounds.append(end)
                    candidates.clear()
        return bounds[1:]

    def compute_signature(block_size: int) -> str:
        bounds = [0, *find_boundaries(block_size), len(data)]
        codes = (
            xxhash.xxh3_64_intdigest(data[start:end]) % 64
            for start, end in zip(bounds, bounds[1:])
            if data
        )
        return "".join(
            base64.b64encode(bytes([code << 2])).decode()[0] for code in codes
        )

    block_sizes = [
        3 << power for power in range(40) if not power or 32 * (3 << power) < len(data)
    ]
    block_size = next(
        size
        for size in reversed(block_sizes)
        if size == 3 or len(find_boundaries(size)) >= 32
    )
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def test_matches_reference_implementation(spark):
    rng = random.Random(10)
    texts = [
        None,
        "",
        "a",
        "1234567",
        "12345678",
        "\0" * 999,
        "ab" * 5_000,
        "same",
        "same",
        generate_text(rng, 200_000),
    ]
    texts += [generate_text(rng, count, "fr") for count in (3, 30, 300, 3_000)]
    rows = (
        table(spark, [(None, text) for text in texts])
        .select(fingerprint(F.col("text")))
        .collect()
    )
    assert [row[0] for row in rows] == list(map(byte_by_byte, texts))
    assert rows[0][0] == rows[1][0] == "3::"
    assert table(spark, []).select(fingerprint(F.col("text"))).collect() == []


def test_similarity_matches_known_values(spark):
    cases = [
        ("3::", "3::", 1.0),
        ("6:abcdefghij:klmn", "6:abcdXfghi:WXYZ", 0.8),
        ("6:abcdefghij:klmno", "12:klmnX:YZ", 0.8),
        ("12:klmnX:YZ", "6:abcdefghij:klmno", 0.8),
        ("6:abcdefgh:abcd", "24:abcdefgh:abcd", 0.0),
        ("6:abcXefgY:", "6:abcdefgh:", 0.0),
        ("3::", None, None),
    ]
    pairs = spark.createDataFrame(cases, "one string, other string, expected double")
    scores = pairs.select(
        fingerprint_similarity(F.col("one"), F.col("other"))
    ).collect()
    assert [row[0] for row in scores] == pytest.approx([case[2] for case in cases])


def test_similarity_decreases_as_more_text_is_replaced(spark):
    rng, rows = random.Random(11), []
    for text in (generate_text(rng, count) for count in (60, 200, 700, 5_000) * 5):
        half = len(text) // 2
        rows.append(
            (
                text,
                "Inserted " + text,
                text[:half] + generate_text(rng, half)[:half],
                generate_text(rng, half)[: len(text)],
            )
        )
    texts = spark.createDataFrame(
        rows, "text string, shifted string, halved string, unrelated string"
    )
    fingerprints = texts.select(
        [fingerprint(F.col(name)).alias(name) for name in texts.columns]
    )
    scores = fingerprints.select(
        [
            fingerprint_similarity(F.col("text"), F.col(name))
            for name in texts.columns[1:]
        ]
    )
    for shifted, halved, unrelated in scores.collect():
        assert shifted > 0.8 > halved > 0.2 > unrelated


def test_replacing_second_half_of_long_or_repetitive_text_halves_similarity(spark):
    rng = random.Random(12)
    texts = [
        (generate_text(rng, count) + "\n") * 400 for count in (1, 3, 8, 20, 50) * 3
    ]
    texts += ["ab" * 5_000, "\0" * 9_999, generate_text(rng, 100_000)]
    rows = [
        (
            text,
            text[: len(text) // 2]
            + generate_text(rng, len(text) // 4)[: len(text) // 2],
        )
        for text in texts
    ]
    pairs = spark.createDataFrame(rows, "text string, halved string")
    fingerprints = pairs.select(
        [fingerprint(F.col(name)).alias(name) for name in pairs.columns]
    )
    for digest, score in fingerprints.select(
        "text", fingerprint_similarity(F.col("text"), F.col("halved"))
    ).collect():
        assert score == pytest.approx(0.5, abs=0.15)
        assert 32 <= len(digest.split(":")[1]) <= 128
