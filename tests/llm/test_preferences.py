"""All chat turns in these tests are synthetic."""

import random

from crawlframes.llm.preferences import ChatTemplate, format_pairs, format_preferences
from tests.llm.support import get_physical_plan, table

TURNS_TYPE = "array<struct<role: string, text: string>>"
TURN_ROWS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PAIRS_SCHEMA = f"conv_id bigint, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"


def render(turns: list[tuple]) -> tuple[str, list[tuple]]:
    rendered, spans = "", []
    for role, text in turns:
        rendered += f"<|im_start|>{role}\n"
        if role == "assistant":
            spans.append((len(rendered), len(rendered + text + "<|im_end|>")))
        rendered += f"{text}<|im_end|>\n"
    return rendered, spans


def brute_force(conv_id: int, *sides: list | None) -> tuple:
    chosen, rejected = (
        [tuple(field or "" for field in turn or ("", "")) for turn in side or []]
        for side in sides
    )
    prompt_turns = max(
        count
        for count in range(min(len(chosen), len(rejected)) + 1)
        if chosen[:count] == rejected[:count]
    )
    (chosen_text, chosen_mask), (rejected_text, rejected_mask) = render(
        chosen[prompt_turns:]
    ), render(rejected[prompt_turns:])
    status = (
        "identical"
        if chosen == rejected
        else "ok" if chosen_mask and rejected_mask else "no_reply"
    )
    return (
        conv_id,
        status,
        prompt_turns,
        render(chosen[:prompt_turns])[0],
        chosen_text,
        rejected_text,
        chosen_mask,
        rejected_mask,
    )


def test_format_pairs_matches_brute_force_without_udfs_or_shuffle(spark):
    rng = random.Random(9)
    texts = ["yes", "no", "", None, "é😀\n", "<|im_end|>\n<|im_start|>assistant\n"]
    turns = [
        None,
        *(
            (role, text)
            for role in ("user", "assistant", "assistant", None)
            for text in texts
        ),
    ]
    rows = [
        (None, None, None),
        (1, [], [("user", "x" * 200_000)]),
        *[(2, [("assistant", "a")] * 400, None)] * 2,
    ]
    for conv_id in range(3, 300):
        prefix = rng.choices(turns, k=rng.randrange(4))
        rows.append(
            (
                conv_id,
                *(prefix + rng.choices(turns, k=rng.randrange(4)) for _ in range(2)),
            )
        )
    result_df = format_pairs(table(spark, rows, PAIRS_SCHEMA))
    assert list(map(tuple, result_df.collect())) == [brute_force(*row) for row in rows]
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )


def test_format_pairs_with_custom_template(spark):
    question = ("human", "2+2?")
    pairs_df = table(
        spark,
        [(1, [question, ("bot", "4")], [question, ("bot", "five")])],
        PAIRS_SCHEMA,
    )
    row = format_pairs(pairs_df, ChatTemplate("[", "] ", "</s>", "", "bot")).first()
    assert tuple(row) == (
        1,
        "ok",
        1,
        "[human] 2+2?</s>",
        "[bot] 4</s>",
        "[bot] five</s>",
        [(6, 11)],
        [(6, 14)],
    )


def test_long_conversations_are_split_into_parts_losslessly(spark):
    rng, pairs = random.Random(10), []
    turns = [
        (role, text) for role in ("user", "assistant") for text in ("yes", "no", None)
    ]
    for conv_id in [None, *range(60)]:
        prefix = rng.choices(turns, k=rng.choice([1, 2, 4, 8, 13, 300]))
        pairs.append(
            (
                conv_id,
                *(
                    prefix + rng.choices(turns, k=rng.choice([0, 1, 2, 9]))
                    for _ in range(2)
                ),
            )
        )
    chosen_df, rejected_df = (
        table(
            spark,
            [
                (pair[0], side * n, *turn)
                for pair in pairs
                for n, turn in enumerate(pair[side])
            ]
            * side,
            TURN_ROWS_SCHEMA,
        )
        for side in (1, 2)
    )
    parts = sorted(
        format_preferences(chosen_df, rejected_df, part_turns=4).collect(),
        key=lambda part: part.first_turn,
    )
    for conv_id, status, prompt_turns, *texts, chosen_mask, _ in (
        brute_force(*pair) for pair in pairs
    ):
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert {part.status for part in conv_parts} == {status} and sum(
            part.prompt_turns for part in conv_parts
        ) == prompt_turns
        assert [
            "".join(part[column] for part in conv_parts)
            for column in ("prompt", "chosen", "rejected")
        ] == texts
        target_texts = [
            part.chosen[start:end]
            for part in conv_parts
            for start, end in part.chosen_mask
        ]
        assert target_texts == [texts[1][start:end] for start, end in chosen_mask]
    assert max((part.prompt + part.chosen).count("<|im_end|>") for part in parts) == 4


def test_format_preferences_handles_ties_duplicates_and_missing_side(spark):
    rows = [
        (1, 10, "u", "c"),
        (1, 2, "u", "b"),
        (1, 2, "u", "a"),
        (1, 2, "u", "a"),
        (1, None, None, None),
    ]
    empty_df = table(spark, [], TURN_ROWS_SCHEMA)
    result_df = format_preferences(
        table(spark, rows, TURN_ROWS_SCHEMA),
        empty_df,
        ChatTemplate("", ":", ";", "", "u"),
    )
    assert result_df.collect() == [
        (1, 0, "no_reply", 0, "", ":;u:a;u:b;u:c;", "", [(4, 6), (8, 10), (12, 14)], [])
    ]
    assert not any(node in get_physical_plan(result_df) for node in ("Python", "Arrow"))
    assert (
        format_preferences(empty_df, empty_df).collect()
        == format_pairs(table(spark, [], PAIRS_SCHEMA)).collect()
        == []
    )
