"""Format preference pairs as a shared prompt and two completions with loss masks, using only Spark expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframes.operators.skew import lookup, number_rows
from crawlframes.sources.scratch import materialize_with_metrics

PART_TURNS = 1024

_SIDES = ("chosen", "rejected")
# Wrap conv_id in a struct so the join key is never null.
_PAIR_KEY_EXPR = "struct(conv_id) AS pair"
_TURNS_TYPE = "array<struct<role: string, text: string>>"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns. Defaults to ChatML.

    Each turn is rendered as ``opening``, role, ``after_role``, text, ``closing`` and ``separator``. The loss mask
    covers the text and ``closing`` of turns whose role is ``trained_role``.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            return F.concat(
                self._header(turn), turn["text"], F.lit(self.closing + self.separator)
            )

        return F.array_join(F.transform(turns, render_turn), "")

    def loss_spans(self, turns: Column) -> Column:
        """Return the spans of rendered text that contribute to the loss, as end-exclusive code point offsets.

        Offsets are computed from lengths rather than by searching, so template markers in a text cannot shift them.
        """

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._header(turn))
            end = start + F.length(turn["text"]) + len(self.closing)
            extended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.trained_role, extended_spans).otherwise(
                acc["spans"]
            )
            return F.struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        initial_state = F.struct(
            F.lit(0).alias("length"), F.array().cast(_SPANS_TYPE).alias("spans")
        )
        return F.aggregate(
            turns, initial_state, accumulate_spans, lambda acc: acc["spans"]
        )

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))


def format_pairs(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split each row's ``chosen`` and ``rejected`` arrays of ``(role, text)`` after their longest common prefix.

    Returns one row per input row, without a shuffle: ``conv_id``, ``prompt_turns``, the rendered ``prompt``, the
    rendered completions ``chosen`` and ``rejected``, and their loss spans ``chosen_mask`` and ``rejected_mask``.
    Concatenating the prompt and a completion gives the full rendered conversation. The loss excludes the prompt.

    ``status`` is 'identical' if both sides are equal, 'no_reply' if a completion has no loss spans, and 'ok' otherwise.
    Null conversations, roles and texts are treated as empty. Other columns are ignored, and empty input produces an
    empty result.
    """
    parts = pairs.selectExpr("conv_id", "0L AS first_turn", *_SIDES)
    return _render_pairs(_with_divergence_turn(parts, template), template).drop(
        "first_turn"
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Pair up the conversations in two DataFrames of turns and format them with ``format_parts``.

    See ``gather_conversations`` for the input schema. A conversation missing from one side is treated as empty there.
    """
    chosen_parts, rejected_parts = (
        gather_conversations(turns, part_turns).selectExpr(
            _PAIR_KEY_EXPR,
            "first_turn",
            f"is_split AS {side}_is_split",
            f"turns AS {side}",
        )
        for side, turns in zip(_SIDES, (chosen, rejected))
    )
    parts = chosen_parts.join(
        rejected_parts, ["pair", "first_turn"], "full"
    ).selectExpr(
        "pair.conv_id",
        "first_turn",
        "(chosen_is_split OR rejected_is_split) IS TRUE AS is_split",
        *_SIDES,
    )
    return format_parts(parts, template)


def gather_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into an ordered ``turns`` array per conversation.

    At most ``part_turns`` turns are collected per group. Longer conversations are split into multiple rows flagged
    with ``is_split``, where ``first_turn`` is the number of preceding turns.

    Exact duplicates are removed. Distinct rows with the same turn number are all kept, ordered by role and text, and
    null turn numbers sort first. Rows with a null ``conv_id`` form one conversation.
    """
    turns = turns.selectExpr(_PAIR_KEY_EXPR, "struct(turn, role, text) AS turn")
    hot_keys, metrics = materialize_with_metrics(
        turns.groupBy("pair").count().filter(F.col("count") > part_turns)
    )
    parts = _aggregate_turns(
        lookup(turns, hot_keys, "pair", "left_anti"), "0L", is_split=False
    )
    if not metrics["rows"]:
        return parts
    numbered = number_rows(
        lookup(turns, hot_keys, "pair", "left_semi").distinct(),
        ["pair"],
        ["turn"],
        "place",
    )
    return parts.unionByName(
        _aggregate_turns(
            numbered, f"(place - 1) DIV {part_turns:d} * {part_turns:d}", is_split=True
        )
    )


def format_parts(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format pairs like ``format_pairs``, given the ``first_turn`` and ``is_split`` from ``gather_conversations``.

    A split pair diverges at the earliest difference across its parts. All of its rows get the ``status`` of the whole
    pair, and concatenating their texts in ``first_turn`` order gives the full texts.
    """
    compared = _with_divergence_turn(
        parts.selectExpr("conv_id", _PAIR_KEY_EXPR, "first_turn", "is_split", *_SIDES),
        template,
    )
    split_parts = compared.filter("is_split")
    reply_cols = [f"{side}_reply" for side in _SIDES]
    pair_stats = split_parts.groupBy("pair").agg(
        F.min("fork").alias("fork"), *(F.max(name).alias(name) for name in reply_cols)
    )
    enriched_parts = lookup(split_parts.drop("fork", *reply_cols), pair_stats, "pair")
    return _render_pairs(
        compared.filter("is_split IS NOT TRUE").unionByName(enriched_parts), template
    )


def _aggregate_turns(
    turns: DataFrame, first_turn_expr: str, is_split: bool
) -> DataFrame:
    sorted_turns = F.transform(
        F.sort_array(F.collect_set("turn")), lambda turn: turn.dropFields("turn")
    )
    parts = turns.groupBy("pair", F.expr(first_turn_expr).alias("first_turn")).agg(
        sorted_turns.alias("turns")
    )
    return parts.select(
        "pair.conv_id", "first_turn", F.lit(is_split).alias("is_split"), "turns"
    )


def _with_divergence_turn(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add the index of the first differing turn (``fork``) and of each side's last reply, or null if there is none."""
    first_turn = F.col("first_turn")
    chosen = F.col("chosen")
    rejected = F.col("rejected")
    turns_equal = F.zip_with(
        chosen, rejected, lambda left, right: left.eqNullSafe(right)
    )

    def find_last_reply(turns: Column) -> Column:
        return F.array_max(
            F.transform(
                turns,
                lambda turn, index: F.when(
                    turn["role"] == template.trained_role, index
                ),
            )
        )

    return (
        parts.withColumns({side: _fill_null_turns(F.col(side)) for side in _SIDES})
        .withColumn(
            "fork",
            F.when(
                chosen != rejected,
                first_turn + F.array_position(turns_equal, False) - 1,
            ),
        )
        .withColumns(
            {
                f"{side}_reply": first_turn + find_last_reply(F.col(side))
                for side in _SIDES
            }
        )
    )


def _render_pairs(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    prefix_len_expr = "CAST(IF(fork IS NULL, size(chosen), least(greatest(fork - first_turn, 0), size(chosen))) AS int)"
    sliced = parts.selectExpr(
        "conv_id",
        "first_turn",
        """CASE WHEN fork IS NULL THEN 'identical'
                WHEN chosen_reply >= fork AND rejected_reply >= fork THEN 'ok'
                ELSE 'no_reply' END AS status""",
        f"{prefix_len_expr} AS prompt_turns",
        f"slice(chosen, 1, {prefix_len_expr}) AS prompt",
        *(
            f"slice({side}, {prefix_len_expr} + 1, size({side})) AS {side}"
            for side in _SIDES
        ),
    )
    text_cols = {name: template.render(F.col(name)) for name in ("prompt", *_SIDES)}
    return sliced.withColumns(
        text_cols
        | {f"{side}_mask": template.loss_spans(F.col(side)) for side in _SIDES}
    )


def _fill_null_turns(turns: Column) -> Column:
    def fill_null_fields(turn: Column) -> Column:
        return F.struct(
            *(
                F.coalesce(turn[field], F.lit("")).alias(field)
                for field in ("role", "text")
            )
        )

    return F.coalesce(F.transform(turns, fill_null_fields), F.array().cast(_TURNS_TYPE))
