"""Tests for preference pair formatting, against a pure-Python reference. Turns are synthetic."""

import itertools
import re

from chesslake.llm.preferences import ChatTemplate, format_preferences, collect_turns
from tests.helpers import (
    assert_same_rows,
    select_columns,
    get_physical_plan,
    collect_rows,
)
from tests.llm.invented import LONG_TEXT, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TURNS_TYPE = "array<struct<role: string, text: string>>"
PAIR_SCHEMA = f"pair long, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
ASK = ("user", "Well? 😀")
YES = ("assistant", "Yes.")
NO = ("assistant", "No<|im_end|>\n")


def _expected_formatted_pair(pair_id: int, *conversations) -> dict:
    chosen, rejected = (
        [tuple(part or "" for part in turn or ("", "")) for turn in turns or []]
        for turns in conversations
    )
    prefix_len = len(
        list(
            itertools.takewhile(lambda pair: pair[0] == pair[1], zip(chosen, rejected))
        )
    )

    def render(turns):
        return "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )

    row = {
        "pair": pair_id,
        "prompt_turns": prefix_len,
        "prompt": render(chosen[:prefix_len]),
    }
    for name, turns in {
        "chosen": chosen[prefix_len:],
        "rejected": rejected[prefix_len:],
    }.items():
        row[f"{name}_text"] = render(turns)
        row[f"{name}_mask"] = "".join(
            "0" * (13 + len(role)) + "01"[role == "assistant"] * (len(text) + 11)
            for role, text in turns
        )
    has_answers = "1" in row["chosen_mask"] and "1" in row["rejected_mask"]
    errors = {
        "identical": chosen == rejected,
        "no_answer": not has_answers,
        "no_prompt": not prefix_len,
    }
    return row | {"status": next((name for name in errors if errors[name]), "ok")}


def test_formats_all_pairs_of_edge_case_conversations(spark):
    turns = [ASK, YES, NO, ("assistant", None), (None, "Yes."), None]
    conversations = [None, [], [YES], [NO], [ASK, YES, ASK, NO], [ASK, NO, ASK, NO]]
    conversations += [[ASK, turn] for turn in turns] + [[ASK, YES, ASK, YES]]
    pairs = list(itertools.product(conversations, repeat=2))
    pairs.append(([ASK, ("assistant", LONG_TEXT)], [ASK, NO]))
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)] + [
        (None, [ASK], [ASK])
    ] * 2
    formatted_df = format_preferences(
        with_conflicting_columns(spark.createDataFrame(rows, PAIR_SCHEMA))
    )
    expected = [_expected_formatted_pair(*row) for row in rows]
    assert_same_rows(select_columns(collect_rows(formatted_df), *expected[0]), expected)
    assert formatted_df.select("shared", "row", "`a.b`").distinct().collect() == [
        ("clutter",) * 3
    ]
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(formatted_df))


def test_custom_chat_template(spark):
    pairs_df = spark.createDataFrame(
        [(1, [YES, ("me", "a")], [YES, ("me", "bc")])], PAIR_SCHEMA
    )
    (row,) = format_preferences(pairs_df, ChatTemplate("[", "]", ";", "me")).collect()
    assert row == (
        1,
        "ok",
        1,
        "[assistant]Yes.;",
        "[me]a;",
        "000011",
        "[me]bc;",
        "0000111",
    )
    assert format_preferences(pairs_df.limit(0)).collect() == []


def test_collect_turns_sorts_and_deduplicates(spark):
    rows = [
        (1, 10, *YES),
        (1, 2, *ASK),
        (1, 2, *ASK),
        (1, 10, *NO),
        (1, None, None, None),
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA)
    assert collect_turns(turns_df, "conv_id").collect() == [
        (1, 0, [(None, None), ASK, NO, YES])
    ]


def test_multi_row_pair_splits_at_first_divergence_only(spark):
    chosen = [ASK, YES] * 6
    rejected = [ASK, YES, ASK, YES, ASK, NO] + [ASK, YES] * 2
    conversation_dfs = [
        collect_turns(
            spark.createDataFrame(
                [(1, i, *turn) for i, turn in enumerate(turns)], TURN_SCHEMA
            ),
            "conv_id",
            turns_per_row=4,
        ).withColumnRenamed("turns", name)
        for name, turns in {"chosen": chosen, "rejected": rejected}.items()
    ]
    pairs_df = conversation_dfs[0].join(
        conversation_dfs[1], ["conv_id", "stretch"], "full"
    )
    rows = collect_rows(
        format_preferences(pairs_df, pair_id="conv_id").orderBy("stretch")
    )
    assert [row["prompt_turns"] for row in rows] == [4, 1, 0]
    for name in (
        "prompt",
        "chosen_text",
        "chosen_mask",
        "rejected_text",
        "rejected_mask",
    ):
        assert (
            "".join(row[name] for row in rows)
            == _expected_formatted_pair(1, chosen, rejected)[name]
        )
