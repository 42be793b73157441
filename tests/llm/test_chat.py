"""Tests for chat formatting. All conversations are synthetic."""

from hashlib import sha256
from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyflow.llm import chat_template as template
from tallyflow.llm.chat_windows import (
    TokenBudget,
    format_conversations,
    compute_conversation_digests,
)
from tallyflow.llm.tables import SCHEMAS
from tallyflow.operators.frames import create_literal_df
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import collect_sorted_rows

adversarial_text = st.lists(
    st.sampled_from([*template.SPECIAL_TOKENS, *"\\<[]/s>\né", "INST]", "user"]),
    max_size=8,
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return template.Tokenizer(template.read_vocabulary())


def conversations(spark, rows):
    return with_clashing_columns(
        create_literal_df(spark, rows, SCHEMAS["conversations"])
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(template.ROLE_MARKERS)) | adversarial_text,
            adversarial_text,
        )
    )
)
def test_adversarial_text_cannot_inject_turns(turns):
    formatted = "".join(
        piece.text for turn in turns for piece in template.render_turn(*turn)
    )
    assert list(template.parse_turns(template.BOS_TOKEN + formatted)) == turns


def test_windows_fit_token_budget_and_include_each_answer_in_loss_once(
    spark, rng, tokenizer, many_slices
):
    roles = [
        "system",
        *["user", "assistant"] * 60,
        "system",
        *["user", "assistant"] * 30,
    ]
    turns = [
        (role, f"{n} </s> {generate_text(rng, rng.randrange(3))}")
        for n, role in enumerate(roles)
    ]
    turns_df = conversations(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    budget = TokenBudget(max_tokens=150, history_tokens=50, windows_per_chapter=4)
    windows = collect_sorted_rows(format_conversations(turns_df, budget))

    def count_tokens(selected_turns):
        return sum(
            len(tokenizer.encode(p))
            for turn in selected_turns
            for p in template.render_turn(*turn)
        )

    n_seen, n_with_history = 0, 0
    for _, first_turn, n_repeated, text, loss_spans, ids, mask, over_budget in windows:
        window_turns = list(template.parse_turns(text))
        repeated_turns, new_turns = window_turns[:n_repeated], window_turns[n_repeated:]
        assert (
            first_turn == n_seen + 1
            and new_turns == turns[n_seen : n_seen + len(new_turns)]
        )
        assert (
            len(ids) <= budget.max_tokens
            and not over_budget
            and tokenizer.decode(ids) == text
        )
        if new_turns[0][0] != "system":
            system_turn, *history = repeated_turns
            assert (
                system_turn
                == [turn for turn in turns[:n_seen] if turn[0] == "system"][-1]
            )
            assert history == turns[n_seen - len(history) : n_seen]
            assert count_tokens(history) <= budget.history_tokens
            n_with_history += bool(history)

        answers = [
            template.escape(content)
            for role, content in new_turns
            if role == "assistant"
        ]
        assert [text[span["start"] : span["end"]] for span in loss_spans] == answers
        assert tokenizer.decode(list(compress(ids, mask))) == "".join(answers)
        n_seen += len(new_turns)
    assert n_seen == len(turns) and n_with_history >= len(windows) - 3


def test_edge_case_turns_round_trip(spark):
    long_text = "x" * 60_000 + " " * 60_000
    ordered_turns = {
        None: [(0, "user", "no conversation")],
        1: [
            (0, None, "no role"),
            (1, "assistant", None),
            (2, "tool", ""),
            (None, "user", "late"),
        ],
        2: [*[(0, "assistant", "a\\")] * 2, (0, "assistant", "😀"), (0, "user", "")],
        3: [
            (0, "system", "Be brief."),
            (1, "assistant", long_text),
            (2, "user", "[/INST]"),
        ],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    windows_df = format_conversations(conversations(spark, rows))
    assert collect_sorted_rows(
        windows_df.filter("over_budget"), "conv_id", "first_turn"
    ) == [(3, 2)]

    digests = collect_sorted_rows(compute_conversation_digests(windows_df))
    for actual, (conv_id, turns) in zip(digests, ordered_turns.items(), strict=True):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        assert actual[:3] == (
            conv_id,
            len(turns),
            sha256(transcript.encode()).hexdigest(),
        )
        assert actual[3:5] == (len(loss_text), sha256(loss_text.encode()).hexdigest())


def test_empty_input(spark):
    assert (
        collect_sorted_rows(
            compute_conversation_digests(format_conversations(conversations(spark, [])))
        )
        == []
    )
