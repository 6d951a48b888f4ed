"""Tests for the chat template and prefix trees. All conversations are synthetic."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from tests.llm.support import add_conflicting_columns, generate_prose, read
from tests.support import collect_rows
from visitcast.llm import frames, jobs
from visitcast.llm.chat_template import END, START, ChatTokenizer, Turn, parse, unescape
from visitcast.llm.chat_trees import build_prefix_trees, decode_trees
from visitcast.llm.vocabularies import read_ranks
from visitcast.workspace import create_small_dataframe

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([START, END, "<", "|", "\\", "n", "\n", "assistant", "é😀"])
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return ChatTokenizer(read_ranks(jobs.BYTE_VOCABULARY))


def build_trees(spark, rows, **options):
    turns = create_small_dataframe(
        spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    return build_prefix_trees(
        add_conflicting_columns(turns), jobs.BYTE_VOCABULARY, **options
    )


def recover_conversations(trees):
    rows = collect_rows(decode_trees(trees, jobs.BYTE_VOCABULARY))
    chats = {
        (conv_id, part): ([tuple(turn.values()) for turn in turns], loss_text)
        for conv_id, part, _, turns, loss_text in rows
    }
    assert len(chats) == len(rows)
    return chats


@example_settings(deadline=None)
@given(
    st.lists(
        st.builds(
            Turn,
            EDGE_CASE_TEXT_STRATEGY | st.just("assistant"),
            EDGE_CASE_TEXT_STRATEGY | st.text(),
        ),
        max_size=4,
    )
)
def test_role_and_text_cannot_inject_turns(tokenizer, turns):
    encoded = list(map(tokenizer.encode, turns))
    formatted = "".join(tokenizer.decode(ids) for ids, _ in encoded)
    assert parse(formatted) == turns
    assert formatted.count(START) == formatted.count(END) == len(turns)
    loss_text = unescape("".join(tokenizer.decode(ids[mask]) for ids, mask in encoded))
    assert loss_text == "".join(text for role, text in turns if role == "assistant")


def test_tree_deduplicates_shared_turns_and_paths_match_standalone_encoding(
    spark, tokenizer
):
    prefix = [Turn("system", "Be brief."), Turn("user", "A colour?")]
    chats = {
        1: [
            *prefix,
            Turn("assistant", "Red."),
            Turn("user", "Another?"),
            Turn("assistant", "Green."),
        ],
        2: [*prefix, Turn("assistant", "Blue."), Turn("user", "Another?")],
        3: prefix,
        4: prefix,
    }
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in chats.items()
        for turn_index, turn in enumerate(turns)
    ]
    ((ids, positions, mask, nodes, members),) = collect_rows(
        build_trees(spark, rows[::-1])
    )

    assert [node["weight"] for node in nodes] == [4, 4, 1, 1, 1, 1, 1]
    assert [node["start"] for node in nodes] + [len(ids)] == [0] + [
        node["end"] for node in nodes
    ]
    assert [len(node["attends"]) for node in nodes].count(2) in (1, 2)
    for member in members:
        leaf, standalone = nodes[member["leaf"]], list(
            map(tokenizer.encode, chats[member["conv_id"]])
        )
        path_indices = [
            i
            for span in (*leaf["attends"], leaf)
            for i in range(span["start"], span["end"])
        ]
        assert [(ids[i], mask[i]) for i in path_indices] == [
            pair for turn in standalone for pair in zip(*turn)
        ]
        assert [positions[i] for i in path_indices] == list(range(len(path_indices)))


@pytest.mark.parametrize("broadcast_limit", [frames.MAX_BROADCAST_NUMBERS, -1])
def test_splits_chats_with_shared_prefix_into_trees_within_max_tokens(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_NUMBERS", broadcast_limit)
    chats = {
        conv_id: [
            ("system", generate_prose("rules", 40)),
            ("assistant", generate_prose(conv_id % 150, 10)),
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in chats.items()
        for turn_index, turn in enumerate(turns)
    ]
    trees = build_trees(spark, rows, max_tokens=500)
    sizes = [len(ids) for ids, *_ in collect_rows(trees)]
    assert 5 < len(sizes) < 30
    assert max(sizes) <= 500
    assert recover_conversations(trees) == {
        (conv_id, 0): (turns, turns[1][1]) for conv_id, turns in chats.items()
    }


def test_chat_trees_job_round_trips(spark, small_dir):
    chats = defaultdict(list)
    for row in sorted(read(small_dir, "conversations"), key=lambda row: row["turn"]):
        chats[row["conv_id"], 0].append((row["role"], row["text"]))
    assert {
        key: turns
        for key, (turns, _) in recover_conversations(
            jobs.chat_trees(spark, small_dir)
        ).items()
    } == chats


def test_part_size_is_bounded_with_duplicate_or_null_turn_indices(spark):
    turns = [("user", f"{i // 2:02}") for i in range(25)]
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turn_index in [(None, 0), (7, None)]
        for turn in turns
    ]
    rows += [(7, 500, "user", "last"), (8, 13, "user", "00")]
    expected = {
        (conv_id, part): (turns[10 * part :][:10], "")
        for conv_id in (None, 7)
        for part in range(3)
    }
    expected |= {(7, 2): ([*turns[20:], ("user", "last")], ""), (8, 1): (turns[:1], "")}
    assert (
        recover_conversations(build_trees(spark, rows[::-1], turns_per_part=10))
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(1, 50_000) + " " * 1_500_000 + "!"
    rows = [
        (1, 0, "user", "b"),
        (1, None, None, None),
        (1, 0, "assistant", "a"),
        (1, 0, "assistant", "a"),
    ]
    rows += [
        (None, 5, "user", ""),
        (2, 0, "assistant", long_text),
        *((3, turn, "user", str(turn)) for turn in (9, 10, 11)),
    ]
    assert recover_conversations(build_trees(spark, rows, turns_per_part=10)) == {
        (1, 0): (
            [("", ""), ("assistant", "a"), ("assistant", "a"), ("user", "b")],
            "aa",
        ),
        (None, 0): ([("user", "")], ""),
        (2, 0): ([("assistant", long_text)], long_text),
        (3, 0): ([("user", "9")], ""),
        (3, 1): ([("user", "10"), ("user", "11")], ""),
    }
