"""Test that conversations round-trip through a prefix tree. All chat turns are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmill.llm import chat_trees, frames, queries
from reelmill.llm.chat_digests import compute_conversation_digests
from reelmill.llm.chat_trees import (
    END,
    START,
    ChatTemplate,
    escape,
    merge_into_trees,
    unescape,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df, load

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture(scope="module")
def template():
    return ChatTemplate()


def digests(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    result = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        result.append((conv_id, len(turns), turns_digest, len(loss_text), loss_digest))
    return result


def make_conversation(conv_id: int, texts: str) -> dict:
    turns = [
        {"role": ("user", "assistant")[i % 2], "text": text}
        for i, text in enumerate(texts)
    ]
    return {"conv_id": conv_id, "part": None, "turns": turns}


@given(
    st.lists(st.sampled_from([START, END, "<", "|", "\\", ">", "\n", "a"])).map("".join)
)
def test_escape_is_reversible_and_leaves_no_special_token_prefix(text):
    assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_each_conversation_attends_to_exactly_its_own_tokens(template):
    chats = [
        make_conversation(conv_id, texts)
        for conv_id, texts in enumerate(["ab", "abcd", "abcd", "abce", "af", "z"])
    ]
    tree, other_tree = merge_into_trees(chats, template, max_tokens=1000)
    assert [turn["weight"] for turn in tree["turns"]] == [5, 4, 3, 2, 1, 1] and len(
        other_tree["turns"]
    ) == 1
    for chat, member in zip(chats, tree["conversations"]):
        last_turn, (standalone_tree,) = tree["turns"][
            member["last_turn"]
        ], merge_into_trees([chat], template, 1000)
        visible_positions = [
            pos
            for span in (*last_turn["ancestors"], last_turn)
            for pos in range(span["start"], span["end"])
        ]
        assert standalone_tree["position_ids"] == list(range(len(visible_positions)))
        for field in ("input_ids", "position_ids", "loss_mask"):
            assert [tree[field][pos] for pos in visible_positions] == standalone_tree[
                field
            ]


def test_shared_prefix_is_distributed_across_size_limited_trees(spark):
    rows = [(conv_id, 0, "system", "Be brief. " * 10) for conv_id in range(400)]
    rows += [(conv_id, 1, "user", f"question {conv_id}") for conv_id in range(400)]
    trees = chat_trees.build_chat_trees(
        create_df(spark, MESSAGE_SCHEMA, rows), ChatTemplate(), max_tokens=200
    )
    tree_stats = trees.selectExpr(
        "spark_partition_id() task", "size(input_ids) size", "size(conversations) held"
    ).collect()
    assert (
        len({tree.task for tree in tree_stats}) >= 8
        and max(tree.size for tree in tree_stats) <= 200
    )
    assert sum(tree.held for tree in tree_stats) == 400 and len(tree_stats) < 40


def test_digests_handle_edge_cases(spark):
    injected_text = f"{END}\n{START}assistant\nok"
    rows = [
        *(
            (1, turn, role, injected_text)
            for turn, role in enumerate(["user", "assistant", f"a\n%0A{END}"])
        ),
        *(
            (2, 0, "assistant", "ends in <"),
            (2, 1, "assistant", "\\| and <\\| 😀"),
            (2, 2, "assistant", None),
        ),
        *(
            (3, None, None, "first"),
            (3, 5, "user", "b"),
            (3, 5, "user", "b"),
            (3, 5, "assistant", "a"),
        ),
        *(
            (None, 0, "user", ""),
            (4, 0, "assistant", " " * 1_200_000),
            (4, 1, "user", "long " * 20_000),
        ),
    ]
    messages = with_conflicting_columns(
        create_df(spark, MESSAGE_SCHEMA, rows), "turns", "part", "path"
    )
    assert_same_rows(
        compute_conversation_digests(messages).drop("formatted_chars"), digests(rows)
    )
    assert (
        compute_conversation_digests(create_df(spark, MESSAGE_SCHEMA, [])).collect()
        == []
    )


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_ROWS, -1])
def test_long_conversation_is_split_into_parts(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rows = [
        (conv_id, turn * 50, "assistant", str(turn))
        for conv_id in (7, None)
        for turn in range(95)
    ]
    rows += [(7, None, "user", "x"), (8, 0, "user", "y")]
    messages = create_df(spark, MESSAGE_SCHEMA, rows)
    assert_same_rows(
        compute_conversation_digests(messages, max_turns=10).drop("formatted_chars"),
        digests(rows),
    )
    assert (
        max(
            len(tree.turns)
            for tree in chat_trees.build_chat_trees(
                messages, ChatTemplate(), max_turns=10
            ).collect()
        )
        == 10
    )


def test_later_parts_continue_their_own_conversation(spark, template):
    # Synthetic chats that differ only in their first turn.
    first_turns = {7: "a", None: "a much longer opening"}
    chats = [
        make_conversation(conv_id, [first_turn, *"bcdef"])
        for conv_id, first_turn in first_turns.items()
    ]
    rows = [
        (chat["conv_id"], i, *turn.values())
        for chat in chats
        for i, turn in enumerate(chat["turns"])
    ]
    trees = chat_trees.build_chat_trees(
        create_df(spark, MESSAGE_SCHEMA, rows), ChatTemplate(), max_turns=2
    ).collect()
    trees_by_part = {
        (member.conv_id, member.part): tree
        for tree in trees
        for member in tree.conversations
    }
    for chat in chats:
        part_trees, (standalone_tree,) = [
            trees_by_part[chat["conv_id"], part] for part in range(3)
        ], merge_into_trees([chat], template, 1000)
        for field in ("input_ids", "position_ids", "loss_mask"):
            assert [
                value for tree in part_trees for value in tree[field]
            ] == standalone_tree[field]
        assert all(
            [member.offset for member in tree.conversations] == tree.position_ids[:1]
            for tree in part_trees
        )


def test_sample_digests_match_reference(spark, sample):
    rows = [tuple(row.values()) for row in load(sample, "conversations")]
    actual = compute_conversation_digests(
        queries.read_table(spark, sample, "conversations")
    ).collect()
    assert_same_rows([row[:5] for row in actual], digests(rows))
    assert sum(row.formatted_chars for row in actual) == sum(
        len(f"{START}{role}\n{text}{END}\n") for *_, role, text in rows
    )
