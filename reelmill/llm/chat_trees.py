"""Format chat conversations as prefix trees.

Conversations with a common prefix of turns are merged into one training row that stores each shared turn once. Turns
are laid out depth-first. Position ids increase along the path from the root, and each turn lists the token intervals
of its ancestors, so a model that attends to those intervals and causally to the turn itself gets the same context as
in the unmerged conversation. A very long conversation is split across rows: each continuation part gets its own row,
and its ``offset`` is the number of tokens in the earlier parts, which are ancestors of all its turns.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Both delimiters are special tokens that input text
cannot produce. Every ``<|`` in a role or text is also escaped with a backslash, so the formatted string can be parsed
unambiguously too.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, transform, xxhash64

from reelmill.llm.conversations import MAX_TURNS, assemble_conversations
from reelmill.llm.frames import join_materialized, map_rows, iter_row_dicts
from reelmill.llm.vocabularies import BYTE_RANKS, TiktokenVocabulary
from reelmill.operators.joins import get_shuffle_parallelism
from reelmill.sources.scratch import materialize_with_metrics

START, END = "<|im_start|>", "<|im_end|>"
MAX_TOKENS = 8192
MAX_CONVERSATIONS = 1024

TREES_SCHEMA = (
    "input_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "turns array<struct<start: int, end: int, weight: int, ancestors: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: bigint, part: int, last_turn: int, offset: bigint>>"
)
CONVERSATIONS_SCHEMA = "conv_id bigint, part int, formatted string, turns array<struct<role: string, text: string>>, loss_text string"
FORMATTED_TURN_RE = re.compile(
    f"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL
)


def escape(text: str) -> str:
    """Add a backslash between any ``<`` and ``|`` separated by zero or more backslashes."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


class ChatTemplate:
    """Tokenises turns with a byte-level vocabulary. The delimiters use the two ids after the reserved end-of-text id."""

    def __init__(self, vocabulary: str = BYTE_RANKS, loss_role: str = "assistant"):
        self.vocabulary = TiktokenVocabulary(vocabulary)
        self.loss_role = loss_role
        self.tokens = [*self.vocabulary.tokens, b"", START.encode(), END.encode()]
        self.start_id, self.end_id = len(self.tokens) - 2, len(self.tokens) - 1

    def encode(self, role: str, text: str) -> tuple[list[int], list[bool]]:
        """Return a turn's token ids and loss mask. Only the text of a ``loss_role`` turn contributes to the loss."""
        encode = self.vocabulary.encode
        header = [self.start_id, *encode(_escape_role(role) + "\n")]
        footer = [self.end_id, *encode("\n")]
        body = encode(escape(text))
        return header + body + footer, [False] * len(header) + [
            role == self.loss_role
        ] * len(body) + [False] * len(footer)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode()


def _get_attention_intervals(turn: dict) -> list[dict]:
    """Return the token intervals of a turn and its ancestors, merging adjacent intervals."""
    *earlier, last = turn["ancestors"] or [
        {"start": turn["start"], "end": turn["start"]}
    ]
    if last["end"] == turn["start"]:
        return [*earlier, {"start": last["start"], "end": turn["end"]}]
    return [*earlier, last, {"start": turn["start"], "end": turn["end"]}]


@dataclass
class _TreeBuilder:
    """Builds one tree row. Conversations arrive sorted, so only the previous conversation's ``path`` can be shared."""

    input_ids: list[int] = field(default_factory=list)
    position_ids: list[int] = field(default_factory=list)
    loss_mask: list[bool] = field(default_factory=list)
    turns: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    path: list[int] = field(default_factory=list)

    def add(
        self,
        conversation: dict,
        encoded: list[tuple[list[int], list[bool]]],
        prefix_len: int,
    ) -> None:
        del self.path[prefix_len:]
        offset = conversation.get("offset") or 0
        for ids, mask in encoded[prefix_len:]:
            ancestors = (
                _get_attention_intervals(self.turns[self.path[-1]]) if self.path else []
            )
            start = len(self.input_ids)
            position = offset + sum(span["end"] - span["start"] for span in ancestors)
            self.path.append(len(self.turns))
            self.turns.append(
                {
                    "start": start,
                    "end": start + len(ids),
                    "weight": 0,
                    "ancestors": ancestors,
                }
            )
            self.input_ids += ids
            self.position_ids += range(position, position + len(ids))
            self.loss_mask += mask
        for turn_index in self.path:
            self.turns[turn_index]["weight"] += 1
        part_key = {key: conversation[key] for key in ("conv_id", "part")}
        self.conversations.append(
            {**part_key, "last_turn": self.path[-1], "offset": offset}
        )


def merge_into_trees(
    conversations: Iterable[dict], template: ChatTemplate, max_tokens: int
) -> Iterator[dict]:
    """Merge sorted conversations, starting a new tree when the first turn changes or a conversation does not fit."""
    tree, previous, encoded = _TreeBuilder(), [], []
    for conversation in conversations:
        turns = [(turn["role"], turn["text"]) for turn in conversation["turns"]]
        # Continuation parts never share turns, because identical turns may follow different earlier parts.
        shareable = [] if conversation["part"] else turns
        max_prefix_len = min(len(shareable), len(previous))
        prefix_len = next(
            (i for i in range(max_prefix_len) if turns[i] != previous[i]),
            max_prefix_len,
        )
        previous, encoded = shareable, encoded[:prefix_len] + [
            template.encode(*turn) for turn in turns[prefix_len:]
        ]
        num_added = sum(len(ids) for ids, _ in encoded[prefix_len:])
        is_full = (num_added and len(tree.input_ids) + num_added > max_tokens) or len(
            tree.conversations
        ) == MAX_CONVERSATIONS
        if tree.turns and (is_full or not prefix_len):
            yield vars(tree)
            tree, prefix_len = _TreeBuilder(), 0
        tree.add(conversation, encoded, prefix_len)
    if tree.turns:
        yield vars(tree)


def _with_offsets(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    """Add each part's ``offset``, the token count of all earlier parts. Only split conversations are tokenised."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part in iter_row_dicts(batches):
            token_counts = [
                len(template.encode(turn["role"], turn["text"])[0])
                for turn in part.pop("turns")
            ]
            yield part | {"size": sum(token_counts)}

    parts = conversations.filter("part is not null")
    if parts.isEmpty():
        return conversations
    # A struct makes the join key null-safe, so parts with a null conv_id still match.
    join_key = struct("conv_id", "part").alias("name")
    offset = F.sum("size").over(Window.partitionBy("conv_id").orderBy("part")) - col(
        "size"
    )
    offsets = materialize_with_metrics(
        map_rows(parts, count_tokens, "conv_id bigint, part int, size bigint").select(
            join_key, offset.alias("offset")
        )
    )
    return join_materialized(
        conversations.select("*", join_key), offsets, ["name"], "left"
    ).drop("name")


def build_chat_trees(
    messages: DataFrame,
    template: ChatTemplate,
    max_tokens: int = MAX_TOKENS,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per tree; other columns are ignored.

    Each tree has ``input_ids``, ``position_ids``, ``loss_mask``, ``turns`` and ``conversations``. A turn holds its
    token interval, the intervals of its ``ancestors`` and a ``weight``, the number of conversations that contain it.
    Each conversation references its last turn. A tree exceeds ``max_tokens`` only if a single conversation does.

    Conversations are range-partitioned by turn hashes and then by id, so a very common prefix is spread across many
    tasks and trees. Conversations with more than ``max_turns`` turns are split into parts numbered from 0; otherwise
    ``part`` is null. Null roles and texts become empty strings. Null turn numbers sort first, ties are broken by role
    and text, duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation. Empty
    input produces no trees.

    A part's position ids start at its ``offset``, which is 0 for a first part or an unsplit conversation. Lower
    positions belong to the earlier parts of the same ``conv_id``, which the trainer must supply as context.
    """
    turn_hashes = transform("turns", lambda turn: xxhash64(turn["role"], turn["text"]))
    keyed_df = _with_offsets(
        assemble_conversations(messages, max_turns), template
    ).withColumn("path", turn_hashes)
    sort_keys = col("path")[0], "path", "conv_id", "part"
    sorted_df = keyed_df.repartitionByRange(
        get_shuffle_parallelism(messages.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return merge_into_trees(iter_row_dicts(batches), template, max_tokens)

    return map_rows(sorted_df.drop("path"), merge_partition, TREES_SCHEMA)


def _decode_tree(tree: pa.StructScalar, template: ChatTemplate) -> Iterator[dict]:
    ids, mask = (
        tree[name].values.to_numpy(zero_copy_only=False)
        for name in ("input_ids", "loss_mask")
    )
    for conversation in tree["conversations"].as_py():
        intervals = _get_attention_intervals(
            tree["turns"][conversation["last_turn"]].as_py()
        )
        token_indices = np.concatenate(
            [np.arange(span["start"], span["end"]) for span in intervals]
        )
        formatted = template.decode(ids[token_indices])
        loss_runs = np.split(
            ids[token_indices],
            np.flatnonzero(np.diff(mask[token_indices], prepend=False)),
        )[1::2]
        yield conversation | {
            "formatted": formatted,
            "turns": [
                (_unescape_role(role), unescape(text))
                for role, text in FORMATTED_TURN_RE.findall(formatted)
            ],
            "loss_text": "".join(unescape(template.decode(run)) for run in loss_runs),
        }


def decode_chat_trees(trees: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode the tokens each conversation's last turn attends to into ``formatted``, ``turns`` and ``loss_text``."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            row
            for batch in batches
            for tree in batch.to_struct_array()
            for row in _decode_tree(tree, template)
        )

    return map_rows(
        trees.select("input_ids", "loss_mask", "turns", "conversations"),
        decode_partition,
        CONVERSATIONS_SCHEMA,
    )
