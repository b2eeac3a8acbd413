"""Chats as training sequences in which shared openings occur once.

Conversations that start with the same turns form a tree: a turn they share is one node, and each goes on in a
branch of its own. A tree is written depth first as one sequence. Every token has the position that it has in its
own conversation, and every turn lists the intervals of the turns before it (``attends``); a token attends to
these intervals and to its own turn up to itself, so each conversation is seen as if it stood alone.

Trees are filled up to ``TREE_TOKENS``. An opening shared by more conversations than fit is repeated in each
tree, so that a very frequent one spreads over many tasks. Equal conversations are one branch, and ``members``
says which conversations each branch stands for.

The template marks user turns as ``[INST] text [/INST]``, assistant turns as ``text</s>`` and others as
``[ROLE name] text [/ROLE]``. Such strings inside a text get a backslash after their first character, or one more
if they have some, which ``unescape`` takes away. The loss mask covers the texts of assistant turns.

Defined results for odd input: turns are sorted by number, then role and text, and repeated ones count as often
as they occur; NULL and empty texts and roles are empty; rows without a conversation id are one conversation. A
conversation longer than a tree has one of its own and is never cut. An empty table gives no tree.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.llm.training_order import load_vocabulary, vocabulary_path
from flowlake.session import materialize

TREE_TOKENS = 8192
PIECE_CHARS = 50_000
#: Spark reads a whole group of rows at a time, up to 4096, and a tree takes some 100 KB of memory.
GROUP_TREES = 128

_CONTROL = r"(/?INST\]|/s>|/?ROLE[ \]])"
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_TURN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("parent", pa.int32()), ("attends", pa.list_(_SPAN))])
_BRANCH = pa.struct([("branch", pa.string()), ("turn", pa.int32())])
TREE = {
    "tokens": pa.list_(pa.int32()), "positions": pa.list_(pa.int32()), "loss": pa.list_(pa.bool_()),
    "turns": pa.list_(_TURN), "branches": pa.list_(_BRANCH),
}
_TREE_SCHEMA = (
    "tokens array<int>, positions array<int>, loss array<boolean>, "
    "turns array<struct<start: int, end: int, parent: int, attends: array<struct<start: int, end: int>>>>, "
    "branches array<struct<branch: string, turn: int>>"
)


def escape(text: str) -> str:
    return re.sub(r"([\[<])(\\*)" + _CONTROL, r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return re.sub(r"([\[<])\\(\\*)" + _CONTROL, r"\1\2\3", text)


def marked(role: str, text: str) -> tuple[str, str, str]:
    """What stands before a turn's text, the escaped text, and what stands after it."""
    if role == "assistant":
        return "", escape(text), "</s>"
    if role == "user":
        return "[INST] ", escape(text), " [/INST]"
    return f"[ROLE {quote(role, safe='')}] ", escape(text), " [/ROLE]"


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    if formatted.startswith("[INST] "):
        return "user", unescape(formatted[len("[INST] ") : -len(" [/INST]")])
    if formatted.startswith("[ROLE "):
        role, text = formatted[len("[ROLE ") : -len(" [/ROLE]")].split("] ", 1)
        return unquote(role), unescape(text)
    return "assistant", unescape(formatted[: -len("</s>")])


class Tree:
    """One sequence under construction; ``path`` holds the turns of the branch written last."""

    def __init__(self) -> None:
        self.tokens, self.positions, self.loss, self.turns, self.branches = [], [], [], [], []
        self.n_tokens = 0
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, branch: str, turns: list[tuple[str, str]], encoded: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Append what a conversation doesn't share with the branch before it."""
        self.path = self.path[: shared_turns(self.path, turns)]
        for turn, (tokens, loss) in zip(turns[len(self.path) :], encoded[len(self.path) :], strict=True):
            parent, attends, position = -1, [], 0
            if self.path:
                parent = self.path[-1][1]
                before = self.turns[parent]
                attends, position = [dict(span) for span in before["attends"]], sum(s["end"] - s["start"] for s in (*before["attends"], before))
                if attends and attends[-1]["end"] == before["start"]:
                    attends[-1]["end"] = before["end"]
                else:
                    attends.append({"start": before["start"], "end": before["end"]})
            start, self.n_tokens = self.n_tokens, self.n_tokens + len(tokens)
            self.tokens.append(tokens)
            self.positions.append(np.arange(position, position + len(tokens), dtype=np.int32))
            self.loss.append(loss)
            self.path.append((turn, len(self.turns)))
            self.turns.append({"start": start, "end": self.n_tokens, "parent": parent, "attends": attends})
        self.branches.append({"branch": branch, "turn": self.path[-1][1]})

    def batch(self) -> pa.RecordBatch:
        whole = {name: np.concatenate(getattr(self, name)) for name in ("tokens", "positions", "loss")}
        whole |= {"turns": self.turns, "branches": self.branches}
        return pa.RecordBatch.from_arrays([pa.array([whole[name]], kind) for name, kind in TREE.items()], list(TREE))


def shared_turns(path: list[tuple[tuple[str, str], int]], turns: list[tuple[str, str]]) -> int:
    n = 0
    while n < min(len(path), len(turns)) and path[n][0] == turns[n]:
        n += 1
    return n


def build_trees(conversations: Iterable[tuple[str, list[tuple[str, str]]]], vocabulary: str, tree_tokens: int) -> Iterator[Tree]:
    """Trees of conversations ``(branch, turns)`` in depth-first order."""
    encoding = load_vocabulary(vocabulary)

    def encode(text: str) -> list[int]:  # in pieces, as the tokenizer can't take endless runs
        return [t for at in range(0, len(text), PIECE_CHARS) for t in encoding.encode_ordinary(text[at : at + PIECE_CHARS])]

    tree, encoded = Tree(), []
    for branch, turns in conversations:
        shared = shared_turns(tree.path, turns)
        encoded = encoded[:shared]
        for role, text in turns[shared:]:
            parts = [encode(part) if part else [] for part in marked(role, text)]
            learned = np.repeat([False, role == "assistant", False], [len(part) for part in parts])
            encoded.append((np.concatenate(parts).astype(np.int32), learned))
        if tree.branches and tree.n_tokens + sum(len(tokens) for tokens, _ in encoded[shared:]) > tree_tokens:
            yield tree
            tree = Tree()
        tree.add(branch, turns, encoded)
    if tree.branches:
        yield tree


def format_conversations(rows: DataFrame, vocabulary: str | None = None, tree_tokens: int = TREE_TOKENS) -> tuple[DataFrame, DataFrame]:
    """Training sequences (``tokens, positions, loss, turns, branches``), and ``conv_id, branch`` of every conversation.

    ``rows``: ``conv_id, turn, role, text``. ``turns`` holds each turn's tokens (``start`` to ``end``), the turn
    before it (``parent``, -1 for none) and what it attends to; ``branches`` names the last turn of each branch.
    """
    vocabulary = vocabulary or vocabulary_path()
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = F.transform(F.array_sort(F.collect_list(F.struct("turn", text("role"), text("text")))), lambda t: F.struct(t["role"], t["text"]))
    whole = rows.groupBy("conv_id").agg(turns.alias("turns"))
    path = F.transform("turns", lambda t: F.sha2(F.to_json(t), 256))
    whole = whole.withColumn("path", path).withColumn("branch", F.sha2(F.array_join("path", " "), 256))
    whole = materialize(whole, "conversations")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        conversations = ((branch, [tuple(turn.values()) for turn in turns]) for branch, turns in each)
        for tree in build_trees(conversations, vocabulary, tree_tokens):
            yield tree.batch()

    # Turns sort by their digests: any order in which equal openings are neighbours is depth first.
    ordered = whole.dropDuplicates(["branch"]).repartitionByRange("path").sortWithinPartitions("path")
    trees = ordered.select("branch", "turns").mapInArrow(run, _TREE_SCHEMA)
    written = materialize(trees, "chat_trees", **{"parquet.block.row.count.limit": GROUP_TREES})
    return written, whole.select("conv_id", "branch")


def read_branches(trees: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every branch read back from the tokens: number, digest and length of what it holds.

    ``branch, n_turns, turns_sha256`` (role and text of each turn, a line end after each), ``loss_chars,
    loss_sha256`` (the text under the loss mask) and ``formatted_chars``.
    """
    vocabulary = vocabulary or vocabulary_path()
    names = ["branch", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_vocabulary(vocabulary)
        decode = lambda tokens: encoding.decode_bytes(tokens.tolist()).decode()
        for tokens, loss, turns, branches in (row for batch in batches for row in zip(*batch.columns, strict=True)):
            tokens, loss = (x.values.to_numpy(zero_copy_only=False) for x in (tokens, loss))
            turns, read, out = turns.as_py(), [], []
            for turn in turns:
                own = slice(turn["start"], turn["end"])
                formatted = decode(tokens[own])
                read.append((*read_turn(formatted), unescape(decode(tokens[own][loss[own]])), len(formatted)))
            for branch in branches.as_py():
                path, at = [], branch["turn"]
                while at >= 0:
                    path.append(read[at])
                    at = turns[at]["parent"]
                path.reverse()
                said = "".join(f"{role}\n{text}\n" for role, text, _, _ in path)
                learned = "".join(text for _, _, text, _ in path)
                digests = [hashlib.sha256(text.encode()).hexdigest() for text in (said, learned)]
                out.append((branch["branch"], len(path), digests[0], len(learned), digests[1], sum(n for *_, n in path)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names)

    # What a turn attends to is not read here.
    turns = F.transform("turns", lambda t: F.struct(t["start"], t["end"], t["parent"])).alias("turns")
    return trees.select("tokens", "loss", turns, "branches").mapInArrow(
        run, "branch string, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )


def formatted_digests(rows: DataFrame, vocabulary: str | None = None, tree_tokens: int = TREE_TOKENS) -> DataFrame:
    """Format conversations and read each one back, to compare with the source: ``conv_id`` and the columns of
    ``read_branches``."""
    trees, members = format_conversations(rows, vocabulary, tree_tokens)
    return members.join(read_branches(trees, vocabulary), "branch").drop("branch")
