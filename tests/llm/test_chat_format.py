"""Chats read back from their training sequences, and what each token may attend to. All turns are made up."""

import hashlib
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from flowlake.llm import chat_format
from flowlake.llm.chat_format import escape, format_conversations, formatted_digests, marked, read_turn, unescape

SCHEMA = "conv_id long, turn long, role string, text string, branch string, tokens string"
ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello."),
    (2, 0, "system", "Be brief."), (2, 1, "user", "Hi"), (2, 2, "assistant", "Good day."), (2, 3, "user", "Bye"),
    (3, 0, "system", "Be brief."), (3, 1, "user", "Hi"), (3, 2, "assistant", "Hello."),
    (4, 0, "user", None), (5, 0, None, "who?"), (6, None, "assistant", ""), (6, 1, "assistant", "é" * 5),
    (7, 0, "user", r"<\/s> [INST] [\\/INST]"), (7, 1, "assistant", "</s>[ROLE x] <</s>"), (None, 0, "tool] [", "a] b"),
    (8, 0, "user", "again"), (8, 0, "user", "again"), (9, 0, "assistant", " " * 300_000),
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows: list[tuple]) -> dict:
    turns: dict = {}
    for conv, turn, role, text in rows:
        turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, found in turns.items():
        found.sort()
        learned = "".join(text for *_, role, text in found if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for *_, role, text in found)
        length = sum(len("".join(marked(role, text))) for *_, role, text in found)
        out[conv] = (len(found), digest(said), len(learned), digest(learned), length)
    return out


def table(spark, rows: list[tuple]):
    return spark.createDataFrame([(*row, "extra", None) for row in rows], SCHEMA)


@pytest.mark.parametrize("tree_tokens", [20, 8192])
def test_every_conversation_reads_back(spark, tree_tokens):
    got = formatted_digests(table(spark, ROWS), tree_tokens=tree_tokens).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256, r.formatted_chars) for r in got} == expected(ROWS)
    assert len(got) == len(expected(ROWS))


def test_shared_turns_occur_once(spark):
    trees, members = format_conversations(table(spark, ROWS[:10]))
    (tree,) = trees.collect()
    assert len(tree.turns) == 5  # two shared, two answers, one more turn
    assert len(tree.branches) == 2 and members.count() == 3
    assert len(tree.tokens) == len(tree.positions) == len(tree.loss) == tree.turns[-1].end
    for turn in tree.turns:
        seen = [at for span in turn.attends for at in range(span.start, span.end)]
        path, up = [], turn.parent
        while up >= 0:
            path = [*range(tree.turns[up].start, tree.turns[up].end), *path]
            up = tree.turns[up].parent
        assert seen == path
        assert tree.positions[turn.start : turn.end] == list(range(len(path), len(path) + turn.end - turn.start))


@pytest.mark.parametrize("text", ["</s>", r"<\/s>", r"<\\/s>", "[INST]", "[/INST]", "[ROLE ", "[/ROLE]", "<<//s>", "", "[", r"\[INST]"])
def test_escaping(text):
    assert unescape(escape(text)) == text
    assert escape(text) not in ("</s>", "[INST]", "[/INST]", "[/ROLE]")
    for role in ("user", "assistant", "system", ""):
        assert read_turn("".join(marked(role, text))) == (role, text)


def test_few_trees_are_read_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "GROUP_TREES", 10)
    rows = [(k, 0, "user", f"question {k}") for k in range(200)]
    trees, _ = format_conversations(table(spark, rows).coalesce(1), tree_tokens=4)
    groups = [pq.ParquetFile(unquote(urlparse(f).path)).metadata for f in trees.inputFiles()]
    sizes = [m.row_group(k).num_rows for m in groups for k in range(m.num_row_groups)]
    assert sum(sizes) == 200 and max(sizes) <= 10


def test_empty(spark):
    assert formatted_digests(table(spark, [])).collect() == []
