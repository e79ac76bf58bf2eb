"""The trie of conversation beginnings against a plain version."""

from __future__ import annotations

import hashlib
import random

import pytest

from assayline.llm import conversation_trie as trie
from assayline.sources.workspace import run_dir

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string, place string"


def _plain(rows: list[tuple], silent: list[int] = ()) -> set[tuple]:
    talks: dict = {i: [] for i in silent}
    for conv, turn, role, text in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {conv: [t[2:] for t in sorted(turns)] for conv, turns in talks.items()}
    members: dict = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    nodes = set()
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[: len(p)] == p and q != p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        nodes.add((min(convs), len(prefix), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


def _conversations(rng: random.Random) -> list[tuple]:
    """Made-up turns: shared beginnings, copies, one very long conversation and its copy up to a point."""
    rows = [(c, t, rng.choice("ua"), rng.choice(["yes", "no", "é", ""])) for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "u", f"step {t}") for c, n in ((100, 90), (101, 50), (102, 90)) for t in range(n)]
    rows += [(200, None, None, None), (200, None, "a", "x"), (200, 1, "a", "x"), (200, 1, "a", "x"), (None, 1, "u", "lost")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("task_nodes, block", [(20, 16), (trie.TASK_NODES, trie.BLOCK_TURNS)])
def test_trie_equals_a_plain_version(spark, monkeypatch, task_nodes, block):
    monkeypatch.setattr(trie, "BLOCK_TURNS", block)
    rows = _conversations(random.Random(5))
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS)
    silent = spark.createDataFrame([(300,), (3,), (None,)], "conv_id bigint")
    got = trie.conversation_trie(turns, run_dir(spark, "trie"), silent, task_nodes).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == _plain(rows, [300, 3])


def test_no_conversations(spark):
    turns = spark.createDataFrame([], TURNS)
    assert trie.conversation_trie(turns, run_dir(spark, "trie")).collect() == []
