"""The Merkle manifest against a plain version."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from assayline.llm import manifest
from assayline.sources.workspace import run_dir
from tests.llm.odd_rows import SCHEMA, documents


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, source, lang, n_chars, text) -> str:
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return _h(*values)


def _up(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last digest left, and per leaf the digests left and right of its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % 3
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 3])))
        nodes = [_h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], paths


def _expected(rows: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof digest) of rows (doc_id, source, lang, n_chars, text)."""
    sources: dict = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _leaf(*row)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    subroots, below = [], []
    for name in names:
        leaves = sorted(sources[name])
        top, paths = _up([leaf for *_, leaf in leaves])
        subroots.append(top)
        below.append([(i if known else None, leaf, path) for (known, i, leaf), path in zip(leaves, paths)])
    root, above = _up(subroots)
    return [
        (doc_id, leaf, subroot, root, _h(*[part for pair in path + over for part in pair]))
        for subroot, over, leaves in zip(subroots, above, below)
        for doc_id, leaf, path in leaves
    ]


def _key(row) -> tuple:
    return tuple((v is not None, v) for v in row)


@pytest.mark.parametrize("levels", [1, 2, manifest.BLOCK_LEVELS])
def test_manifest_equals_a_plain_version(spark, levels):
    # Texts made up for the test: sources with 1 to 40 documents, one without a name, odd rows among them.
    rows = [(i, f"s{i % 7}" if i % 7 < 4 else "hot", None if i % 5 else "en", i, f"text {i}\nmore") for i in range(70)]
    rows += [(i, "é", None, 3, None) for i in (5, 5, 9)] + [(None, None, None, None, ""), (1000, "only", "de", 1, "ünï\n")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string")
    without_breaks = manifest.leaf_digest(text=F.translate("text", "\n", ""))
    got = manifest.check_documents(docs, run_dir(spark, "manifest"), without_breaks, levels).collect()
    expected = _expected(rows)
    assert sorted((tuple(r)[:5] for r in got), key=_key) == sorted(expected, key=_key)
    changed = {_leaf(*r) for r in rows if r[4] and "\n" in r[4]}
    for r in got:
        assert r["verified"] == (r["folded_root"] == r["root"]) == (r["leaf"] not in changed)


def test_manifest_of_odd_and_of_no_rows(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).withColumns({"n_chars": F.length("text"), "tree": F.lit(1), "slot": F.lit("x")})
    rows = [(r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"]) for r in docs.collect()]
    got = manifest.check_documents(docs, run_dir(spark, "manifest")).collect()
    assert sorted((tuple(r)[:5] for r in got), key=_key) == sorted(_expected(rows), key=_key)
    assert all(r["verified"] for r in got)
    assert manifest.check_documents(docs.limit(0), run_dir(spark, "manifest")).collect() == []
