"""Exact and near copies, repeated passages and mixing against plain-Python versions."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from assayline.llm import components, exact_dedup, line_dedup, mixing, near_dedup
from assayline.sources.workspace import run_dir
from tests.compare import duck_rows, rows_of
from tests.llm.odd_rows import SCHEMA, documents, words

PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text: str | None, size: int) -> frozenset:
    found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in PATTERN.findall(text or "")]
    if len(found) < size:
        return frozenset([tuple(found)] if found else [])
    return frozenset(tuple(found[i : i + size]) for i in range(len(found) - size + 1))


def _groups(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    """Smallest linked id of every document, comparing all pairs."""
    sets, root = {i: _shingles(t, size) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_exact_copies_match_the_reference_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        _, expected = duck_rows(f"{data_root}/{folder}", exact_dedup.EXACT_COPIES_SQL, ["documents"])
        assert rows_of(exact_dedup.exact_copies(spark, f"{data_root}/{folder}")) == expected


def test_digest_index_remembers_earlier_batches(spark):
    index = exact_dedup.DigestIndex(spark, "digests_of_a_test", buckets=4)
    first = spark.createDataFrame([(5, "a b"), (6, "ab  "), (7, None), (8, "")], "doc_id bigint, text string")
    second = spark.createDataFrame([(1, "ab"), (2, "new"), (None, "new")], "doc_id bigint, text string")
    run = lambda batch, name: {(r["doc_id"], r["keep_id"], r["group_size"]) for r in index.add(batch, run_dir(spark, name)).collect()}
    assert run(first, "first") == {(5, 6, 2), (6, 6, 2), (7, 7, 2), (8, 7, 2)}
    assert run(second, "second") == {(1, 6, 1), (2, 2, 2), (None, 2, 2)}
    # Repeating a batch changes nothing.
    assert run(second, "again") == {(1, 6, 1), (2, 2, 2), (None, 2, 2)}
    assert spark.table("digests_of_a_test").count() == 3


def test_near_duplicates_equal_all_pairs(spark):
    rows = documents()
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), run_dir(spark, "near"), words=3, percent=85)
    got = found.collect()
    assert len(got) == len(rows)
    expected = _groups({r[0]: r[1] for r in rows if r[0] is not None}, 3, 85)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == expected
    assert all(r["n_shingles"] == len(_shingles(dict((x[0], x[1]) for x in rows)[r["doc_id"]], 3)) for r in got)


def test_copies_linked_only_through_their_original(spark):
    import random

    # 150 texts, each with its own edits to one original: close to it, too far from each other.
    rng = random.Random(8)
    original = words(rng, 300).replace("\nThe", "").split(" ")
    rows = [(1000, " ".join(original))]
    for i in range(150):
        text = list(original)
        for place in rng.sample(range(5, 295, 7), 7):
            text[place] = f"edit{i}x{place}"
        rows.append((i, " ".join(text)))
    expected = _groups(dict(rows), 3, 85)
    assert len(set(expected.values())) == 1
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = near_dedup.near_duplicates(docs, run_dir(spark, "star"), words=3, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == expected


def test_documents_beside_a_group_are_tried_with_its_original(spark):
    import random

    # Text 50, 40 copies of it with four edits each, and one with eight, which is linked with the original alone.
    rng = random.Random(3)
    original = [f"w{rng.getrandbits(40)}" for _ in range(300)]
    rows = [(50, " ".join(original))]
    for i, edits in [(i, 4) for i in range(40)] + [(99, 8)]:
        text = list(original)
        for place in rng.sample(range(5, 295, 4), edits):
            text[place] = f"edit{i}x{place}"
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    sets = near_dedup.sketch_documents(docs, 3).withColumnRenamed("doc_id", "rep")
    groups = spark.createDataFrame([(i, 0) for i, _ in rows if i != 99], "node bigint, root bigint")
    pairs = spark.createDataFrame([(7, 99, 35)], "a bigint, b bigint, agree bigint")
    tried = near_dedup.original_candidates(sets, pairs, groups, 85)
    assert {tuple(r) for r in near_dedup.confirm_links(tried, docs, 3, 85).collect()} == {(50, 99)}


def test_pairs_in_a_crowd_that_shares_a_template(spark):
    import random

    # 12,000 texts that are 65 % alike through a template; the first 1,000 form pairs that are 87 % alike.
    rng = random.Random(5)
    template = " ".join(f"t{i}" for i in range(120))
    own = lambda n: " ".join(f"w{rng.getrandbits(40)}" for _ in range(n))
    rows = [(i, f"{template} {own(30)}") for i in range(12_000)]
    for i in range(0, 1_000, 2):
        shared = own(22)
        rows[i], rows[i + 1] = ((j, f"{template} {shared} {own(8)}") for j in (i, i + 1))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = near_dedup.near_duplicates(docs, run_dir(spark, "crowd"), words=3, percent=85).collect()
    linked = {(r["doc_id"], r["component_id"]) for r in got if not r["kept"]}
    pairs = {(i + 1, i) for i in range(0, 1_000, 2)}
    assert linked <= pairs
    assert len(linked) >= 0.99 * len(pairs)


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(500, 400), (400, 450)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"), run_dir(spark, "chain"))
    assert dict(map(tuple, found.collect())) == {**{i: 0 for i in range(301)}, 400: 400, 450: 400, 500: 400}


def test_repeated_passages_go_and_the_rest_stays(spark):
    import random

    rng = random.Random(4)
    passage = words(rng, 70).replace("\nThe", "")
    own = [words(rng, 60) for _ in range(5)]
    rows = [(i, f"{text}\n{passage}\n{text[::-1]}") for i, text in enumerate(own)] + [(90, None), (91, ""), (92, "short\nshort\nshort")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_passages(docs, run_dir(spark, "lines")).collect()}
    assert got[0] == rows[0][1]
    assert all(got[i] == f"{own[i]}\n{own[i][::-1]}" for i in range(1, 5))
    assert (got[90], got[91], got[92]) == ("", "", "short\nshort\nshort")


def test_passages_of_short_lines_go_from_first_to_last_line(spark):
    import random

    rng = random.Random(8)
    line = lambda size: "".join(rng.choices("abcdefgh ", k=size))
    rows, expected = [], {}
    for i, sizes in enumerate([[55] * 6, [80] * 4, [30] * 30, [119, 5, 3], [3, 5, 119], [60, 0, 60]] * 3):
        passage = [line(size) for size in sizes]
        for doc_id in (2 * i, 2 * i + 1):
            own = [[line(40) for _ in range(rng.randint(1, 5))] for _ in range(2)]
            rows.append((doc_id, "\n".join(own[0] + passage + own[1])))
            expected[doc_id] = "\n".join(own[0] + passage * (doc_id % 2 == 0) + own[1])
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = line_dedup.remove_repeated_passages(docs, run_dir(spark, "short_lines"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == expected


def _without_repeats(texts: dict[int, str], min_chars: int) -> dict[int, str]:
    """Drop every line of a run of lines that is long enough and occurs earlier, looking at all runs."""
    first, gone = {}, set()
    for doc_id in sorted(texts):
        lines = texts[doc_id].split("\n")
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = "\n".join(lines[a:b])
                if len(run) >= min_chars:
                    at = first.setdefault(run, (doc_id, a))
                    if at[0] != doc_id or a >= at[1] + b - a:
                        gone.update((doc_id, i) for i in range(a, b))
    return {d: "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in texts.items()}


def test_passages_equal_a_search_over_all_runs(spark, monkeypatch):
    import random

    monkeypatch.setattr(line_dedup, "BLOCK_LINES", 5)
    rng = random.Random(3)
    texts = {i: "\n".join(rng.choice(["", "a", "é", "bc", "def", "x" * 12]) for _ in range(rng.randint(1, 14))) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = line_dedup.remove_repeated_passages(docs, run_dir(spark, "runs"), min_chars=9)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == _without_repeats(texts, 9)


def test_a_text_of_very_many_lines(spark):
    own = [f"line {i}" for i in range(40_000)]
    rows = [(1, "\n".join(own)), (2, "\n".join(["begin", *own[:20_000], "end"]))]
    got = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), run_dir(spark, "many"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {1: rows[0][1], 2: "begin\nend"}


def test_texts_without_repeats_come_back_unchanged(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    text = F.coalesce("text", F.lit(""))
    # No passage is as long as this.
    kept = line_dedup.remove_repeated_passages(docs, run_dir(spark, "unchanged"), min_chars=10_000_000)
    assert rows_of(kept.select("doc_id", "text")) == rows_of(docs.select("doc_id", text))


def test_raking_meets_every_marginal(spark):
    rows = [(s, lang, t, (i * 37) % 90 + 10) for i, (s, lang, t) in enumerate((s, x, t) for s in "abc" for x in ("en", None) for t in "pq")]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens bigint")
    powers = {"source": 0.0, "lang": 1.0, "topic": 0.5}
    fitted = mixing.rake(cells, powers, run_dir(spark, "rake"), tolerance=1e-6).collect()
    for axis, power in powers.items():
        tokens, mass = Counter(), Counter()
        for r in fitted:
            tokens[r[axis]] += r["tokens"]
            mass[r[axis]] += r["tokens"] * r["weight"]
        goal = {k: n**power for k, n in tokens.items()}
        for k in goal:
            assert mass[k] / sum(mass.values()) == pytest.approx(goal[k] / sum(goal.values()), rel=1e-4)


def test_mixing_samples_repeatably_and_keeps_columns(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    runs = [mixing.mix_documents(docs, run_dir(spark, "mix"), column="weights") for _ in range(2)]
    assert runs[0].columns == [*docs.columns, "weights"]
    assert rows_of(runs[0]) == rows_of(runs[1])
    assert not rows_of(runs[0].drop("weights")) - rows_of(docs)


def test_stated_shares_are_met(spark):
    rows = [(i, "word " * (40 + i % 90), ["web", "web", "web", "code", "books", None][i % 6], "de" if i % 7 == 0 else "en") for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    for source, left_out in (({"web": 0.3, "code": 0.3}, set()), ({"web": 0.6, "code": 0.4}, {"books", None}), ({"books": 0.0}, {"books"})):
        shares = {"source": source, "lang": {"de": 0.25}}
        tokens: Counter = Counter()
        for r in mixing.mix_documents(docs, run_dir(spark, "shares"), budget=180_000, shares=shares).collect():
            tokens[r["source"]] += r["mix"]["tokens"]
            tokens["lang", r["lang"]] += r["mix"]["tokens"]
        total = tokens["lang", "de"] + tokens["lang", "en"]
        assert total == pytest.approx(180_000, rel=0.1)
        assert tokens["lang", "de"] / total == pytest.approx(0.25, abs=0.03)
        assert all(tokens[k] / total == pytest.approx(share, abs=0.03) for k, share in source.items())
        assert not left_out & {k for k, n in tokens.items() if n}
    with pytest.raises(ValueError, match="add up"):
        mixing.mix_documents(docs, run_dir(spark, "shares"), shares={"source": {"web": 0.8, "code": 0.4}})


def test_a_tiny_source_leaves_the_rest_of_the_mix_alone(spark):
    rows = [(i, "word " * 200, "abc"[i % 7 % 3], "en") for i in range(2000)]
    rare = [(5000, "one small text", "rare", "en")]
    kept = {}
    for name, added in (("plain", []), ("rare", rare)):
        docs = spark.createDataFrame(rows + added, "doc_id bigint, text string, source string, lang string")
        kept[name] = {r["doc_id"]: r["mix"] for r in mixing.mix_documents(docs, run_dir(spark, name), budget=300_000).collect()}
        assert sum(m["tokens"] for m in kept[name].values()) == pytest.approx(300_000, rel=0.05)
    assert kept["rare"].pop(5000)["probability"] == 1
    assert len(kept["rare"]) == pytest.approx(len(kept["plain"]), rel=0.01)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_dedup.near_duplicates(empty, run_dir(spark, "e1")).count() == 0
    assert line_dedup.remove_repeated_passages(empty, run_dir(spark, "e2")).count() == 0
    assert mixing.mix_documents(empty, run_dir(spark, "e3")).count() == 0
    assert exact_dedup.DigestIndex(spark, "digests_of_nothing").add(empty, run_dir(spark, "e4")).count() == 0
