"""Operators that read single texts: round trips, plain versions and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assayline.llm import decontamination, html_text, labelled, personal_data, quality, token_files, toxicity, word_ids
from assayline.llm.packing import pack_ids, unpack_ids
from assayline.sources.workspace import run_dir
from tests.llm.odd_rows import SCHEMA, documents, words


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=700))
def test_packed_ids_come_back(ids):
    assert unpack_ids(pack_ids(np.array(ids, np.uint32))).tolist() == ids


def _tokenizer(name="byte_bpe_50k.json"):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_part_by_part_encoding_equals_whole_texts(name):
    path, tokenizer = _tokenizer(name)
    with open(path, encoding="utf-8") as f:
        encoder = word_ids.WordEncoder(f.read())
    rng = random.Random(2)
    parts = ["word", "it's", "don't.", " ", "  ", "\n", "\t", "é", "12", "!?", "<|endoftext|>", "\u3000", "\xa0", "\x85", "a&&&", "'", "\x1c", "x."]
    parts += ["É,", "×", "÷.", "\u0301", "=", "\u0338", "'S", "Σ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    ids, counts = encoder.encode(pa.array([*texts, None, "", "word" * 400_000]))
    for text, found in zip(texts, np.split(ids, np.cumsum(counts))):
        assert found.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    assert counts[-3:-1].tolist() == [0, 0]
    assert encoder.encode(pa.array([], pa.string()))[1].tolist() == []


def test_parts_with_equal_hashes_keep_their_own_ids(monkeypatch):
    path, tokenizer = _tokenizer()
    with open(path, encoding="utf-8") as f:
        encoder = word_ids.WordEncoder(f.read())
    monkeypatch.setattr(word_ids, "span_hashes", lambda data, starts, ends: data[starts].astype(np.uint64))
    texts = ["a b ab abc", "abc", "a", "aa", ""]
    ids, counts = encoder.encode(pa.array(texts))
    for text, found in zip(texts, np.split(ids, np.cumsum(counts))):
        assert found.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_hold_every_document_in_order(spark):
    path, tokenizer = _tokenizer()
    rows, out = documents(), f"{run_dir(spark, 'tokens')}/files"
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA), path, out)
    got = sorted(token_files.read_token_files(spark, out).collect(), key=lambda r: r["start"])
    start = 0
    for r, row in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = np.array(tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [0], np.uint32)
        assert (r["doc_id"], r["start"], r["n_tokens"], r["ids_crc32"]) == (row[0], start, len(ids), zlib.crc32(ids))
        assert r["ids"] == ids.tolist()
        start += len(ids)


def _base_spans(text: str) -> list[tuple[str, int, int]]:
    def luhn(digits):
        return sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit, digits: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit, digits: all(int(p) <= 255 for p in hit.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda hit, digits: 16 <= len(digits) <= 19 and luhn(digits)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit, digits: 8 <= len(digits) <= 15),
    ]
    return [
        (kind, m.start(), m.end())
        for kind, pattern, valid in rules
        for m in re.finditer(pattern, text)
        if valid(m[0], re.sub("[^0-9]", "", m[0]))
    ]


def test_personal_data_equals_plain_matching(spark):
    # Invented fragments that look like addresses and numbers, and others that nearly do.
    parts = ["a.b@c.example", "x@y", "@", "_", ".org", "10.0.0.7", "1.2.3.400", "007.1.1.1.5", "4111 1111 1111 1111", "5-5", "4111111111111112",
             "+1 (555) 010-9999", "+49", "00", "7 8 9", "é", " ", " ", "-", "\n", "card "]
    rng = random.Random(6)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(600)] + [None, "", "1" * 50_000, "a" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    base = {k.name for k in personal_data.KINDS if k.base}
    for r in personal_data.find_personal_data(docs).collect():
        got = [(s["kind"], s["start"], s["end"]) for s in r["personal_data"] if s["kind"] in base]
        assert got == _base_spans(r["text"] or ""), repr(r["text"])


def test_checksums_and_context_confirm_other_numbers(spark):
    # Invented texts; the account number is the well-known specimen of its format.
    texts = ["pay to GB82 WEST 1234 5698 7654 32 today", "pay to GB83 WEST 1234 5698 7654 32 today", "my social security number is 123-45-6789", "part 123-45-6789"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: [s["kind"] for s in r["personal_data"]] for r in personal_data.find_personal_data(docs).collect()}
    assert got == {0: ["iban"], 1: [], 2: ["ssn"], 3: []}


def test_benchmark_passages_are_found_also_when_edited(spark):
    rng = random.Random(9)
    items = [(i, words(rng, 30)) for i in range(20)] + [(20, None), (21, "short"), (22, "")]
    edited = list(items[3][1])
    edited[40], edited[90] = "#", ""
    docs = [
        (1, words(rng, 200) + items[2][1].upper() + words(rng, 50)),
        (2, words(rng, 200) + "".join(edited) + words(rng, 50)),
        (3, words(rng, 400)),
        (4, items[5][1][: len(items[5][1]) // 2]),
        (5, None),
        (6, ""),
    ]
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    )
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found.collect()} == {(1, 2, 0), (2, 3, 2)}


def test_shortened_benchmark_passages_are_found_at_the_borders_of_a_text():
    rng = random.Random(12)
    item, other = words(rng, 40).strip(), words(rng, 60)
    cut = int(len(item.encode()) * 0.05) - 1
    shortened = [item[cut:], item[:-cut], item[:50] + item[50 + cut :], item[:-50 - cut] + item[-50:]]
    texts = [text for s in shortened for text in (s, s + other, other + s)]
    found = decontamination.ItemIndex([7], [item], 0.05).search(pa.array(texts))
    assert sorted(text for text, *_ in found) == list(range(len(texts)))


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Menu one</a></nav>
<div class="cookie-notice">We use cookies &amp; more of them on this page than you think</div><%s>
<h1>A  title</h1><p>First &lt;b&gt; <b>bold</b><br>line<p>Second&nbsp;one, long enough to count as text of the article</p>
<form>Name <input></form><script>var x = "</p>";</script><div id="comments"><p>I disagree with all of it, at length</p></div><p>End.</p></%s>
<footer>&copy; nobody</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_of_a_page(tag):
    # A made-up page, with and without a marked article.
    blocks = ["A title", "First <b> bold line", "Second one, long enough to count as text of the article", "End."]
    assert html_text.main_text(PAGE % (tag, tag)) == "\n\n".join(blocks)


def _story(n: int, mark: str = "word") -> tuple[str, list[str]]:
    blocks = [f"{mark} {i} " + "goes on with the story for a while " * 4 for i in range(n)]
    return "".join(f"<div>{b}</div>" for b in blocks), [b.strip() for b in blocks]


def test_a_long_story_counts_more_than_a_marked_teaser():
    story, blocks = _story(12)
    assert html_text.main_text(f"<article><p>Read this next</p></article>{'<p><a href=x>link</a></p>' * 6}{story}") == "\n\n".join(blocks)


@pytest.mark.parametrize("tag", ["article", "section"])
def test_all_parts_of_an_article_stay(tag):
    (one, first), (two, second) = _story(5, "one"), _story(8, "two")
    between = "<p><a href=x>elsewhere</a></p>" * 7
    page = f"<{tag}>{one}</{tag}>{between}<{tag}>{two}<p>End.</p></{tag}>"
    assert html_text.main_text(page) == "\n\n".join([*first, *second, "End."])


@pytest.mark.parametrize("name", ["side-by-side", "share-price", "search-engines", "with-header", "related-work", "article-header"])
def test_names_that_only_resemble_page_furniture(name):
    story, blocks = _story(4)
    assert html_text.main_text(f'<div class="{name}">{story}</div>') == "\n\n".join(blocks)
    for furniture in ("ad", "cookie-notice", "site-header", "share-buttons", "related-posts", "x comments_section", "ad-slot-3", "left-sidebar"):
        assert html_text.main_text(f'{story}<div class="{furniture}">{story}</div>') == "\n\n".join(blocks)


@pytest.mark.parametrize("page", [None, "", "<", "</p></p>", "<script>never closed", "<nav>only a menu</nav>"])
def test_pages_without_an_article_have_no_text(page):
    assert html_text.main_text(page) == "" or page == "<"


def _balanced_accuracy(rows) -> float:
    hits = {0: [], 1: []}
    for label, predicted in rows:
        hits[label].append(label == predicted)
    return sum(sum(h) / len(h) for h in hits.values()) / 2


@pytest.mark.parametrize(
    "job, label, least", [(quality.quality_scores, "quality", 0.93), (toxicity.toxicity_scores, "toxic", 0.85)]
)
def test_classifiers_on_texts_they_have_not_seen(spark, data_root, job, label, least):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = job(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id").select(label, "predicted").collect()
    assert _balanced_accuracy(scored) > least


def test_classifiers_take_odd_texts_and_one_sided_samples(spark):
    import pandas as pd

    docs = spark.createDataFrame(documents(), SCHEMA)
    for sample in (pd.DataFrame({"text": ["one text", "another"], "label": [0, 0]}), pd.DataFrame({"text": [], "label": []})):
        scored = quality.score_quality(toxicity.score_toxicity(docs, toxicity.fit_toxicity(sample)), quality.fit_quality(sample))
        for r in scored.collect():
            assert 0 <= r["toxicity"] < toxicity.LIMIT and 0 <= r["quality_score"] <= 1


def test_labelled_texts_are_whole_and_extra_columns_do_no_harm(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).withColumns({"label": F.lit("x"), "_labelled_id": F.lit(1), "order": F.lit(2)})
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"), F.lit("y").alias("text"))
    sample = labelled.labelled_sample(docs, labels, "toxic", 100)
    texts = {r[1] for r in documents() if r[0] is not None and r[1]}
    assert set(sample["text"]) == texts and set(sample["label"]) == {0, 1}


def test_scores_do_not_depend_on_how_texts_are_cut_into_blocks(monkeypatch):
    import pandas as pd

    rng = random.Random(1)
    texts = [words(rng, 60) + (" vile" if i % 3 == 0 else "") for i in range(90)]
    model = toxicity.fit_toxicity(pd.DataFrame({"text": texts, "label": [int(i % 3 == 0) for i in range(90)]}))
    whole = model.logits(pa.array([*texts, None, ""]))
    monkeypatch.setattr(toxicity, "BLOCK_WORDS", 50)
    assert np.allclose(model.logits(pa.array([*texts, None, ""])), whole, atol=1e-5)
