"""Small document tables with the rows that break careless code. All texts are made up for the tests."""

from __future__ import annotations

import random

# Columns beyond doc_id, text, lang and source have names that operators use themselves.
SCHEMA = (
    "doc_id bigint, text string, lang string, source string, component_id string, kept string, "
    "score string, chunks string, personal_data string, mix string"
)


def words(rng: random.Random, n: int) -> str:
    """``n`` invented words, now and then with a line break after them."""
    letters = "abdegiklmnoprstuvz"
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) + rng.choice(["", "", "", ".\nThe"]) for _ in range(n))


def documents(seed: int = 3) -> list[tuple]:
    """Texts with exact and near copies, nulls in every column, empty, blank and very long texts."""
    rng = random.Random(seed)
    base = [words(rng, n) for n in (1, 2, 3, 40, 200, 200, 20_000)]
    near = base[4].split(" ")
    near[50] = "changed"
    texts = [*base, base[4], base[4].upper(), " ".join(near), base[5] + "\t\n", None, "", " \n\t", "ünï çödé 　 ß", base[3]]
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", None]), *["x"] * 6) for i, t in enumerate(texts, start=10)]
    return [*rows, rows[3], (None, base[4], None, None, *[None] * 6)]
