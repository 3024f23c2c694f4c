"""Small document tables that the tests of the text operators build."""

from __future__ import annotations

import pytest

from made_texts import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, ids string, size string"


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Missing, empty and long texts, exact and near copies, a repeated row and a row without an id."""
    base, passage = words(1, 300), words(2, 90)
    near = base.split()
    near[150] = "changed"
    return [
        (1, base), (2, base + " "), (3, " ".join(near)), (4, None), (5, ""), (6, " \n\t"),
        (7, words(3, 60) + "\n" + passage + "\n" + words(4, 50)), (8, passage + words(5, 40)),
        (9, "a" * 3000), (10, "abcd" * 200 + words(6, 20)), (11, "Éé ü 漢字 <|endoftext|> don't 12.5!!"),
        (12, words(7, 30_000)), (13, "one two"), (13, "one two"), (14, "ONE two"), (None, words(8, 40)), (None, base),
        (15, "same line\nsame line\nsame line\n###"),
    ]


@pytest.fixture
def docs(spark, odd_texts):
    """The texts as a table with further columns, some named like results."""
    rows = [(i, t, None if n % 4 == 0 else "xy"[n % 2], None if n % 5 == 0 else f"s{n % 3}", 0, "k", "i", "z")
            for n, (i, t) in enumerate(odd_texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
