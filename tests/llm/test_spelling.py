"""Spelling variants against brute force over all pairs of words."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest

from stargaze.llm import spelling
from tests.conftest import assert_same_rows


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return a != b and a[same + 1 :] == b[same + 1 :]
    return len(b) == len(a) + 1 and a[same:] == b[same + 1 :]


def grouped(counts: dict[str, int]) -> list[tuple]:
    """(word, form, root, n, n_near, form_n) by comparing all words that may be near."""
    # One edit leaves the first or the last three letters of a long word alone.
    ends = lambda word: [word[:3], word[-3:][::-1] + "<"] if min(map(len, counts)) >= 6 else [""]
    mates: dict[str, list[str]] = {}
    for word in counts:
        for end in ends(word):
            mates.setdefault(end, []).append(word)
    near = {word: {w for end in ends(word) for w in mates[end] if one_apart(word, w)} for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best is not None and counts[best] >= 5 * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def document_words(documents: list[tuple]) -> dict[str, int]:
    counts = Counter()
    for doc_id, text in documents:
        for run in re.findall("[A-Za-z\u00c0-\u00ff]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            mark = zlib.crc32(f"{doc_id}:{run}".encode())
            if mark % 199 == 0:
                run = run[: mark % len(run)] + run[mark % len(run) + 1 :]
            counts[run] += 1
    return {word: n for word, n in counts.items() if n >= 5 and len(word) >= 6}


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_document_words_match_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()
    expected = grouped(document_words([tuple(row) for row in documents]))
    assert any(row[1] for row in expected)
    assert_same_rows(spelling.group_document_words(spark, tables_dir), expected)


def test_chains_ties_and_odd_characters(spark):
    counts = {
        "colour": 1, "colours": 5, "colourts": 25, "colourtsy": 125, "colourtsyx": 625, "colourtsyxz": 3125,  # a chain
        "kitten": 2, "mitten": 10, "bitten": 10, "sitten": 9,  # two equally frequent forms
        "grün 7": 3, "gr\U0001f600n 7": 15, "grn 7": 1, "": 4, "a": 20, "\u00d7\u00f7\u00d7": 1, "\u00d7\u00f7": 5,
    }
    words = spark.createDataFrame([*counts.items(), (None, 50)], "word string, n bigint")
    assert_same_rows(spelling.group_variants(words), grouped(counts))
    halves = words.selectExpr("word", "n - 1 AS n").union(words.selectExpr("word", "1L AS n"))
    assert_same_rows(spelling.group_variants(halves), grouped(counts))


def test_empty_tables_and_extra_columns(spark, tmp_path):
    nothing = spark.createDataFrame([], "word string, n bigint")
    assert spelling.group_variants(nothing).count() == 0
    schema = "doc_id bigint, text string, word string, n int, run string"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert spelling.group_document_words(spark, f"{tmp_path}/none").count() == 0
    rows = [(k, "Strawberry " * 40, "clash", 3, "clash") for k in range(3)] + [(None, None, None, None, None), (7, "", "x", 1, "")]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/some/documents.parquet")
    found = spelling.group_document_words(spark, f"{tmp_path}/some")
    assert_same_rows(found, grouped(document_words([row[:2] for row in rows])))
    with pytest.raises(ValueError):
        spelling.group_variants(nothing, dominance=1)
