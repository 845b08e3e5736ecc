"""Spelling variants against a comparison of all pairs, over words made up for the tests."""

from __future__ import annotations

import random

import pytest

from starledger.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Ärgerlich ärgerlich ÄRGERLICH, wonder-ful", "WONDERFULLY wonderfully× wonderfully1wonderfully", None, "", "Łwonderfullyж"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs, least=1).collect()}
    assert found == {"Ärgerlich": 2, "ärgerlich": 1, "wonderfully": 4, "wonderfully×": 1}
    assert {r["word"] for r in spelling.word_counts(docs).collect()} == {"wonderfully", "Ärgerlich"}


@pytest.mark.parametrize("most_blocks", [1 << 22, 400])
def test_variants_equal_a_comparison_of_all_pairs(spark, most_blocks):
    draw = random.Random(8)
    words = {"".join(draw.choices("abé", k=draw.randint(4, 7))): draw.choice([2, 3, 20, 30, 300, 4000]) for _ in range(400)}
    words |= {"a" * 3000: 5, "a" * 2999: 70, "a" * 1500 + "b" + "a" * 1500: 900, "😀bcdefg": 2, "bcdefg": 20}
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= 10 * words[w] else None for w, b in best.items()}
    rows = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"), most_blocks=most_blocks).collect()
    assert len(rows) == len(words)
    for r in rows:
        root = r["word"]
        while form[root]:
            root = form[root]
        w = r["word"]
        assert (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) == (form[w], root, words[w], len(near[w]), words.get(form[w]))


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
