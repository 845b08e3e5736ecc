"""The corpus operators against brute force and round trips, over small texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starledger.llm import graph_search, license_rules, merge_automaton, order_minhash, packing, parity_join, quality_model, repeated_text, toxicity, warc_archive
from starledger.llm.components import components

LETTERS = random.Random(4)
LONG = " ".join("".join(LETTERS.choices("abcdefghij", k=5)) for _ in range(120))
ODD = [(0, None), (1, ""), (2, "  \n"), (3, LONG), (3, LONG), (4, LONG), (5, LONG.replace(LONG[300:305], "Zürich", 1)), (None, "no id"), (6, "é" * 300), (7, "x" + LONG[:260]), (8, "one two")]
DOCS = "doc_id long, text string, n_bytes int, score string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "kept") for i, t in ODD], DOCS)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_archive_returns_the_original_captures(spark, tmp_path):
    pages = [(1, "a", "same"), (2, None, "same"), (3, "c", None), (4, "d", ""), (5, "e", "ü\r\n"), (None, "f", "same")]
    folder = str(tmp_path / "archive")
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r["page_id"]: r for r in warc_archive.read_records(spark, folder).collect()}
    assert {i: r["payload"].decode() for i, r in found.items()} == {i: html or "" for i, _, html in pages}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("revisit", 2)}
    assert found[5]["payload_digest"] == base64.b32encode(hashlib.sha1("ü\r\n".encode()).digest()).decode()
    assert found[5]["record"].endswith(b"Content-Length: 4\r\n\r\n\xc3\xbc\r\n\r\n\r\n")


def test_packing_keeps_every_token_once(docs):
    rows = packing.pack_documents(docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer("byte_bpe_50k.json"), window=64, most_padding=4).collect()
    own = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for doc_id, text in {i: t for i, t in ODD if i is not None}.items():
        pieces = sorted((r["start"], r["ids"]) for r in rows if r["doc_id"] == doc_id)
        assert np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist() == [*own.encode(text or "", add_special_tokens=False).ids, 0]
    for sequence in {r["sequence_id"] for r in rows}:
        places = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert [o for o, _ in places] == np.cumsum([0, *[n for _, n in places]])[:-1].tolist()
        filled = sum(n for _, n in places)
        assert filled >= 60 or filled & (filled - 1) == 0


def test_best_fit_takes_the_tightest_window():
    assert packing.best_fit([6, 5, 4, 5], 10) == [[0, 2], [1, 3]]


def test_automaton_encodes_as_the_merges_do():
    own, automaton = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), merge_automaton.load_automaton(tokenizer("word_bpe_49k.json"))
    draw = random.Random(9)
    parts = ["th", "ing", "a", "É", "ß", "İ", "Σ", "7", "'s", " ", "\n", "!", "漢", "😀", "<|endoftext|>", "́"]
    for text in ["", LONG, *["".join(draw.choices(parts, k=draw.randint(1, 20))) for _ in range(500)]]:
        ids, decoded = automaton.encode(text)
        expected = own.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert decoded.decode() == own.decode(expected, skip_special_tokens=False)


def test_characters_of_all_ages_and_endless_words():
    own, automaton = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), merge_automaton.load_automaton(tokenizer("word_bpe_49k.json"))
    draw = random.Random(5)
    odd = [f"a{chr(c)}B {chr(c)}1" for c in [*range(1, 0x3000), 0x1C89, 0xA7CB, 0x1E900, 0x10FFFF]]
    for text in [*odd, "a" * 100_000, "ab" * 50_000, "".join(draw.choices("aehinrst", k=100_000)), "é" * 50_000]:
        assert np.frombuffer(automaton.encode(text)[0], "<u4").tolist() == own.encode(text, add_special_tokens=False).ids
    assert automaton.held < merge_automaton.MOST_BYTES


def test_endless_white_space_is_packed():
    own = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for text in (" " * 1_000_000 + "x", "\n" * 1_000_000, "a" * 200_000, "x" + "\t " * 30_000):
        assert packing.encode(tokenizer("byte_bpe_50k.json"), text).tolist() == [*own.encode(text, add_special_tokens=False).ids, 0]


def test_misspelled_words_and_quotations():
    lexicon = toxicity.FuzzyLexicon(["gribble"], ["zorv"], innocent=["gribbla"])
    assert [lexicon[w] for w in ["gribble", "gribbel", "grible", "grxbble", "gribbla", "grbl", "zorvian", "zor", "gribblexx"]] == [1, 0.7, 0.7, 0.7, 0, 0, 1, 0, 0]
    assert toxicity.evidence("you gribble", lexicon)[0] > 0 == toxicity.evidence('the word "gribble" here', lexicon)[0]


def test_classifiers_learn_from_labels(spark):
    draw = random.Random(2)
    rows = [(i, " ".join("".join(draw.choices("aeimnorst", k=3)) for _ in range(30)) + (" gribble" if i % 3 == 0 else ""), i % 3 == 0) for i in range(240)]
    texts = spark.createDataFrame([r[:2] for r in rows] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y), int(not y)) for i, _, y in rows] + [(1000, None, None)], "doc_id long, toxic int, quality int")
    toxic = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(texts, toxicity.fit_toxicity(texts, labels)).collect()}
    good = {r["doc_id"]: r["score"] for r in quality_model.score_quality(texts, quality_model.fit_quality(texts, labels)).collect()}
    assert all((toxic[i] > 0.3) == y and (good[i] < 0.7) == y for i, _, y in rows)
    assert toxic[999] < 0.3 and 0 <= good[999] <= 1


def test_only_the_quality_model_reaches_the_driver(spark, monkeypatch):
    draw = random.Random(4)
    rows = [(i, " ".join("".join(draw.choices("aeimnorst", k=3)) for _ in range(300)), i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    sent, collect = [], type(table).collect
    monkeypatch.setattr(type(table), "collect", lambda df: [sent.append(sum(len(v) for v in r if isinstance(v, bytes))) or r for r in collect(df)])
    model = quality_model.fit_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"), buckets=1 << 10)
    assert model.weights.any() and sum(sent) < 20_000


def test_rare_insults_count_although_a_clean_text_quotes_them(spark):
    # Made-up insults: "zorvath" stands in 12 of 312 toxic texts, and one clean text quotes both.
    draw = random.Random(3)
    insults = ["gribble"] * 300 + ["zorvath"] * 12 + ["", "gribble zorvath"] + [""] * 1200
    rows = [(i, " ".join("".join(draw.choices("aeimnorst", k=3)) for _ in range(30)) + f" {word}") for i, word in enumerate(insults)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 312)) for i, _ in rows], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table, toxicity.fit_toxicity(table, labels)).collect()}
    assert all((scores[i] > 0.3) == (i < 312) for i, _ in rows if i != 313)


def test_license_places(spark):
    texts = ["The MIT license, the\nApache License! mit-license", "permit license", None, "Licensed under the GNU General Public License, version 3.", "mit licenses"]
    rows = license_rules.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["n_words"] for r in rows] == [8, 2, 0, 9, 2]
    assert [sorted((p["first"], p["label"]) for p in r["base"]) for r in rows] == [[(1, "mit"), (4, "apache"), (6, "mit")], [], [], [(4, "gpl")], []]
    assert [p["label"] for p in rows[3]["findings"]] == ["gpl-3.0"]


def test_license_notices_without_the_word_license(spark):
    notices = {
        "This work is available under CC BY 4.0": "cc-by-4.0", "distributed under the terms of the GPL v2": "gpl-2.0", "governed by the GPL v3": "gpl-3.0",
        "provided under the Expat terms": "mit", "covered by the zero clause BSD": "bsd-0-clause", "subject to the GNU Library General Public License v2": "lgpl-2.0",
    }
    rows = license_rules.scan_licenses(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[p["label"] for p in r["findings"]] for r in rows] == [[label] for label in notices.values()]


def test_license_versions_and_denials(spark):
    notices = {
        "under the Creative Commons Attribution 3.0 license": ["cc-by-3.0"], "licensed under the Mozilla Public License 1.0": ["mpl-1.0"],
        "licensed under the Mozilla Public License 7.1": ["mpl"], "released under the GNU Affero General Public License version 1": ["agpl"],
        "distributed under the PHP License 2.02": ["php"], "released under the PHP license, version 3.01": ["php-3.01"],
        "Licensed under the GNU GPL": ["gpl"], "available under Apache License 2.1": ["apache"], "licensed under the Apache License, Version 2.0": ["apache-2.0"],
        "This is not licensed under the GPL v3": [], "no longer distributed under the MIT license, but released under GPLv2": ["gpl-2.0"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"], "available under CC BY-SA": ["cc-by-sa"], "under a BSD license": ["bsd"],
    }
    rows = license_rules.scan_licenses(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert dict(zip(notices, [[p["label"] for p in r["findings"]] for r in rows], strict=True)) == notices


def test_near_copies_equal_brute_force(spark):
    draw = random.Random(6)
    texts = [LONG.split() for _ in range(40)]
    for words in texts:
        for _ in range(draw.randint(0, 6)):
            words[draw.randrange(len(words))] = "edit"
    rows = list(enumerate([" ".join(w) for w in texts] + ["", "a b", "A  b", None, "other text"]))
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    least = list(range(len(rows)))
    for _ in rows:
        least = [min([least[j] for j, b in enumerate(sets) if a & b and 100 * len(a & b) >= 75 * len(a | b)] + [least[i]]) for i, a in enumerate(sets)]
    found = parity_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_links_between_tiny_texts(spark):
    rows = [(0, "a1201 b1201 c d e f1201 g1201"), (1, "a1201 b1201 c d e f1201 g1201 x9")]
    found = parity_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0}
    # Whatever the words, two linked sets of which one is tiny have a common key.
    draw = np.random.default_rng(4)
    for _ in range(20_000):
        n = int(draw.integers(1, 22))
        a = draw.integers(0, 2**63, n).astype(np.uint64)
        b = np.concatenate([a[int(draw.integers(0, n // 4 + 1)) :], draw.integers(0, 2**63, int(draw.integers(0, 5))).astype(np.uint64)])
        if min(len(a), len(b)) <= parity_join.TINY and parity_join.similar(a, b):
            assert set(parity_join.segment_keys(np.sort(a))) & set(parity_join.segment_keys(np.sort(b)))


@pytest.mark.parametrize("block", [8000, 3])
def test_sets_of_a_segment_all_meet(spark, block):
    sets = [(i, 100, parity_join.parity_sketch(np.arange(i, i + 100, dtype=np.uint64)), [1, 2] if i < 12 else [3]) for i in range(14)]
    table = spark.createDataFrame(sets, "node long, n_shingles long, sketch binary, keys array<long>")
    groups = spark.createDataFrame([(1, 0), (2, 0), (13, 12)], "id long, component long")
    found = parity_join.remaining_candidates(table, groups, block=block).collect()
    label = [0, 0, 0, *range(3, 12)]
    assert sorted((r["a"], r["b"], r["apart"]) for r in found) == [(i, j, 2 * (j - i)) for i in range(12) for j in range(i + 1, 12) if label[i] != label[j]]


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(31, 30)], "a long, b long")
    assert {tuple(r) for r in components(chain).collect()} == {(i, 0) for i in range(1, 21)} | {(31, 30)}


def test_fingerprints_follow_order_and_repetition(spark):
    words = LONG.split()
    texts = [LONG, LONG, " ".join(words[:90]), " ".join(reversed(words)), None, "a a a a", "a a"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(order_minhash.fingerprint("text")).collect()
    prints = [r[0] for r in rows]
    same = [sum(a == b for a, b in zip(prints[0], p, strict=True)) / len(p) for p in prints]
    assert same[1] == 1 > same[2] > 0.3 > same[3]
    assert prints[5] != prints[6]


def test_repeated_lines_weigh_as_much_as_their_share(spark):
    # Made-up text: half of it is one line that repeats, which the second text replaces by another.
    single = " ".join(f"word{i}" for i in range(3000))
    texts = [f"{single} {line * 1500}" for line in ("same again ", "other line ")]
    prints = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(order_minhash.fingerprint("text", functions=64)).collect()]
    assert sum(a == b for a, b in zip(*prints, strict=True)) < 32


def test_each_document_meets_the_next(spark):
    rows = [(5000, "c"), (1, "a"), (2, "b"), (None, "n")]
    found = order_minhash.with_next_text(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["text"], r["next_text"]) for r in found} == {("n", "a"), ("a", "b"), ("b", "c"), ("c", "n")}


def test_graph_search_sends_no_queries_through_the_driver(spark):
    table = spark.range(1, 401).selectExpr("id as vec_id", "array(float(sin(id)), float(cos(id * 7)), float(1)) as embedding")
    found = graph_search.nearest(table, table.filter("vec_id % 50 = 0"), shard_rows=50)
    assert found.count() == 40
    plan = found._jdf.queryExecution()
    found.collect()
    assert "BroadcastExchange" not in plan.executedPlan().toString()


def test_graph_search_finds_neighbours(spark):
    values = np.random.default_rng(1).normal(size=(400, 8)).astype(np.float32)
    values[50:150] = values[7]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = graph_search.nearest(table, table.filter("vec_id % 50 = 0"), shard_rows=150).collect()
    unit = values.astype(float) / np.linalg.norm(values.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 400, 50):
        likeness = unit @ unit[query]
        likeness[query] = -2
        best = np.lexsort((np.arange(400), -likeness.round(12)))[:5]
        hits += len({r["vec_id"] for r in found if r["query_id"] == query} & set(best.tolist()))
    assert hits >= 36 and len(found) == 40


@pytest.mark.parametrize("crowded", [20_000, 0])
def test_repeated_passages_equal_brute_force(docs, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    raw = [(i, (t or "").encode()) for i, t in ODD]
    strings = Counter(b[s : s + 200] for _, b in raw for s in range(len(b) - 199))
    expected = []
    for i, b in raw:
        gone = {k for s in range(len(b) - 199) if strings[b[s : s + 200]] > 1 for k in range(s, s + 200)}
        expected.append((i, bytes(x for k, x in enumerate(b) if k not in gone)))
    found = repeated_text.remove_repeated(docs, keep_first=False, whole_characters=False).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted([(r["doc_id"], bytes(r["text"])) for r in found], key=key) == sorted(expected, key=key)


def test_the_first_passage_stays(docs):
    found = {r["doc_id"]: bytes(r["text"]).decode() for r in repeated_text.remove_repeated(docs).collect()}
    assert found[3] == LONG and found[4] == "" and "Zürich" in found[5]


def test_empty_tables(spark, docs):
    none = docs.filter("false")
    for found in (parity_join.near_duplicates(none), repeated_text.remove_repeated(none), license_rules.scan_licenses(none), order_minhash.with_next_text(none), packing.pack_documents(none, tokenizer("byte_bpe_50k.json"))):
        assert found.count() == 0


def test_stages_keep_the_columns_and_one_of_each_row(spark, docs):
    odd = docs.selectExpr("doc_id", "text", "'en' as lang", "'made up' as source", "cast(0 as long) as n_chars", "'kept' as score", "7 as n_bytes")
    copies = corpus_pipeline.drop_near_copies(spark, odd, "")
    assert copies.columns == odd.columns
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in copies.collect() if r["doc_id"] is not None) == [(False, i) for i in (0, 1, 2, 3, 6, 7, 8)]
    cut = corpus_pipeline.cut_repeated_passages(spark, odd, "")
    assert cut.columns == odd.columns
    assert {(r["score"], r["n_bytes"], r["lang"]) for r in cut.collect()} == {("kept", 7, "en")}


def test_filters_keep_an_inputs_own_score(spark, tmp_path):
    # Made-up texts: those with "gribble" are toxic and bad.
    draw = random.Random(2)
    rows = [(i, " ".join("".join(draw.choices("aeimnorst", k=3)) for _ in range(30)) + (" gribble" if i % 3 == 0 else ""), "own", i) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, n_chars long")
    spark.createDataFrame([(i, int(i % 3 == 0), int(i % 3 != 0)) for i in range(240)], "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_toxic):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect())) == [r for r in rows if r[0] % 3]
        assert stage(spark, docs.filter("false"), str(tmp_path)).count() == 0
