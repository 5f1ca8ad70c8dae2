"""Languages, personal data, URL rules, quotations and neighbours."""

import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobtide.llm import language, neighbours, pii, quotes, urls
from jobtide.llm.tagger import Tagger


def test_languages_of_held_out_texts(documents, data_root, spark):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.col("doc_id") % 4 == 0
    trees = language.train(docs.filter(~held), texts_per_language=60)
    rows = language.identify(docs.filter(held), trees).join(docs, "doc_id").filter("lang is not null and text is not null")
    assert rows.filter("lang = lang_pred").count() >= 0.95 * rows.count()
    chances = np.exp2(-trees.bits.reshape(-1, trees.width, len(trees.languages)).astype(float))
    many = np.ones(trees.width)
    many[-1] = 257 - trees.width
    assert np.allclose((chances * many[None, :, None]).sum(axis=1), 1, atol=1e-4)
    odd = {r.doc_id: r for r in language.identify(documents({1: None, 2: "", 3: "12 !?", 4: "中"}), trees).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and odd[4].lang_pred in trees.languages
    assert language.train(documents({1: "a"}, lang=None)) is None
    assert language.identify(documents({1: "a"}), None).first().lang_pred == "und"


def test_unlabelled_texts_with_letters_stay(documents, spark):
    docs = documents({1: "a plain text", 2: None, 3: "12 !?", 4: "中"}, lang=None)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {r.doc_id: r.lang for r in kept} == {1: None, 4: None}


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def _plain_spans(text):
    keep = [lambda s: True, lambda s: all(int(p) <= 255 for p in s.split(".")),
            lambda s: 12 <= len(pii.digits(s)) <= 19 and pii.passes_luhn(pii.digits(s)),
            lambda s: 9 <= len(pii.digits(s)) <= 15]
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if keep[k](m.group()))


def test_pattern_spans_match_plain_patterns():
    draw = random.Random(1)
    for _ in range(4000):
        text = "".join(draw.choice(draw.choice(["01.", "a@.-", "+ 0123456789()-.", "@@..ab%_ "])) for _ in range(40))
        assert pii.pattern_spans(text) == _plain_spans(text), text
    assert pii.pattern_spans("1" * 200_000 + "@" * 1000) == []


def test_tagger_slopes_match_differences():
    draw, tagger = np.random.default_rng(0), Tagger(4, 5)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    codes, tags = draw.integers(0, 129, (6, 3)), draw.integers(0, 4, (6, 3))
    _, slopes = tagger.slopes(codes, tags)
    for name, weights in tagger.weights.items():
        at = (codes[0, 0], 1) if name == "letters" else tuple(draw.integers(0, n) for n in weights.shape)
        value, losses = weights[at], []
        for step in (1e-3, -1e-3):
            weights[at] = value + step
            losses.append(tagger.slopes(codes, tags)[0])
        weights[at] = value
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, abs=2e-3)


def test_tagger_adds_to_the_patterns_and_masks(documents):
    draw = random.Random(6)  # all addresses and numbers here are made up
    texts = {i: f"write to {draw.choice('abcdef')}{i}@mail.example.com or call +1 ({draw.randint(200, 999)}) 555-{i + 1000} now"
             for i in range(200)}
    tagger = pii.train_tagger(documents(texts))
    probe = documents({1: "call 1 (444) 555-1234 now", 2: None, 3: "plain words", 4: "a7@mail.example.com wrote"})
    found = {r.doc_id: r for r in pii.find_personal_data(probe, tagger).collect()}
    assert found[1].base == [] and [s.kind for s in found[1].spans] == ["phone"]
    assert found[2].spans == found[3].spans == [] and found[4].base == found[4].spans != []
    masked = {r.doc_id: r for r in pii.mask_personal_data(probe, tagger).collect()}
    assert (masked[4].text, masked[4].n_chars, masked[2].text) == ("[email] wrote", 13, None)
    assert pii.train_tagger(documents({})) is None and pii.find_personal_data(documents({}), None).count() == 0


def test_tagger_finds_rewritten_forms_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").filter("text is not null")
    tagger = pii.train_tagger(docs.filter("doc_id % 4 != 0"))
    draw, forms = random.Random(2), []
    for (text,) in docs.filter("doc_id % 4 = 0").orderBy("doc_id").select("text").collect():
        forms += [pii._rewritten(text[a:b], pii.pattern_spans(text[a:b]), draw) for a, b in pii._stretches(text)]
    wanted = found = wrong = 0
    for (_, marked), (base, spans) in zip(forms, pii.all_spans(tagger, [text for text, _ in forms])):
        new, added = set(marked) - set(base), set(spans) - set(base)
        wanted, found, wrong = wanted + len(new), found + len(new & added), wrong + len(added - new)
    assert wanted > 50 and found >= 0.9 * wanted and wrong <= 0.1 * wanted, (wanted, found, wrong)


def test_long_texts_of_digits_take_little_memory():
    draw, tagger = random.Random(3), Tagger(9)
    long = "".join(draw.choice("0123456789 .") for _ in range(60_000))
    tracemalloc.start()
    found = pii.all_spans(tagger, [long, *["call 1234 now"] * 255])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[0][0] == pii.pattern_spans(long) and peak < 100 << 20


def test_stretches_hold_whole_words():
    name = "a" * 50
    text = f"word {name}(at){name}.example and some more words that follow here 7{name} end"
    assert [text[a:b] for a, b in pii._stretches(text)] == [f"{name}(at){name}.example", f"more words that follow here 7{name}"]
    assert pii._stretches("no sign here") == [] and pii._stretches("x" * 99 + "@") == [(0, 100)]


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "block")],
                                  "host string, path string, verdict string")
    cases = {"http://a.EXAMPLE.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
             "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
             "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
             "http://b.org#/fr/": ("b.org", "", None, "allow"), "b.org/fr/": ("", "", None, "allow"),
             "http://b.org/fr/http://c.net/": ("b.org", "/fr/http://c.net/", "org/fr/", "block"),
             None: ("", "", None, "allow"), "http://net?q": ("net", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, rule string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert urls.judge_urls(pages.limit(0), rules).count() == 0
    assert urls.judge_urls(pages, rules.limit(0)).filter("rule is null").count() == len(cases)


def test_quotations_link_replies(spark):
    # Made-up messages for the test.
    rows = [(1, "Shall we  meet?"), (2, "> shall we meet?\nYes, at noon."), (3, ">> Shall we meet?\n> Yes, at noon.\nGood."),
            (4, "> never said\nHm."), (5, None), (6, "> Good.\n>> unknown\n"), (6, "> Good.\n>> unknown\n"), (7, "Shall we meet?"),
            (8, ">> Yes, at noon.\n> lost\nFine.")]
    found = quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert [(r.conversation_id, r.depth, r.message_id, r.parent_id) for r in found] == [
        (1, 0, 1, None), (1, 1, 2, 1), (1, 2, 3, 2), (1, 2, 8, 2), (1, 3, 6, 3), (4, 0, 4, None), (5, 0, 5, None), (7, 0, 7, None)]
    assert found[2].text == "Good." and not any(">" in r.text for r in found)
    assert quotes.conversations(spark.createDataFrame([], "message_id long, text string")).count() == 0


def _parents(spark, rows):
    found = quotes.link_quotations(spark.createDataFrame(rows, "message_id long, text string"))
    return {r.message_id: r.parent_id for r in found.collect()}


def test_replies_to_equal_texts_stay_in_their_conversations(spark):
    # Made-up messages for the test: three conversations with the same greeting, the last two at the same time.
    rows = [(1, "Hello!"), (2, "> Hello!\nWho is it?"), (10, "Hello!"), (11, "> Hello!\nGood day."),
            (20, "Any news?"), (21, "Is it late?"), (22, "> Any news?\nNo."), (23, "> Is it late?\nNo."),
            (24, ">> Any news?\n> No.\nA pity."), (25, ">> Is it late?\n> No.\nFine."), (26, "> Hello!\n> Hello!\nHello!")]
    assert _parents(spark, rows) == {1: None, 2: 1, 10: None, 11: 10, 20: None, 21: None, 22: 20, 23: 21, 24: 22, 25: 23,
                                     26: None}
    many = [(i, "Thanks." if i % 2 else "> Thanks.\nWelcome.") for i in range(1, 3000)]
    assert _parents(spark, many) == {i: None if i % 2 else i - 1 for i, _ in many}


def test_replies_may_quote_parts(spark):
    # Made-up messages for the test: a part, parts with answers between, lines broken anew, and an answer from between.
    rows = [(1, "Dear all,\n\nthe trip starts on Monday. Bring a coat.\n\nWhere do we sleep?"), (2, "Dear all,\n\nlunch is ready."),
            (3, "> Where do we sleep?\nIn a hut."), (5, "> the trip starts\n> on Monday. Bring a\n> coat.\nWhy?"),
            (4, "> the trip starts on Monday.\nEarly?\n> Bring a coat.\nAnd boots?\n\n> Where do we sleep?\nIn tents?"),
            (6, "> And boots?\nYes."), (7, "> Dear all,\n> something never said\nHm.")]
    assert _parents(spark, rows) == {1: None, 2: None, 3: 1, 4: 1, 5: 1, 6: 4, 7: None}


def test_neighbours_reach_brute_force(spark):
    draw = np.random.default_rng(8)
    vectors = draw.standard_normal((1500, 16))
    vectors[700:760] = vectors[20]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k=10, shard_rows=400).collect()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(75), np.arange(0, 1500, 20)] = -np.inf
    best = {(20 * q, int(i)) for q, row in enumerate(scores) for i in np.lexsort((np.arange(1500), -row.round(9)))[:10]}
    assert len(found) == 750 and len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * 750
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 20] == list(range(700, 710))
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(frame.filter("vec_id < 3"), F.lit(True)).count() == 6
