"""SimHash groups, repeated passages, components and fingerprints, held against brute force."""

import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from jobtide.llm import bloom, components, groups, passages, simhash, weighted


def _words(draw, n):
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(n))


def _texts():
    """Made-up texts: exact and near copies, nulls, empty and short ones."""
    draw = random.Random(4)
    texts = {i: _words(draw, draw.choice([1, 2, 40, 400])) for i in range(10, 60)}
    long = _words(draw, 900)
    for i in range(60, 90):
        words = long.split()
        words[draw.randrange(900)] = "changed"
        texts[i] = " ".join(words)
    return texts | {1: None, 2: "", 3: " \t", 90: long, 91: long, 92: long.upper()}


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _reachable(n, linked):
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_simhash_matches_brute_force(documents):
    texts = dict(sorted(_texts().items()))
    ids, prints = list(texts), [_plain_fingerprint(t) for t in texts.values()]
    group = _reachable(len(ids), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicates(documents(texts)).collect()}
    assert got == {i: (p, ids[g]) for i, p, g in zip(ids, prints, group)}
    assert simhash.near_duplicates(documents({})).count() == 0


def test_pivot_keys_meet_for_every_near_pair():
    draw = random.Random(1)
    for _ in range(300):
        a = draw.getrandbits(64)
        b = a
        for bit in draw.sample(range(64), 3):
            b ^= 1 << bit
        keys = simhash.pivot_keys(np.array([a, b], np.uint64), 3)
        assert (keys[0] == keys[1]).any()


def test_large_groups_are_compared_in_parts(spark):
    draw = random.Random(2)
    base = draw.getrandbits(63)
    prints = sorted({base ^ (1 << a) ^ (1 << b) for a in range(30) for b in range(a)})
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    links = simhash.fingerprint_links(frame, 3, part_rows=20)
    found = components.components(links).collect()
    assert {r.node for r in found} == set(prints[1:]) and {r.component for r in found} == {prints[0]}


def test_components_of_paths_and_repeats(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (200, 200), (None, 3)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert {k: v for k, v in found.items() if k != v} == {i: 0 for i in range(1, 41)} | {101: 100}


def test_forest_connects_what_is_near():
    values = np.array([0, 50, 3, 51, 6, 9, 100])
    links = groups.forest(7, lambda a, b: np.abs(values[a][:, None] - values[b][None, :]) <= 3)
    assert len(links) == 4 and _reachable(7, lambda i, j: (j, i) in links or (i, j) in links) == [0, 1, 0, 1, 0, 0, 6]


def test_bloom_filter_never_loses_a_key(spark):
    filled = bloom.build_filter(spark.range(0, 3000, 3), F.col("id"), 1 << 10)
    assert bloom.may_hold(filled, np.arange(0, 3000, 3)).all()
    assert bloom.may_hold(filled, np.arange(10_000, 20_000)).mean() < 0.05


def test_passages_inside_other_texts_are_found_once(documents):
    draw = random.Random(9)

    def prose(n):
        return " ".join(_words(draw, 11).capitalize() + "." for _ in range(n))

    shared, clean = prose(6), {i: prose(12) for i in range(20, 30)}
    edited = shared.replace(shared.split()[30], "other", 1)
    short = _words(draw, 9).capitalize() + "."
    texts = clean | {1: f"{prose(3)} and so {shared} {prose(3)}", 2: f"{prose(5)} {shared}", 3: f"{edited}\n{prose(4)}",
                     4: None, 5: "", 6: f"{short}\n{prose(5)}", 7: f"{short}\n{prose(5)}"}
    docs = documents(texts)
    found = passages.repeated_passages(docs)
    assert sorted((r.doc_id, r.words, r.kept_doc_ids) for r in found.collect()) == [(2, 66, [1]), (3, 66, [1, 2])]
    left = {r.doc_id: r for r in passages.remove_passages(docs, found).collect()}
    assert left[1].text == texts[1] and left[4].text is None and left[1].asDict().keys() == set(docs.columns)
    middle = " ".join(shared.split()[22:44])
    assert [i for i, r in left.items() if middle in (r.text or "")] == [1]
    assert left[2].n_chars == len(left[2].text) < len(texts[2])
    assert passages.repeated_passages(documents({})).count() == 0


def test_passages_without_punctuation_are_found(documents):
    draw = random.Random(12)
    texts = {}
    for i in range(60):
        shared = _words(draw, 50 + i // 2)
        for doc_id in (i, 100 + i):
            texts[doc_id] = f"{_words(draw, draw.randint(20, 60))} {shared} {_words(draw, draw.randint(20, 60))}"
    found = passages.repeated_passages(documents(texts)).collect()
    assert {r.doc_id: r.kept_doc_ids for r in found} == {100 + i: [i] for i in range(60)}


def test_passages_with_a_changed_word_are_removed_whole(documents):
    draw, texts, parts = random.Random(13), {}, {}
    for i in range(80):
        shared = _words(draw, 60).split()
        edited = shared.copy()
        edited[draw.randrange(5, 55)] = "changed"
        parts[i] = _words(draw, draw.randint(20, 60)), " ".join(edited), _words(draw, draw.randint(20, 60))
        texts[i] = f"{_words(draw, 30)} {' '.join(shared)} {_words(draw, 30)}"
        texts[100 + i] = " ".join(parts[i])
    found = passages.repeated_passages(documents(texts))
    left = {r.doc_id: r.text for r in passages.remove_passages(documents(texts), found).collect()}
    assert all(left[i] == texts[i] for i in range(80))
    whole = sum(left[100 + i] == f"{before}  {after}" for i, (before, _, after) in parts.items())
    assert whole >= 0.9 * 80, whole


def _plain_repeats(texts, least):
    """For each text, which words stand in a run of at least ``least`` words that an earlier text has too."""
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        words = text.split()
        grams = [tuple(words[j:j + least]) for j in range(len(words) - least + 1)]
        out[i] = {k for j, gram in enumerate(grams) if gram in seen for k in range(j, j + least)}
        seen.update(grams)
    return out


def test_repeated_words_match_brute_force(documents):
    draw = random.Random(14)
    pool = [_words(draw, draw.randint(40, 90)) for _ in range(12)]
    texts = {i: " ".join(draw.choice([_words(draw, 30), draw.choice(pool)]) for _ in range(4)) for i in range(120)}
    expected = _plain_repeats(texts, 20)
    got = {i: set() for i in texts}
    for r in passages.repeated_passages(documents(texts)).collect():
        before = len(texts[r.doc_id][:r.start].split())
        got[r.doc_id] |= set(range(before, before + r.words))
    wrong = sum(len(got[i] - expected[i]) for i in texts)
    missed = sum(len(expected[i] - got[i]) for i in texts)
    every = sum(map(len, expected.values()))
    assert every > 5000 and missed < 0.02 * every and wrong < 0.02 * every, (every, missed, wrong)


def test_bands_reach_the_wanted_recall():
    bands, rows = passages.tune_bands(0.8, 0.98)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.98 and (bands, rows) == (4, 2)


def test_likeness_estimates_generalised_jaccard():
    draw = random.Random(3)
    first = [draw.choice("abcdefghijklmnop") * 2 for _ in range(300)]
    second = first[:200] + ["zz"] * 100
    a, b = Counter(first), Counter(second)
    true = sum((a & b).values()) / sum((a | b).values())
    one, two = weighted.signatures([" ".join(first), " ".join(second)], 4096)
    assert abs(weighted.likeness(one, two) - true) < 0.04


def test_edits_take_the_next_document(documents):
    texts = {5: "one two three four", 9: None, 7: "alpha beta", 11: "", 20: "one two three four"}
    rows = {r.doc_id: r for r in weighted.compare_edits(documents(texts)).collect()}
    import hashlib
    ordered = sorted(texts)
    for i, doc_id in enumerate(ordered):
        own, after = texts[doc_id] or "", texts[ordered[(i + 1) % len(ordered)]] or ""
        quarter = len(own) // 4
        edited = own[:len(own) - quarter] + after[:quarter]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[5].fingerprint == rows[20].fingerprint and rows[20].near_next == 1.0
    assert weighted.compare_edits(documents({})).count() == 0
