"""The registered text queries on the odd tables, column by column, against plain Python; and the pipeline's stages."""

import hashlib
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from jobtide.llm import queries


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def _library(name):
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_str(queries.tokenizer(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_packed_pieces_carry_the_checksums_of_their_ids(spark, odd, texts):
    tokenizer, found = _library("word_bpe_49k.json"), {}
    for r in queries.packed_documents(spark, odd).collect():
        found[r.doc_id, r.piece] = r.start, r.length, r.ids_crc32
    expected = {}
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at:at + 2048]
            expected[doc_id, piece] = at, len(part), zlib.crc32(_bytes(part))
    assert found == expected


def test_round_trip_digests(spark, odd, texts):
    tokenizer = _library("byte_bpe_50k.json")
    for r in queries.token_round_trip(spark, odd).collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(_bytes(ids)).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def _digits(text):
    return re.sub("[^0-9]", "", text)


def _luhn(number):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


PLAIN = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
         ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
         ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(_digits(s)) <= 19 and _luhn(_digits(s))),
         ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(_digits(s)) <= 15)]


def test_personal_data_counts_and_digests(spark, odd, texts):
    for r in queries.personal_data(spark, odd).collect():
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern, holds) in enumerate(PLAIN)
                 for m in re.finditer(pattern, texts[r.doc_id]) if holds(m.group())]
        listed = [s for *_, s in sorted(spans)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(kind) for s in listed) for kind, *_ in PLAIN]
        assert set(listed) <= set(r.spans.split(",")) | {""}


def test_languages_name_the_held_out_documents(spark, odd, texts):
    rows = queries.document_languages(spark, odd).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}
    assert all(0 <= r.score <= 1 and (r.lang_pred == "und") == (not re.search(r"[^\W\d_]", texts[r.doc_id])) for r in rows)


def test_near_duplicate_fingerprints(spark, odd, texts):
    for r in queries.near_duplicates(spark, odd).collect():
        words = re.findall(rb"[^\x20\x09-\x0D]+", texts[r.doc_id].encode().lower())
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.fingerprint == f"{bits:016x}" and r.component_id <= r.doc_id


def test_words_split_at_separators_like_the_library(documents):
    from jobtide.llm.packing import CACHED_LENGTH, Encoder
    tokenizer, encoder = _library("word_bpe_49k.json"), Encoder(queries.tokenizer("word_bpe_49k.json"))
    for text in ("a\x1c. b", "a\x1f, b. c", "a\x85. b", "x" * 50_000 + ". b"):
        assert encoder.encode(text) == _bytes(tokenizer.encode(text, add_special_tokens=False).ids), repr(text[:9])
    assert max(map(len, encoder)) <= CACHED_LENGTH


def test_every_stage_handles_odd_texts_and_clashing_columns(spark, documents):
    docs = documents({1: None, 2: "", 3: " .", 4: "plain words " * 4000, 5: "mail a1@mail.example now", 6: "plain words " * 4000})
    docs = docs.selectExpr("*", "1 as _found", "2 as _text", "3 as _doc_id", "4 as _cuts", "5 as found", "6 as cuts", "7 as doc")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns, name
        kept[name] = {r.doc_id: r for r in out.collect()}
        assert all((r._found, r._text, r._doc_id, r._cuts, r.found, r.cuts, r.doc) == (1, 2, 3, 4, 5, 6, 7) for r in kept[name].values())
        assert stage(spark, docs.limit(0), "").count() == 0
    assert set(kept["language"]) == {4, 5, 6} and set(kept["near duplicates"]) == {1, 3, 4, 5}
    cut = {i: r.text for i, r in kept["repeated passages"].items()}
    assert (cut[1], cut[2], cut[3], cut[5]) == (None, "", " .", "mail a1@mail.example now")
    assert cut[4].startswith("plain words plain words") and len(cut[6]) < 1000
    assert kept["personal data"][5].text == "mail [email] now"
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == {1, 2, 3, 4, 5, 6}
