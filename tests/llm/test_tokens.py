"""Byte-level BPE and packing, held against the tokenizers library and brute-force checks."""

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import bpe, packing

FOLDER = Path(os.environ["TOKENIZER_DIR"])
BYTES = (FOLDER / "byte_bpe_50k.json").read_text(encoding="utf-8")
WORDS = (FOLDER / "word_bpe_49k.json").read_text(encoding="utf-8")
ODD = {1: None, 2: "", 3: "a", 4: " \n\t ", 5: "It's  <|endoftext|>, É. İ., é!", 6: "the cat sat. " * 900,
       7: "x" * 30_000, 8: "the cat sat. " * 900}


@pytest.fixture(scope="module")
def coder():
    return bpe.Codec(BYTES)


@pytest.fixture(scope="module")
def library():
    tokenizers = pytest.importorskip("tokenizers")
    return tokenizers.Tokenizer.from_str(BYTES), tokenizers.Tokenizer.from_str(WORDS)


def _ids(coder, text):
    return np.frombuffer(b"".join(coder.encode(text)), "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(max_size=60), st.text(alphabet="aAtheing '=-Ã\n", max_size=400)))
def test_encoders_match_the_library(coder, library, text):
    assert _ids(coder, text) == library[0].encode(text, add_special_tokens=False).ids
    assert "".join(coder.decode(coder.encode(text))) == text
    encoder = packing.Encoder(WORDS)
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library[1].encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("unit", ["a", "=", "the", "ÃÂ", "-+"])
def test_long_words_stream_through_the_window(coder, library, unit):
    text = unit * 20_000
    chunks = (text.encode()[i:i + 700] for i in range(0, len(text.encode()), 700))
    assert list(coder.stream(chunks)) == library[0].encode(text, add_special_tokens=False).ids


def test_decoder_waits_for_split_characters(coder):
    ids = b"".join(coder.encode("né \U0001f600"))
    assert "".join(coder.decode(ids[i:i + 4] for i in range(0, len(ids), 4))) == "né \U0001f600"


def test_documents_round_trip(documents):
    encoded = bpe.encode_documents(documents(ODD), BYTES)
    assert {r.doc_id: r.text for r in bpe.decode_documents(encoded, BYTES).collect()} == {k: v or "" for k, v in ODD.items()}
    assert bpe.encode_documents(documents({}), BYTES).count() == 0


def test_pack_places_every_token_once(documents, library):
    pieces = packing.pack(packing.token_pieces(documents(ODD), WORDS, 512), 512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(by_doc[p.doc_id]) and p.length == len(p.ids) <= 512
        by_doc[p.doc_id] += p.ids
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in ODD.items():
        assert by_doc[doc_id] == library[1].encode(text or "", add_special_tokens=False).ids + [0]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert packing.pack(packing.token_pieces(documents({}), WORDS, 512), 512).count() == 0


@pytest.mark.parametrize("size", [7, 64, 2048])
def test_plan_is_close_to_the_fewest_sequences(size):
    lengths = np.random.default_rng(1).integers(1, size + 1, 5000)
    counts = Counter((np.minimum(lengths, np.random.default_rng(2).integers(1, size + 1, 5000))).tolist())
    plan, placed = packing.packing_plan(dict(counts), size), Counter()
    for parts, times in plan:
        assert sum(parts) <= size
        for part in parts:
            placed[part] += times
    assert placed == counts
    least = -(-sum(k * n for k, n in counts.items()) // size)
    assert sum(times for _, times in plan) <= 1.01 * least + 2
