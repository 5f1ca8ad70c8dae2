"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the plain forms. A character tagger (bidirectional LSTM with CRF
transitions), trained on what the patterns label in a bounded sample and on
rewritten copies of it, adds forms that the patterns miss: phone numbers
without a plus, dotted card numbers, ``(at)`` for the at-sign.

All four kinds hold a digit or an at-sign, so the tagger reads the
surroundings of every one of these, in whole words. Stretches are read in
overlapping windows, whose scores are averaged before one best tag sequence is
decoded for the whole stretch. Windows and scores are held for a few hundred
places at a time, however long a stretch is.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.store import text_batches
from jobtide.llm.tagger import Tagger, symbols

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What one of the kinds must hold, and how far around it the tagger reads at least.
SIGN = re.compile(r"[0-9@]+|[(\[]at[)\]]")
BLANK = re.compile(r"\s")
MARGIN, WINDOW, STRIDE = 24, 96, 48
#: Windows scored at once, and characters (with filling) of stretches decoded together.
WINDOWS, TOGETHER = 512, 1 << 16

Span = tuple[int, int, int]  # start, kind (its place in KINDS), end


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    doubled = (int(c) * 2 for c in number[-2::-2])
    return (sum(d - 9 * (d > 9) for d in doubled) + sum(map(int, number[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        local = len(before) - len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1)
        done = at + 1
        if local and domain:
            done = domain.end()
            yield at - local, done
        at = text.find("@", done)


def _is_card(text: str) -> bool:
    number = digits(text)
    return 12 <= len(number) <= 19 and passes_luhn(number)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the plain forms, leftmost and without overlap within a kind, sorted."""
    found = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if m.end() - m.start() >= 12 and _is_card(m.group())]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m.group())) <= 15]
    return sorted(found)


def _stretches(text: str) -> list[tuple[int, int]]:
    """The parts of a text that lie near a digit or an at-sign, from blank to blank."""
    out: list[tuple[int, int]] = []
    done = 0
    for m in SIGN.finditer(text):
        if m.end() + MARGIN <= done:
            continue
        blank = BLANK.search(text, min(len(text), m.end() + MARGIN))
        b = blank.start() if blank else len(text)
        a = m.start() - MARGIN
        if out and a <= done:
            out[-1] = (out[-1][0], b)
        else:
            out.append((max(done, *(text.rfind(blank, done, max(a, 0)) + 1 for blank in " \n\t")), b))
        done = b
    return out


def _rewritten(text: str, spans: list[Span], draw: random.Random) -> tuple[str, list[Span]]:
    """A copy of a text whose labelled spans have less usual forms."""
    parts, out, at, size = [], [], 0, 0
    for a, kind, b in spans:
        if a < at:
            continue
        form = text[a:b]
        if kind == 0:
            form = form.replace("@", draw.choice(["(at)", "[at]", " @ "]))
        elif kind == 2:
            number = digits(form)
            form = draw.choice([".", "-", " "]).join(number[i:i + 4] for i in range(0, len(number), 4))
        elif kind == 3:
            form = draw.choice([form[1:], form.replace(" ", "."), "00" + form[1:]])
        parts += [text[at:a], form]
        size += a - at
        out.append((size, kind, size + len(form)))
        size += len(form)
        at = b
    return "".join([*parts, text[at:]]), out


def train_tagger(docs: DataFrame, stretches: int = 2000, steps: int = 300) -> Tagger | None:
    """A tagger fitted to at most ``stretches`` stretches of text, labelled by the patterns; None without any.

    Which stretches are taken is fixed by their hash, whatever their order.
    """
    def run(batches):
        for _, texts in text_batches(batches):
            found = [t[a:b][:WINDOW] for t in texts for a, b in _stretches(t)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["stretch"])

    sample = (docs.select("text").mapInArrow(run, "stretch string").distinct()
              .orderBy(F.xxhash64("stretch"), "stretch").limit(stretches))
    draw, texts, labels = random.Random(5), [], []
    for (text,) in sample.collect():
        spans = pattern_spans(text)
        for form, marked in ((text, spans), _rewritten(text, spans, draw)):
            tags = np.zeros(WINDOW, np.int64)
            for a, kind, b in marked:
                tags[a:b] = 2 * kind + 2
                tags[a:a + 1] = 2 * kind + 1
            texts.append(symbols(form[:WINDOW].ljust(WINDOW)))
            labels.append(tags)
    if not any(t.any() for t in labels):
        return None
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.train(np.stack(texts, axis=1), np.stack(labels, axis=1), steps)
    return tagger


def _window_scores(tagger: Tagger, texts: list[str]) -> Iterator[np.ndarray]:
    """Scores of texts side by side, in pieces of (time, text, tag), averaged where windows overlap."""
    sizes = np.array([len(t) for t in texts])
    length = int(sizes.max())
    codes = np.stack([symbols(t.ljust(length)) for t in texts], axis=1)
    codes = np.concatenate([codes, np.full((WINDOW, len(texts)), ord(" "))])
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)[:, None, None]
    starts = range(0, max(1, length - WINDOW + STRIDE), STRIDE)
    held, total = np.zeros((WINDOW, len(texts), tagger.tags), np.float32), np.zeros((WINDOW, 1, 1), np.float32)
    many = max(1, WINDOWS // len(texts))
    for first in range(0, len(starts), many):
        some = starts[first:first + many]
        scores = tagger.scores(np.concatenate([codes[at:at + WINDOW] for at in some], axis=1))
        for at, found in zip(some, np.split(scores, len(some), axis=1)):
            held, total = held + found * weight, total + weight
            done = STRIDE if at != starts[-1] else min(WINDOW, length - at)
            piece = held[:done] / total[:done]
            piece[np.arange(at, at + done)[:, None] >= sizes] = [50] + [0] * (tagger.tags - 1)  # nothing follows the end
            yield piece
            held, total = (np.concatenate([x[STRIDE:], np.zeros_like(x[:STRIDE])]) for x in (held, total))


def _tag_all(tagger: Tagger, texts: list[str]) -> list[np.ndarray]:
    """Tags of every text; texts of similar length are decoded together, as many as ``TOGETHER`` allows."""
    tags: list[np.ndarray] = [np.zeros(0, np.uint8)] * len(texts)
    waiting = sorted((i for i, t in enumerate(texts) if t), key=lambda i: len(texts[i]))
    while waiting:
        count = 1
        while count < min(len(waiting), WINDOWS) and (count + 1) * len(texts[waiting[count]]) <= TOGETHER:
            count += 1
        some, waiting = waiting[:count], waiting[count:]
        best = tagger.best_tags(_window_scores(tagger, [texts[i] for i in some]))
        for column, i in enumerate(some):
            tags[i] = best[:len(texts[i]), column]
    return tags


def _plausible(kind: int, text: str) -> bool:
    number = digits(text)
    if kind == 0:
        return bool(re.fullmatch(r"[\w.%+-]+ ?(@|\(at\)|\[at\]) ?[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text))
    if kind == 1:
        return False  # every dotted quad is a plain form already
    separated = re.fullmatch(r"[0-9+(][0-9 ().-]*[0-9]", text) is not None
    return separated and (_is_card(text) if kind == 2 else 9 <= len(number) <= 15 and len(number) < len(text))


def all_spans(tagger: Tagger | None, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern spans, and these with what the tagger adds beside them."""
    base = [pattern_spans(t) for t in texts]
    places = [(i, a, b) for i, t in enumerate(texts) for a, b in _stretches(t)] if tagger else []
    added: list[list[Span]] = [[] for _ in texts]
    taken: dict[int, np.ndarray] = {}
    for (i, at, end), tags in zip(places, _tag_all(tagger, [texts[i][a:b] for i, a, b in places]) if places else []):
        inside = np.flatnonzero(tags)
        for run in np.split(inside, np.flatnonzero((np.diff(inside) > 1) | (tags[inside[1:]] % 2 == 1)) + 1):
            if run.size:
                a, b, kind = at + int(run[0]), at + int(run[-1]) + 1, (int(tags[run[0]]) - 1) // 2
                if i not in taken:
                    taken[i] = np.zeros(len(texts[i]), bool)
                    for start, _, stop in base[i]:
                        taken[i][start:stop] = True
                if not taken[i][a:b].any() and _plausible(kind, texts[i][a:b]):
                    added[i].append((a, kind, b))
    return [(spans, sorted(spans + more)) for spans, more in zip(base, added)]


SPANS = "array<struct<kind: string, start: long, end: long>>"


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """(doc_id, base, spans) for every document: the pattern spans, and all spans, by place.

    ``start`` and ``end`` count code points. Null texts read as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def rows(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]

    def run(batches):
        for batch, texts in text_batches(batches):
            found = all_spans(shared.value, texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([rows(b) for b, _ in found], kind),
                 pa.array([rows(s) for _, s in found], kind)], ["doc_id", "base", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, base {SPANS}, spans {SPANS}")


def mask_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with every span replaced by its kind, as in ``[email]``, and ``n_chars`` counted anew.

    Texts without personal data, and all other columns, stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def mask(text: str, spans: list[Span]) -> str:
        parts, at = [], 0
        for a, kind, b in spans:
            if a >= at:
                parts += [text[at:a], f"[{KINDS[kind]}]"]
            at = max(at, b)
        return "".join([*parts, text[at:]])

    def run(batches):
        for batch, texts in text_batches(batches):
            found = all_spans(shared.value, texts)
            masked = [mask(t, s) if s else None for t, (_, s) in zip(texts, found)]
            names = batch.schema.names
            columns = {n: batch.column(n) for n in names}
            columns["text"] = pa.array([t if m is None else m for t, m in zip(columns["text"].to_pylist(), masked)],
                                       columns["text"].type)
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([n if m is None else len(m) for n, m in
                                               zip(columns["n_chars"].to_pylist(), masked)], columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return docs.mapInArrow(run, docs.schema)
