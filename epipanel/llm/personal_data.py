"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Exact patterns find the regular cases. What they miss is often a repeat in another
form: a card number with unusual separators, a phone number without its country
sign, the name part of an address on its own. A conditional random field over a
document's mentions (all number-like and address-like pieces) labels those. Each
mention is tied to the next one and, over any distance, to the last similar one.
Loopy message passing then makes repeats agree. Mentions that a pattern has
matched keep their kind and serve as evidence for the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.texts import chunks, strings
from epipanel.session import run_dir, write_table

KINDS = ("email", "ip", "card", "phone")
TRAITS = 14
# Mentions labelled at once (one document at least), and messages of them computed at once (about 600 bytes each).
BATCH_MENTIONS = 20_000
BATCH_MESSAGES = 1 << 16

_ANY = re.compile("[0-9@]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9])*")
_NAME = re.compile(r"[A-Za-z0-9._%+-]+")
_NO_DIGIT = re.compile("[^0-9]+")


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _small(part: str) -> bool:
    return len(part := part.lstrip("0")) <= 3 and int(part or "0") <= 255


def matched_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans that the exact patterns find, as (place in ``KINDS``, start, end), in that order."""
    spans, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            spans.append((0, start, free := m.end()))
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return spans


def _traits(piece: str) -> int:
    """What a mention looks like, one bit for each trait."""
    digits = _NO_DIGIT.sub("", piece)
    n = len(digits)
    marks = (
        True,
        "@" in piece,
        any(c.isalpha() for c in piece),
        piece[0] == "+",
        piece.count(".") == 3 and n + 3 == len(piece) and all(map(_small, piece.split("."))),
        n <= 6,
        7 <= n <= 8,
        9 <= n <= 12,
        13 <= n <= 15,
        16 <= n <= 19,
        n > 19,
        13 <= n <= 19 and luhn(digits),
        n < len(piece),
        "(" in piece,
    )
    return sum(1 << i for i, mark in enumerate(marks) if mark)


def mentions(text: str) -> list[tuple[int, int, int, int, int]]:
    """All mentions by position: (start, end, kind, traits, earlier).

    ``kind`` is that of a matched span, else -1. ``earlier`` is the place of the
    last similar mention (the same final digits, or the same name part), else -1.
    """
    if not _ANY.search(text):
        return []
    found = [(start, end, kind) for kind, start, end in matched_spans(text)]
    names = {text[start:end].partition("@")[0].lower() for start, end, kind in found if kind == 0}
    taken = sorted((start, end) for start, end, _ in found)
    others = [m.span() for m in _NUMBER.finditer(text)]
    if names:
        others += [m.span() for m in _NAME.finditer(text) if m[0].rstrip(".").lower() in names and re.search("[0-9._]", m[0].rstrip("."))]
    last, at = 0, 0
    for start, end in sorted(others, key=lambda s: (s[0], -s[1])):
        while at < len(taken) and taken[at][0] < end:
            last = max(last, taken[at][1])
            at += 1
        if start >= last:
            found.append((start, end - (text[end - 1] == "."), -1))
            last = end
    out, seen = [], {}
    for i, (start, end, kind) in enumerate(sorted(found)):
        piece = text[start:end]
        digits = _NO_DIGIT.sub("", piece)
        name = piece.partition("@")[0].lower()
        key = name if any(c.isalpha() for c in name) else digits[-7:]
        out.append((start, end, kind, _traits(piece), seen.get(key, -1)))
        seen[key] = i
    return out


@dataclass
class Field:
    """Weights of the random field; labels are none and then the ``KINDS``."""

    traits: np.ndarray  # trait x label
    following: np.ndarray  # label x label of the next mention
    similar: np.ndarray  # label x label of a similar mention


@dataclass
class Mentions:
    """Mentions of a batch of documents as one graph."""

    kind: np.ndarray
    traits: np.ndarray
    following: np.ndarray  # pairs of neighbours in a document
    similar: np.ndarray  # pairs of similar mentions

    @staticmethod
    def of(kind: pa.ListArray, traits: pa.ListArray, earlier: pa.ListArray) -> Mentions:
        size = np.asarray(kind.value_lengths(), np.int64)
        begin = np.cumsum(size) - size
        bits = traits.flatten().to_numpy()
        before = earlier.flatten().to_numpy()
        at = np.arange(len(bits))
        inner = at[np.repeat(begin, size) < at]
        tied = np.flatnonzero(before >= 0)
        pairs = np.stack([before[tied] + np.repeat(begin, size)[tied], tied], 1)
        return Mentions(kind.flatten().to_numpy(), (bits[:, None] >> np.arange(TRAITS) & 1).astype(float), np.stack([inner - 1, inner], 1), pairs)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def fit_field(m: Mentions, steps: int = 300) -> Field:
    """Fit the weights by pseudo-likelihood: each label given its traits and its neighbours' labels.

    Every mention counts twice, once with its traits hidden, so that neighbours
    are relied upon where traits don't decide. Before any data, similar mentions
    are expected to share a label.
    """
    n, k = len(m.kind), len(KINDS) + 1
    label = np.eye(k)[m.kind + 1]
    blind = np.zeros_like(m.traits)
    blind[:, 0] = 1
    start = {"traits": np.zeros((TRAITS, k)), "following": np.zeros((k, k)), "similar": 3 * np.eye(k)}
    w = {key: v.copy() for key, v in start.items()}
    first, second = ({key: np.zeros_like(v) for key, v in w.items()} for _ in range(2))
    (a, b), (c, d) = m.following.T, m.similar.T
    for t in range(1, steps + 1):
        around = np.zeros((n, k))
        for to, by in ((b, label[a] @ w["following"]), (a, label[b] @ w["following"].T), (d, label[c] @ w["similar"]), (c, label[d] @ w["similar"].T)):
            np.add.at(around, to, by)
        slope = {key: 0.02 * (w[key] - start[key]) for key in w}
        for x in (m.traits, blind):
            error = (_softmax(x @ w["traits"] + around) - label) / max(n, 1)
            slope["traits"] += x.T @ error
            slope["following"] += label[a].T @ error[b] + error[a].T @ label[b]
            slope["similar"] += label[c].T @ error[d] + error[c].T @ label[d]
        slope["similar"] = (slope["similar"] + slope["similar"].T) / 2
        slope["traits"] -= 0.0198 * w["traits"]  # traits are free to take sides
        for key, g in slope.items():
            first[key] = 0.9 * first[key] + 0.1 * g
            second[key] = 0.999 * second[key] + 0.001 * g**2
            w[key] = w[key] - 0.05 * (first[key] / (1 - 0.9**t)) / (np.sqrt(second[key] / (1 - 0.999**t)) + 1e-9)
    return Field(**w)


def similar_ties(m: Mentions) -> np.ndarray:
    """Pairs of similar mentions, and of each unmatched one with the last match before it and the next one after it.

    So what a pattern has found reaches every repeat at full strength, however many lie between.
    """
    pairs = [m.similar]
    for near, own in (m.similar.T, m.similar.T[::-1]):
        free = m.kind[own] < 0
        first = np.arange(len(m.kind))
        first[own[free]] = near[free]
        to = first
        while (to[to] != to).any():
            to = to[to]
        far = np.flatnonzero((to != first) & (m.kind[to] >= 0))
        pairs.append(np.stack([to[far], far], 1))
    return np.concatenate(pairs)


def _messages(known: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """What mentions tell each neighbour about its label, given what they know without it."""
    joint = known[:, :, None] + tables
    top = joint.max(1)
    new = top + np.log(np.exp(joint - top[:, None]).sum(1))
    return new - new.max(1, keepdims=True)


def label_mentions(m: Mentions, field: Field, settled: float = 1e-3, rounds: int = 2000) -> np.ndarray:
    """Kind of each mention (-1 for none) after loopy message passing.

    Each document ends by itself, once none of its messages would change by more
    than ``settled``, so its labels do not depend on the others of the batch.
    Messages are damped, slowly more so, so that those that swing settle too; a
    document whose messages still swing after ``rounds`` has the labels of that time.
    """
    belief = m.traits @ field.traits
    fixed = m.kind >= 0
    belief[fixed] = np.where(np.eye(len(KINDS) + 1, dtype=bool)[m.kind[fixed] + 1], 0, -1e9)
    first = np.ones(len(m.kind), bool)
    first[m.following[:, 1]] = False
    document = np.cumsum(first) - 1
    # Each pair sends a message both ways; `back` is the place of the other one.
    pairs = np.concatenate([m.following, ties := similar_ties(m)])
    source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
    back = np.roll(np.arange(len(source)), len(pairs))
    tables = np.stack([field.following, field.similar, field.following.T, field.similar.T])
    way = np.repeat(np.arange(4), [len(m.following), len(ties)] * 2)
    sent = np.zeros((len(source), belief.shape[1]))
    live = np.arange(len(source))
    for done in range(rounds):
        if not len(live):
            break
        parts = [live[k : k + BATCH_MESSAGES] for k in range(0, len(live), BATCH_MESSAGES)]
        change = np.concatenate([_messages(belief[source[p]] - sent[back[p]], tables[way[p]]) - sent[p] for p in parts])
        step = change / (2 + done // 50)
        sent[live] += step
        np.add.at(belief, target[live], step)
        unsettled = np.zeros(len(belief), bool)
        unsettled[document[source[live[np.abs(change).max(1) > settled]]]] = True
        live = live[unsettled[document[source[live]]]]
    return belief.argmax(1) - 1


def _lists(texts: list[str]) -> list[pa.ListArray]:
    found = [mentions(text) for text in texts]
    bounds = pa.array(np.append(0, np.cumsum([len(f) for f in found])), pa.int32())
    flat = np.array([row for f in found for row in f], np.int32).reshape(-1, 5)
    return [pa.ListArray.from_arrays(bounds, pa.array(column)) for column in np.ascontiguousarray(flat.T)]


_COLUMNS = ["start", "end", "kind", "traits", "earlier"]


def find_mentions(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the mentions of each whole text, in parallel lists."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_lists(strings(part.column("text")))], ["doc_id", *_COLUMNS])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {key}, " + ", ".join(f"`{c}` array<int>" for c in _COLUMNS))


def fit_personal_data(found: DataFrame, sample: int = 5000, most: int = 200_000) -> Field:
    """Fit the field on at most ``sample`` documents with 1 to 1,000 mentions, those whose ids have the smallest hashes.

    Of these, the first ones with ``most`` mentions together are used.
    """
    rows = found.where(F.size("kind").between(1, 1000)).orderBy(F.xxhash64("doc_id"), "doc_id", "start").limit(sample)
    rows = rows.select("kind", "traits", "earlier").toArrow()
    total = np.cumsum(pc.list_value_length(rows.column("kind")).to_numpy())
    rows = rows.slice(0, int(np.searchsorted(total, most, side="right")))
    return fit_field(Mentions.of(*(rows.column(c).combine_chunks() for c in ("kind", "traits", "earlier"))))


def label_documents(found: DataFrame, field: Field) -> DataFrame:
    """``doc_id`` and its ``spans``: ``kind``, ``start`` and ``end`` in characters, and ``matched`` (found by a pattern).

    Spans are in the order of ``KINDS`` and then of their starts.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "kind", BATCH_MENTIONS):
            m = Mentions.of(*(batch.column(c) for c in ("kind", "traits", "earlier")))
            kind = label_mentions(m, field)
            size = np.asarray(batch.column("kind").value_lengths(), np.int64)
            start, end = (batch.column(c).flatten().to_numpy() for c in ("start", "end"))
            document = np.repeat(np.arange(len(size)), size)
            order = np.lexsort((start, kind, document))
            order = order[kind[order] >= 0]
            spans = [pa.array(np.array(KINDS, object)[kind[order]], pa.string()), pa.array(start[order]), pa.array(end[order]), pa.array(m.kind[order] >= 0)]
            spans = pa.StructArray.from_arrays(spans, ["kind", "start", "end", "matched"])
            bounds = np.searchsorted(document[order], np.arange(len(size) + 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)], ["doc_id", "spans"])

    key = found.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(label, f"doc_id {key}, spans array<struct<kind:string,start:int,end:int,matched:boolean>>")


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in whole texts.

    Reads ``doc_id`` and ``text`` and ignores other columns; returns a row per
    input row, as ``label_documents`` does. A null or empty text has no spans.
    """
    found = write_table(find_mentions(docs), run_dir(docs.sparkSession, "mentions"))
    return label_documents(found, fit_personal_data(found))


def redact(docs: DataFrame) -> DataFrame:
    """Replace the personal data in ``text`` by its kind in brackets, such as ``[email]``; other columns are kept.

    Where spans of two kinds overlap, the first one's kind stands for both.
    """
    field = fit_personal_data(find_mentions(docs))

    def clean(text: str, spans: list[tuple[int, int, int]]) -> str:
        out, at = [], 0
        for start, end, kind in sorted(spans):
            if start >= at:
                out += [text[at:start], f"[{KINDS[kind]}]"]
            at = max(at, end)
        return "".join(out) + text[at:]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            texts = part.column("text").to_pylist()
            start, end, *rest = _lists([t or "" for t in texts])
            kind = label_mentions(Mentions.of(*rest), field)
            start, end, bounds = start.flatten().to_numpy(), end.flatten().to_numpy(), start.offsets.to_numpy()
            for row in np.flatnonzero(np.diff(bounds)):
                at = [i for i in range(bounds[row], bounds[row + 1]) if kind[i] >= 0]
                if at:
                    texts[row] = clean(texts[row], [(int(start[i]), int(end[i]), int(kind[i])) for i in at])
            yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, part.column("text").type))

    return docs.mapInArrow(replace, docs.schema)
