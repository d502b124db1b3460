"""Toxic documents and the sentences that make them so.

Documents carry labels, sentences do not. Each sentence gets a probability from
its words and word beginnings, and a document is toxic unless all its sentences
are harmless: ``1 - prod(1 - p)``. Fitting that product to the document labels
teaches the sentence scores, which then show where the offence is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from epipanel.llm.labelled import labelled_sample
from epipanel.llm.texts import chunks, lower_ascii, offsets_of, span_hasher, utf8, words

# Bytes of a word that count as its beginning; 0 stands for the whole word.
BEGINNINGS = (0, 4, 5, 6, 7, 8)
_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


@dataclass
class Sentences:
    """The sentences of a batch of texts: spans of bytes, and each word's features."""

    starts: np.ndarray
    ends: np.ndarray
    documents: np.ndarray  # offsets of each text in the sentences
    word: np.ndarray  # sentence of each word
    features: list[np.ndarray]  # hashes, one array per kind of beginning


def sentences(column: pa.Array) -> Sentences:
    """Cut texts into sentences at ``.``, ``!``, ``?`` and line ends; only those with words count."""
    flat, offsets = utf8(column)
    flat = lower_ascii(flat)
    starts, ends, documents = words(flat, offsets)
    closed = offsets_of(_ENDS[flat])
    opens = np.ones(len(starts), bool)
    opens[1:] = closed[starts[1:]] != closed[starts[:-1]]
    opens[documents[:-1][documents[:-1] < documents[1:]]] = True
    first = np.flatnonzero(opens)
    hashed = span_hasher(flat)
    features = [hashed(starts, ends if n == 0 else np.minimum(starts + n, ends)) + np.uint64(n) for n in BEGINNINGS]
    last = np.append(first[1:], len(starts)) - 1 if len(first) else first
    return Sentences(starts[first], ends[last], np.searchsorted(first, documents), np.cumsum(opens) - 1, features)


@dataclass
class ToxicityModel:
    """Weights of the features that matter, by their hashes in ascending order."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self._maybe = np.zeros(1 << 18, bool)
        self._maybe[self.features & np.uint64((1 << 18) - 1)] = True

    def sentence_margins(self, text: Sentences) -> np.ndarray:
        margin = np.full(len(text.starts), self.bias)
        for hashes in text.features:
            at = np.flatnonzero(self._maybe[hashes & np.uint64((1 << 18) - 1)])
            place = np.minimum(np.searchsorted(self.features, hashes[at]), len(self.features) - 1)
            known = self.features[place] == hashes[at]
            margin += np.bincount(text.word[at[known]], self.weights[place[known]], len(margin))
        return margin


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums over stretches, each added up on its own."""
    return np.bincount(np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), values, len(offsets) - 1)


def _telling(hashes: np.ndarray, document: np.ndarray, label: np.ndarray, evidence: float) -> tuple[np.ndarray, np.ndarray]:
    """Features whose presence in a document says something about its label, with their chi-squared."""
    unique, code = np.unique(hashes, return_inverse=True)
    seen = np.unique(code * len(label) + document)
    positive = np.bincount(seen // len(label), label[seen % len(label)], len(unique))
    present = np.bincount(seen // len(label), minlength=len(unique))
    n, of = len(label), label.sum()
    spread = present * (n - present) * (of * (n - of) / n)
    chi = np.where(spread > 0, (positive * n - present * of) ** 2 / np.maximum(spread, 1e-9), 0)
    return unique[chi >= evidence], chi[chi >= evidence]


def _fit(sample: pa.Table, evidence: float, most: int, steps: int = 400) -> ToxicityModel:
    label = sample.column("label").to_numpy().astype(float)
    if len(set(label)) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 40.0 if label.any() else -40.0)
    weight = sample.column("weight").to_numpy()
    bag = sample.column("sentence").combine_chunks()
    document = np.repeat(np.arange(len(label)), np.asarray(bag.value_lengths()))
    number = bag.flatten().to_numpy().astype(np.int64)
    key, sentence = np.unique(document * (number.max(initial=0) + 1) + number, return_inverse=True)
    of = key // (number.max(initial=0) + 1)
    features = sample.column("features").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, len(BEGINNINGS))
    found = [_telling(hashes, document, label, evidence) for hashes in features.T]
    hashes, chi = (np.concatenate(x) for x in zip(*found, strict=True))
    best = np.sort(hashes[np.argsort(-chi, kind="stable")[:most]])
    places = []
    for column in features.T if len(best) else ():
        place = np.minimum(np.searchsorted(best, column), len(best) - 1)
        at = np.flatnonzero(best[place] == column)
        places.append((sentence[at], place[at]))
    sentence, place = (np.concatenate(x) for x in zip(*places, strict=True)) if places else (np.zeros(0, np.int64),) * 2
    theta = np.zeros(len(best) + 1)
    theta[-1] = -6.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        margin = theta[-1] + np.bincount(sentence, theta[place], len(of))
        harmless = np.bincount(of, np.logaddexp(0, margin), len(label))  # minus the log of the product
        slope = np.where(label == 1, -1 / np.maximum(np.expm1(harmless), 1e-12), 1.0) * weight
        per_sentence = slope[of] / (1 + np.exp(-margin))
        gradient = np.append(np.bincount(place, per_sentence[sentence], len(best)), per_sentence.sum())
        gradient[:-1] += 1e-5 * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta -= 0.1 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-10)
    return ToxicityModel(best, theta[:-1], float(theta[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic", per_class: int = 1000, evidence: float = 20.0, most: int = 4096) -> ToxicityModel:
    """Fit the model on a sample of at most ``per_class`` documents of each class.

    ``learn`` is a condition on ``labels`` that picks the ids to learn from. Of
    all features, at most ``most`` are kept, each with a chi-squared of at least
    ``evidence`` between its presence and the label. If the documents to learn
    from have one class only, every text with words scores as that class; without
    any, every text scores 0.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            text = sentences(part.column("text"))
            bounds = np.searchsorted(text.word, text.documents)
            number = text.word - np.repeat(text.documents[:-1], np.diff(bounds))
            each = np.stack(text.features, 1).ravel().view(np.int64)
            lists = [
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(number, pa.int32())),
                pa.ListArray.from_arrays(pa.array(bounds * len(BEGINNINGS), pa.int32()), pa.array(each)),
            ]
            yield pa.RecordBatch.from_arrays([part.column("label"), part.column("weight"), *lists], ["label", "weight", "sentence", "features"])

    sample = labelled_sample(docs, labels, label, learn, per_class)
    described = sample.mapInArrow(describe, "label int, weight double, sentence array<int>, features array<long>")
    return _fit(described.toArrow(), evidence, most)


def score_toxicity(docs: DataFrame, model: ToxicityModel, offending: float = 0.5) -> DataFrame:
    """Score whole texts and point out their offending sentences.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns a row per
    input row: ``doc_id``, ``score`` (0 to 1; 0 for a null text or one without
    words) and ``offences``, the sentences with a probability of at least
    ``offending``: ``start`` and ``end`` in characters, end exclusive, and ``score``.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            text = sentences(part.column("text"))
            margin = model.sentence_margins(text)
            total = -np.expm1(-_sums(np.logaddexp(0, margin), text.documents))
            p = 1 / (1 + np.exp(-margin))
            at = np.flatnonzero(p >= offending)
            flat, offsets = utf8(part.column("text"))
            characters = offsets_of((flat & 0xC0) != 0x80)
            before = characters[offsets[np.searchsorted(text.documents, at, side="right") - 1]]
            spans = [pa.array((characters[x[at]] - before).astype(np.int32)) for x in (text.starts, text.ends)]
            spans = pa.StructArray.from_arrays([*spans, pa.array(p[at])], ["start", "end", "score"])
            listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, text.documents), pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(total), listed], ["doc_id", "score", "offences"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {key}, score double, offences array<struct<start:int,end:int,score:double>>")
