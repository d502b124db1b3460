"""Text quality by passages.

A document is a bag of passages of 64 words. Each passage is described by the
shape of its words (case, symbols, repetition), encoded by a small network, and
given a weight by gated attention. The weighted mean of the encodings decides the
score. All parts are fitted together, from document labels alone, so the model
learns for itself which passages give a document away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from epipanel.llm.labelled import labelled_sample
from epipanel.llm.texts import chunks, offsets_of, span_hashes, utf8, words

PASSAGE_WORDS = 64
MEASURES = 10

_code = np.arange(256)
_UPPER = (_code >= 65) & (_code <= 90)
_DIGIT = (_code >= 48) & (_code <= 57)
_LETTER = _UPPER | ((_code >= 97) & (_code <= 122)) | (_code >= 128)
_PUNCTUATION = np.isin(_code, np.frombuffer(b".,;:'\"()?!-", np.uint8))
_SYMBOL = ~(_LETTER | _DIGIT | _PUNCTUATION) & (_code > 32)


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Measures of each passage of the texts, and the offsets of each text in them.

    A text without words has one passage whose measures are all 0.
    """
    flat, offsets = utf8(column)
    starts, ends, documents = words(flat, offsets)
    count = np.diff(documents)
    n = np.maximum(-(-count // PASSAGE_WORDS), 1)
    bounds = offsets_of(n)
    begin = np.repeat(documents[:-1], n) + PASSAGE_WORDS * (np.arange(bounds[-1]) - np.repeat(bounds[:-1], n))
    end = np.minimum(begin + PASSAGE_WORDS, np.repeat(documents[1:], n))
    size = np.maximum(end - begin, 1)
    if not len(starts):
        return np.zeros((bounds[-1], MEASURES)), bounds

    def per_word(mark: np.ndarray) -> np.ndarray:
        total = offsets_of(mark)
        return (total[end] - total[begin]) / size

    length = ends - starts
    last, before = flat[ends - 1], flat[np.maximum(ends - 2, starts)]
    word = span_hashes(flat, starts, ends)
    again = np.zeros(len(word), bool)
    again[1:] = word[1:] == word[:-1]
    sizes = np.maximum(per_word(length), 1e-9)

    def per_byte(kind: np.ndarray) -> np.ndarray:
        total = offsets_of(kind[flat])
        return per_word(total[ends] - total[starts]) / sizes

    measures = [
        per_byte(_UPPER),
        per_byte(_SYMBOL) * 5,
        per_byte(_DIGIT) * 5,
        per_byte(_PUNCTUATION) * 5,
        per_word((last == before) & (length > 1) & ~_LETTER[last] & ~_DIGIT[last]),
        per_word(again),
        per_word((length == 1) & ~_LETTER[last] & ~_DIGIT[last]),
        per_word(_UPPER[flat[starts]]),
        per_word(length) / 10,
        np.log1p(end - begin) / np.log1p(PASSAGE_WORDS),
    ]
    return np.stack(measures, 1) * (end > begin)[:, None], bounds


@dataclass
class QualityModel:
    """Scaling, encoder, attention (value and gate) and scorer, by name."""

    weights: dict[str, np.ndarray]

    def parts(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """Every step from measures to document scores; ``attention`` adds up to 1 in a document."""
        w = self.weights
        scaled = (x - w["mean"]) / w["spread"]
        code = np.tanh(scaled @ w["encoder"] + w["encoder_bias"])
        value, gate = np.tanh(code @ w["value"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        raw = (value * gate) @ w["attend"]
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        raised = np.exp(raw - np.maximum.reduceat(raw, bounds[:-1])[owner])
        attention = raised / np.add.reduceat(raised, bounds[:-1])[owner]
        mean = np.add.reduceat(code * attention[:, None], bounds[:-1])
        score = 1 / (1 + np.exp(-(mean @ w["scorer"] + w["scorer_bias"])))
        return {"scaled": scaled, "code": code, "value": value, "gate": gate, "owner": owner, "attention": attention, "mean": mean, "score": score}

    def gradients(self, x: np.ndarray, bounds: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss in all fitted weights."""
        w, p = self.weights, self.parts(x, bounds)
        error = (p["score"] - label) * weight
        of_mean = error[:, None] * w["scorer"]
        own = of_mean[p["owner"]]
        of_raw = p["attention"] * ((p["code"] - p["mean"][p["owner"]]) * own).sum(1)
        of_value = of_raw[:, None] * w["attend"] * p["gate"] * (1 - p["value"] ** 2)
        of_gate = of_raw[:, None] * w["attend"] * p["value"] * p["gate"] * (1 - p["gate"])
        of_code = own * p["attention"][:, None] + of_value @ w["value"].T + of_gate @ w["gate"].T
        of_encoder = of_code * (1 - p["code"] ** 2)
        return {
            "encoder": p["scaled"].T @ of_encoder,
            "encoder_bias": of_encoder.sum(0),
            "value": p["code"].T @ of_value,
            "gate": p["code"].T @ of_gate,
            "attend": (p["value"] * p["gate"]).T @ of_raw,
            "scorer": p["mean"].T @ error,
            "scorer_bias": error.sum(keepdims=True),
        }


def fit_model(x: np.ndarray, bounds: np.ndarray, label: np.ndarray, weight: np.ndarray, width: int = 12, steps: int = 400, seed: int = 1) -> QualityModel:
    """Fit all weights together by gradient steps with adapted lengths."""
    rng = np.random.default_rng(seed)
    shapes = {"encoder": (x.shape[1], width), "encoder_bias": (width,), "value": (width, width), "gate": (width, width), "attend": (width,), "scorer": (width,), "scorer_bias": (1,)}
    model = QualityModel({k: rng.normal(0, 0.3, shape) if len(shape) > 1 or k in ("attend", "scorer") else np.zeros(shape) for k, shape in shapes.items()})
    model.weights |= {"mean": x.mean(0), "spread": x.std(0) + 0.02}
    first, second = ({k: np.zeros(shape) for k, shape in shapes.items()} for _ in range(2))
    for t in range(1, steps + 1):
        for k, g in model.gradients(x, bounds, label, weight).items():
            g = g + 1e-4 * model.weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g**2
            model.weights[k] = model.weights[k] - 0.03 * (first[k] / (1 - 0.9**t)) / (np.sqrt(second[k] / (1 - 0.999**t)) + 1e-9)
    return model


def constant_model(score: float) -> QualityModel:
    """A model that gives every text the same score."""
    flat = {"encoder": np.zeros((MEASURES, 1)), "value": np.zeros((1, 1)), "gate": np.zeros((1, 1))}
    flat |= {name: np.zeros(1) for name in ("mean", "encoder_bias", "attend", "scorer")}
    return QualityModel({**flat, "spread": np.ones(1), "scorer_bias": np.full(1, 40.0 if score > 0.5 else -40.0)})


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality", per_class: int = 1500) -> QualityModel:
    """Fit the model on a sample of at most ``per_class`` documents of each class.

    ``learn`` is a condition on ``labels`` that picks the ids to learn from. If
    they have one class only, every text scores as that class; without any, every
    text scores 1, as nothing speaks against it.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            x, bounds = passages(part.column("text"))
            listed = pa.ListArray.from_arrays(pa.array(bounds * MEASURES, pa.int32()), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([part.column("label"), part.column("weight"), listed], ["label", "weight", "x"])

    sample = labelled_sample(docs, labels, label, learn, per_class).mapInArrow(describe, "label int, weight double, x array<double>").toArrow()
    known = set(sample.column("label").to_pylist())
    if len(known) < 2:
        return constant_model(min(known, default=1))
    listed = sample.column("x").combine_chunks()
    bounds = offsets_of(np.asarray(listed.value_lengths()) // MEASURES)
    return fit_model(listed.flatten().to_numpy().reshape(-1, MEASURES), bounds, sample.column("label").to_numpy(), sample.column("weight").to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score whole texts: ``doc_id``, ``score`` (0 to 1, higher is better) and ``attention`` of each passage.

    Reads ``doc_id`` and ``text`` and ignores other columns; returns a row per
    input row. Null, empty and blank texts are one empty passage.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            x, bounds = passages(part.column("text"))
            found = model.parts(x, bounds)
            attention = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found["attention"].astype(np.float32)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found["score"]), attention], ["doc_id", "score", "attention"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {key}, score double, attention array<float>")


def keep_good(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            yield part.filter(pa.array(model.parts(*passages(part.column("text")))["score"] >= least))

    return docs.mapInArrow(keep, docs.schema)
