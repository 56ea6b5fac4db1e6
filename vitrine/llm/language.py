"""Language identification in two steps: the language family, then the language within it.

Both steps are one-versus-one linear support vector machines over hashed byte
n-grams. Closely related languages are only ever told apart by machines trained
on them alone.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import LOWER, row_slices, sums_by_text, utf8_buffer
from vitrine.llm.samples import bounded_sample
from vitrine.session import ship_package

UNKNOWN = "und"
SLOTS = 1 << 13
GRAMS = (2, 3, 4)

#: ISO 639-1 codes by family; a language listed nowhere is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi".split(),
    "romance": "fr es it pt ro ca gl oc".split(),
    "slavic": "ru uk be pl cs sk bg sr hr sl mk bs".split(),
    "uralic": "fi et hu".split(),
    "turkic": "tr az kk uz ky tk".split(),
    "indic": "hi bn mr gu pa ne ur".split(),
}

#: Everything in ASCII that is no letter reads as a space.
LETTERS = LOWER.copy()
LETTERS[[c for c in range(128) if not chr(c).isalpha()]] = 32


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def gram_slots(texts: pa.Array):
    """For each n-gram length: the slot of the n-gram at every byte, whether it lies in one text, and text offsets."""
    raw, offsets = utf8_buffer(texts)
    data = LETTERS[raw].astype(np.uint32)
    sizes = np.diff(offsets)
    for n in GRAMS:
        value = data * np.uint32(1)
        for k in range(1, n):
            value[:-k or None] = value[:-k or None] * np.uint32(0x01000193) + data[k:]
        slots = (value * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)
        inside = np.ones(len(data), bool)
        for k in range(1, n):
            inside[offsets[1:][sizes >= k] - k] = False
        yield slots, inside, offsets


def frequencies(texts: list[str]) -> np.ndarray:
    """The share of each slot among a text's n-grams; one row per text."""
    out = np.zeros((len(texts), SLOTS), np.float32)
    for row, text in zip(out, texts):
        for slots, inside, _ in gram_slots(pa.array([text])):
            row += np.bincount(slots[inside], minlength=SLOTS)
    out /= np.maximum(out.sum(1, keepdims=True), 1)
    return out


def train_machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, passes: int = 12) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by dual coordinate descent; the last one is the bias."""
    weights, alpha = np.zeros(x.shape[1] + 1, np.float32), np.zeros(len(x))
    norms = np.einsum("ij,ij->i", x, x) + 1 + 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            change = max(-alpha[i], (1 - y[i] * (x[i] @ weights[:-1] + weights[-1]) - 0.5 * alpha[i] / cost) / norms[i])
            alpha[i] += change
            weights[:-1] += np.float32(change * y[i]) * x[i]
            weights[-1] += change * y[i]
    return weights


class LanguageModel:
    """Trained machines: ``groups`` lists the classes that compete, ``pairs`` the machine of each pair."""

    def __init__(self, texts: list[str], languages: list[str]):
        x, languages = frequencies(texts), np.array(languages)
        scale = 1 / np.sqrt(x.mean(0) + 1e-5) if len(x) else np.ones(SLOTS, np.float32)
        x *= scale.astype(np.float32)
        families = np.array([family(name) for name in languages])
        self.families = sorted(set(families))
        self.members = {f: sorted(set(languages[families == f])) for f in self.families}
        columns, self.pairs = [], {}
        for labels, classes in [(families, self.families)] + [(languages, self.members[f]) for f in self.families]:
            for a, b in combinations(classes, 2):
                rows = (labels == a) | (labels == b)
                self.pairs[a, b] = len(columns)
                columns.append(train_machine(x[rows], np.where(labels[rows] == a, 1.0, -1.0)))
        table = np.array(columns, np.float32).reshape(len(columns), SLOTS + 1)
        self.weights, self.bias = np.ascontiguousarray((table[:, :-1] * scale).T.astype(np.float32)), table[:, -1]

    def _winners(self, classes: list[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class that wins most of its pairs, and its smallest margin; equal wins go to the larger margins."""
        votes, least = np.zeros((len(margins), len(classes))), np.full((len(margins), len(classes)), 4.0)
        for i, j in combinations(range(len(classes)), 2):
            m = margins[:, self.pairs[classes[i], classes[j]]]
            for k, own in ((i, m), (j, -m)):
                votes[:, k] += (own > 0) + 0.01 * np.tanh(own)
                least[:, k] = np.minimum(least[:, k], own)
        best = votes.argmax(1)
        return best, least[np.arange(len(best)), best]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language of every text and a score from 0 to 1."""
        if not self.families:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        total, count = np.zeros((len(texts), len(self.bias))), np.zeros(len(texts))
        for slots, inside, offsets in gram_slots(texts):
            total += sums_by_text(self.weights[slots] * inside[:, None], offsets)
            count += sums_by_text(inside, offsets)
        margins = total / np.maximum(count, 1)[:, None] + self.bias
        found, first = self._winners(self.families, margins)
        out, score = np.empty(len(texts), object), 1 / (1 + np.exp(-2 * np.clip(first, -15, 15)))
        for i, name in enumerate(self.families):
            rows = np.flatnonzero(found == i)
            best, second = self._winners(self.members[name], margins[rows])
            out[rows] = np.array(self.members[name], object)[best]
            score[rows] *= 1 / (1 + np.exp(-2 * np.clip(second, -15, 15)))
        return out, score


def train_languages(labelled: DataFrame, per_language: int = 600, max_chars: int = 20_000) -> LanguageModel:
    """Learn from a bounded sample of ``doc_id, text, lang``.

    Takes about ``per_language`` texts of every language, none longer than
    ``max_chars``; rows without a text or a language teach nothing. A table
    without labelled rows gives a model that knows no language.
    """
    rows = labelled.where("text is not null and lang is not null").where(F.length("text") <= max_chars)
    rows = bounded_sample(rows.select("doc_id", "text", "lang"), "lang", per_language, "doc_id", "text").collect()
    rows = sorted({(r.text, r.lang) for r in rows})
    return LanguageModel([r[0] for r in rows], [r[1] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole text alone.

    A null text, or one without any letter, is ``und`` with score 0. Columns of
    those two names are replaced; all others, and repeated rows, stay.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop("lang_pred", "score")

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [model.predict(rows.column(0)) for rows in
                 row_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text")]
        names, scores = zip(*parts) if parts else ([[]], [[]])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(names), pa.string()),
                                           pa.array(np.concatenate(scores), pa.float64())], ["lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = kept.withColumn("_found", predict(F.col("text").cast("string")))
    return found.select(*[F.col(f"`{c}`") for c in kept.columns],
                        F.when(lettered, F.col("_found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(lettered, F.col("_found.score")).otherwise(0.0).alias("score"))
