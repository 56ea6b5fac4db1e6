"""A convolutional classifier for toxic texts, trained and applied with numpy.

A word's embedding is the sum of the embeddings of its hash and of the hashes
of its first letters, so unseen forms of a known word count too. Filters of
several widths slide over the words of a text; the largest value of each filter
goes into a logistic unit. Embeddings start from how much more often a feature
occurs in toxic texts, and are trained from there. Thresholds are calibrated for
each language, which is read off the text's own function words.

All labelled texts take part. Tasks count features and train on their own texts;
after each pass over the texts their changes are averaged into one model.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import LONG_SLICE_BYTES, SLICE_BYTES, Words, row_slices, stored
from vitrine.llm.functionwords import FUNCTION_WORDS
from vitrine.session import ship_package

SLOTS = 1 << 17
SIZE = 8
PREFIXES = (None, 4, 5)
WIDTHS, FILTERS = (1, 2, 3), 4
THRESHOLD = 0.7
PASSES = 4
TASK_TEXTS = 5000  # about so many texts train one copy of the model before the copies are averaged
STEPS = 256  # places per unit at which thresholds are tried

#: Bytes that separate words: all of ASCII but letters and digits.
SEPARATORS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def logit(p: float) -> float:
    return float(np.log(p / (1 - p)))


def language_slots() -> np.ndarray:
    """For the slot of each function word the number of its language, else 0; words of two languages count for neither."""
    out = np.zeros(SLOTS, np.uint8)
    for number, words in enumerate(FUNCTION_WORDS.values(), 1):
        shared = {w for other in FUNCTION_WORDS.values() if other is not words for w in other}
        found = Words(pa.array([" ".join(w for w in words if w not in shared)]), SEPARATORS)
        out[found.hashes() % np.uint64(SLOTS)] = number
    return out


class Texts:
    """Word features of a batch: ``slots`` has a row per word, ``bounds`` the first word of each text."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, SEPARATORS)
        self.bounds = words.bounds
        self.of = words.texts
        self.slots = np.stack([words.hashes(n) % np.uint64(SLOTS) for n in PREFIXES], 1).astype(np.int32)

    def languages(self, table: np.ndarray) -> np.ndarray:
        """The language with most function words in each text, or 0."""
        found = table[self.slots[:, 0]]
        kinds, n = len(FUNCTION_WORDS) + 1, len(self.bounds) - 1
        counts = np.bincount(self.of * kinds + found, minlength=n * kinds).reshape(n, kinds)
        counts[:, 0] = 0
        return counts.argmax(1)


def shifted(values: np.ndarray, by: int, bounds: np.ndarray) -> np.ndarray:
    """Each word's successor ``by`` places on; zero past the end of its text."""
    out = np.zeros_like(values)
    out[:len(values) - by] = values[by:]
    sizes = np.diff(bounds)
    for k in range(1, by + 1):
        out[bounds[1:][sizes >= k] - k] = 0
    return out


class ToxicityModel:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.embeddings = rng.normal(0, 0.01, (SLOTS, SIZE)).astype(np.float32)
        self.filters = {w: rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
        for w in WIDTHS:
            self.filters[w][:, 0, 0] += 1 / w
        self.out = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
        self.out[::FILTERS] = 1 / len(WIDTHS)
        self.bias = np.float32(-2)
        self.offsets = np.zeros(len(FUNCTION_WORDS) + 1)
        self.language_table = language_slots()

    def pooled(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The largest value of each filter in each text with words, and all values of all filters."""
        words = sum(self.embeddings[texts.slots[:, k]] for k in range(len(PREFIXES)))
        values = np.hstack([sum(shifted(words @ self.filters[w][k], k, texts.bounds) if k else words @ self.filters[w][0]
                                for k in range(w)) for w in WIDTHS])
        starts = texts.bounds[:-1][np.diff(texts.bounds) > 0]
        return np.maximum.reduceat(values, starts, axis=0), values

    def logits(self, texts: Texts) -> np.ndarray:
        """One value per text, before calibration; texts without words give minus 10."""
        out = np.full(len(texts.bounds) - 1, -10.0)
        filled = np.diff(texts.bounds) > 0
        if filled.any():
            out[filled] = np.maximum(self.pooled(texts)[0], 0) @ self.out + self.bias
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1; 0.7 is the calibrated threshold of the text's language."""
        batch = Texts(texts)
        values = self.logits(batch) - self.offsets[batch.languages(self.language_table)] + logit(THRESHOLD)
        return 1 / (1 + np.exp(-np.clip(values, -30, 30)))

    def parameters(self) -> np.ndarray:
        """All trained values in rows of ``SIZE``: the embeddings, then everything else, filled up with zeros."""
        rest = np.concatenate([*[self.filters[w].ravel() for w in WIDTHS], self.out, [self.bias]])
        return np.vstack([self.embeddings, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)]).astype(np.float32)

    def set_parameters(self, values: np.ndarray) -> None:
        self.embeddings, rest = values[:SLOTS].copy(), values[SLOTS:].ravel()
        for w in WIDTHS:
            size = self.filters[w].size
            self.filters[w], rest = rest[:size].reshape(self.filters[w].shape).copy(), rest[size:]
        self.out, self.bias = rest[:len(self.out)].copy(), rest[len(self.out)]

    def start_from(self, counts: np.ndarray, texts: np.ndarray, doubt: float = 1.3) -> None:
        """Set the first dimension to how much likelier each feature is in toxic texts.

        ``counts`` has the toxic and the clean texts with each feature, ``texts`` those of
        all. The value is the log odds ratio less ``doubt`` standard errors, at least 0, so a
        feature seen once or twice says nothing.
        """
        counts = counts + 0.5
        odds = np.log(counts[0] / counts[1]) - np.log(texts[0] / texts[1])
        self.embeddings[:, 0] = np.maximum(0, odds - doubt * np.sqrt(1 / counts[0] + 1 / counts[1]))

    def train(self, texts: pa.Array, toxic: np.ndarray, weights: np.ndarray, order: np.random.Generator, rate: float = 0.05) -> None:
        """One pass of gradient steps on small batches, with the logistic loss; ``weights`` are those of clean and toxic texts."""
        for rows in np.array_split(order.permutation(len(texts)), max(1, len(texts) // 64)):
            self._step(Texts(texts.take(pa.array(rows))), toxic[rows], weights[toxic[rows].astype(int)], rate)

    def _step(self, texts: Texts, toxic: np.ndarray, weight: np.ndarray, rate: float) -> None:
        filled = np.flatnonzero(np.diff(texts.bounds) > 0)
        if not len(filled):
            return
        most, values = self.pooled(texts)
        active = np.maximum(most, 0)
        error = (1 / (1 + np.exp(-(active @ self.out + self.bias))) - toxic[filled]) * weight[filled] / len(filled)
        back = np.outer(error, self.out) * (most > 0)
        self.out -= rate * (error @ active)
        self.bias -= rate * error.sum()
        # only the word where a filter is largest takes part in its gradient
        at_most = values == np.repeat(most, np.diff(texts.bounds)[filled], axis=0)
        starts = texts.bounds[:-1][filled]
        for column in range(values.shape[1]):
            width, f = WIDTHS[column // FILTERS], column % FILTERS
            hits = np.flatnonzero(at_most[:, column])
            first = hits[np.searchsorted(hits, starts)]
            for k in range(width):
                ok = first + k < texts.bounds[1:][filled]
                slots, grad = texts.slots[(first + k)[ok]], back[ok, column]
                words = self.embeddings[slots].sum(1)
                for part in slots.T:
                    np.add.at(self.embeddings, part, -rate * np.outer(grad, self.filters[width][k, :, f]))
                self.filters[width][k, :, f] -= rate * (grad @ words)

    def calibrate(self, found: pa.Table, toxic_share: float = 0.1) -> None:
        """For each language the threshold with the best F1 score, at the given share of toxic texts.

        ``found`` has the number of ``toxic`` and ``clean`` texts for each ``language`` and ``place``,
        their value in steps of 1 / ``STEPS``. The middle of the best stretch is taken. Languages with
        fewer than 20 toxic or clean texts use the threshold of all texts together.
        """
        language, place, toxic, clean = (found.column(c).to_numpy() for c in ("language", "place", "toxic", "clean"))

        def best(rows: np.ndarray) -> float:
            places, at = np.unique(place[rows], return_inverse=True)
            hits = np.bincount(at, toxic[rows]) * toxic_share / max(1, toxic.sum())
            others = np.bincount(at, clean[rows]) * (1 - toxic_share) / max(1, clean.sum())
            hit = np.cumsum(hits[::-1])[::-1]
            first = int((2 * hit / (hit[0] + np.cumsum((hits + others)[::-1])[::-1])).argmax())
            below = places[first - 1] + 1 if first else places[first]
            return float(places[first] + below) / 2 / STEPS

        self.offsets[:] = best(np.arange(len(place)))
        for number in set(language.tolist()):
            rows = np.flatnonzero(language == number)
            if min(toxic[rows].sum(), clean[rows].sum()) >= 20:
                self.offsets[number] = best(rows)


def smallest_runs(texts: pa.Array) -> np.ndarray:
    """The smallest hash of three successive words in each text, which near copies mostly share; 0 for shorter texts."""
    words = Words(texts, SEPARATORS)
    h, out = words.hashes(), np.zeros(len(texts), np.uint64)
    long = np.flatnonzero(words.counts > 2)
    if len(long):
        runs = np.append(h[:-2] * np.uint64(3) + h[1:-1] * np.uint64(5) + h[2:], ~np.uint64(0))
        ends = np.stack([words.bounds[long], words.bounds[long + 1] - 2], 1).ravel()
        out[long] = np.minimum.reduceat(runs, ends)[::2]
    return out


def labelled_slices(batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Texts of bounded size together, and which of them are toxic."""
    for batch in batches:
        for rows in row_slices(batch, "text", max_bytes):
            yield rows.column("text"), rows.column("toxic").to_numpy(zero_copy_only=False).astype(bool)


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of every labelled text.

    Labels grow with the texts, so they are never broadcast: each text is shuffled once at
    every size, and the disk that takes stays in proportion to the texts.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
    return texts.join(known.hint("merge"), "doc_id").select("text", "toxic")


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic, held`` of every labelled text; ``held`` marks the fifth that only calibrates, near copies together."""
    def divide(batches):
        for batch in batches:
            for rows in row_slices(batch, "text"):
                held = smallest_runs(rows.column("text")) % np.uint64(5) == 1
                yield pa.RecordBatch.from_arrays([rows.column("text"), rows.column("toxic"), pa.array(held)], names=["text", "toxic", "held"])

    return stored(with_labels(docs, labels).mapInArrow(divide, "text string, toxic boolean, held boolean"), "labelled-texts")


def count_features(texts: DataFrame) -> np.ndarray:
    """In how many toxic and how many clean texts each feature occurs."""
    def count(batches):
        counts = np.zeros((2, SLOTS), np.int64)
        for some, toxic in labelled_slices(batches):
            words = Texts(some)
            for column in words.slots.T:
                text, slot = np.divmod(np.unique(words.of * SLOTS + column), SLOTS)
                for side, chosen in enumerate((toxic, ~toxic)):
                    counts[side] += np.bincount(slot[chosen[text]], minlength=SLOTS)
        slots = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_pydict({"slot": slots, "toxic": counts[0, slots], "clean": counts[1, slots]})

    found = texts.mapInArrow(count, "slot long, toxic long, clean long").groupBy("slot").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow()  # at most SLOTS rows
    out = np.zeros((2, SLOTS))
    out[:, found.column("slot").to_numpy()] = [found.column(c).to_numpy() for c in ("toxic", "clean")]
    return out


def train_once(model: ToxicityModel, texts: DataFrame, weights: np.ndarray, turn: int) -> None:
    """One pass over ``texts``: every task trains a copy of the model, and each value moves by the mean of the changes made to it."""
    columns = [f"v{i}" for i in range(SIZE)]

    def improve(batches):
        own, order = deepcopy(model), np.random.default_rng(turn)
        for some, toxic in labelled_slices(batches, LONG_SLICE_BYTES):  # the texts that are shuffled together
            own.train(some, toxic, weights, order)
        change = own.parameters() - model.parameters()
        rows = np.flatnonzero(change.any(1))
        yield pa.RecordBatch.from_pydict({"row": rows, **{c: change[rows, i] for i, c in enumerate(columns)}})

    found = texts.mapInArrow(improve, "row long, " + ", ".join(f"{c} float" for c in columns)).groupBy("row").agg(
        *[F.avg(c).cast("float").alias(c) for c in columns]).toArrow()  # at most one row per row of the parameters
    values = model.parameters()
    values[found.column("row").to_numpy()] += np.stack([found.column(c).to_numpy() for c in columns], 1)
    model.set_parameters(values)


def count_values(model: ToxicityModel, texts: DataFrame) -> pa.Table:
    """How many toxic and clean texts of each language the model gives each value, in steps of 1 / ``STEPS``."""
    def place(batches):
        for some, toxic in labelled_slices(batches):
            words = Texts(some)
            places = np.floor(np.clip(model.logits(words), -30, 30) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"language": words.languages(model.language_table), "place": places, "is_toxic": toxic})

    return texts.mapInArrow(place, "language long, place long, is_toxic boolean").groupBy("language", "place").agg(
        F.count_if("is_toxic").alias("toxic"), F.count_if(~F.col("is_toxic")).alias("clean")).toArrow()


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from every text of ``doc_id, text`` that ``doc_id, toxic`` (0 or 1) labels.

    Four fifths train the classifier, the rest calibrates its thresholds; if that
    rest lacks a label, all texts do both. Rows with nulls teach nothing; a document
    labelled twice counts as toxic if any label says so. Without both labels there is no model.
    """
    ship_package(docs.sparkSession)
    texts = labelled_texts(docs, labels)
    sizes = {(r.held, r.toxic): r["count"] for r in texts.groupBy("held", "toxic").count().collect()}
    learn, check = texts.where("not held"), texts.where("held")
    if not all((held, toxic) in sizes for held in (False, True) for toxic in (False, True)):
        learn = check = texts
        sizes = {(False, toxic): sizes.get((False, toxic), 0) + sizes.get((True, toxic), 0) for toxic in (False, True)}
    toxic, clean = sizes[False, True], sizes[False, False]
    if not toxic or not clean:
        return None
    model = ToxicityModel()
    model.start_from(count_features(learn), np.array([toxic, clean]))
    # both labels weigh the same
    weights = (toxic + clean) / 2 / np.array([clean, toxic])
    learn = learn.coalesce(-(-(toxic + clean) // TASK_TEXTS))
    for turn in range(PASSES):
        train_once(model, learn, weights, turn)
    model.calibrate(count_values(model, check))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on), from the whole text alone.

    Null and empty texts, and all texts without a model, get a score near 0 or
    0. Columns of those two names are replaced; all others, and repeated rows,
    stay.
    """
    ship_package(docs.sparkSession)
    kept = docs.drop("score", "predicted")

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(rows.column(0)) for rows in
                 row_slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text")]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    value = score(F.col("text").cast("string")) if model else F.lit(0.0)
    return kept.withColumn("score", value).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
