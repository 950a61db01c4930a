"""Text classifier with learned subword embeddings.

Words, pairs of neighbouring words and short runs of letters are hashed into
buckets, each with a vector of its own.  A text is the mean of its features' vectors, and a softmax over a
linear layer gives the probability of each class.  Vectors and layer are
trained together by stochastic gradient descent on a bounded sample.

Once trained, the layer can be applied to the vectors instead of to their mean,
so scoring looks up one number per feature and class, whatever the vectors' width.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import carried, column, restored, with_carried
from quarry.llm.words import hash_words, mixed, slices, words_of

#: Labelled texts that a model is trained on at most.
SAMPLE = 6_000
_BUCKETS = 1 << 16
_WIDTH = 16
_EPOCHS = 8
_RATE = 1.0
#: Lengths of the runs within a word, in bytes; a run may take in the space before or after it.
_RUNS = (3, 5)
_BLOCK = 1 << 21
#: Texts whose features are counted at once.
_TOGETHER = 64
_SPACE = 0x20


@dataclass(frozen=True)
class Classifier:
    """Class labels in order, what each bucket adds to their log-odds, and their bias."""

    labels: list
    weights: np.ndarray
    bias: np.ndarray


def draw_labelled(labels: DataFrame, id: str = "doc_id", label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """(id, label) of ``sample`` labelled rows at most, drawn by a hash of the id; NULL labels no text."""
    known = labels.select(column(id).alias("id"), column(label).alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    return known.orderBy(F.xxhash64("id"), "id", "label").limit(sample)


def train_classifier(labelled: DataFrame, text: str = "text", label: str = "label", seed: int = 3) -> Classifier:
    """A classifier of all ``labelled`` texts, which must be a bounded sample (see ``draw_labelled``).

    Whole texts are taken; only their feature counts reach the driver.  A NULL text counts as
    empty and a NULL label is left out.  Without any labelled text the classifier has no labels.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _TOGETHER):
                part = batch.slice(at, _TOGETHER)
                sums = np.zeros((len(part), _BUCKETS), np.float32)
                for texts, buckets in _features(part.column(0)):
                    np.add.at(sums, (texts, buckets), 1)
                held = [np.flatnonzero(own) for own in sums]
                shares = [(own[at] / max(1, own.sum())).tobytes() for own, at in zip(sums, held, strict=True)]
                buckets = [at.astype(np.uint16).tobytes() for at in held]
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())], ["label", "buckets", "shares"])

    rows = labelled.select(column(text).alias("text"), column(label).alias("label")).where("label IS NOT NULL")
    kind = rows.schema["label"].dataType.simpleString()
    found = rows.mapInArrow(count, f"label {kind}, buckets binary, shares binary").collect()
    found.sort(key=lambda r: (r["label"], r["buckets"], r["shares"]))  # the same model whatever order the rows come in
    labels = sorted({r["label"] for r in found})
    texts = [(np.frombuffer(r["buckets"], np.uint16), np.frombuffer(r["shares"], np.float32), labels.index(r["label"])) for r in found]
    return Classifier(labels, *_descend(texts, len(labels), seed))


def _descend(texts: list[tuple[np.ndarray, np.ndarray, int]], classes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (_BUCKETS, _WIDTH)).astype(np.float32) / _WIDTH
    layer, bias = np.zeros((_WIDTH, classes), np.float32), np.zeros(classes, np.float32)
    wanted = np.eye(classes, dtype=np.float32)
    steps = max(1, _EPOCHS * len(texts))
    order = (i for _ in range(_EPOCHS) for i in random.permutation(len(texts)).tolist())
    for step, i in enumerate(order):
        buckets, shares, label = texts[i]
        rate = np.float32(_RATE * (1 - step / steps))
        mean = shares @ vectors[buckets]
        wrong = _softmax(mean @ layer + bias) - wanted[label]
        back = layer @ wrong
        layer -= rate * np.outer(mean, wrong)
        bias -= rate * np.float32(0.05) * wrong
        vectors[buckets] -= rate * np.outer(shares, back) * len(buckets) ** 0.5
    return vectors @ layer, bias


def classify(docs: DataFrame, model: Classifier, positive, text: str = "text", score: str = "score") -> DataFrame:
    """The documents with ``score``: the probability of the class ``positive``, from 0 to 1.

    Whole texts are taken.  A text without words, or NULL, gets what the classes' frequencies
    say.  If the model knows one class only, the score is 1 for it and 0 for any other; if none,
    0.5.  A column named like the score is replaced.
    """
    known = model.labels.index(positive) if positive in model.labels else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value.weights, shared.value.bias
        for batch in batches:
            for part in slices(batch, 1):
                if known is None:
                    scores = np.full(len(part), 0.0 if model_labels else 0.5)
                else:
                    sums, times = np.zeros((len(part), len(bias))), np.zeros(len(part))
                    for texts, buckets in _features(part.column(1)):
                        times += np.bincount(texts, minlength=len(part))
                        for k in range(len(bias)):
                            sums[:, k] += np.bincount(texts, weights[buckets, k], len(part))
                    scores = _softmax(sums / np.maximum(times, 1)[:, None] + bias)[:, known]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], ["carried", "text", "score"])

    model_labels = bool(model.labels)
    rows = carried(docs, text)
    out = rows.mapInArrow(predict, with_carried(rows, "text string, score double")).withColumnRenamed("score", score)
    return restored(out, docs.columns, text, [score])


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bucket of every feature with the number of its text, in bounded pieces."""
    words = words_of(texts)
    owners = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    hashes = hash_words(words)
    yield owners, _bucket(hashes)
    # Neighbours by the difference of their hashes: a word next to itself is the same feature whatever the word.
    together = owners[1:] == owners[:-1]
    yield owners[1:][together], _bucket((hashes[1:] ^ hashes[:-1])[together])
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.starts] += 1
    edges[words.ends] -= 1
    blank = np.cumsum(edges[:-1], dtype=np.int8) == 0
    data = np.where(blank, np.uint8(_SPACE), words.data)
    for run in _RUNS:
        for at in range(0, len(data) - run + 1, _BLOCK):
            piece, gaps = data[at : at + _BLOCK + run - 1], blank[at : at + _BLOCK + run - 1]
            n = len(piece) - run + 1
            codes, whole = np.full(n, run, np.uint64), np.ones(n, bool)
            for k in range(run):
                codes = codes << np.uint64(8) | piece[k : k + n]
                if 0 < k < run - 1:
                    whole &= ~gaps[k : k + n]
            first = np.flatnonzero(whole)
            own = np.searchsorted(words.texts, first + at, "right") - 1
            inside = first + at + run <= words.texts[own + 1]
            yield own[inside], _bucket(codes[first[inside]])


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (mixed(hashes) & np.uint64(_BUCKETS - 1)).astype(np.int64)


def _softmax(odds: np.ndarray) -> np.ndarray:
    grown = np.exp(odds - odds.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)
