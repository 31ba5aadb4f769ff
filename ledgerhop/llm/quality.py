"""Quality classifier: a factorisation machine over hashed words, structure and metadata.

Every feature has a weight and a short vector; every pair of features counts
with the product of their vectors.  The sum over all pairs takes linear time,
since it is half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerhop.llm.words import slices, text_bytes, words_of

WORD_BITS = 13              # words share 2^13 weights
FACTORS = 4
SAMPLE = 6000               # most labelled texts that the model learns from
EPOCHS, BATCH, STEP, DECAY = 12, 128, 0.1, 1e-5

STRUCTURE = ("always", "length", "capitals", "digits", "signs", "foreign", "lines", "word length", "words that end in signs",
             "words like the one before", "different words", "words of one letter")
_KIND = np.array([1 if 65 <= x <= 90 else 2 if 48 <= x <= 57 else 3 if x in b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~" else
                  4 if x > 127 else 5 if x == 10 else 0 for x in range(256)], np.uint8)


@dataclass
class Features:
    """Non-zero features of several texts, text by text."""

    text: np.ndarray
    index: np.ndarray
    value: np.ndarray
    texts: int


def features(column: pa.Array, metadata: list[pa.Array]) -> Features:
    """Features of each text: its words in proportion, figures on its structure and the given numbers."""
    words, (data, offsets) = words_of(column), text_bytes(column)
    n = len(column)
    kinds = np.bincount(np.repeat(np.arange(n), np.diff(offsets)) * 6 + _KIND[data], minlength=6 * n).reshape(n, 6)
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(words.per_text, 1)
    share = lambda marked: np.bincount(words.text[marked], minlength=n) / count
    pair, times = np.unique(words.text << WORD_BITS | (words.key >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
    text = pair >> WORD_BITS
    length = np.sqrt(np.bincount(text, times.astype(float) ** 2, minlength=n))
    same = np.append(False, (words.key[1:] == words.key[:-1]) & (words.text[1:] == words.text[:-1]))[:len(words.key)]
    dense = [np.ones(n), np.log1p(size) / 10, *(kinds[:, kind] / size * scale for kind, scale in ((1, 1), (2, 5), (3, 5), (4, 1), (5, 5))),
             np.minimum(size / count / 10, 2), share(_KIND[words.last] == 3), share(same), np.bincount(text, minlength=n) / count,
             share(words.length == 1)]
    for numbers in metadata:
        known = np.nan_to_num(numbers.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False), posinf=0, neginf=0)
        dense.append(np.log1p(np.maximum(known, 0)) / 10)
    text = np.concatenate([text, np.tile(np.arange(n), len(dense))])
    index = np.concatenate([pair & ((1 << WORD_BITS) - 1), np.repeat(np.arange(len(dense)) + (1 << WORD_BITS), n)])
    value = np.concatenate([times / length[pair >> WORD_BITS], *dense])
    order = np.argsort(text, kind="stable")
    return Features(text[order], index[order], value[order], n)


class FactorisationMachine:
    """Weights and vectors of all features."""

    def __init__(self, metadata: int = 0):
        size = (1 << WORD_BITS) + len(STRUCTURE) + metadata
        self.weights = np.zeros((size, 1 + FACTORS))  # the weight, then the vector
        self.weights[:, 1:] = np.random.default_rng(0).normal(0, 0.05, (size, FACTORS))

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.weights[x.index] * x.value[:, None]
        starts = np.searchsorted(x.text, np.arange(x.texts))
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(scaled[:, 1:] ** 2, starts)
        return scaled, sums, sums[:, 0] + ((sums[:, 1:] ** 2 - squares).sum(axis=1)) / 2

    def score(self, x: Features) -> np.ndarray:
        """Probability of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[2], -30, 30))) if x.texts else np.zeros(0)

    def fit(self, x: Features, labels: np.ndarray) -> "FactorisationMachine":
        """Learn by gradient steps over small batches, each feature with its own step size."""
        rng, seen = np.random.default_rng(1), np.full(self.weights.shape, 1e-6)
        bounds = np.searchsorted(x.text, np.arange(x.texts + 1))
        for _ in range(EPOCHS):
            order = rng.permutation(x.texts)
            for part in (order[i:i + BATCH] for i in range(0, x.texts, BATCH)):
                rows = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in part])
                some = Features(np.repeat(np.arange(len(part)), np.diff(bounds)[part]), x.index[rows], x.value[rows], len(part))
                scaled, sums, margin = self._sums(some)
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[part]) / len(part)
                slope = np.column_stack([np.ones(len(rows)), sums[some.text, 1:] - scaled[:, 1:]])
                slope *= (error[some.text] * some.value)[:, None]
                by = np.argsort(some.index, kind="stable")
                starts = np.flatnonzero(np.append(True, np.diff(some.index[by]) > 0))
                touched = some.index[by][starts]
                slope = np.add.reduceat(slope[by], starts) + DECAY * self.weights[touched]
                seen[touched] += slope ** 2
                self.weights[touched] -= STEP * slope / np.sqrt(seen[touched])
        return self


def fit(labelled: DataFrame, label: str, text: str = "text", metadata: tuple[str, ...] = (), id_column: str = "doc_id",
        sample: int = SAMPLE) -> FactorisationMachine:
    """Learn from at most ``sample`` rows, those whose ids have the smallest hashes.

    Rows without a label of 0 or 1 are left out.  Without any rows, every text
    scores 0.5 or close to it.
    """
    chosen = (labelled.where(F.col(label).isin(0, 1)).select(F.xxhash64(id_column).alias("place"), F.col(label).cast("int").alias("label"),
                                                             F.col(text).cast("string").alias("text"), *metadata_columns(metadata))
              .orderBy("place", "label", F.xxhash64("text")).limit(sample))
    table = chosen.toArrow().combine_chunks()
    model = FactorisationMachine(len(metadata))
    parts = [features(part["text"], [part[name] for name in part.schema.names[3:]]) for part in slices(table.to_batches(), "text")]
    if not parts:
        return model
    first = np.cumsum([0, *(part.texts for part in parts)])
    return model.fit(Features(np.concatenate([part.text + at for part, at in zip(parts, first)]),
                              np.concatenate([part.index for part in parts]), np.concatenate([part.value for part in parts]),
                              int(first[-1])), table["label"].to_numpy())


def metadata_columns(names: tuple[str, ...]) -> list[Column]:
    return [F.col(name).cast("double").alias(f"metadata_{i}") for i, name in enumerate(names)]


def quality(model: FactorisationMachine, text: str = "text", metadata: tuple[str, ...] = ()) -> Column:
    """Score of each row's whole text, from 0 to 1; higher means that label 1 is likelier.

    A NULL text scores as an empty one, a NULL or non-finite number in
    ``metadata`` as 0.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array, *numbers: pa.Array) -> pa.Array:
        names = ["text", *(f"metadata_{i}" for i in range(len(numbers)))]
        batch = pa.RecordBatch.from_arrays([texts, *numbers], names)
        scores = [model.score(features(part["text"], [part[name] for name in names[1:]])) for part in slices([batch], "text")]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return score(F.col(text).cast("string"), *metadata_columns(metadata))
