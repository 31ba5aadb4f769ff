"""Groups of words that are spelt alike, such as a word and its common misspellings.

Two words are near if one edit (a letter inserted, deleted or replaced) leads from
one to the other.  All edits of each word are looked up in Bloom filters of the
vocabulary, one filter per word length.  A filter is a row of 64-bit blocks, and a
word sets a few bits of one block.  Only edits that a filter knows are written out
and joined with the vocabulary, which removes those that it knows by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerhop.llm.shared import settled, spread
from ledgerhop.llm.words import scramble

LONGEST = 30            # words of at least this length share a filter
BITS_PER_WORD = 32
MOST_BLOCKS = 1 << 23   # all filters together take at most 64 MB; fuller ones only let more edits through to the join
EDITS_AT_ONCE = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

VOCABULARY = "word string, n long"


def letter_runs(text: Column) -> Column:
    """All runs of Latin letters in a text, A to Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _CAPITALS.lower())
    return F.regexp_extract_all(lowered, F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))


def vocabulary(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Distinct words of the column ``word`` that are long and frequent enough, each with its count ``n``."""
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


class Letters:
    """The letters of some words in one array, and the words' keys: polynomials of their letters."""

    def __init__(self, words: list[str]):
        self.letter = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.begin = np.cumsum(self.length) - self.length
        self.word = np.repeat(np.arange(len(words)), self.length)
        self.place = np.arange(len(self.letter)) - self.begin[self.word]
        longest = int(self.length.max(initial=0))
        self.power = np.multiply.accumulate(np.full(longest + 1, _BASE))[self.place]
        self.before = np.append(np.uint64(0), np.cumsum(self.letter * self.power))   # sum over all letters up to here
        self.key = self.before[self.begin + self.length] - self.before[self.begin]

    def replaced(self, at: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Keys after each of ``letters`` (columns) takes the place of the letter at each place (rows)."""
        return (self.key[self.word[at]] - self.letter[at] * self.power[at])[:, None] + self.power[at][:, None] * letters

    def deleted(self, at: np.ndarray) -> np.ndarray:
        """Keys without the letter at each place."""
        word = self.word[at]
        end = self.begin[word] + self.length[word]
        return self.before[at] - self.before[self.begin[word]] + (self.before[end] - self.before[at + 1]) * _INVERSE


def _marks(key: np.ndarray, blocks: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each key in a filter of so many ``blocks``, and the five bits that stand for the key in it."""
    key = scramble(key)
    bits = np.zeros(key.shape, np.uint64)
    for turn in range(5):
        bits |= np.uint64(1) << (key >> np.uint64(6 * turn) & np.uint64(63))
    return ((key >> np.uint64(32)) * np.asarray(blocks, np.uint64) >> np.uint64(32)).astype(np.int64), bits


class Filters:
    """Bloom filters by word length, back to back in one array."""

    def __init__(self, words_by_length: dict[int, int]):
        share = min(BITS_PER_WORD / 64, MOST_BLOCKS / max(1, sum(words_by_length.values())))
        self.blocks = np.zeros(LONGEST + 1, np.int64)
        for length, words in words_by_length.items():
            self.blocks[length] = max(1, int(words * share))
        self.begin = np.cumsum(self.blocks) - self.blocks
        self.bits = np.zeros(int(self.blocks.sum()), np.uint64)

    def places(self, key: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of each key of a word of the given length."""
        length = np.minimum(length, LONGEST)
        block, bits = _marks(key, self.blocks[length])
        return self.begin[length] + block, bits

    def know(self, key: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether words with these keys may be in the vocabulary."""
        if not len(self.bits):
            return np.zeros(key.shape, bool)
        block, bits = self.places(key, length)
        known = self.blocks[np.minimum(length, LONGEST)] > 0
        return known & (self.bits[np.minimum(block, len(self.bits) - 1)] & bits == bits)


def filters(words: DataFrame) -> Filters:
    """Filters that know every ``word``.  Tasks mark blocks, Spark merges the marks, and the driver gets one row per block."""
    length = F.least(F.length("word"), F.lit(LONGEST))
    empty = Filters({row[0]: row[1] for row in words.groupBy(length).count().collect()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = Letters(batch["word"].to_pylist())
            block, bits = empty.places(letters.key, letters.length)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    marked = words.select("word").mapInArrow(run, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    empty.bits[marked["block"].to_numpy()] = marked["bits"].to_numpy().view(np.uint64)
    return empty


def _edits(letters: Letters, known: Filters, alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``letters`` and the letter to put there (0: none) wherever that may give a known word.

    A pair of words needs one edit only: from the longer word to the shorter, or
    from the smaller letter to the larger.
    """
    step = max(1, EDITS_AT_ONCE // max(1, len(alphabet)))
    for first in range(0, len(letters.letter), step):
        at = np.arange(first, min(first + step, len(letters.letter)))
        row, column = np.nonzero(alphabet > letters.letter[at][:, None])
        hit = known.know(letters.replaced(at, alphabet)[row, column], letters.length[letters.word[at]][row])
        yield at[row[hit]], alphabet[column[hit]]
        # Of a run of equal letters, any one gives the same word.
        at = at[(letters.place[at] == 0) | (letters.letter[at] != letters.letter[at - 1])]
        at = at[known.know(letters.deleted(at), letters.length[letters.word[at]] - 1)]
        yield at, np.zeros(len(at), np.uint64)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of near words in a vocabulary (word, n): ``word``, ``n``, ``other``, ``other_n``, each pair both ways."""
    session = words.sparkSession
    alphabet = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("x")).distinct().select(F.collect_list("x")).first()[0]
    codes = np.array(sorted(ord(x) for x in alphabet if x), np.uint64)
    shared = session.sparkContext.broadcast(filters(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["word"].to_pylist()
            letters = Letters(texts)
            for at, letter in _edits(letters, shared.value, codes):
                word, place = letters.word[at], letters.place[at].tolist()
                edited = [texts[w][:p] + (chr(x) if x else "") + texts[w][p + 1:] for w, p, x in zip(word.tolist(), place, letter.tolist())]
                chosen = batch.take(pa.array(word))
                yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(edited, pa.string())], ["word", "n", "other"])

    dealt = spread(words.select("word", "n"))
    pairs = (dealt.mapInArrow(run, f"{VOCABULARY}, other string")
             .join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
             .select("word", "n", "other", "other_n"))
    pairs = settled(pairs)
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with ``root``, the last word that a chain of forms leads to.

    Every turn doubles the part of each chain that is behind it.
    """
    found = settled(forms.select("word", "form", F.col("form").alias("root")))
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = settled(found.join(onward, "root", "left").select("word", "form", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")))
        found = moved.drop("open")
        if moved.where("open").isEmpty():
            return found


def variants(words: DataFrame, times: int = 2) -> DataFrame:
    """What each word of a vocabulary (word, n; see :func:`vocabulary`) is a variant of.

    ``form`` is the most frequent near word (among equals, the first in the order of
    code points) if it occurs at least ``times`` as often, else NULL; ``root`` is the
    last word that forms lead to.  ``n_near`` counts the near words, and ``form_n`` is
    the count of the form.  One row per word.  ``times`` must be more than 1, or forms
    could lead in circles.
    """
    if times <= 1:
        raise ValueError("times must be more than 1")
    words = settled(words.where("word IS NOT NULL").select("word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    enough = -F.col("best.rank") >= times * F.col("n")
    near = settled(near.select("word", "n_near", F.when(enough, F.col("best.other")).alias("form"), F.when(enough, -F.col("best.rank")).alias("form_n")))
    roots = _with_roots(near.where("form IS NOT NULL").select("word", "form")).select("word", "root")
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
