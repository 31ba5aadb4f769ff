"""Byte-pair encoding and decoding with a vocabulary whose tokens end words.

All distinct words of a batch are merged at once.  Their symbols lie in one flat
array.  Each round looks up every neighbouring pair in the sorted pair keys of
the vocabulary, and joins each word's pair of the lowest rank.

The vocabulary file is the JSON that the tokenizers library reads, for
lower-cased byte-level BPE with a word-end suffix.  Texts are put in Unicode
form NFC and lower-cased, and white space is dropped.  The file's added tokens
are found in the text as written.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from ledgerhop.llm.shared import tidy
from ledgerhop.llm.words import slices

MOST_KNOWN = 200_000    # distinct words whose tokens a task remembers
SLICE_BYTES = 1 << 20

_NONE = np.int64(1 << 40)


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class WordBpe:
    """A vocabulary as sorted arrays, small enough to travel with each task."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.added = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.tokens = {number: token for token, number in (vocabulary | self.added).items()}
        letters = _byte_letters()
        self.inner = np.array([vocabulary[x] for x in letters])
        self.final = np.array([vocabulary[x + suffix] for x in letters])
        left, right = (np.array([vocabulary[pair[side]] for pair in model["merges"]]) for side in (0, 1))
        joined = np.array([vocabulary[a + b] for a, b in model["merges"]])
        ranks = np.arange(len(joined))
        used = np.full(max(self.tokens) + 1, _NONE)
        np.minimum.at(used, np.concatenate([left, right]), np.concatenate([ranks, ranks]))
        order = np.argsort(left << 32 | right)
        self.pairs, self.ranks, self.joined = (left << 32 | right)[order], ranks[order], joined[order]
        self.repeats = used[joined] > ranks  # no later pair comes before a second merge of the same pair
        self.words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+| ")
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None

    def pieces(self, text: str) -> list[str]:
        """Words and spaces of a text in order, and its added tokens as written."""
        out: list[str] = []
        for part in self.split.split(text) if self.split else [text]:
            if part in self.added:
                out.append(part)
            else:  # a capital sigma becomes the same letter everywhere in a word
                out += self.words.findall(normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words in one array, and the number of tokens of each word (none is empty).

        An added token is one symbol from the start, so nothing joins it.
        """
        raw = [b"." if word in self.added else word.encode() for word in words]
        sizes = np.array([len(x) for x in raw], np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbol, word = self.inner[data], np.repeat(np.arange(len(raw)), sizes)
        ends = np.cumsum(sizes) - 1
        symbol[ends] = self.final[data[ends]]
        whole = [i for i, word in enumerate(words) if word in self.added]
        symbol[ends[whole]] = [self.added[words[i]] for i in whole]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, joined = self.lookup(symbol, word, np.arange(len(symbol)))
        while len(symbol):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            open_ = lowest < _NONE
            hits = np.flatnonzero((rank == lowest) & open_)
            if len(hits):
                index = np.arange(len(hits))
                run = np.maximum.accumulate(np.where(np.append(True, np.diff(hits) != 1), index, 0))
                first = np.append(True, word[hits[1:]] != word[hits[:-1]])
                hits = hits[((index - run) % 2 == 0) & (first | self.repeats[rank[hits]])]
                symbol[hits] = joined[hits]
            done.append((word[~open_], symbol[~open_]))
            stay = open_.copy()
            stay[hits + 1] = False
            changed = (np.cumsum(stay) - 1)[hits]
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            symbol, word, rank, joined = symbol[stay], word[stay], rank[stay], joined[stay]
            rank[changed], joined[changed] = self.lookup(symbol, word, changed)
        word, symbol = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64),) * 2
        return symbol[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(raw))

    def lookup(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined token of the pairs that begin at ``at``."""
        after = np.minimum(at + 1, len(symbol) - 1)
        pair = symbol[at] << 32 | symbol[after]
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        found = (self.pairs[place] == pair) & (after > at) & (word[after] == word[at])
        return np.where(found, self.ranks[place], _NONE), self.joined[place]

    def encoder(self) -> "Encoder":
        return Encoder(self)

    def decode(self, ids: list[int]) -> str:
        """Token strings joined by spaces, as the library does for a vocabulary without a decoder."""
        return " ".join([self.tokens[x] for x in ids])


class Encoder:
    """Encodes batch after batch and remembers the tokens of what it has met between spaces.

    No word crosses a space, and no added token may hold one.
    """

    def __init__(self, model: WordBpe):
        self.model = model
        self.known: dict[str, int] = {}   # what stands between spaces, and its place in sizes
        self.ids, self.sizes, self.uses = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def forget(self) -> None:
        """Keep only the words used most."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:MOST_KNOWN // 2])
        words = list(self.known)
        self.ids, self.sizes, self.uses = self.tokens(kept), self.sizes[kept], self.uses[kept] // 2
        self.known = {words[old]: new for new, old in enumerate(kept.tolist())}

    def tokens(self, word: np.ndarray) -> np.ndarray:
        """Tokens of some known words, one word after the other."""
        begin, size = (np.cumsum(self.sizes) - self.sizes)[word], self.sizes[word]
        ends = np.cumsum(size)
        return self.ids[np.repeat(begin - ends + size, size) + np.arange(size.sum())]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in one array, and where each text's begin and end."""
        if len(self.known) > MOST_KNOWN:
            self.forget()
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        flat = [x for text in parts for x in text]
        new = list(set(flat).difference(self.known))
        pieces = self.model.pieces(" ".join(new))
        space = np.array([x == " " for x in pieces], bool)
        owner = np.cumsum(space)[~space]
        ids, sizes = self.model.merge([x for x in pieces if x != " "])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.sizes = np.concatenate([self.sizes, np.bincount(owner, sizes, len(new)).astype(np.int64)])
        word = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        self.uses = np.bincount(word, minlength=len(self.known)) + np.append(self.uses, np.zeros(len(new), np.int64))
        ends = np.append(0, np.cumsum(self.sizes[word]))
        return self.tokens(word), ends[np.append(0, np.cumsum([len(text) for text in parts], dtype=np.int64))]


def encode_decode(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, the token ``ids`` of each whole text, and the text ``decoded`` from them.

    ``definition`` is the content of the vocabulary file.  One row per row of
    ``docs``; other columns are ignored.  A NULL or empty text has no tokens and
    decodes to an empty text.
    """
    model = WordBpe(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = model.encoder()
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, ends = encoder.encode([x or "" for x in batch["text"].to_pylist()])
            numbers, cuts = ids.tolist(), ends.tolist()
            decoded = [model.decode(numbers[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(decoded, pa.string())],
                ["id", "ids", "decoded"])

    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(tidy(run), f"id {docs.schema[id_column].dataType.simpleString()}, ids array<int>, decoded string"))
