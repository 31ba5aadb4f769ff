"""Language model: hashed maximum entropy with a class-factored softmax.

A text is its words and one end.  The probability of a token given the two
before it is a product of softmaxes.  First comes the token's class (how it
ends), then its slot in the class: one of the class's most frequent words, or the
slot of all others.  Those are dealt into groups, and three last softmaxes
find the word in its group.  All use hashed features: the word before, the word
before that (a skip), and both (an n-gram).

Every task holds the weights down to the choice of a group.  The rest, which is
most of the model, is partitioned by group: each group's tokens meet in one
task, which learns the group's own weights and scores with them.  Groups and
weights grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from ledgerhop.llm.shared import settled
from ledgerhop.llm.words import scramble, slices, words_of

CLASSES = SLOTS = 32
BITS = 5                                   # of a key that name a class, and that name each further choice
GROUP_WORDS = 1 << 14                      # most words in a group, on average
HEAD = 1 << 18                             # most frequent words, among which those with a slot are found
ROUNDS = 2                                 # parts of the corpus; the tasks' weights are averaged after each
BLOCK, STEP = 1 << 14, 0.15                # tokens in a gradient step, and its size
CACHED = 1 << 11                           # tokens whose softmaxes are computed together
RARE = 8                                   # tokens with the same weights up to which they are added one by one
STEEPEST = 80                              # bound of a softmax's exponents
HELD_COUNTS = 1 << 20                      # distinct words counted in a task before they are passed on
HELD_EVENTS = 1 << 20                      # tokens without a slot that a task holds before they are passed on
BLOCKS = 16                                # pieces in which weights travel
SLICE_BYTES = 2 << 20                      # text handled at once, enough for several gradient steps
WORD_BYTES = 1 << 17                       # text split into words at once, few enough for a processor's cache

_END = np.uint64(31)                       # key of the end of a text; also stands before its first word
_ENDING = np.array([x - 97 if 97 <= x <= 122 else x - 65 if 65 <= x <= 90 else 26 if 48 <= x <= 57 else 27 if x == 46 else
                    28 if x == 44 else 29 if x < 128 else 30 for x in range(256)], np.uint64)
_SALTS = np.array([0xA24BAED4963EE407, 0x9FB21C651E98DF25, 0xD6E8FEB86659FD93], np.uint64)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Key and text index of every token.  The low five bits of a key are the token's class."""
    parts, before = [], 0
    for part in slices(iter([pa.RecordBatch.from_arrays([column], ["text"])]), "text", WORD_BYTES):
        key, text = _tokens(part["text"])
        parts.append((key, text + before))
        before += len(part)
    return tuple(np.concatenate(x) for x in zip((np.zeros(0, np.uint64), np.zeros(0, np.int64)), *parts))


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = words_of(column)
    ends = np.cumsum(words.per_text + 1) - 1
    key, text = np.full(len(words.key) + len(ends), _END), np.repeat(np.arange(len(ends)), words.per_text + 1)
    key[np.delete(np.arange(len(key)), ends)] = words.key & ~np.uint64(CLASSES - 1) | _ENDING[words.last]
    return key, text


def contexts(key: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The hashes of the three features of each token, one row per feature."""
    before = np.full((2, len(key)), _END)
    for back in (1, 2):
        same = text[back:] == text[:-back]
        before[back - 1, back:][same] = key[:-back][same]
    return scramble(np.stack([before[0] ^ _SALTS[0], before[1] ^ _SALTS[1], before[0] * _SALTS[2] ^ scramble(before[1])]))


@dataclass
class Softmaxes:
    """Softmaxes (nodes) of equal width that share one table of feature weights."""

    constants: np.ndarray   # a row for each node
    table: np.ndarray       # a row for each hash value; their number is a power of two

    @classmethod
    def of_counts(cls, counts: np.ndarray, rows: float) -> Softmaxes:
        """Softmaxes that follow ``counts`` until they learn, with at least ``rows`` rows of weights."""
        counts = np.maximum(counts, 1e-9)
        return cls(np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
                   np.zeros((1 << int(np.ceil(np.log2(max(rows, 2)))), counts.shape[1]), np.float32))

    def rows(self, hashes: np.ndarray, node: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (node.astype(np.uint64) + np.uint64(1)) * _SALTS[1]) * _SALTS[2]
        return (mixed >> np.uint64(65 - len(self.table).bit_length())).astype(np.int64)

    def exponentials(self, rows: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each choice weighs, a row for each token, and the sum of each row."""
        found = self.constants.take(node, axis=0)
        for row in rows:
            found += self.table.take(row, axis=0)
        np.clip(found, -STEEPEST, STEEPEST, out=found)
        np.exp(found, out=found)
        return found, np.einsum("ij->i", found)

    def log10(self, hashes: np.ndarray, node: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Log probability of the choices ``right``."""
        own = np.empty(len(node))
        for at in range(0, len(node), CACHED):
            part = slice(at, at + CACHED)
            found, total = self.exponentials(self.rows(hashes[:, part], node[part]), node[part])
            own[part] = np.log10(found[np.arange(len(found)), right[part]] / total.astype(np.float64))
        return own

    def learn(self, moved: np.ndarray, hashes: np.ndarray, node: np.ndarray, right: np.ndarray) -> None:
        """One gradient step on the rows of each feature, shorter where a row has moved before (``moved``)."""
        rows, slope = self.rows(hashes, node), np.empty((len(node), self.table.shape[1]), np.float32)
        for at in range(0, len(node), CACHED):
            part = slice(at, at + CACHED)
            found, total = self.exponentials(rows[:, part], node[part])
            np.multiply(found, (1 / total)[:, None], out=slope[part])
        slope[np.arange(len(node)), right] -= 1
        for row in rows:
            touched, total = sums_by_row(row, slope)
            moved[touched] += np.einsum("ij,ij->i", total, total) / slope.shape[1]
            total *= (STEP / np.sqrt(moved[touched]))[:, None]
            self.table[touched] = self.table.take(touched, axis=0) - total

    def unmoved(self) -> np.ndarray:
        """How far each row has moved at first, for ``learn``."""
        return np.full(len(self.table), 1e-3, np.float32)


def in_order(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``numbers`` (of at most 31 bits) sorted, and where each was before; equal ones keep their order."""
    placed = np.sort(numbers << 32 | np.arange(len(numbers)))
    return placed >> 32, placed & (1 << 32) - 1


def sums_by_row(row: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in ``row``, the most frequent first, and for each the sum of its ``values``.

    Most numbers are rare, so whole lines of values are added: the first of every
    number, then the second of those that have one, and so on.  What frequent
    numbers have beyond that is summed number by number.
    """
    row, order = in_order(row)
    starts = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
    less, often = in_order(-np.diff(starts, append=len(row)))
    starts = starts[often]
    total = values.take(order[starts], axis=0)
    for nth in range(1, RARE):
        n = np.searchsorted(less, -nth)
        total[:n] += values.take(order[starts[:n] + nth], axis=0)
    n = np.searchsorted(less, -RARE)
    if n:
        left = -less[:n] - RARE
        begins = np.cumsum(left) - left
        rest = np.arange(left.sum()) + np.repeat(starts[:n] + RARE - begins, left)
        total[:n] += np.add.reduceat(values.take(order[rest], axis=0), begins, axis=0)
    return row[starts], total


@dataclass
class Corpus:
    """What the training texts say about classes, slots and groups."""

    tokens: int            # all training tokens
    words: int             # distinct ones
    named: np.ndarray      # keys of the tokens with a slot of their own, in order
    counts: np.ndarray
    slots: np.ndarray
    levels: int            # choices that lead from a class to a group
    weights: Softmaxes     # node 0 chooses the class, the next ones the slot in each class, the others lead to groups

    def look_up(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and slot of each token; both 0 for those without a slot of their own."""
        count, slot, first = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64), np.uint64(48)
        begun = np.zeros(1 << 16, bool)
        begun[self.named >> first] = True
        likely = np.flatnonzero(begun[key >> first])   # few other tokens share their first bits with one that has a slot
        at = np.minimum(np.searchsorted(self.named, key[likely]), len(self.named) - 1)
        found = self.named[at] == key[likely]
        likely, at = likely[found], at[found]
        count[likely], slot[likely] = self.counts[at], self.slots[at]
        return count, slot

    def group(self, key: np.ndarray) -> np.ndarray:
        return (key & np.uint64((1 << BITS * (self.levels + 1)) - 1)).astype(np.int64)

    def choices(self, key: np.ndarray, slot: np.ndarray) -> Iterator[tuple[np.ndarray | slice, np.ndarray, np.ndarray]]:
        """Which tokens make each choice, at which node, and what is right."""
        kind = (key & np.uint64(CLASSES - 1)).astype(np.int64)
        yield slice(None), np.zeros(len(key), np.int64), kind
        yield slice(None), kind + 1, slot
        others, first = np.flatnonzero(slot == 0), 1 + CLASSES
        group = self.group(key[others])
        for level in range(1, self.levels + 1):
            nodes = 1 << BITS * level
            yield others, first + (group & nodes - 1), group >> BITS * level & SLOTS - 1
            first += nodes


def count_tokens(texts: DataFrame) -> DataFrame:
    """``key`` and ``n`` of every distinct token in ``texts`` (text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        out = lambda: pa.RecordBatch.from_arrays([pa.array(held.view(np.int64)), pa.array(counts)], ["key", "n"])
        for part in slices(batches, "text", SLICE_BYTES):
            new, times = np.unique(tokens(part["text"])[0], return_counts=True)
            held, place = np.unique(np.concatenate([held, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, times]), len(held)).astype(np.int64)
            if len(held) > HELD_COUNTS:
                yield out()
                held, counts = held[:0], counts[:0]
        yield out()

    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def describe(counts: DataFrame) -> Corpus:
    """The totals of a table of token counts, and the tokens that get a slot."""
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    levels = 1
    while words > GROUP_WORDS << BITS * (levels + 1):
        levels += 1
    size = 1 << BITS * (levels + 1)
    others = np.ones(size)   # of each group: tokens and distinct words, and one for unseen words
    for row in counts.groupBy(F.col("key").bitwiseAND(size - 1).alias("group")).agg((F.sum("n") + F.count("*")).alias("n")).collect():
        others[row.group] += row.n
    top = counts.orderBy(F.desc("n"), "key").limit(HEAD).toArrow()
    keys, times = top["key"].to_numpy().view(np.uint64), top["n"].to_numpy()
    slots, kinds = np.zeros(len(keys), np.int64), (keys & np.uint64(CLASSES - 1)).astype(np.int64)
    for kind in range(CLASSES):
        own = np.flatnonzero(kinds == kind)[:SLOTS - 1]
        slots[own] = np.arange(1, len(own) + 1)
    named = np.flatnonzero(slots)
    named = named[np.argsort(keys[named])]
    keys, times, slots, kinds = keys[named], times[named], slots[named], kinds[named]
    np.subtract.at(others, (keys & np.uint64(size - 1)).astype(np.int64), times + 1)
    by_slot = np.zeros((CLASSES, SLOTS))
    by_slot[kinds, slots] = times
    by_slot[:, 0] = others.reshape(-1, CLASSES).sum(axis=0)
    to_groups = [others.reshape(-1, 1 << BITS * (level + 1)).sum(axis=0).reshape(SLOTS, -1).T for level in range(1, levels + 1)]
    nodes = np.concatenate([by_slot.sum(axis=1)[None], by_slot, *to_groups])
    return Corpus(tokens, words, keys, times, slots, levels, Softmaxes.of_counts(nodes, max(1 << 14, 2 * tokens ** 0.5)))


def train_round(texts: DataFrame, corpus: Corpus) -> Corpus:
    """Each task takes gradient steps on its own texts; the weights are averaged by tokens seen."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = replace(corpus.weights, table=corpus.weights.table.copy())
        moved, total = weights.unmoved(), 0
        for part in slices(batches, "text", SLICE_BYTES):
            key, text = tokens(part["text"])
            slot, hashes = corpus.look_up(key)[1], contexts(key, text)
            for at in range(0, len(key), BLOCK):
                block = slice(at, at + BLOCK)
                for chosen, node, right in corpus.choices(key[block], slot[block]):
                    if len(node):
                        weights.learn(moved, hashes[:, block][:, chosen], node, right)
            total += len(key)
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(BLOCKS)), pa.array(np.full(BLOCKS, total)),
                 pa.array([x.tobytes() for x in np.split(weights.table, BLOCKS)], pa.binary())], ["block", "tokens", "weights"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for block, count, data in zip(*(batch[name].to_pylist() for name in ("block", "tokens", "weights"))):
                before = sums.get(block, (0, 0.0))
                sums[block] = before[0] + count, before[1] + np.frombuffer(data, np.float32) * np.float64(count)
        blocks = sorted(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks, pa.int64()), pa.array([(sums[x][1] / sums[x][0]).astype(np.float32).tobytes() for x in blocks], pa.binary())],
            ["block", "weights"])

    moved = (texts.mapInArrow(learn, "block long, tokens long, weights binary").repartition("block")
             .mapInArrow(average, "block long, weights binary").collect())
    if not moved:
        return corpus
    flat = np.concatenate([np.frombuffer(row.weights, np.float32) for row in sorted(moved, key=lambda row: row.block)])
    return replace(corpus, weights=replace(corpus.weights, table=flat.reshape(corpus.weights.table.shape)))


# Columns travel packed: their types, and whether all first bytes of the values come first, then the second ones and so on.
# That compresses well where values differ in few bytes, but breaks up repeated ones.
_Columns = tuple[tuple[type, bool], ...]
# Tokens without a slot: key, hashes of the two tokens before, and twice the text's number, plus one in a training text.
_EVENT: _Columns = ((np.uint64, False), (np.uint32, False), (np.uint32, False), (np.uint32, True))
# What a group says of them: the text's number, the token's count in the training texts, and its log probability in the group.
_FOUND: _Columns = ((np.uint32, True), (np.int64, True), (np.float32, False))


def _packed(columns: list[np.ndarray], kinds: _Columns) -> bytes:
    values = [column.astype(kind) for column, (kind, _) in zip(columns, kinds)]
    return b"".join(x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes() if split else x.tobytes() for x, (_, split) in zip(values, kinds))


def _unpacked(data: bytes, kinds: _Columns) -> list[np.ndarray]:
    sizes = [np.dtype(kind).itemsize for kind, _ in kinds]
    n, found = len(data) // sum(sizes), []
    for i, (kind, split) in enumerate(kinds):
        column = np.frombuffer(data, np.uint8, n * sizes[i], n * sum(sizes[:i]))
        found.append((column.reshape(sizes[i], n).T.ravel() if split else column).view(kind))
    return found


def score_group(key: np.ndarray, one: np.ndarray, two: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count in the training texts and log probability in their group of all tokens of a group.

    The group's words form a cube: one softmax finds the layer, the next the row
    in it, and the last the place in the row.  All words that no training text
    has share the last place.
    """
    one, two = one.astype(np.uint64), two.astype(np.uint64)
    hashes = np.stack([scramble(one ^ _SALTS[0]), scramble(two ^ _SALTS[1]), scramble(one << np.uint64(32) | two)])
    words, word = np.unique(key, return_inverse=True)
    counts = np.bincount(word[training], minlength=len(words))
    known = counts > 0
    place = np.where(known, np.cumsum(known) - 1, known.sum())[word]
    width = int(np.ceil(np.cbrt(known.sum() + 1)))
    cube = np.zeros(width ** 3)
    cube[:known.sum() + 1] = np.append(counts[known], 0) + 1
    cube = cube.reshape(width, width, width)
    nodes = np.concatenate([cube.sum(axis=(1, 2))[None], cube.sum(axis=2), cube.reshape(-1, width)])
    weights = Softmaxes.of_counts(nodes, training.sum() / 2)
    row, last = np.divmod(place, width)
    layer, middle = np.divmod(row, width)
    choices = [(np.zeros(len(key), np.int64), layer), (layer + 1, middle), (row + width + 1, last)]
    moved, learnt = weights.unmoved(), np.flatnonzero(training)
    if width > 1:
        for at in range(0, len(learnt), BLOCK):
            part = learnt[at:at + BLOCK]
            for node, right in choices:
                weights.learn(moved, hashes[:, part], node[part], right[part])
    return counts[word], sum(weights.log10(hashes, node, right) for node, right in choices)


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text with a model learnt from the rows where ``training`` holds.

    Returns ``id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in
    the training texts), ``train_tokens``, ``base_score`` (log10 probability by
    word counts alone, with one added to each) and ``score`` (by the model), one
    row per row of ``docs``, whose other columns are ignored.  NULL and empty
    texts are one token, the end.  A NULL in ``training`` counts as false.
    Without training texts every token is equally unknown.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
                        F.col(text_column).cast("string").alias("text"))
    learnt = texts.where("training")
    counts = settled(count_tokens(learnt.select("text")))
    corpus = describe(counts)
    for part in range(ROUNDS):
        corpus = train_round(learnt.where(F.pmod(F.xxhash64("id"), F.lit(ROUNDS)) == part).select("text"), corpus)

    parts = "part long, bucket long, data binary, texts array<struct<id: long, training: boolean, n_tokens: long, n_known: long, seen: double, own: double>>"
    names, text_type = ["part", "bucket", "data", "texts"], pa.struct(
        [("id", pa.int64()), ("training", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("seen", pa.float64()), ("own", pa.float64())])

    def rows_of(part: list[int], bucket: list[int], data: list[bytes | None], texts: list[pa.Array | None]) -> pa.RecordBatch:
        sizes = np.cumsum([0, *(0 if x is None else len(x) for x in texts)])
        values = pa.concat_arrays([pa.array([], text_type), *(x for x in texts if x is not None)])
        return pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(bucket, pa.int64()), pa.array(data, pa.binary()),
                                           pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), values)], names)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score down to the groups; one row for the texts of a part, and one for each group's tokens in them."""
        part, held, whole = TaskContext.get().partitionId() << 32, [], []

        def out() -> pa.RecordBatch:
            events = [np.concatenate(x) for x in zip(*held)]
            group, order = in_order(corpus.group(events[0]))
            found, starts = np.unique(group, return_index=True)
            events = [x[order] for x in events]
            data = [_packed([x[a:b] for x in events], _EVENT) for a, b in zip(starts, [*starts[1:], len(order)])]
            return rows_of([part] * (len(found) + 1), [-1 - part, *found.tolist()], [None, *data], [pa.concat_arrays(whole), *[None] * len(found)])

        for batch in slices(batches, "text", SLICE_BYTES):
            key, text = tokens(batch["text"])
            (count, slot), hashes = corpus.look_up(key), contexts(key, text)
            own = np.zeros(len(key))
            for chosen, node, right in corpus.choices(key, slot):
                own[chosen] += corpus.weights.log10(hashes[:, chosen], node, right)
            seen, n = np.where(slot > 0, np.log10(count + 1.0), 0), batch.num_rows
            sums = [np.bincount(text, x, n) for x in (np.ones(len(key)), count > 0, seen, own)]
            others, before = np.flatnonzero(slot == 0), sum(map(len, whole))
            training = batch["training"].to_numpy(zero_copy_only=False).astype(np.int64)
            held.append([key[others], *(hashes[:2, others] >> np.uint64(32)), 2 * (text[others] + before) + training[text[others]]])
            whole.append(pa.StructArray.from_arrays(
                [batch["id"], batch["training"], *(pa.array(x.astype(np.int64)) for x in sums[:2]), *map(pa.array, sums[2:])], fields=list(text_type)))
            if sum(len(x[0]) for x in held) > HELD_EVENTS:
                yield out()
                part, held, whole = part + 1, [], []
        if whole:
            yield out()

    def by(column: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
        rows = ((part, bucket, data, texts) for batch in batches for part, bucket, data, texts in zip(
            batch["part"].to_pylist(), batch["bucket"].to_pylist(), batch["data"].to_pylist(), batch["texts"]))
        return groupby(rows, key=lambda row: row[names.index(column)])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Learn each group's weights and score its tokens; rows of texts pass unchanged."""
        for bucket, rows in by("bucket", batches):
            part, _, data, texts = zip(*rows)
            if bucket < 0:
                yield rows_of(part, [bucket] * len(part), data, [x.values for x in texts])
                continue
            events = [_unpacked(x, _EVENT) for x in data]
            key, one, two, text = (np.concatenate(x) for x in zip(*events))
            found = [text >> 1, *score_group(key, one, two, text % 2 == 1)]
            ends = np.cumsum([len(x[0]) for x in events])
            yield rows_of(part, [bucket] * len(part), [_packed([x[b - len(e[0]):b] for x in found], _FOUND) for e, b in zip(events, ends)], [None] * len(part))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add what the groups say to the texts of each part, which come first."""
        for _, rows in by("part", batches):
            fields = next(rows)[3].values.flatten()
            sums = [x.to_numpy().copy() for x in fields[3:]]
            for _, _, data, _ in rows:
                text, count, own = _unpacked(data, _FOUND)
                for total, x in zip(sums, (count > 0, np.log10(count + 1.0), own)):
                    total += np.bincount(text, x, len(total)).astype(total.dtype)
            yield pa.RecordBatch.from_arrays([*fields[:3], *map(pa.array, sums)], [x.name for x in text_type])

    scored = (texts.mapInArrow(begin, parts).repartition("bucket").sortWithinPartitions("bucket", "part").mapInArrow(within, parts)
              .repartition("part").sortWithinPartitions("part", "bucket")
              .mapInArrow(finish, "id long, training boolean, n_tokens long, n_known long, seen double, own double"))
    unseen = float(np.log10(corpus.tokens + corpus.words + 1))
    return scored.select("id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"),
                         (F.col("seen") - F.col("n_tokens") * unseen).alias("base_score"), F.col("own").alias("score"))
