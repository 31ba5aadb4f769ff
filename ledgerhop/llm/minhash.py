"""Fingerprints of texts by one-permutation MinHash, in column expressions only.

Each run of five words is hashed once.  The first bits of a hash name one of 256
bins, and a bin keeps its smallest hash.  A bin without any hash borrows from the
first bin that has one, in a random order of its own (optimal densification), so
short texts compare as fairly as long ones.  Of every bin the four lowest bits are
stored, 16 bins to a long.

Two texts agree in a bin as often as they share runs of words, and by chance in
one of sixteen others; :func:`likeness` takes that chance out again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

WORDS = 5                    # words in a run
BIN_BITS, DIGIT_BITS = 8, 4  # 256 bins, four stored bits each
BINS, DIGITS = 1 << BIN_BITS, 1 << DIGIT_BITS
PACKED = 64 // DIGIT_BITS    # bins in a long
TRIES = 8                    # bins that an empty one looks at before it compares all

_REST = (1 << 64 - BIN_BITS) - 1
_KEPT = (1 << 24) - 1        # what bins know of their smallest hash while they are filled
_SPACE = " \t\n\x0b\f\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _runs(words: Column, size: int) -> Column:
    """The hash of each run of ``size`` words, given the hashes of all words (a shorter text is one run)."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + step) for step in range(size)]))


def _lowest(hashes: Column) -> Column:
    """The smallest hash of every bin, in the order of bins; all remaining bits set where there is none."""
    ends = F.array(*[F.lit((place << 64 - BIN_BITS) | _REST) for place in range(-BINS // 2, BINS // 2)])
    place = lambda x: F.shiftright(x, 64 - BIN_BITS)
    return _let(F.sort_array(F.concat(hashes, ends)),
                lambda all_: F.filter(all_, lambda x, i: (i == 0) | (place(x) != place(F.get(all_, i - 1)))))


def _filled(kept: Column) -> Column:
    """The stored digit of every bin; where ``kept`` is NULL, one made from a bin that has a value.

    A borrowed value gives each borrower another digit, so two short texts are not
    alike in many bins at once by a single chance.
    """
    def borrowed(i: Column) -> Column:
        tries = [F.get(kept, F.xxhash64(i, F.lit(turn)).bitwiseAND(BINS - 1).cast("int")) for turn in range(TRIES)]
        order = F.transform(kept, lambda x, j: F.xxhash64(i, j).bitwiseAND(~_KEPT).bitwiseOR(x))
        return F.xxhash64(F.coalesce(*tries, F.array_min(order).bitwiseAND(_KEPT)), i)

    return F.transform(kept, lambda x, i: F.coalesce(x, borrowed(i)).bitwiseAND(DIGITS - 1))


def _packed(digits: Column) -> Column:
    steps = F.sequence(F.lit(0), F.lit(PACKED - 1))
    return F.transform(F.sequence(F.lit(0), F.lit(BINS - PACKED), F.lit(PACKED)), lambda begin: F.aggregate(
        steps, F.lit(0).cast("long"), lambda packed, i: F.shiftleft(packed, DIGIT_BITS).bitwiseOR(F.get(digits, begin + i))))


def fingerprint(text: Column, words: int = WORDS) -> Column:
    """Fingerprint of a whole text: an array of 16 longs.

    Words end at ASCII white space, and case doesn't count.  A text of fewer than
    ``words`` words is a single run.  NULL and empty texts share one fingerprint,
    which is like no other.  Equal texts have equal fingerprints.
    """
    split = F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_SPACE)), f"[{_SPACE}]+")
    kept = lambda x: F.when(x.bitwiseAND(_REST) != _REST, x.bitwiseAND(_KEPT))
    return _let(F.transform(split, lambda x: F.xxhash64(x)),
                lambda hashed: _let(F.transform(_lowest(_runs(hashed, words)), kept),
                                    lambda lows: _let(_filled(lows), _packed)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of the word runs of two texts that both have, from their fingerprints."""
    units = sum(1 << bit for bit in range(0, 64, DIGIT_BITS))

    def differing(x: Column) -> Column:
        any_bit = x
        for bit in range(1, DIGIT_BITS):
            any_bit = any_bit.bitwiseOR(F.shiftright(x, bit))
        return F.bit_count(any_bit.bitwiseAND(units))

    unlike = F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), lambda total, x: total + differing(x))
    return F.greatest(F.lit(0.0), 1 - unlike / F.lit(BINS * (1 - 1 / DIGITS)))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint in hexadecimal, one digit per bin."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
