"""Short fingerprints of documents whose likeness estimates how many passages two texts share.

A text is the set of its runs of five words. Each run is hashed once; the hash chooses one of
``BINS`` bins, and every bin keeps its smallest hash. Bins that stay empty borrow from a full
one: each bin has a fixed order in which it asks all others, starting at a random place, so
two texts borrow alike wherever they agree. Of each kept hash only the lowest ``BITS`` bits
are stored, 8 hashes to a 64-bit word. Different hashes agree in them by chance once in 256
times, which `likeness` takes out again.

Everything is a column expression, so a fingerprint is part of the scan of its table and
nothing is shuffled.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.common import let

BINS = 256
BITS = 8
SHINGLE_WORDS = 5

_BIN_SHIFT = 64 - BINS.bit_length() + 1
_PER_WORD = 64 // BITS
_DIGITS = (1 << BITS) - 1
#: The lowest bit of every stored digit in a 64-bit word.
_LOWEST = sum(1 << (BITS * i) for i in range(_PER_WORD))
_BLANKS = " \t\n\x0b\f\r"
#: The largest hash of every bin stands for the bin being empty.
_EMPTY = [((b + 1) << _BIN_SHIFT) - 1 for b in range(-BINS // 2, BINS // 2)]
#: How many bins an empty one asks in turn before the full bins are compared directly.
_DIRECT_ASKS = 16

_draw = random.Random(BINS)
_STARTS = [_draw.randrange(BINS) for _ in range(BINS)]
#: Odd steps visit every bin before the first one comes again.
_STEPS = [_draw.randrange(1, BINS, 2) for _ in range(BINS)]
_INVERSES = [pow(step, -1, BINS) for step in _STEPS]
_FIRST_ASKED = [(start + step * turn) % BINS for start, step in zip(_STARTS, _STEPS) for turn in range(_DIRECT_ASKS)]


def _numbers(values: list[int]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words; a text of fewer words is one run, an empty one too."""
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(_BLANKS)), r"[\x20\x09-\x0D]+")
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - SHINGLE_WORDS, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(SHINGLE_WORDS)])))


def _smallest_by_bin(hashes: Column) -> Column:
    """The smallest hash of every bin, null where the bin is empty.

    Bins are the top bits of the hashes, so sorting brings each bin together and puts them in order.
    """
    smallest = let(F.sort_array(F.concat(hashes, _numbers(_EMPTY))), lambda s: F.filter(
        s, lambda x, i: F.coalesce(F.shiftright(x.bitwiseXOR(F.get(s, i - 1)), _BIN_SHIFT) != 0, F.lit(True))))
    return F.transform(smallest, lambda x: F.when(x.bitwiseOR(F.lit(-1 << _BIN_SHIFT)) != -1, x))


def _densified(smallest: Column) -> Column:
    """One digit per bin; an empty bin takes the hash of the first full one in its own order.

    A borrowed hash is hashed again with the bin it serves: two short texts, whose bins all
    hold the same few hashes, would else agree everywhere by one chance.
    """
    starts, inverses = _numbers(_STARTS), _numbers(_INVERSES)

    def first_full(i: Column) -> Column:
        # The turn at which bin i asks a full bin b follows from the inverse of its step.
        turns = F.transform(smallest, lambda x, b: F.when(x.isNotNull(), ((b - F.get(starts, i)) * F.get(inverses, i))
                                                          .bitwiseAND(F.lit(BINS - 1)) * BINS + b))
        return F.get(smallest, F.array_min(turns).bitwiseAND(F.lit(BINS - 1)))

    def borrowed(asked: Column, i: Column) -> list[Column]:
        return [F.get(smallest, F.get(asked, i * _DIRECT_ASKS + turn)) for turn in range(_DIRECT_ASKS)]

    return let(_numbers(_FIRST_ASKED), lambda asked: F.transform(smallest, lambda x, i: F.xxhash64(
        F.coalesce(x, *borrowed(asked, i), first_full(i)), i).bitwiseAND(F.lit(_DIGITS))))


def _packed(digits: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(BINS // _PER_WORD - 1)), lambda w: F.aggregate(
        F.slice(digits, w * _PER_WORD + 1, F.lit(_PER_WORD)), F.lit(0).cast("long"),
        lambda acc, d: F.shiftleft(acc, BITS).bitwiseOR(d)))


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text as packed 64-bit words.

    Equal texts have equal fingerprints. A null text counts as empty, and so does one of
    blanks only; an empty text is like other empty ones and unlike all the rest.
    """
    column = F.col(text) if isinstance(text, str) else text
    return let(_smallest_by_bin(shingle_hashes(column)), lambda smallest: let(_densified(smallest), _packed))


def fingerprint_text(packed: str | Column) -> Column:
    """A packed fingerprint as hexadecimal text, two digits per bin."""
    column = F.col(packed) if isinstance(packed, str) else packed
    return F.array_join(F.transform(column, lambda w: F.lpad(F.hex(w), 16, "0")), "")


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of word runs that two texts have in common (Jaccard), from 0 to 1.

    Its standard error is at most 0.032. Null where a fingerprint is null.
    """
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))

    def unequal(x: Column) -> Column:
        for step in (1, 2, 4):
            x = x.bitwiseOR(F.shiftrightunsigned(x, step))
        return F.bit_count(x.bitwiseAND(F.lit(_LOWEST)))

    apart = F.aggregate(F.zip_with(a, b, lambda x, y: unequal(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    by_chance = 1 / (_DIGITS + 1)
    return F.greatest(F.lit(0.0), (1 - apart / BINS - by_chance) / (1 - by_chance))


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the packed fingerprint of each text in column ``name``.

    Every row gets one, repeated rows included, and all other columns stay; a column called
    ``name`` is replaced.
    """
    return docs.withColumn(name, fingerprint(text))
