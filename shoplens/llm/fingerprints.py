"""Fingerprints of documents that can be added and compared: a homomorphic multiset hash.

Each paragraph is cut into pieces of a few words, and each piece is hashed to a wide
vector. A document's fingerprint is the sum of its pieces' vectors modulo a power of
two. So the order of pieces does not matter, and a paragraph can be added to or taken
from a fingerprint without the text.

One part of a vector is a number of 60 random bits; its sum tells different multisets
apart. The other parts are single random bits, two to a number and 30 bits apart,
so their sums count pieces. The counts, centred at half the number of pieces, point
in similar directions for similar texts, which measures likeness.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pieces have at most this many words and don't cross line ends.
PIECE = r"(?:[^\s]++[^\S\n]*+){1,8}"

#: Sums are taken modulo 2**60.
MODULUS_BITS = 60
LOW = (1 << MODULUS_BITS) - 1

#: Counters of 30 bits, more than a text can have pieces: two in a number, in 30 numbers for each of two hashes.
COUNTER_BITS = 30
SPREAD = sum(1 << k for k in range(0, MODULUS_BITS, COUNTER_BITS))
NUMBERS = 2 * COUNTER_BITS


def fingerprint(text: Column) -> Column:
    """Fingerprint of ``text`` as numbers: how many pieces, the sum of their hashes, then the counters.

    Null is like an empty text, whose fingerprint is all zero. Texts that differ only in
    the order of pieces or in white space at line ends are not told apart.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    hashes = F.transform(pieces, lambda p: F.struct(F.xxhash64(p).alias("a"), F.xxhash64(p, F.lit(1)).alias("b")))
    # Binding the hashes as the element of an array computes them once for all sums.
    return F.get(F.transform(F.array(hashes), _sums), 0)


def _sums(hashes: Column) -> Column:
    def total(term) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("bigint"), lambda s, h: (s + term(h)).bitwiseAND(F.lit(LOW)))

    def counters(side: str) -> Column:
        # One expression for all shifts keeps the plan, and the code that Spark compiles from it, small.
        return F.transform(F.sequence(F.lit(0), F.lit(COUNTER_BITS - 1)), lambda k: total(
            lambda h: F.call_function("shiftrightunsigned", h[side], k).bitwiseAND(F.lit(SPREAD))))

    return F.concat(F.array(F.size(hashes).cast("bigint"), total(lambda h: h["a"].bitwiseAND(F.lit(LOW)))), counters("a"), counters("b"))


def with_text(of: Column, added: Column, sign: int = 1) -> Column:
    """The fingerprint ``of`` a text after a text with the fingerprint ``added`` joins it as new lines; ``sign`` -1: leaves it."""
    return F.zip_with(of, added, lambda x, y: (x + y * F.lit(sign)).bitwiseAND(F.lit(LOW)))


def as_text(numbers: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(numbers, lambda x: F.lpad(F.lower(F.hex(x)), MODULUS_BITS // 4, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of pieces that two fingerprints have in common, 0 to 1; 1 for equal ones.

    It is the cosine of the counts of pieces, with a standard error of about 0.1 for
    texts that share nothing.
    """
    def centred(numbers: Column) -> Column:
        # Twice a counter less the number of pieces is a sum of random signs.
        counters = F.slice(numbers, 3, NUMBERS)
        return F.flatten(F.transform(counters, lambda x: F.array(*[
            F.shiftright(x, at).bitwiseAND(F.lit((1 << COUNTER_BITS) - 1)) * 2 - F.get(numbers, 0)
            for at in range(0, MODULUS_BITS, COUNTER_BITS)])))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda a, b: (a * b).cast("double")), F.lit(0.0), lambda s, v: s + v)

    def cosine(pair: Column) -> Column:
        x, y = pair["x"], pair["y"]
        return F.try_divide(product(x, y), F.sqrt(product(x, x) * product(y, y)))

    pair = F.array(F.struct(centred(one).alias("x"), centred(other).alias("y")))
    value = F.coalesce(F.get(F.transform(pair, cosine), 0), F.lit(0.0))
    return F.when(one == other, 1.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), value)))
