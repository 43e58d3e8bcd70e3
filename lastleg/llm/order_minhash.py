"""Text fingerprints that follow edit distance: order MinHash, in column functions only.

Every run of ``WORDS`` words is numbered by how often it has occurred before in
the text, so repeats count too.  The hashes of these numbered runs fall into
``BINS`` ranges.  In each range the ``KEPT`` smallest are selected, put back into
the order in which they stand in the text, and hashed together.  Two texts agree
on a range only if they share those runs in the same order, which moving,
replacing or repeating passages breaks.

* Null and texts without words have an empty fingerprint; two of them are alike.
* A text of fewer than ``WORDS`` words is one run.
* Equal texts have equal fingerprints.  White space between words doesn't count.
* Work and memory grow with the length of a text, but for a sort of one number for
  each word.  Texts of up to 2**30 words are told apart word by word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 3
BINS = 64
KEPT = 2
#: Low bits of a number that hold a place in the text; a hash takes the others.
PLACE_BITS = 30
PLACE = (1 << PLACE_BITS) - 1
#: Bits of a fingerprint's entry below those of its range.
ENTRY_BITS = 25


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), "")


def run_hashes(words: Column) -> Column:
    """A hash of each run of ``WORDS`` words, its place in the low bits."""
    def run(i: Column) -> Column:
        return F.shiftleft(F.xxhash64(*[F.get(words, i + k) for k in range(WORDS)]), PLACE_BITS).bitwiseOR(i.cast("long"))

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - WORDS, F.lit(0)))
    return F.when(F.size(words) > 0, F.transform(starts, run)).otherwise(F.array().cast("array<long>"))


def numbered(runs: Column) -> Column:
    """The hashes with the number of earlier equal runs hashed in; places stay."""
    def high(x: Column) -> Column:
        return F.shiftrightunsigned(x, PLACE_BITS)

    def number(s: Column) -> Column:
        last = F.size(s)
        firsts = F.filter(F.sequence(F.lit(0), last - 1), lambda i: (i == 0) | (high(F.get(s, i)) != high(F.get(s, i - 1))))
        earlier = once(firsts, lambda f: F.flatten(
            F.transform(f, lambda at, i: F.sequence(F.lit(0), F.coalesce(F.get(f, i + 1), last) - at - 1))))
        return F.zip_with(s, earlier, lambda x, n: F.shiftleft(F.xxhash64(high(x), n), PLACE_BITS).bitwiseOR(x.bitwiseAND(F.lit(PLACE))))

    return F.when(F.size(runs) > 0, once(F.sort_array(runs), number)).otherwise(runs)


def entries(hashes: Column) -> Column:
    """One number for each range that has a hash: the range, and a hash of its smallest ones in text order."""
    def own_bin(x: Column) -> Column:
        return F.shiftrightunsigned(x, 64 - (BINS - 1).bit_length())

    def smallest(s: Column) -> Column:
        return F.filter(s, lambda x, i: (i < KEPT) | (own_bin(F.get(s, i - KEPT)) != own_bin(x)))

    def entry(chosen: Column, x: Column, i: Column) -> Column:
        same = F.filter(F.slice(chosen, i + 1, KEPT), lambda y: own_bin(y) == own_bin(x))
        in_order = F.sort_array(F.transform(same, lambda y: F.shiftleft(y, 64 - PLACE_BITS).bitwiseOR(F.shiftrightunsigned(y, PLACE_BITS))))
        tied = F.xxhash64(F.transform(in_order, lambda y: y.bitwiseAND(F.lit((1 << (64 - PLACE_BITS)) - 1))))
        return F.shiftleft(own_bin(x), ENTRY_BITS).bitwiseOR(F.shiftrightunsigned(tied, 64 - ENTRY_BITS)).cast("int")

    def tuples(chosen: Column) -> Column:
        made = F.transform(chosen, lambda x, i: F.when(
            (i == 0) | (own_bin(F.get(chosen, i - 1)) != own_bin(x)), entry(chosen, x, i)))
        return F.filter(made, lambda e: e.isNotNull())

    return once(once(F.sort_array(hashes), smallest), tuples)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of at most ``BINS`` ints."""
    return once(words_of(text), lambda words: once(run_hashes(words), lambda runs: once(numbered(runs), entries)))


def as_text(entries: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each entry."""
    return F.array_join(F.transform(entries, lambda e: F.lpad(F.hex(e), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Of the ranges that either fingerprint has, the share on which both agree; 1 if neither has any."""
    def ranges(entries: Column) -> Column:
        return F.transform(entries, lambda e: F.shiftright(e, ENTRY_BITS))

    either = F.size(F.array_union(ranges(a), ranges(b)))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / either)
