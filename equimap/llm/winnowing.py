"""Document fingerprints by winnowing, with SQL functions alone.

A text's words give one hash per run of ``k`` words. Of every window of ``w``
such hashes the smallest is selected, the rightmost of equal ones. Two texts
that share ``w + k - 1`` words in a row share a whole window and with it a
selected hash, and a hash selected by several windows is kept once, so a
fingerprint is a small fraction of its text.

A selected hash and its word position are one long, a *mark*: the hash in the
upper 34 bits, the position counted down from the top in the lower 30. The
smallest mark of a window is then its smallest hash, rightmost in a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS = 3
WINDOW_GRAMS = 8
POSITION_BITS = 30
LAST_POSITION = (1 << POSITION_BITS) - 1
#: Words, where a run of over 24 characters without white space counts as several.
LONG_WORD_PARTS = r"[^\x20\x09-\x0D]{1,24}"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def winnow(text: Column, k: int = GRAM_WORDS, w: int = WINDOW_GRAMS) -> Column:
    """Marks of a text in ascending position, an array of longs.

    A null text and one without words have no marks. A text of fewer than
    ``k`` words has one hash over all of them, and one of fewer than ``w``
    hashes has one window.
    """
    def grams(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - k, F.lit(0))), lambda i: (
            F.xxhash64(*[F.get(words, i + j) for j in range(k)]).bitwiseAND(F.lit(~LAST_POSITION))
            .bitwiseOR(F.lit(LAST_POSITION) - i)))

    def smallest(marks: Column) -> Column:
        return F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(marks) - w + 1, F.lit(1))),
            lambda start: F.array_min(F.slice(marks, start, w))))

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LONG_WORD_PARTS), F.lit(0))
    return let(words, lambda found: F.when(F.size(found) > 0, let(grams(found), smallest)).otherwise(
        F.array().cast("array<bigint>")))


def mark_hashes(marks: Column) -> Column:
    """The distinct hashes of an array of marks."""
    return F.array_distinct(F.transform(marks, lambda m: F.shiftrightunsigned(m, POSITION_BITS)))


def mark_text(marks: Column) -> Column:
    """Marks as text: each hash in hexadecimal digits, a colon, and its word position."""
    return F.array_join(F.transform(marks, lambda m: F.concat(
        F.hex(F.shiftrightunsigned(m, POSITION_BITS)), F.lit(":"),
        (F.lit(LAST_POSITION) - m.bitwiseAND(F.lit(LAST_POSITION))).cast("string"))), " ")


def likeness(hashes: Column, others: Column) -> Column:
    """Shared part of two sets of hashes, from 0 to 1; two empty sets are alike."""
    shared = F.size(F.array_intersect(hashes, others))
    return F.when((F.size(hashes) == 0) & (F.size(others) == 0), F.lit(1.0)).otherwise(
        shared / (F.size(hashes) + F.size(others) - shared))
