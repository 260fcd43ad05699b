"""Document fingerprints by winnowing, with column expressions only.

Every run of ``k`` words is hashed.  From each window of consecutive hashes the
least one is chosen, the rightmost if several are equal, and kept with its
position.  Two texts that share a run of ``k + window - 1`` words share a whole
window and so at least one chosen hash, wherever the run stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = "[^ \t-\r]+"
# A chosen gram is one 64-bit number: 33 bits of hash, then 31 bits that fall as the position grows.
_PLACES = (1 << 31) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _each(n: Column, make: Callable[[Column], Column]) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), make)


def winnow(text: Column, k: int = 5, window: int = 8) -> Column:
    """The chosen grams of ``text``, in order, as an array of numbers; see ``grams`` for what they hold.

    A word is a run of characters other than ASCII white space.  A text of
    fewer than ``k`` words has its whole sequence as the only gram; one
    without words, and NULL, has none.
    """
    # The least number has the least hash and, among equal ones, the last position.
    pack = lambda words, i: F.shiftright(F.xxhash64(F.slice(words, i, k)), 1).bitwiseOR(F.lit(_PLACES)) - i
    hashed = lambda words: F.when(F.size(words) > 0, _each(F.size(words) - (k - 1), lambda i: pack(words, i)))
    least = lambda hashes: _each(F.size(hashes) - (window - 1), lambda i: F.array_min(F.slice(hashes, i, window)))
    chosen = _let(_let(F.regexp_extract_all(text, F.lit(WORD), 0), hashed), lambda h: F.when(h.isNotNull(), least(h)))
    return F.coalesce(F.array_distinct(chosen), F.array().cast("array<bigint>"))


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftrightunsigned(x, 31)))


def grams(fingerprint: Column) -> Column:
    """A fingerprint as ``hash`` and ``at`` pairs; ``at`` is the number of the gram's first word, from 1."""
    return F.transform(fingerprint, lambda x: F.struct(F.shiftrightunsigned(x, 31).alias("hash"), (F.lit(_PLACES) - x.bitwiseAND(F.lit(_PLACES))).alias("at")))


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: each hash in hexadecimal digits with its position, as in ``1f03ab2@17``."""
    return F.array_join(F.transform(grams(fingerprint), lambda g: F.concat_ws("@", F.hex(g["hash"]), g["at"].cast("string"))), " ")


def likeness(one: Column, other: Column) -> Column:
    """The share of common ones among all hashes of two texts (``hashes``): 0 to 1, and 1 if neither has any."""
    common = lambda pair: F.size(F.array_intersect(pair["one"], pair["other"]))
    all_ = lambda pair, n: F.size(pair["one"]) + F.size(pair["other"]) - n
    share = lambda pair: _let(common(pair), lambda n: F.when(all_(pair, n) == 0, 1.0).otherwise(n / all_(pair, n)))
    return _let(F.struct(one.alias("one"), other.alias("other")), share)
