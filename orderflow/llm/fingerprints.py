"""Short fingerprints of texts whose likeness estimates how many word shingles the texts share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.text_columns import lower_ascii

#: A fingerprint has so many places, and each place keeps four low-order bits of one shingle hash.
PLACES = 128
BITS = 4
#: An empty place looks so often for a filled one at random.
TRIES = 12
_REST = 64 - 7          # bits of a hash below those that choose its place
_EMPTY = 2**_REST - 1   # marks where each place begins in the sorted hashes; none is larger


def with_fingerprints(docs: DataFrame, words: int = 5, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with a column ``name``: the fingerprint of each whole text, one hex digit per place.

    The items of a text are its distinct runs of ``words`` space-separated
    words, A-Z in lower case.  A text with fewer words has one item, all its
    words; null, empty and blank texts share the item of no words.  Equal
    texts have equal fingerprints, wherever and however often they stand.

    Method (one-permutation MinHash): every item is hashed once.  The top
    bits of the hash choose a place, and each place keeps its least hash.  A
    place that no item chose borrows from a filled one at random, but always
    by the same draws, so that two texts borrow alike.  Only four bits a
    place are stored; ``likeness`` corrects for those that are equal by chance.
    """
    return docs.withColumn(name, fingerprint(F.col(text), words))


def fingerprint(text: Column, words: int = 5) -> Column:
    """The fingerprint of a text as a column expression, see ``with_fingerprints``."""
    tokens = F.filter(F.split(lower_ascii(F.coalesce(text.cast("string"), F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return _let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda h: _let(_places(h, words), _written))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of items that two texts have in common (0 to 1), from their fingerprints."""
    equal = F.size(F.filter(F.arrays_zip(F.split(a, "").alias("a"), F.split(b, "").alias("b")), lambda x: x["a"] == x["b"]))
    chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (equal / F.lit(PLACES) - chance) / (1 - chance))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _places(hashes: Column, words: int) -> Column:
    """Per place, in order, the least hash of the items that chose it, or null."""
    item = lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(words)])
    items = F.when(F.size(hashes) < words, F.array(F.xxhash64(hashes))).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(hashes) - words), item))
    empty = F.array(*[F.lit((place - PLACES // 2 << _REST) + _EMPTY) for place in range(PLACES)])
    first = lambda ordered: lambda h, i: (i == 0) | (F.shiftrightunsigned(h.bitwiseXOR(F.get(ordered, i - 1)), _REST) != 0)
    return _let(F.sort_array(F.concat(items, empty)), lambda ordered: F.transform(
        F.filter(ordered, first(ordered)),
        lambda h: F.nullif(h.bitwiseAND(F.lit(_EMPTY)), F.lit(_EMPTY))))


def _written(places: Column) -> Column:
    """Four bits for every place as text; an empty place takes the hash of a filled one.

    It tries places in a random order of its own.  Texts with few items would
    try for long, so after some misses the filled places are ranked instead.
    The bits come from the hash and the place together, so that one item that
    many places borrow does not repeat the same few bits.
    """
    last = PLACES - 1
    hashes = lambda at: F.get(places, at.cast("int"))
    tried = lambda i: [hashes(F.xxhash64(i, F.lit(t)).bitwiseAND(F.lit(last))) for t in range(TRIES)]
    ranked = lambda i, given: hashes(F.array_min(F.transform(given, lambda p: F.xxhash64(i, p).bitwiseAND(
        F.lit(~last)).bitwiseOR(p))).bitwiseAND(F.lit(last)))
    digits = F.array(*map(F.lit, "0123456789abcdef"))
    digit = lambda h, i: F.get(digits, F.xxhash64(h, i).bitwiseAND(F.lit(2**BITS - 1)).cast("int"))
    filled = F.filter(F.array(*map(F.lit, range(PLACES))), lambda p: F.get(places, p).isNotNull())
    return _let(filled, lambda given: F.array_join(F.transform(places, lambda h, i: digit(
        F.coalesce(h, *tried(i), ranked(i, given)), i)), ""))
