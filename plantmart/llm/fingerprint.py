"""Document fingerprints as a homomorphic multiset hash of paragraphs.

Every paragraph is hashed to a wide vector of numbers, and a document's
fingerprint is their sum, each number modulo a power of two.  The order of the paragraphs
does not matter, and a paragraph is inserted or deleted by adding or taking away
its own fingerprint.  The first numbers hash the paragraph as a whole and tell
texts apart; the others count the set hash bits of its word pairs, so that the distance
of two fingerprints estimates how many word pairs the texts do not share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

POWER = 1 << 32
#: Numbers that hash whole paragraphs, and longs that each hold two counters of hash bits.
WHOLE, COUNTERS = 8, 32
PAIR_MASK = (1 << 32) + 1


def fingerprint_texts(texts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, fingerprint) for every distinct value of ``keys`` over rows (keys, text).

    A fingerprint is an array of numbers below 2^32: whole-paragraph hashes, the number of
    word pairs, then 64 bit counters.  Paragraphs are the lines of a text.  Null
    and empty texts consist of one empty paragraph.  Rows that share keys add up.
    """
    lines = texts.select(*keys, F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("paragraph"))
    words = F.split("paragraph", " ")
    # The whole-paragraph hashes stand on the first pair alone, so that each paragraph is counted once.
    hashes = [F.xxhash64(F.lit(i), "paragraph") for i in range(WHOLE // 2)]
    pairs = lines.select(*keys, *(h.alias(f"whole{i}") for i, h in enumerate(hashes)), words.alias("words")).select(
        *keys, *(f"whole{i}" for i in range(WHOLE // 2)), F.posexplode(F.arrays_zip("words", F.slice("words", 2, F.size("words")))).alias("place", "pair"))
    first = F.when(F.col("place") == 0, F.lit(POWER - 1)).otherwise(F.lit(0))
    rows = pairs.select(*keys, *(F.shiftrightunsigned(f"whole{i // 2}", 32 * (i % 2)).bitwiseAND(first).alias(f"n{i}") for i in range(WHOLE)),
                        F.xxhash64("pair.*").alias("hash"))
    counters = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(PAIR_MASK)).alias(f"c{i}") for i in range(COUNTERS)]
    sums = rows.groupBy(*keys).agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in range(WHOLE)), F.count("*").alias("pairs"), *counters)
    halves = [part for i in range(COUNTERS) for part in (F.col(f"c{i}").bitwiseAND(POWER - 1), F.shiftrightunsigned(f"c{i}", 32))]
    return sums.select(*keys, F.array(*(F.col(f"n{i}").bitwiseAND(POWER - 1) for i in range(WHOLE)),
                                      F.col("pairs").bitwiseAND(POWER - 1), *halves).alias("fingerprint"))


def insert(fingerprint: Column, other: Column) -> Column:
    """The fingerprint of both texts' paragraphs together."""
    return F.zip_with(fingerprint, other, lambda a, b: F.pmod(a + b, F.lit(POWER)))


def delete(fingerprint: Column, other: Column) -> Column:
    """The fingerprint without the other text's paragraphs, which it must contain."""
    return F.zip_with(fingerprint, other, lambda a, b: F.pmod(a - b, F.lit(POWER)))


def to_hex(fingerprint: Column) -> Column:
    """The fingerprint as text, eight hexadecimal digits for each number."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda n: F.lpad(F.hex(n), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of word pairs that two texts have in common; 1 for equal fingerprints.

    A counter's surplus of set over unset bits is a random projection of the
    text's pair counts, so sums of squares over the counters estimate squared distances.
    """
    def surplus(print_: Column) -> Column:
        return F.transform(F.slice(print_, WHOLE + 2, 2 * COUNTERS), lambda c: (2 * c - F.get(print_, F.lit(WHOLE))).cast("double"))

    def square(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)

    apart = square(F.zip_with(surplus(a), surplus(b), lambda x, y: x - y))
    both = square(surplus(a)) + square(surplus(b))
    return F.when(a == b, 1.0).when(both == 0, 0.0).otherwise(F.greatest(F.lit(0.0), 1 - apart / both))


def compare_versions(docs: DataFrame) -> DataFrame:
    """The other columns of ``docs`` (row, next_row, text, edited, ...) with fingerprints of both texts and how alike they are.

    ``row`` is different in every row; ids may repeat or be null.  ``near_edited`` compares the text with its edited version, and
    ``near_next`` with the text of the row that ``next_row`` names.  Other columns must not be named like the results.
    """
    versions = F.inline(F.array(*(F.struct(F.lit(flag).alias("is_edited"), F.col(name).alias("text")) for flag, name in ((False, "text"), (True, "edited")))))
    prints = stored(fingerprint_texts(docs.select("row", versions), ["row", "is_edited"]), "fingerprints")
    own, edited = (prints.where(F.col("is_edited") == flag) for flag in (False, True))
    before, after, following = F.col("before"), F.col("after"), F.col("following")
    return (docs.drop("text", "edited").join(own.select("row", F.col("fingerprint").alias("before")), "row")
            .join(edited.select("row", F.col("fingerprint").alias("after")), "row")
            .join(own.select(F.col("row").alias("next_row"), F.col("fingerprint").alias("following")), "next_row")
            .select(*(c for c in docs.columns if c not in ("row", "next_row", "text", "edited")), to_hex(before).alias("fingerprint"),
                    to_hex(after).alias("edited_fingerprint"), likeness(before, after).alias("near_edited"),
                    likeness(before, following).alias("near_next")))
