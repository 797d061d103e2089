"""Short fingerprints of texts: one-permutation MinHash, all in column expressions.

Every shingle is hashed once. The top bits of the hash name a bin, and each bin keeps its smallest
hash. An empty bin borrows the value of a bin that a fixed random order for that bin picks, so
short texts compare as well as long ones. The low bits of the bins make up the fingerprint, and
the likeness of two is corrected for bins that agree by chance.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BIN_BITS = 7
BINS = 1 << BIN_BITS
BITS = 8
SHINGLE_WORDS = 5
# How many bins an empty bin tries one by one before it ranks all filled ones.
TRIES = 12


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _bin(value: Column) -> Column:
    return F.shiftright(value, 64 - BIN_BITS) + BINS // 2


def _is_empty(value: Column) -> Column:
    """The largest hash of a bin marks that no shingle fell into it."""
    low = (1 << 64 - BIN_BITS) - 1
    return value.bitwiseAND(F.lit(low)) == low


def _donated(bins: Column, at: Column) -> Column:
    """The value that the empty bin ``at`` takes over from a filled one."""
    rng = random.Random(7)
    tries = [F.lit([rng.randrange(BINS) for _ in range(BINS)]) for _ in range(TRIES)]
    first = [_let(F.get(bins, F.get(order, at)), lambda v: F.when(~_is_empty(v), v)) for order in tries]
    ranked = F.array_min(F.transform(F.filter(bins, lambda v: ~_is_empty(v)),
                                     lambda v: F.struct(F.xxhash64(at, _bin(v)).alias("rank"), v.alias("v"))))
    return F.coalesce(*first, ranked["v"])


def bin_codes(text: Column | str) -> Column:
    """The fingerprint of a text as an array of ``BINS`` small numbers; null and wordless texts have none.

    Shingles are runs of five words between white space, lower-cased. A shorter text has one shingle.
    """
    # One hash per word, then one per run of words: regular expressions see the text once.
    words = F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), F.lit(0)), lambda w: F.xxhash64(w))
    last = lambda w: F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))
    hashes = _let(words, lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(0), last(w)), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))))
    marks = F.lit([(b - BINS // 2 + 1 << 64 - BIN_BITS) - 1 for b in range(BINS)])
    ordered = F.sort_array(F.concat(hashes, marks))
    bins = _let(ordered, lambda s: F.filter(
        s, lambda v, i: (i == 0) | (_bin(v) != _bin(F.get(s, F.greatest(i - 1, F.lit(0)))))))
    filled = _let(bins, lambda b: F.transform(b, lambda v, i: F.when(_is_empty(v), _donated(b, i)).otherwise(v)))
    return F.transform(filled, lambda v: v.bitwiseAND(F.lit((1 << BITS) - 1)).cast("short"))


def packed(codes: Column | str) -> Column:
    """Codes as hexadecimal digits; no codes give an empty string."""
    return F.coalesce(F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c), BITS // 4, "0")), ""), F.lit(""))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of common shingles (0 to 1), without the agreement expected by chance.

    Two texts without words are alike, and one without words is unlike any other.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / BINS
    chance = 1.0 / (1 << BITS)
    return (F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0)
            .otherwise(F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))))


def with_next_row(rows: DataFrame, key: str, columns: list[str], range_rows: int = 5000) -> DataFrame:
    """Add ``next_<column>`` of the row with the next smaller key; the smallest key's is the largest's.

    The keys are cut into ranges of about ``range_rows`` rows. The largest row of each range is also
    sent to the range above, whose smallest row it follows, so ranges need nothing else of each
    other and no task holds more than its own. Keys must be distinct and not null.
    """
    ids = rows.select(F.col(key).alias("k"))
    count = max(1, ids.count() // range_rows)
    ends = sorted(r["top"] for r in ids.repartitionByRange(min(count, 20_000), "k").groupBy(F.spark_partition_id())
                  .agg(F.max("k").alias("top")).collect() if r["top"] is not None)
    if not ends:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    tops = F.lit(ends)
    # Binary search for the number of range ends below the key.
    steps = [1 << s for s in reversed(range(len(ends).bit_length()))]
    own = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.get(tops, at + step - 1) < F.col(key), at + step).otherwise(at))
    above = F.pmod(F.col("range") + 1, F.lit(len(ends)))
    dealt = (rows.withColumn("range", own)
             .withColumn("copy", F.explode(F.when(F.get(tops, F.col("range")) == F.col(key), F.array(F.lit(False), F.lit(True)))
                                           .otherwise(F.array(F.lit(False)))))
             .withColumn("range", F.when(F.col("copy"), above).otherwise(F.col("range"))))
    down = Window.partitionBy("range").orderBy("copy", F.desc(key))
    following = [F.lead(c).over(down).alias(f"next_{c}") for c in columns]
    return dealt.select("*", *following).where(~F.col("copy")).drop("range", "copy")
