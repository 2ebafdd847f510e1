"""Order MinHash fingerprints: sketches that notice moved text, not only changed text.

A text's k-mers are runs of ``k`` words, numbered by occurrence so that repeats
count.  A hash deals them out to ``bins``; each bin keeps its ``pick`` smallest,
puts them back into text order and hashes them together.  The share of equal
bins falls with the edit distance of two texts.  Everything is computed within
a row by SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

PLACE_BITS = 24  # of a packed number: the place in the text; the 39 bits above hold a hash
PLACE = (1 << PLACE_BITS) - 1
LONGEST = 32  # code points in a word; longer ones are read letter by letter


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def packed(digest: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(digest, 25), PLACE_BITS).bitwiseOR(place.bitwiseAND(PLACE))


def hashed(entry: Column) -> Column:
    return F.shiftright(entry, PLACE_BITS)


def numbered(entries: Column) -> Column:
    """Sorted (k-mer, place) entries with each k-mer's hash now covering its occurrence number."""
    rank = lambda entry, nth: packed(F.xxhash64(hashed(entry), nth), entry)
    at = F.sequence(F.lit(0), F.size(entries) - 1)
    starts = F.filter(at, lambda i: (i == 0) | (hashed(F.get(entries, i)) != hashed(F.get(entries, i - 1))))
    runs = lambda s: F.flatten(F.transform(s, lambda start, i: F.transform(
        F.slice(entries, start + 1, F.coalesce(F.get(s, i + 1), F.size(entries)) - start), lambda e, nth: rank(e, nth))))
    return let(starts, lambda s: F.when(F.size(s) == F.size(entries), F.transform(entries, lambda e: rank(e, F.lit(0))))
               .otherwise(runs(s)))


def words_of(text: Column) -> Column:
    """What single spaces part; a word over ``LONGEST`` gives the four letters from each of its places on.

    So a text written without spaces also has k-mers in proportion to its length.
    """
    words = F.split(text, " ", -1)
    letters = lambda word: let(F.split(word, ""), lambda c: F.transform(
        c, lambda letter, i: F.concat_ws("", letter, *(F.get(c, i + j) for j in (1, 2, 3)))))
    return F.when(text.rlike(f"(?:^| )[^ ]{{{LONGEST + 1}}}"), F.flatten(F.transform(
        words, lambda w: F.when(F.length(w) > LONGEST, letters(w)).otherwise(F.array(w))))).otherwise(words)


def fingerprint(text: Column, k: int = 2, bins: int = 32, pick: int = 2) -> Column:
    """Array of ``bins`` hashes of 32 bits, -1 for a bin without k-mers.

    ``bins`` is a power of two; the words are those of ``words_of``.  A text shorter
    than ``k`` words is one k-mer; null counts as empty.  Equal texts have equal
    fingerprints.
    """
    bin_bits = bins.bit_length() - 1
    bin_of = lambda entry: F.shiftright(entry, 63 - bin_bits)
    words = words_of(F.coalesce(text, F.lit("")))
    grams = lambda w: F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - k, F.lit(0))),
                                  lambda i: packed(F.xxhash64(*(F.get(w, i + j) for j in range(k))), i.cast("bigint")))
    smallest = lambda e: F.filter(e, lambda x, i: (i < pick) | (bin_of(F.get(e, i - pick)) != bin_of(x)))
    in_order = lambda kept: F.transform(F.array_sort(F.transform(
        kept, lambda x: F.struct(x.bitwiseAND(PLACE).alias("place"), hashed(x).alias("gram")))), lambda x: x["gram"])
    tuples = lambda kept: F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda b: let(
        F.filter(kept, lambda x: bin_of(x) == b),
        lambda own: F.when(F.size(own) == 0, F.lit(-1).cast("bigint"))
        .otherwise(F.shiftrightunsigned(F.xxhash64(in_order(own)), 32))))
    return let(words, lambda w: let(F.sort_array(grams(w)), lambda e: let(F.sort_array(numbered(e)), lambda r: let(smallest(r), tuples))))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bins among those that either fingerprint fills, 0 to 1."""
    both = F.zip_with(a, b, lambda x, y: F.when((x >= 0) | (y >= 0), (x == y).cast("int")))
    used = F.filter(both, lambda x: x.isNotNull())
    return F.when(F.size(used) == 0, 1.0).otherwise(F.size(F.filter(used, lambda x: x == 1)) / F.size(used))


def as_text(prints: Column) -> Column:
    """Eight hexadecimal digits for each bin, dashes for empty ones."""
    return F.array_join(F.transform(prints, lambda x: F.when(x < 0, "--------").otherwise(F.lpad(F.lower(F.hex(x)), 8, "0"))), "")


def block_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at or below ``key``; -1 for null.  Searched in two steps."""
    rows = [bounds[i:i + 256] for i in range(0, len(bounds), 256)]
    below = lambda values: F.size(F.filter(values, lambda b: b <= key))
    numbers = lambda values: F.array(*(F.lit(int(v)).cast("bigint") for v in values))
    if not rows:
        return F.when(key.isNull(), -1).otherwise(0)
    row = below(numbers([r[0] for r in rows]))
    within = below(F.get(F.array(*map(numbers, rows)), F.greatest(row - 1, F.lit(0))))
    return F.when(key.isNull(), -1).otherwise(F.greatest(row - 1, F.lit(0)) * 256 + within)


def neighbours(rows: DataFrame, key: str, text: str, block_rows: int = 2000,
               most_blocks: int = 65_000) -> tuple[DataFrame, WindowSpec]:
    """``rows(key, text)`` plus guests, and a window in which the following row is the next lower ``key``.

    The row after the last is the first.  Null keys come last; rows with equal keys are
    ordered by the hash of their text.  Rows are to be dealt out once, to blocks of neighbouring
    keys; each block gets a copy of the row that follows it, flagged ``guest``, to be dropped
    after use.  So no task needs more than a block.
    """
    blocks = min(most_blocks, rows.count() // block_rows)
    bounds = []
    if blocks > 1:
        shares = [i / blocks for i in range(1, blocks)]
        bounds = sorted(set(rows.agg(F.percentile_approx(key, shares, 10 * blocks)).first()[0] or []))
    placed = rows.select(key, text, block_of(F.col(key), bounds).alias("block"), F.xxhash64(text).alias("tie"))
    # The first row of each block, without its text: one small row a block.
    firsts = placed.groupBy("block").agg(F.max(F.struct(key, "tie")).alias("top"))
    receivers = firsts.select("top", F.coalesce(F.lag("block").over(Window.orderBy(F.desc("block"))),
                                                F.min("block").over(Window.partitionBy())).alias("to"))
    guests = (placed.join(F.broadcast(receivers), placed[key].eqNullSafe(receivers["top"][key]) & (placed["tie"] == receivers["top"]["tie"]))
              .select(key, text, F.col("to").alias("block"), "tie", F.lit(True).alias("guest")).dropDuplicates(["block"]))
    return (placed.withColumn("guest", F.lit(False)).unionByName(guests),
            Window.partitionBy("block").orderBy("guest", F.desc_nulls_last(key), F.desc("tie")))
