"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by how often it has them.  The word's hash
gives it two Gamma(2, 1) numbers r and c and a uniform shift b.  They quantise
the weight, t = floor(ln(weight) / r + b), and rank the word by
ln c - r (t - b + 1).  The lowest rank of two documents falls on the same word
and the same t with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.

Instead of sampling every word many times, words are dealt by hash to 128 bins,
and the lowest of each bin goes into the fingerprint.  A word that is used
often counts as several words of weight 4 and a rest, which leaves the
similarity as it is and keeps any bin from standing for much more weight than
the others.  ``likeness`` is the share of equal bins among those that
either document fills.

All of it is Column expressions over one row, so fingerprints need no shuffle.
Words are cut at ASCII white space and compared in lower case.  A text without
words has an empty fingerprint; two such texts have likeness 1.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decennial.llm.common import stored

BIN_BITS, VALUE_BITS, RANK_BITS = 7, 17, 39
PART_WEIGHT = 4
BLOCK_ROWS = 1000       # mean number of documents whose neighbours one window finds


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, not at every mention."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _uniform(hashed: Column, high: bool) -> Column:
    """A number between 0 and 1 from either half of a 64-bit hash."""
    half = F.shiftrightunsigned(hashed, 32) if high else hashed.bitwiseAND(0xFFFFFFFF)
    return (half + 0.5) / float(1 << 32)


def _sample(term: Column, weight: Column) -> Column:
    """Bin, rank and value of a weighted term (a hash) in one sortable number."""
    def ranked(one: Column, two: Column) -> Column:
        r = -F.ln(_uniform(one, True) * _uniform(one, False))
        log_c = F.ln(-F.ln(_uniform(two, True) * _uniform(two, False)))
        shift = _uniform(term, True)
        return _let(F.struct(r.alias("r"), F.floor(F.ln(weight) / r + shift).alias("t")), lambda s: (
            F.shiftleft(term.bitwiseAND((1 << BIN_BITS) - 1), VALUE_BITS + RANK_BITS)
            .bitwiseOR(F.shiftleft(((log_c - s["r"] * (s["t"] - shift + 1) + 124) * float(1 << 32)).cast("long"), VALUE_BITS))
            .bitwiseOR((F.shiftrightunsigned(term, 16) + s["t"] * 7919).bitwiseAND((1 << VALUE_BITS) - 1))))

    return _let(F.struct(F.xxhash64(term, F.lit(1)).alias("a"), F.xxhash64(term, F.lit(2)).alias("b")),
                lambda h: ranked(h["a"], h["b"]))


def fingerprint(text: Column) -> Column:
    """Codes (bin and value, 24 bits) of the filled bins, in the bins' order."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    hashes = F.sort_array(F.transform(words, lambda w: F.xxhash64(w)))
    ends = lambda s: F.array_compact(F.transform(s, lambda h, i: F.when(~h.eqNullSafe(F.get(s, i + 1)), i)))
    parts = lambda term, uses: F.transform(F.sequence(F.lit(0), F.floor((uses - 1) / PART_WEIGHT).cast("int")), lambda n: (
        _let(F.xxhash64(term, n), lambda part: _sample(
            part, F.least(uses - n * PART_WEIGHT, F.lit(PART_WEIGHT)).cast("double")))))
    weighted = lambda s: _let(ends(s), lambda e: F.flatten(F.transform(e, lambda end, i: parts(
        F.get(s, end), end - F.coalesce(F.get(e, i - 1), F.lit(-1))))))
    lowest = lambda k: F.transform(F.filter(k, lambda x, i: ~_bin(x).eqNullSafe(_bin(F.get(k, i - 1)))), _code)
    return _let(hashes, lambda s: _let(F.sort_array(weighted(s)), lowest))


def _bin(key: Column) -> Column:
    return F.shiftrightunsigned(key, VALUE_BITS + RANK_BITS)


def _code(key: Column) -> Column:
    return F.shiftleft(_bin(key), VALUE_BITS).bitwiseOR(key.bitwiseAND((1 << VALUE_BITS) - 1)).cast("int")


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprints."""
    bins = lambda f: F.transform(f, lambda c: F.shiftright(c, VALUE_BITS))
    filled = F.size(F.array_union(bins(a), bins(b)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def as_text(codes: Column) -> Column:
    """Six hexadecimal digits a code."""
    return F.array_join(F.transform(codes, lambda c: F.lower(F.lpad(F.hex(c), 6, "0"))), "")


def with_next(docs: DataFrame, doc_id: str, text: str, derived: dict[str, Column]) -> DataFrame:
    """Adds the ``derived`` columns, and for these and ``text`` a column
    ``next_<name>`` of the next document by descending id; after the last one
    comes the first.  Null ids come last, in an order fixed by content.

    Ids are cut into blocks of about ``BLOCK_ROWS``, each sorted by itself; the
    first document of the following block is sent along to close the gap.
    """
    span = docs.agg(F.count("*").alias("n"), F.min(doc_id).alias("low"), F.max(doc_id).alias("high")).first()
    low, high = span["low"] or 0, span["high"] or 0
    blocks = -(-max(span["n"], 1) // BLOCK_ROWS)
    tie = F.xxhash64(text)
    # In doubles: the difference of two ids may not fit into 64 bits.
    block = F.coalesce(F.floor((F.col(doc_id).cast("double") - float(low)) / (float(high) - float(low) + 1) * blocks),
                       -1 - F.pmod(tie, F.lit(blocks)))
    rows = docs.withColumn("_block", block).withColumn("_tie", tie)
    order = [F.col(doc_id).desc_nulls_last(), F.col("_tie").desc()]
    heads = stored(rows.groupBy("_block").agg(F.max(F.struct(F.col(doc_id), F.col("_tie"))).alias("head")), "block-heads")
    in_turn = Window.orderBy(F.desc("_block"))      # a row per block
    previous = heads.select(
        F.coalesce(F.lag("_block").over(in_turn), F.min("_block").over(Window.partitionBy())).alias("_to"),
        F.col("_block").alias("_from"), F.col(f"head.{doc_id}").alias("_head_id"), F.col("head._tie").alias("_head_tie"))
    carried = (rows.join(stored(previous, "block-order"), (F.col("_block") == F.col("_from"))
                         & F.col(doc_id).eqNullSafe(F.col("_head_id")) & (F.col("_tie") == F.col("_head_tie")))
               .withColumn("_block", F.col("_to")).select(*rows.columns, F.lit(True).alias("_carried")))
    inside = Window.partitionBy("_block").orderBy("_carried", *order)
    return (rows.withColumn("_carried", F.lit(False)).union(carried).withColumns(derived)
            .select("*", *[F.lead(v).over(inside).alias(f"next_{v}") for v in (text, *derived)])
            .where(~F.col("_carried")).drop("_block", "_tie", "_carried"))
