"""SimHash fingerprints and the search for close ones, with SQL functions alone.

The fingerprint is Charikar's (2002). The search uses the permuted tables of Manku, Jain and Das
Sarma (2007): each table brings one choice of blocks to the front, and only fingerprints with the
same front are compared. A join needs no sorted order, so the front is taken with a mask.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultmart.llm.blocking import BITS, PAGE_SIZE, block_masks, candidate_tiles
from faultmart.llm.selection import text_hash
from faultmart.operators.joins import Lookup
from faultmart.sources.scratch import materialize

# The votes for bits n and n + 32 are summed in the two halves of one long.
_HALF_BITS = BITS // 2
_HALF_LOW_BITS_MASK = 1 << _HALF_BITS | 1
_DOCUMENT_KEY = ("doc_id", "text_hash")


def simhash(docs: DataFrame, term_words: int = 2, max_weight: int = 32) -> DataFrame:
    """The 64-bit `fingerprint` of each whole text, beside its `doc_id` and `text_hash`.

    A term begins at every word and has up to `term_words` lower-cased words. Each occurrence votes
    for the bits that are set in the term's hash and against the others. Its weight is the bytes in
    its words, up to `max_weight`: long terms are rarer and say more. A bit is set if its votes add
    up to more than zero, so a null or blank text has fingerprint 0.

    Rows that repeat both id and text give one row; a null id is an id like any other. Other columns
    are ignored. Votes are summed where the text is read, and only the sums are shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        text_hash(),
        F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0).alias("words"),
    )
    places = [f"word_{place}" for place in range(term_words)]
    shifted = (
        F.slice("words", n, F.size("words")).alias(name)
        for n, name in enumerate(places, 1)
    )
    length = sum(F.zeroifnull(F.octet_length(name)) for name in places)
    terms = split.select(*_DOCUMENT_KEY, F.inline_outer(F.arrays_zip(*shifted))).select(
        *_DOCUMENT_KEY,
        F.xxhash64(*places).alias("hash"),
        F.least(length, F.lit(max_weight)).cast("long").alias("weight"),
    )
    votes = terms.groupBy(*_DOCUMENT_KEY).agg(
        F.sum("weight").alias("total"),
        *(
            F.expr(
                f"sum(((hash >>> {bit}) & {_HALF_LOW_BITS_MASK}) * weight) AS ayes_{bit}"
            )
            for bit in range(_HALF_BITS)
        ),
    )
    won = (
        f"(bigint(2 * ((ayes_{bit % _HALF_BITS} >>> {bit - bit % _HALF_BITS}) & {2**_HALF_BITS - 1}) > total)"
        f" << {bit})"
        for bit in range(BITS)
    )
    return votes.select(*_DOCUMENT_KEY, F.expr(" | ".join(won)).alias("fingerprint"))


def hamming_distance(one: Column, other: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return F.bit_count(one.bitwiseXOR(other))


def hamming_similarity(one: Column, other: Column) -> Column:
    """The share of equal bits: 1 for equal texts and about a half for unrelated ones."""
    return 1 - hamming_distance(one, other) / BITS


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def _count_by_fingerprint(prints: DataFrame) -> DataFrame:
    return materialize(
        prints.groupBy("fingerprint").agg(F.count("*").alias("documents")).dropna()
    )


def _find_matches(
    classes: DataFrame, radius: int, blocks: int, page_size: int
) -> DataFrame:
    """Rows of a class `one` and an array of `others` close to it; each pair is met only once."""
    masks = block_masks(radius, blocks)
    all_masks = F.array(*(F.lit(mask).cast("long") for mask in masks))
    own = F.col("one.fingerprint")

    def is_new_match(other: Column) -> Column:
        differing = own.bitwiseXOR(other["fingerprint"])
        earlier = F.slice(all_masks, 1, F.col("table"))
        met_before = F.exists(earlier, lambda mask: differing.bitwiseAND(mask) == 0)
        return (F.bit_count(differing) <= radius) & (differing != 0) & ~met_before

    probes = candidate_tiles(classes, masks, page_size).select(
        "table", F.explode("left").alias("one"), "right"
    )
    return probes.select("one", F.filter("right", is_new_match).alias("others"))


def find_similar_pairs(
    prints: DataFrame, radius: int = 3, blocks: int = 5, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Every pair of different fingerprints within the radius: `fingerprint`, `other`, `distance`.

    Copies count as one, and `prints` tells which documents have a fingerprint. Null fingerprints
    match nothing. More blocks mean more tables with smaller buckets, and the same result.
    """
    matches = _find_matches(_count_by_fingerprint(prints), radius, blocks, page_size)
    pairs = matches.select(
        "one.fingerprint", F.explode("others.fingerprint").alias("other")
    )
    apart = hamming_distance(F.col("fingerprint"), F.col("other"))
    return pairs.filter("fingerprint < other").withColumn("distance", apart)


def count_neighbours(
    prints: DataFrame, radius: int = 3, blocks: int = 5, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add or replace `n_near`, the number of other rows whose `fingerprint` is within the radius.

    Copies and repeated rows count, but no pairs are formed. A null fingerprint has no neighbours.
    All other columns are kept.
    """
    prints = prints.drop("n_near").select("fingerprint", F.struct("*").alias("row"))
    classes = _count_by_fingerprint(prints)
    documents = F.aggregate(
        "others.documents", F.lit(0).cast("long"), lambda sum_, n: sum_ + n
    )
    close = _find_matches(classes, radius, blocks, page_size).select(
        "one.fingerprint", documents
    )
    copies = classes.filter("documents > 1").selectExpr(
        "fingerprint", "documents - 1 AS n_near"
    )
    near = (
        copies.union(close).groupBy("fingerprint").agg(F.sum("n_near").alias("n_near"))
    )
    counted = Lookup(near.filter("n_near > 0"), "fingerprint").join_to(prints, "left")
    return counted.select("row.*", F.zeroifnull("n_near").alias("n_near"))
