"""Near-duplicate detection: word-shingle SimHash, pigeonhole blocking and connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from faultmart.llm.blocking import PAGE_SIZE, block_masks, candidate_tiles
from faultmart.llm.selection import filter_by_ids, text_hash
from faultmart.llm.texts import (
    flatten_bytes,
    lengths_to_offsets,
    batched_udf,
    split_words,
    sanitize_text,
)
from faultmart.operators.components import connected_components
from faultmart.operators.joins import Lookup
from faultmart.sources.scratch import materialize

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every shingle."""
    words = split_words(pc.ascii_lower(texts.cast(pa.string())))
    word_bytes, offsets = flatten_bytes(
        pc.binary_join_element_wise(words.values, "", " ")
    )
    text_offsets = lengths_to_offsets(words.count())
    word_index = np.arange(len(words.owner))
    text_end = text_offsets[words.owner + 1]
    is_start = (word_index + shingle_words <= text_end) | (
        word_index == text_offsets[words.owner]
    )
    starts = offsets[word_index[is_start]]
    ends = offsets[np.minimum(word_index + shingle_words, text_end)[is_start]] - 1
    data = word_bytes.tobytes()
    spans = zip(memoryview(starts), memoryview(ends), strict=True)
    hashes = (xxh64_intdigest(data[start:end], _SEED) for start, end in spans)
    return words.owner[is_start], np.fromiter(hashes, "<u8", len(starts))


def _majority_bits(texts: pa.Array, shingle_words: int) -> pa.Array:
    text_index, hashes = _shingle_hashes(texts, shingle_words)
    bit_counts = [
        np.bincount(text_index * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_index, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def shingle_fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of `text`: the bits set in more than half of its XXH64 shingle hashes.

    ASCII letters are lowercased, words are joined by one space, and duplicate shingles are counted.
    A text shorter than `shingle_words` forms one shingle. A text with no words has fingerprint 0.
    """
    return batched_udf(lambda texts: _majority_bits(texts, shingle_words), "long")(
        sanitize_text()
    )


def _spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to at most one edge per node, preserving connected components."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    root = np.arange(len(nodes))
    while True:
        low, high = np.sort(root[endpoints.reshape(2, -1)], axis=0)
        if (low == high).all():
            return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]


def _build_similarity_edges(
    distinct_fingerprints: DataFrame, max_distance: int, blocks: int, page_size: int
) -> DataFrame:
    """Build edges connecting all similar fingerprints, reducing dense clusters to star graphs."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_edges = [np.empty((2, 0), np.int64)]
            for tile in zip(*batch.columns, strict=True):
                left, right = (side.values.to_numpy() for side in tile)
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                rows, columns = np.nonzero(
                    (distances <= max_distance) & (distances > 0)
                )
                edges = np.stack([left[rows], right[columns]])
                batch_edges.append(
                    _spanning_edges(edges) if len(rows) > page_size else edges
                )
            yield pa.record_batch(
                list(_spanning_edges(np.hstack(batch_edges))), ["one", "other"]
            )

    tiles = candidate_tiles(
        distinct_fingerprints, block_masks(max_distance, blocks), page_size
    )
    sides = (F.col(f"{side}.fingerprint").alias(side) for side in ("left", "right"))
    return (
        tiles.filter("row <= column")
        .select(*sides)
        .mapInArrow(verify_candidates, "one long, other long")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    blocks: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `is_first` and `text_hash` for each row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in the connected component. Fingerprints are split into `blocks` blocks; the default
    guarantees that similar fingerprints share at least two. Joining on shared blocks and comparing
    the candidates finds every match. Fingerprints are deduplicated before the join.

    `is_first` marks each group's representative: the document with the smallest id, with ties
    broken by the smallest `text_hash`.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. Null ids sort last; a group with only null ids has a null `component_id`. Other
    columns are ignored.
    """
    fingerprint = shingle_fingerprint(shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(docs.select("doc_id", text_hash(), fingerprint))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    min_sort_key = F.min(sort_key).alias("first")
    row_count = F.count("*").alias("rows")
    fingerprint_stats = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(min_sort_key, row_count)
    )
    blocks = blocks or max_distance + 2
    edges = _build_similarity_edges(
        fingerprint_stats.select("fingerprint"), max_distance, blocks, page_size
    )
    components = connected_components(edges, "one", "other").toDF(
        "fingerprint", "component"
    )
    duplicates = materialize(
        fingerprint_stats.join(components, "fingerprint", "left")
        .filter("rows > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = duplicates.groupBy("component").agg(F.min("first").alias("first"))
    assignments = Lookup(representatives, "component").join_to(
        duplicates.select("fingerprint", "component")
    )
    joined = Lookup(assignments.drop("component"), "fingerprint").join_to(
        doc_fingerprints, "left"
    )
    representative = F.coalesce("first", sort_key)
    return joined.select(
        "doc_id",
        "fingerprint",
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("is_first"),
        "text_hash",
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `near_duplicate_groups`.

    Most rows are filtered by id alone. Rows with null or non-unique ids are also matched on text
    hash. Among rows with the same id and text, the one whose JSON form sorts first is kept.
    """
    flagged_ids = materialize(
        groups.groupBy("doc_id")
        .agg(F.bool_or("is_first").alias("stays"), F.count("*").alias("rows"))
        .filter("NOT stays OR rows > 1 OR doc_id IS NULL")
    )
    unique_docs = filter_by_ids(
        docs.filter("doc_id IS NOT NULL"), flagged_ids, "left_anti"
    )
    ambiguous_ids = flagged_ids.filter("stays").selectExpr("doc_id AS unclear_id")
    if ambiguous_ids.isEmpty():
        return unique_docs

    representatives = groups.filter("is_first").join(
        ambiguous_ids, F.expr("doc_id <=> unclear_id"), "left_semi"
    )
    key_lookup = Lookup(
        representatives.select(F.struct("doc_id", "text_hash").alias("key")).distinct(),
        "key",
    )
    keyed_docs = docs.select(
        F.struct("doc_id", text_hash()).alias("key"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.to_json("row"))
    )
    deduplicated = (
        key_lookup.join_to(keyed_docs, "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return unique_docs.union(deduplicated.select("row.*"))
