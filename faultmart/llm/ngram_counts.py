"""Compute corpus-wide n-gram counts and join them back to every occurrence.

The count table grows with the corpus, so it is never broadcast or pruned. Documents are stored in
chunks of a few megabytes. Each chunk pre-aggregates its n-grams and sends them to shards
partitioned by hash. Each shard sums the counts and returns the totals in request order. This limits
skew: a shard receives an n-gram at most once per chunk, regardless of its frequency.

If there are too many chunks for one shard's fan-in, they are partitioned into sections, each with
its own shards. These aggregate their section and query global shards in the same way before
responding. Global shards receive an n-gram at most once per section: about 1,500 times at 100 TB.

N-grams are identified by 64-bit hashes. Each chunk-to-shard request is shuffled as a single row.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultmart.llm.texts import (
    to_binary_array,
    flatten_bytes,
    hash_pairs,
    hash_values,
    to_list_array,
    factorize,
    lengths_to_offsets,
    iter_slices,
    split_words,
    to_numpy,
    sanitize_text,
)
from faultmart.sources.scratch import materialize

CHUNK_BYTES = 4 << 20
SHARD_TOKENS = 1 << 20
SECTION_CHUNKS = 1 << 14

_START_HASH = np.uint64(1)
_END_HASH = np.uint64(2)
_CHUNK_SCHEMA = (
    "doc_ids array<long>, training array<boolean>, lengths array<long>,"
    " words binary, tokens binary"
)
_REQUEST_SCHEMA = "asker long, shard long, hashes binary, counts binary"
_RESPONSE_SCHEMA = "asker long, shard long, totals binary, known long"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when their action ends instead of waiting for garbage collection.

    Applies to writes inside the block and to actions on DataFrames created inside it.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _release_memory() -> None:
    """Release unused memory from this process's Arrow pool, since NumPy can't reuse it."""
    pa.default_memory_pool().release_unused()


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each slice of non-negative integers as varints (7 bits per byte, low bits first)."""
    widths = np.ones(len(values), np.int64)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    starts = lengths_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, starts[offsets])


def decode_varints(encoded: pa.Array) -> np.ndarray:
    """Decode the output of `encode_varints` into a flat integer array."""
    data = flatten_bytes(encoded)[0]
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        has_more = data[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return values


@dataclass(frozen=True)
class Chunk:
    """A batch of documents stored as a flat `tokens` array indexing into the hashes in `words`."""

    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of_documents(cls, docs: pa.RecordBatch) -> "Chunk":
        """Lowercase ASCII letters, split texts into words and append an end token to each text."""
        words = split_words(pc.ascii_lower(docs["text"]))
        vocabulary, codes = factorize(words.values)
        tokens = np.insert(codes + 1, np.cumsum(words.count()), 0)
        hashes = np.insert(hash_values(vocabulary), 0, _END_HASH)
        return cls(
            docs["doc_id"],
            to_numpy(docs["training"]),
            words.count() + 1,
            hashes,
            tokens,
        )

    @classmethod
    def from_row(cls, row: pa.RecordBatch) -> "Chunk":
        """Deserialize a chunk from the output of `to_row`."""
        return cls(
            row["doc_ids"].flatten(),
            to_numpy(row["training"].flatten()),
            to_numpy(row["lengths"].flatten()),
            flatten_bytes(row["words"])[0].view("<u8"),
            decode_varints(row["tokens"]),
        )

    def to_row(self) -> pa.RecordBatch:
        """Serialize the chunk as a single-row record batch."""
        per_document = {
            "doc_ids": self.doc_ids,
            "training": self.training,
            "lengths": self.lengths,
        }
        return pa.record_batch(
            {
                name: to_list_array(values, [len(values)])
                for name, values in per_document.items()
            }
            | {
                "words": to_binary_array(
                    self.words.astype("<u8"), lengths_to_offsets([len(self.words)])
                ),
                "tokens": encode_varints(
                    self.tokens, lengths_to_offsets([len(self.tokens)])
                ),
            }
        )

    @property
    def firsts(self) -> np.ndarray:
        """The offset of each document's first token."""
        return lengths_to_offsets(self.lengths)[:-1]

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        if order == 1:
            distinct_hashes, codes = np.unique(self.words, return_inverse=True)
            return distinct_hashes, codes[self.tokens]
        hashes = word_hashes = self.words[self.tokens]
        for _ in range(order - 1):
            context = np.roll(hashes, 1)
            context[self.firsts] = _START_HASH
            hashes = hash_pairs(context, word_hashes)
        return np.unique(hashes, return_inverse=True)


def _build_requests(
    requester_id: pa.Scalar,
    hashes: np.ndarray,
    counts: np.ndarray,
    n_shards: int,
    first_shard: int = 0,
) -> pa.RecordBatch:
    """Range-partition sorted hashes and their counts into one request row per non-empty shard."""
    shard_ids = (
        (hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    ).astype(int)
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=n_shards))
    return pa.record_batch(
        {
            "asker": pa.repeat(requester_id, len(offsets) - 1),
            "shard": first_shard + shard_ids[offsets[:-1]],
            "hashes": to_binary_array(hashes.astype("<u8"), offsets),
            "counts": encode_varints(counts, offsets),
        }
    )


def _decode_hashes(asked: pa.Table) -> np.ndarray:
    return flatten_bytes(asked["hashes"].combine_chunks())[0].view("<u8")


def _sum_request_counts(asked: pa.Table, codes: np.ndarray) -> np.ndarray:
    """Sum the request counts by hash, where `codes` holds each hash's factorized index."""
    return np.bincount(codes, decode_varints(asked["counts"].combine_chunks())).astype(
        np.int64
    )


def _build_responses(asked: pa.Table, totals: np.ndarray, n_distinct: int) -> pa.Table:
    """Return a total per requested hash. Only the lowest requester id receives `n_distinct`."""
    offsets = lengths_to_offsets(to_numpy(pc.binary_length(asked["hashes"]))) // 8
    requester_ids = to_numpy(asked["asker"])
    return pa.table(
        {
            "asker": requester_ids,
            "shard": asked["shard"],
            "totals": encode_varints(totals, offsets),
            "known": np.where(requester_ids == requester_ids.min(), n_distinct, 0),
        }
    )


def _resolve_requests(asked: pa.Table) -> pa.Table:
    """Compute the responses for a global shard, which receives all counts for its n-grams."""
    _release_memory()
    codes = factorize(_decode_hashes(asked))[1]
    totals = _sum_request_counts(asked, codes)
    return _build_responses(asked, totals[codes], np.count_nonzero(totals))


def _relay_responses(asked: pa.Table, heard: pa.Table) -> pa.Table:
    """Relay the global totals in `heard` from a section shard to the chunks that requested them."""
    _release_memory()
    codes = np.unique(_decode_hashes(asked), return_inverse=True)[1]
    totals = decode_varints(heard.sort_by("shard")["totals"].combine_chunks())
    return _build_responses(asked, totals[codes], pc.sum(heard["known"]).as_py())


def _lookup_global_counts(
    chunks: DataFrame, order: int, n_sections: int, shards_per_section: int
) -> DataFrame:
    """Return the global training counts of each chunk's n-grams, per `chunk` and `shard`.

    The `known` column sums to the number of distinct n-grams in the training set.
    """

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            _release_memory()
            chunk = Chunk.from_row(row)
            hashes, codes = chunk.ngrams(order)
            is_training = np.repeat(chunk.training, chunk.lengths)
            counts = np.bincount(codes[is_training], minlength=len(hashes))
            first_shard = row["section"][0].as_py() * shards_per_section
            yield _build_requests(
                row["chunk"][0], hashes, counts, shards_per_section, first_shard
            )

    def forward_requests(asked: pa.Table) -> pa.Table:
        _release_memory()
        hashes, codes = np.unique(_decode_hashes(asked), return_inverse=True)
        counts = _sum_request_counts(asked, codes)
        n_shards = n_sections * shards_per_section
        return pa.table(_build_requests(asked["shard"][0], hashes, counts, n_shards))

    with_section = chunks.withColumn(
        "section", F.pmod(F.xxhash64("chunk"), F.lit(n_sections))
    )
    by_shard = with_section.mapInArrow(emit_requests, _REQUEST_SCHEMA).groupBy("shard")
    if n_sections == 1:
        responses = by_shard.applyInArrow(_resolve_requests, _RESPONSE_SCHEMA)
    else:
        global_requests = by_shard.applyInArrow(forward_requests, _REQUEST_SCHEMA)
        global_responses = materialize(
            global_requests.groupBy("shard").applyInArrow(
                _resolve_requests, _RESPONSE_SCHEMA
            )
        )
        responses = by_shard.cogroup(global_responses.groupBy("asker")).applyInArrow(
            _relay_responses, _RESPONSE_SCHEMA
        )
    return responses.withColumnRenamed("asker", "chunk").withColumn(
        "order", F.lit(order)
    )


@dataclass(frozen=True)
class TrainingSize:
    """Document count, token count and vocabulary size of the training set."""

    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class CountedChunk:
    """A chunk with the local n-gram index and corpus-wide count for each order and token."""

    chunk: Chunk
    ngrams: list[np.ndarray]
    counts: list[np.ndarray]


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized chunks and their corpus-wide n-gram counts."""

    chunks: DataFrame
    totals: DataFrame
    order: int
    size: TrainingSize

    def map_chunks(
        self, func: Callable[[CountedChunk], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each counted chunk and return the resulting rows."""
        orders = range(1, self.order + 1)

        def process_chunk(chunk_table: pa.Table, responses: pa.Table) -> pa.Table:
            _release_memory()
            chunk = Chunk.from_row(chunk_table.to_batches()[0])
            responses = responses.sort_by("shard")
            ngrams, counts = [], []
            for order in orders:
                encoded = responses["totals"].filter(
                    pc.equal(responses["order"], order)
                )
                ngrams.append(chunk.ngrams(order)[1])
                counts.append(decode_varints(encoded.combine_chunks())[ngrams[-1]])
            return func(CountedChunk(chunk, ngrams, counts))

        responses = self.totals.select("chunk", "order", "shard", "totals").groupBy(
            "chunk"
        )
        return (
            self.chunks.groupBy("chunk")
            .cogroup(responses)
            .applyInArrow(process_chunk, schema)
        )


def count_ngrams(
    docs: DataFrame,
    training: Column,
    order: int,
    chunk_bytes: int = CHUNK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
    section_chunks: int = SECTION_CHUNKS,
) -> CountedCorpus:
    """Count all n-grams up to `order` in the documents for which `training` is true.

    Chunk, shard and section sizes bound per-task memory and don't affect the counts.
    """

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"], chunk_bytes):
                _release_memory()
                yield Chunk.of_documents(batch[rows]).to_row()

    labeled_docs = docs.select(
        F.col("doc_id").cast("long"),
        training.eqNullSafe(True).alias("training"),
        sanitize_text().alias("text"),
    )
    # Materialize so that chunk ids and contents stay stable across task retries.
    chunks = materialize(
        labeled_docs.mapInArrow(encode_chunks, _CHUNK_SCHEMA).withColumn(
            "chunk", F.monotonically_increasing_id()
        )
    )
    total_tokens, n_training_docs, n_training_tokens = (
        chunks.select(F.inline(F.arrays_zip("training", "lengths")))
        .selectExpr(
            "sum(lengths)", "count_if(training)", "sum(lengths) FILTER (WHERE training)"
        )
        .fillna(0)
        .first()
    )
    n_sections = chunks.count() // section_chunks + 1
    shards_per_section = total_tokens // (n_sections * shard_tokens) + 1
    with releasing_shuffles(docs.sparkSession):
        totals = [
            materialize(
                _lookup_global_counts(chunks, n, n_sections, shards_per_section)
            )
            for n in range(1, order + 1)
        ]
    size = TrainingSize(
        n_training_docs,
        n_training_tokens,
        totals[0].agg(F.sum("known")).first()[0] or 0,
    )
    return CountedCorpus(chunks, reduce(DataFrame.union, totals), order, size)
