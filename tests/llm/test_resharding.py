"""Tests for min-cost flow against brute force, and round-trip tests for resharded files."""

import zlib
from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import numpy as np
import pytest

from faultmart.llm import jobs, resharding
from faultmart.llm.min_cost_flow import solve_min_cost_flow
from faultmart.llm.resharding import Shards, plan_transfers, reshard
from tests.comparison import assert_rows, collect_rows
from tests.llm.documents import documents, edge_case_rows, read_stored_rows


@pytest.mark.parametrize("seed", range(30))
def test_min_cost_flow_matches_brute_force_assignment_cost(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(3, size=5)
    targets = rng.integers(4, size=7)
    supply = np.bincount(sources, minlength=3)
    capacity = np.bincount(targets, minlength=4)
    cost = rng.integers(9, size=(3, 4))
    flow = solve_min_cost_flow(supply, capacity, cost)
    assert (
        (flow >= 0).all()
        and (flow.sum(1) == supply).all()
        and (flow.sum(0) <= capacity).all()
    )
    assert (flow * cost).sum() == cost[sources, list(permutations(targets, 5))].sum(
        axis=1
    ).min()


def test_transfers_only_surplus_at_minimum_cost():
    sizes = {0: 50, 1: 5, 7: 20}
    assert sum(transfer.size for transfer in plan_transfers(sizes, [25, 25, 25])) == 45
    transfers = plan_transfers(
        sizes, [25, 25, 25], lambda source, target: 1 + 9 * ((source - target) % 2)
    )
    assert transfers == [(0, 2, 25, 25), (7, 1, 0, 20)]
    with pytest.raises(ValueError, match="can't hold"):
        plan_transfers(sizes, [25, 25])


def test_transfers_exact_surplus_across_thousands_of_shards():
    sizes = dict(
        enumerate(np.random.default_rng(1).integers(10**11, size=2000).tolist())
    )
    capacity = sum(sizes.values()) // 2500 + 1
    transfers = plan_transfers(sizes, [capacity] * 2500)
    final_sizes = Counter(sizes)
    for source, target, _, size in transfers:
        final_sizes.update({source: -size, target: size})
    assert max(final_sizes.values()) <= capacity
    surplus = sum(max(size - capacity, 0) for size in sizes.values())
    assert sum(transfer.size for transfer in transfers) == surplus


def count_slots_by_shard(shards: Shards) -> dict[int, int]:
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(shards.read().select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


def test_files_without_moved_documents_are_not_rewritten(
    spark_at_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr(resharding, "_RUN_LENGTH", 7)
    docs = spark_at_scale.range(600, numPartitions=12).selectExpr(
        "id AS doc_id", "'ab' AS text"
    )
    docs.write.parquet(str(tmp_path / "old 100%"))
    original = Shards.of_table(spark_at_scale, str(tmp_path / "old 100%"), 2)
    resharded, transfers = reshard(original, [2100, 2400, 1500], str(tmp_path / "new"))

    assert count_slots_by_shard(resharded) == {0: 210, 1: 240, 2: 150}
    before, after = (
        dict(collect_rows(s.read().select("doc_id", "shard")))
        for s in (original, resharded)
    )
    moved_count = sum(before[doc_id] != after[doc_id] for doc_id in range(600))
    assert 10 * moved_count == sum(transfer.size for transfer in transfers) == 1500
    assert resharded.manifest.intersect(original.manifest).count() == 8

    loaded = Shards.load(spark_at_scale, str(tmp_path / "new"))
    merged, _ = reshard(loaded, 2, str(tmp_path / "two"))
    assert count_slots_by_shard(merged) == {0: 300, 1: 300}


@pytest.mark.parametrize(
    ("rows", "count"),
    [(edge_case_rows(), 5), (edge_case_rows(), 1), ([], 3)],
    ids=["odd", "no move", "empty"],
)
def test_reshard_preserves_rows_and_columns(spark, tmp_path, rows, count):
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "old"))
    original = Shards.of_table(spark, str(tmp_path / "old"), count)
    resharded, _ = reshard(original, count, str(tmp_path / "new"))
    assert count_slots_by_shard(resharded).keys() <= set(range(count))
    assert_rows(
        resharded.read().drop("shard", "slot"), collect_rows(docs.drop("shard", "slot"))
    )


def test_oversized_document_spanning_multiple_transfers_is_preserved(spark, tmp_path):
    rows = [(n, "x" * (5000 if n == 3 else Random(n).randrange(50))) for n in range(8)]
    documents(spark, rows).coalesce(1).write.parquet(str(tmp_path / "old"))
    resharded, _ = reshard(
        Shards.of_table(spark, str(tmp_path / "old"), 1), 9, str(tmp_path / "new")
    )
    assert_rows(resharded.read().select("doc_id", "text"), rows)


def test_sample_corpus_shard_sizes_are_balanced(spark, medium_dir):
    placement_df = jobs.shard_placement(spark, medium_dir)
    texts = [
        (doc_id, t.encode())
        for doc_id, t in read_stored_rows(medium_dir, "documents", "doc_id", "text")
    ]
    assert_rows(
        placement_df.select("doc_id", "size", "text_crc32"),
        [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts],
    )
    sizes = Counter(dict(collect_rows(placement_df.groupBy("shard").sum("size"))))
    max_doc_size = max(len(text) + 8 for _, text in texts)
    assert all(
        abs(sizes[shard] - sizes.total() / 24) <= max_doc_size for shard in range(24)
    )
