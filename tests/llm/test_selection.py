"""Tests for filtering documents by id, within and above the broadcast threshold."""

import pytest

from faultmart.llm.selection import filter_by_ids
from tests.builders import make_df
from tests.comparison import assert_rows, get_physical_plan
from tests.llm.documents import documents


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_broadcasts_ids_only_within_threshold(spark_at_scale, limit, is_broadcast):
    docs = documents(spark_at_scale, [(1, "a"), (1, "a"), (2, "b"), (None, "c")])
    ids_df = make_df(
        spark_at_scale, "doc_id long", [(1,), (1,), (7,), (66,), (-62,), (None,)]
    )
    for join_type, expected_texts in (("left_semi", "aa"), ("left_anti", "bc")):
        filtered_df = filter_by_ids(docs, ids_df, join_type, limit)
        assert ("BroadcastHashJoin" in get_physical_plan(filtered_df)) == is_broadcast
        assert_rows(filtered_df.select("text"), list(zip(expected_texts)))


def test_adjacent_ids_share_a_bitmap_without_collisions(spark_at_scale):
    doc_ids = [-(2**63), -(2**63) + 1, *range(-128, 128), 2**63 - 2, 2**63 - 1]
    selected_ids = list(zip([*doc_ids[::3], doc_ids[-1]]))
    docs = documents(spark_at_scale, [(doc_id, "a") for doc_id in doc_ids])
    filtered_df = filter_by_ids(
        docs, make_df(spark_at_scale, "doc_id long", selected_ids), "left_semi", 6
    )
    assert "BroadcastHashJoin" in get_physical_plan(filtered_df)
    assert_rows(filtered_df.select("doc_id"), selected_ids)
