"""Tests for the SCD Type 2 dimension: merging, expiring, rebuilding and compacting versions."""

from hashlib import md5

import pytest

from faultmart.operators import histories, scd2
from faultmart.operators.upsert import apply_upsert
from faultmart.schemas import DIMENSION
from tests.awkward import generate_edge_case_tables
from tests.builders import OPEN_VALID_TO, at, day, make_df, make_version
from tests.comparison import assert_rows, collect_rows

PERIOD_COLUMNS = ("equipment_id", "name", "current", "valid_from", "valid_to")


def make_snapshot(equipment_id, updated_at, run_date, name="pump", group="A") -> tuple:
    return equipment_id, name, group, at(updated_at), day(run_date)


def tables(spark, existing, incoming):
    return make_df(spark, DIMENSION, existing), make_df(spark, "equipment", incoming)


def run_scd2_merge(spark, existing, incoming, tracked=()):
    dimension_df, snapshots_df = tables(spark, existing, incoming)
    return apply_upsert(
        dimension_df,
        scd2.build_upsert_rows(dimension_df, snapshots_df, tracked),
        scd2.VERSION_KEY,
    )


def expected_surrogate_key(equipment_id: str, updated_at) -> str:
    timestamp_str = f"{updated_at:%Y-%m-%d %H:%M:%S}" + f".{updated_at:%f}".rstrip(
        "0"
    ).rstrip(".")
    return md5((equipment_id + timestamp_str).encode()).hexdigest()


def reference_scd2_merge(
    existing: list[tuple], incoming: list[tuple], tracked: tuple
) -> list[tuple]:
    """Apply the SCD2 merge rules in plain Python, one run date and equipment id at a time."""
    rows = [dict(zip(DIMENSION.names, row, strict=True)) for row in existing]
    seen = [(row["equipment_id"], row["updated_at_dt"]) for row in rows]
    for run_date, equipment_id in sorted(
        {(row[4], row[0]) for row in incoming if row[0] is not None}
    ):
        candidates = (
            row for row in incoming if (row[4], row[0]) == (run_date, equipment_id)
        )
        _, name, group, updated_at, _ = max(
            candidates,
            key=lambda row: (
                row[3],
                *((value is not None, value) for value in row[1:3]),
            ),
        )
        if any(
            seen_id == equipment_id and seen_updated_at >= updated_at
            for seen_id, seen_updated_at in seen
        ):
            continue
        seen.append((equipment_id, updated_at))
        values = (
            expected_surrogate_key(equipment_id, updated_at),
            equipment_id,
            name,
            group,
            updated_at,
            True,
            updated_at,
            OPEN_VALID_TO,
        )
        new_version = dict(zip(DIMENSION.names, values, strict=True))
        current = [
            row
            for row in rows
            if row["equipment_id"] == equipment_id and row["current"]
        ]
        if (
            tracked
            and len(current) == 1
            and all(current[0][c] == new_version[c] for c in tracked)
        ):
            continue
        for row in current:
            row.update(current=False, valid_to=updated_at, updated_at_dt=updated_at)
        rows.append(new_version)
    return [tuple(row.values()) for row in rows]


def test_newer_row_closes_current_version_and_inserts_new_version(spark):
    updated_at = "2020-08-01 01:00:00.250"
    surrogate_key = md5(b"172020-08-01 01:00:00.25").hexdigest()
    result = run_scd2_merge(
        spark,
        [make_version("k", "17", "2020-07-01")],
        [make_snapshot("17", updated_at, "2020-08-01")],
    )
    assert_rows(
        result,
        [
            make_version("k", "17", "2020-07-01", updated_at),
            make_version(surrogate_key, "17", updated_at),
        ],
    )


def test_merge_ignores_late_arriving_rows_and_null_ids(spark):
    existing = [make_version("k", "1", "2020-07-01")]
    incoming = [
        make_snapshot("1", "2020-06-01", "2020-08-01", name="late"),
        make_snapshot("1", "2020-07-01", "2020-09-01", name="same time"),
        make_snapshot(None, "2020-09-01", "2020-09-01"),
    ]
    assert_rows(run_scd2_merge(spark, existing, incoming), existing)


@pytest.mark.parametrize("tracked", [(), ("name", "group_name"), ("group_name",)])
def test_merge_matches_row_by_row_reference_and_is_idempotent(spark, tracked):
    data = generate_edge_case_tables(seed=2)
    expected = reference_scd2_merge(data["dim_equipment"], data["equipment"], tracked)
    assert_rows(
        run_scd2_merge(spark, data["dim_equipment"], data["equipment"], tracked),
        expected,
    )
    assert scd2.build_upsert_rows(
        *tables(spark, expected, data["equipment"]), tracked
    ).isEmpty()


def test_replaying_change_feed_reproduces_merged_dimension(spark):
    data = generate_edge_case_tables(seed=3)
    existing = data["dim_equipment"]
    incoming = data["equipment"]
    change_feed_df = scd2.build_change_feed(*tables(spark, existing, incoming)).orderBy(
        "run_date"
    )
    rows_by_key = {
        row[0]: row
        for row in existing + collect_rows(change_feed_df.select(DIMENSION.names))
    }
    assert set(rows_by_key.values()) == set(
        reference_scd2_merge(existing, incoming, ())
    )


def test_closes_only_equipment_missing_from_latest_snapshot(spark):
    existing = [
        make_version(name, name, "2020-07-01")
        for name in ("returns", "leaves", "never listed")
    ]
    incoming = [
        make_snapshot("returns", "2020-08-01", "2020-08-01"),
        make_snapshot("leaves", "2020-09-01", "2020-09-01"),
        make_snapshot("returns", "2019-01-01", "2020-10-01"),
    ]
    assert_rows(
        scd2.close_missing_equipment(*tables(spark, existing, incoming)),
        [
            make_version("leaves", "leaves", "2020-07-01", "2020-10-01"),
            make_version("never listed", "never listed", "2020-07-01", "2020-08-01"),
        ],
    )


def test_rebuild_inserts_late_arriving_row_in_order_and_closes_gaps(spark):
    existing = [
        make_version("a", "1", "2020-01-01", "2020-01-15"),
        make_version("b", "1", "2020-03-01"),
    ]
    incoming = [make_snapshot("1", "2020-02-01", "2020-08-01", name="late")]
    assert_rows(
        histories.rebuild_history(*tables(spark, existing, incoming)).select(
            *PERIOD_COLUMNS
        ),
        [
            ("1", "pump", False, at("2020-01-01"), at("2020-02-01")),
            ("1", "late", False, at("2020-02-01"), at("2020-03-01")),
            ("1", "pump", True, at("2020-03-01"), OPEN_VALID_TO),
        ],
    )


def test_compaction_merges_only_contiguous_unchanged_versions(spark):
    existing = [
        make_version("a", "1", "2020-01-01", "2020-02-01", name=None),
        make_version("b", "1", "2020-02-01", "2020-03-01", name=None),
        make_version("c", "1", "2020-03-01", "2020-04-01"),
        make_version("d", "1", "2020-04-02", "2020-05-01"),
        make_version("e", "1", "2020-05-01"),
    ]
    assert_rows(
        histories.compact(make_df(spark, DIMENSION, existing)),
        [
            (*make_version("a", "1", "2020-01-01", "2020-03-01", name=None), 2),
            (*existing[2], 1),
            (
                "d",
                "1",
                "pump",
                "A",
                at("2020-05-01"),
                True,
                at("2020-04-02"),
                OPEN_VALID_TO,
                2,
            ),
        ],
    )
