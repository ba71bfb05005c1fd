"""Replaying a change feed reconstructs the snapshots it was derived from."""

from __future__ import annotations

import itertools

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.operators.changes import (
    diff_to_version,
    diff_snapshots,
    diff_states,
    replay_changes,
)
from tillhouse.operators.joins import union_all

STATE_SCHEMA = "id int, name string, pay double"
VALUES = st.tuples(
    st.sampled_from([None, "", "a"]), st.sampled_from([None, float("nan"), 1.0])
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 12), VALUES, min_size=4), min_size=3, max_size=3
    )
)
@example([{1: ("a", 1.0)}, {}, {1: ("a", 1.0)}])
def test_diff_and_replay_round_trip(table, records_by_version):
    states = [
        table(STATE_SCHEMA, *[(key, *values) for key, values in records.items()])
        for records in records_by_version
    ]
    feed_df = union_all(
        diff_states(before_df, after_df, ["id"]).withColumn(
            "commit_version", lit(version)
        )
        for version, (before_df, after_df) in enumerate(
            itertools.pairwise([table(STATE_SCHEMA), *states])
        )
    ).checkpoint()

    for version, state_df in enumerate(states):
        assert_same_rows(
            replay_changes(feed_df.where(col("commit_version") <= version), ["id"]),
            state_df,
        )
    assert_same_rows(
        diff_to_version(feed_df, ["id"], 0), diff_states(states[-1], states[0], ["id"])
    )

    snapshots_df = union_all(
        state_df.withColumn("commit_version", lit(version))
        for version, state_df in enumerate(states)
    )
    snapshot_diff_df = diff_snapshots(snapshots_df, ["id"], "commit_version", [0, 1, 2])
    assert_same_rows(
        snapshot_diff_df.select(*feed_df.columns), feed_df.where("commit_version > 0")
    )


def test_null_equals_null_and_nan_equals_nan_but_not_each_other(table):
    before_df = table(
        STATE_SCHEMA, (1, None, float("nan")), (2, None, None), (3, None, 1.0)
    )
    after_df = table(
        STATE_SCHEMA, (1, None, float("nan")), (2, None, float("nan")), (3, "", 1.0)
    )
    assert collect_sorted_rows(
        diff_states(before_df, after_df, ["id"]).select("id").distinct()
    ) == [(2,), (3,)]


def test_precedence_within_version_is_delete_then_update_then_insert(table):
    change_types = ["insert", "update_preimage", "update_postimage", "delete"]
    changes = [
        (key, change_type, change_type, 0)
        for key, count in ((1, 3), (2, 4))
        for change_type in change_types[:count]
    ]
    feed_df = table(
        "id int, origin string, change_type string, commit_version int", *changes
    )
    assert collect_sorted_rows(replay_changes(feed_df, ["id"])) == [
        (1, "update_postimage")
    ]
