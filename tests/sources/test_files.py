"""Tests for unpacking, listing and reading raw files. All malformed records are synthetic test data."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.awkward_data import make_landing_rows
from tests.support import collect_sorted_rows
from tillhouse.sources.csv_records import RAW_LINE, create_csv_table, read_csv_folder
from tillhouse.sources.json_records import read_json_lines
from tillhouse.sources.landing import unpack_files
from tillhouse.sources.tables import SCHEMAS
from tillhouse.workspace import Workspace

PEOPLE_SCHEMA = "id int, name string"


@pytest.fixture
def people(tmp_path):
    input_dir = tmp_path / "in box[1]"
    (input_dir / "old").mkdir(parents=True)
    (input_dir / "a+b.csv").write_text(
        'id,name\n1,"Lee, A"\n\n  \nx,Bo\n3\n4,Cy,surplus\n'
    )
    (input_dir / "notes.txt").write_text("id,name\n8,Not CSV\n")
    (input_dir / "old" / "c.csv").write_text("id,name\r\n9,Di\r\n")
    return str(input_dir)


@pytest.mark.parametrize(
    ("mode", "names"),
    [("keep", [None, "Bo", "Cy", "Di", "Lee, A"]), ("drop", ["Di", "Lee, A"])],
)
def test_malformed_record_detection_is_unaffected_by_column_pruning(
    spark, people, mode, names
):
    workspace = Workspace(spark)
    view_name = workspace.table("raw", "people")
    lines_table = workspace.table("raw", "lines")
    create_csv_table(
        spark, view_name, lines_table, people, PEOPLE_SCHEMA, on_malformed=mode
    )
    for df in (
        spark.table(view_name),
        read_csv_folder(
            spark, people, PEOPLE_SCHEMA, subfolders=True, on_malformed=mode
        ),
    ):
        assert collect_sorted_rows(df.select("name")) == list(zip(names))
        assert df.count() == len(names)


def test_malformed_record_raises_in_fail_mode(spark, people):
    with pytest.raises(Exception, match="id is mistyped: x,Bo"):
        read_csv_folder(spark, people, PEOPLE_SCHEMA, on_malformed="fail").count()


def test_complete_unpack_takes_precedence_over_partial_attempts(table, tmp_path):
    lines_df = table(
        SCHEMAS["landing_lines"], *make_landing_rows("in/a.txt", ["one", "two"])
    )
    for attempt_df in (
        lines_df.where("line_text = 'one'"),
        lines_df,
        lines_df.where("line_text = 'one'"),
    ):
        unpack_files(attempt_df, str(tmp_path))
    assert (tmp_path / "in/a.txt").read_text() == "one\ntwo\n"


def test_corrupt_json_lines_in_keep_drop_and_fail_modes(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"id": 1}\n \n{"id": 2, "name": \n')

    def read_rows(mode):
        lines_df = read_json_lines(
            spark, str(tmp_path), "struct<id: int>", on_corrupt=mode
        )
        return collect_sorted_rows(lines_df.select("document.id", RAW_LINE))

    assert read_rows("keep") == [(None, '{"id": 2, "name": '), (1, '{"id": 1}')]
    assert read_rows("drop") == [(1, '{"id": 1}')]
    with pytest.raises(Exception, match="corrupt JSON in a.json"):
        read_rows("fail")
