"""Tests for reading and writing CSV and JSON Lines input files."""

from __future__ import annotations

import pytest

from starcast.sources import files
from starcast.sources.tables import InputError, read_table
from tests.support import assert_same_rows, collect_tuples


def test_tables_round_trip_through_input_files(spark, awkward_dir, tmp_path):
    files.write_input_files(spark, awkward_dir, str(tmp_path))
    inputs = files.read_input_files(spark, str(tmp_path), multiline=True)
    tables = {
        "train_ratings": inputs.train,
        "val_ratings": inputs.val,
        **vars(inputs.side),
    }
    for name, df in tables.items():
        assert_same_rows(df, read_table(spark, awkward_dir, name).select(df.columns))


def test_read_ratings_drops_header_rows_at_any_position(spark, tmp_path):
    header = "user_id,business_id,stars"
    path = tmp_path / "ratings.csv"
    path.write_text(
        "\n".join(["u1,b1,4.0,more", header, "u2,b2,", header, "u3,b3,NaN", "u4,b4"])
    )
    assert collect_tuples(files.read_ratings(spark, str(path))) == [
        ("u1", "b1", 4.0),
        ("u2", "b2", None),
        ("u3", "b3", None),
        ("u4", "b4", None),
    ]


def test_read_pairs_does_not_require_stars_column(spark, tmp_path):
    path = tmp_path / "pairs.csv"
    path.write_text("user_id,business_id\nu1,b1\nu1,b1,5\n")
    assert collect_tuples(files.read_pairs(spark, str(path))) == [("u1", "b1")] * 2


def test_input_error_lists_all_missing_files(spark, tmp_path):
    for name in ("train.csv", "user.json", "business.json", "tip.json", "checkin.json"):
        (tmp_path / name).touch()
    with pytest.raises(InputError, match="lacks these inputs: val.csv, photo.json"):
        files.read_input_files(spark, str(tmp_path))
