from __future__ import annotations

from datetime import datetime

import pytest

from tablecast.sources import csv_files
from tablecast.sources.csv_files import read_csv, write_csv
from tablecast.sources.inputs import InputTables
from tablecast.sources.literals import literal_table
from tablecast.sources.schemas import InputError
from tests.support import assert_rows_equal, sorted_rows


def test_csv_round_trip(spark, tmp_path):
    preserved_rows = [
        (' Doe, "Al" ', 0.1, datetime(2024, 3, 10, 2, 30)),
        ("back\\slash\nsecond line", -1e-30, datetime(2024, 1, 1, 0, 0, 0, 123456)),
        ("#é", None, None),
    ]
    schema = "name string, amount double, at timestamp_ntz"
    df = literal_table(spark, [*preserved_rows, ("", float("nan"), None)], schema)
    write_csv(df, f"{tmp_path}/out")
    loaded_df = read_csv(spark, f"{tmp_path}/out", df.schema, multiLine=True)
    assert set(sorted_rows(loaded_df)) == {*preserved_rows, (None, None, None)}


def test_writes_single_file_with_fixed_decimals(spark, tmp_path):
    df = literal_table(
        spark, [("a", 1234.5), ("b", 0.0625), ("c", None)], "id string, x double"
    )
    write_csv(df, f"{tmp_path}/out", decimals=3, single_file=True)
    (file,) = (tmp_path / "out").glob("*.csv")
    header, *lines = file.read_text().splitlines()
    assert (header, sorted(lines)) == ("id,x", ["a,1234.500", "b,0.062", "c,"])


def test_infers_types_without_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a;b;c\n1;2.5;x\n;3;\n")
    loaded_df = read_csv(spark, f"{tmp_path}/t.csv", sep=";")
    assert loaded_df.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]
    assert_rows_equal(loaded_df, [(1, 2.5, "x"), (None, 3.0, None)])


def test_loads_passenger_csv_with_standard_header(spark, tmp_path):
    # The passenger record is synthetic.
    (tmp_path / "passengers.csv").write_text(
        "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n"
        '1,0,3,"Doe, Mr. Al ""Ace""",male,,1,0,A/5,7.25,,S\n'
    )
    InputTables(spark, tmp_path).register_views(["passengers"])
    loaded_df = spark.sql("SELECT passenger_id, full_name, age FROM passengers")
    assert_rows_equal(loaded_df, [(1, 'Doe, Mr. Al "Ace"', None)])


def test_missing_input_error_lists_expected_files(spark, tmp_path):
    with pytest.raises(InputError, match="neither date_info.parquet nor date_info.csv"):
        InputTables(spark, tmp_path).check_schema("date_info")


def test_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "store_id_relation.csv").write_text("hpg_store_id,air_store_id\nh,a\n")
    with pytest.raises(InputError, match="has the header"):
        InputTables(spark, tmp_path).check_schema("store_id_relation")


def test_malformed_record_fails_job(spark, tmp_path):
    (tmp_path / "air_visit_data.csv").write_text(
        "air_store_id,visit_date,visitors\na,soon,1\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        InputTables(spark, tmp_path)["air_visit_data"].collect()


def test_validates_parquet_columns_and_types(spark, tmp_path):
    invalid_df = literal_table(
        spark, [("a", "3")], "air_store_id string, visitors string"
    )
    invalid_df.write.parquet(f"{tmp_path}/air_visit_data.parquet")
    with pytest.raises(InputError, match="visit_date is absent.*visitors is string"):
        InputTables(spark, tmp_path).check_schema("air_visit_data")


@pytest.mark.parametrize(("single_file", "files"), [(False, 3), (True, 1)])
def test_splits_large_partition_into_files_at_record_boundaries(
    spark, tmp_path, monkeypatch, single_file, files
):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 4)
    df = spark.range(10, numPartitions=1).selectExpr(
        "id", "concat('line\\n', id) AS text"
    )
    write_csv(df, f"{tmp_path}/out", single_file=single_file)
    assert len(list(tmp_path.glob("out/*.csv"))) == files
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/out", df.schema, multiLine=True), sorted_rows(df)
    )
