"""Tests for CSV I/O and raw export ingestion. All malformed lines are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform
from pyspark.sql.types import StructType

from kerbline.errors import MissingColumnsError, MissingInputError
from kerbline.functions.csv_text import split_fields, unquote
from kerbline.plans.cleaning import run_cleaning_stage
from kerbline.plans.ingest import infer_csv_schema, ingest_crash_csv, ingest_person_csv
from kerbline.session import overridden
from kerbline.sources.csv_files import read_csv, read_written_csv, write_csv
from kerbline.sources.tables import create_small_df
from kerbline.sources.text_records import IDS_PER_FILE, read_records
from tests.comparison import collect_sorted_rows
from tests.tables import make_csv_lines, write_tables

PERSON_HEADER = "COLLISION ID,PERSON_AGE,PERSON_TYPE,PERSON_SEX,BODILY_INJURY,EJECTION"

edge_case_text = st.text(
    st.sampled_from(' ,"\\\r\n\t#\0﻿a') | st.characters(codec="utf-8"), max_size=8
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.none() | edge_case_text,
            st.none() | st.floats(allow_nan=False),
            edge_case_text,
        ),
        min_size=30,
    )
)
@example(
    [
        ("first", None, "last"),
        (None, None, ""),
        ("\r", 5e-324, "\r\n"),
        ('"', -0.0, "x" * 100_000),
    ]
)
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    df = create_small_df(spark, rows, "first string, number double, last string")
    output_dir = str(tmp_path_factory.mktemp("csv") / "table")
    write_csv(df, output_dir)
    assert collect_sorted_rows(
        read_written_csv(spark, output_dir, df.schema)
    ) == collect_sorted_rows(df)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(edge_case_text, min_size=2, max_size=5), min_size=30))
@example([['"' * 200_000, "," * 200_000]])
def test_split_and_unquote_restore_original_fields(spark, records):
    def quote(field):
        return (
            '"' + field.replace('"', '""') + '"' if set(field) & set(',"a') else field
        )

    lines_df = create_small_df(
        spark, [(",".join(map(quote, record)),) for record in records], "line string"
    )
    assert [
        row[0]
        for row in lines_df.select(
            transform(split_fields(col("line")), unquote)
        ).collect()
    ] == records


def test_read_csv_infers_schema_or_matches_columns_by_name(spark, tmp_path):
    path = tmp_path / "crashes.csv"
    path.write_bytes(
        b'CRASH DATE,ID,HURT,NOTE\r\n1/2/2020,7,2.0,"two\nlines"\r\nNA,N/A,#N/A,""\r\n'
    )
    inferred_df = read_csv(spark, str(path), dates=["CRASH_DATE"])
    assert inferred_df.dtypes == [
        ("CRASH_DATE", "date"),
        ("ID", "bigint"),
        ("HURT", "double"),
        ("NOTE", "string"),
    ]
    assert collect_sorted_rows(inferred_df) == [
        (None, None, None, None),
        (date(2020, 1, 2), 7, 2.0, "two\nlines"),
    ]
    assert collect_sorted_rows(
        read_csv(spark, str(path), StructType.fromDDL("HURT int, ID bigint"))
    ) == [(None, None), (2, 7)]
    with pytest.raises(MissingColumnsError, match="KILLED"):
        read_csv(spark, str(path), StructType.fromDDL("KILLED int"))
    with pytest.raises(MissingInputError):
        read_csv(spark, str(tmp_path / "absent.csv"))


def test_ingest_loads_valid_lines_and_quarantines_invalid_lines(
    spark, tmp_path, warehouse
):
    export_dir = tmp_path / "person_csv"
    export_dir.mkdir()
    valid_lines = ['7,2.0," a,""b""",M,"N/A",']
    invalid_lines = ["", "7,1,a,M,x", '7,1,"a"b,M,x,y', "7.0,1,a,M,x,y", PERSON_HEADER]
    (export_dir / "a.csv").write_text(
        "\r\n".join([PERSON_HEADER, *valid_lines, *invalid_lines])
    )
    (export_dir / "b.csv").write_text("COLLISION_ID\n8\n")
    loaded_df = ingest_person_csv(spark, str(tmp_path), warehouse.folder)
    assert collect_sorted_rows(loaded_df) == [
        (2, None, 7, 2.0, ' a,"b"', "M", None, None, None, None, None)
    ]
    rejected_df = warehouse.read("rejected_person_lines").select(
        "file_name", "line_id", "line_text", "reason"
    )
    assert [
        (Path(name).name, *rest) for name, *rest in collect_sorted_rows(rejected_df)
    ] == [
        ("a.csv", 3, invalid_lines[0], "blank_line"),
        ("a.csv", 4, invalid_lines[1], "malformed"),
        ("a.csv", 5, invalid_lines[2], "malformed"),
        ("a.csv", 6, invalid_lines[3], "bad_number"),
        ("a.csv", 7, invalid_lines[4], "bad_number"),
        ("b.csv", IDS_PER_FILE + 2, "8", "missing_column"),
    ]


def test_line_numbers_are_preserved_when_file_spans_partitions(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(1, 3001))
        )
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = collect_sorted_rows(read_records(spark, str(tmp_path)))
    assert len({line_id for line_id, *_ in lines}) == len(lines) == 6000
    assert all(str(line_id % IDS_PER_FILE) == text for line_id, _, text in lines)


def test_read_records_merges_multiline_fields_but_not_unbalanced_quotes(
    spark, tmp_path
):
    records = [
        "A,B",
        '1,"two\nlines"',
        '"a\n\n""b""","\nc"',
        '2,"cut off',
        '3,"whole"',
        '4,stray"',
        '5,"open',
    ]
    (tmp_path / "a.csv").write_text("\n".join(records))
    actual = collect_sorted_rows(
        read_records(spark, str(tmp_path)).select("line_id", "line_text")
    )
    assert actual == list(zip([1, 2, 4, 8, 9, 10, 11], records))


def test_unbalanced_quote_rejects_one_line_and_preserves_multiline_fields(
    spark, tmp_path, warehouse
):
    malformed_lines = ['1,2,5" kerb,M,x,y', '1,2,"cut off,M,x,y']
    # The last two values end in a newline, so their closing quotes look like the start of a quoted field.
    values = ["a\n999,30,Driver,M,x,y\nb", "line\n" * 5000 + "end", "\n", "\n"]
    records = [
        f'{collision_id},1,"{value}",M,x,y' for collision_id, value in enumerate(values)
    ]
    (tmp_path / "person_csv").mkdir()
    for name, malformed_line in zip("ab", malformed_lines):
        (tmp_path / "person_csv" / f"{name}.csv").write_text(
            "\n".join([PERSON_HEADER, malformed_line, *records])
        )
    loaded_df = ingest_person_csv(spark, str(tmp_path), warehouse.folder)
    assert collect_sorted_rows(
        loaded_df.select("collision_id", "person_type")
    ) == sorted([*enumerate(values)] * 2)
    assert loaded_df.select("line_id").distinct().count() == 8
    assert [
        row[0]
        for row in collect_sorted_rows(
            warehouse.read("rejected_person_lines").select("line_text")
        )
    ] == sorted(malformed_lines)


def test_schema_is_inferred_per_file_from_valid_lines(spark, tmp_path):
    header = 'id,"gap py",wide,word,none,id'
    lines = [
        header,
        "+1,1,9223372036854775808,1,NA,1e3",
        '"-2",N/A,1, 2,,.5',
        "",
        header,
        "1,2",
        '1,"2,3,4,5,6',
    ]
    files = {"full": lines, "bare": ["only"], "broken": ['"a', "1"], "blank": ["", "1"]}
    data_dir = write_tables(
        tmp_path, crash_csv_lines=make_csv_lines(files), person_csv_lines=[]
    )
    assert collect_sorted_rows(infer_csv_schema(spark, data_dir).drop("source")) == [
        ("bare", 0, "only", "string", 0, 0, 0),
        ("full", 0, "id", "bigint", 2, 0, 2),
        ("full", 1, "gap py", "double", 2, 1, 1),
        ("full", 2, "wide", "double", 2, 0, 2),
        ("full", 3, "word", "string", 2, 0, 2),
        ("full", 4, "none", "double", 2, 2, 0),
        ("full", 5, "id", "double", 2, 0, 2),
    ]


def test_missing_export_error_includes_expected_path(spark, tmp_path):
    for job in (ingest_crash_csv, run_cleaning_stage):
        with pytest.raises(MissingInputError, match="crash CSV files in .*crash_csv"):
            job(spark, str(tmp_path))


def test_cleaning_stage_is_idempotent(spark, awkward_dir, warehouse):
    def run_and_collect():
        run_cleaning_stage(spark, awkward_dir, warehouse.folder)
        return {
            name: collect_sorted_rows(warehouse.read(name))
            for name in ("location_data", "person_detail", "merged_data")
        }

    first_run = run_and_collect()
    assert all(first_run.values())
    assert run_and_collect() == first_run
    for name in ("rejected_crash_lines", "rejected_person_lines", "unreadable_crashes"):
        assert warehouse.read(name).count() > 0
    assert read_csv(spark, warehouse.require("person_detail")).columns[:2] == [
        "person_key",
        "collision_id",
    ]
