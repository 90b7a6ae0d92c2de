"""Tests for CSV reading and ingestion. All CSV data is synthetic, and some of it is intentionally malformed."""

import io

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from creditloom.jobs.ingest import (
    build_reconciliation_report,
    convert_csv,
    validate_export,
)
from creditloom.operators.validation import flag_duplicate_ids
from creditloom.session import session_settings
from creditloom.sources.csv import column_names, read_csv, read_records, split_header
from creditloom.sources.tables import list_tables, read_table
from creditloom.streaming.landing import CsvIngestion
from creditloom.streaming.runtime import await_queries
from tests.support import assert_same_rows, collect_tuples

SAMPLE_CSV = """id,gaps,amount,day,flag,yn,note,empty
1,1,NA,2020-01-01,True,Y,"a ""x"", b",
2,,2.5,2020-01-02,false,N,None,
"""


@pytest.fixture
def csv_file(tmp_path):
    def write(text, name="table.csv"):
        (tmp_path / name).write_text(text, encoding="utf-8")
        return str(tmp_path / name)

    return write


def test_infers_types_from_all_values(spark, csv_file):
    df = read_csv(spark, csv_file(SAMPLE_CSV))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "boolean",
        "string",
        "string",
        "double",
    ]
    assert collect_tuples(df) == [
        (1, 1.0, None, "2020-01-01", True, "Y", 'a "x", b', None),
        (2, None, 2.5, "2020-01-02", False, "N", "None", None),
    ]


def test_single_edge_case_value_determines_column_type(spark, csv_file):
    type_by_value = {
        "+7": "bigint",
        "9223372036854775808": "double",
        "1e3": "double",
        ".5": "double",
        "5.": "double",
    }
    type_by_value |= dict.fromkeys(
        ["1d", " 1", "Infinity", "0x1F", "١", "TRUE", "-", "."], "string"
    )
    lines = [
        ",".join(f"c{i}" for i in range(len(type_by_value))),
        *[",".join(["1"] * len(type_by_value))] * 50,
        ",".join(type_by_value),
    ]
    assert [
        dtype for _, dtype in read_csv(spark, csv_file("\n".join(lines))).dtypes
    ] == list(type_by_value.values())


def test_read_csv_matches_pandas(spark, csv_file):
    text = 'a,b,c,d\n1,"x, y",1e-3, pad \n\n2,back\\,n/a,""""\n3,"NULL","4",#N/A N/A\n4\n#N/A,z\n'
    expected = pd.read_csv(io.StringIO(text))
    assert_same_rows(read_csv(spark, csv_file(text)), pa.Table.from_pandas(expected))


def test_counts_rows_without_reading_columns(spark, csv_file):
    assert read_csv(spark, csv_file("a,b\n1\n1,2\n1,2,3\n")).count() == 2


def test_multi_line_option_allows_quoted_newlines(spark, csv_file):
    df = read_csv(
        spark, csv_file('id,note\n1,"two\nlines"\n2,one\n3,too,many\n'), multi_line=True
    )
    assert collect_tuples(df) == [(1, "two\nlines"), (2, "one")]


def test_explicit_schema_casts_invalid_values_to_null(spark, csv_file):
    schema = StructType.fromDDL("N bigint, x double, ok boolean")
    df = read_csv(
        spark,
        csv_file("n,x,ok,extra\n1.0,1d,Y,5\n-2,-999,TRUE,-999\n"),
        schema,
        missing=["-999"],
    )
    assert collect_tuples(df) == [(None, None, None, "5"), (-2, None, True, None)]


def test_column_names_with_special_characters(spark, csv_file):
    assert read_csv(spark, csv_file('"a,b",c.d,e`f\n1,2,3\n')).first().asDict() == {
        "a,b": 1,
        "c.d": 2,
        "e`f": 3,
    }
    assert split_header(spark, '"a,b",c.d,"say ""x"""') == ["a,b", "c.d", 'say "x"']


def test_conversion_rejects_lines_with_extra_fields_and_overwrites_output(
    spark, csv_file, tmp_path
):
    staging_dir = str(tmp_path / "staging")
    convert_csv(spark, {"first": csv_file("stale\n1\n", "old.csv")}, staging_dir)
    files = {
        "first": csv_file('a,b\n1,"x,y"\n1,"x,y"\n2\n3,z,\n4,5"in,6\n', "first.csv"),
        "second": csv_file("a\n", "second.csv"),
    }
    for _ in range(2):
        convert_csv(spark, files, staging_dir)
        assert list_tables(spark, staging_dir) == ["first", "second"]
        assert collect_tuples(read_table(spark, staging_dir, "first")) == [
            (1, "x,y"),
            (1, "x,y"),
            (2, None),
        ]
        assert collect_tuples(
            read_table(spark, f"{staging_dir}/rejected", "first")
        ) == [("3,z,",), ('4,5"in,6',)]
    assert collect_tuples(
        build_reconciliation_report(spark, staging_dir, list(files))
    ) == [
        ("first", "a", 1, "bigint", 3, 0, 4.0, 2),
        ("first", "b", 2, "string", 3, 1, 6.0, 2),
        ("second", "a", 1, "double", 0, 0, None, 0),
    ]


def test_every_line_is_either_parsed_or_quarantined(spark, tmp_path):
    reason_by_line = {
        "1,0,2.5,a": None,
        "2,1": None,
        "3,1,1,a,": "too_many_fields",
        "NA,1,1,a": "bad_id",
        " ,": "bad_id",
        "4,2,oops,a": "bad_target",
        "4,,1,a": "bad_target",
        "4,1,1d,a": "bad_value",
        "4,1,NA,1d": None,
        "004,0,1,a": "repeated_id",
    }
    files_df = spark.createDataFrame(
        [("f.csv", "t", "sk_id_curr,target,x,note")],
        "file_name string, table_name string, header_line string",
    )
    rows = [
        (line_id, "f.csv", line)
        for line_id, line in enumerate([*reason_by_line, "", "  "])
    ]
    lines_df = spark.createDataFrame(
        rows[::-1], "line_id bigint, file_name string, line string"
    )
    schema = StructType.fromDDL(
        "sk_id_curr bigint, target bigint, x double, note string"
    )

    rejected_df = validate_export(files_df, lines_df, schema, str(tmp_path))
    assert dict(rejected_df.select("line", "reason").collect()) == {
        line: reason for line, reason in reason_by_line.items() if reason
    }
    assert collect_tuples(read_table(spark, str(tmp_path), "t")) == [
        (1, 0, 2.5, "a"),
        (2, 1, None, None),
        (4, 1, None, "1d"),
    ]


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_flags_duplicates_after_first_valid_line_per_id(spark, max_broadcast):
    rows = [
        (1, 7, "bad_value"),
        (2, 7, None),
        (3, 8, None),
        (4, None, "bad_id"),
        *((n, 7, None) for n in range(5, 50)),
    ]
    validated_df = spark.createDataFrame(
        rows, "line_id bigint, sk_id_curr bigint, reason string"
    )
    reasons = [
        row[-1]
        for row in collect_tuples(
            flag_duplicate_ids(validated_df, max_broadcast=max_broadcast)
        )
    ]
    assert reasons == ["bad_value", None, None, "bad_id", *["repeated_id"] * 45]


def test_conversion_and_validation_skip_only_blank_lines(spark, csv_file, tmp_path):
    header = "sk_id_curr,target"
    lines = ["1,0", " \t ", "", '2,"1,x"', "3,1,too many", "4,1", *"\f\x1a\0"]
    staging_dir = str(tmp_path / "staging")
    schema = StructType.fromDDL("sk_id_curr bigint, target bigint")
    [df] = convert_csv(
        spark, {"loans": csv_file("\n".join([header, *lines]))}, staging_dir, schema
    ).values()
    assert collect_tuples(df) == [*[(None, None)] * 3, (1, 0), (2, None), (4, 1)]
    assert collect_tuples(read_table(spark, f"{staging_dir}/rejected", "loans")) == [
        ("3,1,too many",)
    ]

    files_df = spark.createDataFrame(
        [("f", "checked", header)],
        "file_name string, table_name string, header_line string",
    )
    rows = [(line_id, "f", line) for line_id, line in enumerate(lines)]
    rows = spark.createDataFrame(rows, "line_id long, file_name string, line string")
    rejected_df = validate_export(files_df, rows, schema, staging_dir)
    expected_reasons = {3: "bad_target", 4: "too_many_fields"} | dict.fromkeys(
        (6, 7, 8), "bad_id"
    )
    assert (
        dict(collect_tuples(rejected_df.select("line_id", "reason")))
        == expected_reasons
    )
    assert read_table(spark, staging_dir, "checked").count() == 2


def test_read_records_accepts_custom_skip_pattern(spark, csv_file):
    records_df = read_records(
        spark, csv_file("a,b\n# remark\n \n\n1,2\n"), skip=r"\A(#|\z)"
    )
    assert collect_tuples(records_df.select("a", "b")) == [(" ", None), ("1", "2")]


@pytest.mark.parametrize("split_bytes", ["40", "1g"])
def test_only_first_line_of_each_file_is_treated_as_header(
    spark, csv_file, tmp_path, split_bytes
):
    for i, prefix in enumerate(["", "\ufeff", "\n \n", "", "", ""]):
        csv_file(f'{prefix}a,"b"\r\n' + 'a,"b"\r\n1,2\r\n' * 5, f"{i}.csv")
    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with session_settings(spark, settings):
        assert (
            collect_tuples(read_csv(spark, str(tmp_path)))
            == [("1", "2")] * 30 + [("a", "b")] * 30
        )


def test_raises_on_mismatched_header(spark, csv_file, tmp_path):
    csv_file("a,b\n1,2\n", "first.csv")
    csv_file("b,a\n1,2\n", "second.csv")
    with pytest.raises(Exception, match="does not start with the header"):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("multi_line", [False, True])
def test_empty_and_duplicate_header_fields_match_pandas_naming(
    spark, csv_file, multi_line
):
    text = ',a,a,a.1,"",a\n0,1,2,3,4,5\n'
    expected = pa.Table.from_pandas(pd.read_csv(io.StringIO(text)))
    assert_same_rows(read_csv(spark, csv_file(text), multi_line=multi_line), expected)


def test_ambiguous_column_names_are_suffixed_idempotently():
    names = column_names(["id", "ID", "_line", ""])
    assert names == column_names(names) == ["id", "ID.1", "_line.1", "Unnamed: 3"]


def test_validation_and_streaming_accept_arbitrary_headers(spark, csv_file, tmp_path):
    header = ",sk_id_curr,reason,line,reason"
    line = "0,7,a car,second,a house"
    schema = StructType.fromDDL("sk_id_curr bigint")
    output_dir = str(tmp_path / "output")
    expected = {
        "Unnamed: 0": "0",
        "sk_id_curr": 7,
        "reason": "a car",
        "line": "second",
        "reason.1": "a house",
    }

    files_df = spark.createDataFrame(
        [("f", "checked", header)],
        "file_name string, table_name string, header_line string",
    )
    lines_df = spark.createDataFrame(
        [(1, "f", line)], "line_id long, file_name string, line string"
    )
    assert validate_export(files_df, lines_df, schema, output_dir).isEmpty()
    assert read_table(spark, output_dir, "checked").first().asDict() == expected

    (tmp_path / "arrivals").mkdir()
    csv_file(f"{header}\n{line}\n", "arrivals/first.csv")
    ingestion = CsvIngestion(
        spark, output_dir, "landed", split_header(spark, header), schema
    )
    await_queries(ingestion.start(str(tmp_path / "arrivals")))
    assert [row.asDict() for row in ingestion.read().collect()] == [expected]


@pytest.mark.parametrize(
    ("text", "multi_line"), [("", False), ("", True), ("\n \n", True)]
)
def test_raises_on_missing_header(spark, csv_file, text, multi_line):
    with pytest.raises(ValueError, match="has no header"):
        read_csv(spark, csv_file(text), multi_line=multi_line)
