"""Compare type inference with a full-scan reference. All CSV data is synthetic, and some is intentionally malformed."""

import csv as plain_csv
import itertools
import re

import pytest

from creditloom.sources import csv
from creditloom.sources.csv import DEFAULT_NA_VALUES, infer_types, read_lines

COMMON_VALUES = ["", "7", "2.5", "true", "word"]
LATE_EDGE_CASE_VALUES = [
    "",
    '""',
    "NA",
    '"#N/A N/A"',
    "None",
    "-999",
    '"-999"',
    "+8",
    '"8"',
    "9223372036854775807",
    "9223372036854775808",
    "1e3",
    ".",
    "1d",
    " 8",
    "FALSE",
    "truer",
    '"7,5"',
    '"a ""b"""',
]


def reference_infer_types(lines, num_columns, na_values=DEFAULT_NA_VALUES):
    rows = list(plain_csv.reader(lines))
    valid_rows = [
        row + [""] * (num_columns - len(row)) for row in rows if len(row) <= num_columns
    ]

    def infer_column_type(fields):
        values = [field for field in fields if field not in ("", *na_values)]
        if len(values) == len(fields) and all(
            re.fullmatch(r"[+-]?\d+", v) and int(v) < 2**63 for v in values
        ):
            return "bigint"
        if all(
            re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value)
            for value in values
        ):
            return "double"
        return (
            "boolean"
            if all(value.lower() in ("true", "false") for value in values)
            else "string"
        )

    return {
        f"c{i}": infer_column_type([row[i] for row in valid_rows])
        for i in range(num_columns)
    }, len(rows) - len(valid_rows)


@pytest.fixture
def data_lines(spark, tmp_path):
    def write(lines, num_columns):
        (tmp_path / "table.csv").write_text(
            "\n".join([",".join(f"c{i}" for i in range(num_columns)), *lines])
        )
        return read_lines(spark, str(tmp_path / "table.csv"))

    return write


@pytest.mark.parametrize(
    ("n_guessed_from", "missing"),
    [(0, DEFAULT_NA_VALUES), (1, DEFAULT_NA_VALUES), (1, ["-999"])],
)
def test_detects_single_value_outside_sample_for_every_column_type(
    data_lines, n_guessed_from, missing
):
    common, edge_cases = zip(
        *itertools.product(COMMON_VALUES, LATE_EDGE_CASE_VALUES), strict=True
    )
    lines = [
        ",".join(common),
        *(
            ",".join([*common[:i], field, *common[i + 1 :]])
            for i, field in enumerate(edge_cases)
        ),
    ]
    actual = infer_types(data_lines(lines, len(common)), missing, n_guessed_from)
    assert actual == reference_infer_types(lines, len(common), missing)


@pytest.mark.parametrize(
    "lines",
    [
        ["x,1,2", '"x,1",2', "x,1,2,", "x,1,2"],
        ["x,y,z", "x,y,z,more", "x,y,z", "x"],
        ["1,2,3,4", "1,,true"],
        [",,", "1,1,true", "true,1,"],
    ],
)
def test_ragged_and_empty_records_are_counted_once_at_any_position(data_lines, lines):
    assert infer_types(data_lines(lines, 3), n_guessed_from=1) == reference_infer_types(
        lines, 3
    )


def test_parses_only_lines_that_could_change_a_type(data_lines, monkeypatch):
    lines = [
        f'{i},{i / 4},"a ""b"", c",{"NA" if i % 2 else "True"}' for i in range(500)
    ]
    parsed_counts, field_kinds = [], csv._field_kinds
    monkeypatch.setattr(
        csv,
        "_field_kinds",
        lambda *args: parsed_counts.append(args[0].lines.count()) or field_kinds(*args),
    )
    types, _ = infer_types(data_lines([*lines, "1,new,x,false"], 4), n_guessed_from=10)
    assert list(types.values()) == [
        "bigint",
        "string",
        "string",
        "boolean",
    ] and parsed_counts == [10, 1]
