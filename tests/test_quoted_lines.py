"""Test multiline quoted fields against Python's CSV reader. All data is synthetic, and some is deliberately malformed."""

import csv
import io
import random
from collections import Counter

import pytest

from creditloom.jobs.ingest import convert_csv
from creditloom.session import session_settings
from creditloom.sources import quoted_lines
from creditloom.sources.csv import read_records, filter_well_formed
from creditloom.sources.quoted_lines import read_multiline_records
from creditloom.sources.tables import read_table
from tests.support import collect_tuples

CSV_FRAGMENTS = [
    "\n",
    "\n",
    "\r\n",
    '"',
    '""',
    ",",
    '",',
    ',"',
    " ",
    "é",
    "\\",
    "plain words",
    "1,2,3\n",
]


def override_split_size(spark, n_bytes):
    settings = {
        "spark.sql.files.maxPartitionBytes": str(n_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    return session_settings(spark, settings)


def generate_random_csv(rng, line_ending):
    buffer = io.StringIO()
    rows = [
        [
            row_id,
            *("".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 6))) for _ in "ab"),
        ]
        for row_id in range(60)
    ]
    rows[20][1] = "1,looks like,a record\n" * 100
    csv.writer(buffer, lineterminator=line_ending).writerows(
        [["id", "two\nlines", "note"], *rows, rows[5]]
    )
    return buffer.getvalue() + f'60,5"in,x{line_ending}61,"ends\nwithout",a break'


@pytest.mark.parametrize("split_bytes", [700, 2**30])
def test_records_are_independent_of_split_boundaries(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    expected = Counter()
    for index, (prefix, line_ending) in enumerate(
        [("", "\n"), ("\ufeff", "\r\n"), ("\n \n", "\n")]
    ):
        text = generate_random_csv(rng, line_ending)
        (tmp_path / f"{index}.csv").write_bytes((prefix + text).encode())
        header, *rows = csv.reader(io.StringIO(text, newline=""))
        expected.update(tuple(field or None for field in row) for row in rows)
    with override_split_size(spark, split_bytes):
        records = filter_well_formed(
            read_records(spark, str(tmp_path), multi_line=True)
        )
    assert records.columns == header and Counter(collect_tuples(records)) == expected


def test_single_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n" + ("1,2\n" * 99 + '3,"x\ny"\n') * 10)
    with override_split_size(spark, 1000):
        records = read_multiline_records(spark, str(tmp_path))
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in records.selectExpr("spark_partition_id()").collect()
    )
    assert partition_sizes.total() == 1001 and max(partition_sizes.values()) < 300


def test_multiline_conversion_skips_pads_and_rejects_like_single_line_mode(
    spark, tmp_path
):
    (tmp_path / "notes.csv").write_text(
        'a,b\nx,"1\n \n\n2"\n \t\n\f\n"short\none"\ny,"too\nmany",fields\n'
    )
    staging = str(tmp_path / "staging")
    [table] = convert_csv(
        spark, {"notes": str(tmp_path / "notes.csv")}, staging, multi_line=True
    ).values()
    assert collect_tuples(table) == [
        ("\f", None),
        ("short\none", None),
        ("x", "1\n \n\n2"),
    ]
    assert collect_tuples(read_table(spark, f"{staging}/rejected", "notes")) == [
        ('y,"too\nmany",fields',)
    ]


@pytest.mark.parametrize(
    ("last_line", "limit"), [("", 10**6), ('closed too late"', 100)]
)
def test_unclosed_or_oversized_quoted_field_raises(
    spark, tmp_path, monkeypatch, last_line, limit
):
    monkeypatch.setattr(quoted_lines, "MAX_QUOTED_BYTES", limit)
    (tmp_path / "damaged.csv").write_text('a,b\n1,"open\n' + "2,3\n" * 200 + last_line)
    with override_split_size(spark, 200), pytest.raises(
        ValueError, match="damaged.csv is not closed"
    ):
        read_multiline_records(spark, str(tmp_path))
