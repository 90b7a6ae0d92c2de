import pytest

from creditloom.cli import STREAM_JOBS, main
from creditloom.sources.tables import list_tables, read_table
from tests.datasets import make_applicants


def test_end_to_end_from_csv_to_model_report(spark, tmp_path, capsys):
    table = make_applicants(400).rename(
        columns={
            "income": "amt_income_total",
            "debt": "amt_credit",
            "age": "days_birth",
        }
    )
    table.rename(columns=str.upper).to_csv(
        tmp_path / "application_train.csv", index=False
    )
    table.drop(columns="target").rename(columns=str.upper).to_csv(
        tmp_path / "application_test.csv", index=False
    )
    staging, root, output = (
        str(tmp_path / name) for name in ("staging", "root", "output")
    )

    main(["convert", "--staging", staging, *map(str, tmp_path.glob("*.csv"))])
    main(["publish", "--staging", staging, "--data-root", root])
    assert list_tables(spark, root) == ["application_test", "application_train"]
    main(["profile", "--data-root", root, "--output", output])
    main(["report", "column_roles", "--data-root", root, "--output", output])
    assert (
        read_table(spark, output, "column_roles")
        .where("role IN ('id', 'label')")
        .count()
        == 2
    )

    capsys.readouterr()
    main(["evaluate", "forest", "--data-root", root, "--fraction", "1"])
    assert "forest" in capsys.readouterr().out


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_job_writes_output_and_terminates(spark, small_root, tmp_path, job):
    main(["stream", job, "--data-root", small_root, "--output", str(tmp_path)])
    assert list(tmp_path.rglob("part-*.parquet")) and not spark.streams.active


@pytest.mark.parametrize(
    ("command", "folder"),
    [
        ("validate", "--staging"),
        ("refresh", "--staging"),
        ("merge-feed", "--output"),
        ("profile-feed", "--output"),
    ],
)
def test_maintenance_commands_write_to_target_directory(
    spark, small_root, tmp_path, command, folder
):
    main([command, "--data-root", small_root, folder, str(tmp_path)])
    assert list(tmp_path.rglob("part-*.parquet"))


def test_rejects_unknown_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "no_such_report", "--data-root", "."])
    assert "information_value" in capsys.readouterr().err
