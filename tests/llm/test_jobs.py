"""Tests for null handling in the corpus jobs and for their command-line interface."""

import pytest

from doorstep.llm import cli, jobs
from doorstep.sources.store import Store
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def input_dir(spark, tmp_path_factory) -> str:
    """Write every input table with two rows that are null except for their ID."""
    directory = tmp_path_factory.mktemp("nulls")
    for table, (key_col, value_col) in jobs.TABLES.items():
        data_type = "int" if table == "labels" else "string"
        df = spark.range(0, 2, 1, 1).selectExpr(
            f"id AS {key_col}", f"{data_type}(NULL) AS {value_col}"
        )
        df.write.parquet(str(directory / f"{table}.parquet"))
    return str(directory)


@pytest.mark.parametrize("job", cli.JOBS.values())
def test_job_returns_results_for_rows_with_null_content(spark, input_dir, job):
    assert sorted(row[0] for row in job(spark, input_dir).collect()) == [0, 1]


def test_cli_writes_new_version_on_each_run(spark, input_dir, tmp_path, capsys):
    for _ in range(2):
        cli.main(["document_trees", "--input", input_dir, "--output", str(tmp_path)])
    assert capsys.readouterr().out == "document_trees: 2 rows\n" * 2
    assert len(list(tmp_path.glob("document_trees/version_*"))) == 2
    stored = Store(spark, str(tmp_path)).read("document_trees")
    assert_same_rows(stored, jobs.document_trees(spark, input_dir))


def test_cli_reports_missing_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="pages"):
        cli.main(["url_verdicts", "--input", str(tmp_path), "--output", str(tmp_path)])


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())
