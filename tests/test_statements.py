"""Every job with a reference SQL statement returns the same columns and rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from doorstep import statements
from doorstep.cli import jobs
from tests.comparing import assert_same_rows, collect_rows, run_reference_sql

SQL_JOBS = [name for name in jobs() if name in statements.names()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Small jobs leave most cores idle, so they run concurrently."""

    def run_job(name: str, input_dir: str) -> tuple[list[str], list[tuple]]:
        result_df = jobs()[name](spark, input_dir)
        return result_df.columns, collect_rows(result_df)

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_items]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(request, results, name, folder):
    expected = run_reference_sql(request.getfixturevalue(folder), name)
    columns, rows = results[name, folder].result()
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
