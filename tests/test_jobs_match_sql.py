"""Check that every job with a reference SQL query matches its result on the sample tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from marketbars.registry import get_all_jobs
from tests.helpers import assert_tables_equal, run_sql

STATEMENTS = {
    name: getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    for name, job in get_all_jobs().items()
}


@pytest.fixture(scope="module")
def comparisons(spark, sample, request):
    """Run the selected comparisons concurrently, since one small job leaves cores idle."""

    def compare(name: str) -> None:
        assert_tables_equal(
            get_all_jobs()[name](spark, sample), run_sql(STATEMENTS[name], sample)
        )

    selected = (item for item in request.session.items if item.module is request.module)
    names = [item.callspec.params["name"] for item in selected]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, statement in STATEMENTS.items() if statement]
)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
