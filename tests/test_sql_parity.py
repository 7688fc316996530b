"""Check that every query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from slotstar import catalog
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected comparisons in a thread pool, since each uses only one core on tables this small."""
    folders = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def compare(name, tables):
        assert_matches_sql(
            catalog.queries()[name](spark, folders[tables]), folders[tables], name
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in catalog.queries() if catalog.has_sql(name)]
)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
