import duckdb
import pytest

from slotstar.llm import queries, sql
from slotstar.llm.tables import DOCUMENTS, PAGES
from tests.support import assert_same_rows

SQL_CASES = {
    "shared_line_report": (DOCUMENTS, sql.SHARED_LINE_REPORT),
    "url_verdicts": (PAGES, sql.URL_VERDICTS),
}


@pytest.mark.parametrize("name", SQL_CASES)
def test_report_matches_reference_sql(spark, sample_dir, name):
    table, statement = SQL_CASES[name]
    report_df = getattr(queries, name)(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{table.path(sample_dir)}'"
        )
        expected = connection.execute(statement)
        assert report_df.columns == [column[0] for column in expected.description]
        assert_same_rows(report_df, expected.fetchall())
