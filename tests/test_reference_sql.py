"""Landing-area reports and load jobs equal their reference SQL run by DuckDB over the same tables."""

import os

import pytest

from pricebars.plans import jobs, payload_reports, reference_sql, trends
from pricebars.plans.payload_sql import REFERENCE_SQL
from tests.compare import assert_matches_sql, duck_over

LIBRARY = {**{n: getattr(payload_reports, n) for n in dir(payload_reports)}, **{n: getattr(jobs, n) for n in dir(jobs)}, "trends_after_load": trends.trends_after_load, "report_changes_after_load": trends.report_changes_after_load}
NAMES = sorted(n for n in REFERENCE_SQL if n in LIBRARY and callable(LIBRARY[n]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(LIBRARY[name](spark, source), duck_over(source), reference_sql(name))
