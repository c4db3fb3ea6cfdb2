"""Each query's rows equal an independent DuckDB statement of the same rules."""

import pytest

from compare import compare
from conftest import folder_or_skip
from marquee.jobs import JOBS
from marquee.plans.expected_sql import by_query

STATEMENTS = by_query()
ORDERED = {"available_dates", "decade_report", "decade_rating_view"}
JSON_TAGS = {"bronze_details", "latest_details", "details_stream_bronze"}
# Estimates are checked against exact counts with their own tolerance elsewhere.
APPROXIMATE = {"approx_distinct_titles"}


@pytest.mark.parametrize("name", sorted(set(STATEMENTS) - APPROXIMATE))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_statement(spark, data_root, folder, name):
    data_dir = folder_or_skip(data_root, folder)
    df = JOBS[name](spark, data_dir)
    diff = compare(df, data_dir, STATEMENTS[name],
                   json_columns=("genres", "networks") if name in JSON_TAGS else (),
                   ordered=name in ORDERED)
    assert diff == ""
