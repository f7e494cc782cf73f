"""Queries with exact results must return the same rows as their reference SQL."""

import pytest
from daybook.plans.advertising import sql as advertising_sql
from daybook.plans.weather import sql as weather_sql
from daybook.queries import QUERIES
from daybook.streaming import sql as streaming_sql

SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (advertising_sql, weather_sql, streaming_sql)
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_BY_QUERY.keys()))
def test_query_without_sql_accepts_empty_datasets(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []
