"""Fixtures for the corpus tests."""

from collections import Counter
from collections.abc import Callable

import duckdb
import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def by_sql() -> Callable[..., Counter]:
    """Provide a function that runs DuckDB SQL on named DataFrames and returns a row multiset."""

    def run_query(sql: str, **tables: DataFrame) -> Counter:
        with duckdb.connect() as connection:
            for name, df in tables.items():
                connection.register(name, df.toArrow())
            return Counter(connection.sql(sql).fetchall())

    return run_query
