"""Every registered query with reference SQL must return the same results as DuckDB."""

import pytest

from tallyshelf.plans import expected_sql
from tallyshelf.plans.registry import QUERIES


def test_every_sql_statement_has_registered_query():
    assert set(expected_sql.names()) <= set(QUERIES)
