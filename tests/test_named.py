"""Running registered queries by name or number, and SQL text over the star tables."""

import pytest

from encore.plans import jobs
from encore.plans.named import list_queries, run_named_query


def test_by_name_and_number_agree(spark, sf001):
    tables = jobs.star_tables(spark, sf001)
    numbers = {name: n for n, name, _ in list_queries()}
    a = run_named_query(spark, tables, "top_artists").collect()
    b = run_named_query(spark, tables, numbers["top_artists"]).collect()
    assert a == b and len(a) == 5


def test_sql_text_with_limit(spark, sf001):
    tables = jobs.star_tables(spark, sf001)
    df = run_named_query(spark, tables, "SELECT level, count(*) AS n FROM users GROUP BY level", limit=1)
    assert df.count() == 1


def test_unknown_number_is_refused(spark, sf001):
    with pytest.raises(ValueError):
        run_named_query(spark, jobs.star_tables(spark, sf001), 99)
