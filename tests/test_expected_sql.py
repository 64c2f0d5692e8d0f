"""Each query against independently written DuckDB SQL stating its expected result (sf0.01 and odd rows)."""

from pathlib import Path

import pytest

from fareweather.operators.weather import quarantine_landing
from fareweather.plans import queries as q
from tests.compare import assert_matches, duck

SQL_DIR = Path(q.__file__).parent / "sql"

# Queries whose row order is part of the result.
ORDERED = {"trip_summary_per_hour", "high_value_customers", "high_value_customers_full_thresholds", "payment_type_mix", "zone_pair_flows",
           "temperature_at_peaks", "top_pickup_zones", "preview_rows"}

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(q, p.stem))


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, sf001, con, name):
    result = getattr(q, name)(spark, sf001)
    assert_matches(result, con, (SQL_DIR / f"{name}.sql").read_text(), ordered=name in ORDERED)


def test_quarantined_rows_match_sql(spark, sf001, con):
    result = quarantine_landing(q.weather_landing(spark, sf001))
    n = assert_matches(result, con, (SQL_DIR / "quarantined_landing_rows.sql").read_text())
    assert n > 0


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    result = getattr(q, name)(spark, odd_dir)
    assert_matches(result, odd_con, (SQL_DIR / f"{name}.sql").read_text(), ordered=name in ORDERED)
