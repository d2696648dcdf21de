"""Stored-fact reports compared with the same reports written as DuckDB SQL."""

from __future__ import annotations

import datetime
import math

import duckdb
import pytest

from ridelake.operators import reports, selections
from ridelake.plans import stored_fact_reports as jobs

CASES = [
    ("monthly_rides", jobs.monthly_rides, reports.MONTHLY_RIDES_SQL),
    ("yearly_rides", jobs.yearly_rides, reports.YEARLY_RIDES_SQL),
    ("monthly_rider_mix", jobs.monthly_rider_mix, reports.MONTHLY_RIDER_MIX_SQL),
    ("weekday_rider_mix", jobs.weekday_rider_mix, reports.WEEKDAY_RIDER_MIX_SQL),
    ("weekday_trip_length", jobs.weekday_trip_length, reports.WEEKDAY_TRIP_LENGTH_SQL),
    ("hour_weekday_profile", jobs.hour_weekday_profile, reports.HOUR_WEEKDAY_PROFILE_SQL),
    ("member_share_monthly", jobs.member_share_monthly, reports.MEMBER_SHARE_MONTHLY_SQL),
    ("yearly_growth", jobs.yearly_growth, reports.YEARLY_GROWTH_SQL),
    ("weekend_rider_mix", jobs.weekend_rider_mix, reports.WEEKEND_RIDER_MIX_SQL),
    ("monthly_riding_hours", jobs.monthly_riding_hours, reports.MONTHLY_RIDING_HOURS_SQL),
    ("peak_hour_by_company_month", jobs.peak_hour_by_company_month,
     reports.PEAK_HOUR_BY_COMPANY_MONTH_SQL),
    ("ride_subtotals", jobs.ride_subtotals, reports.RIDE_SUBTOTALS_SQL),
    ("year_options", jobs.year_options, selections.YEAR_OPTIONS_SQL),
    ("company_year_summary", jobs.company_year_summary, reports.COMPANY_YEAR_SUMMARY_SQL),
    ("company_options", jobs.company_options, selections.COMPANY_OPTIONS_SQL),
]


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/New_York'")
    con.execute(f"CREATE VIEW hourly_usage AS SELECT * FROM '{tables_dir}/hourly_usage.parquet'")
    return con.execute(sql).fetchall()


def norm(rows):
    def cell(v):
        if isinstance(v, datetime.datetime) and v.tzinfo is not None:
            return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 9)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, name, job, sql):
    tables_dir = request.getfixturevalue(which)
    got = norm(map(tuple, job(spark, tables_dir).collect()))
    assert got == norm(duck(tables_dir, sql))


def test_series_match_sql(spark, medium_dir):
    got = norm(map(tuple, jobs.monthly_series_for_year(spark, medium_dir, 2018).collect()))
    assert got == norm(duck(medium_dir, selections.monthly_series_sql(2018)))
    company = "MetroCycle_Bayport"
    got = norm(map(tuple, jobs.yearly_series_for_company(spark, medium_dir, company).collect()))
    assert got == norm(duck(medium_dir, selections.yearly_series_sql(company)))
    got = norm(map(tuple, jobs.rider_mix_series_for_company(spark, medium_dir, company).collect()))
    assert got == norm(duck(medium_dir, selections.rider_mix_series_sql(company)))


def test_null_selection_gives_no_rows(spark, medium_dir):
    assert jobs.monthly_series_for_year(spark, medium_dir, None).count() == 0
    assert jobs.yearly_series_for_company(spark, medium_dir, None).count() == 0
    assert jobs.rider_mix_series_for_company(spark, medium_dir, "no such company").count() == 0


def test_monthly_rides_order_puts_year_zero_last(spark, odd_dir):
    rows = jobs.monthly_rides(spark, odd_dir).collect()
    keys = [(r.company_name, r.ride_year == 0, r.ride_year, r.ride_month) for r in rows]
    assert keys == sorted(keys)


def test_dedupe_counts_copies(spark, odd_dir):
    got = jobs.dedupe_stored_facts(spark, odd_dir)
    assert got.groupBy().sum("copies").collect()[0][0] == jobs.read_stored_facts(spark, odd_dir).count()
    assert norm(map(tuple, got.collect())) == norm(duck(odd_dir, reports.DEDUPE_STORED_FACTS_SQL))


def test_sql_text_form_matches_dataframe_form(spark, medium_dir):
    from ridelake.sources.tables import read_hourly_usage
    facts = read_hourly_usage(spark, medium_dir)
    company = "MetroCycle_Bayport"
    a = selections.yearly_series_via_sql(facts, company)
    b = selections.yearly_series_for_company(facts, company)
    assert norm(map(tuple, a.collect())) == norm(map(tuple, b.collect()))
    assert selections.yearly_series_via_sql(facts, None).count() == 0
