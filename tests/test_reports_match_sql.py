"""Every report equals its DuckDB reference SQL on the odd tables and the smallest scale."""

import pytest

import oracle
from jobtide.plans import reports, runs
from jobtide.plans.report_sql import REPORT_SQL, RUN_SQL

AS_OF = {"jobs_by_district", "trending_skills", "top_trending_skills", "register_serving_views", "district_skill_demand"}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    con = oracle.duck(data_dir)
    kwargs = {"as_of": "2024-07-01"} if name in AS_OF else {}
    spark_rows = oracle.rows_of_spark(getattr(reports, name)(spark, data_dir, **kwargs))
    duck_rows = oracle.rows_of_duck(con, REPORT_SQL[name])
    only_spark, only_duck = oracle.diff(spark_rows, duck_rows)
    assert not only_spark and not only_duck, (only_spark, only_duck)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(RUN_SQL))
def test_written_result_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    spark_rows = oracle.rows_of_spark(getattr(runs, name)(spark, data_dir))
    duck_rows = oracle.rows_of_duck(oracle.duck(data_dir), RUN_SQL[name])
    assert spark_rows and oracle.diff(spark_rows, duck_rows) == ([], [])


def test_end_of_data_is_day_after_last_scrape(spark, data_root):
    import datetime as dt
    assert reports.end_of_data(reports.bronze(spark, f"{data_root}/sf0.001")) == dt.date(2024, 7, 1)
