"""Jobs that run again on the tables they wrote before."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplake.plans import commerce, events, lakehouse
from shoplake.sources.sinks import append_new, read_current, read_evolving, replace_table


def rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_a_second_run_changes_nothing(spark, sf001, tmp_path):
    for job, table in ((commerce.run_product_snapshot, ""), (lakehouse.run_bronze_to_silver, "/orders"),
                       (lakehouse.run_silver_to_gold, "/silver/orders")):
        target = f"{tmp_path}/{job.__name__}"
        report, stored = (rows(df) for df in (job(spark, sf001, target), read_current(spark, target + table)))
        assert report and stored
        assert rows(job(spark, sf001, target)) == report and rows(read_current(spark, target + table)) == stored


def test_sales_are_appended_once(spark, sf001, tmp_path):
    first = events.run_sales_to_silver(spark, sf001, f"{tmp_path}/sales").count()
    assert first > 0 and events.run_sales_to_silver(spark, sf001, f"{tmp_path}/sales").count() == first


def test_appended_rows_may_bring_columns(spark, tmp_path):
    path = f"{tmp_path}/table"
    append_new(spark.range(3), path, "id")
    append_new(spark.range(5).withColumn("more", F.lit("x")), path, "id")
    assert sorted((r.id, r.more) for r in read_evolving(spark, path).collect()) == [
        (0, None), (1, None), (2, None), (3, "x"), (4, "x")]


def test_an_empty_version_counts(spark, tmp_path):
    path = f"{tmp_path}/table"
    replace_table(spark.range(3), path)
    replace_table(spark.range(3).where("id > 5"), path)
    assert read_current(spark, path).count() == 0
