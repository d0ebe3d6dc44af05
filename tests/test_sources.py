"""Sources and sinks: tenant stacking, reference CSV, published and parted tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import SCHEMAS, dec
from gavel.sources.jdbc import read_jdbc, read_reference_csv, read_tenants
from gavel.sources.sinks import PartedTable, Warehouse


def test_read_tenants_tags_and_stacks(spark):
    # Each house's "database" is a folder here; lot ids repeat across houses.
    folder = tempfile.mkdtemp(prefix="gavel-tenants-")
    for house, n in ((10, 3), (20, 2)):
        spark.range(n).withColumnRenamed("id", "lot_id").write.parquet(f"{folder}/house{house}/lots")

    def file_reader(spark_, table_or_query, path):
        return spark_.read.parquet(f"{path}/{table_or_query}")

    tenants = {10: {"path": f"{folder}/house10"}, 20: {"path": f"{folder}/house20"}}
    stacked = read_tenants(spark, tenants, "lots", reader=file_reader)
    assert sorted((r["house_id"], r["lot_id"]) for r in stacked.collect()) == [
        (10, 0), (10, 1), (10, 2), (20, 0), (20, 1)]


def test_reference_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="gavel-csv-")
    rows = [("EUR", dec("1")), ("SEK", dec("0.08712300"))]
    spark.createDataFrame(rows, SCHEMAS["fx_rates"]).coalesce(1).write.option("header", "true").csv(f"{folder}/fx")
    back = read_reference_csv(spark, f"{folder}/fx", SCHEMAS["fx_rates"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_warehouse_replaces_only_its_own_tables(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="gavel-wh-") + "/run")
    first = wh.publish(spark.range(5), "t", cluster_by=["id"])
    assert first.count() == 5
    second = wh.publish(spark.range(2), "t")
    assert second.count() == 2
    other = Warehouse(spark, wh.root)
    try:
        other.publish(spark.range(1), "t")
        raised = False
    except Exception:
        raised = True
    assert raised


def test_parted_table_commits_and_upserts(spark):
    table = PartedTable(spark, tempfile.mkdtemp(prefix="gavel-parts-"))
    assert table.read() is None
    table.write_part(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), "p1")
    table.write_part(spark.createDataFrame([(2, "c")], "k long, v string"), "p2")
    # An uncommitted attempt is invisible.
    spark.createDataFrame([(3, "x")], "k long, v string").write.parquet(f"{table.root}/parts/p3/attempt-lost")
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "b"), (2, "c")]
    assert sorted(tuple(r) for r in table.read(key=["k"]).collect()) == [(1, "a"), (2, "c")]
    table.write_part(spark.createDataFrame([(1, "z")], "k long, v string"), "p1")
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "z"), (2, "c")]


def test_write_table_and_time_range_read(spark):
    from conftest import ts
    from gavel.sources.sinks import version_path, write_table
    from gavel.sources.tables import read_table

    folder = tempfile.mkdtemp(prefix="gavel-load-")
    rows = [("a", ts("2024-12-31 23:59:59")), ("a", ts("2025-01-01 00:00:00")), ("b", ts("2025-06-30 12:00:00"))]
    df = spark.createDataFrame(rows, "program_id string, ts timestamp")
    write_table(df, "loaded_clicks", folder)
    write_table(df, "loaded_clicks", folder, mode="append")
    assert spark.table("loaded_clicks").count() == 6
    before = version_path(spark, "loaded_clicks")
    write_table(df, "loaded_clicks", folder)
    assert spark.table("loaded_clicks").count() == 3
    assert spark.read.parquet(before).count() == 6  # the replaced version is not deleted
    failing = df.withColumn("ts", F.expr("CAST(raise_error('stop') AS timestamp)"))
    with pytest.raises(Exception, match="stop"):
        write_table(failing, "loaded_clicks", folder)
    assert spark.table("loaded_clicks").count() == 3
    folder = version_path(spark, "loaded_clicks")
    window = read_table(spark, folder, "ts", ts("2025-01-01 00:00:00"), ts("2025-07-01 00:00:00"))
    assert sorted(r["program_id"] for r in window.collect()) == ["a", "b"]


def test_published_name_shows_the_latest_run(spark):
    base = tempfile.mkdtemp(prefix="gavel-runs-")
    for run, rows in (("first", 5), ("second", 2)):
        lots = spark.range(rows).withColumnRenamed("id", "lot_id")
        Warehouse(spark, f"{base}/{run}").publish(lots, "named_lots", description="A house's lots.", bucket_by=["lot_id"], buckets=2)
        assert spark.table("gavel_named_lots").count() == rows
    assert spark.read.parquet(f"{base}/first/named_lots").count() == 5
    assert spark.catalog.getTable("gavel_named_lots").description == "A house's lots."


def test_with_clause_is_not_taken_for_a_table_name(spark):
    with pytest.raises(ValueError, match="with_clause"):
        read_jdbc(spark, "jdbc:none", "WITH t AS (SELECT 1) SELECT * FROM t")
