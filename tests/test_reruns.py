"""Results that must survive restarts, ties, deleted rows and many houses."""

from __future__ import annotations

import tempfile

from gavel.operators.tracking import HouseMap
from gavel.plans import rebuild
from gavel.sources.sinks import PartedTable, Warehouse
from gavel.sources.tables import RawTables
from tests.conftest import dec, frames, ts


def test_many_houses_map_without_a_limit(spark):
    houses = spark.range(150_000).selectExpr(
        "id AS house_id", "concat('h', id) AS house_name", "true AS is_client", "concat('alias', id) AS program_alias", "concat('https://', id, '/') AS site_url", "'EUR' AS currency")
    events = spark.createDataFrame([("alias149999", "x"), ("149998", None), ("Alias1", "x")], "program_id string, url string")
    got = {r["program_id"]: r["house_id"] for r in HouseMap.from_houses(houses).apply(events).collect()}
    assert got == {"alias149999": 149999, "149998": 149998, "Alias1": None}


def test_deleted_lot_stays_deleted_after_moving_month(spark):
    def raw(month):
        lots = [(1, 5, 1 if month == 1 else 2, None, ts("2025-01-10 00:00:00"))] if month else []
        auctions = [(1, 1, ts("2025-01-01 00:00:00"), ts("2025-01-10 00:00:00")), (1, 2, ts("2025-02-01 00:00:00"), ts("2025-02-10 00:00:00"))]
        return RawTables.from_frames(spark, **frames(spark, auctions=auctions, inventory=lots, lot_wins=[(1, 5, dec(9), None, None, None, None)]))

    table = PartedTable(spark, tempfile.mkdtemp(prefix="gavel-moves-"))
    months = lambda: [r["month"] for r in rebuild.read_refreshed(table).collect()]
    rebuild.refresh_month(raw(1), table, "2025-01")
    rebuild.refresh_month(raw(2), table, "2025-02")
    assert months() == ["2025-02"]
    for _ in range(2):
        rebuild.refresh_month(raw(0), table, "2025-02")
        assert months() == []


def test_many_parts_are_read_in_one_scan(spark):
    table = PartedTable(spark, tempfile.mkdtemp(prefix="gavel-parts-"))
    for k in range(4):
        table.write_part(spark.createDataFrame([(0, k), (k, 10 * k)], "id long, n long"), f"part-{k}")
    table.write_part(spark.createDataFrame([(3, 5, "new column")], "id long, n long, note string"), "part-1")
    whole, latest = table.read(), table.read(key=["id"])
    for df in (whole, latest):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
        assert df.columns == ["id", "n", "note"]
    assert whole.count() == 7
    assert {r["id"]: (r["n"], r["note"]) for r in latest.where("id > 0").collect()} == {2: (20, None), 3: (5, "new column")}


def test_one_file_for_each_bucket(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="gavel-buckets-") + "/run")
    warehouse.publish(spark.range(2000).repartition(9).withColumnRenamed("id", "lot_id"), "t", bucket_by=["lot_id"], buckets=4)
    files = spark.read.parquet(warehouse.path("t")).inputFiles()
    assert len(files) <= 4
