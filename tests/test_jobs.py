"""Graph components, the source model, and restartable loads on the shared test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from gavel.operators import graph, ingest, model
from gavel.plans import rebuild
from gavel.plans.pipeline import Pipeline
from gavel.sources.sinks import PartedTable
from gavel.sources.tables import RawTables


@pytest.fixture(scope="module")
def pipeline(spark, data_dir):
    return Pipeline.open(spark, os.path.join(data_dir, "sf0.001"))


def _brute_force_components(edges):
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, u in edges:
        a, b = find(("s", s)), find(("u", u))
        if a != b:
            parent[a] = b
    members: dict = {}
    for s, u in edges:
        members.setdefault(find(("s", s)), set()).update({("s", s), ("u", u)})
    out = {}
    for group in members.values():
        sessions = [x[1] for x in group if x[0] == "s"]
        users = [x for x in group if x[0] == "u"]
        for s in sessions:
            out[s] = (min(sessions), len(sessions), len(users))
    return out


def test_components_match_union_find(pipeline):
    edges = graph.matched_edges(pipeline.cascade)
    expected = _brute_force_components(
        [(r["session_id"], (r["user"]["house_id"], r["user"]["user_id"])) for r in edges.collect()]
    )
    got = {r["session_id"]: (r["component_id"], r["sessions"], r["users"])
           for r in graph.session_components(edges).collect()}
    assert got == expected


def test_source_model_beats_majority_on_held_out_sessions(pipeline):
    features = model.bid_features(pipeline.lot_bids)
    fitted, _ = model.train_source_model(features)
    assert fitted.held_out_rows > 50
    assert fitted.held_out_accuracy > fitted.majority_accuracy
    predicted = model.predict_missing_sources(fitted, features)
    missing = features.where("source is null").count()
    assert predicted.count() == missing
    assert predicted.where("focal_probability < 0 or focal_probability > 1").count() == 0


def test_house_extract_resumes_after_interruption(spark, data_dir, pipeline):
    raw = RawTables(spark, os.path.join(data_dir, "sf0.001"))
    table = PartedTable(spark, tempfile.mkdtemp(prefix="gavel-resume-"))
    houses = rebuild.house_ids(raw)
    for h in houses[:5]:
        rebuild.load_house(raw, table, h)
    # A stopped run: the sixth house's rows were half written and never committed.
    partial = pipeline.lots.where(f"house_id = {houses[5]}").limit(3)
    partial.write.parquet(f"{table.root}/parts/house-{houses[5]}/attempt-stopped")
    # A house committed twice (a retried load) still appears once.
    rebuild.load_house(raw, table, houses[0])
    result = rebuild.extract_lots_by_house(raw, table).select(*ingest.LOT_COLUMNS)
    expected = pipeline.lots.select(*ingest.LOT_COLUMNS)
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_month_refresh_converges_to_full_extract(spark, data_dir, pipeline):
    raw = RawTables(spark, os.path.join(data_dir, "sf0.001"))
    table = PartedTable(spark, tempfile.mkdtemp(prefix="gavel-months-"))
    for m in ["2025-03", "2025-01", "2025-03"] + [f"2025-{i:02d}" for i in range(1, 13)]:
        rebuild.refresh_month(raw, table, m)
    result = rebuild.read_refreshed(table).select(*ingest.LOT_COLUMNS)
    expected = pipeline.lots.select(*ingest.LOT_COLUMNS)
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_house_extract_continues_in_its_folder(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="gavel-continue-")
    source = RawTables(spark, f"{data_dir}/sf0.001")
    for house in rebuild.house_ids(source)[1:]:  # all but one were loaded before the stop
        PartedTable(spark, folder).write_part(spark.createDataFrame([], source_schema(spark, source)), f"house-{house}")
    before = PartedTable(spark, folder).commits()
    rebuild.resume_house_extract(spark, f"{data_dir}/sf0.001", folder)
    after = PartedTable(spark, folder).commits()
    assert len(after) == len(before) + 1 and before.items() <= after.items()


def source_schema(spark, source):
    return ingest.lot_results(source.auctions, source.inventory, source.lot_wins, source.bid_audit).schema
