"""The batch job's published objects: reruns, failures, views, exports and plans."""

from __future__ import annotations

import contextlib
import io
import os
import shutil

import pytest

from rainfare.operators.enrich import RepeatedKeyError
from rainfare.plans.job import PUBLISHED, TripWeatherJob
from rainfare.sources import SchemaMismatchError, TripSources, read_trips
from rainfare import queries


def _job(spark, folder, root, database):
    return TripWeatherJob(TripSources.from_folder(spark, folder), root, database)


def _contents(spark, run):
    return {name: sorted(map(str, run.table(name).collect())) for name in PUBLISHED}


def test_rerun_gives_the_same_objects(spark, sf001, scratch):
    run = _job(spark, sf001, os.path.join(scratch, "out"), "rerun_check")
    first = run.run()
    before = _contents(spark, run)
    second = run.run()
    assert first == second
    assert _contents(spark, run) == before
    listed = {(r.name, r.kind) for r in run.list_published().collect()}
    assert listed == {(n, "view" if n.startswith("vw_") else "table") for n in PUBLISHED}
    assert first["trips_processed"] == sum(r.trip_count for r in run.table("daily_aggregations").collect())


def test_repeated_zone_id_fails_before_writing(spark, sf001, scratch):
    good = _job(spark, sf001, os.path.join(scratch, "out"), "zone_failure")
    counts = good.run()
    bad_folder = os.path.join(scratch, "bad")
    os.makedirs(bad_folder)
    for name in ("trips", "weather_docs"):
        shutil.copytree(os.path.join(sf001, f"{name}.parquet"), os.path.join(bad_folder, f"{name}.parquet")) if os.path.isdir(
            os.path.join(sf001, f"{name}.parquet")
        ) else shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(bad_folder, f"{name}.parquet"))
    zones = spark.read.parquet(os.path.join(sf001, "zones.parquet"))
    zones.unionByName(zones.limit(1)).write.parquet(os.path.join(bad_folder, "zones.parquet"))
    bad = _job(spark, bad_folder, os.path.join(scratch, "out"), "zone_failure")
    with pytest.raises(RepeatedKeyError):
        bad.run()
    assert {n: good.table(n).count() for n in PUBLISHED} == counts


def test_export_replaces_and_creates_parents(spark, sf001, scratch):
    run = _job(spark, sf001, os.path.join(scratch, "out"), "export_check")
    run.run()
    target = os.path.join(scratch, "deep", "er", "mart")
    first = run.export("daily_weather_impact", target).count()
    second = run.export("daily_weather_impact", target).count()
    assert first == second == run.table("daily_weather_impact").count()


def test_snapshots_overwrite(spark, sf001, scratch):
    run = _job(spark, sf001, os.path.join(scratch, "out"), "snapshot_check")
    assert run.snapshot_raw_sources() == run.snapshot_raw_sources()
    extracted = {r.source: r.n_rows for r in queries.extract_sources(spark, sf001).collect()}
    assert extracted == run.snapshot_raw_sources()


def test_declared_schema_rejects_missing_or_mistyped_columns(spark, sf001, scratch):
    trips = spark.read.parquet(os.path.join(sf001, "trips.parquet"))
    trips.drop("airport_fee").write.parquet(os.path.join(scratch, "missing"))
    trips.withColumn("fare_amount", trips.fare_amount.cast("string")).write.parquet(os.path.join(scratch, "mistyped"))
    trips.withColumn("note", trips.VendorID.cast("string")).write.parquet(os.path.join(scratch, "extra"))
    for name in ("missing", "mistyped"):
        with pytest.raises(SchemaMismatchError):
            read_trips(spark, os.path.join(scratch, name))
    assert read_trips(spark, os.path.join(scratch, "extra")).columns[-1] == "note"


def _plan(df) -> tuple[str, str]:
    """The operator tree and the node details of the formatted physical plan."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    text = out.getvalue()
    tree, _, details = text.partition("\n\n\n")
    return tree, details


def test_processed_plan_broadcasts_lookups_and_pushes_filters(spark, sf001):
    tree, details = _plan(queries.processed_trips(spark, sf001))
    assert tree.count("BroadcastHashJoin") == 2
    assert tree.count("Exchange") - tree.count("BroadcastExchange") == 2
    pushed = [line for line in details.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThan(trip_distance,0.0)" in p and "GreaterThan(fare_amount,0.0)" in p for p in pushed)
    assert "EvalPython" not in tree


def test_aggregate_plans_prune_unused_lookups(spark, sf001):
    tree, details = _plan(queries.zone_daily_revenue(spark, sf001))
    schemas = [line for line in details.splitlines() if line.startswith("ReadSchema")]
    assert "ReadSchema: struct<LocationID:int>" in schemas
    assert not any("daily:" in line for line in schemas), "weather is not read when unused"
    assert "EvalPython" not in tree
    _, details = _plan(queries.borough_summary(spark, sf001))
    schemas = [line for line in details.splitlines() if line.startswith("ReadSchema")]
    assert "ReadSchema: struct<LocationID:int,Borough:string>" in schemas


def test_job_from_csv_zones_and_json_weather_equals_parquet_inputs(spark, sf001, scratch):
    from pyspark.sql import functions as F

    zones = spark.read.parquet(os.path.join(sf001, "zones.parquet"))
    zones_csv = os.path.join(scratch, "zones_csv")
    zones.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(zones_csv)
    docs = spark.read.parquet(os.path.join(sf001, "weather_docs.parquet"))
    text = F.to_json(F.struct(*docs.columns), {"pretty": "true", "ignoreNullFields": "false"})
    weather_json = os.path.join(scratch, "weather_json")
    docs.select(F.col("doc_id").alias("doc"), text.alias("value")).write.partitionBy("doc").text(weather_json)

    sources = TripSources(
        spark,
        os.path.join(sf001, "trips.parquet"),
        zones_csv,
        weather_json,
        zones_format="csv",
        weather_format="json",
    )
    from_text = TripWeatherJob(sources, os.path.join(scratch, "text"), "text_inputs")
    from_parquet = _job(spark, sf001, os.path.join(scratch, "parquet"), "parquet_inputs")
    assert from_text.run() == from_parquet.run()
    assert _contents(spark, from_text) == _contents(spark, from_parquet)


@pytest.mark.parametrize(
    "query",
    [
        queries.borough_summary,
        queries.zone_daily_revenue,
        queries.revenue_drilldown,
        queries.fare_quantiles_by_borough,
        queries.dedupe_trips,
    ],
)
def test_aggregations_combine_before_the_shuffle(spark, sf001, query):
    tree, _ = _plan(query(spark, sf001))
    lines = tree.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line and "Broadcast" not in line]
    assert exchanges
    below = ["\n".join(lines[i + 1 : i + 3]) for i in exchanges]
    # Only the removal of repeats, right above the scan, moves records before it groups them.
    whole = [steps for steps in below if "Aggregate" not in steps]
    assert len(whole) == 1
    assert "Scan parquet" in whole[0]
