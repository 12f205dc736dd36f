"""Exports, stored tables, state merges and incremental refreshes."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from reelrank.operators.rentals import latest_rentals
from reelrank.operators.state import merge_rental_state
from reelrank.plans import jobs
from reelrank.sources.export import export_csv, read_export
from reelrank.sources.store import VersionedTable, input_fingerprint, materialize
from tests.compare import rows_of_spark


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up titles: commas, quotes, outer spaces, non-ASCII, empty and NULL values.
    rows = [(1, 'Comma, "Quoted"', "Drama", 7), (2, "  outer spaces  ", None, 7),
            (3, "Ünïcödé – título", "", 8), (4, "line\nbreak", "Action", 9)]
    df = spark.createDataFrame(rows, "FID bigint, title string, category string, CID bigint")
    folder = tempfile.mkdtemp(prefix="export-")
    version = export_csv(df, folder)
    back = read_export(spark, folder, version)
    assert rows_of_spark(back) == rows_of_spark(df)
    assert read_export(spark, folder).count() == 4


def test_versioned_table_reads_only_committed_versions(spark):
    t = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-"))
    assert t.read() is None
    t.commit(spark.range(3), 1)
    t.commit(spark.range(5), 2)
    assert t.read().count() == 5
    assert t.read(at_most=1).count() == 3


def test_materialize_reuses_until_params_change(spark):
    store = tempfile.mkdtemp(prefix="store-")
    calls = []

    def build():
        calls.append(1)
        return spark.range(4)

    _, k1, reused1 = materialize(spark, store, "t", [], {"w": 1}, build)
    _, k2, reused2 = materialize(spark, store, "t", [], {"w": 1}, build)
    _, k3, reused3 = materialize(spark, store, "t", [], {"w": 2}, build)
    assert (reused1, reused2, reused3) == (False, True, False)
    assert k1 == k2 != k3 and len(calls) == 2


def test_state_merge_is_idempotent_and_equals_whole_state(spark, sf01):
    rental = spark.read.parquet(f"{sf01}/rental.parquet")
    cut = dt.datetime(2025, 7, 1)
    existing = latest_rentals(rental.where(F.col("last_update") < F.lit(cut)))
    batch = rental.where(F.col("last_update") >= F.lit(cut))
    once = merge_rental_state(existing, batch).cache()
    twice = merge_rental_state(once.drop("change"), batch)
    assert rows_of_spark(once.drop("change")) == rows_of_spark(latest_rentals(rental))
    assert twice.where(F.col("change") != "unchanged").count() == 0


def test_upsert_job_flags_changes(spark, sf01):
    out = jobs.rental_state_upsert(spark, sf01, store=tempfile.mkdtemp(prefix="up-"))
    kinds = {r["change"] for r in out.select("change").distinct().collect()}
    assert kinds <= {"insert", "update", "unchanged"} and "update" in kinds


def test_incremental_merge_equals_full_batch(spark, sf01):
    merged = jobs.recommendations_incremental_merge(spark, sf01, store=tempfile.mkdtemp(prefix="inc-"))
    assert rows_of_spark(merged) == rows_of_spark(jobs.recommend_all(spark, sf01))


def test_feed_ingest_quarantines_bad_rentals(spark, sf01):
    out = jobs.rental_feed_ingest(spark, sf01, store=tempfile.mkdtemp(prefix="feed-"))
    assert out.where(F.col("customer_id").isNull() | F.col("inventory_id").isNull()).count() == 0
    assert out.groupBy("rental_id").count().where("count > 1").count() == 0


def test_stored_state_follows_the_dataset(spark, data_dir):
    store = tempfile.mkdtemp(prefix="two-sets-")
    for name in ("sf0.001", "sf0.01"):
        base = f"{data_dir}/{name}"
        rental = spark.read.parquet(f"{base}/rental.parquet")
        state = jobs.rental_state_upsert(spark, base, store=store)
        assert state.count() == rental.select("rental_id").distinct().count()


def test_fingerprint_of_many_files(spark):
    folder = tempfile.mkdtemp(prefix="files-") + "/table"
    spark.range(64).repartition(32).write.parquet(folder)
    first = input_fingerprint(spark, [folder])
    assert first == input_fingerprint(spark, [folder])
    spark.range(1).write.mode("append").parquet(folder)
    assert first != input_fingerprint(spark, [folder])


def test_rental_state_needs_no_sort(spark, sf01):
    plan = latest_rentals(spark.read.parquet(f"{sf01}/rental.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan


def test_jobs_store_their_tables_and_reuse_them(spark, data_dir):
    base, store = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="jobs-")
    built = jobs.recommend_all(spark, base, store=store)
    assert built.inputFiles() == jobs.recommend_all(spark, base, store=store).inputFiles()
    assert all(f.startswith(f"file://{store}/recommendations/") for f in built.inputFiles())
    one = built.select("customer_id").first()[0]
    assert rows_of_spark(jobs.recommend_all(spark, base, [one, -1], store=store)) == rows_of_spark(built.where(F.col("customer_id") == one))
    reused = {r["artifact"]: r["reused"] for r in jobs.artifact_materialize(spark, base, store=store).collect()}
    assert reused["customer_seeds"] and reused["film_neighbours"] and not reused["customer_profiles"]
    assert jobs.customer_profiles(spark, base, store=store).count() > 0
    assert jobs.film_features(spark, base, store=store).count() > 0


def test_blend_weights_are_shares(spark, sf01):
    fitted = {r["term"]: r["weight"] for r in jobs.blend_weight_fit(spark, sf01).collect()}
    assert len(fitted) == 4 and abs(sum(fitted.values()) - 1) < 1e-9 and min(fitted.values()) >= 0
