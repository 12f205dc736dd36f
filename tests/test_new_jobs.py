"""New films, free copies, take-up, recall and database ranges, against reference SQL or small cases."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from reelrank.operators import neighbours as nb
from reelrank.plans import jobs
from reelrank.sources import snapshot
from tests.compare import rows_of_spark


def every_score(shop):
    ids = shop.content_features.select("film_id")
    return nb.score_pairs(ids.crossJoin(ids.withColumnRenamed("film_id", "other_film_id")), shop.content_features)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audience_of_new_films(spark, data_dir, scale):
    base, store = f"{data_dir}/{scale}", tempfile.mkdtemp(prefix="new-")
    everyone = jobs.recommend_all(spark, base, store=store)
    new = spark.read.parquet(f"{base}/film_category.parquet").where("last_update >= '2022-12-01'").select("film_id")
    expected = everyone.join(new, "film_id", "left_semi").select("film_id", "customer_id", "seed_film_id", "rank", "relevance")
    for _ in range(2):
        assert rows_of_spark(jobs.new_film_audience(spark, base, store=store)) == rows_of_spark(expected)
    some = [r["film_id"] for r in everyone.select("film_id").distinct().orderBy("film_id").limit(3).collect()]
    listed = jobs.new_film_audience(spark, base, [*some, some[0], -5], store=store)
    assert rows_of_spark(listed) == rows_of_spark(everyone.where(F.col("film_id").isin(some)).select(listed.columns))
    assert jobs.new_film_audience(spark, base, [], store=store).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recommended_films_are_in_stock(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    shop = jobs.Shop(spark, base)
    rental = shop.rental.toPandas().sort_values("last_update").drop_duplicates("rental_id", keep="last")
    out = set(rental[rental["return_date"].isna()]["inventory_id"].dropna())
    free = {}
    for copy in shop.tables.inventory.collect():
        if copy["inventory_id"] not in out:
            free[copy["store_id"], copy["film_id"]] = free.get((copy["store_id"], copy["film_id"]), 0) + 1
    scores = {}
    for r in every_score(shop).where("film_id != other_film_id").collect():
        scores.setdefault(r["film_id"], []).append((-round(r["relevance"], 11), r["other_film_id"], r["relevance"]))
    titles = {r["film_id"]: r["title"] for r in shop.titles.collect()}
    stores = {r["customer_id"]: r["store_id"] for r in shop.tables.patron.collect()}
    expected = []
    for r in shop.seeds.collect():
        store = stores[r["customer_id"]]
        best = sorted(s for s in scores[r["seed_film_id"]] if (store, s[1]) in free)[:5]
        expected += [(r["customer_id"], r["seed_film_id"], i, f, titles[f], round(s, 9), free[store, f]) for i, (_, f, s) in enumerate(best, 1)]
    assert rows_of_spark(jobs.in_stock_recommendations(spark, base)) == sorted(expected, key=repr)


def test_take_up_counts(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    shop = jobs.Shop(spark, base)
    log = sorted((r["last_update"], r["rental_id"], r["customer_id"], r["seed_film_id"]) for r in jobs.seed_change_log(spark, base).collect())
    neighbours = {(r["film_id"], r["similar_film_id"]) for r in jobs.film_neighbours(spark, base).collect()}
    months = {}
    for r in jobs.rent.rentals_with_films(shop.rental, shop.tables.inventory).where("customer_id is not null").collect():
        before = [e[3] for e in log if e[2] == r["customer_id"] and e[0] < r["rental_date"]]
        seed = before[-1] if before else None
        month = months.setdefault(r["rental_date"].date().replace(day=1), [0, 0, 0])
        month[0], month[1], month[2] = month[0] + 1, month[1] + (seed is not None), month[2] + ((seed, r["film_id"]) in neighbours)
    expected = [(m, n, w, t, round(t / w, 9) if w else None) for m, (n, w, t) in months.items()]
    assert rows_of_spark(jobs.recommendation_take_up(spark, base)) == sorted(expected, key=repr)


def test_recall_is_counted_and_kept(spark, data_dir):
    base, store = f"{data_dir}/sf0.1", tempfile.mkdtemp(prefix="recall-")
    report = {r["profile"]: r for r in jobs.neighbour_recall_report(spark, base, store=store).collect()}
    assert set(report) == {"content", "as_written"} and min(r["recall"] for r in report.values()) >= 0.95
    assert all(r["exact_neighbours"] == 5 * r["films"] for r in report.values())
    jobs.neighbour_recall_report(spark, f"{data_dir}/sf0.001", store=store)
    history = jobs.neighbour_recall_history(spark, store)
    assert history.count() == 4 and history.select("run_at").distinct().count() == 2


def test_database_ranges_cover_every_key_once(spark):
    rows = spark.createDataFrame([(i,) for i in [None, -4, 0, 1, 1, 7, 8, 9, 1_000]], "k long")
    for bounds in ([], [1], [7, 1, 1, 8]):
        parts = [rows.where(condition) for condition in snapshot.key_ranges("k", bounds)]
        assert sum(p.count() for p in parts) == 9 and len(parts) == len(set(bounds)) + 1


def test_snapshot_from_a_database(spark, data_dir, monkeypatch):
    base, asked = f"{data_dir}/sf0.001", []

    class Reader:
        """Stands in for Spark's reader: notes what it is asked, and answers from files."""

        def format(self, kind):
            return self

        def options(self, **options):
            asked.append(options)
            return self

        def load(self):
            return spark.createDataFrame([(5,), (9,)], "bound long")

        def jdbc(self, url, table, predicates, properties):
            asked.append({"url": url, "table": table, "predicates": predicates, **properties})
            return spark.read.parquet(f"{base}/{table}.parquet")

    class Session:
        read = Reader()

    monkeypatch.setenv("SHOP_USER", "reader")  # A made-up name, not a real account.
    read = lambda name: snapshot.read_jdbc(Session(), "jdbc:example", name, user_env="SHOP_USER", ranges=3)
    counts = jobs.source_snapshot_load(spark, base, tempfile.mkdtemp(prefix="snap-"), "1", read)
    assert {r["table_name"]: r["row_count"] for r in counts.collect()} == {
        t: spark.read.parquet(f"{base}/{t}.parquet").count() for t in snapshot.SCHEMAS}
    rental = next(a for a in asked if a.get("table") == "rental")
    assert rental["user"] == "reader" and len(rental["predicates"]) == 3 and "rental_id > 5 AND rental_id <= 9" in rental["predicates"]
