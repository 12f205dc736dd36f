"""The pruned neighbour searches equal brute force; edge cases of the catalogue."""

import random

import pytest
from pyspark.sql import functions as F

from reelrank.functions.scores import DEFAULT_WEIGHTS, Weights
from reelrank.operators import angle_search, content_search
from reelrank.operators import neighbours as nb
from reelrank.operators.catalogue import film_features
from reelrank.plans import jobs
from tests.compare import rows_of_spark
from tests.fixtures import FILMS, tables, write_shop


def brute_force(features, profile, k=5):
    ids = features.select("film_id")
    pairs = ids.crossJoin(ids.select(F.col("film_id").alias("other_film_id")))
    return nb.top_k(nb.score_pairs(pairs, features, profile), k)


@pytest.mark.parametrize("profile,trim", [("content", True), ("as_written", False)])
@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_pruned_equals_brute_force(spark, data_dir, profile, trim, scale):
    base = f"{data_dir}/{scale}"
    fl = spark.read.parquet(f"{base}/film_list.parquet")
    actor = spark.read.parquet(f"{base}/actor.parquet")
    feats = film_features(fl, actor, trim)[0].cache()
    assert rows_of_spark(nb.neighbours(feats, profile)) == rows_of_spark(brute_force(feats, profile))


@pytest.mark.parametrize("films,expected_rows", [(FILMS[:1], 0), (FILMS[:2], 2), (FILMS[:3], 6)])
def test_tiny_catalogues(spark, films, expected_rows):
    base = write_shop(spark, tables(films=films, rentals=[]))
    for job in (jobs.film_neighbours, jobs.film_neighbours_as_written):
        assert job(spark, base).count() == expected_rows


def test_nulls_and_zeros_score_without_error(spark):
    films = FILMS + [(7, "Null cast", None, None, None, None), (8, "Zero", "Drama", 0.0, 0, "")]
    base = write_shop(spark, tables(films=films, rentals=[]))
    feats = jobs.film_features(spark, base).cache()
    for profile in nb.PROFILES:
        f = feats if profile == "content" else jobs.Shop(spark, base).literal_features
        assert rows_of_spark(nb.neighbours(f, profile)) == rows_of_spark(brute_force(f, profile))


def test_duplicate_fid_is_rejected(spark):
    films = FILMS + [(2, "Bravo again", "Drama", 2.99, 120, "Bo Kim")]
    base = write_shop(spark, tables(films=films, rentals=[]))
    from reelrank.operators.catalogue import film_features as ff
    feats, rejects = ff(spark.read.parquet(f"{base}/film_list.parquet"),
                        spark.read.parquet(f"{base}/actor.parquet"))
    assert 2 not in {r["film_id"] for r in feats.collect()}
    assert {r["reason"] for r in rejects.collect()} == {"duplicate FID"}


def test_similar_films_equals_neighbour_rows(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    table = jobs.film_neighbours(spark, base).cache()
    for fid in [r["film_id"] for r in table.select("film_id").distinct().orderBy("film_id").limit(3).collect()]:
        on_request = jobs.similar_films(spark, base, film_id=fid)
        assert rows_of_spark(on_request) == rows_of_spark(table.where(F.col("film_id") == fid))


def test_approximate_neighbours_meet_recall(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    exact = jobs.film_neighbours(spark, base).cache()
    approx = jobs.film_neighbours_approx(spark, base).cache()
    n = exact.count()
    found = exact.join(approx.select("film_id", "similar_film_id"), ["film_id", "similar_film_id"]).count()
    assert approx.count() == n
    assert found >= 0.95 * n
    best = exact.where("rank = 1").select("film_id", F.col("relevance").alias("e")).join(
        approx.where("rank = 1").select("film_id", F.col("relevance").alias("a")), "film_id")
    assert best.where(F.col("a") < 0.99 * F.col("e")).count() == 0


def test_nearly_equal_scores_go_to_the_smaller_id(spark):
    rows = [(1, 9, 0.5 + 4e-13), (1, 4, 0.5), (1, 3, 0.5 - 4e-13), (1, 2, 0.4), (1, 8, 0.9)]
    best = nb.top_k(spark.createDataFrame(rows, "film_id long, other_film_id long, relevance double"), 4)
    assert [r["similar_film_id"] for r in best.orderBy("rank").collect()] == [8, 3, 4, 9]


def made_up_films(spark, count=150):
    """Films of which a third share one cast of twelve; the others draw from few members."""
    rng = random.Random(5)
    stars = [f"Star {i:02d}" for i in range(12)]
    rows = []
    for i in range(1, count + 1):
        cast = stars if i % 3 == 0 else sorted(rng.sample(stars + [f"Extra {j}" for j in range(6)], rng.randint(0, 5)))
        rows.append((i, rng.choice(["Action", "Action", "Drama", None]), cast, rng.choice([None, 0.0, 0.99, 2.99]), rng.choice([None, 0.0, 60.0, 61.0, 90.0])))
    return spark.createDataFrame(rows, "film_id long, category string, actors array<string>, price double, length double").cache()


@pytest.mark.parametrize("weights", [DEFAULT_WEIGHTS, Weights(0.3, 0.4, 0.2, 0.1)])
def test_lists_are_divided_without_losing_a_film(spark, weights):
    films = made_up_films(spark)
    pairs = content_search.candidates(films, 5, weights, short=4)
    found = nb.top_k(nb.score_pairs(pairs, films, "content", weights))
    everything = films.select("film_id").crossJoin(films.select(F.col("film_id").alias("other_film_id")))
    assert rows_of_spark(found) == rows_of_spark(nb.top_k(nb.score_pairs(everything, films, "content", weights)))


@pytest.mark.parametrize("weights", [DEFAULT_WEIGHTS, Weights(0.3, 0.4, 0.2, 0.1)])
def test_scores_of_the_best_are_whole_where_they_are_found(spark, weights):
    films = made_up_films(spark)
    found = nb.top_k(content_search.scored_pairs(films, 5, weights, short=4))
    everything = films.select("film_id").crossJoin(films.select(F.col("film_id").alias("other_film_id")))
    assert rows_of_spark(found) == rows_of_spark(nb.top_k(nb.score_pairs(everything, films, "content", weights)))


def test_tasks_follow_the_number_of_pairs(spark, monkeypatch):
    """2,000 made-up films in lists of fifty give 98,000 pairs, which no task meets alone."""
    monkeypatch.setattr(content_search, "PAIRS_IN_TASK", 5_000)
    lists = spark.range(2_000).select(
        F.lit("").alias("scope"), F.lit("c:Drama").alias("grp"), F.array(F.col("id") % 40).alias("shared"), F.col("id").alias("film_id"),
        F.lit("Drama").alias("category"), F.array(F.col("id") % 40).alias("actors"), F.lit(0.99).alias("p"), F.lit(90.0).alias("l"),
        F.lit(True).alias("asks"), F.lit(True).alias("offers")).checkpoint()
    pairs = content_search._all_pairs(lists, 100_000, DEFAULT_WEIGHTS)
    tasks = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 98_000 and max(tasks) < 25_000


def test_literal_search_of_made_up_films(spark):
    films = made_up_films(spark)
    assert rows_of_spark(nb.neighbours(films, "as_written")) == rows_of_spark(brute_force(films, "as_written"))


def test_joining_films_equal_a_full_rebuild(spark):
    films = made_up_films(spark)
    new = films.where("film_id % 7 = 0")
    table = nb.neighbours(films.join(new, "film_id", "left_anti"), "content").checkpoint()
    for _ in range(2):  # The second time nothing changes.
        changed = nb.with_new_films(table, films, new)
        table = table.join(changed, "film_id", "left_anti").unionByName(changed).checkpoint()
        assert rows_of_spark(table) == rows_of_spark(nb.neighbours(films, "content"))


def test_films_find_others_of_their_scope(spark):
    films = made_up_films(spark, 80)
    halves = films.withColumn("scope", F.when(F.col("film_id") % 2 == 0, "even").otherwise("odd"))
    found = nb.top_k(nb.score_pairs(content_search.candidates(halves), films))
    parts = [nb.neighbours(films.where(f"film_id % 2 = {r}"), "content") for r in (0, 1)]
    assert rows_of_spark(found) == rows_of_spark(parts[0].unionByName(parts[1]))


def test_literal_search_scores_few_pairs_of_a_large_catalogue(spark):
    """Made-up films without a common cast member: what a film is compared with hardly grows."""
    films = spark.range(1, 6001).select(
        F.col("id").alias("film_id"), F.concat(F.lit("Kind "), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(12))).alias("category"),
        F.array(F.concat(F.lit("Star "), "id")).alias("actors"), (F.pmod(F.xxhash64("id", F.lit(2)), F.lit(4)) + 0.99).cast("double").alias("price"),
        (F.pmod(F.xxhash64("id", F.lit(3)), F.lit(140)) + 46).cast("double").alias("length")).cache()
    pairs = angle_search.scored_pairs(films).cache()
    assert pairs.select("film_id").distinct().count() == 6000
    assert pairs.count() < 100 * 6000
