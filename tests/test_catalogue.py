"""Indicator vectors of catalogue films, on made-up rows."""

from pyspark.sql import functions as F

from reelrank.operators import catalogue

FILM = "FID long, category string, actors string"


def test_indicators_of_more_names_than_columns_fit(spark):
    n = 10_050
    actor = spark.range(n).select(F.lit("A").alias("first_name"), F.format_string("%05d", "id").alias("last_name"))
    films = spark.createDataFrame([(1, "c", "A 10049,A 00000,Nobody"), (2, None, None), (3, "c", "A 00001"), (3, "d", "A 00001")], FILM)
    found = {r["film_id"]: r["actors"] for r in catalogue.actor_multi_hot(films, actor).collect()}
    assert found == {1: (n, [1, n], ["A 00000", "A 10049"]), 2: (n, [], [])}
    index = catalogue.actor_index(actor)
    assert index.count() == n and index.where("position = 10050").collect()[0]["name"] == "A 10049"

    films = films.select("FID", "category", "actors").where("FID < 3").unionByName(
        spark.range(10, 10 + n).select(F.col("id").alias("FID"), F.format_string("d%05d", "id").alias("category"), F.lit("").alias("actors")))
    found = {r["film_id"]: r["category"] for r in catalogue.category_one_hot(films).where("film_id < 11").collect()}
    assert found == {1: (n + 1, [1], ["c"]), 2: (n + 1, [], []), 10: (n + 1, [2], ["d00010"])}
