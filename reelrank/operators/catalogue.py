"""The film catalogue: validation, actor vocabulary and film features.

``film_list`` is denormalised: a film listed under two categories appears
twice, so ``FID`` is not unique. Scoring needs one row per film, so the
catalogue keeps the films whose ``FID`` occurs in exactly one row and rejects
the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ordering import with_position
from reelrank.functions.text import cast_tokens, full_name, has_token, strip_outer_space


def _with_fid_rows(film_list: DataFrame) -> DataFrame:
    return film_list.withColumn("_fid_rows", F.count(F.lit(1)).over(Window.partitionBy("FID")))


def split_catalogue(film_list: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(catalogue, rejects): rows whose FID occurs once, and the others.

    Rejects carry ``reason = 'duplicate FID'``.
    """
    counted = _with_fid_rows(film_list)
    catalogue = counted.where(F.col("_fid_rows") == 1).drop("_fid_rows")
    rejects = (
        counted.where(F.col("_fid_rows") > 1)
        .drop("_fid_rows")
        .withColumn("reason", F.lit("duplicate FID"))
    )
    return catalogue, rejects


def catalogue(film_list: DataFrame) -> DataFrame:
    """film_list rows whose FID occurs exactly once."""
    return split_catalogue(film_list)[0]


def catalogue_titles(film_list: DataFrame) -> DataFrame:
    """``film_id, title, category`` of the catalogue."""
    return catalogue(film_list).select(F.col("FID").alias("film_id"), "title", "category")


def actor_vocabulary(actor: DataFrame) -> DataFrame:
    """Distinct actor full names with the number of actor rows holding each."""
    return (
        actor.select(full_name().alias("full_name"))
        .where(F.col("full_name").isNotNull())
        .groupBy("full_name")
        .agg(F.count(F.lit(1)).alias("actor_count"))
    )


def actor_name_collisions(actor: DataFrame) -> DataFrame:
    """Full names held by more than one actor row, with their ids ascending."""
    return (
        actor.select(full_name().alias("full_name"), "actor_id")
        .groupBy("full_name")
        .agg(
            F.sort_array(F.collect_list("actor_id")).alias("actor_ids"),
            F.count(F.lit(1)).alias("actor_count"),
        )
        .where(F.col("actor_count") > 1)
    )


def film_actor_matches(cat: DataFrame, actor: DataFrame, trim: bool = True) -> DataFrame:
    """Long-form cast features: ``film_id, actor_name`` for every catalogue film
    and distinct cast token that equals a vocabulary name exactly.

    ``cat`` is the catalogue (``FID, actors``). Tokens are trimmed of outer
    white space when ``trim``; tokens outside the vocabulary, empty tokens and
    NULL casts give no row.
    """
    tokens = cat.select(
        F.col("FID").alias("film_id"),
        F.explode(F.array_distinct(cast_tokens("actors", trim))).alias("actor_name"),
    ).where(F.col("actor_name") != "")
    vocab = actor_vocabulary(actor).select(F.col("full_name").alias("actor_name"))
    return tokens.join(vocab, "actor_name", "left_semi").select("film_id", "actor_name")


def film_features(film_list: DataFrame, actor: DataFrame, trim: bool = True) -> tuple[DataFrame, DataFrame]:
    """(features, rejects).

    ``features``: one row per catalogue film with ``film_id, title, category,
    actors`` (sorted distinct vocabulary names of the cast), ``price`` and
    ``length`` as double (NULL kept). ``rejects``: rows of duplicate FIDs.
    """
    cat, rejects = split_catalogue(film_list)
    casts = (
        film_actor_matches(cat, actor, trim)
        .groupBy("film_id")
        .agg(F.array_sort(F.collect_list("actor_name")).alias("_cast"))
    )
    features = (
        cat.select(
            F.col("FID").alias("film_id"), "title", "category",
            F.col("price").cast("double").alias("price"),
            F.col("length").cast("double").alias("length"),
        )
        .join(casts, "film_id", "left")
        .select(
            "film_id", "title", "category",
            F.coalesce("_cast", F.array().cast("array<string>")).alias("actors"),
            "price", "length",
        )
    )
    return features, rejects


def has_actor(film_list: DataFrame, name: str, trim: bool = False) -> DataFrame:
    """0/1 per distinct FID: is ``name`` a whole token of the film's cast."""
    return (
        film_list.select(F.col("FID").alias("film_id"), has_token("actors", name, trim).alias("has_actor"))
        .groupBy("film_id")
        .agg(F.max("has_actor").alias("has_actor"))
    )


def name_index(names: DataFrame) -> DataFrame:
    """``name, position``: the distinct names of the one column of ``names``, sorted, from 1 on."""
    return with_position(names.toDF("name").where(F.col("name").isNotNull()).distinct(), [F.col("name")])


def actor_index(actor: DataFrame) -> DataFrame:
    """``name, position`` of every vocabulary actor name."""
    return name_index(actor_vocabulary(actor).select("full_name"))


def category_index(film_list: DataFrame) -> DataFrame:
    """``name, position`` of every category of the catalogue."""
    return name_index(catalogue(film_list).select("category"))


def _indicators(films: DataFrame, matches: DataFrame, index: DataFrame, column: str) -> DataFrame:
    """``film_id`` and a sparse 0/1 vector for each of ``films``, from ``film_id, name`` pairs."""
    ones = matches.join(index, "name").groupBy("film_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "name"))).alias("_ones"))
    size = index.agg(F.count(F.lit(1)).alias("_size"))
    return films.join(ones, "film_id", "left").crossJoin(F.broadcast(size)).select("film_id", F.struct(
        F.col("_size").alias("size"),
        F.coalesce("_ones.position", F.array().cast("array<bigint>")).alias("positions"),
        F.coalesce("_ones.name", F.array().cast("array<string>")).alias("names"),
    ).alias(column))


def category_one_hot(film_list: DataFrame) -> DataFrame:
    """``film_id, category``: a 0/1 vector over all categories, one row per catalogue film.

    The vector is sparse, so any number of categories fits: ``size`` is its length,
    ``positions`` are those of its ones in ``category_index``, and ``names`` what
    they stand for. A NULL category gives all zeros.
    """
    films = catalogue(film_list).select(F.col("FID").alias("film_id"), F.col("category").alias("name"))
    return _indicators(films.select("film_id"), films, category_index(film_list), "category")


def actor_multi_hot(film_list: DataFrame, actor: DataFrame, trim: bool = False) -> DataFrame:
    """``film_id, actors``: a 0/1 vector over all vocabulary names, one row per catalogue film.

    Sparse like that of ``category_one_hot``, with positions in ``actor_index``.
    """
    cat = catalogue(film_list)
    matches = film_actor_matches(cat, actor, trim).withColumnRenamed("actor_name", "name")
    return _indicators(cat.select(F.col("FID").alias("film_id")), matches, actor_index(actor), "actors")


# Validation reasons for catalogue rows, in report order.
CATALOGUE_REASONS = [
    "duplicate FID", "NULL category", "NULL price", "NULL length", "no cast", "title white space",
]


def catalogue_validation(film_list: DataFrame) -> DataFrame:
    """One row per film_list row and each validation reason it meets."""
    counted = _with_fid_rows(film_list)
    reasons = F.array_compact(F.array(
        F.when(F.col("_fid_rows") > 1, F.lit("duplicate FID")),
        F.when(F.col("category").isNull(), F.lit("NULL category")),
        F.when(F.col("price").isNull(), F.lit("NULL price")),
        F.when(F.col("length").isNull(), F.lit("NULL length")),
        F.when(F.col("actors").isNull() | (F.col("actors") == ""), F.lit("no cast")),
        F.when(F.col("title") != strip_outer_space(F.col("title")), F.lit("title white space")),
    ))
    return counted.select(
        "FID", "category", "title", F.explode(reasons).alias("reason")
    )
