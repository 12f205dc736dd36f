"""Which films can be among a film's best others under the content score.

Films are listed by what they share: first a category alone, then a category and one cast
member, then two, and so on. In a list of up to ``SHORT`` films, all are candidates for each
other. A longer list gives a film only those ``k + 1`` that score best if they share just
the list's cast members, and is then divided by one more member. So a film's candidates
stay about as many however large the catalogue grows.

No film is missed. Take one that shares the cast members ``S`` with the asking film. If a
list of some of ``S`` is short, it is a candidate. Otherwise the list of ``S`` itself was
reached, and ``k`` others in it score at least as much, equals having smaller ids.

Lists with the same films are one list, named by all cast members that these have in common;
so a third of the catalogue with one large cast makes one list and not one for each subset.

The category outweighs all else under the default weights, so a film looks for others in
its category. Only films whose category is NULL or has too few others look everywhere.

Pairs are scored where they are found. In a short list that is the whole score. In a long one it
is the score of sharing just the list's cast members, which is the whole score for the best ``k``
by the reasoning above, and at most that for others. So a pair counts with its greatest score.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.ordering import best
from reelrank.functions.scores import DEFAULT_WEIGHTS, Weights, blend, content_terms, ratio_score, safe_ratio, side
from reelrank.operators.catalogue import name_index

#: Films of a list that are all candidates for each other.
SHORT = 50
#: Pairs of films in short lists that one task scores, about.
PAIRS_IN_TASK = 500_000
LIST = ["scope", "grp", "shared"]


def _with_flags(films: DataFrame) -> DataFrame:
    for name, value in {"asks": True, "offers": True, "scope": ""}.items():
        films = films if name in films.columns else films.withColumn(name, F.lit(value))
    return films


def with_reach(films: DataFrame, k: int, weights: Weights) -> DataFrame:
    """``films`` with ``wide``: whether a film's best ``k`` may lie outside its category."""
    films = _with_flags(films)
    sizes = films.where("offers and category is not null").groupBy("scope", "category").agg(F.count(F.lit(1)).alias("_size"))
    dominant = weights.category > weights.actors + weights.price + weights.length
    enough = F.lit(dominant) & F.coalesce(F.col("_size") > k, F.lit(False))
    return films.join(sizes, ["scope", "category"], "left").withColumn("wide", ~enough).drop("_size")


def _with_numbered_cast(films: DataFrame) -> DataFrame:
    """``films`` with ``cast``: numbers in place of names, which are shorter to name lists by."""
    members = films.select("scope", "film_id", F.explode("actors").alias("name"))
    casts = members.join(name_index(members.select("name")), "name").groupBy("scope", "film_id").agg(
        F.sort_array(F.collect_list("position")).alias("cast"))
    return films.drop("actors").join(casts, ["scope", "film_id"], "left").withColumn(
        "cast", F.coalesce("cast", F.array().cast("array<bigint>")))


def _all_pairs(lists: DataFrame, pairs: int, weights: Weights) -> DataFrame:
    """``film_id, other_film_id, relevance``: each asking film with all offered ones of its lists.

    Short lists give many more ``pairs`` than they have rows, so these set the number of tasks.
    """
    dealt = lists.repartition(math.ceil(pairs / PAIRS_IN_TASK) or 1, *LIST)

    def films(flag: str, prefix: str) -> DataFrame:
        return dealt.where(flag).select(*LIST, F.col("film_id").alias(f"{prefix}film_id"), F.col("category").alias(f"{prefix}category"),
                                        F.col("actors").alias(f"{prefix}actors"), F.col("p").alias(f"{prefix}price"), F.col("l").alias(f"{prefix}length"))

    return films("asks", "x_").join(films("offers", "y_"), LIST).where("x_film_id != y_film_id").select(
        "scope", F.col("x_film_id").alias("film_id"), F.col("y_film_id").alias("other_film_id"),
        blend(content_terms(side("x_"), side("y_")), weights).alias("relevance"))


def _closest(lists: DataFrame, m: int, weights: Weights) -> DataFrame:
    """``film_id, other_film_id, relevance``: for each asking film the best ``m`` offered ones of each list.

    A list falls into kinds of equal cast size and price. In a kind, the score depends on
    the length only, so the next ``m`` longer and shorter films are enough.
    """
    lists = lists.withColumn("size", F.when(F.size("shared") > 0, F.col("size")).otherwise(0))
    equal = Window.partitionBy(*LIST, "size", "p", "l").orderBy("film_id")
    offered = lists.where("offers").withColumn("_r", F.row_number().over(equal)).where(F.col("_r") <= m).select(
        *LIST, F.col("size").alias("o_size"), F.col("p").alias("o_p"), F.col("l").alias("o_l"), F.col("film_id").alias("other"))
    kind = [*LIST, "o_size", "o_p"]
    in_kind = Window.partitionBy(*kind)
    # Places among the longer, among the shorter, and by id: all lengths are as good to a film of length 0.
    places = {"longer": [F.asc("o_l")], "shorter": [F.desc("o_l")], "any": []}
    placed = offered.select("*", *[F.row_number().over(in_kind.orderBy(*order, "other")).alias(side) for side, order in places.items()])
    placed = placed.select(*kind, "o_l", "other", F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(side).alias("place")) for side in places])).alias("_at")).select(*kind, "o_l", "other", "_at.*")

    asked = lists.where("asks").select(*LIST, "size", "p", "l").distinct()
    asked = asked.join(offered.select(*kind).distinct(), LIST)
    marks = asked.withColumn("film", F.lit(0)).unionByName(
        offered.select(*kind, F.col("o_l").alias("l"), F.lit(1).alias("film")), allowMissingColumns=True)
    upto = in_kind.orderBy("l", F.desc("film")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = marks.withColumn("not_longer", F.sum("film").over(upto)).withColumn("all", F.sum("film").over(in_kind)).where("film = 0")

    def next_places(side: str, passed):
        return F.transform(F.sequence(F.lit(1), F.lit(m)), lambda i: F.struct(F.lit(side).alias("side"), (passed + i).cast("int").alias("place")))

    near = F.concat(next_places("longer", F.col("not_longer")), next_places("shorter", F.col("all") - F.col("not_longer")))
    pairs = counted.select(*kind, "size", "p", "l", F.explode(
        F.when(F.col("l") > 0, near).otherwise(next_places("any", F.lit(0)))).alias("_at")).select(*kind, "size", "p", "l", "_at.*").join(
        placed, [*kind, "side", "place"])
    cast = safe_ratio(F.size("shared").cast("double"), F.sqrt(F.col("size").cast("double") * F.col("o_size")))
    score = blend({
        "category_score": F.when(F.col("grp") == "*", 0.0).otherwise(1.0), "actor_score": cast,
        "price_score": ratio_score(F.col("p"), F.col("o_p")), "length_score": ratio_score(F.col("l"), F.col("o_l"))}, weights)
    point = [*LIST, "size", "p", "l"]
    tops = best(pairs.withColumn("relevance", score), point, "relevance", "other", m).select(*point, "other", "relevance")
    return lists.where("asks").join(tops, point).where("film_id != other").select(
        "scope", "film_id", F.col("other").alias("other_film_id"), "relevance")


def _named_by_all_in_common(lists: DataFrame) -> DataFrame:
    common = (
        lists.select(*LIST, "members", F.explode("cast").alias("actor")).groupBy(*LIST, "members", "actor").count()
        .where(F.col("count") == F.col("members")).groupBy(*LIST).agg(F.sort_array(F.collect_list("actor")).alias("common"))
    )
    return lists.join(common, LIST).withColumn("shared", F.col("common")).drop("common").dropDuplicates(["film_id", *LIST])


def scored_pairs(films: DataFrame, k: int = 5, weights: Weights = DEFAULT_WEIGHTS, short: int = SHORT,
                 most_shared: int | None = None) -> DataFrame:
    """``film_id, other_film_id, relevance`` pairs with the best ``k`` others of every film.

    ``films`` has features, and optionally ``asks`` (films that look for others), ``offers``
    (films that may be found), and ``scope``: films find only others of the same scope, which
    is then the first column of the result. With ``most_shared``, lists are divided by so many
    cast members only; a few of the best can then be missed or score too little.
    """
    scoped = "scope" in films.columns
    films = _with_flags(films) if "wide" in films.columns else with_reach(films, k, weights)
    films = _with_numbered_cast(films.where("asks or offers").select(
        "scope", "film_id", "asks", "offers", "wide", "category", F.coalesce("price", F.lit(0.0)).alias("p"),
        F.coalesce("length", F.lit(0.0)).alias("l"), "actors")).withColumn("size", F.size("cast")).withColumn("actors", F.col("cast")).checkpoint()
    lists = films.where(F.col("category").isNotNull()).withColumn("grp", F.concat(F.lit("c:"), "category"))
    if not films.where("asks and wide").isEmpty():
        lists = lists.unionByName(films.withColumn("grp", F.lit("*")).withColumn("asks", F.expr("asks and wide")))
    lists = lists.drop("wide").withColumn("shared", F.array().cast("array<bigint>"))

    found = films.select("scope", "film_id", F.col("film_id").alias("other_film_id"), F.lit(0.0).alias("relevance")).limit(0)
    level = 0
    while True:
        sizes = lists.groupBy(*LIST).agg(
            F.count(F.lit(1)).alias("members"), F.count_if("offers").alias("offered"), F.bool_or("asks").alias("asked"))
        lists = lists.join(sizes.where("asked and offered > 0").drop("asked"), LIST).checkpoint()
        few, many = lists.where(F.col("offered") <= short), lists.where(F.col("offered") > short)
        pairs, left = lists.agg(F.sum(F.when(F.col("asks") & (F.col("offered") <= short), F.col("offered"))),
                                F.count_if(F.col("offered") > short)).collect()[0]
        if pairs:
            found = found.unionByName(_all_pairs(few, pairs, weights))
        if not left:
            break
        if level == 1:  # Whoever shares a member with a short list has been found.
            film = Window.partitionBy("film_id", "scope", "grp")
            many = many.withColumn("cast", F.collect_set(F.element_at("shared", 1)).over(film))
        if level > 0:
            many = _named_by_all_in_common(many)
        found = found.unionByName(_closest(many, k + 1, weights))
        if level == most_shared:
            break
        longer = F.sort_array(F.concat("shared", F.array("more")))
        lists = many.drop("members", "offered").withColumn("more", F.explode(F.array_except("cast", "shared"))).withColumn(
            "shared", longer).drop("more")
        if level > 0:  # Two members can be added in either order.
            lists = lists.dropDuplicates(["film_id", *LIST])
        level += 1
    # Copies of a pair meet at its film, where its best are chosen too.
    found = found.repartition("scope", "film_id") if scoped else found.drop("scope").repartition("film_id")
    return found.groupBy(*found.columns[:-1]).agg(F.max("relevance").alias("relevance"))


def candidates(films: DataFrame, k: int = 5, weights: Weights = DEFAULT_WEIGHTS, short: int = SHORT,
               most_shared: int | None = None) -> DataFrame:
    """The pairs of ``scored_pairs`` without their scores."""
    return scored_pairs(films, k, weights, short, most_shared).drop("relevance")
