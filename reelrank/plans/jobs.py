"""Jobs: each takes a session and the folder of shop tables and returns a DataFrame.

These are the entry points a scheduler runs. Parameters have the defaults described
in each docstring. Profiles, seeds, features, neighbours and recommendations are
stored tables: a job builds them once and reads them back until the shop's tables or
the parameters change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ordering import best, with_position
from reelrank.operators import catalogue as cat
from reelrank.operators import co_rented
from reelrank.operators import neighbours as nb
from reelrank.operators import profiles as prof
from reelrank.operators import recommend as rec
from reelrank.operators import rentals as rent
from reelrank.operators import reports, seed_log
from reelrank.operators.content_search import candidates
from reelrank.operators.state import merge_rental_state, rentals_of, touched_customers
from reelrank.plans.shop import Shop
from reelrank.sources.keyed import KeyedTable
from reelrank.sources.snapshot import load_snapshot, read_files
from reelrank.sources.store import VersionedTable, artifact_key, default_store, materialize, version_path
from reelrank.sources.tables import TABLE_NAMES, table_path
from reelrank.streaming import rentals as streams

DEFAULT_CUTOFF = dt.datetime(2025, 7, 1)
NEW_SINCE = dt.datetime(2022, 12, 1)
#: Films drawn from the catalogue for each rented one when blend weights are fitted.
OTHERS = 4

RECOMMENDATION_SCHEMA = (
    "customer_id bigint, seed_film_id bigint, rank int, film_id bigint, title string, "
    "category string, relevance double"
)


RENTAL_TABLES = ("rental", "inventory", "film_category", "category", "patron")
CATALOGUE_TABLES = ("film_list", "actor")


def _artifacts(shop: Shop) -> dict:
    """Stored tables by name: the shop tables each is built from, and its plan."""
    return {
        "customer_profiles": (RENTAL_TABLES, lambda: shop.profiles),
        "customer_seeds": ((*RENTAL_TABLES, "film_list"), lambda: shop.seeds),
        "film_features": (CATALOGUE_TABLES, lambda: shop.content_features),
        "film_rejects": (("film_list",), lambda: cat.split_catalogue(shop.tables.film_list)[1]),
        "film_neighbours": (CATALOGUE_TABLES, lambda: shop.neighbours("content")),
        "film_neighbours_as_written": (CATALOGUE_TABLES, lambda: shop.neighbours("as_written")),
    }


def _materialize(shop: Shop, name: str, store: str | None, tables, build, seen: dict | None = None, **params):
    """The stored table ``name`` for these tables and parameters, its key, and whether it was reused."""
    paths = [table_path(shop.base, t) for t in tables]
    params |= {"k": shop.k, "top": shop.top, "weights": shop.weights.key()}
    return materialize(shop.spark, _store(shop.spark, store), name, paths, params, build, seen)


def _stored(shop: Shop, name: str, store: str | None = None, seen: dict | None = None) -> DataFrame:
    tables, build = _artifacts(shop)[name]
    return _materialize(shop, name, store, tables, build, seen)[0]


def _neighbour_table(profile: str) -> str:
    return {"content": "film_neighbours", "as_written": "film_neighbours_as_written"}[profile]


def _shop(spark: SparkSession, base: str, *profiles: str) -> Shop:
    """A shop that reads the neighbours of ``profiles`` from their stored tables."""
    shop, seen = Shop(spark, base), {}
    for profile in profiles:
        shop.neighbour_tables[profile] = _stored(shop, _neighbour_table(profile), seen=seen)
    return shop


def _ids_frame(spark: SparkSession, ids, name: str = "customer_id") -> DataFrame:
    return spark.createDataFrame([(int(i),) for i in ids], f"{name} bigint")


# ------------------------------------------------------------------ rentals

def rental_categories(spark, base):
    """Every rental (latest version) with its film's categories and customer's name."""
    return Shop(spark, base).rental_categories


def rental_history(spark, base):
    """Every customer's rentals with the catalogue's title and category."""
    return Shop(spark, base).history


def favourite_rentals(spark, base):
    """History rows whose category is one of the customer's top three."""
    return Shop(spark, base).favourites


def category_counts(spark, base):
    """Rentals per customer and category, with the customer's full name."""
    return Shop(spark, base).category_counts


def category_counts_sorted(spark, base):
    """Category counts in report order: full name, rentals descending, id, category."""
    counts = Shop(spark, base).category_counts
    order = [F.col("full_name").asc_nulls_first(), F.col("rentals").desc(),
             F.col("customer_id").asc(), F.col("category").asc()]
    return with_position(counts, order).select(
        "position", "customer_id", "full_name", "category_id", "category", "rentals")


def top_categories(spark, base):
    """Each customer's up to three most-rented categories, ranked."""
    return Shop(spark, base).top_categories


def customer_profiles(spark, base, store: str | None = None):
    """The profile table: each customer's full name and ordered top categories."""
    return _stored(Shop(spark, base), "customer_profiles", store)


def customer_seeds(spark, base, store: str | None = None):
    """The seed table: each customer's latest rental of a catalogue film in a top category."""
    return _stored(Shop(spark, base), "customer_seeds", store)


def active_customers(spark, base):
    """Distinct non-NULL customer ids of the rental feed."""
    return Shop(spark, base).renters()


def distinct_customer_names(spark, base):
    """Distinct (customer, full name) pairs among customers with a categorised rental."""
    return prof.distinct_customer_names(Shop(spark, base).category_counts)


def customer_full_names(spark, base):
    """Every patron's full name: first, a space, last; NULL if either is NULL."""
    return prof.customer_names(Shop(spark, base).tables.patron)


def profile_ties(spark, base):
    """Customers whose third and fourth categories tie on rentals."""
    return prof.profile_ties(Shop(spark, base).category_counts)


# ---------------------------------------------------------------- catalogue

def actor_vocabulary(spark, base):
    """Distinct actor full names with their number of actor rows."""
    return cat.actor_vocabulary(Shop(spark, base).tables.actor)


def actor_name_collisions(spark, base):
    """Actor full names shared by several actor ids."""
    return cat.actor_name_collisions(Shop(spark, base).tables.actor)


def has_actor(spark, base, name: str | None = None, trim: bool = False):
    """0/1 per film: is ``name`` a whole token of its cast string.

    Default name: the actor with the smallest actor_id.
    """
    shop = Shop(spark, base)
    if name is None:
        row = shop.tables.actor.orderBy("actor_id").select(
            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))).limit(1).collect()
        name = row[0][0] if row else ""
    return cat.has_actor(shop.tables.film_list, name, trim)


def film_actor_matches(spark, base):
    """Each catalogue film paired with every vocabulary actor name in its cast."""
    shop = Shop(spark, base)
    return cat.film_actor_matches(cat.catalogue(shop.tables.film_list), shop.tables.actor, trim=True)


def category_one_hot(spark, base):
    """A sparse 0/1 vector over all categories per catalogue film."""
    return cat.category_one_hot(Shop(spark, base).tables.film_list)


def actor_multi_hot(spark, base):
    """A sparse 0/1 vector over all actor names per catalogue film."""
    shop = Shop(spark, base)
    return cat.actor_multi_hot(shop.tables.film_list, shop.tables.actor, trim=True)


def film_features(spark, base, store: str | None = None):
    """The feature table: category, cast, price and length of each catalogue film.

    Rows whose FID occurs more than once are stored beside it, as ``film_rejects``.
    """
    shop, seen = Shop(spark, base), {}
    _stored(shop, "film_rejects", store, seen)
    return _stored(shop, "film_features", store, seen)


def film_catalogue_validation(spark, base):
    """Catalogue rows failing validation, one row per reason."""
    return cat.catalogue_validation(Shop(spark, base).tables.film_list)


def film_details(spark, base, film_ids=(1, 2, 3, 4, 5)):
    """film_list rows (all categories) of the listed film ids."""
    shop = Shop(spark, base)
    ids = [int(i) for i in film_ids]
    fl = shop.tables.film_list
    if not ids:
        return fl.select(F.col("FID").alias("film_id"), "title", "category").limit(0)
    return fl.where(F.col("FID").isin(ids)).select(F.col("FID").alias("film_id"), "title", "category")


# --------------------------------------------------------------- neighbours

def film_neighbours(spark, base, store: str | None = None):
    """The neighbour table: each film's five best other films under the content score."""
    return _stored(Shop(spark, base), "film_neighbours", store)


def film_neighbours_as_written(spark, base, store: str | None = None):
    """The neighbour table under the literal score."""
    return _stored(Shop(spark, base), "film_neighbours_as_written", store)


def similar_films(spark, base, film_id: int | None = None):
    """One film scored against the catalogue on request (content score)."""
    shop = Shop(spark, base)
    film_id = shop.default_film() if film_id is None else film_id
    return nb.similar_to(shop.content_features, film_id, "content", shop.k, shop.weights)


def similar_films_as_written(spark, base, film_id: int | None = None):
    """One film scored against the catalogue on request (literal score)."""
    shop = Shop(spark, base)
    film_id = shop.default_film() if film_id is None else film_id
    return nb.similar_to(shop.literal_features, film_id, "as_written", shop.k, shop.weights)


def co_rented_films(spark, base, store: str | None = None):
    """A neighbour table from behaviour: the films most often rented by the same customers."""
    shop = Shop(spark, base)

    def build() -> DataFrame:
        rented = rent.rentals_with_films(shop.rental, shop.tables.inventory, ("customer_id", "inventory_id"))
        return co_rented.co_rented_films(rented.join(shop.titles.select("film_id"), "film_id"), shop.k)
    return _materialize(shop, "co_rented_films", store, ("rental", "inventory", "film_list"), build)[0]


def new_film_audience(spark, base, film_ids=None, since: dt.datetime = NEW_SINCE, store: str | None = None):
    """Add new films to the stored neighbour table and list the customers they now go to.

    New are the listed films, or by default those that got a category at ``since`` or
    later. The table of the other films is built once; new films are then brought into it, and
    only the buckets of films that get other neighbours are written.
    """
    shop, seen = Shop(spark, base), {}
    features = shop.content_features
    if film_ids is None:
        new = shop.tables.film_category.where(F.col("last_update") >= F.lit(since)).select("film_id")
    else:
        new = _ids_frame(spark, film_ids, "film_id")
    new = features.select("film_id").join(new, "film_id", "left_semi").persist()
    chosen = since if film_ids is None else sorted({int(i) for i in film_ids})
    key = artifact_key(spark, [table_path(base, t) for t in ("film_list", "actor", "film_category")],
                       {"k": shop.k, "weights": shop.weights.key(), "new": chosen}, seen)
    table = KeyedTable(spark, f"{_store(spark, store)}/growing_neighbours/{key}", "film_id")
    stored = table.read(at_most=1)
    if stored is None:
        stored = table.rewrite(None, lambda _: nb.neighbours(features.join(new, "film_id", "left_anti"), "content", shop.k, shop.weights), 1)
    changed = nb.with_new_films(stored, features, new, shop.k, shop.weights).checkpoint()
    updated = table.replace(changed.select("film_id").distinct(), changed, 2)
    audience = updated.join(new.withColumnRenamed("film_id", "similar_film_id"), "similar_film_id", "left_semi")
    return _stored(shop, "customer_seeds", store, seen).select("customer_id", "seed_film_id").join(
        audience.withColumnRenamed("film_id", "seed_film_id"), "seed_film_id").select(
        F.col("similar_film_id").alias("film_id"), "customer_id", "seed_film_id", "rank", "relevance")


def in_stock_recommendations(spark, base, store: str | None = None):
    """Each customer's five films most like their seed that have a free copy in their store.

    Films are searched once for each store and seed, among those with a free copy there.
    """
    shop = Shop(spark, base)
    t, features = shop.tables, shop.content_features
    out = rent.latest_rentals(shop.rental.select("rental_id", "inventory_id", "return_date", "last_update")).where("return_date is null")
    free = t.inventory.join(out, "inventory_id", "left_anti").groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("free_copies"))
    seeds = _stored(shop, "customer_seeds", store).join(t.patron.select("customer_id", "store_id"), "customer_id").select(
        "customer_id", "store_id", "seed_film_id").persist()
    roles = free.select("store_id", "film_id", F.lit(False).alias("asks"), F.lit(True).alias("offers")).unionByName(
        seeds.select("store_id", F.col("seed_film_id").alias("film_id"), F.lit(True).alias("asks"), F.lit(False).alias("offers"))).groupBy(
        F.col("store_id").cast("string").alias("scope"), "film_id").agg(F.bool_or("asks").alias("asks"), F.bool_or("offers").alias("offers"))
    pairs = candidates(features.join(roles, "film_id"), shop.k, shop.weights)
    similar = best(nb.score_pairs(pairs, features, "content", shop.weights), ["scope", "film_id"], "relevance", "other_film_id", shop.k)
    similar = similar.select(F.col("scope").cast("int").alias("store_id"), F.col("film_id").alias("seed_film_id"), F.col("other_film_id").alias("film_id"),
                             F.col("rank").cast("int").alias("rank"), "relevance").join(free, ["store_id", "film_id"])
    return seeds.join(similar, ["store_id", "seed_film_id"]).join(shop.titles.select("film_id", "title"), "film_id").select(
        "customer_id", "seed_film_id", "rank", "film_id", "title", "relevance", "free_copies")


def neighbour_recall_report(spark, base, store: str | None = None):
    """How many of the exact neighbours the approximate searches find, for each score.

    Each run adds its rows, with its time, to the history that ``neighbour_recall_history`` reads.
    """
    shop = Shop(spark, base)
    found = {
        "content": nb.approximate_content_neighbours(shop.content_features, shop.k, shop.weights),
        "as_written": nb.as_written_neighbours(shop.literal_features, shop.k, shop.weights, share=0.5),
    }
    films = shop.titles.agg(F.count(F.lit(1)).alias("films"))
    rows = []
    for profile, approximate in found.items():
        exact = _stored(shop, _neighbour_table(profile), store)
        hits = exact.join(approximate.select("film_id", "similar_film_id").withColumn("hit", F.lit(1)), ["film_id", "similar_film_id"], "left")
        rows.append(hits.agg(F.count(F.lit(1)).alias("exact_neighbours"), F.count("hit").alias("recovered")).join(films).select(
            F.lit(profile).alias("profile"), "films", "exact_neighbours", "recovered",
            F.try_divide(F.col("recovered").cast("double"), F.col("exact_neighbours").cast("double")).alias("recall")))
    report = rows[0].unionByName(rows[1]).checkpoint()
    report.withColumn("run_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{_store(spark, store)}/neighbour_recall")
    return report


def neighbour_recall_history(spark, store: str | None = None):
    """All rows of ``neighbour_recall_report`` so far, with the time of each run."""
    return spark.read.parquet(f"{_store(spark, store)}/neighbour_recall")


def neighbour_lookup(spark, base, film_id: int | None = None, store: str | None = None):
    """The stored neighbour rows of one film, best first."""
    shop = Shop(spark, base)
    film_id = shop.default_film() if film_id is None else film_id
    return _stored(shop, "film_neighbours", store).where(F.col("film_id") == F.lit(film_id))


def mutual_neighbours(spark, base):
    """Film pairs in each other's content neighbour lists."""
    return reports.mutual_neighbours(_shop(spark, base, "content").neighbours("content"))


def neighbour_category_purity(spark, base):
    """Per profile and category, the share of neighbours in the same category."""
    shop = _shop(spark, base, *nb.PROFILES)
    tables = {p: shop.neighbours(p) for p in nb.PROFILES}
    return reports.neighbour_category_purity(tables, shop.titles)


def neighbour_score_quantiles_approx(spark, base):
    """Approximate quantiles of neighbour relevance per profile."""
    shop = _shop(spark, base, *nb.PROFILES)
    return reports.score_quantiles_approx({p: shop.neighbours(p) for p in nb.PROFILES})


# ---------------------------------------------------------- recommendations

def recommend_all(spark, base, customer_ids=None, profile: str = "content", store: str | None = None):
    """The recommendation table: every listed customer's seed neighbours.

    By default everyone with a seed is listed. Seeds and neighbours come from their
    stored tables.
    """
    shop, seen = Shop(spark, base), {}

    def build() -> DataFrame:
        seeds = _stored(shop, "customer_seeds", store, seen)
        if customer_ids is not None:
            seeds = rec.restrict_customers(seeds, _ids_frame(spark, customer_ids))
        return rec.recommend(seeds, _stored(shop, _neighbour_table(profile), store, seen), shop.titles)

    listed = None if customer_ids is None else sorted({int(i) for i in customer_ids})
    return _materialize(shop, "recommendations", store, (*RENTAL_TABLES, *CATALOGUE_TABLES), build, seen,
                        profile=profile, customers=listed)[0]


def recommend_all_as_written(spark, base, customer_ids=None, store: str | None = None):
    """recommend_all under the literal score."""
    return recommend_all(spark, base, customer_ids, "as_written", store)


def _of_customer(shop: Shop, customer_id: int, store: str | None = None) -> Shop:
    """This shop with one customer's rentals only.

    Current rentals are stored by customer once for each state of the feed; a lookup then
    reads one bucket of that table, once.
    """
    spark = shop.spark
    key = artifact_key(spark, [table_path(shop.base, "rental")], {})
    table = KeyedTable(spark, f"{_store(spark, store)}/rentals_by_customer/{key}", "customer_id")
    mine = table.look_up(int(customer_id))
    if mine is None:
        table.rewrite(None, lambda _: rent.latest_rentals(shop.rental).where("customer_id is not null"), 1)
        mine = table.look_up(int(customer_id))
    return shop.with_rental(mine.persist())


def recommend_for_customer(spark, base, customer_id: int | None = None, profile: str = "content", store: str | None = None):
    """Five films for one customer, with their top categories and seed.

    Only the customer's own rentals are read; the seed is scored against the
    catalogue on request, so no neighbour table is built.
    """
    shop = Shop(spark, base)
    customer_id = shop.default_customer() if customer_id is None else customer_id
    empty = spark.createDataFrame(
        [], "customer_id bigint, top_categories array<string>, seed_film_id bigint, rank int, "
            "film_id bigint, title string, category string, relevance double")
    if customer_id is None:
        return empty
    mine = _of_customer(shop, customer_id, store)
    seed = mine.seeds.select("seed_film_id").collect()
    if not seed:
        return empty
    seed_id = seed[0][0]
    similar = nb.similar_to(shop.profile_features(profile), seed_id, profile, shop.k, shop.weights)
    recs = rec.recommend(mine.seeds, similar, shop.titles)
    return recs.join(mine.profiles.select("customer_id", "top_categories"), "customer_id").select(
        "customer_id", "top_categories", "seed_film_id", "rank", "film_id", "title", "category",
        "relevance")


def recommend_for_customer_as_written(spark, base, customer_id: int | None = None, store: str | None = None):
    """recommend_for_customer under the literal score."""
    return recommend_for_customer(spark, base, customer_id, "as_written", store)


def recent_rentals(spark, base, customer_id: int | None = None, store: str | None = None):
    """One customer's whole history, newest first, with positions."""
    shop = Shop(spark, base)
    customer_id = shop.default_customer() if customer_id is None else customer_id
    hist = shop.history.limit(0) if customer_id is None else _of_customer(shop, customer_id, store).history
    order = [F.col("rental_date").desc(), F.col("film_id").asc(), F.col("rental_id").asc()]
    return with_position(hist, order).select(
        "customer_id", F.col("position").cast("int").alias("position"), "rental_id", "film_id",
        "title", "category", "rental_date")


def profile_lookup(spark, base, customer_id: int | None = None, store: str | None = None):
    """One customer's full name and top categories."""
    shop = Shop(spark, base)
    customer_id = shop.default_customer() if customer_id is None else customer_id
    return shop.profiles.limit(0) if customer_id is None else _of_customer(shop, customer_id, store).profiles


def recommendation_explanations(spark, base):
    """The four content terms behind every batch recommendation."""
    shop = _shop(spark, base, "content")
    recs = shop.recommendations("content", shop.renters())
    return rec.explain(recs, shop.content_features)


def union_recommendations(spark, base, first_ids=None, second_ids=None):
    """Two runs appended by column name, duplicates kept (default: odd, then even ids)."""
    shop = _shop(spark, base, "content")
    renters = shop.renters()
    first = renters.where(F.col("customer_id") % 2 != 0) if first_ids is None else _ids_frame(spark, first_ids)
    second = renters.where(F.col("customer_id") % 2 == 0) if second_ids is None else _ids_frame(spark, second_ids)
    return rec.union_runs(
        rec.as_export(shop.recommendations("content", first)),
        rec.as_export(shop.recommendations("content", second)),
    )


def top_recommended_films(spark, base):
    """Films recommended to the most customers."""
    shop = _shop(spark, base, "content")
    return reports.top_recommended_films(shop.recommendations("content", shop.renters()), shop.titles)


def recommendation_coverage(spark, base):
    """Per category, how much of the catalogue the recommendations reach."""
    shop = _shop(spark, base, "content")
    return reports.recommendation_coverage(shop.titles, shop.recommendations("content", shop.renters()))


def customers_without_seed(spark, base):
    """Renters without a seed, with the reason."""
    shop = Shop(spark, base)
    return reports.customers_without_seed(shop.rental, shop.tables.patron, shop.profiles, shop.seeds)


def already_rented_recommendations(spark, base):
    """Recommendations of films the customer already rented."""
    shop = _shop(spark, base, "content")
    return reports.already_rented(shop.recommendations("content", shop.renters()), shop.rental,
                                  shop.tables.inventory)


def recommendation_backtest(spark, base, cutoff: dt.datetime = DEFAULT_CUTOFF):
    """Do recommendations from rentals before ``cutoff`` predict rentals after it?"""
    shop = _shop(spark, base, "content")
    state = rent.latest_rentals(shop.rental)
    before = shop.with_rental(state.where(F.col("rental_date") < F.lit(cutoff)))
    recs = before.recommendations("content", before.renters())
    after = rent.rentals_with_films(state.where(F.col("rental_date") >= F.lit(cutoff)),
                                    shop.tables.inventory)
    after_films = after.where(F.col("customer_id").isNotNull()).select("customer_id", "film_id").distinct()
    hits = recs.select("customer_id", "film_id").distinct().join(after_films, ["customer_id", "film_id"])
    per = recs.groupBy("customer_id").agg(F.count_distinct("film_id").alias("recommended"))
    return (
        per.join(hits.groupBy("customer_id").agg(F.count(F.lit(1)).alias("hits")), "customer_id", "left")
        .join(after_films.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rented_after")),
              "customer_id", "left")
        .select("customer_id", "recommended",
                F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
                F.coalesce("rented_after", F.lit(0)).cast("long").alias("rented_after"))
    )


def recommendation_take_up(spark, base, store: str | None = None):
    """Per month, how many rentals were of a film recommended to that customer at that moment."""
    shop, seen = _shop(spark, base, "content"), {}
    t = shop.tables

    def build() -> DataFrame:
        facts = seed_log.film_facts(t.inventory, t.film_category, t.category, t.film_list)
        return seed_log.seed_changes(seed_log.spells(shop.rental, facts, t.patron), top=shop.top)
    log = _materialize(shop, "seed_changes", store, (*RENTAL_TABLES, "film_list"), build, seen)[0]
    rented = rent.rentals_with_films(shop.rental, t.inventory, ("customer_id", "inventory_id", "rental_date"))
    return reports.take_up(rented.where("customer_id is not null"), log, shop.neighbours("content"))


# ------------------------------------------------------------------ reports

def film_rental_counts(spark, base):
    """Per film: rentals, distinct renters, distinct copies rented."""
    t = Shop(spark, base).tables
    return reports.film_rental_counts(t.rental, t.inventory)


def customer_rental_summary(spark, base):
    """Per customer: rentals, distinct films, first and last rental, still out."""
    t = Shop(spark, base).tables
    return reports.customer_rental_summary(t.rental, t.inventory)


def monthly_category_rentals(spark, base):
    """Rentals and renters per month and category."""
    t = Shop(spark, base).tables
    return reports.monthly_category_rentals(t.rental, t.inventory, t.film_category, t.category)


def actor_rental_counts(spark, base):
    """Per actor name: catalogue films featuring it and their rentals."""
    t = Shop(spark, base).tables
    matches = cat.film_actor_matches(cat.catalogue(t.film_list), t.actor, trim=True)
    return reports.actor_rental_counts(matches, t.rental, t.inventory)


def category_renter_counts_approx(spark, base):
    """Approximate distinct renters per category."""
    t = Shop(spark, base).tables
    return reports.category_renter_counts_approx(t.rental, t.inventory, t.film_category, t.category)


def active_customer_count_approx(spark, base):
    """Approximate number of distinct customers with a rental."""
    return reports.active_customer_count_approx(Shop(spark, base).tables.rental)


def film_popularity_quantiles_approx(spark, base):
    """Approximate quantiles of rentals per film."""
    t = Shop(spark, base).tables
    return reports.film_popularity_quantiles_approx(reports.film_rental_counts(t.rental, t.inventory))


def top_rented_films_approx(spark, base):
    """The hundred most rented films with their counts."""
    t = Shop(spark, base).tables
    return reports.top_rented_films(reports.film_rental_counts(t.rental, t.inventory))


def rental_validation_report(spark, base):
    """Counts of the rental feed's problems by kind."""
    shop = Shop(spark, base)
    t = shop.tables
    return rent.validation_report(t.rental, t.inventory, t.patron, shop.titles.select("film_id"))


# -------------------------------------------------------- storage and loads

def _store(spark, store):
    return store or default_store(spark)


def artifact_materialize(spark, base, store: str | None = None):
    """Store profiles, features and neighbours once; reuse them while inputs and
    parameters are unchanged. Returns one row per artifact with its key, path,
    row count and whether the stored copy was reused."""
    store = _store(spark, store)
    shop = Shop(spark, base)
    rows, seen = [], {}
    for name, (tables, build) in _artifacts(shop).items():
        table, key, reused = _materialize(shop, name, store, tables, build, seen)
        rows.append((name, key, version_path(spark, f"{store}/{name}", key), table.count(), reused))
    return spark.createDataFrame(
        rows, "artifact string, version_key string, path string, row_count bigint, reused boolean")


def recommendations_csv_export(spark, base, folder: str | None = None):
    """Write every customer's recommendations as CSV (FID, title, category, CID)
    and return the file as read back."""
    from reelrank.sources.export import export_csv, read_export

    folder = folder or f"{_store(spark, None)}/recommendations_csv"
    shop = _shop(spark, base, "content")
    version = export_csv(rec.as_export(shop.recommendations("content", shop.renters())), folder)
    return read_export(spark, folder, version)


def source_snapshot_load(spark, base, snapshot_folder: str | None = None, version: str | None = None, read=None):
    """Copy the seven tables with their declared schemas into a versioned
    snapshot; one row per table with the rows read.

    ``read(name)`` returns a table from elsewhere, such as a database:
    ``lambda name: read_jdbc(spark, url, name)``.
    """
    snapshot_folder = snapshot_folder or f"{_store(spark, None)}/snapshots"
    version = version or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return load_snapshot(spark, read or (lambda name: read_files(spark, base, name)), snapshot_folder, version)


# The default statement of the SQL source job: rentals per category in a year.
DEFAULT_SELECT = """
SELECT c.name AS category, count(*) AS rentals
FROM rental r
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film_category fc ON fc.film_id = i.film_id
JOIN category c ON c.category_id = fc.category_id
WHERE year(r.rental_date) = :year
GROUP BY c.name
"""


def sql_source(spark, base, query: str = DEFAULT_SELECT, args: dict | None = None):
    """Run a caller's SELECT over the shop tables with bound parameters."""
    from reelrank.sources.sql import run_select

    return run_select(spark, base, query, args if args is not None else {"year": 2024})


def rental_feed_ingest(spark, base, store: str | None = None):
    """Validate the raw feed and write the state of every valid rental; invalid
    rentals go to a quarantine table with their reason."""
    from reelrank.sources.snapshot import read_files
    store = _store(spark, store)
    rental = read_files(spark, base, "rental")
    t = Shop(spark, base).tables
    valid, quarantine = rent.validate_rentals(rental, t.inventory, t.patron)
    VersionedTable(spark, f"{store}/rental_quarantine").commit(quarantine, 1)
    return VersionedTable(spark, f"{store}/rental_state").commit(valid, 1)


def _input_key(spark, base, cutoff: dt.datetime) -> str:
    """Names stored state after the tables and the cutoff it was built from."""
    return artifact_key(spark, [f"{base.rstrip('/')}/{t}.parquet" for t in TABLE_NAMES], {"cutoff": cutoff})


def rental_state_upsert(spark, base, cutoff: dt.datetime = DEFAULT_CUTOFF, store: str | None = None):
    """Merge the records at or after ``cutoff`` into the state built from the
    earlier ones, by rental id; returns the merged state with each row's change.

    Only the buckets of the new records' rentals are written.
    """
    rental = Shop(spark, base).tables.rental
    table = KeyedTable(spark, f"{_store(spark, store)}/rental_state_upsert/{_input_key(spark, base, cutoff)}", "rental_id")

    def merge(records: DataFrame, version: int) -> DataFrame:
        def merged(old: DataFrame | None) -> DataFrame:
            return merge_rental_state(old, records).withColumn("changed_in", F.when(F.col("change") != "unchanged", version).otherwise(0))
        return table.rewrite(records, merged, version)

    if table.read(at_most=1) is None:
        merge(rental.where(F.col("last_update") < F.lit(cutoff)), 1)
    stored = merge(rental.where(F.col("last_update") >= F.lit(cutoff)), 2)
    return stored.withColumn("change", F.when(F.col("changed_in") == 2, F.col("change")).otherwise("unchanged")).drop("changed_in")


def recommendations_incremental_merge(spark, base, cutoff: dt.datetime = DEFAULT_CUTOFF,
                                      store: str | None = None):
    """Refresh stored recommendations only for customers whose rentals changed
    at or after ``cutoff``; other customers keep their stored rows."""
    shop = Shop(spark, base)
    rental = shop.tables.rental
    earlier = rental.where(F.col("last_update") < F.lit(cutoff))
    batch = rental.where(F.col("last_update") >= F.lit(cutoff))
    table = KeyedTable(spark, f"{_store(spark, store)}/recommendations_incremental/{_input_key(spark, base, cutoff)}", "customer_id")
    neighbours = _stored(shop, "film_neighbours", store)
    if table.read(at_most=1) is None:
        table.rewrite(None, lambda _: rec.recommend(shop.with_rental(earlier).seeds, neighbours, shop.titles), 1)
    touched = touched_customers(rent.latest_rentals(earlier), batch).persist()
    mine = shop.with_rental(rentals_of(rental, touched))
    fresh = rec.recommend(rec.restrict_customers(mine.seeds, touched), neighbours, shop.titles)
    return table.replace(touched, fresh, 2)


# ---------------------------------------------------------------- streaming

def _stream_places(spark, base, name, source, store) -> tuple[str, str]:
    """The feed's files, and the folder of a stream's tables.

    By default the folder is named after the feed's path and the other tables as they are
    now, so that rows derived from replaced tables are not kept.
    """
    source = source or f"{base.rstrip('/')}/rental*.parquet"
    fixed = [table_path(base, t) for t in TABLE_NAMES if t != "rental"]
    return source, store or f"{_store(spark, None)}/streams/{name}-{artifact_key(spark, fixed, {'source': source})}"


def _stream(spark, base, outputs, name, source=None, store=None, files_per_batch=None):
    source, store = _stream_places(spark, base, name, source, store)
    return streams.run(spark, base, source, store, outputs, files_per_batch)


def rental_stream_ingest(spark, base, source=None, store=None, files_per_batch=None):
    """Stream the feed into the valid rental state table, quarantining bad rentals."""
    out = _stream(spark, base, [streams.valid_state_output(), streams.quarantine_output()],
                  "rental_stream_ingest", source, store, files_per_batch)
    return out["rental_state"]


def profile_stream_update(spark, base, source=None, store=None, files_per_batch=None):
    """Keep customer profiles current as rentals stream in."""
    return _stream(spark, base, [streams.profiles_output()], "profile_stream_update",
                   source, store, files_per_batch)["customer_profiles"]


def seed_stream_update(spark, base, source=None, store=None, files_per_batch=None):
    """Keep every customer's seed film current as rentals stream in."""
    return _stream(spark, base, [streams.seeds_output()], "seed_stream_update",
                   source, store, files_per_batch)["customer_seeds"]


def recommendation_stream_refresh(spark, base, source=None, store=None, files_per_batch=None):
    """Replace a customer's recommendations whenever streamed rentals change them."""
    from reelrank.sources.store import materialize
    from reelrank.sources.tables import table_path
    neighbours = _stored(Shop(spark, base), "film_neighbours", store and f"{store}/artifacts")
    return _stream(spark, base, [streams.recommendations_output(neighbours)],
                   "recommendation_stream_refresh", source, store, files_per_batch)["recommendations"]


def daily_category_rentals_stream(spark, base, source=None, store=None, files_per_batch=None):
    """Rentals per day and category from the stream, late rows included."""
    return _stream(spark, base, [streams.daily_category_output()], "daily_category_rentals_stream",
                   source, store, files_per_batch)["daily_category_rentals"]


def seed_change_log(spark, base, source=None, store=None, files_per_batch=None):
    """Every change of a customer's seed film, with the rental record that caused it."""
    source, store = _stream_places(spark, base, "seed_change_log", source, store)
    return streams.run_seed_log(spark, base, source, store, files_per_batch)


# -------------------------------------------------------------------- graph

def _neighbour_graph(shop: Shop):
    vertices = shop.titles.select(F.col("film_id").alias("id"))
    edges = shop.neighbours("content").select(
        F.col("film_id").alias("src"), F.col("similar_film_id").alias("dst"))
    return vertices, edges


def neighbour_graph_components(spark, base):
    """Connected clusters of the content neighbour graph."""
    from reelrank.operators.graph import connected_components

    vertices, edges = _neighbour_graph(_shop(spark, base, "content"))
    return connected_components(vertices, edges).select(
        F.col("id").alias("film_id"), "component_id", "component_size")


def neighbour_graph_pagerank(spark, base):
    """PageRank of films in the content neighbour graph."""
    from reelrank.operators.graph import pagerank

    shop = _shop(spark, base, "content")
    vertices, edges = _neighbour_graph(shop)
    edges = edges.checkpoint()
    return pagerank(vertices, edges).select(F.col("id").alias("film_id"), "score")


# ------------------------------------------------------------------ learning

def rental_factor_recommendations(spark, base, k: int = 5):
    """Per customer, films ranked by implicit-feedback latent factors (ALS)."""
    from reelrank.operators.learn import factor_recommendations, rental_factors

    shop = Shop(spark, base)
    model, _ = rental_factors(rent.rentals_with_films(shop.rental, shop.tables.inventory))
    recs = factor_recommendations(model, k)
    return recs.join(shop.titles, "film_id", "left").select(
        "customer_id", "rank", "film_id", "title", "category", "score")


def customer_category_clusters(spark, base, k: int = 6):
    """Customer segments by k-means over their category shares."""
    from reelrank.operators.learn import category_names, category_shares, customer_segments

    shop = Shop(spark, base)
    t = shop.tables
    names = category_names(t.category)
    rows = reports.rental_category_rows(shop.rental, t.inventory, t.film_category, t.category)
    return customer_segments(category_shares(rows, names), names, k)


def next_category_prediction(spark, base, cutoff: dt.datetime = DEFAULT_CUTOFF,
                             train_cutoff: dt.datetime = dt.datetime(2025, 1, 1)):
    """Predict each customer's next rental category from the history before ``cutoff``."""
    from reelrank.operators.learn import category_names, next_category_model

    shop = Shop(spark, base)
    t = shop.tables
    names = category_names(t.category)
    rows = reports.rental_category_rows(shop.rental, t.inventory, t.film_category, t.category)
    rows = rows.where(F.col("customer_id").isNotNull())
    return next_category_model(rows, names, train_cutoff, cutoff)


def blend_weight_fit(spark, base, cutoff: dt.datetime = DEFAULT_CUTOFF):
    """Fit the four blend weights so that scores from each customer's seed before
    ``cutoff`` tell the films they rent after it from others.

    For each film rented later, ``OTHERS`` films are drawn from the whole catalogue,
    whatever their score; those that the customer also rented count as rented.
    """
    from reelrank.operators.learn import TERMS, fit_blend_weights

    shop = Shop(spark, base)
    state = rent.latest_rentals(shop.rental)
    before = shop.with_rental(state.where(F.col("rental_date") < F.lit(cutoff)))
    after = rent.rentals_with_films(state.where(F.col("rental_date") >= F.lit(cutoff)), shop.tables.inventory)
    after = after.where(F.col("customer_id").isNotNull()).select("customer_id", F.col("film_id").alias("other_film_id")).distinct()
    feats = shop.content_features
    films = with_position(feats.select("film_id"), [F.col("film_id").asc()]).select(
        F.col("position").cast("long").alias("position"), F.col("film_id").alias("other_film_id"))
    first, size = films.agg(F.min("position"), F.count(F.lit(1))).collect()[0]
    drawn = after.select("customer_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(OTHERS)),
        lambda i: F.pmod(F.xxhash64("customer_id", "other_film_id", i), F.lit(max(size, 1))) + F.lit(first or 0))).alias("position"))
    others = drawn.join(films, "position").select("customer_id", "other_film_id").distinct().join(
        after, ["customer_id", "other_film_id"], "left_anti")
    examples = after.withColumn("label", F.lit(1.0)).unionByName(others.withColumn("label", F.lit(0.0)))
    pairs = before.seeds.select("customer_id", F.col("seed_film_id").alias("film_id")).join(examples, "customer_id").where(
        F.col("film_id") != F.col("other_film_id")).select("film_id", "other_film_id", "label")
    scored = nb.score_pairs(pairs.select("film_id", "other_film_id").distinct(), feats, "content", shop.weights, with_terms=True)
    return fit_blend_weights(pairs.join(scored, ["film_id", "other_film_id"]).select("label", *TERMS))


def late_rental_rows(spark, base, threshold_seconds: int = 86_400):
    """Rental records arriving more than a day behind rentals already seen."""
    return rent.late_rows(Shop(spark, base).tables.rental, threshold_seconds)


def film_neighbours_approx(spark, base):
    """Each film's five best content neighbours from bounded candidate sets."""
    shop = Shop(spark, base)
    return nb.approximate_content_neighbours(shop.content_features, shop.k, shop.weights)
