"""Derived tables of one shop snapshot, built once per job and shared.

``Shop`` wires the operators together: profiles from rentals, features and
neighbours from the catalogue, seeds from histories, recommendations from
seeds and neighbours. Each property is a lazy DataFrame; nothing runs until
a job asks for a result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.scores import DEFAULT_WEIGHTS, Weights
from reelrank.operators import catalogue as cat
from reelrank.operators import history as hist
from reelrank.operators import neighbours as nb
from reelrank.operators import profiles as prof
from reelrank.operators import recommend as rec
from reelrank.sources.tables import ShopTables


class Shop:
    def __init__(self, spark: SparkSession, base: str, weights: Weights = DEFAULT_WEIGHTS,
                 k: int = 5, top: int = 3, rental: DataFrame | None = None):
        self.spark = spark
        self.base = base
        self.tables = ShopTables(spark, base)
        self.weights = weights
        self.k = k
        self.top = top
        self._rental = rental
        self.neighbour_tables: dict[str, DataFrame] = {}

    # ---------------------------------------------------------------- inputs
    @property
    def rental(self) -> DataFrame:
        return self._rental if self._rental is not None else self.tables.rental

    def with_rental(self, rental: DataFrame) -> "Shop":
        """The same shop with another rental feed (e.g. rows before a cutoff)."""
        shop = Shop(self.spark, self.base, self.weights, self.k, self.top, rental)
        shop.neighbour_tables = self.neighbour_tables
        return shop

    def _rental_inputs(self):
        t = self.tables
        return self.rental, t.inventory, t.film_category, t.category, t.patron

    # -------------------------------------------------------------- profiles
    @cached_property
    def rental_categories(self) -> DataFrame:
        return prof.rental_categories(*self._rental_inputs())

    @cached_property
    def category_counts(self) -> DataFrame:
        return prof.category_counts(*self._rental_inputs())

    @cached_property
    def top_categories(self) -> DataFrame:
        return prof.top_categories(self.category_counts, self.top)

    @cached_property
    def profiles(self) -> DataFrame:
        return prof.customer_profiles(self.category_counts, self.top)

    # ------------------------------------------------------------- catalogue
    @cached_property
    def titles(self) -> DataFrame:
        return cat.catalogue_titles(self.tables.film_list)

    def features(self, trim: bool = True) -> DataFrame:
        """The feature table, kept in memory (spilling to disk) for this Shop.

        Neighbour search reads it several times (candidates, both sides of
        every scored pair); persisting it avoids re-encoding the catalogue.
        It holds one row per film, far smaller than the rental feed.
        """
        feats = cat.film_features(self.tables.film_list, self.tables.actor, trim)[0]
        return feats.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def content_features(self) -> DataFrame:
        return self.features(trim=True)

    @cached_property
    def literal_features(self) -> DataFrame:
        return self.features(trim=False)

    def profile_features(self, profile: str) -> DataFrame:
        return self.content_features if profile == "content" else self.literal_features

    def neighbours(self, profile: str = "content") -> DataFrame:
        """The neighbour table of a scoring profile (built once per Shop)."""
        if profile not in self.neighbour_tables:
            self.neighbour_tables[profile] = nb.neighbours(
                self.profile_features(profile), profile, self.k, self.weights)
        return self.neighbour_tables[profile]

    # --------------------------------------------------------------- history
    @cached_property
    def history(self) -> DataFrame:
        return hist.rental_history(self.rental, self.tables.inventory, self.titles)

    @cached_property
    def favourites(self) -> DataFrame:
        return hist.favourite_rentals(self.history, self.profiles)

    @cached_property
    def seeds(self) -> DataFrame:
        return hist.customer_seeds(self.favourites)

    # ------------------------------------------------------- recommendations
    def recommendations(self, profile: str = "content", customers: DataFrame | None = None) -> DataFrame:
        seeds = rec.restrict_customers(self.seeds, customers)
        return rec.recommend(seeds, self.neighbours(profile), self.titles)

    def renters(self) -> DataFrame:
        """Distinct non-NULL customer ids of the rental feed."""
        return self.rental.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()

    def default_customer(self) -> int | None:
        row = self.tables.patron.agg(F.min("customer_id")).collect()
        return row[0][0]

    def default_film(self) -> int | None:
        row = cat.catalogue(self.tables.film_list).agg(F.min("FID")).collect()
        return row[0][0]
