"""Films rented by the same customers, against every pair."""

import random
from collections import defaultdict

import pytest

from reelrank.operators import co_rented
from reelrank.operators.co_rented import co_rented_films
from reelrank.operators.rentals import rentals_with_films
from reelrank.plans import jobs
from tests.compare import rows_of_spark


def every_pair(rows, k=5):
    films, found = defaultdict(set), []
    for film, customer in rows:
        if customer is not None:
            films[film].add(customer)
    for x, a in films.items():
        others = [(-len(a & b) ** 2 / len(b), y, len(a & b), len(a & b) / (len(a) * len(b)) ** 0.5) for y, b in films.items() if y != x and a & b]
        found += [(x, i, y, s, round(r, 9)) for i, (_, y, s, r) in enumerate(sorted(others)[:k], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("heavy", [0, 3, 12, 1_000])
def test_equals_every_pair(spark, heavy):
    # Customer 1 rents everything and 2 and 3 much; some films are rented by nobody else.
    rng = random.Random(2)
    rows = [(f, 1) for f in range(60)] + [(f, c) for c in (2, 3) for f in range(60) if rng.random() < 0.5]
    rows += [(rng.randrange(40), rng.choice([None, *range(4, 30)])) for _ in range(200)] + [(70, 99), (71, None)]
    rentals = spark.createDataFrame(rows + rows[:20], "film_id long, customer_id long")
    assert rows_of_spark(co_rented_films(rentals, heavy=heavy)) == every_pair(rows)
    assert co_rented_films(rentals.limit(0)).count() == 0


def test_shop_with_its_house_account(spark, sf01):
    shop = jobs.Shop(spark, sf01)
    rented = rentals_with_films(shop.rental, shop.tables.inventory).join(shop.titles, "film_id")
    rows = [tuple(r) for r in rented.select("film_id", "customer_id").distinct().collect()]
    assert rows_of_spark(jobs.co_rented_films(spark, sf01)) == every_pair(rows)
    assert rows_of_spark(co_rented_films(rented, heavy=100)) == every_pair(rows)


def test_films_looked_through_in_parts(spark, monkeypatch):
    monkeypatch.setattr(co_rented, "PART", 100)
    monkeypatch.setattr(co_rented, "BLOCKS", 3)
    rng = random.Random(3)
    rows = sorted({(rng.randrange(50), rng.randrange(20)) for _ in range(300)} | {(f, 99) for f in range(50)})
    rentals = spark.createDataFrame(rows, "film_id long, customer_id long")
    assert rows_of_spark(co_rented_films(rentals, heavy=30)) == every_pair(rows)
