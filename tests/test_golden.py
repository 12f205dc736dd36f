"""The eight-film shop: profiles, seeds and neighbours worked out by hand."""

import pytest

from reelrank.plans import jobs
from tests.fixtures import tables, write_shop

CONTENT = {
    1: [500, 900, 4, 2, 502], 2: [502, 501, 900, 1, 500], 3: [501, 900, 4, 2, 502],
    4: [1, 500, 2, 502, 501], 500: [1, 900, 4, 2, 502], 501: [3, 900, 2, 502, 4],
    502: [2, 501, 900, 1, 500], 900: [1, 500, 501, 3, 2],
}
CONTENT_BEST = {1: 1.0, 2: 1.0, 3: 0.69, 4: 0.299887063, 500: 1.0, 501: 0.69, 502: 1.0, 900: 0.619839679}
AS_WRITTEN = {
    1: [4, 3, 2, 501, 502], 2: [4, 3, 501, 502, 900], 3: [4, 2, 501, 502, 900],
    4: [3, 501, 2, 502, 900], 500: [900, 502, 501, 4, 3], 501: [502, 900, 500, 4, 3],
    502: [900, 501, 500, 4, 3], 900: [500, 502, 501, 4, 3],
}
AS_WRITTEN_BEST = {1: 0.790671234, 2: 0.888447330, 3: 0.928863522, 4: 0.928863522,
                   500: 0.999979864, 501: 0.999837763, 502: 0.999928558, 900: 0.999979864}


@pytest.fixture(scope="module")
def shop(spark):
    return write_shop(spark, tables())


def _lists(df):
    out = {}
    for r in df.orderBy("film_id", "rank").collect():
        out.setdefault(r["film_id"], []).append((r["similar_film_id"], r["relevance"]))
    return out


@pytest.mark.parametrize("job,expected,best", [
    (jobs.film_neighbours, CONTENT, CONTENT_BEST),
    (jobs.film_neighbours_as_written, AS_WRITTEN, AS_WRITTEN_BEST),
])
def test_neighbours(spark, shop, job, expected, best):
    got = _lists(job(spark, shop))
    assert {f: [s for s, _ in v] for f, v in got.items()} == expected
    for f, v in got.items():
        assert v[0][1] == pytest.approx(best[f], abs=1e-9)


def test_profiles_and_seeds(spark, shop):
    profiles = {r["customer_id"]: list(r["top_categories"]) for r in jobs.customer_profiles(spark, shop).collect()}
    assert profiles == {1: ["Action", "Comedy", "Drama"], 2: ["Comedy", "Drama"], 3: ["Action"]}
    seeds = {r["customer_id"]: r["seed_film_id"] for r in jobs.customer_seeds(spark, shop).collect()}
    assert seeds == {1: 500, 2: 2, 3: 900}


def test_recommendations_start_from_each_customers_own_seed(spark, shop):
    recs = jobs.recommend_all(spark, shop).collect()
    by_customer = {}
    for r in sorted(recs, key=lambda r: (r["customer_id"], r["rank"])):
        by_customer.setdefault(r["customer_id"], []).append(r["film_id"])
    assert by_customer == {1: CONTENT[500], 2: CONTENT[2], 3: CONTENT[900]}
    # Film 1 was rented by customer 1 and is still recommended.
    assert 1 in by_customer[1]


@pytest.mark.parametrize("customer,expected", [(1, CONTENT[500]), (3, CONTENT[900]), (4, []), (999, [])])
def test_one_customer(spark, shop, customer, expected):
    rows = jobs.recommend_for_customer(spark, shop, customer_id=customer).orderBy("rank").collect()
    assert [r["film_id"] for r in rows] == expected


def test_has_actor_trim(spark, shop):
    untrimmed = {r["film_id"]: r["has_actor"] for r in jobs.has_actor(spark, shop, "Bo Kim").collect()}
    trimmed = {r["film_id"]: r["has_actor"] for r in jobs.has_actor(spark, shop, "Bo Kim", trim=True).collect()}
    assert untrimmed[1] == 0 and trimmed[1] == 1
    assert all(v == 0 for v in {r["film_id"]: r["has_actor"]
                                for r in jobs.has_actor(spark, shop, "Bo").collect()}.values())


def test_vocabulary_collapses_shared_names(spark, shop):
    vocab = {r["full_name"]: r["actor_count"] for r in jobs.actor_vocabulary(spark, shop).collect()}
    assert vocab == {"Ann Lee": 2, "Bo Kim": 1, "Cy Ray": 1, "Di Fox": 1}


def test_second_category_counts_in_both(spark):
    base = write_shop(spark, tables(extra_film_category=[(4, 3, tables()["category"][0][2])]))
    counts = {(r["customer_id"], r["category"]): r["rentals"] for r in jobs.category_counts(spark, base).collect()}
    assert counts[(1, "Drama")] == 2 and counts[(1, "Horror")] == 1


def test_film_details(spark, shop):
    rows = jobs.film_details(spark, shop, film_ids=[1, 1, 999, 500]).collect()
    assert sorted(r["film_id"] for r in rows) == [1, 500]
    assert jobs.film_details(spark, shop, film_ids=[]).count() == 0
