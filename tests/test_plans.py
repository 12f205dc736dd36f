"""Plans stay on the JVM, use only equi-joins, push filters to the scan, and keep candidates far below N*N."""

import tempfile

import pytest

from reelrank.operators.content_search import candidates
from reelrank.plans import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.film_neighbours, jobs.film_neighbours_as_written, jobs.recommend_all,
                                 jobs.film_neighbours_approx, jobs.customer_profiles, jobs.customer_seeds])
def test_no_pair_products_or_python(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_a_customer_is_looked_up(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    store = tempfile.mkdtemp(prefix="lookup-")
    assert jobs.recommend_for_customer(spark, base, 7, store=store).count() == 5
    mine = jobs._of_customer(jobs.Shop(spark, base), 7, store).rental
    assert {r["customer_id"] for r in mine.collect()} == {7}


def test_candidates_of_a_film_hardly_grow_with_the_catalogue(spark, data_dir):
    per_film = []
    for scale in ("sf0.01", "sf0.1"):
        films = jobs.Shop(spark, f"{data_dir}/{scale}").content_features
        per_film.append(candidates(films).count() / films.count())
    assert per_film[1] < 2 * per_film[0]
