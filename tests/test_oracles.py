"""Jobs with reference SQL return exactly what the SQL returns."""

import pytest

from reelrank.plans import jobs
from reelrank.plans.oracles import ORACLE_SQL
from tests.compare import assert_same, duck

# Checked again at the larger scale, where every category is large.
LARGER = ["customer_profiles", "customer_seeds", "film_neighbours", "film_neighbours_as_written",
          "recommend_all", "late_rental_rows", "rental_validation_report"]


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_smallest_scale(spark, data_dir, name):
    base = f"{data_dir}/sf0.001"
    assert_same(getattr(jobs, name)(spark, base), duck(base), ORACLE_SQL[name])


@pytest.mark.parametrize("name", LARGER)
def test_larger_scale(spark, data_dir, name):
    base = f"{data_dir}/sf0.01"
    assert_same(getattr(jobs, name)(spark, base), duck(base), ORACLE_SQL[name])


@pytest.mark.parametrize("name", ["customer_profiles", "customer_seeds", "recommend_all",
                                  "film_neighbours", "rental_validation_report"])
def test_odd_rows(spark, data_dir, name):
    base = f"{data_dir}/odd"
    assert_same(getattr(jobs, name)(spark, base), duck(base), ORACLE_SQL[name])
