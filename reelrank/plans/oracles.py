"""Reference SQL (DuckDB dialect) stating what the jobs return.

Tests run each statement over the same Parquet tables, registered as views
under their table names, and compare it with the job's DataFrame. The SQL
scores every film pair by brute force, so it also checks that the pruned
neighbour search loses nothing.
"""

# Latest version of every rental.
LATEST_RENTALS = """
r AS (
  SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, last_update
  FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn
        FROM rental) WHERE rn = 1
)"""

# Catalogue: film_list rows whose FID occurs once.
CATALOGUE = """
cat AS (
  SELECT * FROM film_list
  WHERE FID IN (SELECT FID FROM film_list GROUP BY FID HAVING count(*) = 1)
)"""

COUNTS = """
counts AS (
  SELECT r.customer_id, p.first_name || ' ' || p.last_name AS full_name, fc.category_id,
         c.name AS category, count(*) AS rentals
  FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
         JOIN film_category fc ON fc.film_id = i.film_id
         JOIN category c ON c.category_id = fc.category_id
         JOIN patron p ON p.customer_id = r.customer_id
  GROUP BY ALL
)"""

TOP = """
top AS (
  SELECT customer_id, category, rentals,
         row_number() OVER (PARTITION BY customer_id ORDER BY rentals DESC, category) AS rank
  FROM counts QUALIFY rank <= 3
)"""

HISTORY = """
hist AS (
  SELECT r.rental_id, r.customer_id, i.film_id, cat.title, cat.category, r.rental_date
  FROM r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN cat ON cat.FID = i.film_id
  WHERE r.customer_id IS NOT NULL
)"""

SEEDS = """
seeds AS (
  SELECT customer_id, film_id AS seed_film_id, title, category, rental_date
  FROM hist WHERE (customer_id, category) IN (SELECT customer_id, category FROM top)
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY rental_date DESC, film_id) = 1
)"""


def _features(trim: bool) -> str:
    token = "trim(t.tok)" if trim else "t.tok"
    return f"""
vocab AS (SELECT DISTINCT first_name || ' ' || last_name AS name FROM actor),
casts AS (
  SELECT DISTINCT cat.FID AS film_id, {token} AS name
  FROM cat, unnest(string_split(coalesce(cat.actors, ''), ',')) AS t(tok)
  WHERE {token} IN (SELECT name FROM vocab)
),
feat AS (
  SELECT cat.FID AS film_id, cat.category, coalesce(cat.price, 0)::DOUBLE AS p,
         coalesce(cat.length, 0)::DOUBLE AS l,
         (SELECT count(*) FROM casts WHERE casts.film_id = cat.FID)::DOUBLE AS a
  FROM cat
),
shared AS (
  SELECT x.film_id AS x, y.film_id AS y, count(*)::DOUBLE AS o
  FROM casts x JOIN casts y ON x.name = y.name GROUP BY ALL
)"""


CONTENT_SCORE = """
  0.55e0 * (CASE WHEN x.category IS NOT NULL AND x.category = y.category THEN 1.0e0 ELSE 0.0e0 END)
  + 0.25e0 * (CASE WHEN x.a * y.a = 0 THEN 0.0e0 ELSE coalesce(s.o, 0) / sqrt(x.a * y.a) END)
  + 0.10e0 * (CASE WHEN greatest(x.p, y.p) = 0 THEN 0.0e0 ELSE least(x.p, y.p) / greatest(x.p, y.p) END)
  + 0.10e0 * (CASE WHEN greatest(x.l, y.l) = 0 THEN 0.0e0 ELSE least(x.l, y.l) / greatest(x.l, y.l) END)
"""


def _cos(dot: str, nx: str, ny: str) -> str:
    i, j = "x.film_id::DOUBLE", "y.film_id::DOUBLE"
    den = f"sqrt(({i} * {i} + {nx}) * ({j} * {j} + {ny}))"
    return f"(CASE WHEN {den} = 0 THEN 0.0e0 ELSE ({i} * {j} + {dot}) / {den} END)"


AS_WRITTEN_SCORE = (
    "0.55e0 * " + _cos(
        "(CASE WHEN x.category IS NOT NULL AND x.category = y.category THEN 1.0e0 ELSE 0.0e0 END)",
        "(CASE WHEN x.category IS NULL THEN 0.0e0 ELSE 1.0e0 END)",
        "(CASE WHEN y.category IS NULL THEN 0.0e0 ELSE 1.0e0 END)")
    + "\n  + 0.25e0 * " + _cos("coalesce(s.o, 0)", "x.a", "y.a")
    + "\n  + 0.10e0 * " + _cos("x.p * y.p", "x.p * x.p", "y.p * y.p")
    + "\n  + 0.10e0 * " + _cos("x.l * y.l", "x.l * x.l", "y.l * y.l")
)


def _neighbours(score: str) -> str:
    return f"""
nb AS (
  SELECT x.film_id, y.film_id AS similar_film_id, {score} AS relevance
  FROM feat x JOIN feat y ON x.film_id <> y.film_id
  LEFT JOIN shared s ON s.x = x.film_id AND s.y = y.film_id
  QUALIFY row_number() OVER (PARTITION BY x.film_id ORDER BY relevance DESC, y.film_id) <= 5
),
ranked AS (
  SELECT film_id, (row_number() OVER (PARTITION BY film_id ORDER BY relevance DESC,
         similar_film_id))::INT AS rank, similar_film_id, relevance FROM nb
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


RECOMMEND = """
SELECT s.customer_id, s.seed_film_id, n.rank, n.similar_film_id AS film_id, cat.title,
       cat.category, n.relevance
FROM seeds s JOIN ranked n ON n.film_id = s.seed_film_id
LEFT JOIN cat ON cat.FID = n.similar_film_id
"""

ORACLE_SQL: dict[str, str] = {
    "rental_categories": _with(LATEST_RENTALS) + """
SELECT r.rental_id, r.customer_id, p.first_name || ' ' || p.last_name AS full_name, i.film_id,
       fc.category_id, c.name AS category, r.rental_date
FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
       JOIN film_category fc ON fc.film_id = i.film_id
       JOIN category c ON c.category_id = fc.category_id
       JOIN patron p ON p.customer_id = r.customer_id""",
    "rental_history": _with(LATEST_RENTALS, CATALOGUE, HISTORY) + " SELECT * FROM hist",
    "category_counts": _with(LATEST_RENTALS, COUNTS)
    + " SELECT customer_id, full_name, category_id, category, rentals FROM counts",
    "category_counts_sorted": _with(LATEST_RENTALS, COUNTS) + """
SELECT row_number() OVER (ORDER BY full_name ASC NULLS FIRST, rentals DESC, customer_id, category)
       AS position, customer_id, full_name, category_id, category, rentals FROM counts""",
    "top_categories": _with(LATEST_RENTALS, COUNTS, TOP)
    + " SELECT customer_id, rank::INT AS rank, category, rentals FROM top",
    "customer_profiles": _with(LATEST_RENTALS, COUNTS, TOP) + """
SELECT t.customer_id, any_value(c.full_name) AS full_name,
       list(t.category ORDER BY t.rank) AS top_categories
FROM top t JOIN (SELECT DISTINCT customer_id, full_name FROM counts) c USING (customer_id)
GROUP BY t.customer_id""",
    "favourite_rentals": _with(LATEST_RENTALS, CATALOGUE, COUNTS, TOP, HISTORY) + """
SELECT * FROM hist WHERE (customer_id, category) IN (SELECT customer_id, category FROM top)""",
    "customer_seeds": _with(LATEST_RENTALS, CATALOGUE, COUNTS, TOP, HISTORY, SEEDS)
    + " SELECT * FROM seeds",
    "active_customers": "SELECT DISTINCT customer_id FROM rental WHERE customer_id IS NOT NULL",
    "distinct_customer_names": _with(LATEST_RENTALS, COUNTS)
    + " SELECT DISTINCT customer_id, full_name FROM counts",
    "customer_full_names":
        "SELECT customer_id, first_name || ' ' || last_name AS full_name FROM patron",
    "actor_vocabulary": """
SELECT first_name || ' ' || last_name AS full_name, count(*) AS actor_count
FROM actor GROUP BY 1""",
    "actor_name_collisions": """
SELECT first_name || ' ' || last_name AS full_name, list(actor_id ORDER BY actor_id) AS actor_ids,
       count(*) AS actor_count
FROM actor GROUP BY 1 HAVING count(*) > 1""",
    "film_actor_matches": _with(CATALOGUE, _features(True))
    + " SELECT film_id, name AS actor_name FROM casts",
    "film_features": _with(CATALOGUE, _features(True)) + """
SELECT cat.FID AS film_id, cat.title, cat.category,
       coalesce((SELECT list(name ORDER BY name) FROM casts WHERE casts.film_id = cat.FID),
                []::VARCHAR[]) AS actors,
       cat.price::DOUBLE AS price, cat.length::DOUBLE AS length
FROM cat""",
    "film_neighbours": _with(CATALOGUE, _features(True), _neighbours(CONTENT_SCORE))
    + " SELECT * FROM ranked",
    "film_neighbours_as_written": _with(CATALOGUE, _features(False), _neighbours(AS_WRITTEN_SCORE))
    + " SELECT * FROM ranked",
    "recommend_all": _with(LATEST_RENTALS, CATALOGUE, COUNTS, TOP, HISTORY, SEEDS, _features(True),
                           _neighbours(CONTENT_SCORE)) + RECOMMEND,
    "recommend_all_as_written": _with(LATEST_RENTALS, CATALOGUE, COUNTS, TOP, HISTORY, SEEDS,
                                      _features(False), _neighbours(AS_WRITTEN_SCORE)) + RECOMMEND,
    "film_rental_counts": _with(LATEST_RENTALS) + """
SELECT i.film_id, count(*) AS rentals, count(DISTINCT r.customer_id) AS renters,
       count(DISTINCT r.inventory_id) AS copies_rented
FROM r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY i.film_id""",
    "customer_rental_summary": _with(LATEST_RENTALS) + """
SELECT r.customer_id, count(*) AS rentals, count(DISTINCT i.film_id) AS distinct_films,
       min(r.rental_date) AS first_rental, max(r.rental_date) AS last_rental,
       count(*) FILTER (WHERE r.return_date IS NULL) AS open_rentals
FROM r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE r.customer_id IS NOT NULL GROUP BY r.customer_id""",
    "monthly_category_rentals": _with(LATEST_RENTALS) + """
SELECT date_trunc('month', r.rental_date)::DATE AS month, c.name AS category, count(*) AS rentals,
       count(DISTINCT r.customer_id) AS renters
FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
       JOIN film_category fc ON fc.film_id = i.film_id
       JOIN category c ON c.category_id = fc.category_id
GROUP BY ALL""",
    "film_catalogue_validation": """
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY FID) AS n FROM film_list)
SELECT FID, category, title, reason FROM (
  SELECT FID, category, title, 'duplicate FID' AS reason FROM counted WHERE n > 1
  UNION ALL SELECT FID, category, title, 'NULL category' FROM counted WHERE category IS NULL
  UNION ALL SELECT FID, category, title, 'NULL price' FROM counted WHERE price IS NULL
  UNION ALL SELECT FID, category, title, 'NULL length' FROM counted WHERE length IS NULL
  UNION ALL SELECT FID, category, title, 'no cast' FROM counted WHERE actors IS NULL OR actors = ''
  UNION ALL SELECT FID, category, title, 'title white space' FROM counted
            WHERE title <> regexp_replace(title, '^\\s+|\\s+$', '', 'g'))""",
}

ORACLE_SQL.update({
    "late_rental_rows": """
WITH d AS (SELECT DISTINCT rental_id, last_update, rental_date FROM rental),
s AS (SELECT *, max(rental_date) OVER (ORDER BY last_update, rental_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM d)
SELECT rental_id, last_update, rental_date,
       (epoch(seen) - epoch(rental_date))::BIGINT AS lag_seconds
FROM s WHERE seen IS NOT NULL AND epoch(seen) - epoch(rental_date) > 86400""",
    "profile_ties": _with(LATEST_RENTALS, COUNTS) + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rentals DESC, category)
           AS rank FROM counts),
tied AS (SELECT a.customer_id, a.rentals AS tied_rentals FROM ranked a
         JOIN ranked b ON a.customer_id = b.customer_id AND a.rank = 3 AND b.rank = 4
         WHERE a.rentals = b.rentals)
SELECT t.customer_id, t.tied_rentals, count(*) AS tied_categories,
       coalesce(list(r.category ORDER BY r.category) FILTER (WHERE r.rank > 3), []) AS dropped
FROM tied t JOIN ranked r ON r.customer_id = t.customer_id AND r.rentals = t.tied_rentals
GROUP BY ALL""",
    "customers_without_seed": _with(LATEST_RENTALS, CATALOGUE, COUNTS, TOP, HISTORY, SEEDS) + """
SELECT c.customer_id,
       CASE WHEN c.customer_id NOT IN (SELECT customer_id FROM patron) THEN 'unknown customer'
            WHEN c.customer_id NOT IN (SELECT customer_id FROM top) THEN 'no categorised rental'
            ELSE 'no favourite in catalogue' END AS reason
FROM (SELECT DISTINCT customer_id FROM rental WHERE customer_id IS NOT NULL) c
WHERE c.customer_id NOT IN (SELECT customer_id FROM seeds)""",
    "actor_rental_counts": _with(LATEST_RENTALS, CATALOGUE, _features(True)) + """,
per_film AS (SELECT i.film_id, count(*) AS n FROM r JOIN inventory i USING (inventory_id) GROUP BY 1)
SELECT c.name AS actor_name, count(*) AS films, coalesce(sum(p.n), 0)::BIGINT AS rentals
FROM casts c LEFT JOIN per_film p ON p.film_id = c.film_id GROUP BY c.name""",
    "rental_validation_report": _with(LATEST_RENTALS, CATALOGUE) + """,
v AS (
  SELECT r.*, i.film_id AS inv_film, (i.inventory_id IS NOT NULL) AS inv_found,
         (p.customer_id IS NOT NULL) AS cust_found,
         (cat.FID IS NOT NULL) AS in_cat
  FROM r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
         LEFT JOIN patron p ON p.customer_id = r.customer_id
         LEFT JOIN cat ON cat.FID = i.film_id
)
SELECT 'replayed row' AS reason, (SELECT count(*) FROM rental) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rental)) AS count
UNION ALL SELECT 'superseded version', (SELECT count(*) FROM (SELECT DISTINCT * FROM rental)) - (SELECT count(*) FROM r)
UNION ALL SELECT 'null customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM v
UNION ALL SELECT 'null inventory_id', count(*) FILTER (WHERE inventory_id IS NULL) FROM v
UNION ALL SELECT 'unknown inventory_id', count(*) FILTER (WHERE inventory_id IS NOT NULL AND NOT inv_found) FROM v
UNION ALL SELECT 'unknown customer_id', count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT cust_found) FROM v
UNION ALL SELECT 'film not in catalogue', count(*) FILTER (WHERE inv_found AND NOT in_cat) FROM v""",
    "mutual_neighbours": _with(CATALOGUE, _features(True), _neighbours(CONTENT_SCORE)) + """
SELECT a.film_id, a.similar_film_id AS other_film_id, a.relevance, a.rank AS rank_of_other,
       b.rank AS rank_of_film
FROM ranked a JOIN ranked b ON a.film_id = b.similar_film_id AND a.similar_film_id = b.film_id
WHERE a.film_id < a.similar_film_id""",
})

# Recommendations of every renter under the content score.
RECS = _with(LATEST_RENTALS, CATALOGUE, COUNTS, TOP, HISTORY, SEEDS, _features(True),
             _neighbours(CONTENT_SCORE)) + ", recs AS (" + RECOMMEND + ")"

ORACLE_SQL.update({
    "recent_rentals": _with(LATEST_RENTALS, CATALOGUE, HISTORY) + """
SELECT customer_id, (row_number() OVER (ORDER BY rental_date DESC, film_id, rental_id))::INT AS position,
       rental_id, film_id, title, category, rental_date
FROM hist WHERE customer_id = (SELECT min(customer_id) FROM patron)""",
    "profile_lookup": _with(LATEST_RENTALS, COUNTS, TOP) + """
SELECT t.customer_id, any_value(c.full_name) AS full_name,
       list(t.category ORDER BY t.rank) AS top_categories
FROM top t JOIN (SELECT DISTINCT customer_id, full_name FROM counts) c USING (customer_id)
WHERE t.customer_id = (SELECT min(customer_id) FROM patron)
GROUP BY t.customer_id""",
    "neighbour_lookup": _with(CATALOGUE, _features(True), _neighbours(CONTENT_SCORE))
    + " SELECT * FROM ranked WHERE film_id = (SELECT min(FID) FROM cat)",
    "similar_films": _with(CATALOGUE, _features(True), _neighbours(CONTENT_SCORE))
    + " SELECT * FROM ranked WHERE film_id = (SELECT min(FID) FROM cat)",
    "similar_films_as_written": _with(CATALOGUE, _features(False), _neighbours(AS_WRITTEN_SCORE))
    + " SELECT * FROM ranked WHERE film_id = (SELECT min(FID) FROM cat)",
    "film_details": """
SELECT FID AS film_id, title, category FROM film_list WHERE FID IN (1, 2, 3, 4, 5)""",
    "recommendation_coverage": RECS + """
SELECT cat.category, count(*) AS films,
       count(*) FILTER (WHERE cat.FID IN (SELECT film_id FROM recs)) AS recommended_films,
       count(*) FILTER (WHERE cat.FID IN (SELECT film_id FROM recs)) / count(*) AS share
FROM cat GROUP BY cat.category""",
    "already_rented_recommendations": RECS + """,
times AS (SELECT r.customer_id, i.film_id, count(*) AS times_rented
          FROM r JOIN inventory i ON i.inventory_id = r.inventory_id
          WHERE r.customer_id IS NOT NULL GROUP BY ALL)
SELECT recs.customer_id, recs.rank, recs.film_id, times.times_rented
FROM recs JOIN times ON times.customer_id = recs.customer_id AND times.film_id = recs.film_id""",
    "top_recommended_films": RECS + """,
per AS (SELECT film_id, count(DISTINCT customer_id) AS customers FROM recs GROUP BY film_id),
cut AS (SELECT min(customers) AS c FROM (SELECT customers FROM per ORDER BY customers DESC LIMIT 100))
SELECT per.film_id, cat.title, per.customers,
       (1 + (SELECT count(*) FROM per p2 WHERE p2.customers > per.customers))::INT AS position
FROM per LEFT JOIN cat ON cat.FID = per.film_id
WHERE per.customers >= (SELECT c FROM cut)""",
})
