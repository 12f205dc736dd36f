"""A small shop built by the tests: eight films, four customers.

All names, titles and rentals are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from reelrank.sources.tables import SCHEMAS

T0 = dt.datetime(2020, 1, 1)

FILMS = [
    # FID, title, category, price, length, actors
    (1, "Alpha", "Action", 0.99, 90, "Ann Lee, Bo Kim"),
    (2, "Bravo", "Comedy", 2.99, 120, "Bo Kim, Cy Ray"),
    (3, "Charlie", "Drama", 4.99, 60, "Di Fox"),
    (4, "Delta", "Horror", 2.99, 100, "Ann Lee"),
    (500, "Echo", "Action", 0.99, 90, "Ann Lee, Bo Kim"),
    (501, "Foxtrot", "Drama", 4.99, 150, "Cy Ray"),
    (502, "Golf", "Comedy", 2.99, 120, "Bo Kim, Cy Ray"),
    (900, "Hotel", "Action", 4.99, 180, "Cy Ray, Di Fox"),
]
CATEGORIES = {"Action": 1, "Comedy": 2, "Drama": 3, "Horror": 4}
ACTORS = [(1, "Ann", "Lee"), (2, "Ann", "Lee"), (3, "Bo", "Kim"), (4, "Cy", "Ray"), (5, "Di", "Fox")]
PATRONS = [(1, "Pat", "One"), (2, "Sam", "Two"), (3, "Sam", "Two"), (4, "Kit", "Four")]


def _day(m: int, d: int) -> dt.datetime:
    return dt.datetime(2024, m, d)


RENTALS = [
    # customer, inventory_id, date
    (1, 11, _day(1, 1)), (1, 12, _day(1, 2)), (1, 21, _day(1, 3)), (1, 5021, _day(1, 4)),
    (1, 31, _day(1, 5)), (1, 5001, _day(1, 6)), (1, 41, _day(1, 7)),
    (2, 21, _day(2, 1)), (2, 31, _day(2, 1)),
    (3, 9001, _day(3, 1)),
]


def tables(films=FILMS, rentals=RENTALS, extra_film_category=()):
    """Rows of the seven shop tables, keyed by table name."""
    inventory = [(fid * 10 + 1, fid, 1, T0) for fid, *_ in films] + [(12, 1, 2, T0)]
    return {
        "category": [(cid, name, T0) for name, cid in CATEGORIES.items()],
        "actor": [(aid, f, last, T0) for aid, f, last in ACTORS],
        "film_category": [(fid, CATEGORIES[c], T0) for fid, _, c, *_ in films if c] + list(extra_film_category),
        "film_list": [(fid, title, "text", c, p, ln, "PG", a) for fid, title, c, p, ln, a in films],
        "inventory": inventory,
        "patron": [(cid, 1, f, last, None, True, T0) for cid, f, last in PATRONS],
        "rental": [(i + 1, d, inv, cust, None, 1, d + dt.timedelta(minutes=5))
                   for i, (cust, inv, d) in enumerate(rentals)],
    }


def write_shop(spark, rows_by_table: dict) -> str:
    """Write the tables as Parquet into a new folder; returns the folder."""
    base = tempfile.mkdtemp(prefix="reelrank-shop-")
    for name, rows in rows_by_table.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base
