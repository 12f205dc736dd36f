"""Column expressions for names and cast strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space as trimmed from cast tokens and titles.
_OUTER_SPACE = r"^\s+|\s+$"


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, one space, last name exactly as stored; NULL if either is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL semantics: a missing part is
    never skipped or replaced.
    """
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def strip_outer_space(col: Column) -> Column:
    return F.regexp_replace(col, _OUTER_SPACE, "")


def cast_tokens(actors: Column | str = "actors", trim: bool = True) -> Column:
    """The cast string split on ','; tokens trimmed of outer white space if ``trim``.

    NULL casts give an empty array.
    """
    actors = F.col(actors) if isinstance(actors, str) else actors
    tokens = F.split(F.coalesce(actors, F.lit("")), ",", -1)
    if trim:
        tokens = F.transform(tokens, strip_outer_space)
    return tokens


def has_token(actors: Column | str, name: Column | str, trim: bool = False) -> Column:
    """1 if ``name`` equals a whole token of the cast string, else 0.

    Case-sensitive and never partial; NULL or empty casts give 0.
    """
    name = F.lit(name) if isinstance(name, str) else name
    actors = F.col(actors) if isinstance(actors, str) else actors
    present = F.array_contains(cast_tokens(actors, trim), name)
    return F.when(actors.isNull() | (actors == ""), F.lit(0)).otherwise(
        F.coalesce(present.cast("int"), F.lit(0))
    )
