"""reelrank: content-based film recommendation on Spark.

Given a film catalogue with categories, casts, prices and lengths, and a raw
feed of rental records, reelrank builds customer category profiles, encodes
film features, finds every film's nearest neighbours under a blended
similarity score, and recommends films to one customer or to all of them in a
single distributed DataFrame plan.
"""

__all__ = ["session"]
