"""Measures of the three fact tables.

The cost is a rule on the safe title.  Views and ratings stand in for data the
API does not serve; they are drawn from a hash of the seed and the key, so a
key gets the same value on every run and under any partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Euros charged per character of the safe title.
COST_PER_CHARACTER = Decimal("5.0")
DEFAULT_SEED = 42

# Salts keep the view and rating draws independent of each other.
VIEW_SALT = "view"
RATING_SALT = "rating"


def cost_euro(safe_title: Column, rate: Decimal = COST_PER_CHARACTER) -> Column:
    """``rate`` times the code-point length of the text, as DECIMAL(13,1).

    Spaces, markup, quotes and punctuation count; NULL text gives NULL.
    """
    return (F.length(safe_title) * F.lit(rate)).cast("decimal(13,1)")


def uniform_draw(key: Column, seed: int, salt: str) -> Column:
    """A value in [0, 1) fixed by (seed, salt, key).

    The first 32 bits of md5("<seed>:<salt>:<key>") divided by 2^32.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(2.0 ** 32)


def total_view(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Whole number of views from 0 to 10000: round half up of 10000 * u."""
    return F.round(uniform_draw(key, seed, VIEW_SALT) * F.lit(10000.0), 0).cast("double")


def total_rating(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Rating from 1.00 to 10.00 with two decimals: round half up of 1 + 9u."""
    return F.round(F.lit(1.0) + uniform_draw(key, seed, RATING_SALT) * F.lit(9.0), 2).cast("double")
