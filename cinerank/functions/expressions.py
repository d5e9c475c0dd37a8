"""Reusable column expressions.

All are built from ``pyspark.sql.functions`` so they stay in the JVM and compile
into whole-stage code; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stars a usable rating may carry.
MIN_STARS = 1
MAX_STARS = 5

# Seed of the repeatable rating splits, and the number of hash buckets they use.
SPLIT_SEED = 5
SPLIT_BUCKETS = 10


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_rating(rating: str | Column = "rating") -> Column:
    """True for whole stars 1 to 5; null and out-of-range ratings are unusable."""
    r = col_(rating)
    return r.isNotNull() & r.between(MIN_STARS, MAX_STARS)


def md5_bucket(key: Column, modulus: int) -> Column:
    """First 8 hex digits of ``md5(key)`` read as an unsigned number, modulo ``modulus``.

    Depends only on the key text, never on partitioning or row order, so the
    same rows land in the same bucket on any cluster and in any engine.
    """
    head = F.substring(F.md5(key), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(modulus)).cast("int")


def split_bucket(user_id: str | Column = "user_id", item_id: str | Column = "item_id",
                 seed: int = SPLIT_SEED, buckets: int = SPLIT_BUCKETS) -> Column:
    """Bucket of a (user, item) pair: ``md5('<seed>:<user>:<item>')`` mod ``buckets``.

    Repeats of a pair share a bucket, so a pair never straddles train and test.
    """
    key = F.concat_ws(":", F.lit(str(seed)), col_(user_id).cast("string"),
                      col_(item_id).cast("string"))
    return md5_bucket(key, buckets)


def sample_bucket(user_id: str | Column = "user_id", salt: str = "sample",
                  modulus: int = 100) -> Column:
    """Bucket of a user for subscriber sampling: ``md5('<salt>:<user>')`` mod ``modulus``."""
    key = F.concat_ws(":", F.lit(salt), col_(user_id).cast("string"))
    return md5_bucket(key, modulus)


def dot(left: str | Column, right: str | Column, rank: int) -> Column:
    """Dot product of the first ``rank`` elements of two numeric arrays, in double precision.

    Written out element by element, so that it compiles into whole-stage code.  Null
    when either array or an element is missing.
    """
    total = F.lit(0.0)
    for k in range(rank):
        total = total + F.get(col_(left), F.lit(k)).cast("double") * F.get(col_(right), F.lit(k)).cast("double")
    return total


def head_features(features: str | Column, n: int) -> Column:
    """The first ``n`` factors of a vector (the model of rank ``n`` nested in a larger one)."""
    return F.slice(col_(features), 1, n)


def squared_error(rating: str | Column = "rating",
                  prediction: str | Column = "prediction") -> Column:
    diff = col_(rating).cast("double") - col_(prediction).cast("double")
    return diff * diff


def rmse_agg(rating: str | Column = "rating", prediction: str | Column = "prediction") -> Column:
    """Root mean squared error over the rows where ``prediction`` is not null."""
    return F.sqrt(F.avg(squared_error(rating, prediction)))


def one_decimal(x: str | Column) -> Column:
    """Text of a score to one decimal, halves away from zero (3.25 gives '3.3')."""
    return F.round(col_(x), 1).cast("decimal(38,1)").cast("string")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col_(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def month_start(d: str | Column) -> Column:
    return F.trunc(col_(d), "month")


def four_digit_year(text: str | Column) -> Column:
    """The release year when the text, trimmed of blanks, is exactly four digits; else null."""
    t = F.trim(col_(text))
    return F.when(t.rlike(r"^[0-9]{4}\z"), t.cast("int"))


def normalise_title(title: str | Column) -> Column:
    """Trim blanks, collapse each run of blanks to one space, and lower-case (Unicode-aware).

    Blanks are spaces and tabs.  Accents are kept, so 'Café' and 'Cafe' stay apart.
    """
    trimmed = F.regexp_replace(col_(title), r"^[ \t]+|[ \t]+$", "")
    return F.lower(F.regexp_replace(trimmed, r"[ \t]+", " "))


def ordering_key(rated_on: str | Column = "rated_on", loaded_at: str | Column = "loaded_at",
                 rating: str | Column = "rating") -> Column:
    """Struct that orders versions of a rating: latest ``rated_on`` (null oldest),
    then latest ``loaded_at``, then the higher rating.  Use with ``max``."""
    ro = col_(rated_on)
    return F.struct(
        ro.isNotNull().alias("has_date"),
        F.coalesce(ro, F.lit("0001-01-01").cast("date")).alias("rated_on"),
        col_(loaded_at).alias("loaded_at"),
        col_(rating).alias("rating"),
    )
