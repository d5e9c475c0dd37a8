"""Titles a few typing errors apart, without comparing all with all.

Cut a text into one piece more than the errors allowed: at least one piece comes through
unharmed, moved by no more places than there are errors.  So every title is looked up by
its own pieces, at most a few places off, among the pieces of titles of similar length.
However long a title is, it has the same small number of look-ups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.expressions import normalise_title

MAX_ERRORS = 2


def misspelled_titles(catalog: DataFrame, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Pairs of catalog entries whose normalised titles are 1 to ``max_errors`` edits apart:
    ``item_id, other_item_id, title, other_title, distance``.

    An edit inserts, deletes or replaces one character.  Entries with equal normalised
    titles are one text here and never pair with each other.
    """
    entries = catalog.select("item_id", "title", normalise_title("title").alias("text"))
    texts = entries.select("text").distinct().withColumn("length", F.length("text"))
    numbers = lambda first, last: F.explode(F.array(*[F.lit(i) for i in range(first, last + 1)]))
    start = F.floor(F.col("piece") * F.col("of") / (max_errors + 1)).cast("int")
    stop = F.floor((F.col("piece") + 1) * F.col("of") / (max_errors + 1)).cast("int")
    pieces = texts.withColumn("of", F.col("length")).withColumn("piece", numbers(0, max_errors)).withColumn(
        "start", start).select("of", "piece", F.substring("text", F.col("start") + 1, stop - F.col("start")).alias("part"),
                               F.col("text").alias("a"))
    wanted = texts.withColumn("shorter", numbers(0, max_errors)).withColumn("of", F.col("length") - F.col("shorter")).where(
        "of >= 0").withColumn("piece", numbers(0, max_errors)).withColumn("moved", numbers(-max_errors, max_errors))
    wanted = wanted.withColumn("start", start + F.col("moved")).withColumn("end", stop + F.col("moved")).where(
        "start >= 0 and end <= length").select(
        "of", "piece", F.substring("text", F.col("start") + 1, F.col("end") - F.col("start")).alias("part"),
        F.col("text").alias("b")).distinct()
    near = pieces.join(wanted, ["of", "piece", "part"]).where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    near = near.withColumn("distance", F.levenshtein("a", "b", max_errors)).where("distance > 0")
    one = entries.select(F.col("text").alias("a"), F.struct("item_id", "title").alias("x"))
    two = entries.select(F.col("text").alias("b"), F.struct("item_id", "title").alias("y"))
    pairs = near.join(one, "a").join(two, "b").select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"), "distance")
    return pairs.select("x.item_id", F.col("y.item_id").alias("other_item_id"), "x.title", F.col("y.title").alias("other_title"),
                        "distance")
