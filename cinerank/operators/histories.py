"""What rating histories tell: titles liked together, means so far, sessions and the dense core.

Inputs are usable ratings (whole stars 1 to 5); repeated rows count each time unless a
function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import work_dir
from cinerank.sources.sinks import write_table

# Likes of one subscriber that are paired at once; more are paired piece by piece.
LIKES_PER_PIECE = 256


def titles_liked_together(ratings: DataFrame, min_both: int = 25, liked_from: int = 4,
                          piece: int = LIKES_PER_PIECE) -> DataFrame:
    """Pairs of titles that at least ``min_both`` subscribers like both, with their lift over chance:
    ``item_id, other_item_id, n_both, n_item, n_other, lift``.

    Titles with too few likes cannot be in a pair and drop out first.  A subscriber's
    likes are cut into pieces, and every two pieces are dealt out as one row, so the pairs
    of a busy subscriber are listed by many tasks.  Pairs are counted before the shuffle.
    """
    likes = ratings.where(F.col("rating") >= liked_from).select("user_id", "item_id").distinct()
    path = work_dir(ratings.sparkSession, "likes")
    write_table(likes, path)
    likes = ratings.sparkSession.read.parquet(path)
    n_users = likes.select("user_id").distinct().count()
    popular = likes.groupBy("item_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_both)
    lists = likes.join(popular, "item_id", "left_semi").groupBy("user_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("items")).where(F.size("items") > 1)
    last = F.floor((F.size("items") - 1) / piece).cast("int")
    cut = lambda at: F.slice("items", F.col(at) * piece + 1, piece)
    pieces = lists.withColumn("a", F.explode(F.sequence(F.lit(0), last))).withColumn(
        "b", F.explode(F.sequence("a", last))).select("user_id", "a", "b", cut("a").alias("left"), cut("b").alias("right"))
    pairs = pieces.repartition("user_id", "a", "b").select(F.explode("left").alias("item_id"), "right").select(
        "item_id", F.explode("right").alias("other_item_id")).where("item_id < other_item_id")
    both = pairs.groupBy("item_id", "other_item_id").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= min_both)
    found = both.join(popular.withColumnRenamed("n", "n_item"), "item_id").join(
        popular.select(F.col("item_id").alias("other_item_id"), F.col("n").alias("n_other")), "other_item_id")
    lift = F.col("n_both") * F.lit(float(n_users)) / (F.col("n_item").cast("double") * F.col("n_other"))
    return found.select("item_id", "other_item_id", "n_both", "n_item", "n_other", lift.alias("lift"))


def item_mean_before_rating(ratings: DataFrame) -> DataFrame:
    """Every dated rating with the number and mean stars of its title's ratings of earlier days.

    Stars are summed per title and day first, so a title's running sums go over days, not
    over ratings, and a busy title's ratings meet them day by day.
    """
    dated = ratings.where("rated_on is not null").select("user_id", "item_id", "rating", "rated_on")
    days = dated.groupBy("item_id", "rated_on").agg(F.count("*").alias("n"), F.sum("rating").alias("stars"))
    earlier = Window.partitionBy("item_id").orderBy("rated_on").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("item_id", "rated_on", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                         F.sum("stars").over(earlier).alias("stars_before"))
    return dated.join(before, ["item_id", "rated_on"]).select(
        "user_id", "item_id", "rating", "rated_on", "n_before",
        F.try_divide(F.col("stars_before").cast("double"), F.col("n_before").cast("double")).alias("avg_before"))


def bulk_rating_sessions(ratings: DataFrame, gap: int = 7, min_ratings: int = 25) -> DataFrame:
    """Stretches in which a subscriber rated at least ``min_ratings`` times, never ``gap`` days apart or less broken up.

    ``user_id, started_on, ended_on, n_ratings, n_items``.  Rows are reduced to one per
    subscriber and day before days are ordered, so late rows count on their own day.
    """
    days = ratings.where("rated_on is not null").groupBy("user_id", "rated_on").agg(
        F.count("*").alias("n"), F.collect_set("item_id").alias("items"))
    by_day = Window.partitionBy("user_id").orderBy("rated_on")
    opens = F.coalesce(F.datediff("rated_on", F.lag("rated_on").over(by_day)) > gap, F.lit(True))
    started = F.last(F.when(F.col("opens"), F.col("rated_on")), ignorenulls=True).over(by_day)
    sessions = days.withColumn("opens", opens).withColumn("started_on", started).groupBy("user_id", "started_on").agg(
        F.max("rated_on").alias("ended_on"), F.sum("n").alias("n_ratings"),
        F.size(F.array_distinct(F.flatten(F.collect_list("items")))).cast("long").alias("n_items"))
    return sessions.where(F.col("n_ratings") >= min_ratings)


def dense_rating_core(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The largest part of ``ratings`` in which every subscriber and every title keeps at least ``k`` rows.

    Sparse subscribers and titles are removed until none is left.  A round reads the
    rated pairs once and only follows those of ids just removed; what moves between
    rounds is one count per id.
    """
    spark = ratings.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        write_table(df, path)
        return spark.read.parquet(path)

    pairs = ratings.groupBy("user_id", "item_id").agg(F.count("*").alias("n"))
    user, item = F.struct(F.lit("user").alias("side"), F.col("user_id").alias("id")), F.struct(
        F.lit("item").alias("side"), F.col("item_id").alias("id"))
    edges = stored(pairs.select(F.explode(F.array(F.struct(user.alias("end"), item.alias("other")),
                                                  F.struct(item.alias("end"), user.alias("other")))).alias("e"), "n")
                   .select("e.*", "n"), "rated-pairs")
    left = stored(edges.groupBy("end").agg(F.sum("n").alias("n")), "ids-left")
    while not (gone := left.where(F.col("n") < k)).isEmpty():
        lost = edges.join(gone.select("end"), "end").groupBy(F.col("other").alias("end")).agg(F.sum("n").alias("lost"))
        left = stored(left.where(F.col("n") >= k).join(lost, "end", "left").select(
            "end", (F.col("n") - F.coalesce("lost", F.lit(0))).alias("n")), "ids-left")
    keep = lambda side, name: left.where(F.col("end.side") == side).select(F.col("end.id").alias(name))
    return ratings.join(keep("item", "item_id"), "item_id", "left_semi").join(
        keep("user", "user_id"), "user_id", "left_semi").select("user_id", "item_id", "rating", "rated_on")
