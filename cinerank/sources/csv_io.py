"""CSV and plain-text readers and writers of ratings, catalogs and new-user ratings.

Columns are bound by header name or by a declared order, never inferred.  Under
ANSI mode a value that cannot be cast fails the job instead of silently
turning into null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import schemas

# Header line of the cleaner's CSV output, and the ratings column each name binds to.
CLEANED_HEADER = "movie_id,customer_id,rating"
HEADER_COLUMNS = {"movie_id": "item_id", "customer_id": "user_id", "rating": "rating"}


def write_ratings_csv(ratings: DataFrame, path: str, partition_by: list | None = None) -> None:
    """Write ratings as CSV with columns ``movie_id,customer_id,rating``, replacing
    earlier output.  Every part file starts with the header line."""
    out = ratings.select(F.col("item_id").alias("movie_id"), F.col("user_id").alias("customer_id"),
                         F.col("rating"), *(partition_by or []))
    writer = out.write.mode("overwrite").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def drop_header_rows(lines: DataFrame, header: str, col: str = "value") -> DataFrame:
    """Remove every line equal to ``header``, wherever it occurs (once per input file)."""
    return lines.where(F.col(col) != F.lit(header))


def read_ratings_csv(spark: SparkSession, path: str, header: str = CLEANED_HEADER) -> DataFrame:
    """Typed ratings ``user_id, item_id, rating DOUBLE`` from CSV text under ``path``.

    Fields are bound by the names in ``header``; every copy of the header line is
    dropped, so files concatenated or written in parts read back cleanly.
    """
    names = [n.strip() for n in header.split(",")]
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
             .text(path))
    lines = drop_header_rows(lines, header).where(F.length(F.trim("value")) > 0)
    fields = F.split(F.regexp_replace("value", "\r$", ""), ",")
    pos = {name: i for i, name in enumerate(names)}
    return lines.select(
        F.trim(fields[pos["customer_id"]]).cast("bigint").alias("user_id"),
        F.trim(fields[pos["movie_id"]]).cast("bigint").alias("item_id"),
        F.trim(fields[pos["rating"]]).cast("double").alias("rating"))


def read_catalog_text(spark: SparkSession, path: str, header: bool = False,
                      encoding: str = "UTF-8") -> DataFrame:
    """Catalog ``item_id, release_year, title`` from ``id,year,title`` lines.

    Only the first two commas split fields, so a title keeps its commas.  A year
    that is not a number (``NULL``) becomes null.  ``encoding`` names the file's
    character set; the raw bytes are decoded with it.
    """
    lines = spark.read.text(path)
    text = (F.col("value") if encoding.upper() in ("UTF-8", "UTF8")
            else F.decode(F.col("value").cast("binary"), encoding))
    lines = lines.select(F.regexp_replace(text, "\r$", "").alias("value"))
    if header:
        first = lines.first()
        if first is not None:
            lines = drop_header_rows(lines, first["value"])
    parts = F.split(F.col("value"), ",", 3)
    return lines.where(F.length("value") > 0).select(
        F.trim(parts[0]).cast("bigint").alias("item_id"),
        F.trim(parts[1]).try_cast("int").alias("release_year"),
        parts[2].alias("title"))


def read_user_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``user,item,rating`` rows of subscribers to be served."""
    return spark.read.schema(schemas.NEW_USER_RATINGS).option("mode", "FAILFAST").csv(path)
