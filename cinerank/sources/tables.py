"""Readers for the project tables stored as Parquet, one folder or file per table.

Each reader selects the declared columns by name, so Parquet column pruning and
filter pushdown apply to every job built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.expressions import valid_rating


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog: ``item_id, year_text, title`` exactly as delivered."""
    return read_table(spark, data_dir, "movie_titles").select(
        F.col("item_id").cast("bigint"), F.col("year_text").cast("string"),
        F.col("title").cast("string"))


def movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rating rows, dirty ones included: ``user_id, item_id, rating, rated_on, loaded_at``."""
    return read_table(spark, data_dir, "movie_ratings").select(
        F.col("user_id").cast("bigint"), F.col("item_id").cast("bigint"),
        F.col("rating").cast("int"), F.col("rated_on").cast("date"),
        F.col("loaded_at").cast("timestamp"))


def usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows with whole stars 1 to 5; repeats kept.  The filter reaches the scan."""
    return movie_ratings(spark, data_dir).where(valid_rating("rating"))


def rating_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating deliveries, one row per text line: ``file_name, line_no, line``."""
    return read_table(spark, data_dir, "rating_dump_lines").select(
        F.col("file_name").cast("string"), F.col("line_no").cast("bigint"),
        F.col("line").cast("string"))


def later_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating deliveries of later months, one row per text line: ``file_name, line_no, line``."""
    return read_table(spark, data_dir, "later_dump_lines").select(
        F.col("file_name").cast("string"), F.col("line_no").cast("bigint"), F.col("line").cast("string"))


def request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw prediction requests, one row per text line: ``file_name, line_no, line``."""
    return read_table(spark, data_dir, "request_lines").select(
        F.col("file_name").cast("string"), F.col("line_no").cast("bigint"),
        F.col("line").cast("string"))


def new_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of the subscribers to be served: ``user_id, item_id, rating``."""
    return read_table(spark, data_dir, "new_user_ratings").select(
        F.col("user_id").cast("bigint"), F.col("item_id").cast("bigint"),
        F.col("rating").cast("int"))


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved model, subscriber side: ``user_id, features``."""
    return read_table(spark, data_dir, "user_vectors").select(
        F.col("user_id").cast("bigint"), F.col("features"))


def new_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved model, side of the subscribers to be served: ``user_id, features``."""
    return read_table(spark, data_dir, "new_user_vectors").select(
        F.col("user_id").cast("bigint"), F.col("features"))


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved model, title side: ``item_id, features``."""
    return read_table(spark, data_dir, "item_vectors").select(
        F.col("item_id").cast("bigint"), F.col("features"))
