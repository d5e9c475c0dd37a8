"""URL filtering: host and path rules first, then a learned verdict.

URLs that no rule decides are judged by a logistic regression on hashed character
n-grams of host and path, fitted on a small table of labelled URLs.  Parsing,
rules, n-grams and scoring are all DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.sources.tables import read_table

#: (verdict, host and path): the host covers its subdomains, the path is a prefix.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))

#: Made-up labelled URLs, as host words: kinds of site to block, and ordinary ones.
BLOCKED_WORDS = ("casino", "poker-online", "bet-win", "slots-jackpot", "lottery-winner", "cheap-pills", "viagra-shop",
                 "buy-cialis", "diet-pills", "pharmacy-discount", "payday-loans", "fast-cash", "easy-money",
                 "free-bitcoin", "crypto-double", "replica-watches", "cheap-handbags", "xxx-videos", "porn-tube",
                 "sex-chat", "adult-cams", "hot-singles", "warez-download", "crack-serial", "free-iphone",
                 "click-here-win", "seo-backlinks", "casino-bonus", "pills-online", "win-prizes",
                 "online-casino", "casino-games", "sports-betting", "adult-dating")
ALLOWED_WORDS = ("news", "weather", "library", "university", "museum", "recipes", "gardening", "history", "science",
                 "travel-notes", "city-council", "open-data", "music-review", "film-archive", "bookshop", "chess-club",
                 "school", "hospital", "railway", "astronomy", "photography", "cycling", "birdwatch", "poetry",
                 "software-docs", "mathematics", "theatre", "radio", "kitchen", "architecture", "orchestra", "elections",
                 "transport", "literature", "football", "botany", "translation", "harbour", "neighbours", "research", "english", "british",
                 "fish-market", "publishers")

GRAM = 4
BUCKETS = 1 << 12
LABELLED_ROWS = 5_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), CAPITALS, CAPITALS.lower())
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``struct(verdict, rule)``, or null."""
    choice = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, prefix = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + prefix)
        choice = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(choice)
    return choice


def example_urls(spark: SparkSession) -> DataFrame:
    """The labelled words as ``host, path, label``.

    All words get the same subdomains, endings and paths, so only the words tell
    the labels apart.  Ordinary sites count three times, as they are the rule.
    """
    frames = (("", "com", "/en/1207"), ("www.", "net", "/fr/346/"), ("blog.", "org", "/de/58.html"), ("m.", "com", "/es/9"))
    rows = [(f"{sub}{word}.example.{end}", path, label)
            for label, listed in ((1, BLOCKED_WORDS), (0, ALLOWED_WORDS * 3)) for word in listed
            for sub, end, path in frames]
    return spark.createDataFrame(rows, "host string, path string, label int")


def _grams(host: Column, path: Column) -> Column:
    marked = F.concat(F.lit("^"), host, path, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - (GRAM - 1), F.lit(1))),
                       lambda i: F.substr(marked, i, F.lit(GRAM)))


def _hashed() -> HashingTF:
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="__grams", outputCol="__features")


def train_url_model(labelled: DataFrame, max_rows: int = LABELLED_ROWS) -> PipelineModel | None:
    """Fit on at most ``max_rows`` rows of ``host, path, label`` (1 block, 0 allow).

    Rows are chosen by a hash of the URL.  Without rows of both labels there is
    nothing to learn and the result is None.
    """
    rows = labelled.orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(max_rows)
    rows = rows.select(_grams(F.col("host"), F.col("path")).alias("__grams"), F.col("label").cast("double"))
    rows = rows.repartition(1).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        fit = LogisticRegression(featuresCol="__features", labelCol="label", regParam=0.0003, maxIter=50)
        hashed = _hashed()
        return PipelineModel([hashed, fit.fit(hashed.transform(rows))])
    finally:
        rows.unpersist()


def block_probability(urls: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``block_score``, the probability of a block, to rows with ``host`` and ``path``."""
    if model is None:
        return urls.withColumn("block_score", F.lit(0.0))
    scored = model.transform(urls.withColumn("__grams", _grams(F.col("host"), F.col("path"))))
    return scored.withColumn("block_score", vector_to_array("probability")[1]).drop(
        "__grams", "__features", "rawPrediction", "probability", "prediction")


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add ``host, path, rule, block_score, verdict`` to rows with ``url``.

    ``labelled`` has ``host, path, label`` (1 block, 0 allow).
    """
    host, path = host_and_path(F.col("url"))
    parsed = urls.withColumn("host", host).withColumn("path", path)
    parsed = parsed.withColumn("__match", matching_rule(F.col("host"), F.col("path"), rules))
    scored = block_probability(parsed, train_url_model(labelled))
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.withColumn("rule", F.col("__match.rule")).withColumn(
        "verdict", F.coalesce("__match.verdict", learned)).drop("__match")


def url_verdicts(spark: SparkSession, data_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """Judge every URL of ``pages``, as learned from ``labelled`` (``host, path, label``) or the example URLs."""
    labelled = example_urls(spark) if labelled is None else labelled
    judged = judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), labelled)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")
