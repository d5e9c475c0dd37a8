"""Block-structured text deliveries: rating dumps and prediction requests.

A delivery file is a sequence of blocks: a header line ``ITEM:`` followed by
lines that belong to that item (``USER,STARS,DATE`` ratings, or ``USER,DATE``
requests).  Lines arrive as rows ``file_name, line_no, line``.

A line's item sits on an earlier line, possibly far away.  The fill works in two
levels so that no file is ever handled by a single task:

1. lines are cut into chunks of ``chunk_lines`` consecutive line numbers and the
   latest header is carried forward inside each (file, chunk) with a window;
2. each chunk is reduced to its last header; a window over this small table
   (one row per chunk) gives every chunk the latest header before it, which is
   joined back to lines that saw no header in their own chunk.

The result depends only on ``(file_name, line_no)``, never on how files were
split into partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.session import work_dir
from cinerank.sources.sinks import write_table

# Lines per chunk of the two-level forward fill.  Each (file, chunk) window is one
# task's work; the carry table has one row per chunk.
DEFAULT_CHUNK_LINES = 1 << 20

# Prediction lines joined into one row before a file's only writer takes them.
LINES_PER_ROW = 10_000

# Line grammar.  Blanks are spaces or tabs and may surround every field.
_B = "[ \\t]*"
HEADER_RE = f"^{_B}([0-9]+){_B}:{_B}\\z"
RATING_RE = f"^{_B}([0-9]+){_B},{_B}([1-5]){_B},{_B}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}){_B}\\z"
REQUEST_RE = f"^{_B}([0-9]+){_B},{_B}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}){_B}\\z"
BLANK_RE = f"^{_B}\\z"

# Text a rating delivery's file name (its last path segment) must contain.
RATING_FILE_MARK = "combined_data"


def strip_cr(line: str = "line"):
    """The line without one trailing carriage return."""
    c = F.col(line)
    return F.when(c.endswith("\r"), F.expr(f"substring({line}, 1, length({line}) - 1)")).otherwise(c)


def file_base_name(file_name: str = "file_name"):
    """Last path segment of a file name."""
    return F.substring_index(F.col(file_name), "/", -1)


def scan_rating_files(lines: DataFrame, mark: str = RATING_FILE_MARK) -> DataFrame:
    """Lines of files whose own name (not folder) contains ``mark``; rows unchanged."""
    return lines.where(file_base_name("file_name").contains(mark))


def read_text_lines(spark: SparkSession, root: str, glob: str | None = None,
                    name_contains: str | None = None, recursive: bool = True) -> DataFrame:
    """Read text files under ``root`` as ``file_name, line_no, line`` rows.

    Lines are split on LF only, so a CRLF file keeps its CR for the parsers to
    drop.  The files are read once, into a table of lines with ids that count up
    within a file split.  In that table each split is reduced to its first id and
    its line count; a window over these few rows gives each split its starting line.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(root).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"))
    if name_contains:
        raw = raw.where(file_base_name("file_name").contains(name_contains))
    path = work_dir(spark, "text-lines")
    write_table(raw.withColumn("rid", F.monotonically_increasing_id()), path)
    raw = spark.read.parquet(path)
    splits = raw.groupBy("file_name", "block_start").agg(
        F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0)))
    numbered = raw.join(splits.select("file_name", "block_start", "first_rid", "offset"),
                        ["file_name", "block_start"])
    return numbered.select(
        "file_name",
        (F.col("offset") + F.col("rid") - F.col("first_rid") + 1).cast("bigint").alias("line_no"),
        "line")


def _decoded(text):
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def read_deliveries(spark: SparkSession, root: str, name_contains: str | None = RATING_FILE_MARK) -> DataFrame:
    """Lines of the rating files below ``root`` (of all files without ``name_contains``);
    ``file_name`` is the path below it."""
    lines = read_text_lines(spark, root, name_contains=name_contains)
    folder = root.rstrip("/").split("://")[-1].removeprefix("file:") + "/"
    decoded = _decoded(F.col("file_name"))
    return lines.withColumn("file_name", F.substring(
        decoded, F.instr(decoded, folder) + F.lit(len(folder)), F.length(decoded)))


def line_positions(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Add ``position``: a line's place from 1 among its file's rows in ``lines``, by ``line_no``.

    Counted within chunks of line numbers, plus the rows of earlier chunks.
    """
    chunked = lines.withColumn("chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("bigint"))
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunked.groupBy("file_name", "chunk").agg(F.count("*").alias("n")).select(
        "file_name", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"))
    here = F.row_number().over(Window.partitionBy("file_name", "chunk").orderBy("line_no"))
    return chunked.withColumn("here", here).join(before, ["file_name", "chunk"]).withColumn(
        "position", F.col("here") + F.col("n_before")).drop("chunk", "here", "n_before")


def _classify(lines: DataFrame, body_re: str) -> DataFrame:
    """Add ``text`` (CR dropped), ``is_blank``, ``hdr_item`` (item of a header line)."""
    text = strip_cr("line")
    hdr = F.when(F.col("text").rlike(HEADER_RE),
                 F.regexp_extract("text", HEADER_RE, 1).try_cast("bigint"))
    return (lines.withColumn("text", text)
            .withColumn("is_blank", F.col("text").rlike(BLANK_RE))
            .withColumn("hdr_item", hdr))


def attach_block_header(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Add ``cur`` = struct(line_no, item) of the latest header at or before each line
    in the same file (null before the file's first header).

    ``lines`` must carry ``file_name, line_no, hdr_item`` (null unless a header).
    """
    chunk = F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("bigint")
    marked = lines.withColumn("chunk", chunk).withColumn(
        "hdr", F.when(F.col("hdr_item").isNotNull(),
                      F.struct(F.col("line_no").alias("line_no"), F.col("hdr_item").alias("item"))))
    local_w = (Window.partitionBy("file_name", "chunk").orderBy("line_no")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = marked.withColumn("local", F.last("hdr", ignorenulls=True).over(local_w))
    per_chunk = marked.groupBy("file_name", "chunk").agg(F.max("hdr").alias("last_hdr"))
    carry_w = (Window.partitionBy("file_name").orderBy("chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_chunk.select(
        "file_name", "chunk", F.last("last_hdr", ignorenulls=True).over(carry_w).alias("carry"))
    joined = local.join(carry, ["file_name", "chunk"], "left")
    return (joined.withColumn("cur", F.coalesce("local", "carry"))
            .drop("chunk", "hdr", "local", "carry"))


def parse_rating_blocks(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Classify every non-blank line of rating delivery files.

    Returns ``file_name, line_no, line, kind, user_id, item_id, rating, rated_on``
    where ``kind`` is header, rating, before_header (a well-formed rating line
    before the file's first header) or malformed.  Only rating rows carry values.
    Each file stands alone; blank lines and one trailing CR are ignored.
    """
    c = _classify(lines, RATING_RE)
    c = c.where(~F.col("is_blank"))
    user = F.regexp_extract("text", RATING_RE, 1).try_cast("bigint")
    stars = F.regexp_extract("text", RATING_RE, 2).try_cast("int")
    day = F.try_to_date(F.regexp_extract("text", RATING_RE, 3), "yyyy-MM-dd")
    well_formed = F.col("text").rlike(RATING_RE) & user.isNotNull() & day.isNotNull()
    c = (c.withColumn("r_user", F.when(well_formed, user))
         .withColumn("r_stars", F.when(well_formed, stars))
         .withColumn("r_day", F.when(well_formed, day)))
    filled = attach_block_header(c, chunk_lines)
    is_hdr = F.col("hdr_item").isNotNull()
    is_rating = F.col("r_user").isNotNull()
    kind = (F.when(is_hdr, F.lit("header"))
            .when(is_rating & F.col("cur").isNotNull(), F.lit("rating"))
            .when(is_rating, F.lit("before_header"))
            .otherwise(F.lit("malformed")))
    ok = kind == "rating"
    return filled.select(
        "file_name", "line_no", "line", kind.alias("kind"),
        F.when(ok, F.col("r_user")).alias("user_id"),
        F.when(ok, F.col("cur.item")).alias("item_id"),
        F.when(ok, F.col("r_stars")).alias("rating"),
        F.when(ok, F.col("r_day")).alias("rated_on"))


def clean_ratings(parsed: DataFrame) -> DataFrame:
    """Well-formed ratings: ``file_name, line_no, user_id, item_id, rating, rated_on``."""
    return parsed.where(F.col("kind") == "rating").select(
        "file_name", "line_no", "user_id", "item_id", "rating", "rated_on")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that cannot become ratings: ``file_name, line_no, line, reason``."""
    return parsed.where(F.col("kind").isin("before_header", "malformed")).select(
        "file_name", "line_no", "line",
        F.when(F.col("kind") == "before_header", F.lit("before_header"))
        .otherwise(F.lit("malformed")).alias("reason"))


def parse_request_blocks(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES,
                         keep_malformed: bool = False) -> DataFrame:
    """Flatten request files into one row per request line:
    ``file_name, header_line_no, line_no, item_id, user_id, requested_on``.

    A header sets the current item and its line; a header without requests gives
    no row.  Lines that are neither a header nor ``USER,DATE`` (or that come
    before the first header) are left out, or returned with ``kind`` when
    ``keep_malformed`` is set.
    """
    c = _classify(lines, REQUEST_RE).where(~F.col("is_blank"))
    user = F.regexp_extract("text", REQUEST_RE, 1).try_cast("bigint")
    day = F.try_to_date(F.regexp_extract("text", REQUEST_RE, 2), "yyyy-MM-dd")
    well_formed = F.col("text").rlike(REQUEST_RE) & user.isNotNull() & day.isNotNull()
    c = c.withColumn("q_user", F.when(well_formed, user)).withColumn(
        "q_day", F.when(well_formed, day))
    filled = attach_block_header(c, chunk_lines)
    is_req = F.col("q_user").isNotNull() & F.col("cur").isNotNull() & F.col("hdr_item").isNull()
    out = filled.withColumn(
        "kind", F.when(F.col("hdr_item").isNotNull(), F.lit("header"))
        .when(is_req, F.lit("request")).otherwise(F.lit("malformed")))
    cols = ["file_name", F.col("cur.line_no").alias("header_line_no"), "line_no",
            F.col("cur.item").alias("item_id"), F.col("q_user").alias("user_id"),
            F.col("q_day").alias("requested_on")]
    if keep_malformed:
        return out.where(F.col("kind") != "header").select(*cols, "kind", "line")
    return out.where(F.col("kind") == "request").select(*cols)


def dump_file_summary(lines: DataFrame) -> DataFrame:
    """Per delivered file (any name): line counts by kind.

    ``file_name, n_lines, n_blank, n_headers, n_ratings, n_other, n_items, n_crlf``.
    A rating counts only after the file's first header, which needs just the
    first header line per file, not a full forward fill.
    """
    c = _classify(lines, RATING_RE)
    user = F.regexp_extract("text", RATING_RE, 1).try_cast("bigint")
    day = F.try_to_date(F.regexp_extract("text", RATING_RE, 3), "yyyy-MM-dd")
    is_rating = F.col("text").rlike(RATING_RE) & user.isNotNull() & day.isNotNull()
    c = c.withColumn("is_rating", ~F.col("is_blank") & is_rating)
    is_hdr = F.col("hdr_item").isNotNull()
    per_file = c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_blank")).alias("n_blank"),
        F.count_if(is_hdr).alias("n_headers"),
        F.countDistinct("hdr_item").alias("n_items"),
        F.count_if(F.col("line").endswith("\r")).alias("n_crlf"),
        F.count_if(F.col("is_rating")).alias("n_rating_lines"),
        F.min(F.when(is_hdr, F.col("line_no"))).alias("first_hdr"))
    early = (c.where("is_rating").select("file_name", "line_no")
             .join(per_file.select("file_name", "first_hdr"), "file_name")
             .where(F.col("first_hdr").isNull() | (F.col("line_no") < F.col("first_hdr")))
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_early")))
    out = per_file.join(early, "file_name", "left").withColumn(
        "n_ratings", F.col("n_rating_lines") - F.coalesce(F.col("n_early"), F.lit(0)))
    return out.select(
        "file_name", "n_lines", "n_blank", "n_headers", "n_ratings",
        (F.col("n_lines") - F.col("n_blank") - F.col("n_headers") - F.col("n_ratings"))
        .alias("n_other"), "n_items", "n_crlf")


def write_prediction_blocks(scored_lines: DataFrame, path: str, replace_all: bool = True) -> None:
    """Write one text file per request file, lines in source order.

    ``scored_lines`` holds ``file_name, line_no, value``.  Lines are first joined, in
    order and in parallel, into rows of up to ``LINES_PER_ROW``; a file's rows then go to
    the one task that writes it.  The file lies in a folder ``prediction_file=NAME``, NAME
    being the request file's with special characters escaped.  Writing the same input again
    replaces the output: all of it, or without ``replace_all`` only the files being written.
    """
    chunk = F.floor(F.col("line_no") / LINES_PER_ROW)
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("line_no", "value"))), lambda x: x["value"])
    rows = scored_lines.groupBy(F.col("file_name").alias("prediction_file"), chunk.alias("chunk")).agg(
        F.array_join(in_order, "\n").alias("value"))
    (rows.repartition("prediction_file").sortWithinPartitions("prediction_file", "chunk")
     .select("prediction_file", "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "static" if replace_all else "dynamic")
     .option("lineSep", "\n").partitionBy("prediction_file").text(path))


def read_prediction_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of written prediction files: ``file_name`` of the request file, ``line_no``, ``line``."""
    lines = read_text_lines(spark, path)
    folder = F.regexp_extract("file_name", "prediction_file=([^/]*)/[^/]*$", 1)
    return lines.withColumn("file_name", _decoded(_decoded(folder)))
