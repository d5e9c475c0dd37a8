"""Small hand-built cases for the parsing, splitting, scoring and ranking rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from cinerank.operators import scoring, splits, stats
from cinerank.operators.foldin import fold_in_users
from cinerank.sources import blocks, csv_io

LINES = "file_name string, line_no long, line string"


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(f, i + 1, line) for f, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, LINES)


def ratings_of(parsed):
    return sorted((r.file_name, r.line_no, r.user_id, r.item_id, r.rating, str(r.rated_on))
                  for r in blocks.clean_ratings(parsed).collect())


def test_block_spanning_many_chunks_keeps_its_item(spark):
    body = [f"{u},3,2005-01-0{1 + u % 9}" for u in range(1, 40)]
    df = lines_df(spark, {"d/combined_data_1.txt": ["7:"] + body + ["9:", "5,5,2005-02-02"]})
    for chunk in (2, 3, 5, 1 << 20):
        got = ratings_of(blocks.parse_rating_blocks(df, chunk_lines=chunk))
        assert len(got) == 40
        assert {r[3] for r in got[:-1]} == {7}
        assert got[-1][1] == 42 and got[-1][3] == 9


def test_crlf_blank_lines_and_empty_blocks_parse_like_clean_text(spark):
    # Made-up delivery lines; the second list is deliberately damaged.
    clean = ["7:", "41,4,2004-02-29", "52,1,2003-07-01", "8:", "9:", "63,5,2005-01-15"]
    dirty = ["7:\r", "41,4,2004-02-29\r", "   \r", "52 , 1 , 2003-07-01\r", "\r", "8: \r",
             "9:\r", "63,5,2005-01-15"]
    a = blocks.parse_rating_blocks(lines_df(spark, {"combined_data_1.txt": clean}))
    b = blocks.parse_rating_blocks(lines_df(spark, {"combined_data_1.txt": dirty}))
    key = lambda rows: sorted((r[2], r[3], r[4], r[5]) for r in rows)
    assert key(ratings_of(a)) == key(ratings_of(b))


def test_malformed_lines_and_rows_before_the_first_header_are_quarantined(spark):
    # Made-up, deliberately malformed delivery lines.
    files = {"combined_data_2.txt": ["41,4,2004-02-29", "x:", "7:", "41", "42,6,2005-01-01",
                                     "43,3,2005-02-30", "u44,3,2005-01-01", "45,3,2005-01-01"]}
    parsed = blocks.parse_rating_blocks(lines_df(spark, files))
    q = {(r.line_no, r.reason) for r in blocks.quarantined_lines(parsed).collect()}
    assert q == {(1, "before_header"), (2, "malformed"), (4, "malformed"), (5, "malformed"),
                 (6, "malformed"), (7, "malformed")}
    assert [(r[2], r[3]) for r in ratings_of(parsed)] == [(45, 7)]


def test_each_file_stands_alone(spark):
    files = {"a/combined_data_1.txt": ["7:", "41,4,2004-02-29"],
             "a/combined_data_2.txt": ["52,1,2003-07-01"]}
    parsed = blocks.parse_rating_blocks(lines_df(spark, files))
    assert [r[0] for r in ratings_of(parsed)] == ["a/combined_data_1.txt"]


def test_only_files_named_combined_data_are_scanned(spark):
    files = {"combined_data/notes.txt": ["7:"], "x/combined_data_1.txt": ["7:"],
             "x/manifest.txt": ["files: 1"]}
    kept = blocks.scan_rating_files(lines_df(spark, files)).collect()
    assert {r.file_name for r in kept} == {"x/combined_data_1.txt"}


def test_text_files_get_exact_line_numbers_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="cinerank-text-")
    lines = [f"{i}:" if i % 50 == 0 else f"{i},3,2005-01-01" for i in range(1, 2001)]
    with open(os.path.join(folder, "combined_data_1.txt"), "w", newline="") as f:
        f.write("\r\n".join(lines))
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not ratings\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = blocks.read_text_lines(spark, folder, name_contains="combined_data").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_no = {r.line_no: r.line for r in got}
    assert len(got) == 2000 and sorted(by_no) == list(range(1, 2001))
    assert all(by_no[i].rstrip("\r") == lines[i - 1] for i in range(1, 2001))


def test_request_blocks_keep_positions_and_skip_empty_headers(spark):
    files = {"q_1.txt": ["9:", "5,2005-10-01", "8:", "7:\r", "6,2005-11-02\r", "6,2005-11-02"]}
    got = sorted(tuple(r) for r in blocks.parse_request_blocks(lines_df(spark, files)).collect())
    assert [(r[1], r[2], r[3], r[4]) for r in got] == [(1, 2, 9, 5), (4, 5, 7, 6), (4, 6, 7, 6)]


def test_prediction_files_keep_header_order(spark):
    out = tempfile.mkdtemp(prefix="cinerank-pred-") + "/p"
    rows = [("f.txt", 1, "9:"), ("f.txt", 2, "3.3"), ("f.txt", 3, "7:"), ("f.txt", 4, "2.0"),
            ("f.txt", 5, "9:"), ("f.txt", 6, "4.1")]
    shuffled = spark.createDataFrame([rows[i] for i in (5, 3, 1, 0, 4, 2)], "file_name string, line_no long, value string")
    blocks.write_prediction_blocks(shuffled.repartition(3), out)
    folder = os.path.join(out, "prediction_file=f.txt")
    text = []
    for part in sorted(p for p in os.listdir(folder) if p.startswith("part-")):
        with open(os.path.join(folder, part)) as f:
            text += f.read().splitlines()
    assert text == ["9:", "3.3", "7:", "2.0", "9:", "4.1"]


def test_large_request_files_get_one_prediction_file_each(spark, monkeypatch):
    monkeypatch.setattr(blocks, "LINES_PER_ROW", 7)
    out = tempfile.mkdtemp(prefix="cinerank-pred-") + "/p"
    names = ["a/b c+d%.txt", "a__b c+d%.txt", "é=1/x.txt"]  # two differ only in how a folder is written
    rows = [(name, 3 * i + 1, f"{i % 5}.{i % 10}") for name in names for i in range(500)]
    blocks.write_prediction_blocks(spark.createDataFrame(rows, "file_name string, line_no long, value string").repartition(9), out)
    files = [[f for f in os.listdir(os.path.join(out, d)) if f.startswith("part-")] for d in os.listdir(out) if "=" in d]
    assert [len(f) for f in files] == [1, 1, 1]
    got = blocks.read_prediction_files(spark, out).collect()
    assert sorted((r.file_name, r.line_no, r.line) for r in got) == sorted((n, (i + 2) // 3, v) for n, i, v in rows)


@pytest.mark.parametrize("chunk", [4, 1 << 20])
def test_positions_count_lines_across_chunks(spark, chunk):
    rows = [(f, 3 * i) for f in ("x", "y") for i in range(1, 30)]
    got = blocks.line_positions(spark.createDataFrame(rows, "file_name string, line_no long"), chunk).collect()
    assert sorted((r.file_name, r.line_no, r.position) for r in got) == [(f, n, n // 3) for f, n in rows]


def test_one_decimal_rounds_halves_away_from_zero(spark):
    from cinerank.functions.expressions import one_decimal
    df = spark.createDataFrame([(3.25,), (-3.25,), (2.0,), (4.04,)], "x double")
    assert [r[0] for r in df.select(one_decimal("x")).collect()] == ["3.3", "-3.3", "2.0", "4.0"]


def test_cleaned_csv_round_trip_drops_repeated_headers(spark):
    out = tempfile.mkdtemp(prefix="cinerank-csv-") + "/r"
    df = spark.createDataFrame([(41, 7, 4, dt.date(2005, 1, 1), 2004), (52, 9, 2, None, 2005)],
                               "user_id long, item_id long, rating int, rated_on date, y int")
    csv_io.write_ratings_csv(df.repartition(2, "y"), out, partition_by=["y"])
    back = sorted(tuple(r) for r in csv_io.read_ratings_csv(spark, out).collect())
    assert back == [(41, 7, 4.0), (52, 9, 2.0)]


def test_new_user_ratings_read_headerless_rows(spark):
    folder = tempfile.mkdtemp(prefix="cinerank-new-")
    with open(os.path.join(folder, "new.txt"), "w") as f:
        f.write("0,7,5\n0,9,2\n")
    got = sorted(tuple(r) for r in csv_io.read_user_ratings(spark, folder).collect())
    assert got == [(0, 7, 5), (0, 9, 2)]


def test_preview_takes_the_first_rows_in_the_given_order(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "x int")
    assert [r.x for r in stats.preview(df, 2, ["x"]).collect()] == [1, 2]


def test_header_rows_are_all_dropped(spark):
    df = spark.createDataFrame([("h",), ("1",), ("h",), ("2",)], "value string")
    assert csv_io.drop_header_rows(df, "h").count() == 2


def test_catalog_text_keeps_commas_and_reads_latin1(spark):
    folder = tempfile.mkdtemp(prefix="cinerank-cat-")
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("1,1999,Salt, Smoke, and Rain\n")
    with open(os.path.join(folder, "b.txt"), "wb") as f:
        f.write("2,NULL,Café\n".encode("latin-1"))
    a = csv_io.read_catalog_text(spark, os.path.join(folder, "a.txt")).collect()
    assert [tuple(r) for r in a] == [(1, 1999, "Salt, Smoke, and Rain")]
    b = csv_io.read_catalog_text(spark, os.path.join(folder, "b.txt"), encoding="ISO-8859-1").collect()
    assert [tuple(r) for r in b] == [(2, None, "Café")]


def test_splits_do_not_depend_on_partitioning(spark):
    rows = [(u, i, 3) for u in range(60) for i in range(7)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating int")
    a = {tuple(r) for r in splits.split_three_way(df.repartition(2)).collect()}
    b = {tuple(r) for r in splits.split_three_way(df.repartition(7)).collect()}
    assert a == b and {r[3] for r in a} == {"train", "validation", "test"}


def model_of(spark, users, items):
    return scoring.FactorModel(
        len(next(iter(users.values()))),
        spark.createDataFrame(list(users.items()), "user_id long, features array<float>"),
        spark.createDataFrame(list(items.items()), "item_id long, features array<float>"))


def test_predict_one_is_the_dot_product(spark):
    m = model_of(spark, {0: [2.0, 1.0]}, {500: [2.0, 1.5]})
    assert [tuple(r) for r in scoring.predict_one(m, 0, 500).collect()] == [(0, 500, 5.5)]
    assert scoring.predict_one(m, 1, 500).count() == 0


def test_cold_requests_drop_from_pairs_but_stay_in_requests(spark):
    m = model_of(spark, {1: [1.0, 0.0], 2: [0.0, 1.0]}, {7: [2.0, 3.0]})
    req = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "user_id long, item_id long")
    assert scoring.predict_pairs(m, req).count() == 2
    kept = sorted(tuple(r) for r in scoring.predict_pairs(m, req, cold="keep").collect())
    assert kept == [(1, 7, 2.0), (2, 7, 3.0), (3, 7, None)]


def test_support_floor_is_inclusive(spark):
    rows = [(u, item, 3) for item, n in ((1, 24), (2, 25), (3, 26)) for u in range(n)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating int")
    kept = stats.filter_min_support(stats.item_rating_counts(df), 25)
    assert sorted(r.item_id for r in kept.collect()) == [2, 3]


def test_append_keeps_rows_present_on_both_sides(spark):
    a = spark.createDataFrame([(1, 7, 4, dt.date(2005, 1, 1))], "user_id long, item_id long, rating int, rated_on date")
    b = spark.createDataFrame([(1, 7, 4)], "user_id long, item_id long, rating int")
    assert stats.append_ratings(a, b).count() == 2


def test_fold_in_solves_the_regularised_normal_equations(spark):
    items = {1: [1.0, 0.5], 2: [0.25, 2.0], 3: [1.5, -1.0]}
    ratings = spark.createDataFrame([(9, 1, 5), (9, 2, 3), (9, 2, 3), (9, 3, 1)],
                                    "user_id long, item_id long, rating int")
    item_df = spark.createDataFrame(list(items.items()), "item_id long, features array<float>")
    row = fold_in_users(ratings, item_df, 0.1).first()
    v = np.array([items[1], items[2], items[2], items[3]])
    r = np.array([5, 3, 3, 1.0])
    want = np.linalg.solve(v.T @ v + 0.1 * 4 * np.eye(2), v.T @ r)
    assert row["n"] == 4 and np.allclose(row["features"], want)


def test_line_ending_in_two_carriage_returns_is_malformed(spark):
    # made-up delivery lines; the second has one carriage return too many
    files = {"combined_data_1.txt": ["7:", "5,4,2005-01-02\r\r", "6,3,2005-01-02\r"]}
    parsed = blocks.parse_rating_blocks(lines_df(spark, files))
    assert [r.user_id for r in blocks.clean_ratings(parsed).collect()] == [6]
    assert [r.line_no for r in blocks.quarantined_lines(parsed).collect()] == [2]


def test_finding_the_part_of_a_rating_hashes_it_once(spark):
    assert str(splits.split_column((6, 2, 2), ("train", "validation", "test"))).count("md5(") == 1
