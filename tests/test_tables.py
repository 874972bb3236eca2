"""Keyed merges, versioned tables, uploads, CSV files and streams."""

import datetime as dt
import os

from pyspark.sql import functions as F

from roamlens.plans import merges
from roamlens.sources import csv_files
from roamlens.sources.uploads import parse_upload_lines
from roamlens.streaming import feed as streams

FEED_SCHEMA = "user_id long, dest_id long, rating double, rated_at timestamp, received_at timestamp, source string"


def _ts(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


def _feed(spark):
    rows = [
        (1, 10, 3.0, _ts(1), _ts(1, 1), "web"),
        (1, 10, 3.0, _ts(1), _ts(1, 1), "web"),  # exact repeat
        (1, 10, 4.0, _ts(3), _ts(3, 2), "app"),  # re-rating wins
        (1, 10, 1.0, _ts(2), _ts(5, 2), "app"),  # late row, older rating time: loses
        (2, 10, 2.0, None, _ts(1, 3), "web"),  # no rating time: oldest
        (2, 10, 2.5, _ts(1), _ts(2, 3), None),
        (3, 11, 9.0, _ts(2), _ts(2, 5), "web"),  # unusable
        (None, 11, 3.0, _ts(2), _ts(2, 5), "web"),
        (3, 11, 4.5, _ts(4), _ts(4, 5), " Web "),
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_upsert_in_steps_equals_one_pass_and_reruns_change_nothing(spark, scratch):
    feed = _feed(spark)
    stepwise = os.path.join(scratch, "steps")
    for _ in range(6):
        merges.upsert_ratings(spark, feed, stepwise, max_days=1, max_segments=3)
    once = merges.upsert_ratings(spark, feed, os.path.join(scratch, "once"))
    again = merges.upsert_ratings(spark, feed, stepwise)
    rows = sorted(tuple(r) for r in again.collect())
    assert rows == sorted(tuple(r) for r in once.collect())
    assert [(r[0], r[1], r[2]) for r in rows] == [(1, 10, 4.0), (2, 10, 2.5), (3, 11, 4.5)]


def test_incremental_stats_equal_recomputation(spark, scratch):
    feed = _feed(spark)
    root = os.path.join(scratch, "stats")
    for _ in range(3):
        merges.incremental_destination_stats(spark, feed, root, max_days=1, max_segments=2)
    final = merges.incremental_destination_stats(spark, feed, root)
    final = merges.incremental_destination_stats(spark, feed, root)
    assert sorted(tuple(r) for r in final.collect()) == sorted(
        tuple(r) for r in merges.recompute_destination_stats(feed).collect()
    )


def test_upload_lines_are_parsed_or_quarantined(spark):
    # Made-up upload lines covering the accepted and rejected shapes.
    lines = [
        "﻿userId, destId ,Rating\r", "1,2,3.5", ' "3" , "4" , "4.0" ', "", "  ", "5,6,3,5", "7;8;2.0",
        "9,10,N/A", "11,12,5.5", "13,14,2.55", "15,16,", "-1,2,3.0", "99999999999999999999,1,2.0",
        "17,18,4.", "19,20,1.0,", "21,22,2.0\r", "USERID,DESTID,RATING",
    ]
    df = spark.createDataFrame(
        [("f.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string"
    )
    parsed = parse_upload_lines(df)
    accepted = sorted((r["line_no"], r["user_id"], r["dest_id"], r["rating"]) for r in parsed.accepted.collect())
    assert accepted == [(2, 1, 2, 3.5), (3, 3, 4, 4.0), (16, 21, 22, 2.0)]
    rejected = {r["line_no"]: r["reason"] for r in parsed.rejected.collect()}
    assert set(rejected) == {6, 7, 8, 9, 10, 11, 12, 13, 14, 15}
    assert rejected[9] == "rating_out_of_range" and rejected[10] == "rating_off_grid"


def test_catalogue_csv_round_trip_keeps_text_exactly(spark, scratch):
    # Made-up names with commas, quotes, outer spaces, decomposed accents and a null.
    names = [(1, 'The "Old" Port, Ardmere'), (2, "  Lake Ivo "), (3, "Café Hill"), (4, None), (5, "Plain")]
    df = spark.createDataFrame(names, "dest_id long, name string")
    path = os.path.join(scratch, "dest")
    csv_files.write_destinations_csv(df, path)
    back = sorted(tuple(r) for r in csv_files.read_destinations_csv(spark, path).collect())
    assert back == sorted(names, key=lambda r: r[0])
    lines = [r["line"] for r in csv_files.numbered_catalogue_lines(spark, path).orderBy("position").collect()]
    assert lines == ['1,"The ""Old"" Port, Ardmere"', "2,  Lake Ivo ", "3,Café Hill", "4,", "5,Plain"]


def test_ratings_csv_round_trip_and_bad_lines(spark, scratch):
    rows = [(1, 2, 3.47), (None, 3, float("nan")), (4, None, None), (5, 6, -1.0)]
    df = spark.createDataFrame(rows, "user_id long, dest_id long, rating double")
    path = os.path.join(scratch, "ratings")
    csv_files.write_ratings_csv(df, path)
    result = csv_files.read_ratings_csv(spark, path)
    back = sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in result.rows.collect()),
                  key=str)
    assert back == sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows), key=str)
    assert result.bad_line_count() == 0
    with open(os.path.join(path, "extra.csv"), "w") as f:
        f.write("userId,destId,rating\nx,1,2.0\n7,8,9.0\n")
    result = csv_files.read_ratings_csv(spark, path)
    assert result.bad_line_count() == 1
    lines = {r["line"] for r in csv_files.written_data_lines(spark, path, csv_files.RATINGS_HEADER).collect()}
    assert {"1,2,3.47", ",3,NaN", "4,,", "5,6,-1.0"} <= lines


def test_stream_restart_gives_the_same_tables(spark, scratch):
    feed = _feed(spark)
    src = os.path.join(scratch, "landing")
    # The feed lands as one file per received day, in order.
    days = sorted({r[0] for r in feed.select(F.to_date("received_at")).collect()})
    for i, day in enumerate(days):
        feed.filter(F.to_date("received_at") == F.lit(day)).coalesce(1).write.parquet(f"{src}/part{i:03d}")
    landing = os.path.join(scratch, "flat")
    os.makedirs(landing)
    for i in range(len(days)):
        part = [f for f in os.listdir(f"{src}/part{i:03d}") if f.endswith(".parquet")][0]
        os.link(f"{src}/part{i:03d}/{part}", f"{landing}/{i:03d}.parquet")
    settings = streams.StreamSettings(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), max_files_per_trigger=2)
    streams.stream_clean_ratings(spark, landing, settings)
    streams.stream_clean_ratings(spark, landing, settings)  # restart: nothing new, nothing twice
    clean = sorted(tuple(r) for r in streams.clean_table(spark, settings).collect())
    expected = sorted({tuple(r) for r in feed.collect() if r[0] is not None and r[2] is not None and 1 <= r[2] <= 5})
    assert clean == expected
    reasons = sorted(r["reason"] for r in streams.quarantine_table(spark, settings).collect())
    assert reasons == ["null_user", "out_of_range"]
    stats = streams.StreamSettings(os.path.join(scratch, "out2"), os.path.join(scratch, "ckpt2"), max_files_per_trigger=1)
    streams.stream_destination_stats(spark, landing, stats)
    got = {r["dest_id"]: (r["num_ratings"], r["avg_rating"]) for r in streams.destination_stats_table(spark, stats).collect()}
    assert got == {10: (5, 2.5), 11: (1, 4.5)}


def test_reingesting_uploads_adds_nothing(spark, scratch):
    from roamlens.plans.ingest import ingest_uploads

    # Made-up upload lines: one header, two good lines, one bad line.
    lines = spark.createDataFrame(
        [("a.csv", 1, "userId,destId,rating"), ("a.csv", 2, "1,2,3.5"), ("a.csv", 3, "1,2,3.5"), ("a.csv", 4, "x,1,2")],
        "file_name string, line_no int, line string",
    )
    store, quarantine = os.path.join(scratch, "store"), os.path.join(scratch, "quarantine")
    first = ingest_uploads(spark, lines, store, quarantine)
    assert (first.accepted.count(), first.rejected.count()) == (2, 1)
    again = ingest_uploads(spark, lines, store, quarantine)
    assert (again.accepted.count(), again.rejected.count()) == (2, 1)
    # Another file, with a name that folders could not hold as it is, beside a grown old one.
    more = [("b/ü=1.csv", 1, "7,8,4.0"), ("a.csv", 3, "1,2,3.5"), ("a.csv", 5, "1,3,2.0")]
    grown = ingest_uploads(spark, spark.createDataFrame(more, lines.schema), store, quarantine)
    keys = sorted((r.file_name, r.line_no) for r in grown.accepted.collect())
    assert keys == [("a.csv", 2), ("a.csv", 3), ("a.csv", 5), ("b/ü=1.csv", 1)]
    assert grown.rejected.count() == 1


def test_uploads_without_rejected_lines(spark, scratch):
    from roamlens.plans.ingest import ingest_uploads

    lines = spark.createDataFrame([("a.csv", 1, "1,2,3.5")], "file_name string, line_no int, line string")
    result = ingest_uploads(spark, lines, os.path.join(scratch, "store"), os.path.join(scratch, "quarantine"))
    assert (result.accepted.count(), result.rejected.count()) == (1, 0)


def test_stream_stopped_midway_resumes_to_the_same_tables(spark, scratch):
    feed = _feed(spark)
    days = sorted({r[0] for r in feed.select(F.to_date("received_at")).collect()})
    parts = []
    for i, day in enumerate(days):
        path = os.path.join(scratch, f"day{i:03d}")
        feed.filter(F.to_date("received_at") == F.lit(day)).coalesce(1).write.parquet(path)
        parts.append(os.path.join(path, [f for f in os.listdir(path) if f.endswith(".parquet")][0]))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    half = len(parts) // 2
    for i, p in enumerate(parts[:half]):
        os.link(p, os.path.join(landing, f"{i:03d}.parquet"))
    settings = streams.StreamSettings(os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"), max_files_per_trigger=1)
    streams.stream_hourly_destination_counts(spark, landing, settings)
    for i, p in enumerate(parts[half:], start=half):
        os.link(p, os.path.join(landing, f"{i:03d}.parquet"))
    streams.stream_hourly_destination_counts(spark, landing, settings)
    whole = os.path.join(scratch, "whole")
    os.makedirs(whole)
    for i, p in enumerate(parts):
        os.link(p, os.path.join(whole, f"{i:03d}.parquet"))
    once = streams.StreamSettings(os.path.join(scratch, "out1"), os.path.join(scratch, "ckpt1"))
    streams.stream_hourly_destination_counts(spark, whole, once)
    assert sorted(tuple(r) for r in streams.hourly_counts_table(spark, settings).collect()) == sorted(
        tuple(r) for r in streams.hourly_counts_table(spark, once).collect()
    )
    assert streams.late_rows_table(spark, settings).count() == streams.late_rows_table(spark, once).count() == 3


def _decimal(v):
    if v is None:
        return ""
    if v != v:
        return "NaN"
    return repr(float(v))


def test_written_rating_lines_match_the_table(spark):
    from collections import Counter

    from conftest import data_dir
    from roamlens.plans import queries

    base = data_dir("sf0.01")
    got = Counter(r["line"] for r in queries.write_ratings_csv(spark, base).collect())
    rows = spark.read.parquet(os.path.join(base, "ratings.parquet")).select("user_id", "dest_id", "rating").collect()
    want = Counter(
        f"{'' if u is None else u},{'' if d is None else d},{_decimal(r)}" for u, d, r in rows
    )
    assert got == want


def test_written_catalogue_lines_quote_only_when_needed(spark):
    from conftest import data_dir
    from roamlens.plans import queries

    base = data_dir("sf0.01")
    got = [(r["position"], r["line"]) for r in queries.write_destinations_csv(spark, base).orderBy("position").collect()]
    rows = spark.read.parquet(os.path.join(base, "destinations.parquet")).select("dest_id", "name").orderBy("dest_id").collect()

    def field(name):
        if name is None:
            return ""
        if any(c in name for c in ',"\r\n'):
            return '"' + name.replace('"', '""') + '"'
        return name

    assert got == [(i + 1, f"{d},{field(n)}") for i, (d, n) in enumerate(rows)]


def test_command_line_runner_writes_a_job_result(spark, scratch):
    from conftest import data_dir
    from roamlens.plans import cli

    out = os.path.join(scratch, "counts")
    cli.main(["dataset_counts", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).columns == ["num_ratings", "num_travelers", "num_destinations"]


def test_ratings_csv_with_inferred_types(spark, scratch):
    path = os.path.join(scratch, "inferred")
    df = spark.createDataFrame([(1, 2, 3.5), (4, 5, 1.0)], "user_id long, dest_id long, rating double")
    csv_files.write_ratings_csv(df, path)
    result = csv_files.read_ratings_csv(spark, path, infer_schema=True)
    assert sorted(tuple(r) for r in result.rows.collect()) == [(1, 2, 3.5), (4, 5, 1.0)]
    assert result.bad_line_count() == 0
