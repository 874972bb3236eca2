"""Data that arrives in pieces, and results that a job writes beside its main one."""

import os
import time
from datetime import datetime

import pytest
from roamlens.operators import feed_reports
from roamlens.plans import merges, queries
from roamlens.sources import csv_files
from roamlens.sources.uploads import parse_upload_lines
from roamlens.sources.versioned import VersionedTable
from roamlens.streaming import feed as streams


def row(user, dest, rating, day, hour=1, dated=True):
    at = datetime(2025, 1, day, hour)
    return (user, dest, rating, at if dated else None, at, "web")


def frame(spark, rows):
    return spark.createDataFrame(rows, streams.FEED_SCHEMA)


def test_rows_of_a_day_that_grows_after_its_merge(spark, scratch):
    rows = [row(1, 10, 3.0, 1), row(2, 10, 4.0, 2), row(3, 10, 5.0, 2, 5), row(4, 11, 2.0, 2, 6), row(5, 10, 1.0, 4), row(6, 11, 1.5, 4, 9)]
    for count in range(1, len(rows) + 1):
        feed = frame(spark, rows[:count])
        current = merges.upsert_ratings(spark, feed, f"{scratch}/current", max_segments=3)
        stats = merges.incremental_destination_stats(spark, feed, f"{scratch}/stats", max_segments=3)
        assert current.count() == count
        assert sorted(stats.collect()) == sorted(merges.recompute_destination_stats(feed).collect())
    # A feed that no longer holds the merged days adds to them.
    stats = merges.incremental_destination_stats(spark, frame(spark, [row(7, 10, 2.0, 6)]), f"{scratch}/stats")
    assert {r["dest_id"]: r["num_ratings"] for r in stats.collect()} == {10: 5, 11: 2}


def test_rows_that_arrive_behind_a_newer_day(spark, scratch):
    rows = [row(1, 10, 3.0, 3), row(2, 10, 4.0, 9), row(3, 10, 5.0, 2), row(4, 11, 2.0, 3, 5), row(5, 11, 9.0, 1), row(6, 10, 1.0, 9)]
    for count in (*range(1, len(rows) + 1), len(rows)):
        feed = frame(spark, rows[:count])
        current = merges.upsert_ratings(spark, feed, f"{scratch}/current", max_segments=2)
        stats = merges.incremental_destination_stats(spark, feed, f"{scratch}/stats", max_segments=2)
        assert sorted(current.collect()) == sorted(merges.latest_per_pair(feed.where("rating <= 5")).collect())
        assert sorted(stats.collect()) == sorted(merges.recompute_destination_stats(feed).collect())
        versions = [VersionedTable(spark, f"{scratch}/{x}").head().version for x in ("current", "stats")]
        assert versions == [count - 1] * 2  # a run without new rows writes nothing


def test_repeats_in_the_hour_that_a_clock_change_repeats(spark, scratch, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        micros = 1_762_063_200_000_000 + 15 * 60 * 10**6  # 2025-11-02 06:15 UTC is 1:15 for the second time
        one = spark.createDataFrame([(1, 10, 3.0, micros)], "user_id long, dest_id long, rating double, at long").selectExpr(
            "user_id", "dest_id", "rating", "timestamp_micros(at) AS rated_at", "timestamp_micros(at) AS received_at", "'web' AS source"
        )
        settings = streams.StreamSettings(f"{scratch}/out", f"{scratch}/progress")
        for _ in range(2):
            one.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
            streams.stream_clean_ratings(spark, f"{scratch}/in", settings)
        assert streams.clean_table(spark, settings).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()


@pytest.mark.parametrize("files", [1, 2, 4])
def test_streamed_rows_may_arrive_in_any_order(spark, scratch, files):
    rows = [row(1, 10, 3.0, 20), row(2, 10, 4.0, 21), row(3, 10, 5.0, 2), row(1, 10, 3.0, 20), row(4, 11, 2.5, 22)]
    for number, one in enumerate(rows):
        frame(spark, [one]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        for name in os.listdir(f"{scratch}/in"):
            if name.endswith(".parquet") and not name.startswith("n"):
                os.rename(f"{scratch}/in/{name}", f"{scratch}/in/n{number}.parquet")
    settings = streams.StreamSettings(f"{scratch}/out", f"{scratch}/progress", max_files_per_trigger=files)
    streams.stream_clean_ratings(spark, f"{scratch}/in", settings)
    streams.stream_destination_stats(spark, f"{scratch}/in", settings)
    assert sorted(streams.clean_table(spark, settings).collect()) == sorted(set(map(tuple, rows)))
    found = {r["dest_id"]: r["num_ratings"] for r in streams.destination_stats_table(spark, settings).collect()}
    assert found == {10: 3, 11: 1}


def test_upload_lines_need_exact_tenths_and_one_line_end(spark):
    # Made-up upload lines.
    lines = ["1,2,3.5000001", "1,2,3.5\r\r", "1\r,2,3.5", "1,2,3.500", '"1",2,"5.0"\r', '"1,2,3.5', "1,2,5.01", "9223372036854775808,2,3"]
    given = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no int, line string")
    parsed = parse_upload_lines(given)
    assert sorted(r["line_no"] for r in parsed.accepted.collect()) == [3, 4]
    reasons = {r["line_no"]: r["reason"] for r in parsed.rejected.collect()}
    assert reasons == {
        0: "rating_off_grid", 1: "bad_rating", 2: "bad_user_id", 5: "bad_user_id", 6: "rating_out_of_range", 7: "bad_user_id",
    }


def test_the_overall_mean_counts_undated_ratings(spark):
    valid = frame(spark, [row(1, 10, 5.0, 3), row(2, 10, 1.0, 3, dated=False)])
    found = feed_reports.rating_drift_by_month(valid).first()
    assert (found["num_ratings"], found["avg_rating"], found["overall_avg_rating"]) == (1, 5.0, 3.0)


def test_catalogue_names_with_line_breaks_keep_their_place(spark, scratch):
    places = spark.createDataFrame([(3, "c"), (1, 'a\n"b", x'), (2, None)], "dest_id long, name string")
    csv_files.write_destinations_csv(places, f"{scratch}/csv")
    found = sorted(tuple(r) for r in csv_files.numbered_catalogue_lines(spark, f"{scratch}/csv").collect())
    assert found == [(1, '1,"a\n""b"", x"'), (2, "2,"), (3, "3,c")]
