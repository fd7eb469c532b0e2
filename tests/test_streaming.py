"""Streaming jobs fed in two arrivals with a restart give the batch results."""

from __future__ import annotations

import datetime as dt
import gzip
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from shelfwise.plans.ingest import ingest
from shelfwise.schema import REVIEWS
from shelfwise.sinks.versioned import committed_batches
from shelfwise.sources.catalog import load_catalog
from shelfwise.sources.dump import read_dump_lines
from shelfwise.streaming import alerts
from shelfwise.streaming import ingest as SI
from shelfwise.streaming import reports as SR


def _arrive(df, folder, i, scratch):
    staging = os.path.join(scratch, f"staging_{i}")
    df.coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(staging, part), os.path.join(folder, f"arrival_{i:03d}.parquet"))


def test_alerts_are_raised_once_over_a_restart(spark, scratch):
    # Made-up ratings of one product: good, then bad, a recovery, then bad again; another one only has bad ratings.
    ratings = [5] * 6 + [1, 1, 1] + [5] * 5 + [1, 2]
    rows = [(i, "p", "c", r, dt.date(2001, 1, 1) + dt.timedelta(days=i), 0, 0) for i, r in enumerate(ratings)]
    rows += [(100 + i, "q", "c", 1, dt.date(2001, 1, 1), 0, 0) for i in range(9)]
    reviews = spark.createDataFrame(rows, REVIEWS)
    source, state = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    for i, part in enumerate(("review_id < 8", "review_id between 8 and 12", "review_id > 12")):
        _arrive(reviews.where(part), source, i, scratch)
        alerts.update_rating_alerts(spark, source, state, k=2)
    alerts.update_rating_alerts(spark, source, state, k=2)
    found = sorted((r.review_id, str(r.recent_rating), str(r.earlier_rating)) for r in alerts.read_rating_alerts(spark, state).collect())
    assert found == [(6, "3.00", "5.00"), (14, "3.00", "4.08")]  # 53 / 13
    _arrive(reviews.where("review_id = 5"), source, 3, scratch)
    with pytest.raises(Exception, match="arrived after later ones"):
        alerts.update_rating_alerts(spark, source, state, k=2)


def _made_up_reviews(spark, days, start=0):
    """Made-up reviews of one product, ``days`` after New Year, numbered from ``start``."""
    rows = [(start + i, "p", f"c{i % 2}", 4, dt.date(2001, 1, 1) + dt.timedelta(days=d), 0, 0) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, REVIEWS)


def _feed(spark, scratch, update, arrivals):
    """Feed each arrival as two files; returns the state folder and how many batches were taken."""
    source, state = os.path.join(scratch, "source"), os.path.join(scratch, "state")
    for i, days in enumerate(arrivals):
        for half in (0, 1):
            _arrive(_made_up_reviews(spark, days[half::2], start=100 * i + 50 * half), source, 2 * i + half, scratch)
        update(spark, source, state)
    return state, len(committed_batches(spark, f"{state}/sums/_commits"))


def test_reviewer_counts_take_files_that_arrive_together_at_once(spark, scratch):
    state, batches = _feed(spark, scratch, SR.update_top_reviewers, [[0, 1, 2, 3, 4, 5], [6, 7]])
    products = spark.createDataFrame([("p", "Book")], "asin string, group_name string")
    assert batches == 2 and [tuple(r) for r in SR.read_top_reviewers(spark, state, products).collect()] == [("Book", 1, "c0", 6), ("Book", 2, "c1", 2)]


def test_late_review_joins_two_bursts(spark, scratch):
    state, batches = _feed(spark, scratch, SR.update_daily_rating_trend, [[0, 3, 6, 20, 23, 26], [13, 13]])
    bursts = [(str(r.start_date), str(r.end_date), r.n_reviews) for r in SR.read_review_bursts(spark, state).collect()]
    assert batches == 2 and bursts == [("2001-01-01", "2001-01-27", 8)]


def test_bursts_move_the_sums_of_all_batches_once(spark, scratch, capsys):
    state, _ = _feed(spark, scratch, SR.update_daily_rating_trend, [[0, 3], [3, 6]])
    SR.read_review_bursts(spark, state).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_late_reviews_are_added_to_their_days(spark, scratch):
    state, batches = _feed(spark, scratch, SR.update_daily_rating_trend, [[0, 0, 1, 1], [0, 2]])
    days = sorted((str(r.review_date), r.n_reviews) for r in SR.read_daily_rating_trend(spark, state).collect())
    assert batches == 2 and days == [("2001-01-01", 3), ("2001-01-02", 2), ("2001-01-03", 1)]


def test_dump_stream_equals_full_load(spark, small_dir, scratch):
    lines = read_dump_lines(spark, f"{small_dir}/dump_lines.parquet")
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    source, catalog, full = (os.path.join(scratch, x) for x in ("source", "catalog", "full"))
    for i, name in enumerate(names):
        _arrive(lines.where(F.col("file_name") == name), source, i, scratch)
        SI.ingest_available_files(spark, source, catalog)
    SI.ingest_available_files(spark, source, catalog)
    ingest(spark, lines, full)
    want = load_catalog(spark, full)
    log = SI.CatalogLog(spark, catalog)
    for name, df in want.tables().items():
        assert sorted(log.current(name).collect()) == sorted(df.collect()), name


def test_bad_file_stops_the_stream_and_writes_nothing(spark, scratch):
    from tests.conftest import dump_frame
    from tests.test_golden_dump import GOLDEN

    source, catalog = os.path.join(scratch, "source"), os.path.join(scratch, "catalog")
    _arrive(dump_frame(spark, GOLDEN, "catalog_000.txt"), source, 0, scratch)
    SI.ingest_available_files(spark, source, catalog)
    # An impossible rating, made up for the test.
    bad = "Id: 9\nASIN: B9\n  title: Bad\n  group: Book\n    2001-1-1  cutomer: Z  rating: 9  votes: 1  helpful: 1"
    _arrive(dump_frame(spark, bad, "catalog_002.txt"), source, 1, scratch)
    # A sound file of the same arrival, made up too, goes in before the bad one.
    good = "Id: 8\nASIN: A5\n  title: Good\n  group: Book"
    _arrive(dump_frame(spark, good, "catalog_001.txt"), source, 2, scratch)
    with pytest.raises(Exception, match="rating_out_of_range"):
        SI.ingest_available_files(spark, source, catalog)
    log = SI.CatalogLog(spark, catalog)
    assert sorted(r["asin"] for r in log.current("products").collect()) == ["A1", "A2", "A3", "A4", "A5"]
    assert log.current("reviews").count() == 6


def test_files_merge_in_name_order_whatever_their_times_and_parts(spark, scratch):
    from tests.conftest import dump_frame

    # Made-up records of one product; the update arrives in an older file and its lines in two.
    first = "Id: 1\nASIN: B1\n  title: Old\n  group: Book\n    2001-1-1  cutomer: A  rating: 5  votes: 1  helpful: 1"
    second = "Id: 2\nASIN: B1\n  title: New\n  group: Book\n    2001-1-2  cutomer: B  rating: 4  votes: 1  helpful: 1"
    source, catalog = os.path.join(scratch, "source"), os.path.join(scratch, "catalog")
    update = dump_frame(spark, second, "catalog_001.txt")
    _arrive(update.where("line_no > 3"), source, 0, scratch)
    _arrive(dump_frame(spark, first, "catalog_000.txt"), source, 1, scratch)
    _arrive(update.where("line_no <= 3"), source, 2, scratch)
    for i in range(3):
        os.utime(os.path.join(source, f"arrival_{i:03d}.parquet"), (1e9 + i, 1e9 + i))
    SI.ingest_available_files(spark, source, catalog)
    log = SI.CatalogLog(spark, catalog)
    assert [(r["source_id"], r["title"]) for r in log.current("products").collect()] == [(1, "New")]
    assert sorted(tuple(r) for r in log.current("reviews").select("review_id", "customer_id").collect()) == [(1, "A"), (2, "B")]

    _arrive(dump_frame(spark, "    2001-1-3  cutomer: C  rating: 4  votes: 1  helpful: 1", "catalog_001.txt"), source, 3, scratch)
    with pytest.raises(Exception, match="before all of their lines"):
        SI.ingest_available_files(spark, source, catalog)
    assert log.current("reviews").count() == 2


def test_file_that_comes_earlier_by_name_is_rejected(spark, scratch):
    from tests.conftest import dump_frame

    # Made-up records of one product.
    record = "Id: {}\nASIN: B1\n  title: {}\n  group: Book"
    source, catalog = os.path.join(scratch, "source"), os.path.join(scratch, "catalog")
    _arrive(dump_frame(spark, record.format(1, "New"), "catalog_001.txt"), source, 0, scratch)
    SI.ingest_available_files(spark, source, catalog)
    _arrive(dump_frame(spark, record.format(2, "Old"), "catalog_000.txt"), source, 1, scratch)
    with pytest.raises(Exception, match="comes later by name"):
        SI.ingest_available_files(spark, source, catalog)
    assert SI.publish_current(spark, catalog, os.path.join(scratch, "published"))["products"] == 1
    assert load_catalog(spark, os.path.join(scratch, "published")).products.first().title == "New"


def test_text_files_merge_over_a_restart(spark, scratch):
    # Made-up dump files with each kind of line end, one compressed, one with a byte that is not UTF-8.
    texts = {
        "a/catalog.txt": b"# preamble\r\nId: 1\r\nASIN: B1\r\n  title: Caf\xe9\r\n  group: Book\r\n  similar: 1  B2\r\n",
        "b/catalog.txt.gz": gzip.compress(b"Id: 2\rASIN: B2\r  title: Two\r  group: Music\r   |Music[5]|Jazz[7]"),
        "c/catalog.txt": b"Id: 3\nASIN: B1\n  title: Three\n  group: Book\n    2001-1-1  cutomer: A  rating: 5  votes: 1  helpful: 1",
    }
    source, catalog = os.path.join(scratch, "source"), os.path.join(scratch, "catalog")
    seen = []
    for name, content in texts.items():
        os.makedirs(os.path.join(source, os.path.dirname(name)))
        Path(source, name).write_bytes(content)
        if name != "a/catalog.txt":
            SI.ingest_available_text(spark, SI.text_file_stream(spark, source), catalog)
            seen.append(sorted(tuple(r) for r in SI.product_overview(spark, catalog).collect()))
    assert seen == [
        [("B1", 1, "Caf\ufffd", "Book", None, 0, 1, 0), ("B2", 2, "Two", "Music", None, 0, 1, 2)],
        [("B1", 1, "Three", "Book", None, 1, 1, 0), ("B2", 2, "Two", "Music", None, 0, 1, 2)],
    ]


def test_text_lines_are_read_in_splits(spark, scratch):
    # Made-up records in a plain file that is cut into many splits, and an update in a compressed one.
    plain = "\r\n".join(f"Id: {i}\r\nASIN: B{i:03d}\r\n  title: T{i}\r\n  group: Book" for i in range(300))
    source, catalog = Path(scratch, "source"), os.path.join(scratch, "catalog")
    source.mkdir()
    (source / "a.txt").write_text(plain, newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        assert text_parts(spark, source) > 4
        SI.ingest_available_text(spark, SI.text_line_stream(spark, str(source)), catalog)
        (source / "b.txt.gz").write_bytes(gzip.compress(b"Id: 900\nASIN: B007\n  title: New\n  group: Music"))
        SI.ingest_available_text(spark, SI.text_line_stream(spark, str(source)), catalog)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {r.asin: (r.source_id, r.title, r.group_name) for r in SI.CatalogLog(spark, catalog).current("products").collect()}
    assert got == {f"B{i:03d}": (i, f"T{i}", "Book") for i in range(300)} | {"B007": (7, "New", "Music")}


def text_parts(spark, folder):
    return spark.read.text(str(folder)).select(F.spark_partition_id()).distinct().count()


def test_replayed_batch_counts_once(spark, scratch):
    from shelfwise.streaming.changelog import batch_writer, read_latest

    target = os.path.join(scratch, "changes")
    write = batch_writer(target)
    # Made-up counts for two keys; batch 1 is written twice, as after a restart.
    write(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long"), 0)
    write(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    write(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    assert sorted(tuple(r) for r in read_latest(spark, target, ["k"], ["n"]).collect()) == [("a", 5), ("b", 2)]
