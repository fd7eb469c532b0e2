"""The dump grammar at its edges: odd lines, repeated records and values that do not fit."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.numeric import rounded_mean
from shelfwise.operators import extract as X
from shelfwise.operators import lookup as L
from shelfwise.operators import normalize as N
from shelfwise.operators import quality as Q
from shelfwise.plans.ingest import LoadRejected, ingest
from shelfwise.sources.dump import read_dump_lines
from tests.conftest import dump_frame

# Invented records, made up for the test, each probing one grammar rule.
EDGES = """ID: 7
ASIN: E7
  Title: Mixed Case
  group: Book
  salesrank: -1
  similar: 9  E8
   |A[1]|B [x][2]|C[3]
   |A[1]| [2]|D[4]
   |Z[0]|Y[5]
    2001-2-30  cutomer: Q1  rating: 4  votes: 1  helpful: 1
    2001-02-03  customer: Q2  rating: 4  votes: 1  helpful: 1
    2001-3-4  cutomerQ3 rating:5 votes:2 helpful:1 trailing words
  id: 8
ASIN: E8
  title: Second |T[6]
  group: Music
  salesrank: +5
  salesrank: 0
   |A[1]|C[3]
    0000-1-1  cutomer: Q4  rating: 1  votes: 0  helpful: 0"""


@pytest.fixture(scope="module")
def edges(spark):
    return X.ParsedDump(dump_frame(spark, EDGES, line_end="\r"))


def test_records_read_without_preamble_and_with_crlf(edges):
    recs = X.read_dump_records(edges).orderBy("record_seq").collect()
    assert [(r["record_seq"], r["source_id"]) for r in recs] == [(1, 7), (2, 8)]
    assert recs[0]["lines"][0] == "ID: 7"
    fields = {r["asin"]: r for r in X.extract_product_fields(edges).collect()}
    assert fields["E7"]["title"] == "Mixed Case"
    assert fields["E7"]["salesrank"] is None
    assert fields["E8"]["salesrank"] == 0


def test_similar_count_and_list_are_separate(edges):
    rows = X.extract_similar(edges).where(F.col("record_seq") == 1).collect()
    assert [(r["similar_asin"], r["similar_count"]) for r in rows] == [("E8", 9)]


def test_path_nodes_skip_bad_names(edges):
    nodes = X.extract_category_paths(edges).where(F.col("record_seq") == 1).orderBy("line_no", "depth").collect()
    got = [(r["source_id"], r["name"], r["parent_source_id"]) for r in nodes]
    assert got[:2] == [(1, "A", None), (3, "C", 1)]
    assert (2, "", 1) in got and (4, "D", 2) in got
    cats = {r["category_source_id"]: r["category_id"] for r in N.build_categories(edges).collect()}
    assert 2 not in cats and {0, 1, 3, 4, 5, 6} <= set(cats)
    edges_ = {tuple(r) for r in N.build_category_hierarchy(edges).collect()}
    assert (cats[1], cats[3]) in edges_
    assert all(child != cats[4] for _, child in edges_)
    assert all(child != cats[5] for _, child in edges_)
    members = {r["category_id"] for r in N.build_product_category(edges).collect()}
    assert cats[6] not in members
    counts = {r["asin"]: r["categories_count"] for r in N.build_products(edges).collect()}
    assert counts["E7"] == 7


def test_reviews_follow_the_format(edges):
    rows = X.extract_reviews(edges).orderBy("record_seq", "pos").collect()
    got = [(r["record_seq"], r["pos"], r["customer_id"], r["review_date"]) for r in rows]
    assert got == [(1, 1, "Q1", None), (1, 2, "Q3", dt.date(2001, 3, 4)), (2, 1, "Q4", None)]


def test_rejected_rules_are_counted(spark):
    # Invented bad records, made up for the test.
    bad = """Id: 1
ASIN: B1
  title: One
  salesrank: 99999999999
    2001-2-30  cutomer: C1234567890123456789012  rating: 6  votes: 1  helpful: 1
  reviews: total: 1  downloaded: 1  avg rating: 4.5.1
Id: x
ASIN: B2
  title: Two
  group: Toy
Id: 1
ASIN: B3
  title: Three
  group: Toy"""
    counts = {(r["table_name"], r["rule"]): r["n_violations"] for r in Q.check_constraints(dump_frame(spark, bad)).collect()}
    assert counts[("products", "group_name_null")] == 1
    assert counts[("products", "value_out_of_range")] == 1
    assert counts[("reviews", "review_date_null")] == 1
    assert counts[("reviews", "rating_out_of_range")] == 1
    assert counts[("reviews", "customer_id_too_long")] == 1
    assert counts[("dump", "id_not_integer")] == 1
    assert counts[("dump", "average_malformed")] == 1
    assert counts[("products", "source_id_repeated")] == 2
    assert len(counts) == 10


def test_exact_means(spark):
    df = spark.createDataFrame([(201, 200), (202, 201), (9, 2)], "s long, n long")
    got = [r[0] for r in df.select(rounded_mean(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("1.01"), Decimal("1.00"), Decimal("4.50")]


def test_split_size_does_not_change_numbering(spark, small_dir):
    lines = read_dump_lines(spark, f"{small_dir}/dump_lines.parquet")
    a = X.ParsedDump(lines, block_size=1 << 17)
    b = X.ParsedDump(lines.repartition(7), block_size=50)
    for op in (X.extract_reviews, N.build_reviews, N.build_categories):
        assert sorted(op(a).collect()) == sorted(op(b).collect())


# Invented records, made up for the tests.
RECORD = """Id:   {id}
ASIN: A{id}
  title: {title}
  group: Book
  salesrank: 3
   |Root[1]|{node}
  reviews: total: 0  downloaded: 0  avg rating: {average}
"""


@pytest.mark.parametrize(
    ("average", "node", "rule"),
    [
        ("12.5", "Leaf[5]", "average_too_large"),
        ("4", "Deep[3000000000]|Leaf[5]", "source_id_too_large"),
        ("4.5.1\n  reviews: total: 0  downloaded: 0  avg rating: 4", "Leaf[5]", "average_malformed=1"),
    ],
)
def test_unfit_values_reject_the_load(spark, scratch, average, node, rule):
    lines = dump_frame(spark, RECORD.format(id=1, title="T", node=node, average=average))
    with pytest.raises(LoadRejected, match=rule):
        ingest(spark, lines, f"{scratch}/catalog")
    assert not os.path.exists(f"{scratch}/catalog")


def test_ids_that_are_no_integers_do_not_repeat_each_other(spark):
    text = "\n".join(RECORD.format(id=i, title="T", node="Leaf[5]", average="4") for i in ("x", "y"))
    counts = {r["rule"]: r["n_violations"] for r in Q.check_constraints(dump_frame(spark, text)).collect()}
    assert (counts["source_id_repeated"], counts["id_not_integer"]) == (0, 2)


def test_greek_titles_match_in_either_case(spark):
    titles = spark.createDataFrame([("A1", "Νόσος"), ("A2", "ΝΌΣΟΣ ΚΑΙ"), ("A3", "x")], "asin string, title string")
    for text in ("σος", "ΣΟΣ", "σοσ"):
        assert sorted(r[0] for r in L.find_by_title(titles, text).collect()) == ["A1", "A2"]


def test_summary_and_nested_view_of_one_record(spark):
    p = X.ParsedDump(dump_frame(spark, RECORD.format(id=7, title="T", node="Leaf[5]", average="4.5")))
    assert [tuple(r) for r in X.extract_review_summary(p).collect()] == [(1, 0, 0, Decimal("4.50"))]
    assert [r["average_rating"] for r in X.read_catalog_nested(p).collect()] == [Decimal("4.50")]
    assert N.valid_products(p).count() == 1
