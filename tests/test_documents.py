"""Product documents against hand-written ones, on a small made-up catalog."""

from __future__ import annotations

from decimal import Decimal
from types import SimpleNamespace

import pytest

from shelfwise.operators.documents import DOCUMENT_SCHEMA, product_documents
from shelfwise.sinks.files import write_json_lines


@pytest.fixture(scope="module")
def documents(spark):
    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)

    # 1 > 2 > 3 and 1 > 4; 5 and 6 are each other's parent; 8's parent is no category.
    return product_documents(
        SimpleNamespace(
            products=frame(
                [(1, "A", 'Tab\t"quoted" Ünï\r\n', "Book", 7), (2, "B", "b", "Toy", None), (3, "a", "", "Book", 0)],
                "source_id bigint, asin string, title string, group_name string, salesrank int",
            ),
            categories=frame([(i, f"c{i % 4}") for i in (1, 2, 3, 4, 5, 6, 7, 8)], "category_id bigint, category_name string"),
            category_hierarchy=frame([(1, 2), (2, 3), (1, 4), (5, 6), (6, 5), (99, 8)], "parent_category_id bigint, child_category_id bigint"),
            product_category=frame(
                [("A", i) for i in (4, 3, 2, 1, 7, 50)] + [("B", 5), ("B", 8), ("a", 1), ("a", 3)], "product_asin string, category_id bigint"
            ),
            related_products=frame([("A", "a"), ("A", "B"), ("B", "A"), ("A", "A"), ("A", "gone")], "product1_asin string, product2_asin string"),
            reviews=frame([("A", 5), ("A", 5), ("A", 4), ("A", 1), ("a", 1), ("a", 2), ("gone", 1)], "product_asin string, rating smallint"),
        )
    )


# Category 1 is no direct parent of 3, so "a" has a path for each.
WANT = [
    (1, "A", 'Tab\t"quoted" Ünï\r\n', "Book", 7, [["c1", "c2", "c3"], ["c1", "c0"], ["c3"]], ["B", "a"], [1, 0, 0, 1, 2], Decimal("3.75")),
    (2, "B", "b", "Toy", None, [], ["A"], [0] * 5, None),
    (3, "a", "", "Book", 0, [["c1"], ["c1", "c2", "c3"]], ["A"], [1, 1, 0, 0, 0], Decimal("1.50")),
]


def test_documents_read_back_from_json_lines(spark, documents, scratch):
    got = write_json_lines(documents, f"{scratch}/documents")
    assert sorted(map(tuple, got.collect())) == WANT
    assert sorted(map(tuple, documents.collect())) == WANT
    assert got.schema.simpleString() == spark.createDataFrame([], DOCUMENT_SCHEMA).schema.simpleString()
    assert len(spark.read.text(f"{scratch}/documents", lineSep="\n").collect()) == 3


def test_an_existing_folder_is_an_error(documents, scratch):
    with pytest.raises(Exception, match="(?i)exists"):
        write_json_lines(documents, scratch)
