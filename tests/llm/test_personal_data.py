"""Personal data against plain pattern matching. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from shelfwise.llm.personal_data import BASE, find_personal_data, personal_data_digests

DOCS = "doc_id bigint, text string, email string, found int"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD, IBAN = "4111 1111-11111111", "GB82 WEST 1234 5698 7654 32"


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def confirmed(kind, match):
    digits = re.sub(r"\D", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    return kind == "email" or (13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15)


def plain_spans(text):
    return [(k, *m.span()) for k in BASE for m in re.finditer(PATTERNS[k], text or "") if confirmed(k, m[0])]


def found_in(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in find_personal_data(docs).collect()}


def test_base_kinds_equal_plain_matching(spark):
    rng = random.Random(1)
    pieces = ["a.b@c-d.ef", "a@b", "@", ".", "_x", "+", "+1 (22) 333-4444", "1.2.3.4", "256.1.1.1", "0010.1.1.255.", CARD, "é🙂", " ", "-", "7", "\n"]
    texts = [None, "", *("".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25))) for _ in range(600))]
    got = found_in(spark, texts)
    assert {i: [s for s in spans if s[0] in BASE] for i, spans in got.items()} == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_checksums_and_context(spark):
    account = IBAN.replace(" ", "")
    texts = [f"pay {IBAN} or {account}, not {account[:-1]}3", "my social security number is 123-45-6789", "part 123-45-6789"]
    got = found_in(spark, texts)
    assert [texts[0][a:b] for k, a, b in got[0] if k == "iban"] == [IBAN, account]
    assert [k for k, _, _ in got[1]] == ["social_security"] and got[2] == []
    docs = spark.createDataFrame([(1, f"card {CARD}"), (2, f"order {CARD}"), (3, CARD)], "doc_id bigint, text string")
    scores = {r.doc_id: r.found[0].score for r in find_personal_data(docs).collect()}
    assert scores[2] < scores[3] < scores[1]


def test_digests_and_odd_rows(spark):
    text = "é x@y.zz 1.2.3.4"
    docs = spark.createDataFrame([(5, text, "x", 1), (5, text, "x", 1), (None, None, None, None)], DOCS)
    rows = personal_data_digests(docs).collect()
    same, empty = [r for r in rows if r.doc_id == 5], next(r for r in rows if r.doc_id is None)
    assert len(same) == 2 and same[0].spans == "email:2:8,ip:9:16" and (same[0].n_email, same[0].n_ip, same[0].n_card) == (1, 1, 0)
    assert same[0].base_sha256 == hashlib.sha256(same[0].spans.encode()).hexdigest()
    assert empty.spans == "" and empty.base_sha256 == hashlib.sha256().hexdigest()
    assert personal_data_digests(docs.limit(0)).count() == 0


def test_long_texts(spark):
    texts = ["a" * 1_000_000, "1" * 300_000, "1 2-" * 100_000, "+1" + "(" * 300_000, "x@y.zz " * 30_000, "a@" * 200_000]
    got = found_in(spark, texts)
    assert [len(got[i]) for i in range(6)] == [0, 0, 0, 0, 30_000, 0]
    assert got[4][-1] == ("email", 7 * 29_999, 7 * 29_999 + 6)
