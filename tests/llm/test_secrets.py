"""Secrets as a Spark job against plain pattern matching. All keys and tokens here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re
import time

from shelfwise.llm import secrets

DOCS = "doc_id bigint, text string, found string"
BASE = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
KEY = base64.b64encode(b"\x30\x2e\x02\x01\x00\x30\x05\x06\x03\x2b\x65\x70\x04\x22\x04\x20" + bytes(32)).decode()


def token(header):
    parts = (base64.urlsafe_b64encode(json.dumps(p, separators=(",", ":")).encode()).decode().rstrip("=") for p in (header, {}))
    return ".".join([*parts, "c2ln"])


def test_digests_equal_plain_matching(spark):
    rng = random.Random(1)
    pieces = ["password", "API_KEY", "'", ": ", "=", "abcdef", "a.b", "AKIA" + "Z" * 16, "AKIA", "0af1" * 6, "0af1", "é🙂", " ", "\n", token({"alg": "x"}), KEY]
    texts = [None, "", *("".join(rng.choice(pieces) for _ in range(rng.randrange(1, 20))) for _ in range(500))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(1, "", "x"), (None, None, None)], DOCS)
    rows = secrets.secret_digests(docs).collect()
    assert len(rows) == len(texts) + 2 and secrets.secret_digests(docs.limit(0)).count() == 0
    for r in rows:
        text = texts[r.doc_id] or "" if r.doc_id is not None else ""
        spans = [(k, *m.span()) for k, (p, ok) in BASE.items() for m in re.finditer(p, text) if ok(m)]
        spans.sort(key=lambda s: (s[1], list(BASE).index(s[0])))
        assert [r[f"n_{k}"] for k in BASE] == [sum(s[0] == k for s in spans) for k in BASE]
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        assert {f"{k}:{a}:{b}" for k, a, b in spans} <= set(r.spans.split(","))


def test_short_tokens_and_wrapped_keys(spark):
    short = token({"alg": "x"})
    assert max(map(len, short.split("."))) < secrets.LEAST_RUN
    wrapped = "\n".join(KEY[i : i + 16] for i in range(0, len(KEY), 16))
    texts = [f"see {short} here", f"-----BEGIN PRIVATE KEY-----\n{wrapped}\n-----END PRIVATE KEY-----"]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end].strip()) for s in r.found] for r in secrets.scan_secrets(docs).collect()}
    assert found == {0: [("token", short)], 1: [("key", wrapped)]}


def test_long_texts_take_linear_time():
    start = time.perf_counter()
    for text in ("-----BEGIN KEY-----" + " " * 1_000_000, "-----BEGIN KEY-----\n" * 50_000, "eyJ" * 300_000, "secret" + " " * 1_000_000):
        assert secrets.find_secrets(text) == []
    assert time.perf_counter() - start < 20
