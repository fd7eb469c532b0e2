"""Secrets in texts: patterns, and encoded keys and tokens confirmed by their structure.

Assignments, access keys and long hex strings are reported by pattern. Other base64 or hex candidates are decoded and reported only if
the bytes parse as a key encoding whose nested lengths fit exactly, or as a signed token whose header and
payload are JSON.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import utf8

# In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "token", "key")

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}={0,2}")
ARMOURED = re.compile(r"-----BEGIN [A-Z0-9 ]*KEY-----\s+([A-Za-z0-9+/=][A-Za-z0-9+/=\s]*)-----END")

# Access keys, hex strings and unarmoured keys need a run of at least this many characters of an encoding.
LEAST_RUN = 20
_ENCODING = np.zeros(256, bool)
_ENCODING[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", np.uint8)] = True

KEY_TYPES = (b"ssh-rsa", b"ssh-dss", b"ssh-ed25519", b"ecdsa-sha2-")


def decoded(text: str) -> Iterator[bytes]:
    """The bytes that a candidate may stand for, as hex and as base64 in either alphabet."""
    if re.fullmatch(r"(?:[0-9a-fA-F]{2})+", text):
        yield bytes.fromhex(text)
    plain = re.sub(r"\s", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    if len(plain) % 4 != 1:
        try:
            yield base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
        except binascii.Error:
            return


def der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER values, or None if their lengths don't fill ``data`` exactly."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 0x80:
            n = size & 0x7F
            if n > 4 or at + n > len(data):
                return None
            size, at = int.from_bytes(data[at : at + n]), at + n
        elif size == 0x80:
            return None
        if at + size > len(data):
            return None
        out.append((tag, data[at : at + size]))
        at += size
    return out


def is_key(data: bytes) -> bool:
    """Whether bytes are a DER key structure or an SSH key whose length fields fit."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    if len(data) > 4 and (n := int.from_bytes(data[:4])) <= 32 and data[4 : 4 + n].startswith(KEY_TYPES):
        at = 0
        while at + 4 <= len(data):
            at += 4 + int.from_bytes(data[at : at + 4])
        return at == len(data)
    outer = der_parts(data) if data[:1] == b"\x30" and len(data) >= 32 else None
    inner = der_parts(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or len(inner) < 2:
        return False
    tags = [tag for tag, _ in inner]
    if tags[0] == 0x02 and len(inner[0][1]) == 1:  # a version, then numbers, an algorithm or the key's octets
        return tags[1] == 0x04 or (tags[1] == 0x30 and 0x04 in tags) or (len(tags) >= 9 and set(tags) <= {0x02, 0x30})
    algorithm = der_parts(inner[0][1]) if tags == [0x30, 0x03] else None
    return bool(algorithm) and algorithm[0][0] == 0x06


def is_token(header: str, payload: str) -> bool:
    """Whether both parts decode to JSON objects and the first names an algorithm."""
    parts = []
    for part in (header, payload):
        try:
            parts.append(json.loads(next(decoded(part), b"")))
        except (ValueError, RecursionError):
            return False
    return all(isinstance(p, dict) for p in parts) and "alg" in parts[0]


def find_secrets(text: str, encoded: bool = True) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind. ``encoded``: whether the text has a run of ``LEAST_RUN``."""
    out = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        out += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "eyJ" in text:
        out += [("token", *m.span()) for m in TOKEN.finditer(text) if is_token(m[1], m[2])]
    found = set()
    if encoded:
        if "AKIA" in text:
            out += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        out += [("hex", *m.span()) for m in HEX.finditer(text)]
        found = {("key", *m.span()) for m in ENCODED.finditer(text) if any(map(is_key, decoded(m[0])))}
    if "-----BEGIN " in text:
        armoured = [m for m in ARMOURED.finditer(text) if any(map(is_key, decoded(m[1])))]
        found = {f for f in found if not any(m.start() <= f[1] < m.end() for m in armoured)}
        found |= {("key", *m.span(1)) for m in armoured}
    out += found
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def has_long_run(texts: pa.Array) -> np.ndarray:
    """For each text whether it has ``LEAST_RUN`` encoding characters in a row."""
    data, bounds = utf8(texts)
    out = np.zeros(len(texts), bool)
    piece = 1 << 22
    for start in range(int(bounds[0]), int(bounds[-1]), piece):
        # Pieces overlap, so that a run over their border is seen whole in one of them.
        gaps = np.flatnonzero(~_ENCODING[data[start : min(start + piece + LEAST_RUN, int(bounds[-1]))]]) + start
        edges = np.concatenate([[start - 1], gaps, [min(start + piece + LEAST_RUN, int(bounds[-1]))]])
        at = edges[:-1][np.diff(edges) > LEAST_RUN] + 1
        ends = edges[1:][np.diff(edges) > LEAST_RUN]
        for a, b in zip(at, ends, strict=True):  # few; a run may go over several texts
            out[np.searchsorted(bounds, a, "right") - 1 : np.searchsorted(bounds, b, "left")] = True
    return out


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id`` and its secrets: an array ``found`` of (``kind``, ``start``, ``end``).

    Positions count characters, ``end`` excluded. A null text has no secrets. Rows keep their id.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            found = [
                [dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t.as_py(), bool(e))]
                for t, e in zip(texts, has_long_run(texts), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "found"])

    schema = "doc_id bigint, found array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, schema)


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per row the number of pattern secrets of each kind, a digest of their places, and all places as text."""
    base = KINDS[:3]

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return scan_secrets(docs).select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
