"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is built from Spark's own functions and needs no shuffle. Splitting a text at a pattern gives
the pieces between its matches, so a running sum over the lengths of pieces and matches
places every match, and the end of the piece before a match holds the words that lead up to it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before a match that are searched for context words.
NEAR = 48
# Matches whose places are summed up in one go. Longer lists are summed block by block.
BLOCK = 512
# Kinds that only context or a checksum tells from other text need this score.
LEAST_SCORE = 0.5


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_card(found: Column) -> Column:
    return F.length(_digits(found)).between(13, 19) & F.call_function("luhn_check", _digits(found))


def _is_iban(found: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, with its first four characters last and letters from A = 10."""
    plain = F.replace(found, F.lit(" "))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, letter: Column) -> Column:
        number = F.when(letter >= "A", F.ascii(letter) - 55).otherwise(F.ascii(letter) - 48)
        return (rest * F.when(letter >= "A", 100).otherwise(10) + number) % 97

    return F.aggregate(F.regexp_extract_all(turned, F.lit("."), F.lit(0)), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``hint`` is a cheap test of the whole text; ``for_it`` and ``against`` are context words."""

    name: str
    pattern: str
    hint: str
    confirm: Callable[[Column], Column]
    score: float
    for_it: str
    against: str = "order|invoice|version|serial|part no"
    always: bool = True


# Repetitions are possessive where giving characters back could not help, so that long runs take linear time.
# An address begins where its run of characters does, or at the end of the match before it.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda found: F.lit(True),
        0.9,
        "e-?mail|contact|write to",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]",
        lambda found: found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$"),
        0.6,
        "address|host|server|login|client",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][0-9\x20-]{11}", _is_card, 0.8, "card|visa|credit|karte|carte|tarjeta"),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda found: F.length(_digits(found)).between(9, 15),
        0.7,
        "phone|mobile|call|fax|tel|telefon",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        "[A-Z]{2}[0-9]{2}",
        _is_iban,
        0.8,
        "iban|bank|account|konto|compte|cuenta",
        always=False,
    ),
    Kind(
        "social_security",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "[0-9]-[0-9]{2}-[0-9]",
        lambda found: F.lit(True),
        0.4,
        "ssn|social security",
        always=False,
    ),
)
BASE = tuple(k.name for k in KINDS if k.always)


def _running(sizes: Column, start: Column) -> Column:
    """For each number the sum of ``start`` and all numbers before it."""
    empty = F.struct(start.cast("long").alias("at"), F.array().cast("array<bigint>").alias("out"))
    return F.aggregate(
        sizes,
        empty,
        lambda sums, size: F.struct((sums["at"] + size).alias("at"), F.concat(sums["out"], F.array(sums["at"])).alias("out")),
        lambda sums: sums["out"],
    )


def _starts(sizes: Column) -> Column:
    """Like ``_running`` from 0; whole blocks are summed first, so that long lists aren't copied for each number."""
    return F.element_at(F.transform(F.array(sizes), _block_starts), 1)  # a variable, so that the sizes are listed once


def _block_starts(sizes: Column) -> Column:
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int")), lambda i: F.slice(sizes, i * BLOCK + 1, F.lit(BLOCK))
    )
    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0).cast("long"), lambda a, b: a + b))
    return F.flatten(F.zip_with(blocks, _running(totals, F.lit(0)), _running))


def _piece(before: Column, found: Column) -> Column:
    """A match with the length of the text before it and that text's last characters."""
    near = F.lower(F.substring(before, -NEAR, NEAR))
    return F.struct(F.length(before).alias("before"), F.length(found).alias("size"), near.alias("near"), found.alias("found"))


def _span(kind: Kind) -> Callable[[Column, Column], Column]:
    """The span of a piece, given where its text begins."""

    def span(piece: Column, at: Column) -> Column:
        context = F.when(piece["near"].rlike(kind.for_it), 0.2).when(piece["near"].rlike(kind.against), -0.2).otherwise(0.0)
        first = at + piece["before"]
        return F.struct(
            F.lit(kind.name).alias("kind"),
            first.alias("start"),
            (first + piece["size"]).alias("end"),
            F.round(F.least(F.lit(kind.score) + context, F.lit(1.0)), 2).alias("score"),
            kind.confirm(piece["found"]).alias("confirmed"),
        )

    return span


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id`` and its personal data: an array ``found`` of (``kind``, ``start``, ``end``, ``score``).

    Positions count characters, ``end`` excluded. Spans come by kind, in the order of ``KINDS``, then by start. Per kind
    the matches are the leftmost ones that don't overlap; one that is not confirmed is left out and
    not tried again from a later character. Emails, IP addresses, cards and phone numbers are reported whatever their score,
    the other kinds from ``LEAST_SCORE`` on. The score is between 0 and 1.

    A null or empty text has no personal data. Rows keep their id, also a null or repeated one; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # One step for each use of a long expression, so that it is computed once.
    matches = {k.name: F.when(F.col("text").rlike(k.hint), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))) for k in KINDS}
    rows = rows.select("doc_id", "text", *(m.alias(name) for name, m in matches.items()))
    between = {k.name: F.slice(F.split("text", k.pattern, -1), F.lit(1), F.size(k.name)) for k in KINDS}
    pieces = [F.when(F.size(name) > 0, F.zip_with(b, name, _piece)).alias(name) for name, b in between.items()]
    rows = rows.select("doc_id", *pieces)
    spans = []
    for kind in KINDS:
        sizes = F.transform(kind.name, lambda p: (p["before"] + p["size"]).cast("long"))
        spans.append(F.when(F.col(kind.name).isNotNull(), F.zip_with(kind.name, _starts(sizes), _span(kind))))
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint, score: double, confirmed: boolean>>")
    every = F.concat(*(F.coalesce(s, none) for s in spans))
    kept = F.filter(every, lambda s: s["confirmed"] & (s["kind"].isin(*BASE) | (s["score"] >= LEAST_SCORE)))
    found = F.transform(kept, lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end", "score"))))
    return rows.select("doc_id", found.alias("found"))


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Per row the number of emails, IP addresses, cards and phone numbers, a digest of their places, and all places as text."""

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE))
    return find_personal_data(docs).select(
        "doc_id",
        *(count(k) for k in BASE),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.array_max(F.transform("found", lambda s: s["score"])).alias("highest_score"),
    )
