"""Finding and mending faults in the structure of conversations.

A sound conversation is an optional system turn, then pairs of a user and an assistant turn. Each row of a damaged one is
kept, given another role or deleted, and empty turns may be inserted, each at a cost. The cheapest edits are searched
depth first, in alphabetical order of their letters, under a cost bound that rises until a path fits it (iterative-deepening
A*). A table of places that failed with a given rest of the bound keeps the search from entering them again. Long
conversations are searched span by span from the end, each span leading to the solved states of the next, so the
effort grows with their length only in proportion.

Rows reach the search in order, as a stream, so no conversation is ever held with its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
# Added for a truncated turn that stays.
TRUNCATED_COST = 5

SOUND, TRUNCATED, LOST = 0, 1, 2  # a lost row is blank or a duplicate and has to go

# What the turns so far end with. From any state but the last a user turn may follow, after a user an assistant.
START, SYSTEM, ASSISTANT, USER = range(4)
# Rows searched at once.
SPAN = 48
_WHITE = " \t\n\v\f\r"


def _span_edits(rows: tuple[tuple[str, int], ...], state: int, ends: list[tuple[int, tuple | None]]) -> tuple[int, tuple | None]:
    """Cost and edits (as a linked list) from ``state`` over ``rows``, followed by the solved ``ends`` of each state."""
    # At least this much is left to pay from each place on: a faulty row is deleted at best.
    least = [min(cost for cost, _ in ends)] * (len(rows) + 1)
    for i in reversed(range(len(rows))):
        least[i] = least[i + 1] + (COST[DELETE] if rows[i][1] else 0)
    failed: dict[tuple[int, int], int] = {}

    def search(at: int, state: int, left: int) -> tuple | None:
        if at == len(rows):
            cost, edits = ends[state]
            return (edits,) if cost <= left else None
        if left < least[at] or failed.get((at, state), -1) >= left:
            return None
        (role, fault), turn = rows[at], ASSISTANT if state == USER else USER
        stays = TRUNCATED_COST if fault == TRUNCATED else 0
        steps = [(DELETE, at + 1, state, COST[DELETE]), (INSERT, at, turn, COST[INSERT])]
        if fault != LOST:
            if role == "ua"[turn == ASSISTANT]:
                steps.append((KEEP, at + 1, turn, COST[KEEP] + stays))
            elif role == "s" and state == START:
                steps.append((KEEP, at + 1, SYSTEM, COST[KEEP] + stays))
            steps.append((REROLE, at + 1, turn, COST[REROLE] + stays))
        for edit, to, then, cost in steps:
            if cost <= left and (found := search(to, then, left - cost)):
                return ((edit, found[0]),)
        failed[at, state] = left
        return None

    bound = least[0]
    while not (found := search(0, state, bound)):
        bound += 1
    return bound, found[0]


@lru_cache(maxsize=65536)
def cheapest_edits(rows: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of (role initial, fault) rows; of equally cheap ones the first by alphabet."""
    user = (COST[INSERT], (INSERT, None))
    ends = [(0, None), (2 * COST[INSERT], (INSERT, (INSERT, None))), (0, None), user]
    for start in reversed(range(0, len(rows), SPAN)):
        states = range(4) if start else (START,)
        ends = [_span_edits(rows[start : start + SPAN], state, ends) for state in states]
    cost, linked = ends[START]
    edits = []
    while linked:
        edits.append(linked[0])
        linked = linked[1]
    return cost, "".join(edits)


def _fault(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a row; ``seen`` holds digests of the rows before it."""
    body = text.rstrip(_WHITE)
    said = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    again = said in seen
    seen.add(said)
    return "blank" if not body else "duplicate" if again else "truncated" if body[-1] not in ".!?" else None


class _Findings:
    """What the rows of one conversation, given in order, have wrong."""

    def __init__(self) -> None:
        self.rows: list[tuple[str, int]] = []
        self.seen: set[bytes] = set()
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = None
        self.turns = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        initial = role[:1]
        self.illegal += bool(self.rows) and self.rows[-1][0] + initial not in ("su", "ua", "au")
        fault = _fault(role, text, self.seen)
        if fault:
            self.counts[fault] += 1
        self.rows.append((initial, SOUND if not fault else TRUNCATED if fault == "truncated" else LOST))

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (gaps, *self.counts.values(), self.illegal, *cheapest_edits(tuple(self.rows)))


_FOUND = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_FOUND_SCHEMA = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _FOUND), ("audit", pa.string())])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _written(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096, chars: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Record batches of ``rows``, bounded in rows and in characters."""
    held, n = [], 0
    for row in rows:
        held.append(row)
        n += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= size or n >= chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, n = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _said(turns: DataFrame) -> DataFrame:
    """Rows in the types that the search reads; null roles and texts count as one space."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text)


def find_faults(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: its faults and the cheapest edits that mend it.

    Rows of (``conv_id``, ``turn``, ``role``, ``text``) are taken by turn, nulls first, then role and text. ``gaps`` counts
    the numbers missing between the first and the last turn; ``blank``, ``duplicate`` (role and text seen before) and
    ``truncated`` (the text doesn't end in ``.``, ``!`` or ``?``) count each row's first fault; ``illegal`` counts
    neighbours whose roles don't follow each other. ``audit`` has a letter for each edit: D for a deleted row, I for an
    inserted turn, K for a kept row, R for one with a new role. ``cost`` is the sum of their costs.

    Null roles and texts count as one space. Rows without ``conv_id`` form one conversation. Without rows there are no conversations.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            conv, findings = None, None
            for conv_id, turn, role, text in _rows(batches):
                if findings and conv != conv_id:
                    yield (conv, *findings.row())
                    findings = None
                conv, findings = conv_id, findings or _Findings()
                findings.add(turn, role, text)
            if findings:
                yield (conv, *findings.row())

        yield from _written(found(), _FOUND_SCHEMA)

    columns = ", ".join(f"{c} bigint" for c in ("conv_id", *_FOUND))
    rows = _said(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(find, f"{columns}, audit string")


def _mended(rows: Iterator[tuple], begin: Callable[[int | None], None]) -> Iterator[tuple[int | None, str, str, str]]:
    """(``conv_id``, edit, role, text) of each turn that the edits leave, one conversation after the other.

    The first row of each conversation has its edits as text; ``begin`` is called for it.
    """
    conv, edits, at, after = None, "", 0, START

    def inserted() -> Iterator[tuple[int | None, str, str, str]]:
        nonlocal at, after
        while edits[at : at + 1] == INSERT:
            at, after = at + 1, ASSISTANT if after == USER else USER
            yield conv, INSERT, "user" if after == USER else "assistant", ""

    for conv_id, opening, _, role, text in rows:
        if opening:
            conv, edits, at, after = conv_id, text, 0, START
            begin(conv)
        else:
            edit, at = edits[at], at + 1
            if edit != DELETE:
                after = SYSTEM if edit == KEEP and role[:1] == "s" else ASSISTANT if after == USER else USER
                yield conv, edit, role if edit == KEEP else "user" if after == USER else "assistant", text
        yield from inserted()


def _with_edits(turns: DataFrame, faults: DataFrame) -> DataFrame:
    """The rows of each conversation in order, after one that has its edits."""
    opening = faults.select("conv_id", F.lit(True).alias("opening"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = _said(turns).select("conv_id", F.lit(False).alias("opening"), "turn", "role", "text")
    return opening.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("opening"), "turn", "role", "text")


def repaired(turns: DataFrame, faults: DataFrame | None = None) -> DataFrame:
    """The mended conversations: ``conv_id``, ``turn`` (from 0 without gaps), ``role``, ``text`` and ``edit`` (its letter).

    ``faults`` is the result of ``find_faults`` for the same rows, if there is one already.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def numbered() -> Iterator[tuple]:
            turn = 0

            def begin(conv: int | None) -> None:
                nonlocal turn
                turn = 0

            for conv, edit, role, text in _mended(_rows(batches), begin):
                yield conv, turn, role, text, edit
                turn += 1

        yield from _written(numbered(), schema)

    edits = materialize(find_faults(turns), "faults") if faults is None else faults
    return _with_edits(turns, edits).mapInArrow(mend, "conv_id bigint, turn bigint, role string, text string, edit string")


def repair_digests(turns: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """The result of ``find_faults`` with ``repaired_sha256``, the digest of each mended conversation.

    The digest is taken of one line ``role:text`` for each turn. ``every`` may list more ``conv_id`` values: those without
    rows have no faults and no edits, and are empty.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            open_one: list = []  # the conversation, its digest so far, and what joins the next line to it
            done: list[tuple] = []

            def begin(conv: int | None) -> None:
                done.extend((c, h.hexdigest()) for c, h, _ in open_one)
                open_one[:] = [[conv, hashlib.sha256(), ""]]

            for _, _, role, text in _mended(_rows(batches), begin):
                open_one[0][1].update(f"{open_one[0][2]}{role}:{text}".encode())
                open_one[0][2] = "\n"
                yield from done
                done.clear()
            yield from done
            yield from ((c, h.hexdigest()) for c, h, _ in open_one)

        yield from _written(digests(), schema)

    faults = materialize(find_faults(turns), "faults")
    digests = _with_edits(turns, faults).mapInArrow(digest, "conv_id bigint, repaired_sha256 string")
    same = F.col("f.conv_id").eqNullSafe(F.col("d.conv_id"))
    found = faults.alias("f").join(digests.alias("d"), same).select("f.*", "repaired_sha256")
    if every is None:
        return found
    ids = every.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    empty = F.sha2(F.lit(""), 256)
    return (
        ids.alias("i")
        .join(found.alias("r"), F.col("i.conv_id").eqNullSafe(F.col("r.conv_id")), "left")
        .select(
            "i.conv_id",
            *(F.coalesce(F.col(c), F.lit(0)).alias(c) for c in _FOUND),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", empty).alias("repaired_sha256"),
        )
    )
