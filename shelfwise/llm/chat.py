"""Chat conversations as prefix trees of formatted turns.

Conversations that begin with the same turns share those turns: a tree over all turn
sequences is walked depth first and written as packs of segments, one segment for each tree node.
A segment carries the position of its first token (or character) along its own conversation and the
intervals of the pack that it may attend to (its ancestors), so every conversation reads as if it stood
alone. Packs have a bounded size; a conversation start shared by very many is written once for each pack.

The template marks a turn as ``<|im_start|>role``, a line end, the text, ``<|im_end|>`` and a line end. Inside roles and
texts ``<|`` becomes ``<\\|`` and backslashes between the two characters are doubled up by one, so no text
can forge a mark, and reading it back gives the same text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.token_counts import MergeTable, TokenCounter
from shelfwise.session import materialize

START, END = "<|im_start|>", "<|im_end|>"
PACK_CHARS = 200_000

SEGMENTS = (
    "pack string, place int, node string, leaf boolean, start bigint, end bigint, position bigint, "
    "ancestors array<struct<start: bigint, end: bigint>>, loss_start bigint, loss_end bigint, text string"
)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn and the part of it that an assistant's turn is trained on (its text)."""
    name = escape(role).replace("\\", "\\\\").replace("\n", "\\n")
    head, body = f"{START}{name}\n", escape(text)
    loss = (len(head), len(head) + len(body)) if role == "assistant" else (0, 0)
    return f"{head}{body}{END}\n", *loss


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    out = []
    for part in formatted.split(START)[1:]:
        name, _, rest = part.partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name)
        out.append((unescape(role), unescape(rest[: rest.rindex(END)])))
    return out


def conversations(turns: DataFrame) -> DataFrame:
    """(``conv_id``, ``leaf``, ``path``, ``turns``): the hash of every prefix, and the turns in order.

    Turns are ordered by ``turn`` (null first), then role and text. Null roles and texts count as
    empty, repeated turns are kept, and rows without ``conv_id`` form one conversation.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    convs = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def extend(path, t):
        before = F.coalesce(F.try_element_at(path, F.lit(-1)), F.lit(""))
        node = F.md5(F.concat_ws(":", before, F.length(t["role"]), t["role"], t["text"]))
        return F.concat(path, F.array(node))

    path = F.aggregate("turns", F.array().cast("array<string>"), extend)
    return convs.withColumn("path", path).select("conv_id", F.element_at("path", -1).alias("leaf"), "path", "turns")


def pack(convs: DataFrame, pack_chars: int = PACK_CHARS, tokenizer_json: str | None = None) -> DataFrame:
    """Segments (see ``SEGMENTS``) of the prefix tree over the conversations' ``path`` and ``turns``.

    ``start`` and ``end`` place a segment in its pack, ``position`` is its first position id;
    the others follow one by one. ``leaf`` marks the end of a conversation; each distinct conversation has one.

    Places, positions and loss spans count tokens of ``tokenizer_json``, the text of a byte-level BPE tokenizer file,
    or characters without one. What comes before, in and after a segment's loss span is to be encoded
    separately, so that the span holds whole tokens.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(MergeTable(tokenizer_json)) if tokenizer_json else None
        name, size, chars, place, above = "", 0, 0, 0, []  # above: node, start, end and next position on the current path
        for batch in batches:
            rows = []
            for path, turns in zip(batch.column("path").to_pylist(), batch.column("turns").to_pylist(), strict=True):
                if not name or chars >= pack_chars:
                    name, size, chars, place, above = path[-1], 0, 0, 0, []
                shared = 0
                while shared < min(len(above), len(path)) and above[shared][0] == path[shared]:
                    shared += 1
                del above[shared:]
                for node, turn in zip(path[shared:], turns[shared:], strict=True):
                    text, loss_start, loss_end = format_turn(turn["role"], turn["text"])
                    length = len(text)
                    if counter:
                        before, inside, after = counter.count([text[:loss_start], text[loss_start:loss_end], text[loss_end:]])
                        length, loss_start, loss_end = before + inside + after, before, before + inside
                    position = above[-1][3] if above else 0
                    ancestors = [{"start": a[1], "end": a[2]} for a in above]
                    end = size + length
                    rows.append((name, place, node, node == path[-1], size, end, position, ancestors, loss_start, loss_end, text))
                    above.append((node, size, end, position + length))
                    size, chars, place = end, chars + len(text), place + 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kinds = [pa.string(), pa.int32(), pa.string(), pa.bool_(), *[pa.int64()] * 3, span, *[pa.int64()] * 2, pa.string()]
    names = ["pack", "place", "node", "leaf", "start", "end", "position", "ancestors", "loss_start", "loss_end", "text"]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    distinct = convs.groupBy("leaf").agg(F.first("path").alias("path"), F.first("turns").alias("turns"))
    return distinct.repartitionByRange("path").sortWithinPartitions("path").select("path", "turns").mapInArrow(walk, SEGMENTS)


def read_back(segments: DataFrame) -> DataFrame:
    """Digests of every distinct conversation, read from its leaf segment and the intervals that one attends to.

    The segments' places must count characters.
    """

    def read(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        whole = "".join(rows["text"])
        mask = {r.start: (r.start + r.loss_start, r.start + r.loss_end) for r in rows.itertuples()}
        out = []
        for leaf in rows[rows["leaf"]].itertuples():
            spans = [(a["start"], a["end"]) for a in leaf.ancestors] + [(leaf.start, leaf.end)]
            text = "".join(whole[a:b] for a, b in spans)
            turns = read_turns(text)
            said = "".join(f"{role}\n{t}\n" for role, t in turns)
            loss = "".join(unescape(whole[slice(*mask[a])]) for a, _ in spans)
            digests = [hashlib.sha256(t.encode()).hexdigest() for t in (said, loss)]
            out.append((leaf.node, len(turns), digests[0], len(loss), digests[1], len(text)))
        return pd.DataFrame(out, columns=["leaf", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    schema = "leaf string, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return segments.groupBy("pack").applyInPandas(read, schema)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, then read each of them back: one row of digests for each ``conv_id``."""
    convs = materialize(conversations(turns), "conversations")
    segments = materialize(pack(convs), "chat-segments")
    digests = materialize(read_back(segments), "chat-digests")
    return convs.select("conv_id", "leaf").join(digests, "leaf").drop("leaf")
