"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens; the distinct ones of a batch are held as one flat array of
symbols with sequence bounds. In every step each sequence merges all occurrences
of its lowest-ranked pair, all sequences at once, until no pair has a rank. A
merge only creates pairs of higher rank, so this equals merging one pair after another.
What remains of a sequence is its token count.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import runs, utf8

# How the byte-level vocabularies of this family cut text before merging.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Distinct pre-tokens whose counts a worker remembers before it starts afresh.
REMEMBERED = 300_000
_NO_RANK = np.int64(1 << 40)


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeTable:
    """Ranked symbol pairs of a tokenizer file in the JSON format of the ``tokenizers`` library."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model, pre = spec["model"], spec["pre_tokenizer"]
        plain = all(not a[k] for a in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized"))
        if model["type"] != "BPE" or pre["type"] != "ByteLevel" or pre["add_prefix_space"] or spec["normalizer"] or not plain:
            raise ValueError("only byte-level BPE files without normalizer are supported")
        ids, letters = model["vocab"], _byte_letters()
        self.specials = [a["content"] for a in spec["added_tokens"]]
        self.width = np.int64(max(ids.values()) + 1)
        self.symbols = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.symbols[byte] = ids[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] * int(self.width) + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[at] == pair, self.ranks[at], _NO_RANK)

    def count(self, sequences: list[bytes]) -> np.ndarray:
        """The number of symbols left of each non-empty byte sequence after all merges."""
        lengths = np.array([len(s) for s in sequences], np.int64)
        counts = lengths.copy()
        symbols = self.symbols[np.frombuffer(b"".join(sequences), np.uint8)]
        active = np.arange(len(sequences))
        rank = np.full(len(symbols), _NO_RANK)  # of the pair that starts at each symbol
        rank[:-1] = self._rank(symbols[:-1], symbols[1:])
        rank[np.cumsum(lengths) - 1] = _NO_RANK
        while len(active):
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(rank, starts)
            going = best < _NO_RANK
            if not going.all():
                counts[active[~going]] = lengths[~going]
                keep = np.repeat(going, lengths)
                symbols, rank = symbols[keep], rank[keep]
                active, lengths, best = active[going], lengths[going], best[going]
                if not len(active):
                    break
            at = np.flatnonzero(rank == np.repeat(best, lengths))
            # Overlapping pairs of one repeated symbol: every second one merges, from the left.
            fresh = np.concatenate([[True], at[1:] != at[:-1] + 1])
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(lengths) - 1] = True
            last[at] = last[at + 1]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            lengths = np.add.reduceat(keep.astype(np.int64), np.cumsum(lengths) - lengths)
            symbols, rank, last = symbols[keep], rank[keep], last[keep]
            now = at - np.arange(len(at))
            for i in (now, now[now > 0] - 1):
                after = np.minimum(i + 1, len(symbols) - 1)
                rank[i] = np.where(last[i], _NO_RANK, self._rank(symbols[i], symbols[after]))
        return counts


class TokenCounter:
    """Counts tokens of texts, remembering the counts of pre-tokens seen before."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.known: dict[str, int] = {}
        self.split = regex.compile("|".join(map(regex.escape, sorted(table.specials, key=len, reverse=True))) or r"(?!)")

    def count(self, texts: list[str]) -> list[int]:
        cut, extra = [], []
        for text in texts:
            parts = self.split.split(text)
            extra.append(len(parts) - 1)
            cut.append([p for part in parts for p in PRE_TOKEN.findall(part)])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*cut) - self.known.keys())
        if new:
            self.known.update(zip(new, self.table.count([p.encode() for p in new]).tolist(), strict=True))
        return [n + sum(map(self.known.__getitem__, tokens)) for n, tokens in zip(extra, cut, strict=True)]


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    ``tokenizer_json`` is the text of a byte-level BPE tokenizer file. Texts are
    counted whole, without begin or end tokens; a special token's string inside
    a text counts as that one token. A null text counts as empty. Rows keep
    their ``doc_id``, also null or repeated ones; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(MergeTable(tokenizer_json))
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            _, bounds = utf8(texts)
            found: list[int] = []
            for i, j in runs(bounds):
                found += counter.count(texts.slice(i, j - i).to_pylist())
            n = np.array(found, np.int64)
            arrays = [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(n), pa.array(n > limit)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, schema)
