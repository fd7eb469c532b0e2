"""Toxicity scores from a weighted lexicon.

Texts are folded (lower case, look-alike letters and digit substitutions to plain letters, other
characters to spaces) and searched for all lexicon entries at once with an Aho-Corasick automaton.
Entries match at word starts; of several entries at one place the longest counts, so
a longer phrase of weight zero is an exception to a shorter entry. Phrases match whole words only. The summed weights,
absolute and relative to the length of the text, give the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.labelled import fit_logistic, held_out, labelled_sample, logits, probability

# Look-alike letters (Cyrillic, then Greek) and characters written for letters.
LOOK_ALIKES = dict(zip("аеорсухіјѕкмтнвαεικνορτυχ", "aeopcyxijskmthbaeikvoptux", strict=True))
SUBSTITUTES = dict(zip("013457@$", "oieastas", strict=True))

_FOLD = {c: " " for c in range(128) if not chr(c).isalpha()}
_FOLD |= {0xFF41 + i: chr(97 + i) for i in range(26)}
_FOLD |= {ord(a): b for a, b in {**LOOK_ALIKES, **SUBSTITUTES}.items()}

PREFIX_SIZES = range(3, 13)


def fold(text: str) -> str:
    """Lower case with look-alikes and substitutes replaced; one leading space."""
    return " " + text.lower().translate(_FOLD)


@dataclass
class ToxicityModel:
    """Lexicon entries with their weights (zero for exception phrases) and the score's coefficients."""

    weights: dict[str, float]
    coefficients: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, -30.0]))

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            # Spaces are doubled, so that a phrase can end with one and leave one to the next word.
            found.add_word(" " + entry.replace(" ", "  ") + " " * (" " in entry), weight)
        if not self.weights:
            return None
        found.make_automaton()
        return found

    def features(self, texts: Iterable[str]) -> np.ndarray:
        """Summed weights and summed weights per thousand characters, on a log scale."""
        automaton, out = self.automaton(), []
        for text in texts:
            total = sum(w for _, w in automaton.iter_long(fold(text).replace(" ", "  ") + " ")) if automaton else 0.0
            out.append((math.log1p(total), math.log1p(1000 * total / (len(text) + 100))))
        return np.array(out, float).reshape(-1, 2)

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        return probability(logits(self.features(texts), self.coefficients))


def _prefixes(words: Iterable[str]) -> Iterator[str]:
    for word in words:
        for size in PREFIX_SIZES:
            if len(word) >= size:
                yield word[:size]


def learn(
    texts: list[str], toxic: np.ndarray, least_docs: int = 3, ratio: float = 4.0, deviations: float = 6.0
) -> ToxicityModel:
    """A lexicon of word beginnings that are much more frequent in toxic texts.

    An entry needs ``least_docs`` toxic texts, at least ``ratio`` times the frequency it has in other
    texts, and a share of toxic texts that chance explains only at that many standard ``deviations``.
    Two-word phrases that start with an entry but occur in other texts only are exceptions.
    """
    folded = [fold(t).split() for t in texts]
    sides = [[w for w, y in zip(folded, toxic, strict=True) if y == c] for c in (0, 1)]
    if not all(sides):
        return ToxicityModel({})
    docs = Counter(p for words in sides[1] for p in set(_prefixes(words)))
    wanted = {p for p, n in docs.items() if n >= least_docs}
    clean = Counter(p for words in sides[0] for p in set(_prefixes(words)) if p in wanted)
    n_toxic, n_clean = len(sides[1]), len(sides[0])

    def surprise(p: str) -> float:
        both = (docs[p] + clean[p]) / (n_toxic + n_clean)
        spread = math.sqrt(both * (1 - both) * (1 / n_toxic + 1 / n_clean)) or 1e-9
        return (docs[p] / n_toxic - clean[p] / n_clean) / spread

    wanted = {p for p in wanted if surprise(p) >= deviations}
    counts = [Counter(p for words in side for p in _prefixes(words) if p in wanted) for side in sides]
    size = [sum(map(len, side)) + 1 for side in sides]
    weight = {p: math.log((counts[1][p] + 0.5) / size[1]) - math.log((counts[0][p] + 0.5) / size[0]) for p in wanted}
    entries = {p: w for p, w in weight.items() if w >= math.log(ratio)}
    for p in sorted(entries, key=len, reverse=True):
        shorter = p[:-1]
        if shorter in entries and counts[1][p] >= 0.95 * counts[1][shorter]:
            del entries[shorter]
    for p in sorted(entries, key=len, reverse=True):
        if any(entries.get(p[:k], -9.0) >= entries[p] - math.log(2) for k in range(PREFIX_SIZES[0], len(p))):
            del entries[p]
    # What longer entries don't explain of a shorter one must be frequent in toxic texts by itself.
    for p in sorted(entries, key=len, reverse=True):
        below = [q for q in entries if q != p and q.startswith(p)]
        top = [q for q in below if not any(q != r and q.startswith(r) for r in below)]
        rest = [counts[c][p] - sum(counts[c][q] for q in top) for c in (0, 1)]
        if rest[1] < least_docs or (rest[1] + 0.5) / size[1] < ratio * (rest[0] + 0.5) / size[0]:
            del entries[p]
    phrases = [Counter(), Counter()]
    for c, side in enumerate(sides):
        for words in side:
            for a, b in zip(words, words[1:], strict=False):
                if any(a[:k] in entries for k in PREFIX_SIZES):
                    phrases[c][f"{a} {b}"] += 1
    exceptions = {p: 0.0 for p, n in phrases[0].items() if n >= least_docs and not phrases[1][p]}
    model = ToxicityModel(entries | exceptions)
    share = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum())) * len(toxic)
    model.coefficients = fit_logistic(model.features(texts), toxic, share, ridge=0.1)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Learn a model from at most ``per_class`` labelled documents of each class (``labels.toxic``).

    Held-out ids are never read. Without labels of both classes the model scores every text near zero.
    """
    sample = labelled_sample(labels, "toxic", per_class)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    rows = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label").collect()
    rows.sort(key=lambda r: (r[0], r[1]))
    return learn([r[1] for r in rows], np.array([r[2] for r in rows], int))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every row.

    A null text scores as an empty one. Rows keep their id, also null or repeated ones.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(t or "" for t in batch.column("text").to_pylist())
            arrays = [batch.column("doc_id"), batch.column("held_out"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "held_out", "score", "predicted"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return ids.mapInArrow(score, "doc_id bigint, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; columns unchanged."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(t or "" for t in batch.column("text").to_pylist())
            yield batch.filter(pc.less(pa.array(scores), threshold))

    return docs.mapInArrow(clean, docs.schema)
