"""Document quality by co-training two classifiers on separate views.

One classifier sees the text's content (frequencies of hashed letter pairs), the other what a
crawler notes about the page (language, source, size, line structure, character classes). In every round
each of them scores all unlabelled documents and labels those it is surest about for the other one. Both are then
calibrated on labelled documents kept back for that, and their log-odds are averaged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.labelled import fit_logistic, held_out, labelled_sample, logits, probability
from shelfwise.llm.words import utf8
from shelfwise.session import materialize, temporary_tables

CONTENT, METADATA = 256, 25
SIDES = (slice(0, CONTENT), slice(CONTENT, None))
# A classifier is sure of a label that it gives nine tenths or more.
SURE = float(np.log(9))
# The surest documents of all tasks are narrowed down in so many tasks before they reach the driver.
MERGE_TASKS = 16


def _kinds() -> np.ndarray:
    """The class of each byte: letters, capitals, digits, spaces, line ends, punctuation, beyond ASCII."""
    out = np.full(256, 5)
    out[ord("a") : ord("z") + 1], out[ord("A") : ord("Z") + 1], out[ord("0") : ord("9") + 1] = 0, 1, 2
    out[[9, 32]], out[[10, 13]], out[128:] = 3, 4, 6
    return out


_KIND = _kinds()
_PAIR = np.arange(65536, dtype=np.uint32) * np.uint32(2654435761) >> np.uint32(24)


def views(batch: pa.RecordBatch) -> np.ndarray:
    """Both views of each row (``text``, ``lang``, ``source``) side by side."""
    data, bounds = utf8(batch.column("text"))
    out = np.zeros((batch.num_rows, CONTENT + METADATA), np.float32)
    names = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
    for row, a, b, (lang, source) in zip(out, bounds[:-1], bounds[1:], names, strict=True):
        text = data[a:b]
        size = len(text) + 1
        pairs = np.bincount(text[:-1].astype(np.uint16) * np.uint16(256) + text[1:], minlength=65536) if b - a > 70000 else None
        if pairs is not None:
            content = np.bincount(_PAIR, pairs, CONTENT)
        else:
            content = np.bincount(_PAIR[text[:-1].astype(np.uint16) * np.uint16(256) + text[1:]], minlength=CONTENT)
        row[:CONTENT] = 4 * np.sqrt(content / size)
        kinds = np.bincount(_KIND[text], minlength=7)
        row[CONTENT : CONTENT + 7] = 2 * np.sqrt(kinds / size)
        row[CONTENT + 7] = np.log(size) / 5
        row[CONTENT + 8] = np.log1p(size / (1 + kinds[4])) / 5
        row[CONTENT + 9 + zlib.crc32(str(lang).encode()) % 8] = 1
        row[CONTENT + 17 + zlib.crc32(str(source).encode()) % 8] = 0.5
    return out


@dataclass
class QualityModel:
    """Weights of both views and their calibration (slope and intercept)."""

    weights: list[np.ndarray]
    calibration: list[np.ndarray]

    def scores(self, x: np.ndarray) -> np.ndarray:
        sides = zip((x[:, :CONTENT], x[:, CONTENT:]), self.weights, self.calibration, strict=True)
        return probability(sum(logits(logits(v, w)[:, None], c) for v, w, c in sides) / 2)


def _best(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` surest rows for each learner and label; copies of a page count once."""
    rows = rows.sort_values(["doubt", "page"]).drop_duplicates(["learner", "label", "page"])
    return rows.groupby(["learner", "label"]).head(most)


def surest(pool: DataFrame, weights: list[np.ndarray], most: int, taught: list[np.ndarray]) -> pd.DataFrame:
    """The pages of the whole ``pool`` (``page``, ``views``) that each classifier is surest about.

    Returns at most ``most`` rows for each ``learner`` (the other classifier) and ``label``, without the pages
    that the learner was ``taught`` before.
    """
    columns = ["learner", "label", "doubt", "page", "views"]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame(columns=columns)
        for batch in batches:
            x, found = _unpack(batch["views"]), [best] if len(best) else []
            for learner, teacher in ((1, 0), (0, 1)):
                logit = logits(x[:, SIDES[teacher]], weights[teacher])
                fresh = ~np.isin(batch["page"].to_numpy(), taught[learner])
                for label, doubt in enumerate((logit, -logit)):
                    sure = fresh & (doubt < -SURE)
                    found.append(_best(batch[sure].assign(learner=learner, label=label, doubt=doubt[sure]), most))
            best = _best(pd.concat(found), most)
        if len(best):
            yield best[columns]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = None
        for batch in batches:
            best = _best(batch if best is None else pd.concat([best, batch]), most)
        if best is not None:
            yield best

    schema = "learner int, label int, doubt double, page bigint, views binary"
    rows = pool.select("page", "views").mapInPandas(judge, schema).repartition(MERGE_TASKS).mapInPandas(merge, schema)
    return _best(pd.DataFrame(rows.collect(), columns=columns), most)


def co_train(x: np.ndarray, y: np.ndarray, pool: DataFrame, rounds: int = 4, share: float = 0.05, most: int = 300) -> QualityModel:
    """Fit both views on labelled rows and all rows of an unlabelled pool.

    In each of ``rounds`` each classifier hands the other the pages of the pool that it is surest about, on either
    side a ``share`` of the pool or ``most`` of them. Every fourth labelled row is kept back for the calibration.
    """
    back = np.arange(len(y)) % 4 == 3
    lessons = [(x[~back][:, s], y[~back].astype(float), np.ones(int((~back).sum()))) for s in SIDES]
    taught = [np.empty(0, np.int64) for _ in SIDES]
    weights = [fit_logistic(*t) for t in lessons]
    n = min(most, int(share * pool.count()))
    for _ in range(rounds if n else 0):
        found = surest(pool, weights, n, taught)
        for learner, new in found.groupby("learner"):
            a, b, c = lessons[learner]
            rows = _unpack(new["views"])[:, SIDES[learner]]
            lessons[learner] = np.concatenate([a, rows]), np.append(b, new["label"].astype(float)), np.append(c, np.full(len(new), 0.3))
            taught[learner] = np.append(taught[learner], new["page"].to_numpy(np.int64))
        weights = [fit_logistic(*t) for t in lessons]
    calibration = [fit_logistic(logits(x[back][:, s], w)[:, None], y[back], ridge=0.01) for s, w in zip(SIDES, weights, strict=True)]
    return QualityModel(weights, calibration)


def _unpack(packed: Iterable[bytes]) -> np.ndarray:
    """Packed views as rows of one matrix."""
    return np.frombuffer(b"".join(packed), np.float32).reshape(-1, CONTENT + METADATA)


def _view_rows(docs: DataFrame, *more: str) -> DataFrame:
    """``more`` columns and the packed views of each row."""

    def view(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([row.tobytes() for row in views(batch)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in more), packed], [*more, "views"])

    kinds = dict(docs.dtypes)
    return docs.mapInArrow(view, ", ".join(f"{c} {kinds[c]}" for c in more) + ", views binary")


def _inputs(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source")


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> QualityModel | None:
    """Co-train on at most ``per_class`` labelled documents of each class and all unlabelled ones.

    Held-out ids are not used. Returns None without labels of both classes.
    """
    sample = labelled_sample(labels, "quality", per_class)
    rows = _view_rows(_inputs(docs).join(F.broadcast(sample), "doc_id"), "doc_id", "label").collect()
    rows.sort(key=lambda r: (r[0] * 2654435761 % (1 << 32), r[0], r[2]))
    y = np.array([r[1] for r in rows], int)
    if not {0, 1} <= set(y.tolist()):
        return None
    usable = _inputs(docs).where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
    known = labels.where("quality is not null").select(F.col("doc_id").cast("long").alias("doc_id"))
    # Joined after the texts are turned into views, which are smaller to move.
    free = _view_rows(usable, "doc_id").join(known, "doc_id", "left_anti")
    with temporary_tables(docs.sparkSession):
        pool = materialize(free.select(F.xxhash64("views").alias("page"), "views"), "quality-views")
        return co_train(_unpack(r[2] for r in rows), y, pool)


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``kept`` (from ``threshold`` on) of every row.

    Null texts score as empty, null languages and sources as values of their own. Without
    a model every document scores 0.5 and is kept.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(views(batch)) if model else np.full(batch.num_rows, 0.5)
            arrays = [batch.column("doc_id"), batch.column("held_out"), pa.array(scores), pa.array(scores >= threshold)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "held_out", "score", "kept"])

    rows = _inputs(docs).withColumn("held_out", held_out(F.col("doc_id")))
    return rows.mapInArrow(score, "doc_id bigint, held_out boolean, score double, kept boolean")
