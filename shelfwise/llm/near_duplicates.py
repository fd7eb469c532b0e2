"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document's sketch has a fixed number of coordinates. In each round every
shingle of the document is hashed to one coordinate with a random value, and a
coordinate keeps the smallest value of the first round that reaches it. The second half
of the rounds visits the coordinates one by one, so every coordinate fills even
for a single shingle, and the share of equal coordinates of two sketches is
concentrated around the Jaccard similarity of the two shingle sets. Documents that agree
on a whole band of coordinates are compared on their full sets.

Large groups are never expanded into all pairs: documents with equal sets are
first merged into one representative, and the members of each band bucket are
compared with its leader. Only documents that this leaves apart from most of their
bucket are then compared with all its members, in blocks of bounded size. Where these are many, such as pages that only share a
template, the bucket is split first: similar documents share one of their rarest shingles, so only
documents tied by those stay together. Pairs whose sketches
differ too much for the wanted similarity, such as documents that share one long passage, are
left out before their sets are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.words import distinct, mix, text_shingles
from shelfwise.plans.joins import hot_keys, salted_join
from shelfwise.session import bucketed, materialize, temporary_tables

# Coordinates of a sketch. Bands take the first ones; one bit of each is kept for comparing sketches.
COORDINATES = 512
# Documents on either side of a block that one task compares.
BLOCK = 256
# Documents that are compared with one copy of their leader's text.
LED = 4096
# A bucket is split by rare shingles if more blocks than this would each be compared with the whole bucket.
FEW_BLOCKS = 4
# Shingles are ordered by how often they occur, counted together where their hashes are equal modulo this.
COUNTED = 1 << 20


def sketch(items: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` coordinates of a non-empty set of 64-bit hashes.

    Values hold the round in their upper half, so the minimum prefers earlier rounds
    and rounds computed after the last coordinate was filled change nothing.
    """
    out = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    low, half = np.uint64(0xFFFFFFFF), np.uint64(32)
    done = 0
    while done < 2 * size:
        more = min(max(1, 3 * size // len(items)), (size if done < size else 2 * size) - done)
        rounds = np.arange(done, done + more, dtype=np.uint64)
        h = mix(items[:, None] ^ mix(rounds + np.uint64(1)))
        if done < size:
            at = ((h >> half) * np.uint64(size)) >> half
        else:
            at = np.broadcast_to(rounds - np.uint64(size), h.shape)
        np.minimum.at(out, at.ravel().astype(np.intp), ((h & low) | (rounds << half)).ravel())
        done += more
        if out.max() >> half < 2 * size:
            break
    return out


def signatures(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """Per document: size and two checksums of its shingle set, its band hashes and one bit of each coordinate."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            size, sums, keys, bits = np.zeros(n, np.int64), np.zeros((2, n), np.uint64), [], []
            for i, shingles in enumerate(text_shingles(batch.column("text"), words)):
                items = distinct(shingles)
                size[i] = len(items)
                sums[:, i] = items.sum(dtype=np.uint64), mix(items + np.uint64(1)).sum(dtype=np.uint64)
                if len(items):
                    key = np.arange(bands, dtype=np.uint64)
                    coordinates = sketch(items, COORDINATES)
                    for column in coordinates[: bands * rows].reshape(bands, rows).T:
                        key = mix(key * np.uint64(31) + column)
                    keys.append(key)
                    bits.append(np.packbits(mix(coordinates).astype(np.uint8) & 1).view(np.uint64))

            def lists(parts: list[np.ndarray], length: int, filled: np.ndarray = size > 0) -> pa.Array:
                ends = np.concatenate([[0], np.cumsum(length * filled)]).astype(np.int32)
                flat = np.concatenate([*parts, np.empty(0, np.uint64)])
                return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))

            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(size),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    lists(keys, bands),
                    lists(bits, COORDINATES // 64),
                ],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "bands", "bits"],
            )

    schema = "doc_id bigint, n_shingles bigint, sum_a bigint, sum_b bigint, bands array<bigint>, bits array<bigint>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, schema)


def _with_roles(docs: DataFrame, members: DataFrame, nearest: DataFrame) -> DataFrame:
    """The texts of ``members``, each with its nearest leader; leaders with the ``parts`` that their documents are dealt to."""
    parts = nearest.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / LED).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part")
    led = nearest.join(parts, "a").select(F.col("b").alias("id"), F.col("a").alias("leader"), part)
    roles = members.select("id").distinct().join(led, "id", "left").join(parts.withColumnRenamed("a", "id"), "id", "left")
    return docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(roles, "id")


def _verified(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of a leader and a document whose full shingle sets have the wanted similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            sides = (text_shingles(batch.column(c), words) for c in ("text_a", "text_b"))
            for x, y in zip(*sides, strict=True):
                x, y = distinct(x), distinct(y)
                both = len(x) + len(y) - len(distinct(np.concatenate([x, y])))
                keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    led = texts.where("leader is not null").select(F.col("leader").alias("a"), "part", F.col("id").alias("b"), F.col("text").alias("text_b"))
    each_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    leaders = texts.where("parts is not null").select(F.col("id").alias("a"), each_part, F.col("text").alias("text_a"))
    return led.join(leaders, ["a", "part"]).select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def _apart(x: str, y: str) -> Column:
    """The number of sketch bits in which two documents differ."""
    return sum((F.bit_count(F.col(x)[i].bitwiseXOR(F.col(y)[i])) for i in range(COORDINATES // 64)), F.lit(0))


def _most_apart(percent: int) -> int:
    """Differing bits that a pair of the wanted similarity exceeds with a chance below one in a million."""
    share = (1 - percent / 100) / 2
    return math.ceil(COORDINATES * share + 5 * math.sqrt(COORDINATES * share * (1 - share)))


def _led(members: DataFrame, bits: DataFrame) -> DataFrame:
    """(``id``, ``bits``, ``leader``, ``met``, ``leader_bits``) of each document and each leader of its buckets.

    A bucket is led by the member that meets most others over all its buckets: of a group
    of edited copies that is the one closest to their common origin.
    """
    met = materialize(members.groupBy("id").agg(F.sum("n").alias("met")), "met")
    leaders = members.join(met, "id").groupBy("key").agg(F.max(F.struct("met", "id")).alias("leader"))
    leaders = materialize(leaders, "leaders")
    led = members.join(leaders, "key").select("id", F.col("leader.id").alias("leader"), F.col("leader.met").alias("met"))
    leader_bits = bits.select(F.col("id").alias("leader"), F.col("bits").alias("leader_bits"))
    return led.distinct().join(bits, "id").join(leader_bits, "leader")


def _nearest_leaders(led: DataFrame, most_apart: int) -> DataFrame:
    """Pairs (``a``, ``b``) of each document's nearest leader and itself."""
    near = led.where("id != leader").select("id", "leader", _apart("bits", "leader_bits").alias("apart"))
    near = near.where(F.col("apart") <= most_apart).groupBy("id").agg(F.min(F.struct("apart", "leader")).alias("best"))
    return near.select(F.col("best.leader").alias("a"), F.col("id").alias("b"))


def _shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """The number of documents that hold a shingle, by its hash modulo ``COUNTED``: an array of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTED, np.int64)
        for batch in batches:
            for shingles in text_shingles(batch.column("text"), words):
                np.add.at(total, distinct(shingles) % np.uint64(COUNTED), 1)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["slot", "n"])

    sums = texts.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(COUNTED, np.int64)
    out[sums["slot"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return out


def _families(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(``id``, ``family``): documents tied by shared rare shingles, directly or over others.

    Of n shingles a document shares at least ``percent`` with a similar one. So among the rarest of both, all but that share and
    one more, there is a common one, whatever the order of shingles is, as long as it is the same for all.
    """
    counts = _shingle_counts(texts, words)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for shingles in text_shingles(batch.column("text"), words):
                shingles = distinct(shingles)
                order = np.lexsort((shingles, counts[shingles % np.uint64(COUNTED)]))
                kept.append(shingles[order[: len(shingles) + 1 - math.ceil(len(shingles) * percent / 100)]])
            ids = np.repeat(batch.column("id").to_numpy(), [len(k) for k in kept])
            flat = np.concatenate([*kept, np.empty(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(flat)], ["id", "shingle"])

    rare = materialize(texts.select("id", "text").mapInArrow(rarest, "id bigint, shingle bigint"), "rare-shingles")
    shared = rare.groupBy("shingle").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last").select("shingle", "a")
    ties = salted_join(rare, shared, "shingle", "id", hot_keys(rare, "shingle")).where("id != a")
    return connected_components(ties.select("a", F.col("id").alias("b"))).withColumnRenamed("component", "family")


def _open_groups(rows: DataFrame) -> DataFrame:
    """Per leader and family: its most frequent tie, the blocks of documents without it, and those of all; none if all have it."""
    of = ["leader", "family"]
    ties = rows.groupBy(*of, "tie").agg(F.count(F.lit(1)).alias("n"))
    groups = ties.groupBy(*of).agg(F.sum("n").alias("n"), F.max(F.struct("n", "tie")).alias("top")).where("n > top.n")
    return groups.select(
        *of,
        F.col("top.tie").alias("top"),
        F.ceil((F.col("n") - F.col("top.n")) / BLOCK).cast("int").alias("rest_parts"),
        F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"),
    )


def _linked_blocks(led: DataFrame, links: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the documents of a leader that are not yet linked to a common one.

    Every document carries the best-met leader that it is linked to. Those without the most frequent
    one among a leader's documents are compared with all of them, or with those of their family if there are many.
    """
    tied = links.join(led.select(F.col("leader").alias("a"), "met").distinct(), "a").groupBy(F.col("b").alias("id"))
    tied = materialize(tied.agg(F.max(F.struct("met", "a"))["a"].alias("tie")), "ties")
    rows = led.select("leader", "id", "bits").join(tied, "id", "left").withColumn("tie", F.coalesce("tie", "id"))
    rows = materialize(rows.withColumn("family", F.lit(0).cast("long")), "led")
    groups = materialize(_open_groups(rows), "groups")
    crowded = groups.where(F.col("rest_parts") > FEW_BLOCKS).select("leader")
    if not crowded.isEmpty():
        inside = materialize(rows.join(crowded, "leader", "left_semi").drop("family"), "crowded")
        families = _families(texts.join(inside.select("id").distinct(), "id"), words, percent)
        rows = rows.join(crowded, "leader", "left_anti").unionByName(inside.join(families, "id"))
        rows = materialize(rows, "split")
        groups = materialize(_open_groups(rows), "groups")
    rows = materialize(rows.join(groups, ["leader", "family"]).join(texts, "id"), "open-members")

    def dealt(df: DataFrame, own: str, n: str, other: str, copies: str) -> DataFrame:
        df = df.withColumn(own, F.pmod(F.xxhash64("id"), n)).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(copies) - 1)))
        return df.select("leader", "family", F.col("row").cast("int"), F.col("col").cast("int"), "id", "tie", "bits", "text")

    most_apart = _most_apart(percent)

    def compare(rest: pd.DataFrame, every: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int]] = []
        if len(rest) and len(every):
            sets = [[distinct(x) for x in text_shingles(pa.array(side["text"], pa.string()), words)] for side in (rest, every)]
            bits = [np.array(side["bits"].tolist(), np.int64).view(np.uint64) for side in (rest, every)]
            sizes = np.array([len(y) for y in sets[1]])
            ids, ties, own_ties = every["id"].to_numpy(), every["tie"].to_numpy().copy(), rest["tie"].to_numpy().copy()
            for k, (x, own, own_id) in enumerate(zip(sets[0], bits[0], rest["id"], strict=True)):
                apart = np.bitwise_count(bits[1] ^ own).sum(axis=1)
                near = np.flatnonzero((apart <= most_apart) & (ties != own_ties[k]) & (100 * np.minimum(sizes, len(x)) >= percent * np.maximum(sizes, len(x))))
                if not len(near):
                    continue
                flat = np.concatenate([sets[1][i] for i in near])
                hits = x[np.minimum(np.searchsorted(x, flat), len(x) - 1)] == flat
                both = np.add.reduceat(hits.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
                linked = near[100 * both >= percent * (len(x) + sizes[near] - both)]
                for i in linked:  # only links between documents that no earlier one connects
                    if (tie := ties[i]) != own_ties[k]:
                        found.append((own_id, ids[i]))
                        ties[ties == tie] = own_ties[k]
                        own_ties[own_ties == tie] = own_ties[k]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    rest = dealt(rows.where("tie != top"), "row", "rest_parts", "col", "parts").groupBy("leader", "family", "row", "col")
    every = dealt(rows, "col", "parts", "row", "rest_parts").groupBy("leader", "family", "row", "col")
    return rest.cogroup(every).applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 30, rows: int = 5
) -> DataFrame:
    """Link documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row is returned for
    each input row: ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (smallest id reachable over links) and ``kept`` (true for that one).
    A pair at exactly 80 percent is missed with probability 7e-6 (30 bands of 5).

    A null or blank text has no shingles and is linked with nothing. A row without
    id is linked with nothing, has no component and is kept. Rows that
    share an id are one document with several texts.
    """
    with temporary_tables(docs.sparkSession):
        return materialize(_grouped(docs, words, percent, bands, rows), "near-duplicates", result=True)


def _grouped(docs: DataFrame, words: int, percent: int, bands: int, rows: int) -> DataFrame:
    signed = materialize(signatures(docs, words, bands, rows), "signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    same_set = ["n_shingles", "sum_a", "sum_b"]
    sets = materialize(filled.groupBy(same_set).agg(F.min("doc_id").alias("id")), "distinct-sets")
    classes = materialize(filled.join(sets, same_set).select("doc_id", "id", "bands", "bits"), "classes")
    first = classes.where("doc_id = id")
    keyed = first.select("id", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = materialize(keyed.join(shared, "key"), "buckets")

    # An id with several texts ties their classes together.
    several = classes.groupBy("doc_id").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("a", "b")
    led = materialize(_led(members, first.select("id", "bits").distinct()), "led")
    nearest = materialize(_nearest_leaders(led, _most_apart(percent)), "pairs")
    # Only documents that share a bucket are moved, together with the leader they are compared with.
    texts = materialize(_with_roles(docs, members, nearest), "texts")
    links = materialize(_verified(texts, words, percent), "links")
    more = _linked_blocks(led, links, texts.select("id", "text"), words, percent)
    found = connected_components(links.unionByName(more).unionByName(several))
    groups = classes.select("doc_id", "id").distinct().join(found, "id", "left")
    groups = groups.groupBy("doc_id").agg(F.min(F.coalesce("component", "id")).alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles")
        .join(groups, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns unchanged.

    Of rows that share the id kept, one of each text stays. Rows without id all stay.
    """
    with temporary_tables(docs.sparkSession):
        # The texts are dealt by id once. After that only ids and the texts that are compared move.
        docs = bucketed(docs, "documents-by-id", "doc_id", result=True)
        by_id = near_duplicates(docs, words, percent).where("doc_id is not null").groupBy("doc_id")
        found = by_id.agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("not kept or n > 1")
        found = materialize(found.withColumnRenamed("doc_id", "shelfwise_doc_id"), "dropped", result=True)
    same = F.col("doc_id").cast("long") == F.col("shelfwise_doc_id")
    left = docs.join(found, same, "left_anti")
    again = found.where("kept")
    if again.isEmpty():
        return left
    # Of equal texts of an id one stays.
    return left.unionByName(docs.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))
