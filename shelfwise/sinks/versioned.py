"""Replacing stored data without deleting it.

A full refresh writes a new version folder and then an empty completion
marker; readers take the newest complete version, so the switch is atomic for
all tables at once, and a write that stopped halfway is never read. A
streaming batch writes an attempt folder and commits it the same way, so a
replayed batch adds an identical attempt instead of overwriting files. Old
versions stay in place until ``shelfwise.sinks.retention`` removes them.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

VERSIONS = "_versions"
COMPLETE = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


# Version folders that this process made. Only these may be removed.
_made: set[str] = set()


@dataclass(frozen=True)
class Version:
    """A stored write of all tables, named ``milliseconds-tag-kind-number``."""

    path: str
    number: int
    kind: str
    started: float


def versions(spark: SparkSession, folder: str) -> list[Version]:
    """All writes stored under ``folder``, oldest first, committed or not."""
    base = f"{folder.rstrip('/')}/{VERSIONS}"
    out = []
    for place, name in enumerate(children(spark, base), 1):
        started, _, kind, number = (*name.split("-"), "load", str(place))[:4]  # older names lack the last two
        out.append(Version(f"{base}/{name}", int(number), kind, int(started) / 1000))
    return out


def new_version(spark: SparkSession, folder: str, kind: str = "load") -> str:
    """The path of a new version, whose name sorts after every earlier one."""
    earlier = versions(spark, folder)
    number = max((v.number for v in earlier), default=0) + 1
    started = max(int(time.time() * 1000), *(round(v.started * 1000) + 1 for v in earlier), 0)
    path = f"{folder.rstrip('/')}/{VERSIONS}/{started:015d}-{uuid.uuid4().hex[:12]}-{kind}-{number}"
    _made.add(path)
    return path


def made_here(path: str) -> bool:
    """Whether this process made the version at ``path``."""
    return path in _made


def remove_version(spark: SparkSession, path: str) -> None:
    """Delete a version that this process made. Its completion marker goes first, so that nobody reads a part of it."""
    if not made_here(path):
        raise PermissionError(f"not made by this process: {path}")
    fs, p, jvm = _fs(spark, path)
    fs.delete(jvm.org.apache.hadoop.fs.Path(p, COMPLETE), False)
    if not fs.delete(p, True) and fs.exists(p):
        raise OSError(f"could not delete {path}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the empty completion marker of ``folder``."""
    fs, p, jvm = _fs(spark, f"{folder.rstrip('/')}/{COMPLETE}")
    fs.create(p, False).close()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``, hidden ones (checksums) left out."""
    fs, p, _ = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(n for n in (s.getPath().getName() for s in fs.listStatus(p)) if not n.startswith("."))


def latest_complete(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version folder under ``folder/_versions``, or None."""
    base = f"{folder.rstrip('/')}/{VERSIONS}"
    for name in reversed(children(spark, base)):
        if exists(spark, f"{base}/{name}/{COMPLETE}"):
            return f"{base}/{name}"
    return None


def attempt_path(base: str, batch_id: int, attempt: str) -> str:
    return f"{base.rstrip('/')}/batch_id={batch_id}/attempt={attempt}"


def commit_batch(spark: SparkSession, commits: str, batch_id: int, attempt: str) -> None:
    """Record that ``attempt`` wrote all of batch ``batch_id``."""
    fs, p, _ = _fs(spark, f"{commits.rstrip('/')}/batch_id={batch_id}/{attempt}")
    fs.create(p, False).close()


def committed_batches(spark: SparkSession, commits: str) -> dict[int, str]:
    """For each committed batch, the first of its committed attempts.

    Attempts of one batch hold the same rows, so any one of them will do; the
    first by name is chosen so that every reader picks the same.
    """
    out = {}
    for entry in children(spark, commits):
        if entry.startswith("batch_id="):
            attempts = children(spark, f"{commits.rstrip('/')}/{entry}")
            if attempts:
                out[int(entry.split("=", 1)[1])] = attempts[0]
    return out
