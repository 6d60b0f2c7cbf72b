"""A keyed Parquet table that takes batches of rows as upserts and survives restarts.

The table lives in one folder: numbered version folders holding the full
table, and a commit log with one small JSON entry per applied batch.  A merge
keeps the stored rows whose key is absent from the batch and adds the batch's
rows, writes that as the next version, and only then commits the log entry
naming the version and the batch tag.  A stop at any point leaves the last
committed version intact; a restarted run reads the log, skips batches whose
tag is already committed and carries on.

Each merge is one anti join on the key plus a union: the stored side is
scanned once, the (much smaller) batch side is hashed or broadcast by the
adaptive planner, and nothing is gathered on the driver.  Superseded versions
written by the same run are removed once the next version has committed.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.session import list_dir, path_exists, read_text, remove_own, write_text

_LOG = "_log"


class KeyedTable:
    """Upsert target keyed by ``keys`` with the schema ``schema``, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self._written: list[str] = []

    def _names(self) -> list[str]:
        return sorted(n for n in list_dir(self.spark, f"{self.path}/{_LOG}")
                      if n.endswith(".json") and not n.startswith("."))

    def _load(self, name: str) -> dict:
        return json.loads(read_text(self.spark, f"{self.path}/{_LOG}/{name}"))

    def committed_tags(self) -> list[str]:
        """Tags of every applied batch, in commit order."""
        return [tag for name in self._names() for tag in self._load(name)["tags"]]

    def _head(self) -> dict | None:
        names = self._names()
        return self._load(names[-1]) if names else None

    def version(self) -> int:
        head = self._head()
        return head["version"] if head else 0

    def read(self) -> DataFrame:
        """The table as of the last committed batch; empty before the first."""
        head = self._head()
        if head is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{head['folder']}")

    def merge(self, batch: DataFrame, tags: list[str]) -> bool:
        """Upsert ``batch`` (one row per key) and commit it under ``tags``.

        Returns False, changing nothing, when the first tag belongs to the
        last commit: the batch was applied just before a restart.  (Callers
        replaying older batches skip them by ``committed_tags``.)
        """
        head = self._head()
        if head is not None and tags and tags[0] in head["tags"]:
            # A replayed batch of a stateful stream must still be read, or its
            # state is not committed.
            batch.write.format("noop").mode("overwrite").save()
            return False
        version = head["version"] if head else 0
        # The batch is read twice (its keys, its rows); keeping it once on the
        # executors (spilling to disk) avoids computing it twice.
        rows = batch.select(*[f.name for f in self.schema.fields]).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            self._write_next(rows, head, version, tags)
        finally:
            rows.unpersist()
        return True

    def _write_next(self, rows: DataFrame, head: dict | None, version: int,
                    tags: list[str]) -> None:
        stored = self.read()
        if head is None:
            merged = rows
        else:
            # NULL-safe key equality: a NULL key is one key like any other.
            incoming = rows.select(*[rows[k].alias(f"_in_{k}") for k in self.keys])
            same = reduce(lambda a, b: a & b,
                          [stored[k].eqNullSafe(incoming[f"_in_{k}"]) for k in self.keys])
            merged = stored.join(incoming, same, "left_anti").unionByName(rows)
        # Every version gets a fresh folder, so a folder left by a run that
        # stopped before its commit is never reused or overwritten.
        folder = f"v{version + 1:09d}-{uuid.uuid4().hex}"
        merged.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
        write_text(self.spark, f"{self.path}/{_LOG}/{version + 1:09d}.json",
                   json.dumps({"version": version + 1, "folder": folder, "tags": list(tags)}))
        if head is not None and head["folder"] in self._written:
            previous = f"{self.path}/{head['folder']}"
            if path_exists(self.spark, previous):
                remove_own(self.spark, previous)
        self._written.append(folder)
