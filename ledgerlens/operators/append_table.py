"""A Parquet table that takes each numbered batch exactly once.

Streaming jobs that write more than one output per micro-batch use it from
``foreachBatch``: a batch is written to a fresh folder, then committed by
creating ``_log/<batch>.json`` naming that folder.  A batch replayed after a
stop finds its entry and is skipped; a folder written by a run that stopped
before committing is never named in the log and never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.session import list_dir, path_exists, read_text, write_text

_LOG = "_log"


class AppendTable:
    """Batches appended exactly once under ``path``, read back as one table."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _entry(self, batch_id: int) -> str:
        return f"{self.path}/{_LOG}/{batch_id:012d}.json"

    def has(self, batch_id: int) -> bool:
        return path_exists(self.spark, self._entry(batch_id))

    def last_batch(self) -> int | None:
        """The greatest committed batch number, None before the first."""
        names = [n for n in list_dir(self.spark, f"{self.path}/{_LOG}")
                 if n.endswith(".json") and not n.startswith(".")]
        return max((int(n.removesuffix(".json")) for n in names), default=None)

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Write ``rows`` as batch ``batch_id``; False if it was committed before."""
        if self.has(batch_id):
            return False
        folder = f"b{batch_id:012d}-{uuid.uuid4().hex}"
        rows.select(*[f.name for f in self.schema.fields]).write.mode(
            "errorifexists").parquet(f"{self.path}/{folder}")
        try:
            write_text(self.spark, self._entry(batch_id), json.dumps({"batch": batch_id, "folder": folder}))
        except FileExistsError:
            return False
        return True

    def read(self) -> DataFrame:
        """All committed batches as one table."""
        names = [n for n in list_dir(self.spark, f"{self.path}/{_LOG}")
                 if n.endswith(".json") and not n.startswith(".")]
        folders = [json.loads(read_text(self.spark, f"{self.path}/{_LOG}/{n}"))["folder"] for n in names]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders])
