"""Shared fixtures: one local Spark session and builders for small extract folders."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from ledgerlens.session import build_session
from ledgerlens.sources.tables import SCHEMAS, SOURCE_TABLES


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", app_name="ledgerlens-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return Path(os.environ["TEST_DATA_DIR"])


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    if isinstance(dtype, T.DecimalType):
        return pa.decimal128(dtype.precision, dtype.scale)
    return {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
            T.TimestampNTZType: pa.timestamp("us"), T.DateType: pa.date32()}[type(dtype)]


def write_tables(spark: SparkSession, folder: Path, rows: dict[str, list[dict]]) -> str:
    """Write each extract as one Parquet file with its declared schema; absent tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_TABLES:
        schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in SCHEMAS[name].fields])
        columns = {f: [r.get(f) for r in rows.get(name, [])] for f in schema.names}
        pq.write_table(pa.table(columns, schema=schema), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture
def tables(spark, tmp_path):
    """Factory: ``tables({"projects": [...], ...})`` returns a folder of extracts."""
    count = iter(range(1_000_000))

    def make(rows: dict[str, list[dict]]) -> str:
        return write_tables(spark, tmp_path / f"tables{next(count)}", rows)
    return make
