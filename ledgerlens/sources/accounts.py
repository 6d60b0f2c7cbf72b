"""Cleaned, de-duplicated views of the accounting extracts.

``Sources`` binds a session to a folder of extracts.  Every accessor applies
the declared schema, projects the requested columns, trims code padding and,
where the extract promises that rows equal in their key are copies of one
record, keeps one row per key.  Filters given to an accessor are applied
before the de-duplication: copies agree in every column, so filtering first
gives the same rows and shuffles less.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.dedupe import once_per_key
from ledgerlens.sources.tables import CODE_COLUMNS, read_table, trim_codes

# Columns whose equal values mark copies of one record, per extract.
COPY_KEYS = {
    "ledger_lines": ["ledger", "pkey"],
    "labor": ["pkey"],
}


class Sources:
    """The accounting extracts of one folder, read lazily per job.

    With ``projects`` set, every cleaned table that has a project code keeps
    only rows of those projects (codes compared without trailing blanks), so
    each report built on these sources is limited to the listed projects.
    The filter is applied right after the scan, before any shuffle.

    With ``upper_codes`` set, the codes and flags of cleaned tables are read in
    upper case, for extracts whose users type 'abc-1' and 'ABC-1' for one project.
    """

    def __init__(self, spark: SparkSession, tables_dir: str,
                 projects: Sequence[str] | None = None, upper_codes: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        self.upper_codes = upper_codes
        self.projects = [p.rstrip() for p in projects] if projects is not None else None
        if upper_codes and self.projects is not None:
            self.projects = [p.upper() for p in self.projects]

    def _project_range(self) -> Column:
        """A range on the stored code holding every padded form of the listed codes.

        A stored code equal to a listed one after trailing blanks are removed
        starts with it, so it lies between the smallest listed code and the
        largest followed by the highest character.  Range comparisons on the
        raw column reach the Parquet scan and skip row groups outside it.
        """
        if not self.projects:
            return F.lit(False)
        return ((F.col("wbs1") >= F.lit(min(self.projects)))
                & (F.col("wbs1") <= F.lit(max(self.projects) + "\U0010ffff")))

    def raw(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """An extract as stored: declared schema, no trimming."""
        return read_table(self.spark, self.tables_dir, name, columns)

    def table(self, name: str, columns: list[str] | None = None,
              where: Column | None = None) -> DataFrame:
        """An extract with code padding trimmed, optionally filtered.

        The filter sees every (trimmed) column, not only the projected ones;
        Catalyst still prunes the scan to the columns actually used.
        """
        df = read_table(self.spark, self.tables_dir, name)
        listed = self.projects is not None and "wbs1" in df.columns
        if listed and not self.upper_codes:
            df = df.filter(self._project_range())
        df = trim_codes(df)
        if self.upper_codes:
            df = df.withColumns({c: F.upper(c) for c in df.columns if c in CODE_COLUMNS})
        if listed:
            df = df.filter(F.col("wbs1").isin(self.projects))
        if where is not None:
            df = df.filter(where)
        return df.select(*columns) if columns else df

    def distinct_records(self, name: str, columns: list[str],
                         where: Column | None = None) -> DataFrame:
        """One row per record of an extract whose re-delivered rows are exact copies."""
        keys = COPY_KEYS[name]
        cols = list(dict.fromkeys([*keys, *columns]))
        return once_per_key(self.table(name, cols, where), keys)

    def postings(self, columns: list[str], where: Column | None = None) -> DataFrame:
        """Ledger postings, one row per (ledger, pkey)."""
        return self.distinct_records("ledger_lines", columns, where)

    def labor(self, columns: list[str], where: Column | None = None) -> DataFrame:
        """Timesheet lines, one row per pkey."""
        return self.distinct_records("labor", columns, where)
