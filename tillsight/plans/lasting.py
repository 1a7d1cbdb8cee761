"""Tables that outlast a session and change together.

A table is a list of folders, and a folder never changes once it is written.  A
state names the folders of all tables.  Writing a state adds one small file, which
switches every table at once; a reader sees all of a state or nothing of it.  A
job that is stopped leaves its last state behind and can carry on from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import shared_dir

_STATE = "number bigint, inputs string, finished boolean, tables map<string, array<string>>"


class TableSet:
    """The tables under ``folder``.  ``inputs`` tells what the latest state was
    made from, and ``finished`` whether its job came to its end.  Only finished
    states are for other readers (see ``published``).  Folders that no state
    names any more are left where they are: an older reader may still use them."""

    def __init__(self, spark: SparkSession, folder: str, published: bool = False):
        self.spark, self.folder = spark, folder
        self.number, self.inputs, self.finished, self.tables = 0, None, True, {}
        try:
            states = spark.read.schema(_STATE).parquet(f"{folder}/states")
            last = states.filter("finished" if published else "true").orderBy(F.desc("number")).first()
        except AnalysisException:  # no state has been written yet
            last = None
        if last:
            self.number, self.inputs, self.finished, self.tables = last
        elif published:
            raise ValueError(f"no finished tables under {folder}")

    def write(self, table: str, rows: DataFrame) -> str:
        """Write ``rows`` as a new folder, which is in no state yet."""
        name = f"{table}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.folder}/{name}", compression="zstd")
        return name

    def read(self, table: str, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[f"{self.folder}/{name}" for name in self.tables[table]])

    def switch(self, tables: dict[str, list[str]], inputs: str, finished: bool) -> None:
        """Make ``tables`` the latest state."""
        row = (self.number + 1, inputs, finished, tables)
        self.spark.createDataFrame([row], _STATE).coalesce(1).write.mode("append").parquet(f"{self.folder}/states")
        self.number, self.inputs, self.finished, self.tables = row

    def row_counts(self, names: list[str]) -> DataFrame:
        """table_name and row_count of the stored tables."""
        counts = [self.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name in names]
        return reduce(DataFrame.unionByName, counts)


def build(tables: TableSet, inputs: str, makers: dict[str, Callable[[], DataFrame]]) -> None:
    """Store a table for each of ``makers``, in their order.

    A new run replaces all tables.  If the last run was stopped and had the same
    ``inputs``, its finished tables are kept and only the others are made."""
    carry_on = not tables.finished and tables.inputs == inputs
    done = dict(tables.tables) if carry_on else {}
    for name, make in makers.items():
        if name not in done:
            done[name] = [tables.write(name, make())]
            tables.switch(dict(done), inputs, len(done) == len(makers))


def lasting_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder of a job's tables for one data set: the same in every session
    that has the same shared folder."""
    return f"{shared_dir(spark)}/tillsight/{job}/{uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip('/')).hex}"


def fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Tells whether stored tables have changed: a digest of the names, sizes and
    times of their files.  No column is read."""
    files = [spark.read.parquet(f"{data_dir}/{name}.parquet").select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time") for name in names]
    seen = reduce(DataFrame.unionByName, files).distinct()
    total = seen.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*seen.columns).cast("decimal(38,0)"))).first()
    return f"{total[0]}-{total[1]}"
