"""Reading the tables of a data folder, and a versioned store for results.

A data folder holds one Parquet data set per table (``<name>.parquet``):
the landed API responses and the stored tables.  Results that jobs write go
to a :class:`TableStore`, which replaces a table by writing a new version
folder and then switching a small pointer file, so a reader sees the old or
the new table and never a half-written one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet data set ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A stored table (``track``, ``artist``, ``track_artist``, ``played``) of a data folder."""
    return read_table(spark, root, schemas.STORED_TABLE_FILES[table])


def conform(df: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """Select and cast the columns of ``spec`` in declared order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


class _Fs:
    """Minimal Hadoop file-system access, so the store works on any shared file system."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self._path.getFileSystem(self._conf)

    def p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self.p(path)))

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self.p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def names(self, folder: str) -> list[str]:
        """File names directly inside ``folder`` (empty when it does not exist)."""
        if not self.exists(folder):
            return []
        return [status.getPath().getName() for status in self.fs.listStatus(self.p(folder))]

    def create_text(self, path: str, text: str) -> bool:
        """Write ``text`` to the new file ``path``; False if ``path`` already exists.

        The text goes to a temporary file first and is renamed into place,
        so a reader never sees a half-written file.
        """
        tmp = f"{path}.{uuid.uuid4().hex}.tmp"
        out = self.fs.create(self.p(tmp), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if self.exists(path) or not self.fs.rename(self.p(tmp), self.p(path)):
            self.fs.delete(self.p(tmp), False)
            return False
        return True


class TableStore:
    """Named tables kept as lists of Parquet folders behind numbered pointer files.

    ``<root>/<table>/_versions/<n>.json`` lists the folders that make up
    version ``n`` of the table; the highest ``n`` is current.  ``replace`` writes a new folder and points the table at it;
    ``append`` writes a new folder and adds it to the list.  An existing data
    set (for instance a stored table of a data folder) can be attached
    without copying it.  One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark, self.root)

    def _versions(self, table: str) -> str:
        return f"{self.root}/{table}/_versions"

    def _latest(self, table: str) -> int | None:
        numbers = [int(n[:-5]) for n in self._fs.names(self._versions(table)) if n.endswith(".json") and n[:-5].isdigit()]
        return max(numbers) if numbers else None

    def exists(self, table: str) -> bool:
        return self._latest(table) is not None

    def _pointer(self, table: str) -> dict:
        latest = self._latest(table)
        if latest is None:
            raise KeyError(table)
        return json.loads(self._fs.read_text(f"{self._versions(table)}/{latest:020d}.json"))

    def parts(self, table: str) -> list[str]:
        return self._pointer(table)["parts"]

    def marks(self, table: str) -> DataFrame | None:
        """The progress marks published with the table's rows, or None if no writer has left any."""
        folder = self._pointer(table).get("marks")
        return self.spark.read.parquet(folder) if folder else None

    def _set_parts(self, table: str, parts: list[str], marks: str | None = None) -> None:
        """Publish a new version of ``table``: the next numbered pointer file, written once.

        Earlier pointer files stay, so readers that listed the folder before
        still find a complete version; a second writer racing for the same
        number fails instead of overwriting.
        """
        latest = self._latest(table)
        number = 0 if latest is None else latest + 1
        if not self._fs.create_text(f"{self._versions(table)}/{number:020d}.json", json.dumps({"parts": parts, "marks": marks})):
            raise RuntimeError(f"table {table} was changed by another writer")

    def attach(self, table: str, path: str) -> None:
        """Point ``table`` at an existing data set, which is only ever read."""
        self._set_parts(table, [path])

    def read(self, table: str) -> DataFrame:
        spec = schemas.STORED_TABLES.get(table)
        parts = self.parts(table)
        if not parts:
            if spec is None:
                raise KeyError(table)
            return self.spark.createDataFrame([], spec.schema)
        df = self.spark.read.parquet(*parts)
        return conform(df, spec) if spec is not None else df

    def _write_new(self, table: str, df: DataFrame) -> str:
        folder = f"{self.root}/{table}/v-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(folder)
        return folder

    def replace(self, table: str, df: DataFrame) -> None:
        """Write ``df`` as the whole table; readers switch over at once."""
        self._set_parts(table, [self._write_new(table, df)])

    def append(self, table: str, df: DataFrame, marks: DataFrame | None = None) -> None:
        """Add the rows of ``df`` to the table.

        ``marks`` replaces the table's progress marks.  Rows and marks are
        published by one pointer file, so a crash cannot separate them.
        """
        before = self._pointer(table) if self.exists(table) else {"parts": []}
        folder = before.get("marks") if marks is None else self._write_new(f"{table}/_marks", marks)
        self._set_parts(table, before["parts"] + [self._write_new(table, df)], folder)

    def overwrite_partitions(self, table: str, df: DataFrame, column: str, spread: Sequence[str] = (),
                             files_per_partition: int = 1) -> None:
        """Rewrite only the ``column`` partitions that ``df`` holds; the others stay as they are.

        Each partition that ``df`` touches gets a new folder with its whole new
        content, and one pointer file publishes all of them, so a crash leaves
        the table as it was.  Rows are shuffled so that each partition is
        written by ``files_per_partition`` tasks (split by a hash of the
        ``spread`` columns), giving that many files per partition rather than
        one per task and partition.
        """
        if spread and files_per_partition > 1:
            df = df.repartition(F.col(column), F.pmod(F.xxhash64(*spread), F.lit(files_per_partition)))
        else:
            df = df.repartition(F.col(column))
        folder = f"{self.root}/{table}/v-{uuid.uuid4().hex}"
        df.withColumn("part", F.col(column)).write.partitionBy("part").parquet(folder)
        made = [name for name in self._fs.names(folder) if name.startswith("part=")]
        before = self.parts(table) if self.exists(table) else []
        if made:
            self._set_parts(table, [p for p in before if p.rsplit("/", 1)[1] not in made] + [f"{folder}/{n}" for n in made])

    def read_partitions(self, table: str, low: int, high: int) -> DataFrame:
        """The partitions of :meth:`overwrite_partitions` from ``low`` to ``high``; other folders are not even listed."""
        parts = self.parts(table)
        wanted = [p for p in parts if low <= int(p.rsplit("part=", 1)[1]) <= high]
        return self.spark.read.parquet(*wanted) if wanted else self.spark.read.parquet(parts[0]).limit(0)

    def create_empty(self, table: str) -> bool:
        """Create the table empty and typed if it is missing; True if created."""
        if self.exists(table):
            return False
        spec = schemas.STORED_TABLES[table]
        self.replace(table, self.spark.createDataFrame([], spec.schema))
        return True
