"""Warehouse storage: Parquet tables in new folders, and one small file that says which are current.

Plain Parquet has no MERGE, and Spark refuses to overwrite a path it is
reading. So every write goes to a new folder. The state file names the folders
of each table, and where each workflow's cursor stands:

* `replace(name, df)` writes a whole new version of a table;
* `append(name, df)` adds a batch of rows;
* `replace_parts(name, df, ...)` and `append_parts(name, df, ...)` do the same to
  single parts of a table that is stored in parts (a month of orders, say), so a
  run costs what it touches, not the table;
* `save_cursor(key, ...)` records a workflow's high-water mark.

A job writes its data first and its cursor last. If it stops in between, the
data is visible and the cursor is old, so the rerun reads the same batch again
and the merges (upsert, insert-if-absent on identity) absorb it: no duplicates.

Each commit writes the whole state as a new numbered file, under a temporary name
and then renamed, so a reader never sees half of it. Opening a warehouse reads the
latest one, however many commits there were. One load per warehouse at a time is
assumed; within a load, independent jobs may commit from several threads.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The only part of a table that is not stored in parts.
WHOLE = ""

# Size of a row group before compression. One task reads a row group whole, and parsing payloads
# takes much longer than reading them, so several tasks should find work in one file.
ROW_GROUP_BYTES = 8 << 20


def _no_rows(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """A table that Spark knows to be empty, so it leaves out joins with it."""
    return spark.createDataFrame([], schema).where(F.lit(False))


class RunInterrupted(RuntimeError):
    """Raised on request between a data commit and its cursor commit."""


class Warehouse:
    """Tables and cursors of one warehouse under `root` (any Hadoop-style path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._lock = threading.RLock()
        self._written: list[str] = []
        self._state = {"version": 0, "tables": {}, "cursors": {}, "offsets": {}}
        self._open()
        # When the current run takes place, for records that note how long they wait; None: not noted.
        self.run_time: dt.datetime | None = None
        # Workflow keys whose next cursor save raises RunInterrupted instead.
        self.interrupt_before_cursor: set[str] = set()

    # ---- state ----
    def _path(self, path: str):
        sc = self.spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path

    def _names(self, folder: str) -> list[str]:
        fs, path = self._path(folder)
        return [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []

    def _open(self) -> None:
        files = [n for n in self._names(f"{self.root}/_state") if n[0].isdigit()]
        if files:
            fs, path = self._path(f"{self.root}/_state/{max(files)}")
            stream = fs.open(path)
            try:
                self._state = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()

    def _commit(self) -> None:
        """Write the state as it stands. Of the files this object wrote, the last two stay."""
        self._state["version"] += 1
        final_name = f"{self.root}/_state/{self._state['version']:012d}.json"
        fs, final = self._path(final_name)
        _, temp = self._path(f"{self.root}/_state/_tmp-{uuid.uuid4().hex}.json")
        out = fs.create(temp, False)
        try:
            out.write(bytearray(json.dumps(self._state).encode("utf-8")))
        finally:
            out.close()
        if fs.exists(final) or not fs.rename(temp, final):
            raise RuntimeError(f"could not commit state {self._state['version']}: another writer?")
        self._written.append(final_name)
        if len(self._written) > 2:
            fs.delete(self._path(self._written.pop(0))[1], False)

    def state_version(self) -> int:
        """Number of the last commit: unchanged means nothing was written."""
        with self._lock:
            return self._state["version"]

    def branch(self, root: str) -> Warehouse:
        """A new warehouse that starts from this one's state; what either writes, the other does not see.

        Written folders never change, so both read the same ones.
        """
        other = Warehouse(self.spark, root)
        with self._lock:
            other._state = json.loads(json.dumps(self._state))
        other._commit()
        return other

    # ---- reading ----
    def _parts(self, name: str) -> dict[str, list[str]]:
        with self._lock:
            return {part: list(folders) for part, folders in self._state["tables"].get(name, {}).get("parts", {}).items()}

    def folders(self, name: str, parts: Iterable[object] | None = None) -> list[str]:
        """Folders of a table's current rows (only the given parts', if any are given)."""
        held = self._parts(name)
        chosen = sorted(held) if parts is None else sorted({str(p) for p in parts} & set(held))
        return [folder for part in chosen for folder in held[part]]

    def has(self, name: str) -> bool:
        return bool(self._parts(name))

    def table(self, name: str, schema: T.StructType | str, parts: Iterable[object] | None = None) -> DataFrame:
        """The committed rows of a table, or of some of its parts; empty (with its schema) before the first write."""
        folders = self.folders(name, parts)
        if not folders:
            return _no_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def high_id(self, name: str) -> int | None:
        """Largest id a table ever held: 0 before its first write, None if its writes did not record it."""
        with self._lock:
            table = self._state["tables"].get(name)
            return table["high_id"] if table else 0

    # ---- writing ----
    def _write(self, name: str, df: DataFrame, id_col: str | None, part_col: str | None = None) -> tuple[str, int | None]:
        """Write a new folder; with `id_col`, its largest id is observed during the same write."""
        folder = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
        observation = Observation(f"largest-{uuid.uuid4().hex[:8]}") if id_col else None
        if observation:
            df = df.observe(observation, F.max(id_col).alias("largest"))
        if part_col:
            # Spark splits a part that is large into several files and writes small ones together.
            writer = df.hint("rebalance", F.col(part_col)).write.partitionBy(part_col)
        else:
            writer = df.write
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
        if observation is None:
            return folder, None
        # Spark may skip a plan that turns out to have no rows, and then nothing was observed.
        written = part_col is None or any(n.startswith(f"{part_col}=") for n in self._names(folder))
        return folder, int(observation.get.get("largest") or 0) if written else 0

    def _record(self, name: str, new: dict[str, list[str]], kept: dict[str, list[str]], high: int | None) -> None:
        with self._lock:
            known = self.high_id(name)
            high = None if high is None or known is None else max(high, known)
            self._state["tables"][name] = {"high_id": high, "parts": {
                part: kept.get(part, []) + new.get(part, []) for part in {**kept, **new}}}
            self._commit()

    def replace(self, name: str, df: DataFrame, id_col: str | None = None) -> None:
        """Commit `df` as the whole new content of table `name`.

        With `id_col`, the largest id the table ever held is recorded with the
        commit: the next id assignment need not scan the table, and the ids of
        removed rows are not given out again.
        """
        folder, high = self._write(name, df, id_col)
        self._record(name, {WHOLE: [folder]}, {}, high)

    def append(self, name: str, df: DataFrame, skip_empty: bool = False, id_col: str | None = None) -> bool:
        """Commit `df` as one more batch of table `name`; returns whether there was one.

        With `skip_empty`, a batch without rows commits nothing (a replay stays a strict no-op).
        """
        if skip_empty and df.isEmpty():
            return False
        folder, high = self._write(name, df, id_col)
        self._record(name, {WHOLE: [folder]}, self._parts(name), high)
        return True

    def _write_parts(self, name: str, df: DataFrame, column: str, id_col: str | None) -> tuple[dict[str, list[str]], int | None]:
        if WHOLE in self._parts(name):
            raise ValueError(f"{name} is not stored in parts")
        folder, high = self._write(name, df, id_col, column)
        return {n.split("=", 1)[1]: [f"{folder}/{n}"] for n in self._names(folder) if n.startswith(f"{column}=")}, high

    def replace_parts(self, name: str, df: DataFrame, column: str, parts: Iterable[object], id_col: str | None = None) -> None:
        """Commit `df` as the whole new content of the listed parts of table `name`.

        `df` holds rows of those parts only, with their part in `column` (not stored in
        the files). Other parts keep their folders; a listed part without rows goes.
        """
        new, high = self._write_parts(name, df, column, id_col)
        gone = {str(p) for p in parts}
        self._record(name, new, {p: f for p, f in self._parts(name).items() if p not in gone}, high)

    def append_parts(self, name: str, df: DataFrame, column: str, id_col: str | None = None) -> bool:
        """Commit `df` as more rows of the parts that it names in `column`; one without rows commits nothing."""
        if df.isEmpty():
            return False
        new, high = self._write_parts(name, df, column, id_col)
        self._record(name, new, self._parts(name), high)
        return True

    # ---- cursors and offsets ----
    def cursor(self, key: str) -> str | None:
        with self._lock:
            return self._state["cursors"].get(key, (None, None))[1]

    def save_cursor(self, key: str, cursor_name: str, value: str) -> None:
        if key in self.interrupt_before_cursor:
            self.interrupt_before_cursor.discard(key)
            raise RunInterrupted(f"stopped before saving the cursor of {key}")
        with self._lock:
            self._state["cursors"][key] = [cursor_name, value]
            self._commit()

    def cursors(self) -> list[tuple[str, str, str]]:
        """(workflow_key, cursor_name, cursor_value) of every saved cursor."""
        with self._lock:
            return [(key, name, value) for key, (name, value) in sorted(self._state["cursors"].items())]

    def offset(self, key: str) -> str | None:
        """Landing position of a source read as landed pages (not a cursor of the source)."""
        with self._lock:
            return self._state["offsets"].get(key)

    def save_offset(self, key: str, value: str) -> None:
        with self._lock:
            self._state["offsets"][key] = value
            self._commit()
