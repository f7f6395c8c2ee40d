"""Folders and small JSON records on any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import json
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. No part of the failed write is visible."""


class Folder:
    """A handle to a folder, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._made_here = False
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._entry("").getFileSystem(hadoop_conf)
        self.is_local = self._fs.getUri().getScheme() == "file"

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def qualified_path(self) -> str:
        """The absolute path, with its scheme."""
        return self._fs.makeQualified(self._entry("")).toString()

    def child(self, name: str) -> Folder:
        """Return the subfolder with the given name."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} is not a name within {self.path}")
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def fresh_child(self, prefix: str) -> Folder:
        """Return a subfolder with a unique name that starts with `prefix`."""
        child = self.child(prefix + uuid.uuid4().hex)
        child._made_here = True
        return child

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._fs.mkdirs(self._entry(""))

    def discard(self) -> None:
        """Delete a folder obtained through `fresh_child`. The library deletes nothing else."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not made by this run")
        self._fs.delete(self._entry(""), True)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """List the folder's entries, excluding the hidden ones that Spark also ignores."""
        if not self.has(""):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(""))
        )
        return sorted(name for name in names if "=" in name or name[0] not in "._")

    def read_record(self, name: str) -> dict:
        """Read a JSON record."""
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_record(self, name: str, record: dict) -> None:
        """Write a JSON record atomically, never overwriting an existing one."""
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode() + b"\n")
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise ConcurrentWriteError(f"{self.path}/{name} was written by another run")


class Journal:
    """An append-only log of JSON records, numbered consecutively from 1."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._known = 0

    @staticmethod
    def _name(sequence_number: int) -> str:
        return f"{sequence_number:010d}.json"

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if empty, without listing the folder."""
        step = 1
        while step:
            if self.folder.has(self._name(self._known + step)):
                self._known += step
                step *= 2
            else:
                step //= 2
        return self._known

    def read(self, sequence_number: int) -> dict:
        """Read the record with the given sequence number."""
        return self.folder.read_record(self._name(sequence_number))

    def write(self, sequence_number: int, record: dict) -> None:
        """Write a record, or raise `ConcurrentWriteError` if its sequence number is taken."""
        self.folder.write_record(self._name(sequence_number), record)


def create_work_folder(spark: SparkSession) -> Folder:
    """A new folder under `spark.checkpoint.dir`, which every executor can reach."""
    shared_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = _get_local_temp_dir()
    return Folder(spark, shared_dir).fresh_child("tidemark-")


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tidemark-")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a temporary folder from `create_work_folder` and delete it on exit."""
    folder = create_work_folder(spark)
    try:
        yield folder
    finally:
        folder.discard()


def materialize(df: DataFrame, parent_folder: Folder | None = None) -> DataFrame:
    """Write `df` to shared storage and read it back.

    The copy survives executor loss, has no lineage to recompute, and has accurate size statistics
    from which Spark can choose a join strategy.
    """
    folder = (parent_folder or create_work_folder(df.sparkSession)).fresh_child("rows-")
    df.write.parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)
