"""File utilities built on the Hadoop FileSystem that Spark resolves for each path."""

import json
import uuid
from bisect import bisect_left
from copy import copy

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_subdirectories(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


class OwnFolder:
    """A uniquely named directory owned by this process.

    The library deletes only these directories, so an incorrect path argument cannot delete unrelated files.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def children(self) -> list["OwnFolder"]:
        """Return an `OwnFolder` for each immediate subdirectory."""
        subdirs = []
        for name in list_subdirectories(self._spark, self.path):
            subdirs.append(copy(self))
            subdirs[-1].path = f"{self.path}/{name}"
        return subdirs

    def delete(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def delete_on_exit(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


class VersionedJsonStore:
    """A directory of JSON files versioned from 1, where the highest version is current. Assumes a single writer.

    Each record is written to a temporary file, renamed once complete and never overwritten. Readers therefore never
    see partial records, even on object stores, which cannot replace a file atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._seen: tuple[int, dict | None] = (0, None)

    def latest(self) -> dict | None:
        return self._catch_up()[1]

    def add(self, record: dict) -> None:
        version = self._catch_up()[0] + 1
        fs, temp_path = _resolve_hadoop_path(
            self._spark, f"{self._path}/draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if not fs.rename(
            temp_path, _resolve_hadoop_path(self._spark, self._file(version))[1]
        ):
            raise OSError(
                f"could not write {self._file(version)}; is another job writing here?"
            )
        self._seen = (version, record)

    def _file(self, version: int) -> str:
        return f"{self._path}/{version:010d}.json"

    def _is_missing(self, version: int) -> bool:
        return not exists(self._spark, self._file(version))

    def _catch_up(self) -> tuple[int, dict | None]:
        """Return the latest version and its record, using exponential search to avoid listing a long history."""
        cached = self._seen
        step = 1
        while not self._is_missing(cached[0] + step):
            step *= 2
        if step == 1:
            return cached
        latest_version = cached[0] + bisect_left(
            range(cached[0] + 1, cached[0] + step), True, key=self._is_missing
        )
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._file(latest_version))
        stream = fs.open(hadoop_path)
        try:
            self._seen = cached = (latest_version, json.loads(stream.readAllBytes()))
        finally:
            stream.close()
        return cached
