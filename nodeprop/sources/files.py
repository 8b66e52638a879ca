"""Small-file I/O on any Hadoop-compatible file system."""

import uuid
from contextlib import closing

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. An instance can only delete entries it created."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        self._created: set[str] = set()

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path(self.path))

    def names(self) -> list[str]:
        entries = (
            self._fs.listStatus(self._hadoop_path(self.path)) if self.exists() else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read(self, name: str) -> bytes:
        with closing(self._fs.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes())

    def mark(self, name: str, content: bytes = b"") -> None:
        """Write a marker file, overwriting it if it exists."""
        with closing(self._fs.create(self._entry(name), True)) as stream:
            stream.write(content)

    def add_table(self, name: str, table: pa.Table) -> None:
        """Write a small Parquet file under a temporary name and rename it once complete."""
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer, use_dictionary=False)
        temp_name = f"_unfinished-{uuid.uuid4().hex}"
        self.mark(temp_name, buffer.getvalue().to_pybytes())
        if self.has(name) or not self._fs.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise OSError(f"could not add {self.child(name)}")
        self._created.add(name)

    def add_folder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._entry(name))
        self._created.add(name)
        return name

    def remove(self, name: str, at_exit: bool = False) -> None:
        """Delete an entry created by this instance, immediately or on application exit."""
        if name not in self._created:
            raise ValueError(f"{self.child(name)} was not created here")
        if at_exit:
            self._fs.deleteOnExit(self._entry(name))
        else:
            self._fs.delete(self._entry(name), True)
