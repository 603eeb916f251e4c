"""Small-file I/O through the Hadoop FileSystem API, so that any cluster path works."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that uses Zstandard unless the session configures a codec."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return df.write.option("compression", codec)


def writer_without_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that omits ``_SUCCESS``, for output that is only published once complete."""
    return compressed_writer(df).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


class Folder:
    """A directory on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._folder = self._files.makeQualified(hadoop_path)
        self.path: str = self._folder.toString()

    def exists(self) -> bool:
        return self._files.exists(self._folder)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """List the entry names in a subdirectory."""
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._child(name))
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def take_over(self, source_path: str, name: str) -> None:
        """Move a completed file on the same file system to ``name``, overwriting it if present."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        self._files.mkdirs(self._folder)
        context = hadoop.FileContext.getFileContext(
            self._folder.toUri(), self._files.getConf()
        )
        context.rename(self._to_path(source_path), self._child(name), options)

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        subfolder = self._new_subfolder(prefix)
        self._files.deleteOnExit(subfolder)
        return subfolder.toString()

    @contextmanager
    def passing_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        subfolder = self._new_subfolder(prefix)
        try:
            yield subfolder.toString()
        finally:
            self._files.delete(subfolder, True)

    def _new_subfolder(self, prefix: str) -> JavaObject:
        subfolder = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(subfolder)
        return subfolder

    def _child(self, name: str) -> JavaObject:
        return self._to_path(self._folder, name)
