"""Intermediate tables stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starwright.sources.storage import Folder, writer_without_success_marker

_scratch_folder_by_application: dict[tuple[str, str], str] = {}
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "intermediates", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starwright-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table that is kept until the application ends, and read it back.

    Besides truncating the lineage, this gives Spark accurate size statistics and enables column
    pruning in downstream steps.
    """
    spark = df.sparkSession
    path = f"{_scoped_scratch_folder.get() or _application_folder(spark)}/{uuid.uuid4().hex}"
    writer_without_success_marker(df).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_intermediates(spark: SparkSession) -> Iterator[None]:
    """Scope the output of ``materialize`` to this context and delete it on exit.

    A streaming query runs indefinitely, so its intermediate tables would otherwise fill storage.
    """
    with Folder(spark, get_checkpoint_dir(spark)).passing_subfolder(
        "intermediates"
    ) as scratch_dir:
        token = _scoped_scratch_folder.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def _application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _scratch_folder_by_application:
        _scratch_folder_by_application[cache_key] = Folder(
            spark, checkpoint_dir
        ).temporary_subfolder("intermediates")
    return _scratch_folder_by_application[cache_key]
