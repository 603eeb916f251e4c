"""Gold tables range-partitioned by surrogate key, so that a merge rewrites few partitions.

Keys are assigned in arrival order, so facts for a new date and new or active dimension members
fall in the latest buckets. A daily run leaves all other buckets untouched.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright.operators.frames import union_by_name
from starwright.operators.sieve import split_by_bloom_filter, split_by_bitmap
from starwright.operators.sizing import fits_broadcast, deterministic_salt
from starwright.sources.snapshots import UNPARTITIONED, Table

# Bucket numbers wrap at this value, which bounds the number of directories for any key range.
MAX_BUCKETS = 4096
NULL_KEY_BUCKET = MAX_BUCKETS

# Existing rows are rewritten in chunks of this size, because one small file may hold a huge number
# of duplicates, and adaptive query execution cannot split what a single task has read.
ROWS_PER_PIECE = 250_000
_FILE_SPLIT_COLUMN = "_piece"

# A rewrite that bypasses the shuffle adds a file to the bucket. Above this, files are compacted.
FILES_PER_BUCKET = 4

# Resizable buckets are widened until the initial load fills at most roughly this many.
INITIAL_BUCKETS = 16

# Maximum bucket count for a write without a shuffle, which leaves one file per task per bucket.
FEW_BUCKETS_THRESHOLD = 8


def has_bucket_write_skew(df: DataFrame, buckets: Collection[int]) -> bool:
    """Return whether shuffling ``df`` into ``buckets`` would put a large write on a few tasks."""
    if len(buckets) > FEW_BUCKETS_THRESHOLD or fits_broadcast(df):
        return False
    return df.count() > ROWS_PER_PIECE * len(buckets)


@dataclass(frozen=True)
class KeySpan:
    """The ``buckets`` containing a set of keys, and a scan predicate that ``covers`` the keys."""

    buckets: set[int]
    covers: Column


class BucketedTable(Table):
    """A table range-partitioned into buckets of ``width`` values of ``key``.

    ``unit`` is the entity the key identifies, and names the partition column and the width metadata
    entry. Wide buckets reduce a small table's file count; narrow ones keep rewrites small. A large
    initial load may widen them up to ``max_width``. The width is fixed after the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        *,
        name: str,
        key: str,
        unit: str,
        width: int,
        shows_partitions: bool,
        max_width: int | None = None,
    ) -> None:
        if width < 1:
            raise ValueError(f"a bucket holds at least one {unit}")
        super().__init__(
            spark,
            location,
            schema,
            name=name,
            partition_column=f"{unit}_bucket",
            shows_partitions=shows_partitions,
        )
        self._key = key
        self._width_note = f"{unit}s_per_bucket"
        self._first_width = width
        self._max_width = max_width or width

    def widen_for(self, df: DataFrame) -> None:
        """Size the initial bucket width for ``df`` (one row per key) to avoid small files."""
        if self._first_width < self._max_width and not fits_broadcast(df):
            target_width = min(df.count() // INITIAL_BUCKETS + 1, self._max_width)
            self._first_width = max(self._first_width, target_width)

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the buckets that the rows of ``df`` map to."""
        return {bucket for (bucket,) in df.select(self._bucket()).distinct().collect()}

    def buckets_of_keys(self, keys: range) -> set[int]:
        """Return the buckets that a contiguous key range maps to."""
        if not keys:
            return set()
        first, last = (int(Fraction(key, self._width())) for key in (keys[0], keys[-1]))
        return {bucket % MAX_BUCKETS for bucket in range(first, last + 1)[:MAX_BUCKETS]}

    def read_buckets(self, buckets: Collection[int]) -> DataFrame:
        """Read the rows in ``buckets``. An adopted table is still unpartitioned and read in full."""
        return self.read({UNPARTITIONED, *buckets})

    def carry_over(self, buckets: Collection[int]) -> DataFrame:
        """Read ``buckets`` with a salt column so a rewrite can spread duplicates across tasks."""
        existing_df = self.read_buckets(buckets)
        return existing_df.withColumn(
            _FILE_SPLIT_COLUMN,
            F.floor(deterministic_salt(existing_df) / ROWS_PER_PIECE),
        )

    def sift_buckets(
        self, buckets: Collection[int], changes_df: DataFrame, join_keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split the rows in ``buckets`` into possible matches for ``changes_df`` and unaffected rows.

        All rows count as possible matches if the data is small, fragmented or still unpartitioned.
        """
        existing_df = self.read_buckets(buckets)
        needs_compaction = len(existing_df.inputFiles()) > FILES_PER_BUCKET * len(
            buckets
        )
        if (
            needs_compaction
            or UNPARTITIONED in self.snapshot().folders
            or fits_broadcast(existing_df)
        ):
            return existing_df, existing_df.limit(0)
        if list(join_keys) == [self._key]:
            return split_by_bitmap(existing_df, changes_df, self._key)
        return split_by_bloom_filter(existing_df, changes_df, join_keys)

    def span_of(self, df: DataFrame) -> KeySpan:
        """Return the buckets and range predicate that cover the keys in ``df``."""
        key = F.col(self._key)
        buckets, min_key, max_key = df.agg(
            F.collect_set(self._bucket()), F.min(key), F.max(key)
        ).first()
        null_key_filter = key.isNull() & F.lit(NULL_KEY_BUCKET in buckets)
        return KeySpan(set(buckets), key.between(min_key, max_key) | null_key_filter)

    def read_span(self, span: KeySpan) -> DataFrame:
        return self.read_buckets(span.buckets).filter(span.covers)

    def rewrite_buckets(
        self,
        buckets: Collection[int],
        df: DataFrame,
        settled: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite ``buckets`` and any adopted, unpartitioned data with ``df``, split by bucket.

        Rebalancing limits the file count while still spreading a large bucket over many tasks. Any
        additional ``settled`` rows are already clustered by bucket and are written without a shuffle.
        """
        rebalance_cols = [
            self.partition_column,
            *({_FILE_SPLIT_COLUMN} & set(df.columns)),
        ]
        bucketed_df = df.withColumn(self.partition_column, self._bucket()).hint(
            "rebalance", *rebalance_cols
        )
        if settled is not None:
            bucketed_df = union_by_name(
                bucketed_df, settled.withColumn(self.partition_column, self._bucket())
            )
        notes[self._width_note] = self._width()
        self.swap_partitions({UNPARTITIONED, *buckets}, bucketed_df, **notes)

    def rewrite(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the whole table with ``df``, partitioned by bucket."""
        self.rewrite_buckets(self.snapshot().folders, df, **notes)

    def _width(self) -> int:
        return self.snapshot().notes.get(self._width_note, self._first_width)

    def _bucket(self) -> Column:
        bucket = F.expr(f"pmod({self._key} DIV {self._width()}, {MAX_BUCKETS})")
        return F.coalesce(bucket.cast("int"), F.lit(NULL_KEY_BUCKET))
