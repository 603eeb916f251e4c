"""Ingest delivered CSV files into the typed source table.

Deliveries are loaded atomically, and the table holds the highest-numbered valid delivery per file.
Each load is partitioned by a hash of the file name, so a redelivered file rewrites only one
partition, regardless of the size of the original load.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators import deliveries
from starwright.operators.deliveries import LOADED, is_rejected
from starwright.operators.lookup import lookup, with_size_estimate
from starwright.schemas import BAD_RECORDS_SCHEMA, DELIVERY_KEYS, RESULT_COLUMNS
from starwright.sources import inputs
from starwright.sources.csv_files import read_csv_files
from starwright.sources.lakehouse import Lakehouse
from starwright.sources.scratch import materialize

log = logging.getLogger(__name__)

MIN_PARTS_PER_LOAD = 8
RECORDS_PER_PART = 2_000_000
_MAX_PARTS_PER_LOAD = 100_000


def load_files(
    lake: Lakehouse, landing_dir: str, file_pattern: str = "*.csv"
) -> DataFrame:
    """Load the landing files matching the glob ``file_pattern`` and return their ledger rows.

    Files already in the ledger are not opened. Bad records from rejected deliveries are
    quarantined for the sender to fix.
    """
    lines = read_csv_files(
        lake.spark, landing_dir, file_pattern, known=delivery_ledger(lake)
    )
    return load_deliveries(lake, lines, quarantine=True)


def load_deliveries(
    lake: Lakehouse, lines: DataFrame, *, quarantine: bool = False
) -> DataFrame:
    """Ingest the deliveries in ``lines`` as the next load and return their ledger rows.

    A higher-numbered delivery replaces only that file's rows. A lower-numbered or rejected delivery
    writes no rows. Deliveries already in the ledger are skipped, so the load is idempotent. Each
    line is parsed once. If ``quarantine`` is set, bad records are quarantined before the load
    commits, so a failure cannot lose them.
    """
    load_no = _last_load_no(lake) + 1
    prior_ledger = delivery_ledger(lake)
    headers = deliveries.read_headers(lines).join(
        prior_ledger, list(DELIVERY_KEYS), "left_anti"
    )
    if lake.source.exists() and headers.isEmpty():
        return prior_ledger.filter(F.col("load_no") == load_no)

    parsed = materialize(deliveries.parse_lines(lines, headers))
    incoming = deliveries.count_bad_records(parsed).withColumn(
        "load_no", F.lit(load_no)
    )
    lake.deliveries.replace(
        deliveries.with_status(prior_ledger.drop("status").unionByName(incoming))
    )
    ledger = lake.deliveries.read()
    report = ledger.filter(F.col("load_no") == load_no)
    if rejected_count := report.filter(is_rejected()).count():
        log.warning(
            "load %d refused %d deliveries; the ledger lists them",
            load_no,
            rejected_count,
        )
        if quarantine:
            _write_quarantine(lake, deliveries.bad_records(parsed))

    rows = lookup(
        deliveries.select_typed_records(parsed),
        _stored_parts(report),
        DELIVERY_KEYS,
        "inner",
    )
    stale_parts = (
        _find_superseded_parts(prior_ledger, report) if lake.source.exists() else []
    )
    if stale_parts:
        retained = with_size_estimate(
            _stored_parts(ledger).filter(F.col("part").isin(stale_parts))
        )
        existing_rows = lake.source.read(stale_parts).select(
            *DELIVERY_KEYS, *RESULT_COLUMNS
        )
        rows = rows.unionByName(lookup(existing_rows, retained, DELIVERY_KEYS, "inner"))
    ledger_version = lake.deliveries.snapshot().version
    lake.source.swap_partitions(
        stale_parts, rows, load_no=load_no, ledger=ledger_version
    )
    return report


def delivery_ledger(lake: Lakehouse) -> DataFrame:
    """Return every delivery seen so far, with its counts, ``status`` and load number.

    The source table's snapshot pins the ledger version, so ledger rows from a load that failed
    before writing its data are never read.
    """
    return lake.deliveries.read(version=lake.source.snapshot().notes.get("ledger", 0))


def _last_load_no(lake: Lakehouse) -> int:
    """Return the last load number from snapshot metadata. Only an adopted table needs a scan."""
    load_no = lake.source.snapshot().notes.get("load_no")
    if load_no is None and lake.source.exists():
        load_no = lake.source.read().agg(F.max("load_no")).first()[0]
    return max(load_no or 0, 0)


def _stored_parts(ledger: DataFrame) -> DataFrame:
    """Return the ``load_no`` and ``part`` of each loaded delivery.

    ``ledger`` must contain complete loads: the partition count is derived from a load's total
    record count, which never changes.
    """
    target_parts = F.greatest(
        F.ceil(F.sum("record_count") / RECORDS_PER_PART), F.lit(MIN_PARTS_PER_LOAD)
    )
    num_parts = F.least(target_parts, F.lit(_MAX_PARTS_PER_LOAD)).alias("parts")
    loads = ledger.groupBy("load_no").agg(num_parts)
    part_offset = F.col("load_no").cast("long") * _MAX_PARTS_PER_LOAD
    part = (part_offset + F.pmod(F.xxhash64("file_name"), "parts")).alias("part")
    loaded = ledger.filter(F.col("status") == LOADED)
    return with_size_estimate(
        loaded.join(loads, "load_no").select(*DELIVERY_KEYS, "load_no", part)
    )


def _find_superseded_parts(prior_ledger: DataFrame, report: DataFrame) -> list[int]:
    """Return the partitions containing an earlier delivery of a file that was just reloaded."""
    newly_loaded = report.filter(F.col("status") == LOADED)
    superseded = _stored_parts(prior_ledger).join(
        newly_loaded, "file_name", "left_semi"
    )
    return [part for (part,) in superseded.select("part").distinct().collect()]


def quarantine_records(lake: Lakehouse, lines: DataFrame) -> DataFrame:
    """Idempotently append the bad records in ``lines`` to the quarantine table and return it."""
    parsed = deliveries.parse_lines(lines, deliveries.read_headers(lines))
    return _write_quarantine(lake, deliveries.bad_records(parsed))


def _write_quarantine(lake: Lakehouse, bad_records: DataFrame) -> DataFrame:
    table = lake.table("quarantine", "csv_records", BAD_RECORDS_SCHEMA, "batch")
    existing_keys = with_size_estimate(table.read().select(*DELIVERY_KEYS).distinct())
    batch = table.last_batch() + 1
    table.put_partitions(
        {batch: lookup(bad_records, existing_keys, DELIVERY_KEYS, "left_anti")},
        batch=batch,
    )
    return table.read()


def compute_delivery_status(lines: DataFrame) -> DataFrame:
    """Return each delivery's record and error counts and status (loaded, replaced or rejected)."""
    parsed = deliveries.parse_lines(lines, deliveries.read_headers(lines))
    return deliveries.with_status(deliveries.count_bad_records(parsed))


def source_load(
    spark: SparkSession, data_dir: str, file_pattern: str = "%"
) -> DataFrame:
    """Load files named LIKE ``file_pattern`` into a trial lakehouse and return the source table."""
    lines = inputs.read_lines(spark, data_dir).filter(
        F.col("file_name").like(file_pattern)
    )
    with Lakehouse.trial(spark) as lake:
        load_deliveries(lake, lines)
        return lake.source.read().drop("load_no")


def source_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered files in ``data_dir`` without loading them."""
    return compute_delivery_status(inputs.read_lines(spark, data_dir))


def source_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid record with its location and reason, for the sender to fix."""
    with Lakehouse.trial(spark) as lake:
        return quarantine_records(lake, inputs.read_lines(spark, data_dir))
