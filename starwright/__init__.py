"""Incremental star-schema warehouse for sports results, built from Spark DataFrame jobs."""

from starwright.plans.backfill import backfill
from starwright.plans.ingest import load_deliveries, load_files
from starwright.plans.restatement import restate_redeliveries
from starwright.plans.warehouse import run_from_mark, run_warehouse
from starwright.sources.lakehouse import Lakehouse

__all__ = [
    "Lakehouse",
    "backfill",
    "load_deliveries",
    "load_files",
    "restate_redeliveries",
    "run_from_mark",
    "run_warehouse",
]
__version__ = "0.2.0"
