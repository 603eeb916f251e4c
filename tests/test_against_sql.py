"""Check each query that has reference SQL against the result of running that SQL in DuckDB.

The reference SQL for query ``name`` is ``sql/<name>.sql`` in the same package.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

import starwright
from tests.support.sql import assert_same_table, run_sql

SQL_FILES = {
    path.stem: path for path in sorted(Path(starwright.__file__).parent.rglob("*.sql"))
}


def run_query(spark: SparkSession, name: str, data_dir: str) -> pa.Table:
    package = SQL_FILES[name].parents[1]
    modules = (
        import_module(f"starwright.{package.name}.{p.stem}")
        for p in package.glob("*.py")
    )
    (query,) = {getattr(module, name) for module in modules if hasattr(module, name)}
    return query(spark, data_dir).toArrow()


@pytest.fixture(scope="module")
def results(request, spark, data_dirs) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected cases, run concurrently because each underutilizes Spark.

    The edge-case (``awkward``) tables run with auto-broadcast disabled to exercise the salted joins.
    """
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "results" in item.fixturenames and item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, tables): pool.submit(
            run_query,
            no_broadcast_spark if tables == "awkward" else spark,
            name,
            data_dirs[tables],
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_FILES)
def test_query_matches_reference_sql(name, tables, results, data_dirs):
    expected = run_sql(SQL_FILES[name].read_text(encoding="utf-8"), data_dirs[tables])
    assert expected.num_rows > 0 or tables == "empty"
    assert_same_table(results[name, tables].result(), expected)
