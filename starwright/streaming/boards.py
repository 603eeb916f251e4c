"""Live dashboard tables: small gold tables that are overwritten after every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starwright.functions.measures import MEDALS
from starwright.operators.frames import union_by_name
from starwright.operators.latest import find_superseding_rows
from starwright.operators.silver import to_silver
from starwright.reports.overview import rank_top_countries, count_medal_rows_by_country
from starwright.schemas import BUSINESS_KEYS, schema_of
from starwright.sources.lakehouse import Lakehouse
from starwright.sources.snapshots import Table
from starwright.streaming.feeds import MicroBatch, for_each_batch
from starwright.streaming.history import append_batch, read_matching_history


def top_countries_board(lake: Lakehouse) -> Table:
    return _board_table(
        lake, "top_countries", "country string, total_medals bigint, place int"
    )


def publish_top_countries(
    lake: Lakehouse, stream_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the top ten countries by medal row count. The state is one count per country."""
    table = top_countries_board(lake)

    def publish_batch(totals_df: DataFrame, batch: MicroBatch) -> None:
        _publish_from_state(table, batch, rank_top_countries(totals_df))

    totals_df = count_medal_rows_by_country(to_silver(stream_df))
    return for_each_batch(
        totals_df, lake, "top_countries", publish_batch, every, "complete"
    )


def events_per_sport_board(lake: Lakehouse) -> Table:
    return _board_table(lake, "events_per_sport", "sport string, total_events bigint")


def publish_events_per_sport(
    lake: Lakehouse, stream_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain exact distinct event counts per sport. The state is one row per sport and event.

    Each micro-batch emits only previously unseen pairs, which are added to the stored counts.
    """
    table = events_per_sport_board(lake)

    def publish_batch(pairs_df: DataFrame, batch: MicroBatch) -> None:
        deltas_df = pairs_df.select(
            "sport", F.col("event").isNotNull().cast("long").alias("total_events")
        )
        sum_expr = F.sum("total_events").alias("total_events")
        _publish_from_state(
            table,
            batch,
            union_by_name(table.read(), deltas_df).groupBy("sport").agg(sum_expr),
        )

    pairs_df = deduplicate_stream(stream_df, "sport", "event")
    return for_each_batch(
        pairs_df, lake, "events_per_sport", publish_batch, every, "update"
    )


def deduplicate_stream(stream_df: DataFrame, *columns: str) -> DataFrame:
    """Emit each combination of ``columns`` once, in its first micro-batch. Requires update mode.

    Unlike dropDuplicates, an aggregation reduces hot keys (e.g. mass-start events) before the
    shuffle. The batch timestamp is checkpointed, so a replayed batch emits the same rows.
    """
    timestamped_df = stream_df.select(*columns, F.current_timestamp().alias("seen"))
    flagged_df = timestamped_df.groupBy(*columns).agg(
        (F.min("seen") == F.max("seen")).alias("is_new")
    )
    return flagged_df.filter("is_new").select(*columns)


def medal_tally_board(lake: Lakehouse) -> Table:
    return _board_table(
        lake, "medal_tally", "country string, gold bigint, silver bigint, bronze bigint"
    )


def publish_medal_tally(
    lake: Lakehouse, stream_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain medal counts per country, retracting medals that a later load changes or removes.

    Each micro-batch appends new and superseding results to a changelog, along with their previous
    medal. The tally is updated incrementally from those deltas and is never fully recomputed.
    """
    table = medal_tally_board(lake)
    schema = schema_of(*BUSINESS_KEYS, "load_no", "medal").add(
        "earlier_medal", "string"
    )
    changelog = lake.table("bronze", "medal_rulings", schema, "batch")

    def publish_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if not batch.is_in(changelog):
            append_batch(
                changelog,
                batch,
                _find_superseding_results(
                    read_matching_history(changelog, batch_df), batch_df
                ),
            )
        if not batch.is_in(table):
            table.replace(
                _update_tally(table.read(), changelog.read([batch.number])),
                **batch.notes,
            )

    results_df = to_silver(stream_df).select(*BUSINESS_KEYS, "load_no", "medal")
    return for_each_batch(results_df, lake, "medal_tally", publish_batch, every)


def _find_superseding_results(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return batch results that supersede all history for their key, with the previous medal."""
    changes_df = find_superseding_rows(
        batch_df, history_df, BUSINESS_KEYS, ["load_no", "medal"]
    )
    return changes_df.withColumn("earlier_medal", F.col("outranked.medal"))


def _update_tally(tally_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply changes to the tally, adding each new medal and subtracting the previous one."""
    delta_exprs = {
        medal.lower(): F.count_if(F.col("medal") == medal)
        - F.count_if(F.col("earlier_medal") == medal)
        for medal in MEDALS
    }
    deltas_df = changes_df.groupBy("country").agg(
        *(expr.alias(name) for name, expr in delta_exprs.items())
    )
    sum_exprs = [F.sum(name).alias(name) for name in delta_exprs]
    return union_by_name(tally_df, deltas_df).groupBy("country").agg(*sum_exprs)


def _publish_from_state(table: Table, batch: MicroBatch, df: DataFrame) -> None:
    """Overwrite ``table``. Replays go to a noop sink, as Spark only commits state for rows read."""
    if batch.is_in(table):
        df.write.format("noop").mode("overwrite").save()
    else:
        table.replace(df, **batch.notes)


def _board_table(lake: Lakehouse, name: str, schema_ddl: str) -> Table:
    return lake.table("gold", f"live_{name}", StructType.fromDDL(schema_ddl))
