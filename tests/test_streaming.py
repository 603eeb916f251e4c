"""Tests for streaming queries restarted between and during micro-batches."""

import uuid
from functools import partial
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starwright.schemas import (
    ATHLETE,
    DATE,
    DIMENSIONS,
    MEMBER_COLUMNS,
    SOURCE_BUSINESS_KEYS,
    SOURCE_SCHEMA,
    schema_of,
)
from starwright.sources.buckets import NULL_KEY_BUCKET
from starwright.sources.lakehouse import Lakehouse
from starwright.sources.scratch import get_checkpoint_dir
from starwright.streaming import boards, history, layers, star
from starwright.streaming.feeds import MicroBatch, for_each_batch, stream_parquet
from tests.support.brute_force import (
    build_flat_star,
    group_rows,
    nulls_lowest,
    read_source_rows,
)
from tests.support.lakes import local_path, reopen_lakehouse, stopping_at
from tests.support.rows import (
    HEADER,
    make_arrow_table,
    assert_rows,
    bag,
    make_df,
    make_row_for_day,
    make_csv_record,
    result,
)


class StreamingHarness:
    """Writes files to a landing directory and restarts a streaming job to process them."""

    def __init__(self, lake, landing, job):
        self.lake = lake
        self.landing = landing
        self.job = job
        landing.mkdir()

    def land(self, *rows):
        pq.write_table(
            make_arrow_table(SOURCE_SCHEMA, rows),
            self.landing / f"{uuid.uuid4()}.parquet",
        )

    def catch_up(self):
        stream_df = stream_parquet(
            self.lake.spark, str(self.landing), files_per_batch=1
        )
        self.job(reopen_lakehouse(self.lake), stream_df).awaitTermination()

    def send(self, *rows):
        self.land(*rows)
        self.catch_up()

    def replay_last_batch(self):
        """Restart the job as if it had failed after writing a batch but before committing it."""
        commits = local_path(self.lake.root).glob("checkpoints/*/commits/[0-9]*")
        last_commit = max(commits, key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        self.catch_up()


@pytest.fixture
def feed_for(lake, tmp_path):
    return partial(StreamingHarness, lake, tmp_path / "landing")


def test_silver_appends_each_row_exactly_once(lake, feed_for):
    harness = feed_for(layers.append_live_silver)
    harness.send(make_row_for_day(5), make_row_for_day(5))
    harness.send(make_row_for_day(1), result(date_id=None, height=0))
    harness.replay_last_batch()
    assert_rows(
        layers.read_live_silver(lake),
        "date_id bmi",
        [("DT00005", 20.0), ("DT00005", 20.0), ("DT00001", 20.0), (None, None)],
    )


def test_bronze_deduplicates_records_across_batches(lake, feed_for):
    harness = feed_for(layers.append_new_records)
    harness.send(make_row_for_day(1), make_row_for_day(1), result(date_id=None))
    harness.send(make_row_for_day(2))
    harness.send(
        make_row_for_day(1, load_no=9),
        make_row_for_day(1, medal=""),
        result(date_id=None),
    )
    harness.replay_last_batch()
    assert_rows(
        layers.distinct_bronze(lake).read(),
        "date_id medal",
        [("DT00001", None), ("DT00001", ""), ("DT00002", None), (None, None)],
    )


def test_stale_checkpoint_fails_stream_instead_of_dropping_rows(lake, feed_for):
    layers.distinct_bronze(lake).note(batch=5)
    with pytest.raises(StreamingQueryException, match="the checkpoint is at batch 1"):
        feed_for(layers.append_new_records).send(result())


@pytest.mark.parametrize(
    "job",
    [
        layers.append_new_records,
        boards.publish_medal_tally,
        boards.publish_events_per_sport,
        boards.publish_top_countries,
        partial(star.maintain_dimension, dimension=ATHLETE),
        star.maintain_star,
    ],
)
def test_checkpoint_lost_after_first_batch_fails_stream(lake, feed_for, tmp_path, job):
    harness = feed_for(job)
    harness.send(make_row_for_day(1))
    copytree(
        local_path(lake.root),
        tmp_path / "restored",
        ignore=ignore_patterns("checkpoints"),
    )
    harness.lake = Lakehouse(
        lake.spark, str(tmp_path / "restored"), f"restored_{lake.prefix}"
    )
    with pytest.raises(
        StreamingQueryException, match="but its table at batch 1 of stream"
    ):
        harness.send(make_row_for_day(2))


def test_history_is_pruned_for_batch_with_many_dates(spark, lake):
    table = lake.table("bronze", "seen", schema_of("date_id", "id"), "batch")
    history_df = spark.range(5000).selectExpr(
        "IF(id = 0, NULL, printf('DT%05d', id)) AS date_id", "id"
    )
    table.put_partitions({1: history_df})
    batch_df = history_df.filter("id = 0 OR id >= 3000")
    assert_rows(
        history.read_matching_history(table, batch_df), "id", [0, *range(3000, 5000)]
    )


def test_batch_rewrites_only_changed_dates_and_members(lake, feed_for, data_dirs):
    rows = read_source_rows(data_dirs["sf0.1"])
    existing_rows = [row for row in rows if row["load_no"] <= 170]
    incoming_rows = [row for row in rows if row["load_no"] == 171]
    harness = feed_for(star.maintain_star)
    fact = star.live_fact(lake)
    harness.send(*existing_rows)
    buckets_before = fact.snapshot().folders.items()
    athlete_files = set(star.live_star(lake).dimension(ATHLETE).inputFiles())

    harness.send(*existing_rows[::100])
    assert fact.snapshot().folders.items() == buckets_before
    assert set(star.live_star(lake).dimension(ATHLETE).inputFiles()) == athlete_files

    def get_max_precedence(key_rows):
        return max(
            (nulls_lowest(row["load_no"], row["medal"]) for row in key_rows), default=[]
        )

    harness.send(*incoming_rows)
    existing_by_key = group_rows(existing_rows, *SOURCE_BUSINESS_KEYS)
    changed_date_ids = {
        business_key[0]
        for business_key, key_rows in group_rows(
            incoming_rows, *SOURCE_BUSINESS_KEYS
        ).items()
        if get_max_precedence(key_rows)
        > get_max_precedence(existing_by_key[business_key])
    }
    date_keys = dict(
        star.live_star(lake).dimension(DATE).select("date_id", DATE.key).collect()
    )
    rewritten_buckets = {
        bucket for bucket, _ in fact.snapshot().folders.items() - buckets_before
    }
    assert rewritten_buckets == {
        NULL_KEY_BUCKET if date_id is None else date_keys[date_id]
        for date_id in changed_date_ids
    }
    assert len(rewritten_buckets) < len(buckets_before) / 3


def test_earlier_batches_are_compacted_without_data_loss(lake, monkeypatch):
    monkeypatch.setattr(history, "BATCHES_PER_FOLD", 3)
    table = lake.table("bronze", "seen", schema_of("date_id", "id"), "batch")
    for batch_no in range(1, 9):
        batch_df = make_df(table.schema, [(f"DT{batch_no % 2}", batch_no)])
        history.append_batch(table, MicroBatch("stream", batch_no), batch_df)
    assert set(table.snapshot().folders) == {1, 4, 7, 8}
    assert_rows(table.read(), "id", range(1, 9))
    assert_rows(
        history.read_matching_history(table, make_df(table.schema, [("DT0", 2)])),
        "id",
        [2, 4, 6, 8],
    )


def test_late_row_does_not_change_surrogate_key_or_restore_stale_attributes(
    lake, feed_for
):
    harness = feed_for(partial(star.maintain_dimension, dimension=ATHLETE))
    harness.send(
        make_row_for_day(5, id=8, name="Current"),
        make_row_for_day(5, id=9, name="Outdated"),
    )
    harness.send(
        make_row_for_day(1, id=8, name="Stale", load_no=6),
        make_row_for_day(6, id=9),
        make_row_for_day(1, id=None),
    )
    harness.replay_last_batch()
    assert_rows(
        star.live_dimension(lake, ATHLETE).read(),
        "dim_athlete_key id name",
        [(1, 8, "Current"), (2, 9, "Ada Vale"), (3, None, "Ada Vale")],
    )


def test_stream_cleans_up_intermediate_tables(spark, feed_for):
    checkpoint_dir = local_path(get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.glob("intermediates-*/*"))
    feed_for(partial(star.maintain_dimension, dimension=ATHLETE)).send(result())
    assert set(checkpoint_dir.glob("intermediates-*/*")) <= paths_before


def test_star_schema_handles_out_of_order_rows_and_failure_before_fact_write(
    lake, feed_for, data_dirs
):
    rows = read_source_rows(data_dirs["awkward"])
    live_star = star.live_star(lake)
    harness = feed_for(star.maintain_star)
    harness.send(*rows[:300])
    harness.land(*rows[300:600])
    with stopping_at("live_star_fact_results"):
        harness.catch_up()
    assigned_keys = {
        d: bag(live_star.dimension(d), d.key, d.business_key) for d in DIMENSIONS
    }

    harness.send(*rows[600:])
    harness.replay_last_batch()
    assert_rows(
        live_star.flatten(MEMBER_COLUMNS),
        " ".join(["medal", *MEMBER_COLUMNS]),
        build_flat_star(rows),
    )
    assert all(
        assigned_keys[d] <= bag(live_star.dimension(d), d.key, d.business_key)
        for d in DIMENSIONS
    )


def test_country_leaderboard_is_published_after_each_batch(lake, feed_for):
    harness = feed_for(boards.publish_top_countries)
    leaderboard = boards.top_countries_board(lake)
    harness.send(result(team="B", medal="NA"), result(team="A"), result(team=None))
    assert bag(leaderboard.read()) == {("B", 1, 1): 1, (None, 0, 2): 1, ("A", 0, 3): 1}

    harness.land(
        *2 * [result(team="A", medal="Gold")], *(result(team=f"Z{n}") for n in range(9))
    )
    with stopping_at("live_top_countries"):
        harness.catch_up()
    harness.catch_up()
    harness.replay_last_batch()
    assert leaderboard.read().count() == 10
    assert_rows(
        leaderboard.read().filter("place <= 2"),
        "country total_medals",
        [("A", 2), ("B", 1)],
    )


def test_event_is_not_double_counted_after_restart(lake, feed_for):
    harness = feed_for(boards.publish_events_per_sport)
    harness.send(result(event="Sculls"), result(sport=None, event=None))
    harness.send(
        result(event="Sculls"),
        result(event="Eights"),
        result(sport="Canoe", event="Sculls"),
    )
    harness.replay_last_batch()
    counts_df = boards.events_per_sport_board(lake).read()
    assert_rows(
        counts_df, "sport total_events", [("Rowing", 2), ("Canoe", 1), (None, 0)]
    )


def test_batch_emits_only_previously_unseen_events(feed_for):
    emitted = []

    def start_query(lake, stream_df):
        def collect_batch(events_df, _batch):
            emitted.append(bag(events_df))

        return for_each_batch(
            boards.deduplicate_stream(stream_df, "event"),
            lake,
            "a",
            collect_batch,
            None,
            "update",
        )

    harness = feed_for(start_query)
    harness.send(result(event="Sculls"), result(event="Sculls"), result(event=None))
    harness.send(result(event="Sculls"), result(event="Eights"))
    harness.replay_last_batch()
    assert emitted == [{"Sculls": 1, None: 1}, {"Eights": 1}, {"Eights": 1}]


def test_correction_retracts_published_medal(lake, feed_for):
    harness = feed_for(boards.publish_medal_tally)
    tally_table = boards.medal_tally_board(lake)
    harness.send(
        *(
            result(id=athlete_id, medal="Gold", load_no=2)
            for athlete_id in (1, 1, 2, None)
        )
    )
    assert bag(tally_table.read()) == {("Norland", 3, 0, 0): 1}

    stale_row = result(id=2, medal="Bronze", load_no=1)
    harness.land(
        result(id=1, medal="Silver", load_no=3), result(id=None, load_no=3), stale_row
    )
    with stopping_at("live_medal_tally"):
        harness.catch_up()
    harness.send(result(id=1, medal="Gold", load_no=2), result(team=None))
    harness.replay_last_batch()
    assert bag(tally_table.read()) == {("Norland", 1, 1, 0): 1, (None, 0, 0, 0): 1}


def test_files_are_loaded_on_arrival_in_any_order(lake, tmp_path):
    landing = tmp_path / "landing"
    # The last delivery is intentionally truncated.
    for delivery_no, line in [
        (2, make_csv_record(id=2)),
        (1, make_csv_record(id=1)),
        (3, "cut,off"),
    ]:
        (landing / str(delivery_no)).mkdir(parents=True)
        (landing / str(delivery_no) / "a.csv").write_text(f"{HEADER}\n{line}\n")
        layers.load_arriving_files(
            reopen_lakehouse(lake), str(landing)
        ).awaitTermination()
    assert_rows(lake.source.read(), "delivery_no id", [(2, 2)])
    assert_rows(
        lake.spark.table(f"{lake.prefix}quarantine.csv_records"),
        "line_text",
        ["cut,off"],
    )
