"""Tests for streaming jobs across micro-batches: blacklist feedback, corrections, serving and graceful shutdown."""

import datetime as dt
import json
import shutil
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.sinks.keyvalue import KeyValueStore
from shoptrail.sinks.members import UserIdStore
from shoptrail.sources.ad_log import decode_clicks
from shoptrail.sources.feeds import from_kafka, kafka_options, read_stream
from shoptrail.sources.schemas import (
    ACTIONS,
    AD_LOG,
    BLACKLIST,
    LINES,
    SCHEMAS,
    enforce_schema,
)
from shoptrail.sources.tables import table_path
from shoptrail.streaming.archive import ad_blacklist_filter, stream_ad_dedup
from shoptrail.streaming.blacklists import EnforcedBlacklist, ad_user_click_counters
from shoptrail.streaming.bursts import stream_click_bursts
from shoptrail.streaming.clean_rankings import stream_clean_top_ads
from shoptrail.streaming.counts import area_top_ads
from shoptrail.streaming.handover import BackfilledTotals
from shoptrail.streaming.job import Schedule
from shoptrail.streaming.lines import LineCounts, line_counts
from shoptrail.streaming.live import live_feed_serving
from shoptrail.streaming.matches import stream_ad_order_matches
from shoptrail.streaming.release import blacklist_release
from shoptrail.streaming.trends import ad_click_trend, stream_event_time_trend
from shoptrail.streaming.unpaid import stream_unpaid_orders
from tests.comparing import collect_sorted_rows, sort_rows
from tests.replay import run_in_pieces
from tests.shop import (
    make_action,
    append_table_file,
    to_arrow_table,
    click,
    create_table_df,
)

ONE_FILE_PER_BATCH = Schedule(batch_limit=1)


def make_line_record(second: int, text: str) -> dict:
    return {"arrival_time": dt.datetime(2024, 3, 1, 10, 0, second), "value": text}


def write_three_click_batches(source_dir: Path) -> str:
    batches = [
        [(1, "1", "u1", 9), (1, "1", "u2", 5), (1, "2", "u2", 5), (1, "1", "u3", 9)],
        [(2, "1", "u3", 1), (1, "1", "u1", 3)],
        [(1, "1", "u1", 2), (2, "2", "u1", 1), (1, "3", "u4", 10)],
    ]
    for batch_index, batch in enumerate(batches):
        arrival = f"2019-01-02 12:00:{5 * batch_index:02d}"
        records = [
            [click(f"2019-01-0{day}", user, ad, arrival=arrival)] * count
            for day, ad, user, count in batch
        ]
        append_table_file(source_dir, AD_LOG, sum(records, []))
    return str(source_dir)


def test_enforcement_counts_batch_that_reaches_threshold_and_drops_later_clicks(
    spark, tmp_path
):
    source = write_three_click_batches(tmp_path)
    job = EnforcedBlacklist(spark, None)
    accepted_rows = collect_sorted_rows(
        job.run(source, ONE_FILE_PER_BATCH).filter("user_id = 'u1'")
    )
    assert accepted_rows == [
        (dt.date(2019, 1, 1), "1", "u1", 12, dt.datetime(2019, 1, 2, 12, 0, 10))
    ]
    assert [user for user, _ in collect_sorted_rows(job.blacklist.read())] == [
        "u1",
        "u4",
    ]

    flagged_df = (
        ad_user_click_counters(spark, source)
        .filter("flagged")
        .select("user_id", "click_count")
    )
    assert collect_sorted_rows(flagged_df) == [("u1", 1), ("u1", 14), ("u4", 10)]


def test_enforcement_recovers_from_crash_between_writes(spark, tmp_path):
    source = write_three_click_batches(tmp_path)
    store = str(tmp_path / "store")
    failing_job = EnforcedBlacklist(spark, store)
    failing_job.admitted.write = lambda df: 1 / 0
    with pytest.raises(StreamingQueryException):
        failing_job.run(source)
    assert (tmp_path / "store" / "blacklist").exists() and not spark.streams.active
    assert failing_job.blacklist.read().isEmpty()
    assert collect_sorted_rows(
        EnforcedBlacklist(spark, store).run(source)
    ) == collect_sorted_rows(EnforcedBlacklist(spark, None).run(source))


def test_enforcement_reloads_blacklist_for_each_batch(spark, tmp_path):
    job = EnforcedBlacklist(
        spark, None, UserIdStore(spark, table_path(str(tmp_path), BLACKLIST))
    )
    for hour, blacklisted_users in ((10, ["a"]), (11, ["a", "b", None])):
        append_table_file(
            tmp_path, BLACKLIST, [{"user_id": user} for user in blacklisted_users]
        )
        result_df = job.run(
            append_table_file(
                tmp_path,
                AD_LOG,
                [click(f"2024-03-01 {hour}:00", user) for user in "abc"],
            )
        )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        ("b", 1, None),
        ("c", 2, None),
    ]
    assert collect_sorted_rows(job.blacklist.read()) == [("a", None), ("b", None)]


def wait_until(condition) -> None:
    deadline = time.monotonic() + 90
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_running_filter_applies_blacklist_updates(spark, tmp_path):
    store = tmp_path / "store"
    stop_marker = tmp_path / "stop"
    append_table_file(tmp_path, BLACKLIST, [])
    source = append_table_file(tmp_path, AD_LOG, [click("2024-03-01 10:00", "a")])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ad_blacklist_filter,
            spark,
            source,
            str(store),
            schedule=Schedule(0.2, str(stop_marker)),
        )
        try:
            wait_until((store / "_commits" / "0").exists)
            append_table_file(tmp_path, BLACKLIST, [{"user_id": "a"}])
            append_table_file(
                tmp_path,
                AD_LOG,
                [click("2024-03-01 11:00", "a"), click("2024-03-01 11:00", "b")],
            )
        finally:
            stop_marker.touch()
        assert collect_sorted_rows(future.result(90).select("user_id")) == [
            ("a",),
            ("b",),
        ]


def test_stop_marker_drains_pending_lines_before_shutdown(spark, tmp_path):
    job = LineCounts(spark, str(tmp_path / "store"))
    stop_marker = tmp_path / "stop"
    source = append_table_file(
        tmp_path, LINES, [make_line_record(0, "a b"), make_line_record(1, "a")]
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job.run,
            source,
            Schedule(interval_seconds=1, stop_marker=str(stop_marker), batch_limit=1),
        )
        try:
            wait_until(job.store.next_version)
            for record in (
                make_line_record(2, "a b"),
                make_line_record(3, "a b"),
                make_line_record(4, "c"),
            ):
                append_table_file(tmp_path, LINES, [record])
        finally:
            stop_marker.touch()
        counts = [
            (start.second, text, count)
            for start, text, count in collect_sorted_rows(future.result(90))
        ]
    assert (
        counts == [(0, "a", 1), (0, "a b", 2), (3, "a b", 1), (3, "c", 1)]
        and not spark.streams.active
    )


def test_restart_fails_when_checkpoint_is_missing(spark, tmp_path):
    for second in range(2):
        source = append_table_file(tmp_path, LINES, [make_line_record(second, "a")])
    line_counts(spark, source, str(tmp_path / "store"), schedule=ONE_FILE_PER_BATCH)
    shutil.rmtree(tmp_path / "store" / "_checkpoints")
    with pytest.raises(StreamingQueryException, match="does not continue"):
        line_counts(spark, source, str(tmp_path / "store"))


def test_rankings_aggregate_across_cities_and_quarantine_malformed_records(
    spark, tmp_path
):
    counts_by_suffix = {
        "北京 1 1": 2,
        "天津 2 1": 2,
        "北京 3 2": 3,
        "北京 4 4": 1,
        "天津 5 3": 1,
        "short": 1,
    }
    values = [
        f"1546300800000 华北 {suffix}"
        for suffix, count in counts_by_suffix.items()
        for _ in range(count)
    ]
    source = append_table_file(
        tmp_path,
        AD_LOG,
        [make_line_record(0, value) for value in (*values, None, "x a b 1 2")],
    )
    result_df = area_top_ads(spark, source, str(tmp_path / "store"))
    assert collect_sorted_rows(result_df) == [
        (
            dt.date(2019, 1, 1),
            "华北",
            "top3_ads_per_day:2019-01-01",
            '{"1":4,"2":3,"3":1}',
        )
    ]
    malformed_df = spark.read.parquet(str(tmp_path / "store" / "malformed")).select(
        "status", "value"
    )
    assert collect_sorted_rows(malformed_df) == [
        ("bad_time", "x a b 1 2"),
        ("empty", None),
        ("too_few_fields", values[-1]),
    ]


def test_trend_supports_slide_that_does_not_divide_window(spark, tmp_path):
    for second in (4, 5):
        source = append_table_file(
            tmp_path,
            AD_LOG,
            [click("2024-03-01 09:00:31", "u", arrival=f"2024-03-01 10:00:0{second}")],
        )
    window_options = {"window_seconds": 15, "slide_seconds": 10, "bucket_seconds": 30}
    result_df = ad_click_trend(
        spark, source, **window_options, schedule=ONE_FILE_PER_BATCH
    )
    assert [
        (end.second, bucket.second, count)
        for end, bucket, count in collect_sorted_rows(result_df)
    ] == [(10, 30, 2), (20, 30, 1)]


def test_clicks_with_event_time_far_from_arrival_time_are_quarantined(spark, tmp_path):
    event_times = {
        "late": "09:49:59.999",
        "just-in-time": "09:50",
        "just-not-early": "10:10",
        "early": "10:10:00.001",
    }
    records = [
        click(f"2024-03-01 {event_time}", user, arrival="2024-03-01 10:00")
        for user, event_time in event_times.items()
    ]
    assert (
        stream_event_time_trend(
            spark, append_table_file(tmp_path, AD_LOG, records), str(tmp_path / "store")
        ).count()
        == 12
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "store" / "diverted"))
    assert collect_sorted_rows(quarantined_df.select("user_id")) == [
        ("early",),
        ("late",),
    ]


def test_ranking_with_no_remaining_clicks_is_deleted(spark, tmp_path):
    append_table_file(tmp_path, BLACKLIST, [])

    def ingest_and_get_areas(*records: dict) -> list[tuple]:
        source = append_table_file(tmp_path, AD_LOG, list(records))
        result_df = stream_clean_top_ads(
            spark, source, str(tmp_path / "store"), threshold=2
        )
        return collect_sorted_rows(result_df.select("area"))

    first_clicks = click("2024-03-01", "robot", area="east"), click(
        "2024-03-01", "person"
    )
    assert ingest_and_get_areas(*first_clicks) == [("east",), ("north",)]
    assert ingest_and_get_areas(click("2024-03-01", "robot")) == [("north",)]


def test_late_click_merges_two_bursts(spark, tmp_path):
    def ingest_and_get_burst_sizes(*minutes: int) -> list[int]:
        source = append_table_file(
            tmp_path,
            AD_LOG,
            [click(f"2024-03-01 10:0{minute}", "u") for minute in minutes],
        )
        return [
            row[3]
            for row in collect_sorted_rows(
                stream_click_bursts(
                    spark, source, str(tmp_path / "store"), min_clicks=2
                )
            )
        ]

    assert ingest_and_get_burst_sizes(0, 1, 3, 4) == [2, 2]
    assert ingest_and_get_burst_sizes(2) == [5]


def test_unpaid_alert_is_raised_then_retracted_by_late_arriving_payment(
    spark, tmp_path
):
    def ingest_and_get_statuses(event_time: str, **fields: str) -> list[str]:
        source = append_table_file(
            tmp_path, ACTIONS, [make_action("s", f"2024-03-01 {event_time}", **fields)]
        )
        return [
            row[3]
            for row in collect_sorted_rows(
                stream_unpaid_orders(spark, source, str(tmp_path / "store"))
            )
        ]

    assert ingest_and_get_statuses(
        "10:00:00", order_category_ids="1", order_product_ids="7"
    ) == ["waiting"]
    assert ingest_and_get_statuses("10:30:00") == ["waiting"]
    assert ingest_and_get_statuses("10:30:01") == ["unpaid"]
    assert (
        ingest_and_get_statuses("10:30:00", pay_category_ids="1", pay_product_ids="7")
        == []
    )


@pytest.mark.parametrize(
    ("job", "state"),
    [
        (ad_user_click_counters, {"path": "merge"}),
        (stream_ad_dedup, {"path": "clicks"}),
        (
            stream_ad_order_matches,
            {"path": "matches", "operatorId": 0, "joinSide": "left"},
        ),
    ],
)
def test_late_hours_bounds_state_size(spark, tmp_path, job, state):
    for day in ("2024-03-01", "2024-03-09"):
        append_table_file(
            tmp_path,
            ACTIONS,
            [make_action("s", f"{day} 10:05:00", order_category_ids="1")],
        )
        future_dated_click = click("2099-01-01", "1", arrival=f"{day} 10:00")
        source = append_table_file(
            tmp_path, AD_LOG, [click(f"{day} 10:00", "1"), future_dated_click]
        )
    assert (
        job(
            spark,
            source,
            str(tmp_path / "store"),
            late_hours=24,
            schedule=ONE_FILE_PER_BATCH,
        ).count()
        == 2
    )
    options = state | {"path": str(tmp_path / "store" / "_checkpoints" / state["path"])}
    assert spark.read.format("statestore").options(**options).load().count() == 1


def read_recorded_content(log_dir: Path) -> list[tuple]:
    commands = [
        command
        for path in sorted(log_dir.glob("*.json"))
        for command in json.loads(path.read_text() or "[]")
    ]
    latest_values = {(key, field): value for key, field, value in commands}
    return sort_rows(
        [
            (*entry, value)
            for entry, value in latest_values.items()
            if value is not False
        ]
    )


def create_recording_store(log_dir: Path) -> KeyValueStore:
    """Create a fake Redis store that writes each pipeline's commands to a file, since executors cannot share memory."""

    class Client:
        def pipeline(self, transaction: bool) -> "Client":
            self.commands = []
            return self

        def hset(self, key: str, field: str, value: str) -> None:
            self.commands.append((key, field, value))

        def sadd(self, key: str, member: str) -> None:
            self.commands.append((key, member, None))

        def srem(self, key: str, member: str) -> None:
            self.commands.append((key, member, False))

        def sscan_iter(self, key: str, count: int) -> list[str]:
            return [
                field
                for store_key, field, _ in read_recorded_content(log_dir)
                if store_key == key
            ]

        def execute(self) -> None:
            (log_dir / f"{time.time_ns()}-{uuid.uuid4()}.json").write_text(
                json.dumps(self.commands)
            )

        def close(self) -> None:
            pass

    return KeyValueStore(Client, commands_per_call=50)


def test_key_value_store_matches_served_entries(spark, odd_shop, tmp_path):
    def run_job(source, store, schedule):
        return live_feed_serving(
            spark,
            source,
            store,
            schedule=schedule,
            serving=create_recording_store(tmp_path),
        )

    served_rows = collect_sorted_rows(run_in_pieces(run_job, odd_shop, tmp_path))
    assert read_recorded_content(tmp_path) == served_rows
    assert {path.name for path in (tmp_path / "store" / "_checkpoints").iterdir()} == {
        "merge",
        "lines",
    }
    assert (
        len(list((tmp_path / "store" / "_checkpoints" / "merge" / "sources").iterdir()))
        == 1
    )


def test_users_are_filtered_only_while_in_blacklist_table_or_serving_store(
    spark, tmp_path
):
    serving_store = create_recording_store(tmp_path)
    blacklist_path = tmp_path / "blacklist.parquet"
    job = EnforcedBlacklist(
        spark, None, UserIdStore(spark, str(blacklist_path)), serving=serving_store
    )
    for hour, command, blacklisted_users in (
        (10, "sadd", ["listed"]),
        (11, "srem", []),
    ):
        pipeline = serving_store.connect().pipeline(False)
        getattr(pipeline, command)("blacklist", "by-hand")
        pipeline.execute()
        pq.write_table(
            to_arrow_table(
                BLACKLIST, [{"user_id": user} for user in blacklisted_users]
            ),
            blacklist_path,
        )
        clicks = [
            click(f"2024-03-01 {hour}:00", user)
            for user in ("by-hand", "free", "listed")
        ]
        result_df = job.run(append_table_file(tmp_path, AD_LOG, clicks))
    assert [row[2:4] for row in collect_sorted_rows(result_df)] == [
        ("by-hand", 1),
        ("free", 2),
        ("listed", 1),
    ]
    assert (
        read_recorded_content(tmp_path)
        == collect_sorted_rows(job.blacklist.read())
        == []
    )


def test_blacklist_review_runs_once_and_serving_store_is_source_of_truth(
    spark, tmp_path
):
    serving_store = create_recording_store(tmp_path)
    append_table_file(tmp_path, BLACKLIST, [{"user_id": "bystander"}])

    def ingest_and_get_rows(event_time: str, *users: str) -> list[tuple]:
        source = append_table_file(
            tmp_path, AD_LOG, [click(event_time, user) for user in users]
        )
        return collect_sorted_rows(
            blacklist_release(
                spark,
                source,
                str(tmp_path / "store"),
                threshold=2,
                serving=serving_store,
            )
        )

    ingest_and_get_rows("2024-03-14 10:00", "bystander", "robot", "robot")
    assert read_recorded_content(tmp_path) == [("blacklist", "robot", None)]
    pipeline = serving_store.connect().pipeline(False)
    pipeline.sadd("blacklist", "bystander")
    pipeline.srem("blacklist", "robot")
    pipeline.execute()
    assert ingest_and_get_rows("2024-03-15", "bystander", "robot") == [
        ("bystander", True, 1, 1, True),
        ("robot", False, 3, 0, False),
    ]


def test_filter_drops_users_banned_by_enforcement(spark, tmp_path):
    source = write_three_click_batches(tmp_path)
    store = tmp_path / "bans"
    EnforcedBlacklist(spark, str(store)).run(source)
    filtered_df = ad_blacklist_filter(spark, source, blacklist=str(store / "blacklist"))
    assert collect_sorted_rows(filtered_df.select("user_id").distinct()) == [
        ("u2",),
        ("u3",),
    ]
    with pytest.raises(ValueError, match="neither"):
        UserIdStore(spark, str(store)).read()


def test_day_boundary_uses_configured_time_zone(spark, tmp_path):
    source = append_table_file(
        tmp_path,
        AD_LOG,
        [click("2024-03-01 23:59", "u")] * 5 + [click("2024-03-02 00:01", "u")] * 5,
    )
    for time_zone, expected_banned in (("UTC", []), ("+08:00", [("u",)])):
        job = EnforcedBlacklist(spark, None, time_zone=time_zone)
        assert (
            collect_sorted_rows(
                job.run(source).filter("banned_at IS NOT NULL").select("user_id")
            )
            == expected_banned
        )


def test_skewed_join_key_is_salted_across_partitions(spark, tmp_path):
    append_table_file(
        tmp_path,
        ACTIONS,
        [make_action("s", "2024-03-01 10:29:59", order_category_ids="1")] * 2,
    )
    source = append_table_file(
        tmp_path,
        AD_LOG,
        [click("2024-03-01 10:00", "1", str(ad)) for ad in range(600)] * 2,
    )
    assert (
        stream_ad_order_matches(spark, source, str(tmp_path / "store")).count() == 600
    )
    state_df = spark.read.load(
        str(tmp_path / "store" / "_checkpoints" / "matches"),
        "statestore",
        joinSide="left",
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(state_df.groupBy("partition_id").count())
    ]
    assert (
        len(partition_sizes) == 3
        and sum(partition_sizes) == 600
        and state_df.select("key").distinct().count() == 16
    )


def test_backfilled_totals_tracks_offset_ranges_instead_of_records(spark, tmp_path):
    job = BackfilledTotals(spark, None)
    record = click("2024-03-20 10:00", "u")
    job.backfill(create_table_df(spark, AD_LOG, []), "2024-03-15")
    for offsets in (
        [*range(5_000), *range(5_010, 9_000)],
        [17, *range(5_000, 5_009), *range(8_990, 9_500)],
    ):
        source = append_table_file(
            tmp_path, AD_LOG, [record | {"log_offset": offset} for offset in offsets]
        )
    assert [
        row.click_count for row in job.run(source, ONE_FILE_PER_BATCH).collect()
    ] == [9_499]
    assert collect_sorted_rows(job.seen.read().select("first", "last")) == [
        (0, 5_008),
        (5_010, 9_499),
    ]


def test_kafka_source_starts_at_latest_offsets_and_decodes_as_ad_log(spark):
    assert kafka_options("kafka://a:9092,b:9092/ads_log?kafka.group.id=ads", 500) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "kafka.group.id": "ads",
        "subscribe": "ads_log",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    kafka_df = spark.sql(
        "SELECT binary('5 华北 c u a') AS value, 2 AS partition, 9L AS offset, now() AS timestamp"
    )
    clicks_df = decode_clicks(enforce_schema(from_kafka(kafka_df), AD_LOG)).drop(
        "arrival_time"
    )
    assert collect_sorted_rows(clicks_df) == [
        (9, 2, 5, "华北", "c", "u", "a", dt.date(1970, 1, 1))
    ]


def test_socket_source_has_lines_schema(spark):
    # The stream is defined but never started, so it does not open a connection.
    stream_df = read_stream(spark, "socket://feed.invalid:9999", LINES)
    assert stream_df.isStreaming and stream_df.schema == SCHEMAS[LINES]
