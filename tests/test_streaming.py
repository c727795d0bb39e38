"""Tests for checkpoint recovery and late-arriving data in live tables."""

import re

import pytest
from pyspark.errors import StreamingQueryException

from fleetplace.definitions import get_job_sql
from fleetplace.streaming import jobs
from fleetplace.streaming.alerts import LatencyAlerts
from fleetplace.streaming.feeds import replay_table, read_parquet_stream
from fleetplace.streaming.placement import CurrentPlacement, ErrorIncidents
from fleetplace.streaming.recommendations import Recommendations
from fleetplace.streaming.silences import SilentLinks
from fleetplace.streaming.traffic import InstanceLoad, RegionTraffic, TrafficIngest
from tests import messy_fleet
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    at,
    physical_plan,
    collect_rows,
    sql_rows,
    stopping_before_publish,
    count_rows_per_file,
    table,
    write_fleet,
    write_rows,
)

LIVE_TABLES = {
    jobs.stream_traffic_ingest: TrafficIngest,
    jobs.stream_region_traffic: RegionTraffic,
    jobs.stream_instance_load: InstanceLoad,
    jobs.stream_latency_alerts: LatencyAlerts,
    jobs.stream_silent_links: SilentLinks,
    jobs.stream_current_placement: CurrentPlacement,
    jobs.stream_error_incidents: ErrorIncidents,
    jobs.stream_recommendations: Recommendations,
}


class FileFeed:
    """A streaming file source for one table; each `send` adds a Parquet file."""

    def __init__(self, spark, base_dir, table_name):
        self._folder = base_dir / table_name
        self._name = table_name
        self._files = 0
        self._folder.mkdir()
        self.stream = read_parquet_stream(spark, str(self._folder), table_name)

    def send(self, *rows):
        self._files += 1
        staging_path = self._folder / "_draft"
        write_rows(staging_path, self._name, rows)
        staging_path.rename(self._folder / f"{self._files}.parquet")


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize("job", LIVE_TABLES)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, messy_dir, tmp_path, monkeypatch, job
):
    apply_batch = LIVE_TABLES[job].apply_batch
    batch_ids = []

    def crash_after_second_batch(live_table, batch_df, batch_id):
        apply_batch(live_table, batch_df, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise SimulatedCrash

    monkeypatch.setattr(LIVE_TABLES[job], "apply_batch", crash_after_second_batch)
    with pytest.raises(StreamingQueryException):
        job(spark, messy_dir, str(tmp_path))

    assert_rows_equal(
        job(spark, messy_dir, str(tmp_path)), sql_rows(messy_dir, get_job_sql(job))
    )
    assert batch_ids == [0, 1, 1, 2]


@pytest.mark.parametrize("files_at_first", [1, 2, 4])
def test_replay_reads_new_files_regardless_of_initial_file_count(
    spark, tmp_path, files_at_first
):
    batches = []

    def add_files(file_ids):
        for file_id in file_ids:
            rows = [(file_id, "a", hour, 1, None) for hour in range(6)]
            write_rows(
                tmp_path / "in put/traffic_patterns.parquet" / f"{file_id}.parquet",
                "traffic_patterns",
                rows,
            )

    def process_new_files():
        batches.clear()
        stream = replay_table(
            spark,
            str(tmp_path / "in put"),
            "traffic_patterns",
            str(tmp_path / "landing"),
        )
        writer = stream.writeStream.foreachBatch(
            lambda df, _: batches.append(collect_rows(df.select("service_id")))
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "checkpoint")
        ).awaitTermination()
        assert sum(map(bool, batches)) >= 2
        return sorted(service_id for batch in batches for (service_id,) in batch)

    for file_ids in (range(files_at_first), range(10, 15)):
        add_files(file_ids)
        assert process_new_files() == sorted([*file_ids] * 6)
    assert bool(count_rows_per_file(tmp_path / "landing")) == (files_at_first < 3)


@pytest.mark.parametrize("job", LIVE_TABLES)
def test_ingests_files_added_between_runs(spark, messy_dir, tmp_path, job):
    tables = messy_fleet.generate_tables()
    fact_tables = {
        name: tables.pop(name)
        for name in ("traffic_patterns", "regional_latency", "service_placement")
    }
    for name, rows in tables.items():
        write_rows(tmp_path / f"{name}.parquet", name, rows)
    for part in (0, 1):
        for name, rows in fact_tables.items():
            write_rows(tmp_path / f"{name}.parquet/{part}.parquet", name, rows[part::2])
        result_df = job(spark, str(tmp_path), str(tmp_path / "out"))

    assert_rows_equal(result_df, sql_rows(messy_dir, get_job_sql(job)))
    assert not list(tmp_path.glob("out/*/checkpoint/state"))


@pytest.mark.parametrize("kind", [CurrentPlacement, ErrorIncidents])
def test_small_batch_does_not_rewrite_large_table(spark, tmp_path, kind):
    feed = FileFeed(spark, tmp_path, "service_placement")
    live_table = kind(spark, str(tmp_path / "out"))
    for num_services in (20_000, 20):
        old_files = count_rows_per_file(tmp_path / "out")
        feed.send(
            *(
                (service_id, "a", at("2025-03-04"), 1, 1.0, 0.5)
                for service_id in range(num_services)
            )
        )
        live_table.start(feed.stream).awaitTermination()

    assert (
        sum(
            count
            for path, count in count_rows_per_file(tmp_path / "out").items()
            if path not in old_files
        )
        == 20
    )
    assert live_table.read().count() == 20_000


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_ingest_drops_late_duplicates_and_quarantines_invalid_rows(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(
        "fleetplace.streaming.traffic.MAX_BROADCAST_ROWS", broadcast_rows
    )
    feed = FileFeed(spark, tmp_path, "traffic_patterns")
    ingest = TrafficIngest(spark, str(tmp_path))
    noon = at("2025-03-03 12:00")
    valid_row = (1, "a", None, 5, noon)
    other_valid_row = (1, "a", None, 6, noon)
    invalid_row = (1, "a", 12, -5, noon)
    for rows in (
        [valid_row, valid_row, invalid_row],
        [valid_row, other_valid_row, (None, None, None, None, None)],
    ):
        feed.send(*rows)
        ingest.start(feed.stream).awaitTermination()

    assert_rows_equal(
        ingest.read(), [(*valid_row, noon.date()), (*other_valid_row, noon.date())]
    )
    assert_rows_equal(
        ingest.quarantined(), [invalid_row, (None, None, None, None, None)]
    )


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize(("copies", "shuffles"), [(1, 1), (2_000, 2)])
def test_ingest_adds_second_shuffle_only_for_heavy_duplication(
    spark, tmp_path, monkeypatch, copies, shuffles
):
    for bound in ("_FEWEST_ROWS_PER_TASK", "_MOST_ROWS_PER_TASK"):
        monkeypatch.setattr(f"fleetplace.streaming.traffic.{bound}", 200)
    times = (
        [at("2025-03-03 12:00")] * 900
        + [at("2025-03-04 01:00")] * 50
        + [at("2025-03-05 01:00")] * 50
    )
    rows = [(1, "a", None, count, time) for count, time in enumerate(times)]
    ingest = TrafficIngest(spark, str(tmp_path))
    ingest.apply_batch(table(spark, "traffic_patterns", rows[::2]), 0)
    assert len(list(tmp_path.glob("*/rows/day=*/*.parquet"))) == 3 + 1 + 1

    batch_df = table(spark, "traffic_patterns", rows + rows[-1:] * copies)
    deduped_df = ingest._unseen(batch_df.selectExpr("*", "date(timestamp) AS day"))

    assert (
        len(re.findall(r"^\(\d+\) Exchange", physical_plan(deduped_df), re.MULTILINE))
        == shuffles
    )
    assert_rows_equal(deduped_df.drop("day"), rows[1::2])


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize("broadcast_rows", [0, 5, 100])
def test_ingest_scans_stored_rows_once_for_late_and_high_volume_hours(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(
        "fleetplace.streaming.traffic.MAX_BROADCAST_ROWS", broadcast_rows
    )
    late_ts = at("2025-03-03 05:00")
    peak_ts = at("2025-03-04 12:00")
    ingest = TrafficIngest(spark, str(tmp_path))
    stored = [
        (1, "a", None, 5, late_ts),
        (1, "", 5, 0, late_ts),
        *((1, "a", 12, count, peak_ts) for count in range(10)),
    ]
    ingest.apply_batch(table(spark, "traffic_patterns", stored), 0)

    new_rows = [
        (1, "a", 5, 5, late_ts),
        (1, "a", None, 6, late_ts),
        (1, "a", None, 5, peak_ts),
    ]
    batch_df = table(spark, "traffic_patterns", stored + new_rows + new_rows[:1])
    deduped_df = ingest._unseen(batch_df.selectExpr("*", "date(timestamp) AS day"))

    assert (
        len(
            re.findall(
                r"^\(\d+\) Scan parquet", physical_plan(deduped_df), re.MULTILINE
            )
        )
        == 1
    )
    assert (
        len(re.findall(r"^\(\d+\) Exchange", physical_plan(deduped_df), re.MULTILINE))
        == 1
    )
    assert_rows_equal(deduped_df.drop("day"), new_rows)


def test_ingest_sizes_late_batch_without_reading_stored_partitions(spark, tmp_path):
    rows = [(1, "a", None, count, at("2025-03-03")) for count in range(3)]
    ingest = TrafficIngest(spark, str(tmp_path))
    ingest.apply_batch(table(spark, "traffic_patterns", rows), 0)
    # Corrupt the stored files so that any attempt to read them fails.
    for path in count_rows_per_file(tmp_path / ingest.name / "rows"):
        path.write_text("not Parquet")

    ingest._unseen(
        table(spark, "traffic_patterns", rows).selectExpr("*", "date(timestamp) AS day")
    )


def test_late_probe_retracts_alert(spark, tmp_path):
    bands_df = table(spark, "latency_bands", [("b", "a", 10.0, 50.0)])
    feed = FileFeed(spark, tmp_path, "regional_latency")
    live_table = LatencyAlerts(spark, str(tmp_path), bands_df)

    feed.send(
        ("a", "b", 80.0, at("2025-03-09 03:00")), ("a", "b", 1.0, at("2025-06-01"))
    )
    live_table.start(feed.stream).awaitTermination()
    alerts = [
        ("a", "b", at(f"2025-03-09 {start}"), 1, 80.0, 50.0)
        for start in ("00:00", "03:00")
    ]
    assert_rows_equal(live_table.read(), alerts)

    feed.send(("a", "b", 20.0, at("2025-03-09 02:59")))
    live_table.start(feed.stream).awaitTermination()
    assert_rows_equal(live_table.read(), alerts[1:])


def test_late_record_merges_two_incidents(spark, tmp_path):
    feed = FileFeed(spark, tmp_path, "service_placement")
    live_table = ErrorIncidents(spark, str(tmp_path))
    start_ts = at("2025-03-08")
    end_ts = at("2025-03-11")
    isolated_ts = at("2025-03-12 12:00:00.000001")

    feed.send(
        (1, "a", start_ts, 1, 1.0, 0.1),
        (1, "b", end_ts, 1, 1.0, 0.2),
        (1, "a", isolated_ts, 1, 1.0, 0.1),
    )
    live_table.start(feed.stream).awaitTermination()
    assert live_table.read().count() == 3

    feed.send((1, None, at("2025-03-09 12:00"), 1, 1.0, 0.5))
    live_table.start(feed.stream).awaitTermination()
    assert_rows_equal(
        live_table.read(),
        [(1, start_ts, end_ts, 3, 2, 0.5), (1, isolated_ts, isolated_ts, 1, 1, 0.1)],
    )


def test_running_query_tracks_latest_placement(spark, tmp_path):
    feed = FileFeed(spark, tmp_path, "service_placement")
    query = CurrentPlacement(spark, str(tmp_path), interval="100 milliseconds").start(
        feed.stream
    )
    try:
        for region, day in (
            ("old", "2025-03-04"),
            ("new", "2025-03-06"),
            ("late", "2025-03-05"),
        ):
            feed.send((1, region, at(day), 2, 1.0, 0.0))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        CurrentPlacement(spark, str(tmp_path)).read(),
        [(1, "new", at("2025-03-06").date(), 2)],
    )


def test_silent_link_alert_fires_once_across_restarts_and_is_corrected_by_late_probes(
    spark, tmp_path
):
    feed = FileFeed(spark, tmp_path, "regional_latency")
    seen_notices = []

    def parse_time(text):
        return text and at(f"2025-03-09 {text}")

    def restart_with(*probes):
        """Send probes given as "<destination> <time>", restart the query and return the new notices."""
        feed.send(
            *(("a", probe[0], 5.0, parse_time(probe[2:])) for probe in probes),
            ("a", "b", -1.0, parse_time("01:00")),
        )
        live_table = SilentLinks(spark, str(tmp_path))
        live_table.start(feed.stream).awaitTermination()
        notices = sorted(
            live_table.notices().filter("region2 = 'b'").collect(),
            key=lambda row: (row.batch_id, row[2]),
        )
        new_notices, seen_notices[:] = notices[len(seen_notices) :], notices
        return [(row.change, f"{row.last_seen_at:%H:%M}") for row in new_notices]

    def read_alerts():
        return (
            SilentLinks(spark, str(tmp_path))
            .read()
            .filter("region2 = 'b'")
            .drop("region1", "region2")
        )

    assert restart_with("b 00:00", "c 02:00") == []
    with stopping_before_publish(), pytest.raises(StreamingQueryException):
        restart_with("c 02:00:00.6")
    assert SilentLinks(spark, str(tmp_path)).notices().isEmpty()
    assert restart_with() == [("raised", "00:00")]
    assert_rows_equal(read_alerts(), [(parse_time("00:00"), None, 120.01)])
    assert restart_with("c 04:00") == []
    assert restart_with("b 09:00") == [("closed", "00:00")]
    assert restart_with("b 03:00", "b 03:00") == [
        ("shortened", "00:00"),
        ("raised", "03:00"),
    ]
    assert restart_with("b 02:00") == [("withdrawn", "00:00")]
    assert_rows_equal(
        read_alerts(), [(parse_time("03:00"), parse_time("09:00"), 360.0)]
    )
    with pytest.raises(ValueError, match="another tolerance"):
        SilentLinks(spark, str(tmp_path), tolerated_minutes=5).start(feed.stream)


def test_on_time_probe_does_not_rewrite_earlier_alerts(spark, tmp_path):
    feed = FileFeed(spark, tmp_path, "regional_latency")
    live_table = SilentLinks(spark, str(tmp_path / "out"))
    for days in (range(1, 29), [29]):
        old_files = count_rows_per_file(f"{live_table.path}/spells")
        feed.send(
            *(
                ("a", "b", 5.0, at(f"2025-03-{day:02} 10:{minute:02}"))
                for day in days
                for minute in range(60)
            )
        )
        live_table.start(feed.stream).awaitTermination()

    assert (
        sum(
            count
            for path, count in count_rows_per_file(f"{live_table.path}/spells").items()
            if path not in old_files
        )
        == 2
    )
    assert live_table.read().count() == 28


def test_concurrent_silent_links_raise_one_region_alert(spark, tmp_path):
    def at_hour(hour):
        return at(f"2025-03-09 {hour:02d}:00")

    link_gaps = {
        "ab": range(3, 9),
        "ac": range(5, 12),
        "ba": [],
        "ca": range(5, 9),
        "bc": range(19, 24),
        "cb": [],
    }
    probes = [
        (*link, 1.0, at_hour(hour))
        for link, gaps in link_gaps.items()
        for hour in range(24)
        if hour not in gaps
    ]
    input_dir = write_fleet(tmp_path / "fleet", regional_latency=probes)
    output_dir = str(tmp_path / "live")

    outages = [("a", "outbound", at_hour(4), at_hour(9), 300.0, 2, 2)]
    assert_rows_equal(jobs.stream_silent_regions(spark, input_dir, output_dir), outages)
    partial_outages_df = (
        SilentLinks(spark, output_dir)
        .silent_regions(50)
        .filter("direction = 'outbound'")
    )
    expected = [
        ("a", at_hour(2), at_hour(12), 2),
        ("b", at_hour(18), None, 1),
        ("c", at_hour(4), at_hour(9), 1),
    ]
    assert_rows_equal(
        partial_outages_df.select(
            "region", "began_at", "ended_at", "most_silent_links"
        ),
        expected,
    )
