"""Published records, replays and transactions on small cases worked out by hand. All messages are made up for the tests."""

from __future__ import annotations

import statistics
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sensorline.operators import alerts, delivery, registry, transactions
from sensorline.schemas import TX_ENVELOPE
from sensorline.sources import topics

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
MARKER_COLUMNS = "txn_id bigint, producer_id bigint, topic string, partition int, offset bigint, marker string, timestamp timestamp"


def at(seconds):
    return START + timedelta(seconds=seconds)


def transactional(spark, rows):
    """rows: (offset, seconds, value, transaction)."""
    return spark.createDataFrame([(b"k", v, "t", 0, o, at(s), 0, 1, x) for o, s, v, x in rows], TX_ENVELOPE)


def markers(spark, rows):
    """rows: (transaction, offset, marker, seconds)."""
    return spark.createDataFrame([(x, 1, "t", 0, o, m, at(s)) for x, o, m, s in rows], MARKER_COLUMNS)


def test_resend_is_found_in_a_later_hour(spark):
    sent = transactional(spark, [(0, 0, b"a", 1), (1, 5, b"a", 1), (2, 9, b"a", 2), (3, 10, b"b", 1), (4, 9000, b"b", 2),
                                 (5, 9001, None, 1), (6, 9002, b"", 2)])
    ended = markers(spark, [(1, 10, "ABORT", 1), (2, 11, "COMMIT", 2)])
    found = {r.offset: r.resent_offset for r in transactions.aborted_resends(sent, ended).collect()}
    assert found == {0: 2, 1: 2, 3: 4, 5: None}


def test_reader_waits_for_the_transaction_that_ends_last(spark):
    # Transaction 1 spans offsets 0 to 6, transaction 2 spans 2 to 4; 8 is free.
    sent = transactional(spark, [(0, 0, b"a", 1), (1, 1, b"b", None), (2, 2, b"c", 2), (8, 8, b"d", None)])
    ended = markers(spark, [(2, 4, "COMMIT", 4), (1, 6, "ABORT", 6)])
    for width in (1, 3, 1 << 16):
        rows = transactions.committed_read_delay(sent, ended, width).orderBy("offset").collect()
        assert [(r.offset, r.blocking_txn_id, r.delay_ms, r.held_by_other) for r in rows] == [
            (1, 1, 5000, True), (2, 1, 4000, True), (8, None, 0, False)]


def test_a_clock_in_the_future_does_not_move_event_time(spark):
    ms = int(START.timestamp() * 1000)
    clocks = spark.createDataFrame([(ms - 5000, START), (ms + 86_400_000, START), (2**63 - 1, START)], "d bigint, b timestamp")
    rows = clocks.select(F.unix_millis(alerts.event_clock(F.col("d"), F.col("b")))).collect()
    assert [r[0] for r in rows] == [ms - 5000, ms, ms]


def test_replay_bounds_reach_the_scan(spark, sf_small):
    m = spark.read.parquet(f"{sf_small}/raw_messages.parquet")
    plan = topics.replay_offset_ranges(m, topics.offset_ranges_frame(spark, {0: (5, 9), 1: (2, 3)}))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset,5)" in text
    assert topics.replay_offset_ranges(m, topics.offset_ranges_frame(spark, {0: (5, 5)})).isEmpty()


def test_summaries_merge_to_the_counters_largest(spark):
    parts = spark.createDataFrame([("a", 5), ("b", 3), ("a", 4), ("c", 2), ("d", 2)], "device string, estimated_messages bigint")
    assert {tuple(r) for r in delivery.merge_key_summaries(parts, 2).collect()} == {("a", 7), ("b", 1)}
    assert delivery.merge_key_summaries(parts, 4).count() == 4


def test_peers_are_the_other_devices_of_the_site(spark):
    means = {"a": 1.0, "b": 2.0, "c": 2.0, "d": 9.0, "e": 4.0, "f": 5.0}
    sites = {"a": "x", "b": "x", "c": "x", "d": "x", "e": "y", "f": None}
    day = START.date()
    daily = spark.createDataFrame([(d, day, m) for d, m in means.items()], "device_id string, day date, mean_temperature double")
    devices = spark.createDataFrame(list(sites.items()), "device_id string, site_id string")
    members = defaultdict(set)
    for device, site in sites.items():
        members[site].add(device)
    got = {r.device_id: (r.peers, r.peer_median) for r in registry.site_peer_deviation(daily, devices).collect()}
    peers = {d: [means[p] for p in members[s] - {d}] for d, s in sites.items() if s}
    assert got == {d: (len(p), statistics.median(p) if p else None) for d, p in peers.items()}


def test_kafka_settings():
    source = topics.kafka_source_options("host:9092", "readings", committed_only=True)
    assert source["kafka.isolation.level"] == "read_committed" and source["startingOffsets"] == "earliest"
