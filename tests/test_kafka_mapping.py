"""The broker adapter's envelope mapping and resume document."""

import datetime as dt
import json

from roastery.sources import kafka


def test_kafka_envelope(spark):
    # Rows shaped like the Kafka source's output; the bytes are made up for the test.
    rows = [(b"Latte", b'{"calories":250}', "coffee_products", 3, 17, dt.datetime(2025, 11, 3, 8, 0)),
            (None, None, "coffee_products", 3, 18, dt.datetime(2025, 11, 3, 8, 1))]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp")
    got = kafka.kafka_envelope(df).collect()
    assert got[0]["key"] == "Latte" and got[0]["value"] == '{"calories":250}' and got[0]["offset"] == 17
    assert got[1]["key"] is None and got[1]["value"] is None


def test_starting_offsets_from_commits(spark):
    at = dt.datetime(2025, 11, 3, 8, 0)
    rows = [("g", "coffee_products", 0, 10, at, None), ("g", "coffee_products", 0, 7, at + dt.timedelta(1), None),
            ("g", "coffee_products", 1, 5, at, None), ("g", "nutrition-info", 0, 99, at, None),
            ("other", "coffee_products", 2, 1, at, None)]
    df = spark.createDataFrame(rows, "group_id string, topic string, partition int, committed_offset bigint, "
                                     "commit_ts timestamp, metadata string")
    doc = json.loads(kafka.starting_offsets(df, "g", "coffee_products"))
    assert doc == {"coffee_products": {"0": 7, "1": 5}}
    doc = json.loads(kafka.starting_offsets(df, "g", "coffee_products", partitions=[0, 1, 2]))
    assert doc == {"coffee_products": {"0": 7, "1": 5, "2": -2}}
