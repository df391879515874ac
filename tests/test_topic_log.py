"""Topic log column mapping and publishing layout."""

from __future__ import annotations

import datetime as dt

from tarmac.schemas import TOPIC_LOG_SCHEMA
from tarmac.sources.topic_log import KafkaTopicLog


def test_kafka_columns_map_to_the_log_layout(spark):
    # Made-up rows shaped like Spark's Kafka source output.
    rows = [(b"22", b'{"YEAR": "2015"}', "flights", 1, 7, dt.datetime(2026, 1, 1), 0)]
    kafka = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                        "timestamp timestamp, timestampType int")
    out = KafkaTopicLog("broker:9092")._normalise(kafka)
    assert out.columns == [f.name for f in TOPIC_LOG_SCHEMA.fields]
    assert [f.dataType for f in out.schema.fields] == [f.dataType for f in TOPIC_LOG_SCHEMA.fields]
    (r,) = out.collect()
    assert (bytes(r.msg_key), r.partition_no, r.msg_offset) == (b"22", 1, 7)
