"""The readers keep a landing's scan as it is unless the caller asks for more tasks, and a
live topic's records have the columns of landed ones."""

import os

from encore import schemas
from encore.operators import ingest
from encore.sources import kafka
from encore.sources.tables import read_topic
from tests.conftest import data_dir
from tests.helpers import at


def test_rows_are_dealt_only_on_request(spark):
    folder = data_dir("sf0.001")
    assert os.path.isdir(folder)
    plain, dealt = read_topic(spark, folder), read_topic(spark, folder, tasks=5)
    assert "Exchange" not in plain._jdf.queryExecution().executedPlan().toString()
    assert dealt.rdd.getNumPartitions() == 5 and dealt.count() == plain.count()


def test_kafka_records_have_the_landed_columns(spark):
    rows = spark.createDataFrame(
        [(None, bytearray(b'{"id": "T1"}'), "track-plays", 3, 7, at(1.5), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    landed = kafka.as_landed(rows)
    assert [(f.name, f.dataType) for f in landed.schema] == [(f.name, f.dataType) for f in schemas.TOPIC_RECORD]
    assert tuple(landed.first()) == (3, 7, at(1.5), "track-plays", None, '{"id": "T1"}')


def test_published_tracks_become_kafka_messages(spark):
    published = spark.createDataFrame([(1, at(2), '{"id": "T1"}')], ingest.PUBLISHED_SCHEMA)
    assert [r.asDict() for r in kafka.as_messages(published).collect()] == [{"value": '{"id": "T1"}', "timestamp": at(2)}]
