"""Publishing to a topic whose server refuses some batches.

No broker runs here: a small data source takes the connector's place, writes
what each task sends to a file, and fails while a given file exists.
"""

import json
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage

from wordsurge.operators import outputs
from wordsurge.operators.outputs import kafka_json_rows_frame, kafka_string_frame, write_kafka
from wordsurge.streaming import jobs as J
from wordsurge.streaming import tables as Tb


class Topic(DataSource):
    @classmethod
    def name(cls):
        return "test_topic"

    def schema(self):
        return "topic string, value string"

    def writer(self, schema, overwrite):
        return BatchSender(self.options["kafka.bootstrap.servers"])

    def streamWriter(self, schema, overwrite):
        return StreamSender(self.options["kafka.bootstrap.servers"])


class Sender:
    def __init__(self, folder):
        self.folder = folder

    def write(self, rows):
        sent = [row.asDict() for row in rows]
        # Half of the rows get through before the server refuses.
        down = os.path.exists(f"{self.folder}/down")
        with open(f"{self.folder}/{uuid.uuid4().hex}.json", "w") as out:
            json.dump(sent[:len(sent) // 2] if down else sent, out)
        if down and sent:
            raise ConnectionError("the topic refused a record")
        return WriterCommitMessage()


class BatchSender(Sender, DataSourceWriter):
    pass


class StreamSender(Sender, DataSourceStreamWriter):
    pass


def received(folder):
    return [row for name in os.listdir(folder) if name.endswith(".json") for row in json.load(open(f"{folder}/{name}"))]


@pytest.fixture
def topic(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "CONNECTOR", Topic.name())
    spark.dataSource.register(Topic)
    folder = tmp_path / "topic"
    folder.mkdir()
    return folder


def test_batch_fails_on_a_refused_record(spark, topic):
    table = spark.createDataFrame([(f"w{i}", i) for i in range(20)], "word string, count long")
    write_kafka(kafka_json_rows_frame(table, "t", 2), str(topic))
    assert sorted(json.loads(r["value"])["count"] for r in received(topic)) == list(range(20))
    (topic / "down").touch()
    with pytest.raises(Exception, match="refused"):
        write_kafka(kafka_string_frame(table.selectExpr("word value"), "t"), str(topic))


@pytest.mark.parametrize("job", [J.count_records_publish_job, J.trend_table_publish_job])
def test_refused_batch_is_sent_again(spark, topic, tmp_path, job):
    table, checkpoint = str(tmp_path / "trending"), str(tmp_path / "checkpoint")
    schema = "window_start timestamp, window_end timestamp, word string, count long"

    def publish(number):
        rows = spark.range(10).selectExpr("timestamp'2024-03-04'", "timestamp'2024-03-04 00:00:10'", f"concat('w', id + {10 * number})", "id + 11").toDF(
            "window_start", "window_end", "word", "count")
        Tb.write_commit(spark.createDataFrame(rows.collect(), schema), table, number)
        J.wait(job(spark, table, checkpoint, "t", servers=str(topic)))

    publish(0)
    (topic / "down").touch()
    with pytest.raises(Exception, match="refused"):
        publish(1)
    (topic / "down").unlink()
    publish(2)
    words = Counter(json.loads(r["value"])["word"] for r in received(topic))
    # Every record arrives; only those of the refused batch may do so twice.
    assert words.keys() == {f"w{i}" for i in range(30)}
    assert all(n == 1 or 10 <= int(w[1:]) < 20 for w, n in words.items())
