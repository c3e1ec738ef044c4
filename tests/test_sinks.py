import time

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kerbflow import filesystem, kafka
from kerbflow.sinks import revenue_table
from kerbflow.sinks.commits import COMPACTION_FILE_THRESHOLD
from kerbflow.sinks.tables import FullRefreshTable, Table, TableWriter
from kerbflow.sinks.topics import publish, read_published
from kerbflow.streaming.runtime import open_table_writer
from tests.support import after, read_published_messages, collect_sorted_rows

WRITE_ERRORS = (PySparkException, Py4JJavaError)


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "name string, amount int")


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = Table(str(tmp_path / "missing"), "name string, amount int", ("name",)).read(
        spark
    )
    assert df.dtypes == [("name", "string"), ("amount", "int")] and df.isEmpty()


def test_append_is_idempotent_per_commit_and_writes_plain_parquet(spark, tmp_path):
    table = Table(str(tmp_path), "name string, amount int")
    for commit_id in ["first", "first", "second"]:
        table.write(pairs(spark, ("a", 1)), commit_id)
    assert collect_sorted_rows(table.read(spark)) == [("a", 1), ("a", 1)]
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_upsert_replaces_rows_by_key_including_nulls(spark, tmp_path):
    table = Table(str(tmp_path), "name string, amount int", ("name",))
    table.write(pairs(spark, ("a", 1), ("b", 2), (None, 3)), "z")
    table.write(pairs(spark, ("b", None), (None, 4), ("c", 5)), "a")
    table.write(pairs(spark, ("b", 2)), "z")
    assert collect_sorted_rows(table.read(spark)) == [
        ("a", 1),
        ("b", None),
        ("c", 5),
        (None, 4),
    ]


@pytest.mark.parametrize("column", ["value", "window_start", "window_end"])
def test_revenue_table_rejects_entire_write_on_not_null_violation(
    spark, tmp_path, column
):
    valid_row = {
        "borough": None,
        "value": 1.0,
        "window_start": after(0),
        "window_end": after(300),
    }
    schema = "borough string, value double, window_start timestamp_ntz, window_end timestamp_ntz"
    table_path = str(tmp_path)

    def append(*rows):
        increments = spark.createDataFrame(rows, schema).withColumn(
            "messages", F.lit(1)
        )
        revenue_table.IncrementWriter(spark, table_path).append(increments, "batch")

    with pytest.raises(WRITE_ERRORS, match=f"{column} must not be null"):
        append(valid_row, {**valid_row, column: None})
    assert revenue_table.read_revenue(spark, table_path).isEmpty()

    append(valid_row)
    assert collect_sorted_rows(revenue_table.read_revenue(spark, table_path)) == [
        (*valid_row.values(), None)
    ]


def test_upsert_keeps_latest_write_despite_clock_skew(spark, tmp_path, monkeypatch):
    table = Table(str(tmp_path), "name string, amount int", ("name",))
    table.write(pairs(spark, ("a", 1)))
    monkeypatch.setattr(time, "time_ns", lambda: 0)
    table.write(pairs(spark, ("a", 2)))
    assert collect_sorted_rows(table.read(spark)) == [("a", 2)]


def make_daily_totals_table(folder):
    return Table(
        str(folder), "at date, amount bigint", ("at",), "at", {"amount": "sum"}
    )


def create_two_day_df(spark):
    days = spark.range(2, numPartitions=1)
    return days.selectExpr("DATE '2022-03-01' + int(id) AS at", "1 AS amount")


def test_writes_compact_files_and_reads_prune_partitions(spark, tmp_path):
    table = make_daily_totals_table(tmp_path)
    num_batches = 2 * COMPACTION_FILE_THRESHOLD
    writer = TableWriter(spark, table)
    for batch_id in range(num_batches):
        writer.write(create_two_day_df(spark), str(batch_id))
    assert len([path for path in tmp_path.rglob("[!.]*") if path.is_file()]) < 10
    day_df = table.read(spark, ["2022-03-02"])
    assert [row.amount for row in day_df.collect()] == [num_batches]
    assert {file.split("/")[-2] for file in day_df.inputFiles()} == {"day=2022-03-02"}


def test_crash_during_compaction_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    table = make_daily_totals_table(tmp_path)
    move_file = filesystem.move_file
    writer = TableWriter(spark, table)
    partitioned_df = spark.range(
        COMPACTION_FILE_THRESHOLD, numPartitions=COMPACTION_FILE_THRESHOLD
    )
    writer.write(
        partitioned_df.selectExpr("DATE '2022-03-01' AS at", "1 AS amount"), "first"
    )

    def fail_on_compacted_file_move(spark, location, target):
        if "/new/" in location:
            raise OSError("made-up crash")
        move_file(spark, location, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(filesystem, "move_file", fail_on_compacted_file_move)
        writer.write(create_two_day_df(spark), "second")
    open_table_writer(spark, table).write(create_two_day_df(spark), "second")
    assert [amount for _, amount in collect_sorted_rows(table.read(spark))] == [
        COMPACTION_FILE_THRESHOLD + 1,
        1,
    ]


def test_write_rejects_incompatible_existing_table(spark, tmp_path):
    spark.sql("CREATE TABLE unfit (name string, amount string) USING parquet")
    pairs(spark, ("a", 1)).write.parquet(f"{tmp_path}/by-name", partitionBy="name")
    for path, key, expected_error in [
        ("table:unfit", (), "no column amount of type int"),
        ("table:unfit", ("name",), "is not a view"),
        (f"{tmp_path}/by-name", (), "is partitioned by name"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            Table(path, "name string, amount int", key).write(pairs(spark, ("a", 1)))


def test_keyed_catalog_table_exposes_merged_rows(spark):
    for _ in range(2):
        make_daily_totals_table("table:combined").write(create_two_day_df(spark))
    assert collect_sorted_rows(spark.sql("SELECT amount FROM combined")) == [(2,), (2,)]


def test_full_refresh_with_empty_input_clears_table(spark, tmp_path):
    table = FullRefreshTable(str(tmp_path), "name string, amount int")
    table.write(pairs(spark, ("a", 1)))
    assert collect_sorted_rows(table.read(spark)) == [("a", 1)]
    table.write(pairs(spark))
    assert table.read(spark).isEmpty()


def test_file_sink_writes_each_message_once_as_single_utf8_line(spark, tmp_path):
    messages = ["Café 🚲", "", "two\r\nlines", "\x1emarked"]
    df = spark.createDataFrame(zip(messages), "message string")
    for _ in range(2):
        publish(df, str(tmp_path), "only")
    assert read_published_messages(tmp_path) == [
        *messages[:2],
        '\x1e["two\\r\\nlines"]',
        '\x1e["\\u001Emarked"]',
    ]
    assert collect_sorted_rows(read_published(spark, str(tmp_path))) == sorted(
        zip(messages)
    )


def test_console_sink_prints_all_messages(spark, capsys):
    publish(spark.range(50).selectExpr("string(id) AS message"), "console:")
    assert capsys.readouterr().out.split() == list(map(str, range(50)))


@pytest.mark.parametrize(
    ("address", "partitions"), [("trips", 1), ("trips?partitions=3", 3)]
)
def test_kafka_sink_writes_each_partition_in_order_from_one_task(
    spark, monkeypatch, address, partitions
):
    sent = []
    monkeypatch.setattr(kafka.KafkaTopic, "send", lambda _, df: sent.append(df))
    df = spark.range(300, numPartitions=7).selectExpr("string(id) AS message")
    publish(df, f"kafka://a:9092/{address}", in_order=True)
    records = sent[0].withColumn("task", F.spark_partition_id()).collect()
    task_partitions = {(record.task, record.partition) for record in records}
    assert task_partitions == {(i, i) for i in range(partitions)}
    task_values = [(record.task, int(record.value)) for record in records]
    assert task_values == sorted(task_values) and len(set(task_values)) == 300


def test_kafka_sink_encodes_messages_as_utf8(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(
        kafka.KafkaTopic, "send", lambda topic, df: sent.append((topic, df))
    )
    publish(
        spark.createDataFrame([("é\n",)], "message string"),
        "kafka://a:9092,b:9092/trips",
    )
    [(topic, records)] = sent
    assert topic == kafka.KafkaTopic("a:9092,b:9092", "trips")
    assert [bytes(record.value) for record in records.collect()] == ["é\n".encode()]


def test_kafka_address_requires_topic():
    with pytest.raises(ValueError, match="HOST:PORT/TOPIC"):
        kafka.parse_address("kafka://a:9092")
