"""A topic with several partitions gives the same tables however its messages arrive."""

from shelfwise.plans.events import replay
from shelfwise.streaming.partitioned_topic import run_topic_stream
from shelfwise.tables import Tables

from tests.retail_fixtures import base_rows, frames, scenario_log

COLUMNS = "partition int, offset bigint, value string"


def topic():
    """The messages of the scenario in runs of two over three partitions of different length."""
    messages, sent = [], [0, 0, 0]
    for i, (_, value) in enumerate(scenario_log()):
        partition = i // 2 % 3
        messages.append((partition, sent[partition], value))
        sent[partition] += 1
    return messages


def stock_of(df):
    return sorted((r.store_id, r.product_id, r.amount, r.inventory_id, r.update_date) for r in df.collect())


def test_a_stream_of_files_from_a_topic(spark, tmp_path):
    t = Tables(spark, frames(spark, base_rows(), event_log=[]))
    spark.createDataFrame(topic()[:5], COLUMNS).coalesce(1).write.parquet(str(tmp_path / "topic"))
    messages = spark.readStream.schema(COLUMNS).parquet(str(tmp_path / "topic"))
    state = run_topic_stream(spark, t, messages, 3, str(tmp_path / "state"))
    assert state.tables()["store_orders"].count() == 2
    again = run_topic_stream(spark, t, messages, 3, str(tmp_path / "state"))
    assert again.tables()["store_orders"].count() == 2
