"""The event stream from a topic with several partitions.

Messages carry no common order, only their partition and their offset there.
They take effect in order of offset, then partition, and their place in this
order is their ``seq``.  So the result does not depend on which partition
arrives first or on how the stream is cut into batches.

A message must wait until all before it have arrived from every partition.
Waiting messages are kept with the stream's progress.  When the stream stops,
they are applied as one more batch, so that the tables are complete; the next
real batch, after a restart, takes that batch's place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.lineage import materialize
from shelfwise.operators.surrogate_keys import assign_sequential_ids
from shelfwise.session import apply_required_conf, scratch_dir
from shelfwise.sources.stored import child_names
from shelfwise.streaming.event_stream import EventStreamState
from shelfwise.tables import as_tables


@dataclass
class TopicProgress:
    """What has arrived from a topic: per partition the next offset, and the messages that wait."""

    state: EventStreamState
    partitions: int

    @property
    def folder(self) -> str:
        return f"{self.state.state_dir}/topic"

    def batches(self) -> int:
        """How many real batches have recorded their progress."""
        return max(map(int, child_names(self.state.base.spark, f"{self.folder}/progress")), default=-1) + 1

    def after(self, batch_id: int) -> tuple[int, DataFrame]:
        """The offset up to which all partitions were applied after a batch, and the messages waiting then."""
        spark = self.state.base.spark
        if batch_id < 0:
            return 0, spark.createDataFrame([], "partition bigint, offset bigint, value string")
        applied = spark.read.parquet(f"{self.folder}/progress/{batch_id}").agg(F.min("next_offset")).first()[0]
        return applied, spark.read.parquet(f"{self.folder}/waiting/{batch_id}")

    def apply_messages(self, messages: DataFrame, batch_id: int) -> None:
        """Take in a batch of (partition, offset, value); a partition and offset delivered again counts once.

        A partition with a gap in its offsets holds up the others until the gap is filled.
        """
        applied, waiting = self.after(batch_id - 1)
        new = messages.select(F.col("partition").cast("bigint"), F.col("offset").cast("bigint"), F.col("value").cast("string"))
        waiting = materialize(waiting.unionByName(new.where(F.col("offset") >= applied)).dropDuplicates(["partition", "offset"]))
        next_offset = dict.fromkeys(range(self.partitions), applied)
        for row in waiting.groupBy("partition").agg(F.count("*").alias("n"), F.max("offset").alias("last")).collect():
            if row.partition not in next_offset:
                raise ValueError(f"message of partition {row.partition}, but the topic has {self.partitions}")
            if applied + row.n == row.last + 1:
                next_offset[row.partition] = row.last + 1
        ready = min(next_offset.values())
        self.state.apply_batch(waiting.where(F.col("offset") < ready).select(
            (F.col("offset") * self.partitions + F.col("partition") + 1).alias("seq"), "value"), batch_id)
        waiting.where(F.col("offset") >= ready).write.mode("overwrite").parquet(f"{self.folder}/waiting/{batch_id}")
        progress = self.state.base.spark.createDataFrame(list(next_offset.items()), "partition bigint, next_offset bigint")
        progress.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/progress/{batch_id}")

    def apply_waiting(self) -> None:
        """Apply what still waits, in order, as a batch that the next real one replaces."""
        end = self.batches()
        applied, waiting = self.after(end - 1)
        numbered = assign_sequential_ids(waiting, ["offset", "partition"], "seq", applied * self.partitions)
        self.state.apply_batch(numbered, end)


def run_topic_stream(spark: SparkSession, source, messages: DataFrame, partitions: int,
                     state_dir: str | None = None) -> EventStreamState:
    """Apply all messages that a topic holds now, or resume after the last run with the same ``state_dir``.

    ``messages`` is a streaming DataFrame with ``partition``, ``offset`` and
    ``value``, such as a Kafka topic read from its earliest offsets.
    """
    apply_required_conf(spark)
    state = EventStreamState(as_tables(spark, source), (state_dir or scratch_dir(spark, "topic-stream")).rstrip("/"))
    progress = TopicProgress(state, partitions)
    query = (messages.writeStream.foreachBatch(progress.apply_messages)
             .option("checkpointLocation", f"{state.state_dir}/_stream_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    progress.apply_waiting()
    return state
