"""Helpers for starting streaming queries, and sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from calibrant.session import create_small_dataframe
from calibrant.sources.keyed_table import KeyedTable
from calibrant.sources.outputs import exists, write_if_absent


@dataclass(frozen=True)
class RunningJob:
    """A job's streaming queries, and readers for its named outputs."""

    queries: Sequence[StreamingQuery]
    outputs: Mapping[str, Callable[[], DataFrame]]

    def wait(self) -> RunningJob:
        """Block until all queries finish or are stopped, and raise if any of them fails."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop all queries. The job can be resumed from its checkpoints."""
        for query in self.queries:
            query.stop()

    def read(self, output_name: str) -> DataFrame:
        """Return the current contents of the named output."""
        return self.outputs[output_name]()


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. "1 minute"); if None, process available data and stop."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def append_rows(
    df: DataFrame, output_dir: str, name: str, interval: str | None
) -> RunningJob:
    """Append a stream to the Parquet table ``name``, exactly once."""
    path = f"{output_dir}/{name}"
    writer = df.writeStream.format("parquet").option("path", path)
    query = start(writer, f"{output_dir}/progress/{name}", interval)
    return RunningJob(
        [query], {name: lambda: df.sparkSession.read.schema(df.schema).parquet(path)}
    )


def append_batches(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output_dir: str,
    name: str,
    interval: str | None,
) -> RunningJob:
    """Apply ``transform`` to each micro-batch and append the result to the Parquet table ``name``, exactly once.

    ``transform`` receives a static DataFrame, so it can use batch-only operations such as salting skewed join keys.
    """
    empty_df = create_small_dataframe(df.sparkSession, [], df.schema.toDDL())
    log = BatchLog(
        df.sparkSession,
        f"{output_dir}/{name}",
        transform(empty_df).schema.toNullable().toDDL(),
    )
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: log.append(transform(batch_df), batch_id)
    )
    query = start(writer, f"{output_dir}/progress/{name}", interval)
    return RunningJob([query], {name: lambda: log.read().drop("batch_id")})


def upsert_aggregate(
    aggregate_df: DataFrame,
    key_columns: Sequence[str],
    output_dir: str,
    name: str,
    interval: str | None,
) -> RunningJob:
    """Upsert a streaming aggregate into the keyed table ``name``, writing only the rows that change."""
    table = KeyedTable(
        aggregate_df.sparkSession,
        f"{output_dir}/{name}",
        key_columns,
        aggregate_df.schema.toDDL(),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits aggregation state as rows are consumed, so even a replayed batch must be read in full.
        batch_df.persist().count()
        try:
            table.upsert(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return RunningJob(
        [start(writer, f"{output_dir}/progress/{name}", interval)], {name: table.read}
    )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one partition per micro-batch, which makes batch replays idempotent."""

    spark: SparkSession
    folder: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch to its partition, unless it has already been written."""
        write_if_absent(
            self.spark, f"{self.folder}/batch_id={batch_id}", df.write.parquet
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        return self.spark.read.schema(self.schema).parquet(
            f"{self.folder}/batch_id={batch_id}"
        )

    def read(self) -> DataFrame:
        """Read all rows written so far, including the ``batch_id`` partition column."""
        schema = f"{self.schema}, batch_id bigint"
        if not exists(self.spark, self.folder):
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.folder)
