"""Run streaming queries that write to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgersieve.sources import files
from ledgersieve.sources.warehouse import Warehouse

LAST_BATCH = "last_batch"

_POLL_SECONDS = 1


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    By default the stream processes all available files and stops; the next call with the same
    output resumes from the checkpoint. With an ``interval`` such as "5 minutes" it runs until
    stopped.
    """

    max_files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class Sink:
    """A streaming DataFrame and its target table.

    By default each micro-batch is appended as its own partition. If set, ``store`` is called with
    the micro-batch and its id instead. It must be idempotent, because the last micro-batch may be
    replayed after a restart.
    """

    table: str
    rows: DataFrame
    store: Callable[[DataFrame, int], object] | None = None


def run_streams(
    warehouse: Warehouse, job: str, sinks: Sequence[Sink], pace: Pace
) -> None:
    """Run a job's streaming queries concurrently. If one fails, the others are stopped."""
    queries = []
    try:
        for sink in sinks:
            queries.append(_start(warehouse, job, sink, pace))
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
    for sink in sinks:
        if not warehouse.exists(sink.table):
            _store(
                warehouse,
                sink,
                warehouse.spark.createDataFrame([], sink.rows.schema),
                -1,
            )


def upsert_batch(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    batch: int,
    key: str,
    agg_exprs: Mapping[str, Column],
) -> DataFrame:
    """Merge a micro-batch into a table with one row per ``key`` and return the upserted rows.

    ``agg_exprs`` maps each column to an aggregate over a key's existing and incoming rows. Every
    row records its ``last_batch``, so a replayed micro-batch is not counted twice.
    """

    def merge(existing: DataFrame | None, changes: DataFrame) -> DataFrame:
        changes = changes.withColumn(LAST_BATCH, F.lit(batch).cast("bigint"))
        if existing is None:
            return aggregate_by_key(changes)
        is_applied = F.col(LAST_BATCH) == batch
        pending = changes.join(existing.filter(is_applied), key, "left_anti")
        combined = (
            existing.filter(~is_applied).select(*changes.columns).unionByName(pending)
        )
        return aggregate_by_key(combined).unionByName(existing.filter(is_applied))

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        aggregates = {**agg_exprs, LAST_BATCH: F.max(LAST_BATCH)}
        return df.groupBy(key).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )

    buckets = warehouse.buckets(table, key)
    affected_buckets = warehouse.revise(table, rows, buckets, merge)
    is_in_batch = F.col(buckets.name).isin(affected_buckets) & (
        F.col(LAST_BATCH) == batch
    )
    return warehouse.read(table).filter(is_in_batch)


def _start(warehouse: Warehouse, job: str, sink: Sink, pace: Pace) -> StreamingQuery:
    # Store checkpoints (offsets and state) with the tables so that they share a lifecycle.
    checkpoint_path = f"{warehouse.root}/_streams/{job}/{sink.table}"
    if warehouse.exists(sink.table) and not files.exists(
        warehouse.spark, checkpoint_path
    ):
        raise ValueError(
            f"{sink.table} holds rows that the {job} stream has never seen"
        )
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        sink.rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda rows, batch: _store(warehouse, sink, rows, batch))
        .trigger(**trigger)
        .start()
    )


def _store(warehouse: Warehouse, sink: Sink, rows: DataFrame, batch: int) -> None:
    if sink.store:
        sink.store(rows, batch)
    else:
        warehouse.append(sink.table, rows, batch)
