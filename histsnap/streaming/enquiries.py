"""Answering enquiries as they stream in, each with the history value that
stood on the date it asks about.

The history is static: it is prepared once as an ``AsOfIndex`` written to the
store, so each micro-batch joins only its own enquiries against it and reads only
the buckets of keys that they ask about.  Answers
are appended to an output table partitioned by micro-batch id; a replayed
micro-batch replaces its own partition, so after a restart every enquiry is
answered exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histsnap.history import History
from histsnap.operators.join import AsOfIndex
from histsnap.sources.sinks import replace_partitions


def run_asof_answers(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    probe_key: str,
    probe_time: str,
    h: History,
    store: str,
    value_name: str,
    time_name: str,
    columns: list[str],
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    bucket_rows: int = 1_000_000,
):
    """Stream probe files from ``landing``; write each micro-batch's as-of
    answers to ``<store>/answers``.  Returns ``(query, answers reader)``."""
    index = AsOfIndex(h).materialize(f"{store}/index", bucket_rows)
    answers = f"{store}/answers"
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        part = index.for_probes(batch, probe_key)
        out = part.join(batch.select(*columns), probe_key, probe_time, value_name, time_name)
        replace_partitions(out.withColumn("batch_id", F.lit(batch_id).cast("long")), answers, ["batch_id"])

    writer = stream.writeStream.option("checkpointLocation", f"{store}/checkpoint").foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()

    def read() -> DataFrame:
        return spark.read.parquet(answers).drop("batch_id")

    return query, read
