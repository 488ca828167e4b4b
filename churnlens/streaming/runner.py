"""Running a micro-batch stream whose batches upsert into written tables.

Every stream here is ``readStream`` over a folder of Parquet files followed by
``foreachBatch``.  Each batch function is written so that running it again for
the same batch (after a failure between its writes and the checkpoint commit)
leaves the tables as one run would: writes are either keyed merges, anti-joined
appends, or overwrites of folders named by the batch id.  Together with the
stream checkpoint this gives exactly-once results on restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnlens.storage import stream_location


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    name_glob: str | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, oldest first, with a declared schema.

    ``name_glob`` limits the stream to matching file names, for a folder that
    holds other tables too.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_batches(
    stream: DataFrame,
    batch: Callable[[DataFrame, int], None],
    name: str,
    processing_time: str | None = None,
    query_name: str | None = None,
):
    """Run ``batch`` on every micro-batch of ``stream``, checkpointed under ``name``.

    Without ``processing_time`` the stream processes what is available now and
    stops (a scheduled catch-up run); with it, the query keeps running and is
    returned for the caller to manage.
    """
    spark = stream.sparkSession
    writer = (
        stream.writeStream.foreachBatch(batch)
        .option("checkpointLocation", stream_location(spark, name))
        .queryName(query_name or name.replace("/", "_"))
    )
    if processing_time is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    return writer.trigger(processingTime=processing_time).start()
