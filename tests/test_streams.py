"""Test that a stream interrupted mid-batch resumes without data loss or duplicates."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tarnhouse.queries import inputs
from tarnhouse.sources.tables import load_table
from tarnhouse.streaming import batches
from tarnhouse.streaming.colors import ColorUpsertSink
from tarnhouse.streaming.enterprises import EnterpriseRecordSink
from tarnhouse.streaming.fetch_health import FetchHealthSink
from tarnhouse.streaming.rates import RateHistorySink
from tarnhouse.subjects import colors
from tests.support.compare import assert_same_rows
from tests.support.stops import Stopped, stop_at_step

STREAM_SOURCE_TABLES = {
    EnterpriseRecordSink: "local_files",
    RateHistorySink: "api_responses",
    FetchHealthSink: "page_responses",
    ColorUpsertSink: "color_dumps",
}


@pytest.mark.parametrize("job_type", STREAM_SOURCE_TABLES)
def test_out_of_order_stream_restarted_twice_matches_single_batch(
    spark, lake, tmp_path, awkward_folder, job_type
):
    source_df = inputs.as_files(
        load_table(spark, awkward_folder, STREAM_SOURCE_TABLES[job_type])
    )
    reference_sink = job_type(lake, "at_once")
    sink = job_type(lake)
    reference_sink.apply_batch(source_df, 0)

    source_df.repartition(3).write.parquet(f"{tmp_path}/feed")
    stream_df = (
        spark.readStream.schema(sink.ARRIVING)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/feed")
    )
    attempted_batch_ids = []

    def apply_batch_with_failures(batch_df, batch_id: int) -> None:
        attempted_batch_ids.append(batch_id)
        with stop_at_step(1 if attempted_batch_ids == [0, 1] else 0):
            sink.apply_batch(batch_df, batch_id)
        if batch_id == 1:
            raise Stopped

    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            batches.start(
                lake, sink.name, stream_df, apply_batch_with_failures, every=None
            ).awaitTermination()
    sink.start(stream_df).awaitTermination()

    assert attempted_batch_ids == [0, 1, 1]
    assert_same_rows(sink.read(), reference_sink.read())
    if job_type is ColorUpsertSink:
        malformed_df = colors.find_malformed_dumps(colors.parse_dumps(source_df))
        assert_same_rows(
            lake.quarantine(sink.name).read().select("object_key"), malformed_df
        )


def make_stream_input(spark, start: int, end: int, day: int):
    """Generate synthetic input for any sink, hashing ids and file names so they interleave with earlier batches."""
    id_hash = "md5(string(id))"
    timestamp = f"timestampadd(HOUR, {24 * day} + id % 24, TIMESTAMP_NTZ '2024-01-01')"
    records = f"array_join(transform(sequence(0, 40), n -> '2021,1,1,' || md5({id_hash} || n)), '\\n')"
    return spark.range(start, end, numPartitions=1).selectExpr(
        *(
            f"{timestamp} AS {column}"
            for column in ("modified_at", "fetched_at", "dumped_at")
        ),
        *(
            "id AS response_id",
            "'https://shop.example/' AS url",
            "200 AS http_status",
            "'' AS body",
        ),
        *(
            f"'annual-enterprise-' || {id_hash} || '.csv' AS file_path",
            f"binary({records}) AS content",
        ),
        *(
            f"{id_hash} AS object_key",
            f"to_json(array(named_struct('_id', {id_hash}))) AS dump_json",
        ),
    )


def get_storage_io_bytes(spark) -> int:
    counters = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem").getAllStatistics()
    return sum(
        counter.getBytesRead() + counter.getBytesWritten() for counter in counters
    )


@pytest.mark.parametrize(
    "job_type, n_rows",
    [(EnterpriseRecordSink, 30), (FetchHealthSink, 2_000), (ColorUpsertSink, 2_000)],
)
def test_small_batch_io_stays_roughly_constant_with_10x_stored_data(
    spark, lake, job_type, n_rows
):
    io_bytes = []
    for n_days in (1, 10):
        sink = job_type(lake, f"of_{n_days}_days")
        daily_dfs = (
            make_stream_input(spark, day * n_rows, (day + 1) * n_rows, day)
            for day in range(n_days)
        )
        sink.apply_batch(reduce(DataFrame.union, daily_dfs).coalesce(1), 0)
        bytes_before = get_storage_io_bytes(spark)
        sink.apply_batch(make_stream_input(spark, -10, 0, 0), 1)
        io_bytes.append(get_storage_io_bytes(spark) - bytes_before)
    assert io_bytes[1] < 1.5 * io_bytes[0]


def test_failure_between_compaction_and_delta_cleanup_does_not_double_count(
    spark, lake
):
    sink = ColorUpsertSink(lake, fold_share=100)
    for batch_id in range(3):
        sink.apply_batch(make_stream_input(spark, 0, 5, batch_id), batch_id)
    with pytest.raises(Stopped), stop_at_step(2):
        sink.fold()
    sink.apply_batch(make_stream_input(spark, 0, 5, 2), 2)
    assert [row.n_versions for row in sink.read().collect()] == [3] * 5
