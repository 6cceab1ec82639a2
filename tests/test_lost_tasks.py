"""Tests that results stay correct when Spark tasks fail mid-execution and are retried."""

from pyspark import TaskContext

from cartilha.operators.ordering import with_global_row_number
from cartilha.sources.queue import Queue
from cartilha.sources.warehouse import Warehouse
from cartilha.streaming import consumer, live_tables
from tests.support import assert_same_rows, assert_same_table, stated


def fail_each_task_once(df):
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    return df.mapInArrow(yield_then_fail_first_attempt, df.schema)


def test_rows_are_written_and_counted_once_after_task_retry(spark, tmp_path):
    df = fail_each_task_once(spark.range(900))
    stored_table = Warehouse(spark, tmp_path).replace("silver", "t", df)
    assert (
        stored_table.n_rows
        == stored_table.rows.count()
        == stored_table.rows.distinct().count()
        == 900
    )


def test_global_row_numbers_are_correct_after_task_retry(spark, as_on_a_cluster):
    numbered_df = with_global_row_number(
        fail_each_task_once(spark.range(900)), "place", "-id"
    )
    assert_same_rows(numbered_df, [(row_id, 900 - row_id) for row_id in range(900)])


def test_streams_write_messages_and_events_exactly_once_after_task_retry(
    spark, awkward_data, tmp_path
):
    messages_df = fail_each_task_once(Queue.of(spark, awkward_data).stream())
    result = consumer.consume(messages_df, Warehouse(spark, tmp_path))
    assert (
        result.n_appended
        == result.n_table_rows
        == len(stated(awkward_data, "accepted_events"))
    )
    deduplicated_df = live_tables.append_deduplicated_events(
        messages_df, Warehouse(spark, tmp_path)
    )
    assert_same_table(deduplicated_df, stated(awkward_data, "stream_dedup"))
