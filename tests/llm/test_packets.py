"""Test that results are unchanged when there are more buckets than tasks, as on a very large corpus."""

import numpy as np
import pyarrow as pa

from tests.llm.corpus import documents, sorted_rows, random_text, table
from thermotrail.llm.graph_search import exact_neighbours, measure_recall, search_graph
from thermotrail.llm.nn_descent import build_graph
from thermotrail.llm.packets import MAX_TASKS_SETTING, map_buckets
from thermotrail.llm.substrings import remove_repeated_passages
from thermotrail.session import overridden


def test_kernel_receives_one_complete_bucket_per_call(spark):
    def collect_ids(batches):
        yield pa.record_batch(
            {
                "ids": [
                    sorted(
                        row_id
                        for batch in batches
                        for row_id in batch["id"].to_pylist()
                    )
                ]
            }
        )

    input_df = spark.range(200).selectExpr("id", "int(id % 10) AS bucket")
    with overridden(
        spark,
        {MAX_TASKS_SETTING: "3", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    ):
        result_df = map_buckets(input_df, 10, collect_ids, "ids array<long>")
        rows = result_df.selectExpr("ids", "spark_partition_id() AS task").collect()
    assert sorted(row.ids for row in rows) == [
        list(range(bucket, 200, 10)) for bucket in range(10)
    ]
    assert {row.task for row in rows} == {0, 1, 2}


def test_removes_repeated_passages_with_multiple_buckets_per_task(spark):
    rows = [
        (n, f"{random_text(n, 30)} {random_text(1000 + n % 5, 60)}") for n in range(40)
    ]
    with overridden(spark, {MAX_TASKS_SETTING: "1"}):
        actual = (
            remove_repeated_passages(documents(spark, rows))
            .select("doc_id", "kept_text")
            .collect()
        )
    assert sorted_rows(actual) == sorted_rows(
        (n, text if n < 5 else random_text(n, 30)) for n, text in rows
    )


def test_finds_neighbours_with_multiple_buckets_per_task(spark):
    vectors = np.random.default_rng(1).normal(size=(400, 8)).tolist()
    embeddings_df = table(
        spark,
        list(enumerate(vectors)),
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
    )
    with overridden(spark, {MAX_TASKS_SETTING: "2"}):
        assert (
            measure_recall(
                search_graph(build_graph(embeddings_df), embeddings_df, 5),
                exact_neighbours(embeddings_df, embeddings_df, 5),
            )
            >= 0.99
        )
