import zlib

import pytest
from pyspark.sql.functions import col, length, lit, octet_length, spark_partition_id

from ablens.llm.__main__ import main
from ablens.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_rows, get_final_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_table_rows,
)


def shard_documents(docs_df, num_shards, **options):
    return assign_shards(
        docs_df, num_shards, octet_length("text"), col("text"), **options
    )


def assert_balanced_and_gapless(assignments, num_shards):
    shard_sizes = (
        assignments.groupby("shard")["size"]
        .sum()
        .reindex(range(num_shards), fill_value=0)
    )
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= max(
        assignments["size"].max(), 0.01 * shard_sizes.mean()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard")["slot"]
    )


def test_query_assigns_each_document_exactly_once(spark, data_dirs, tmp_path):
    main(
        ["document_shards", f"--data={data_dirs['sf0.01']}", f"--output={tmp_path}"],
        spark,
    )
    assignments = spark.read.parquet(f"{tmp_path}/document_shards").toPandas()
    records = read_table_rows(data_dirs["sf0.01"], "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in records
    ]
    assert sorted(
        zip(
            assignments["doc_id"],
            assignments["size"],
            assignments["text_crc32"],
            strict=True,
        )
    ) == sorted(expected)
    assert_balanced_and_gapless(assignments, 40)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 40

    groups = assignments.groupby("text_crc32").agg(
        size=("size", "sum"), shards=("shard", "nunique")
    )
    assert (groups[groups["size"] <= assignments["size"].max()]["shards"] == 1).all()


def test_skewed_key_is_split_and_no_task_sorts_a_whole_shard(spark):
    texts = [
        generate_text(10, 0) if i % 3 == 0 else generate_text(5 + i % 20, i)
        for i in range(3000)
    ]
    result_df = shard_documents(create_documents_df(spark, texts), 6, task_bytes=10_000)
    assignments = result_df.select(
        "shard",
        "slot",
        length("text").alias("size"),
        spark_partition_id().alias("task"),
    )
    assignments = assignments.toPandas()
    assert_balanced_and_gapless(assignments, 6)
    assert assignments.groupby("task")["size"].sum().max() <= 20_000
    assert get_final_plan(result_df).count(" Exchange ") == 1


def test_shard_assignment_is_independent_of_input_partitioning(spark):
    docs_df = create_documents_df(
        spark, [generate_text(1 + i % 30, i) for i in range(300)]
    )
    assert_rows(
        shard_documents(docs_df.repartition(5), 4), rows(shard_documents(docs_df, 4))
    )


def test_assigns_slots_to_edge_case_and_duplicate_rows(spark):
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, (None, "no id"), (None, None), *[(99, "again")] * 5]
    )
    result_df = shard_documents(docs_df.withColumn("slot", lit("replaced")), 40)
    assert_rows(result_df.select(docs_df.columns), rows(docs_df))
    assert_balanced_and_gapless(
        result_df.withColumn("size", octet_length("text")).toPandas(), 40
    )


def test_empty_table_has_no_shards_and_zero_shard_count_is_rejected(spark, tmp_path):
    assert (
        rows(
            write_shards(
                shard_documents(create_documents_df(spark, []), 3),
                str(tmp_path / "shards"),
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="at least one shard"):
        shard_documents(create_documents_df(spark, []), 0)
