"""Tests for the ORC token store: round trips, parallel stripe reads and predicate pushdown."""

from collections import Counter
from itertools import accumulate

from pyarrow import orc
from pyspark.sql.functions import col, spark_partition_id

from tests.compare import collect_rows
from tests.llm import samples
from undertone.llm.token_store import OrcLayout, read_tokens, write_tokens


def test_token_ids_round_trip_in_document_order(
    spark, odd_docs, byte_path, byte_tokenizer, tmp_path
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_tokens(odd_docs, byte_path, str(tmp_path), end_id=2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored_rows = collect_rows(read_tokens(spark, str(tmp_path)).orderBy("start"))
    expected = Counter(
        (doc_id, (*byte_tokenizer.encode(text or "").ids, 2))
        for doc_id, text in samples.make_edge_case_rows()
    )
    assert (
        Counter((row["doc_id"], tuple(row["ids"])) for row in stored_rows) == expected
    )
    assert [row["start"] + row["n_tokens"] for row in stored_rows] == list(
        accumulate(len(row["ids"]) for row in stored_rows)
    )

    files = sorted((tmp_path / "documents").glob("*.orc"))
    file_doc_ids = [
        doc_id
        for path in files
        for doc_id in orc.read_table(path)["doc_id"].to_pylist()
    ]
    assert len(files) > 1
    assert (
        file_doc_ids
        == [row["doc_id"] for row in stored_rows]
        == [None, *sorted(file_doc_ids[1:])]
    )


def test_empty_input_writes_empty_store(spark, no_docs, byte_path, tmp_path):
    write_tokens(no_docs, byte_path, str(tmp_path), end_id=2)
    assert collect_rows(read_tokens(spark, str(tmp_path))) == []


def test_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, byte_path, tmp_path
):
    docs_df = spark.range(0, 12_000, 2).selectExpr(
        "id AS doc_id", "sha1(string(id)) AS text"
    )
    write_tokens(
        docs_df,
        byte_path,
        str(tmp_path),
        end_id=2,
        layout=OrcLayout(stripe_bytes=1 << 14),
    )
    [path] = (tmp_path / "documents").glob("*.orc")
    orc_file = orc.ORCFile(path)
    assert (orc_file.file_version, orc_file.row_index_stride) == (
        "0.12",
        1_000,
    ) and orc_file.nstripes > 1

    def count_scanned_rows(doc_id: int) -> int:
        filtered_df = spark.read.orc(str(path)).filter(col("doc_id") == doc_id)
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # The missing odd ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert (count_scanned_rows(5_000), count_scanned_rows(5_001)) == (1_000, 0)

    spark.conf.set("spark.sql.files.maxPartitionBytes", path.stat().st_size // 4)
    try:
        assert (
            read_tokens(spark, str(tmp_path))
            .select(spark_partition_id())
            .distinct()
            .count()
            > 1
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
