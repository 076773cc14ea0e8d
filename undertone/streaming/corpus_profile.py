"""Update the corpus profile incrementally as review document files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from undertone.operators import documents
from undertone.operators.profile import profile_corpus
from undertone.sources.layouts import REVIEW_DOCS, TableSpec
from undertone.sources.versioned import VersionedTable
from undertone.streaming.base import StreamJob

PROFILE = TableSpec("profile", {"metric": "string", "n": "bigint", "mean": "double"})


class CorpusProfile(StreamJob):
    """Run the batch corpus profile as a streaming aggregation. The state is a single row of sums and counts."""

    feeds = (REVIEW_DOCS,)
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(spark, folder, PROFILE)

    def transform(self, review_docs: DataFrame) -> DataFrame:
        return profile_corpus(
            documents.conform_reviews(documents.filter_valid_documents(review_docs))
        )

    def apply(self, profile: DataFrame, batch_id: int) -> None:
        self.table.replace(batch_id, profile)

    def result(self) -> DataFrame:
        return (
            self.table.read()
            if self.table.next_version
            else self.transform(REVIEW_DOCS.empty(self.spark))
        )
