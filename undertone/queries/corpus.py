"""Source tables in a data directory and the derived DataFrames shared across queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from undertone.functions.dictionaries import Dictionaries
from undertone.operators import documents, sentences
from undertone.operators.scoring import score_reviews
from undertone.operators.valences import sentiment_words
from undertone.plans.sizing import spread
from undertone.sources import dictionaries, layouts
from undertone.sources.stores import FolderStore


class Corpus(FolderStore):
    """Tables in a data directory. Derived DataFrames are lazy, so a query computes only what it selects."""

    def balanced(self, table_spec: layouts.TableSpec) -> DataFrame:
        """Read a table, repartitioning if needed so that even a single small file uses all cores."""
        return spread(self.read(table_spec))

    @cached_property
    def dictionaries(self) -> Dictionaries:
        """Dictionaries loaded from the ``dictionary_lines`` table."""
        return dictionaries.from_lines(self.read(layouts.DICTIONARY_LINES))

    @property
    def reviews(self) -> DataFrame:
        """The review table, partitioned for parallel per-row processing."""
        return self.balanced(layouts.REVIEWS)

    @property
    def products(self) -> DataFrame:
        """The product table."""
        return self.read(layouts.PRODUCTS)

    @property
    def scored_reviews(self) -> DataFrame:
        """Reviews with their polarity scores, excluding those that cannot be scored."""
        return score_reviews(self.reviews, self.dictionaries)

    @property
    def prepared_sentences(self) -> DataFrame:
        """Review text split into sentences and tokenized for scoring."""
        review_texts = self.reviews.select("id", "asin", "reviewtext")
        return sentences.prepare_sentences(
            review_texts, "reviewtext", self.dictionaries
        )

    @property
    def scored_sentences(self) -> DataFrame:
        """Review sentences with their sentiment scores."""
        return sentences.score_sentences(self.prepared_sentences, self.dictionaries)

    @property
    def sentiment_words(self) -> DataFrame:
        """Lexicon words matched in the review sentences."""
        return sentiment_words(self.prepared_sentences, self.dictionaries)

    @property
    def review_documents(self) -> DataFrame:
        """Valid review documents conformed to a typed schema."""
        return documents.conform_reviews(
            documents.filter_valid_documents(self.balanced(layouts.REVIEW_DOCS))
        )

    @property
    def scored_documents(self) -> DataFrame:
        """Review documents with their polarity scores, excluding those that cannot be scored."""
        return documents.score_documents(
            documents.filter_valid_documents(self.balanced(layouts.REVIEW_DOCS)),
            self.dictionaries,
        )

    @property
    def product_documents(self) -> DataFrame:
        """Valid, parsed product documents."""
        return documents.filter_valid_documents(self.balanced(layouts.PRODUCT_DOCS))
