"""Joins reviews to products and builds nested, sorted and paginated listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    collect_list,
    explode,
    first,
    floor,
    isnull,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from undertone.plans.ranges import RANGE_COLUMN, RangePartitioner
from undertone.plans.skew import lookup_join

PAGE_SIZE = 2_000

_NESTED_COLUMNS = ("id", "reviewername", "title", "reviewtext", "reviewtime", "overall")


def join_products(
    reviews: DataFrame, products: DataFrame, how: str = "inner", review_key: str = "id"
) -> DataFrame:
    """Join reviews to products on ``asin``, adding ``product_title`` and any other product columns."""
    product_lookup = products.withColumnsRenamed(
        {"id": "asin", "title": "product_title"}
    )
    return lookup_join(reviews, product_lookup, "asin", scatter_by=review_key, how=how)


def nest_reviews_by_product(
    reviews: DataFrame, products: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Nest reviews in id order into one row per product and page, which bounds the row size for popular products.

    Review texts are shuffled once, into page-aligned range partitions. Each product row is replicated to every
    partition that its key range spans, as part of the same shuffle.
    """
    reviews = reviews.filter("asin IS NOT NULL").select("asin", *_NESTED_COLUMNS)
    partitioner, row_offset = RangePartitioner(
        reviews, ["id"], within=["asin"]
    ).aligned(page_size)
    headers = products.selectExpr("id AS asin", "struct(title, description) AS header")
    for name, review_id in (("first", -(2**63)), ("last", 2**63 - 1)):
        headers = partitioner.assign(headers.withColumn("id", lit(review_id)), name)
    headers = headers.select(
        "asin", "header", explode(sequence("first", "last")).alias(RANGE_COLUMN)
    )
    partitioned = (
        partitioner.assign(reviews)
        .unionByName(headers, allowMissingColumns=True)
        .repartitionById(len(partitioner), RANGE_COLUMN)
    )

    product_window = Window.partitionBy(RANGE_COLUMN, "asin")
    row_index = (
        row_offset + row_number().over(product_window.orderBy(asc_nulls_last("id"))) - 1
    )
    paginated = partitioned.withColumn(
        "page_no", when(isnull("header"), floor(row_index / page_size).cast("int"))
    )
    pages = paginated.groupBy(RANGE_COLUMN, "asin", "page_no").agg(
        first("header").alias("header"),
        sort_array(collect_list(struct(*_NESTED_COLUMNS))).alias("reviews"),
    )
    with_headers = pages.withColumn(
        "header", F.max("header").over(product_window)
    ).dropna(subset=["header", "page_no"])
    return with_headers.select(
        "asin", "page_no", "header.*", size("reviews").alias("n_reviews"), "reviews"
    )


def sort_by_product(reviews: DataFrame) -> DataFrame:
    """Sort reviews globally by product and add a zero-based ``row_no``."""
    return _product_key_ranges(reviews).numbered("row_no")


def get_review_page(
    reviews: DataFrame, products: DataFrame, offset: int, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return a page of reviews sorted by product. Reviews with no matching product are dropped after pagination."""
    page = _product_key_ranges(reviews).numbered_slice("row_no", offset, offset + limit)
    if limit <= PAGE_SIZE:
        # Broadcast small pages to avoid shuffling the product table.
        page = broadcast(page)
    return page.join(
        products.selectExpr("id AS asin", "title AS product_title"), "asin"
    )


def _product_key_ranges(reviews: DataFrame) -> RangePartitioner:
    return RangePartitioner(reviews, [isnull("asin"), "asin", "id"])
