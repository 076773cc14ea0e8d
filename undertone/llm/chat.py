"""Format conversations as training transcripts with loss masks, verifying that each parses back into its turns.

Everything runs in Spark SQL, except that :func:`audit_conversations` uses Python to hash conversations too large for
a single row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    isnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from undertone.functions.expressions import if_else
from undertone.llm.chat_template import VERBATIM, ChatTemplate
from undertone.plans.reuse import stage, with_computed_fields

TURNS_PER_PART = 256
# Concatenating parts into one row keeps several copies of their text in task memory.
MAX_JOINED_BYTES = 32 << 20

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_escaped")
_TEXT_COLUMNS = ("spoken", "learnt")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as transcripts, using a single shuffle.

    Conversations are split into parts of ``turns_per_part`` turn numbers, so no task has to hold an unbounded
    conversation in memory; the full transcript is the concatenation of its parts. Null roles and texts are treated as
    empty strings. Rows with a null ``turn`` come last, in a null ``part``. Rows with the same turn number are ordered
    by role and text, and duplicates are kept. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns no rows.

    Returns:
        ``conv_id``, ``part``, ``transcript``, ``loss_spans`` (zero-based ``start`` and ``length``, in code points, of
        each text from ``loss_roles``) and ``n_escaped``, the number of turns that needed escaping.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    normalized = turns.select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        "turn",
        make_valid_utf8(role).alias("role"),
        make_valid_utf8(text).alias("text"),
    )
    partitioned = normalized.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", "turn", "role", "text"
    )
    rendered = with_computed_fields(
        partitioned, template.render_reversibly(col("role"), col("text"))
    )

    window = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    size = length("rendered")
    with_offsets = rendered.withColumn(
        "start",
        F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0)) - size,
    )
    text_offset, text_length = template.text_span(col("rendered"))
    span = struct(
        (col("start") + text_offset).cast("int").alias("start"),
        text_length.alias("length"),
    )
    return with_offsets.groupBy("conv_id", "part").agg(
        _concat_in_order("rendered", "start").alias("transcript"),
        sort_array(collect_list(when(col("role").isin(*loss_roles), span))).alias(
            "loss_spans"
        ),
        count_if(col("level") != VERBATIM).alias("n_escaped"),
    )


def extract_loss_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped, concatenated text of a formatted part's loss spans."""

    def extract_span_text(span: Column) -> Column:
        return template.unescape(substr("transcript", span.start + 1, span.length))

    return concat_ws("", transform("loss_spans", extract_span_text))


def audit_conversations(
    formatted: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    max_joined_bytes: int = MAX_JOINED_BYTES,
) -> DataFrame:
    """Parse formatted conversations and return counts and digests for reconciling them with the source data.

    Spark SQL cannot compute SHA-256 incrementally, so conversations of up to ``max_joined_bytes`` are concatenated into
    one row. Larger ones are streamed part by part through an incremental hash, which gives the same result at any size.
    Single-part conversations are not shuffled, as long as the list of multi-part ones is small enough to broadcast.

    Returns:
        ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, newline, text and newline per turn), ``loss_chars``,
        ``loss_sha256``, ``formatted_chars`` and ``n_escaped``.
    """
    parts = formatted.withColumn("turns", template.parse(col("transcript"))).select(
        struct("conv_id").alias("key"),
        if_else(isnull("part"), float("inf"), col("part")).alias("place"),
        expr(
            r"concat_ws('', transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))) AS spoken"
        ),
        extract_loss_text(template).alias("learnt"),
        F.size("turns").alias("n_turns"),
        length("transcript").alias("formatted_chars"),
        "n_escaped",
    )
    parts = parts.withColumn("loss_chars", length("learnt"))
    sizes = formatted.groupBy(struct("conv_id").alias("key")).agg(
        count("*").alias("n_parts"),
        (F.sum(octet_length("transcript")) > max_joined_bytes).alias("oversized"),
    )
    multipart = stage(sizes.filter("n_parts > 1"))
    grouped = parts.join(multipart.filter("NOT oversized"), "key", "left_semi").groupBy(
        "key"
    )
    concatenated = grouped.agg(
        *(_concat_in_order(name, "place").alias(name) for name in _TEXT_COLUMNS),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )
    conversations = concatenated.unionByName(
        parts.join(multipart, "key", "left_anti").drop("place")
    )
    digests = conversations.withColumns(
        {name: sha2(name, 256) for name in _TEXT_COLUMNS}
    )
    oversized = multipart.filter("oversized")
    if not oversized.isEmpty():
        digests = digests.unionByName(
            _compute_incremental_digests(parts.join(oversized, "key", "left_semi"))
        )
    return digests.selectExpr(
        "key.conv_id",
        "n_turns",
        "spoken AS turns_sha256",
        "loss_chars",
        "learnt AS loss_sha256",
        "formatted_chars",
        "n_escaped",
    )


def _compute_incremental_digests(parts: DataFrame) -> DataFrame:
    """Compute summed counts and SHA-256 text digests per key. Spark sorts the parts, spilling to disk if needed."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
        for _, conversation in groupby(rows, lambda row: row["key"].to_pylist()):
            hashers, totals = {
                name: hashlib.sha256() for name in _TEXT_COLUMNS
            }, dict.fromkeys(_COUNT_COLUMNS, 0)
            for part in conversation:
                for name in _TEXT_COLUMNS:
                    hashers[name].update(part[name][0].as_buffer())
                for name in _COUNT_COLUMNS:
                    totals[name] += part[name][0].as_py()
            values = {
                name: hasher.hexdigest() for name, hasher in hashers.items()
            } | totals
            yield pa.record_batch(
                {"key": part["key"]} | {name: [value] for name, value in values.items()}
            )

    result = parts.select(
        "key", *_TEXT_COLUMNS, *(col(name).cast("bigint") for name in _COUNT_COLUMNS)
    )
    return (
        parts.repartition("key")
        .sortWithinPartitions("key", "place")
        .mapInArrow(hash_partition, result.schema)
    )


def _concat_in_order(text_col: str, order_col: str) -> Column:
    return concat_ws(
        "", sort_array(collect_list(struct(order_col, text_col)))[text_col]
    )
