"""Export web pages as WARC archives, deduplicating identical payloads with revisit records."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)

from undertone.llm.task_files import create_file
from undertone.llm.warc_format import (
    END_OF_RECORD,
    compress_gzip_member,
    serialize_header,
)
from undertone.llm.workers import Batches, map_batches
from undertone.plans.reuse import release, stage, staged
from undertone.plans.skew import lookup_join
from undertone.sources.files import HadoopFolder

# The standard WARC profile for identical-payload revisits, and the characters a URI may contain unescaped.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder of gzipped archives.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id is written as a
    response record and the rest as revisit records; if that id is duplicated, all its rows are responses. Revisits
    never refer to a page with a null id. Null html is treated as empty and a null url as ``about:blank``. Other columns
    are ignored, and empty input produces no archives.

    Args:
        date: the capture timestamp written to every record.
        archive_bytes: the uncompressed size at which a task rolls over to a new archive.

    Returns:
        The ``path`` of each archive.
    """
    if HadoopFolder(pages.sparkSession, folder).names():
        raise FileExistsError(folder)

    def write_partition(batches: Batches) -> Batches:
        records = (
            _serialize_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_index, first in enumerate(records):
            path = f"{folder}/pages-{TaskContext.get().partitionId():06}-{file_index:03}.warc.gz"
            with create_file(path) as archive:
                archive.writelines(
                    compress_gzip_member(
                        _take_until_size_limit(chain([first], records), archive_bytes),
                        level,
                    )
                )
            yield pa.record_batch({"path": [path]})

    page_id = col("page_id").cast("bigint").alias("page_id")
    payload = coalesce("html", lit("")).cast("binary")
    join_key = struct(page_id, unhex(sha2(payload, 256)).alias("digest"))
    captures = pages.select(join_key.alias("page"), "url", payload.alias("payload"))
    revisits = _find_revisits(
        captures.filter(length("payload") >= min_revisit_bytes).select("page.*")
    )
    archive_paths = stage(
        map_batches(
            captures.join(revisits, "page", "left"), write_partition, "path string"
        )
    )
    release(revisits)
    return archive_paths


def extract_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from exported WARC records. Payload size and digest are recomputed for responses."""
    fields = col("fields")
    is_response = fields["warc-type"] == "response"
    declared_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    declared_bytes = col("http")["content-length"].cast("bigint")
    return records.select(
        fields["page-id"].cast("bigint").alias("page_id"),
        when(is_response, length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Find the pages whose payload duplicates that of an earlier page.

    Only ids and digests are shuffled, and hot digests are salted to avoid skew.
    """
    with staged(digests) as staged_digests:
        digest_counts = staged_digests.groupBy("digest").agg(
            F.min("page_id").alias("refers_to"), count("*").alias("n")
        )
        with staged(digest_counts.filter("n > 1").drop("n")) as originals:
            duplicates = lookup_join(
                staged_digests, originals, "digest", scatter_by="page_id"
            ).filter("NOT page_id <=> refers_to")
            return stage(
                duplicates.selectExpr(
                    "struct(page_id, digest) AS page", "refers_to"
                ).distinct()
            )


def _take_until_size_limit(
    records: Iterator[bytes], remaining_bytes: int
) -> Iterator[bytes]:
    for record in records:
        yield record
        if (remaining_bytes := remaining_bytes - len(record)) <= 0:
            return


def _serialize_record(capture: dict, date: str) -> bytes:
    page_id = capture["page"]["page_id"]
    digest = capture["page"]["digest"].hex()
    payload = capture["payload"]
    original_id = capture["refers_to"]
    block = serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(capture["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if original_id is None:
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original_id, digest),
            "Refers-To-Page-ID": original_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return serialize_header("WARC/1.1", fields) + block + END_OF_RECORD


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"
