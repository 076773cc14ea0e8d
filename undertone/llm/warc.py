"""Make WARC archives splittable and read them in parallel.

An archive gzipped as a single stream can only be read sequentially, by one task. :func:`normalise_archives`
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of offsets. This gives
every task random access to any record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from undertone.llm.task_files import create_file, open_file
from undertone.llm.warc_format import (
    END_OF_RECORD,
    CorruptArchiveError,
    compress_gzip_member,
    parse_header_fields,
    read_block,
    read_header,
)
from undertone.llm.workers import Batches, map_batches
from undertone.plans.reuse import stage
from undertone.sources.files import HadoopFolder

INDEX_SUFFIX = ".index.jsonl"

_REPORT_SCHEMA = "source string, archive string, n_records bigint, damage string"
_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, target_uri string"
_RECORDS_SCHEMA = "archive string, offset bigint, fields map<string, string>, http map<string, string>, payload binary"
_BYTES_PER_TASK = 32 << 20
_BYTES_PER_BATCH = 4 << 20


def normalise_archives(
    archives: DataFrame, folder: str, *, level: int = 4
) -> DataFrame:
    """Rewrite the gzipped archives in the ``path`` column into a folder and index them, using one task per archive.

    Record headers and blocks are preserved byte for byte. An archive may have zero or more gzip members. Null paths are
    skipped and duplicate paths are processed once. If an archive is corrupt, the records before the corruption are
    kept. Each task holds one compressed record in memory at a time, and a rerun overwrites its own output files.

    Returns:
        One row per archive: ``source``, ``archive`` (the output file name), ``n_records``, and ``damage`` (the error
        message for a corrupt archive, otherwise null).
    """
    schema = to_arrow_schema(StructType.fromDDL(_REPORT_SCHEMA))

    def rewrite_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    _rewrite_archive(path, folder, level)
                    for path in batch[0].to_pylist()
                ],
                schema,
            )

    HadoopFolder(archives.sparkSession, folder).make()
    paths = archives.select("path").dropna().distinct()
    return stage(
        map_batches(
            paths.repartitionByRange(max(paths.count(), 1), "path"),
            rewrite_partition,
            _REPORT_SCHEMA,
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: ``archive``, ``offset``, ``length``, ``record_type`` and ``target_uri``."""
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(folder)
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by the given index rows. Large archives are split across tasks.

    Returns:
        ``archive``, ``offset``, the WARC headers (``fields``) and HTTP headers (``http``) keyed by lower-case name, and
        ``payload``: the raw body for HTTP messages, otherwise the whole block.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        records, batch_bytes = [], 0
        for record in _fetch_records(
            chain.from_iterable(batch.to_pylist() for batch in batches), folder
        ):
            records.append(record)
            if (batch_bytes := batch_bytes + record["size"]) >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    [(n_bytes,)] = index.agg(F.sum("length")).collect()
    n_tasks = max(
        index.sparkSession.sparkContext.defaultParallelism,
        (n_bytes or 0) // _BYTES_PER_TASK,
    )
    entries = index.select("archive", "offset", "length").repartitionByRange(
        n_tasks, "archive", "offset"
    )
    return map_batches(
        entries.sortWithinPartitions("archive", "offset"),
        read_partition,
        _RECORDS_SCHEMA,
    )


def _rewrite_archive(source: str, folder: str, level: int) -> dict:
    # Hash the source path to avoid collisions between archives with the same name in different folders.
    stem = (
        posixpath.basename(source)
        .removesuffix(".gz")
        .removesuffix(".warc")
        .lstrip("._")
    )
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:12]}.warc.gz"
    report = {"source": source, "archive": name, "n_records": 0, "damage": None}
    with (
        open_file(source) as source_file,
        io.BufferedReader(
            gzip.GzipFile(fileobj=source_file, mode="rb")
        ) as decompressed,
        create_file(f"{folder}/{name}{INDEX_SUFFIX}") as index_file,
        create_file(f"{folder}/{name}") as target_file,
    ):
        try:
            for fields, member in _iter_gzip_members(decompressed, level):
                location = {
                    "archive": name,
                    "offset": target_file.tell(),
                    "length": len(member),
                }
                metadata = {
                    "record_type": fields.get("warc-type"),
                    "target_uri": fields.get("warc-target-uri"),
                }
                target_file.write(member)
                index_file.write(f"{json.dumps(location | metadata)}\n".encode())
                report["n_records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["damage"] = str(error)
    return report


def _iter_gzip_members(
    decompressed: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    while header := read_header(decompressed):
        fields = parse_header_fields(header)
        yield fields, b"".join(
            compress_gzip_member(
                chain([header], read_block(decompressed, fields), [END_OF_RECORD]),
                level,
            )
        )


def _fetch_records(entries: Iterator[dict], folder: str) -> Iterator[dict]:
    for archive, archive_entries in groupby(entries, itemgetter("archive")):
        with (
            open_file(f"{folder}/{archive}") as archive_file,
            io.BufferedReader(archive_file, 1 << 18) as reader,
        ):
            for entry in archive_entries:
                reader.seek(entry["offset"])
                yield entry | _parse_record(
                    gzip.decompress(reader.read(entry["length"]))
                )


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    fields = parse_header_fields(read_header(stream))
    http_header = b""
    payload = b"".join(read_block(stream, fields))
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    return {
        "fields": fields,
        "http": parse_header_fields(http_header),
        "payload": payload,
        "size": len(record),
    }
