"""Read and write dictionary-compressed WARC archives.

Tasks stream archives through ``pyarrow.fs``, so the folder must be on a filesystem that all
executors can access through it, such as a shared mount, HDFS or S3.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boardcast.llm import warc_format
from boardcast.llm.texts import CHUNK_BYTES, rechunk_batches
from boardcast.operators.joins import salted_join
from boardcast.sources.files import ManagedFolder, qualify_path
from boardcast.sources.steps import (
    MaterializedStep,
    sample_by_lowest_hash,
    shuffle_cleanup_enabled,
)

ARCHIVE_SUFFIX = ".warc.zst"
# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing archives.

    Payloads of at least ``least_revisit_bytes`` are deduplicated. The compression dictionary is
    trained on a deterministic sample of ``sample_records`` records, with each payload truncated to
    ``sample_record_bytes``.
    """

    date: str = "1970-01-01T00:00:00Z"
    least_revisit_bytes: int = 0
    level: int = 6
    dictionary_bytes: int = 112_640
    sample_records: int = 2_000
    sample_record_bytes: int = 16_384


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark (Hadoop) URI to its Arrow equivalent."""
    scheme, colon, rest = uri.partition(":")
    return ARROW_SCHEMES.get(scheme, scheme) + colon + rest


def _dictionary(pages: DataFrame, settings: ArchiveSettings) -> bytes:
    payload = F.substring("payload", 1, settings.sample_record_bytes).alias("payload")
    truncated_pages = pages.select("page_id", "url", payload)
    sample = sample_by_lowest_hash(
        truncated_pages, F.xxhash64(*truncated_pages.columns), settings.sample_records
    )
    records = [
        warc_format.serialize_record(page, settings.date)
        for page in sample.toArrow().to_pylist()
    ]
    return warc_format.train_dictionary(
        records, settings.dictionary_bytes, settings.level
    )


def _find_revisits(digests: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Map each page with a duplicate payload to its ``original``, the first page that has it."""
    digests = digests.where(F.col("bytes") >= settings.least_revisit_bytes)
    originals = (
        digests.groupBy("content")
        .agg(F.min("page").alias("original"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
    )
    return (
        salted_join(digests, originals, "content", "inner")
        .where(F.col("page") != F.col("original"))
        .select("page", "content", "original")
        .distinct()
    )


def _write_archive(
    folder: str,
    dictionary: bytes,
    settings: ArchiveSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temp file and rename it, so that retries are idempotent."""
    batches = rechunk_batches(batches, "payload")
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = FileSystem.from_uri(to_arrow_uri(folder))
    filename = f"archive-{TaskContext.get().partitionId():06d}{ARCHIVE_SUFFIX}"
    temp_path = f"{root}/.{filename}.{uuid4().hex}"
    compress = warc_format.create_compressor(dictionary, settings.level).compress
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as file:
        offset = file.write(warc_format.build_dictionary_frame(dictionary))
        for batch in chain([first_batch], batches):
            index_entries = []
            for page in batch.to_pylist():
                length = file.write(
                    compress(warc_format.serialize_record(page, settings.date))
                )
                index_entries.append(
                    dict(
                        zip(
                            INDEX_SCHEMA.names,
                            (page["page_id"], filename, offset, length),
                        )
                    )
                )
                offset += length
            yield pa.RecordBatch.from_pylist(index_entries, INDEX_SCHEMA)
    fs.move(temp_path, f"{root}/{filename}")


def write_archives(
    pages: DataFrame, path: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to the new folder ``path``.

    Among pages with identical payloads, the one with the smallest id is written as a response
    record and the others as revisit records; null ids sort last. A null ``html`` becomes an empty
    payload, a null ``url`` becomes ``about:blank``, and characters that are invalid in a URI are
    percent-encoded. Duplicate rows produce duplicate records, empty input produces no archive, and
    other columns are ignored.

    Returns the index, also stored in ``path/index``: each record's archive, offset and length.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, ManagedFolder(spark, path).path)
    pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumns(
        {
            "page": F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url"),
            "content": F.sha2("payload", 256),
        }
    )
    digests = MaterializedStep(
        pages.select("page", "content", F.length("payload").alias("bytes"))
    )
    write_partition = partial(
        _write_archive, folder, _dictionary(pages, settings), settings
    )
    revisits = MaterializedStep(_find_revisits(digests.rows, settings))
    index = (
        pages.join(revisits.rows, ["page", "content"], "left")
        .select("page_id", "url", "payload", "original")
        .mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA))
    )
    with shuffle_cleanup_enabled(spark):
        index.write.parquet(f"{path}/index")
    digests.drop()
    revisits.drop()
    return spark.read.schema(index.schema).parquet(f"{path}/index")


def _record_to_row(record: warc_format.WarcRecord) -> dict:
    fields = record.fields
    block = io.BytesIO(record.block)
    record_type = fields.get("warc-type")
    http_headers = {}
    if fields.get("content-type", "").startswith("application/http"):
        block.readline()
        http_headers = warc_format.read_header_fields(block)
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    if record_type == "revisit":
        content_length = http_headers.get("content-length", "")
        payload = None
        size = int(content_length) if content_length.isdecimal() else None
        digest = expected_digest or None
    else:
        payload = block.read()
        size = len(payload)
        digest = warc_format.payload_digest(payload)
        if (
            algorithm == "sha1"
            and len(expected_digest) == len(digest)
            and expected_digest.upper() != digest
        ):
            raise ValueError(
                f"the payload of {fields.get('warc-record-id')} has been altered"
            )
    page_id, refers_to = (
        warc_format.parse_page_id(fields.get(name))
        for name in ("warc-record-id", "warc-refers-to")
    )
    values = (
        page_id,
        fields.get("warc-target-uri"),
        record_type,
        refers_to,
        payload,
        size,
        digest,
    )
    return dict(zip(RECORD_SCHEMA.names, values))


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in chain.from_iterable(batch["uri"].to_pylist() for batch in batches):
        fs, path = FileSystem.from_uri(to_arrow_uri(uri))
        rows, buffered_bytes = [], 0
        with fs.open_input_file(path) as file:
            for record in warc_format.read_records(file):
                rows.append(_record_to_row(record))
                buffered_bytes += len(record.block)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.zst`` files in a folder as one ``RECORD_SCHEMA`` row per record.

    A revisit record has a null ``payload`` but carries the size and digest of the record it
    ``refers_to``. A truncated file or a payload digest mismatch fails the job.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(path)
    )
    uris = files.select(F.col("_metadata.file_path").alias("uri"))
    return uris.mapInArrow(_read_archives, from_arrow_schema(RECORD_SCHEMA))
