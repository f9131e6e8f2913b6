"""Read and write web archives as seekable Zstandard bundles, with an index from record id to frame and offset.

An archive is a folder containing ``bundles/*.warc.zst`` and a Parquet table ``index``. Tasks write content-addressed
bundles, and Spark commits the index once all of them are written. Readers only follow the index, so a retried or
failed task can at worst leave an orphaned bundle.

The folder must be on a file system that both Spark and ``pyarrow.fs`` can access with the same URI.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermotrail.llm.seekable import BundleReader, BundleWriter
from thermotrail.llm.staging import finish_pass
from thermotrail.llm.warc_records import RECORD_SCHEMA, format_record, parse_record
from thermotrail.operators.lookup import salted_join
from thermotrail.session import shuffle_tasks
from thermotrail.sources.files import Folder

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)

_FRAMES_PER_READ = 16


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**26,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive and return its index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is stored as a response
    and the others as revisits of it. ``captured_at`` sets the record timestamp and defaults to the current time.

    Null HTML becomes an empty payload, and null ids sort last. A null or empty URL is read back as null; spaces and
    control characters in URLs are percent-encoded. Duplicate rows produce identical records. A page larger than a
    frame is not split. Empty input produces an empty index. The write fails if the archive already exists.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    index_schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))
    uri = Folder(pages.sparkSession, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page for batch in batches for page in batch.to_pylist())
        while True:
            writer, entries = BundleWriter(frame_bytes), []
            for page in rows:
                record = format_record(page, date)
                entries.append(
                    (
                        page["record_id"],
                        page["page_id"],
                        *writer.add(record),
                        len(record),
                    )
                )
                if writer.compressed_bytes >= bundle_bytes:
                    break
            if not entries:
                return
            record_ids, page_ids, *location_columns = zip(*entries, strict=True)
            bundle_names = [_store_bundle(uri, writer.finish())] * len(entries)
            yield pa.record_batch(
                [record_ids, page_ids, bundle_names, *location_columns],
                schema=index_schema,
            )

    records = _with_record_ids(pages)
    with_originals = records.join(
        _find_revisits(records, min_revisit_bytes), "record_id", "left"
    ).drop("content")
    with_originals.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, which lists each record's bundle, frame and offset within the decompressed frame."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(entries: DataFrame, folder: str) -> DataFrame:
    """Return the records for the given index entries as ``RECORD_SCHEMA``, reading only the frames that contain them.

    Filter or join the index to fetch a subset of records, or pass the full index to scan the archive. Payloads are
    verified against their digests. Revisit records have a null payload.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    uri = Folder(entries.sparkSession, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, bundle_dir = _bundle_folder(uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for bundle, bundle_rows in groupby(rows, itemgetter("bundle")):
            with fs.open_input_file(f"{bundle_dir}/{bundle}") as file:
                reader = BundleReader(file)
                for frame_index, frame_rows in groupby(
                    bundle_rows, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    records = [
                        parse_record(
                            frame[row["offset"] : row["offset"] + row["length"]]
                        )
                        for row in frame_rows
                    ]
                    yield pa.RecordBatch.from_pylist(records, schema)

    # Index rows are tiny relative to the work they trigger, so set the partition count explicitly.
    locations = entries.select("bundle", "frame", "offset", "length")
    df = locations.repartition(
        shuffle_tasks(entries.sparkSession),
        "bundle",
        F.expr(f"frame div {_FRAMES_PER_READ}"),
    )
    return df.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def describe_records(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for each record.

    For a revisit, ``payload_bytes`` and ``refers_to`` are the payload size and page id of the response it references.
    """
    sizes = records.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
        "payload", "url"
    )
    metadata = finish_pass(
        sizes.withColumn("holder", F.coalesce("refers_to_record", "record_id")),
        "records",
    )
    responses = metadata.where("record_type = 'response'").selectExpr(
        "holder", "page_id AS held_by", "payload_bytes"
    )
    resolved = salted_join(
        metadata.drop("payload_bytes"),
        responses.distinct(),
        "holder",
        spread_by="record_id",
    )
    refers_to = "if(record_type = 'revisit', held_by, NULL) AS refers_to"
    return resolved.selectExpr(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def _with_record_ids(pages: DataFrame) -> DataFrame:
    """Add the payload, its SHA-256 as ``content``, and a version 8 UUID derived from the row as ``record_id``."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    row_hash = F.sha2(F.to_json(F.struct("page_id", "url", "content")), 256)
    record_id = F.regexp_replace(
        row_hash, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-8$4-$5"
    )
    return df.withColumn("record_id", record_id)


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return the id of each record with a duplicate payload and its ``original``, without shuffling payloads."""
    digests = finish_pass(
        records.where(F.length("payload") >= min_bytes).drop("payload"), "digests"
    )
    sort_key = F.struct(
        F.isnull("page_id").alias("unnumbered"), "page_id", "record_id", "url"
    )
    originals = digests.groupBy("content").agg(
        F.min(sort_key).alias("original"), F.count("*").alias("copies")
    )
    duplicates = salted_join(
        digests,
        originals.where("copies > 1"),
        "content",
        spread_by="record_id",
        how="inner",
    )
    revisits = (
        duplicates.where("record_id <> original.record_id")
        .select("record_id", "original")
        .distinct()
    )
    return finish_pass(revisits, "revisits")


def _bundle_folder(uri: str) -> tuple[FileSystem, str]:
    fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return fs, f"{path}/bundles"


def _store_bundle(uri: str, content: bytearray) -> str:
    """Write a bundle via a temporary file, so that readers never see a partial write, and return its file name."""
    fs, bundle_dir = _bundle_folder(uri)
    name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
    temp_path = f"{bundle_dir}/.{uuid.uuid4().hex}.open"
    fs.create_dir(bundle_dir)
    with fs.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    fs.move(temp_path, f"{bundle_dir}/{name}")
    return name
