"""Read and write WARC 1.1 web archives, with revisit records and random access by URL."""

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, chain, pairwise
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    substring_index,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mainsight.llm.batches import (
    CHUNK_SIZE,
    BoundedCache,
    prepare_workers,
    iter_rows,
    sanitize_text,
)
from mainsight.llm.capture_index import LINES_PER_BLOCK, search_index, write_index
from mainsight.llm.members import GzipMemberStore
from mainsight.llm.urls import to_surt_key
from mainsight.operators.joins import Lookup, salted_join, spread
from mainsight.sources.workspace import snapshot

# Payloads below this size are not deduplicated, since a revisit record would save no space.
MIN_REVISIT_BYTES = 100

RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)

_LOCATION_SCHEMA = "struct<file: string, offset: bigint, length: bigint>"
_RECORD_METADATA_SCHEMA = f"url string, date string, digest string, is_revisit boolean, place {_LOCATION_SCHEMA}"
_CAPTURE_SCHEMA = f"url string, place {_LOCATION_SCHEMA}, response {_LOCATION_SCHEMA}"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_UNSAFE_PATTERN = re.compile(r"[^!-~]+")


@dataclass(frozen=True)
class WarcArchive:
    """A directory with gzipped WARC files under `warc` and their capture index under `index`."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        file_bytes: int = 1 << 30,
        lines_per_block: int = LINES_PER_BLOCK,
    ) -> None:
        """Write one record per (`page_id`, `url`, `html`) row to a new archive directory.

        Payloads of at least 100 bytes are deduplicated: the page with the lowest id becomes the
        response and the others become revisits. Each file holds about `file_bytes` before
        compression. Null html is written as an empty payload and a null URL as `about:blank`. Null
        ids sort last. Duplicate rows each get a record of the same type. Other columns are ignored.
        """
        prepare_workers(self.spark)
        date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%FT%TZ}"
        self._index(
            self._write_files(_with_revisit_references(pages), date, file_bytes),
            lines_per_block,
        )

    def index_files(self, lines_per_block: int = LINES_PER_BLOCK) -> None:
        """Index externally written `*.warc.gz` files in `warc`, with one gzip member per record.

        Only responses and revisits are indexed. A revisit whose response is missing from the files
        is read back with an empty payload. A corrupt file fails the job.
        """
        prepare_workers(self.spark)
        store = self._files()

        def iter_record_metadata(file_name: str) -> Iterator[tuple]:
            for offset, length, record in store.scan(file_name):
                fields, _ = parse_record(record)
                if (record_type := fields["WARC-Type"]) in ("response", "revisit"):
                    url = fields["WARC-Target-URI"].strip("<>")
                    date = fields["WARC-Date"]
                    digest = fields.get("WARC-Payload-Digest")
                    yield url, date, digest, record_type == "revisit", (
                        file_name,
                        offset,
                        length,
                    )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (path,) in iter_rows(batches):
                for rows in batched(
                    iter_record_metadata(unquote(path.rpartition("/")[2])), 10_000
                ):
                    yield _to_record_batch(rows, schema)

        schema = to_arrow_schema(StructType.fromDDL(_RECORD_METADATA_SCHEMA))
        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.warc.gz"
        )
        paths = reader.load(f"{self.folder}/warc").select("_metadata.file_path")
        self._index(
            paths.mapInArrow(scan_partition, _RECORD_METADATA_SCHEMA), lines_per_block
        )

    def read(self, urls: DataFrame) -> DataFrame:
        """Read each record whose SURT key matches any `url` once, as `RECORDS_SCHEMA` rows.

        Revisits are returned with the payload of their response. URLs that were never captured
        produce no rows. A null URL matches records captured without a URL.
        """
        keys = urls.select(to_surt_key("url").alias("low"))
        return self._fetch(keys.withColumn("high", col("low")))

    def read_domain(self, domain: str) -> DataFrame:
        """Read `RECORDS_SCHEMA` rows for a host and its subdomains, which sort together in the index."""
        host = substring_index(to_surt_key(lit(domain)), ")", 1)
        lower_bounds = array(*[concat(host, lit(separator)) for separator in "),:"])
        ranges = self.spark.range(1).select(explode(lower_bounds).alias("low"))
        return self._fetch(ranges.withColumn("high", concat("low", lit(chr(0x10FFFF)))))

    def _files(self) -> GzipMemberStore:
        return GzipMemberStore(self.spark, f"{self.folder}/warc")

    def _index(self, record_metadata: DataFrame, lines_per_block: int) -> None:
        """Write the index, storing each revisit's response location to avoid a second lookup."""
        records = snapshot(record_metadata)
        revisits = records.where("is_revisit")
        responses = records.where("NOT is_revisit")
        response_locations = responses.groupBy("digest").agg(
            F.min("place").alias("response")
        )
        resolved = salted_join(
            revisits, response_locations, ["digest"], "place", "left"
        )
        entries = responses.unionByName(resolved, allowMissingColumns=True).select(
            to_surt_key("url").alias("key"),
            regexp_replace("date", r"\D", "").substr(1, 14).alias("timestamp"),
            struct("url", "place", "response").alias("capture"),
        )
        write_index(entries, f"{self.folder}/index", lines_per_block)

    def _write_files(self, pages: DataFrame, date: str, file_bytes: int) -> DataFrame:
        store = self._files()
        schema = to_arrow_schema(StructType.fromDDL(_RECORD_METADATA_SCHEMA))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = iter_rows(batches)
            for first_row in rows:
                metadata = []
                records = _serialize_records(
                    chain([first_row], rows), date, file_bytes, metadata
                )
                file_name, offsets = store.write(records, ".warc.gz")
                locations = [
                    (file_name, start, end - start) for start, end in pairwise(offsets)
                ]
                yield _to_record_batch(
                    [(*row, location) for row, location in zip(metadata, locations)],
                    schema,
                )

        return pages.mapInArrow(write_partition, _RECORD_METADATA_SCHEMA)

    def _fetch(self, ranges: DataFrame) -> DataFrame:
        store = self._files()
        schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cache = BoundedCache(
                lambda location: parse_record(store.read(*location)), 64
            )
            buffer = []
            n_bytes = 0
            for url, location, response_location in iter_rows(batches):
                fields, _ = cache[tuple(location.values())]
                _, payload = cache[tuple((response_location or location).values())]
                raw_ids = map(fields.get, ("Page-ID", "Refers-To-Page-ID"))
                page_id, refers_to = (raw_id and int(raw_id) for raw_id in raw_ids)
                buffer.append((page_id, url, fields["WARC-Type"], refers_to, payload))
                if (n_bytes := n_bytes + len(payload) + 100) >= CHUNK_SIZE:
                    yield _to_record_batch(buffer, schema)
                    buffer, n_bytes = [], 0
            if buffer:
                yield _to_record_batch(buffer, schema)

        captures = search_index(
            self.spark, f"{self.folder}/index", ranges, _CAPTURE_SCHEMA
        )
        # Partition by 4 MB file segment and sort so that each task reads sequentially.
        segmented = captures.withColumn("stretch", shiftright("place.offset", 22))
        partitioned = spread(segmented, "place.file", "stretch").drop("stretch")
        return partitioned.sortWithinPartitions("place").mapInArrow(
            fetch_partition, RECORDS_SCHEMA
        )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a response or revisit record into its WARC header fields and HTTP body."""
    header, _, content = record.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name: value.strip() for name, _, value in lines}
    return fields, content[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema)


def _with_revisit_references(pages: DataFrame) -> DataFrame:
    """Return each page with its payload, digest and, for revisits, the original's id and URL."""
    payloads = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    duplicates = Lookup(
        payloads.where(F.length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(
            expr("min((page_id, url)) FILTER (WHERE page_id IS NOT NULL) AS first"),
            count("*").alias("n_rows"),
        )
        .where("n_rows > 1")
    )
    joined = duplicates.attach_to(
        payloads, ["digest"], "left", "page_id", counts=duplicates.rows
    )
    original = expr("if(page_id <=> first.page_id, null, first)")
    return joined.select(
        *payloads.columns,
        original["page_id"].alias("refers_to"),
        original["url"].alias("original_url"),
    )


def _serialize_records(
    rows: Iterator[tuple], date: str, byte_budget: int, metadata: list
) -> Iterator[bytes]:
    """Yield WARC records until `byte_budget` is exhausted, appending a `metadata` row for each."""
    for page_id, url, payload, digest, refers_to, original_url in rows:
        block = _HTTP_HEADER_TEMPLATE % len(payload)
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id(date, page_id, url, digest),
            "WARC-Date": date,
            "WARC-Target-URI": _escape_target_uri(url),
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        if refers_to is None:
            block += payload
        else:
            fields |= {
                "WARC-Type": "revisit",
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(date, refers_to, original_url, digest),
                "WARC-Refers-To-Target-URI": _escape_target_uri(original_url),
                "WARC-Refers-To-Date": date,
                "Refers-To-Page-ID": refers_to,
            }
        fields["Content-Length"] = len(block)
        header = "".join(
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        metadata.append((url, date, digest, refers_to is not None))
        yield b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)
        if (byte_budget := byte_budget - len(header) - len(block)) <= 0:
            return


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode a URL for a WARC header. Escaping line breaks prevents header injection."""
    return _URI_UNSAFE_PATTERN.sub(lambda match: quote(match[0]), url or "about:blank")
