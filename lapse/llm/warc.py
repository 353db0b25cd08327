"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that can be decompressed alone. The last frame of a
bundle, which ordinary decompressors skip, is a table of the frames' sizes, as in the
public seekable format. An index beside the bundles gives for each record its bundle,
frame and place in the decompressed frame, so one record costs one frame.

Bundles are written by the tasks that hold the pages, each under a name of its own. The
index, which Spark commits, lists the bundles that count; what a lost task leaves behind
is never read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm.arrays import join_groups
from lapse.session import join_path

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Seekable Zstandard format: magic numbers of the skippable frame and of its footer.
SKIPPABLE, FOOTER = 0x184D2A5E, 0x8F92EAB1

INDEX_SCHEMA = "record_id string, bundle string, frame int, start long, length long"
RECORD_SCHEMA = "record_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary"


def _open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return pafs.FileSystem.from_uri(path)


def with_originals(pages: DataFrame, id_column: str, payload_column: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``, the smallest id of the pages with the same payload.

    ``refers_to`` is null for that page itself, for payloads below ``min_bytes`` and, since
    a revisit must name its original, where no equal page has an id.
    """
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    digested = pages.withColumn("payload_digest", F.sha2(payload, 256))
    long_enough = F.octet_length(payload) >= min_bytes
    groups = (digested.where(long_enough).groupBy("payload_digest")
              .agg(F.count("*").alias("group_size"), F.min(id_column).alias("original")).where("group_size > 1"))
    joined = join_groups(digested, groups, "payload_digest", "group_size", pages.count())
    return joined.withColumn("refers_to", F.when(~F.col(id_column).eqNullSafe(F.col("original")), F.col("original"))).drop("group_size", "original")


def _record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record with its closing blank lines. A revisit has the headers of the answer, not its payload."""
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{record_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url))
    head += ["Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Bundle:
    """A bundle being written: full frames go to the file, the open frame stays in memory."""

    def __init__(self, fs: pafs.FileSystem, folder: str, name: str) -> None:
        self.name, self.size, self.open, self.frames = name, 0, bytearray(), []
        self.file = fs.open_output_stream(f"{folder}/{name}", compression=None)

    def add(self, record: bytes, frame_bytes: int) -> tuple[int, int]:
        """Frame and place of the record."""
        if self.open and len(self.open) + len(record) > frame_bytes:
            self.end_frame()
        start = len(self.open)
        self.open += record
        return len(self.frames), start

    def end_frame(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.open))
        self.frames.append((len(packed), len(self.open)))
        self.file.write(packed)
        self.size += len(packed)
        self.open.clear()

    def close(self) -> None:
        if self.open:
            self.end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, FOOTER)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
                   min_revisit_bytes: int = MIN_REVISIT_BYTES, frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> DataFrame:
    """Write one record for every page and return the index, which lies in ``folder/index``.

    A page whose payload an earlier page has (by id) becomes a revisit of that page. A null
    payload counts as empty, a null id is written as ``null``, a null url is left out. Rows
    that repeat an id and payload are all written as responses. ``folder`` must be new and,
    on a cluster, on storage that all tasks can open. A record above ``frame_bytes`` gets a
    frame of its own.
    """
    spark = pages.sparkSession
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    bundles = join_path(folder, "bundles")
    fs, root = _open_folder(bundles)
    fs.create_dir(root, recursive=True)
    columns = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(payload_column, F.lit("")).alias("payload"))
    records = with_originals(columns, "id", "payload", min_revisit_bytes).select(
        F.coalesce(F.col("id").cast("string"), F.lit("null")).alias("id"), "url", "payload", "payload_digest", F.col("refers_to").cast("string").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open_folder(bundles)
        bundle = None
        for batch in batches:
            places = []
            for record_id, url, payload, digest, refers_to in zip(*batch.columns, strict=True):
                if bundle is None:
                    bundle = _Bundle(fs, root, f"{uuid.uuid4().hex}.warc.zst")
                record = _record(record_id.as_py(), url.as_py(), payload.as_buffer().to_pybytes(), digest.as_py(), refers_to.as_py(), date)
                places.append((record_id.as_py(), bundle.name, *bundle.add(record, frame_bytes), len(record)))
                if bundle.size >= bundle_bytes:
                    bundle.close()
                    bundle = None
            if places:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*places, strict=True), INDEX_TYPES, strict=True)], INDEX_NAMES)
        if bundle is not None:
            bundle.close()

    records.mapInArrow(write, INDEX_SCHEMA).write.parquet(join_path(folder, "index"))
    return spark.read.parquet(join_path(folder, "index"))


INDEX_NAMES = ["record_id", "bundle", "frame", "start", "length"]
INDEX_TYPES = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()]


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Place and compressed size of each frame, read from the end of a bundle."""
    size = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != FOOTER:
        raise ValueError("the file doesn't end with a seek table")
    sizes = struct.unpack(f"<{2 * count}I", file.read_at(8 * count, size - 9 - 8 * count))[::2]
    starts = [0]
    for s in sizes:
        starts.append(starts[-1] + s)
    return list(zip(starts, sizes))


def parse_record(data: memoryview) -> tuple[tuple, int]:
    """The fields of RECORD_SCHEMA of the first record in the data, and where the next one starts."""
    raw = bytes(data[:1 << 16])
    end = raw.find(b"\r\n\r\n")
    if end < 0:
        raw = bytes(data)
        end = raw.index(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in raw[:end].decode().split("\r\n")[1:])
    block = end + 4
    after = block + int(fields["Content-Length"])
    page = lambda name: fields[name][len("<urn:page:"):-1] if name in fields else None
    payload = bytes(data[block + len(HTTP_HEAD):after]) if fields["WARC-Type"] == "response" else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} doesn't have the payload that its digest names")
    return (page("WARC-Record-ID"), fields["WARC-Type"], page("WARC-Refers-To"), fields.get("WARC-Target-URI"),
            int(fields["WARC-Payload-Length"]), digest, payload), after + 4


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def _frames(folder: str, found: DataFrame, pick: Callable[[memoryview, list], Iterator[tuple]]) -> DataFrame:
    """Read frames, given as bundle, frame and ``starts``, and parse what ``pick`` chooses in each."""
    bundles = join_path(folder, "bundles")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open_folder(bundles)
        name, file, table = None, None, []
        for batch in batches:
            for bundle, frame, starts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bundle != name:
                    name, file = bundle, fs.open_input_file(f"{root}/{bundle}")
                    table = seek_table(file)
                start, size = table[frame]
                yield _batch(list(pick(memoryview(zstandard.ZstdDecompressor().decompress(file.read_at(size, start))), starts)))

    return found.select("bundle", "frame", "starts").sortWithinPartitions("bundle", "frame").mapInArrow(read, RECORD_SCHEMA)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder, read frame by frame; a revisit has a null payload."""
    def all_records(data: memoryview, _: list) -> Iterator[tuple]:
        at = 0
        while at < len(data):
            record, size = parse_record(data[at:])
            at += size
            yield record

    frames = spark.read.parquet(join_path(folder, "index")).groupBy("bundle", "frame").agg(F.array(F.lit(0)).alias("starts"))
    return _frames(folder, frames, all_records)


def find_records(spark: SparkSession, folder: str, ids: DataFrame) -> DataFrame:
    """The records whose id is in the column ``record_id`` of ``ids``; only their frames are read."""
    def chosen(data: memoryview, starts: list) -> Iterator[tuple]:
        return (parse_record(data[at:])[0] for at in starts)

    index = spark.read.parquet(join_path(folder, "index")).join(ids.select("record_id").distinct(), "record_id", "left_semi")
    return _frames(folder, index.groupBy("bundle", "frame").agg(F.sort_array(F.collect_list("start")).alias("starts")), chosen)
