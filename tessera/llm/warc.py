"""Web archives: WARC records in Zstandard files with a shared dictionary.

A file starts with a skippable frame that holds the dictionary, trained on about
``SAMPLE_RECORDS`` pages; each record is one frame.  Spark's text writer and binary
reader move the bytes, so archives can lie on any file system that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import hash_share

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
# An empty skippable frame: the text writer puts it after every record, and readers pass over it.
SEPARATOR = "P*M\x18\0\0\0\0"
ARCHIVE_BYTES = 32 << 20
SAMPLE_RECORDS, DICTIONARY_BYTES = 400, 32 << 10


class ArchiveError(ValueError):
    """An archive that breaks its format: a bad frame, header or length."""


def digest(payload: bytes) -> str:
    """Base-32 SHA-1 of a payload, as archives name it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, sha1: str,
           refers_to: int | None) -> bytes:
    """One WARC/1.1 record: a response, or a revisit that leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    target = "".join(c if c.isprintable() else "%{:02X}".format(ord(c)) for c in url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {target}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{sha1}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary for records like these; empty if they are too few or too uniform for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[:16384] for r in records], k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def dictionary_frame(dictionary: bytes) -> bytes:
    return struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary


def packer(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Compresses records to frames that carry their size and a checksum."""
    options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    return zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True, **options)


def frames(archive: bytes) -> Iterator[bytes]:
    """The decompressed frames of an archive, by the dictionary of its leading frame."""
    view, at, options = memoryview(archive), 0, {}
    while at < len(view):
        if len(view) - at < 8:
            raise ArchiveError(f"a frame is cut off at byte {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE:
            if at + 8 + size > len(view):
                raise ArchiveError(f"a skippable frame is cut off at byte {at}")
            if magic == DICTIONARY_MAGIC and at == 0:
                held = bytes(view[8:8 + size])
                if held[:4] == zstandard.FRAME_HEADER:
                    held = zstandard.ZstdDecompressor().decompress(held)
                options["dict_data"] = zstandard.ZstdCompressionDict(held)
            at += 8 + size
            continue
        unpacker = zstandard.ZstdDecompressor(**options).decompressobj()
        parts = []
        try:
            while not unpacker.eof and at < len(view):
                step = view[at:at + (1 << 18)]
                parts.append(unpacker.decompress(step))
                at += len(step)
        except zstandard.ZstdError as error:
            raise ArchiveError(f"a broken frame before byte {at}: {error}") from error
        if not unpacker.eof:
            raise ArchiveError("the last frame is cut off")
        at -= len(unpacker.unused_data)
        yield b"".join(parts)


def parse(raw: bytes) -> tuple[dict[str, str], int, bytes]:
    """Headers, full payload size and payload of one record; checks headers, lengths and digest."""
    head, gap, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    missing = {"warc-type", "warc-record-id", "content-length", "warc-payload-digest"} - headers.keys()
    if not version.startswith("WARC/1.") or not gap or missing:
        raise ArchiveError(f"not a WARC record, or without {sorted(missing)}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"{headers['warc-record-id']}: the block has {len(rest) - 4} bytes, not {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = next((int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), -1)
    if headers["warc-type"] == "response" and (size != len(payload) or "sha1:" + digest(payload) != headers["warc-payload-digest"]):
        raise ArchiveError(f"{headers['warc-record-id']}: the payload doesn't match its length or digest")
    return headers, size, payload


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record per page to archives of about ``ARCHIVE_BYTES`` of payload under ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the largest page_id is a
    response and the others revisit it.  Null html is an empty payload.  Rows that repeat the
    response's page_id are responses too; pages without an id revisit one that has an id, if any.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = (pages.select("page_id", "url", body.alias("payload"))
             .withColumn("sha", F.sha1("payload")).withColumn("size", F.octet_length("payload").cast("long")))
    latest = keyed.groupBy("sha", "size").agg(F.max("page_id").alias("latest"))
    n, total = keyed.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("size") + 500), F.lit(0))).first()
    # Chosen by a hash and cut before they leave the tasks; the limit binds only where rows repeat.
    sample = (keyed.where(hash_share(F.lit("dictionary"), "page_id", "sha") < SAMPLE_RECORDS / max(n, 1))
              .select("page_id", "url", F.substring("payload", 1, 16384).alias("payload"), "size")
              .limit(2 * SAMPLE_RECORDS).collect())
    shared = pages.sparkSession.sparkContext.broadcast(
        train_dictionary([record(r["page_id"], r["url"], bytes(r["payload"]), r["size"], "", None) for r in sample]))

    def rows(batch: pd.DataFrame) -> Iterator[tuple]:
        for r in batch.itertuples(index=False):
            yield r, None if pd.isna(r.page_id) else int(r.page_id), base64.b32encode(bytes.fromhex(r.sha)).decode()

    def responses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = packer(shared.value)
        for batch in batches:
            batch["page_id"] = batch["page_id"].astype("Int64")
            batch["frame"] = [pack.compress(record(page, r.url, r.payload, r.size, sha1, None)) for r, page, sha1 in rows(batch)]
            yield batch.drop(columns="payload")

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = packer(shared.value)
        if shared.value:
            yield pd.DataFrame({"frame": [dictionary_frame(shared.value)]})
        for batch in batches:
            batch["page_id"] = batch["page_id"].astype("Int64")
            yield pd.DataFrame({"frame": [
                r.frame if pd.isna(r.refers_to) else pack.compress(record(page, r.url, None, r.size, sha1, int(r.refers_to)))
                for r, page, sha1 in rows(batch)]})

    # Pages travel as compressed frames; a revisit's own frame, without the payload, is made at the end.
    refers = F.when((F.col("size") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest"))
    framed = keyed.mapInPandas(responses, "page_id long, url string, sha string, size long, frame binary")
    ready = (framed.join(latest, ["sha", "size"]).withColumn("refers_to", refers.cast("string"))
             .withColumn("frame", F.when(F.col("refers_to").isNull(), F.col("frame"))))
    (ready.select("page_id", "url", "sha", "size", "refers_to", "frame")
     .repartition(-(-total // ARCHIVE_BYTES) or 1).mapInPandas(archive, "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path))


ROW = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
       "refers_to long, payload binary")


def read_archives(spark, path: str) -> DataFrame:
    """A row for every record of the archives under ``path``; payload is null for revisits.

    A broken archive fails the job with an ``ArchiveError``.
    """
    def number(name: str | None) -> int | None:
        text = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(text) if text else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for raw in frames(content):
                    h, full, payload = parse(raw)
                    response = h["warc-type"] == "response"
                    rows.append((number(h["warc-record-id"]), h.get("warc-target-uri"), h["warc-type"], full,
                                 h["warc-payload-digest"].removeprefix("sha1:"), number(h.get("warc-refers-to")),
                                 payload if response else None))
                    size += len(payload)
                    if size > 8 << 20:
                        yield _frame(rows)
                        rows, size = [], 0
                yield _frame(rows)

    def _frame(rows: list[tuple]) -> pd.DataFrame:
        names = [c.split()[0] for c in ROW.split(", ")]
        return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select("content").mapInPandas(run, ROW))
