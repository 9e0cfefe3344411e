"""Web pages as WARC archives, with a reader that salvages damaged files."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverlake.llm.storage import broadcast_if_small, saved
from recoverlake.session import fresh_work_dir

#: Payloads from this many bytes on are stored once; equal ones refer to them.
REVISIT_BYTES = 1000

#: Records in one archive file.
FILE_RECORDS = 5000

#: Compressed bytes unpacked at a time.
PIECE_BYTES = 1 << 16

_CANDIDATE = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d\r\n")
_VERSION = re.compile(rb"WARC/\d\.\d\r\n")
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a WARC record per row of ``pages`` (page_id, url, html) below ``path``.

    Of rows with equal payloads of at least REVISIT_BYTES the one with the
    largest page_id is stored as a response, the others as revisits of it. A null
    page has an empty payload, a null url no target. The text writer ends each
    record with the two line breaks that the format asks for.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "bytes": F.octet_length("payload")})
    repeated = saved(rows.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(broadcast_if_small(repeated), "digest", "left")
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))

    def line(name: str, value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    block = F.concat(F.lit(_HTTP).cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%d>", "original"))),
        line("X-Payload-Length", F.col("bytes").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    record = F.concat(head.cast("binary"), block).cast("string")
    (rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse_record(data: bytes, at: int) -> tuple[int, dict[str, str], bytes] | None:
    """(end, headers, payload) of the record at ``at``, or None if a check fails:
    version line, header end, length, closing line breaks, payload digest."""
    version = _VERSION.match(data, at)
    split = data.find(b"\r\n\r\n", at)
    if not version or split < 0:
        return None
    lines = data[version.end():split].decode("utf-8", "replace").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        return None
    start = split + 4
    end = start + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        return None
    payload = data[start:end]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    digest = headers.get("warc-payload-digest", "")
    if (headers.get("warc-type") != "revisit" and re.fullmatch("sha1:[0-9a-fA-F]{40}", digest)
            and hashlib.sha1(payload).hexdigest() != digest[5:].lower()):
        return None
    return end + 4, headers, payload


def unpack_member(data: bytes, at: int) -> tuple[bool, bytes, list[tuple[int, int]]]:
    """Whether the gzip member at ``at`` is whole, its content as far as it can be
    unpacked, and how much content there is at which places of ``data``."""
    unpacker, content, steps = zlib.decompressobj(31), bytearray(), [(at, 0)]
    while at < len(data) and not unpacker.eof:
        piece, before = data[at:at + PIECE_BYTES], unpacker.copy()
        try:
            content += unpacker.decompress(piece)
        except zlib.error:
            for k in range(len(piece)):  # what comes before the damage
                try:
                    content += before.decompress(piece[k:k + 1])
                except zlib.error:
                    break
                steps.append((at + k + 1, len(content)))
            return False, bytes(content), steps
        at += len(piece) - len(unpacker.unused_data)
        steps.append((at, len(content)))
    return unpacker.eof, bytes(content), steps


def _place(data: bytes, steps: list[tuple[int, int]], size: int) -> int:
    """Where in ``data`` the first ``size`` bytes of a member's content end."""
    unpacker, done, at = zlib.decompressobj(31), 0, steps[0][0]
    for end, unpacked in steps[1:]:
        if unpacked >= size:
            break
        done += len(unpacker.decompress(data[at:end]))
        at = end
    while done < size:
        done += len(unpacker.decompress(data[at:at + 1]))
        at += 1
    return at


def _plain_records(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | None]]:
    """Sound records of unpacked bytes and the gaps between them."""
    at = 0
    while at < len(data):
        for candidate in _VERSION.finditer(data, at):
            if record := parse_record(data, candidate.start()):
                break
        else:
            yield at, len(data) - at, None, None
            return
        if candidate.start() > at:
            yield at, candidate.start() - at, None, None
        at = record[0]
        yield candidate.start(), at - candidate.start(), *record[1:]


def _member_records(data: bytes, start: int) -> tuple[int, list[tuple[int, int, dict[str, str] | None, bytes | None]]] | None:
    """(place to go on, rows) of the gzip member at ``start``, or None if no record of it is sound.

    Records have the place of their member, as far as it could be read; gaps have their own."""
    whole, content, steps = unpack_member(data, start)
    found = list(_plain_records(content))
    sound = [at + size for at, size, headers, _ in found if headers is not None]
    if not sound and (content or not whole):
        return None
    end = steps[-1][0] if whole else _place(data, steps, sound[-1])
    rows = []
    for at, size, headers, payload in found:
        if headers is not None:
            rows.append((start, end - start, headers, payload))
        elif whole or at < sound[-1]:  # what follows the last sound record of a broken member is searched again
            low = _place(data, steps, at)
            rows.append((low, max(1, _place(data, steps, at + size) - low), None, None))
    return end, rows


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | None]]:
    """(offset, length, headers, payload) of every sound record of a plain or
    gzipped archive. Where checks fail, the reader goes on at the next sound record,
    also inside a gzip member and in what can be unpacked of a broken one, and
    reports the bytes between as a gap, with no headers."""
    at = 0
    while at < len(data):
        for candidate in _CANDIDATE.finditer(data, at):
            start = candidate.start()
            if data[start:start + 1] == b"\x1f":
                found = _member_records(data, start)
            else:
                record = parse_record(data, start)
                found = record and (record[0], [(start, record[0] - start, *record[1:])])
            if found:
                break
        else:
            start, found = len(data), (len(data), [])
        if start > at:
            yield at, start - at, None, None
        at, rows = found
        yield from rows


def _salvaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = ["file", "offset", "length", "headers", "payload"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary()]
    for batch in batches:
        for file, content in zip(batch.column(0), batch.column(1)):
            rows = []
            size = 0
            for offset, length, headers, payload in salvage(content.as_py()):
                rows.append((file.as_py(), offset, length, headers and list(headers.items()), payload))
                size += len(payload or b"")
                if size > 8_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archive files below ``path``.

    One row per sound record (``file``, ``offset``, ``length``, ``headers`` with
    lower-case names, ``payload``) and one per run of bytes that no record could
    be read from, with null ``headers`` and ``payload``: the quarantine log.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).where("length > 0")
    return files.select("path", "content").mapInArrow(
        _salvaged, "file string, offset long, length long, headers map<string,string>, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in a fresh work folder and list the records read back."""
    path = fresh_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)

    def header(name: str) -> F.Column:
        return F.col("headers")[name]

    def page(name: str) -> F.Column:
        return F.try_to_number(F.regexp_extract(header(name), "^<urn:page:(-?[0-9]+)>$", 1), F.lit("S9999999999999999999")).cast("long")

    revisit = header("warc-type") == "revisit"
    records = read_archives(spark, path).where("headers is not null")
    return records.select(
        page("warc-record-id").alias("page_id"),
        F.when(revisit, header("x-payload-length").cast("long")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.substring(header("warc-payload-digest"), 6, 40)).otherwise(F.sha1("payload")).alias("payload_digest"),
        header("warc-type").alias("record_type"), F.when(revisit, page("warc-refers-to")).alias("refers_to"))
