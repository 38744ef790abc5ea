"""Write web pages to dictionary-compressed WARC files and read them back.

Each archive starts with a skippable Zstandard frame that holds a dictionary
built from its own first records; every record is a frame of its own,
compressed with that dictionary, so a record can be read without the others.
Pages with equal payloads are stored once; the others refer to that record.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.files import new_file, open_file
from claimflow.llm.storage import saved
from claimflow.session import work_path

# The frame that readers of compressed WARC files take the dictionary from.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
# Records that a dictionary is built from, held in memory until then.
DICTIONARY_SAMPLE_BYTES = 4 * 1024 * 1024
ARCHIVE_BYTES = 1024 ** 3
REVISIT_FROM_BYTES = 1000
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def revisits(pages: DataFrame, least_bytes: int = REVISIT_FROM_BYTES) -> DataFrame:
    """``page_id`` and ``refers_to`` of pages whose payload another page with a larger id has too.

    Only digests are shuffled, and counted before they are joined.
    """
    keys = pages.select("page_id", F.sha1(F.encode("html", "UTF-8")).alias("digest"),
                        F.octet_length("html").alias("size")).where(F.col("size") >= least_bytes)
    keys = saved(keys, "payload-digests")
    shared = keys.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    return (keys.join(shared.where("n > 1"), ["digest", "size"])
            .where("page_id <> refers_to").select("page_id", "refers_to").distinct())


def record(page_id: int, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header of its payload but not the payload."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http if refers_to is not None else http + payload
    header = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Date": date,
              "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe="%/:=&?~#+!$,;'@()*[]"),
              "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}"}
    if refers_to is not None:
        header |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    header |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary for records like these; of few or tiny ones, their own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def write_archive(folder: str, records: Iterator[bytes], archive_bytes: int = ARCHIVE_BYTES) -> Iterator[tuple[str, int]]:
    """Write records to archives of about ``archive_bytes``; yields each one's location and number of records."""
    following = next(records, None)
    while following is not None:
        first, size = [following], len(following)
        while size < DICTIONARY_SAMPLE_BYTES and (following := next(records, None)) is not None:
            first.append(following)
            size += len(following)
        dictionary = build_dictionary(first)
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        with new_file(folder, ".warc.zst") as (location, stream):
            stream.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
            count = 0
            for item in first:
                stream.write(compress(item))
                count += 1
            first = []
            following = next(records, None)
            while following is not None and stream.tell() < archive_bytes:
                stream.write(compress(following))
                count += 1
                following = next(records, None)
        yield location, count


def read_archive(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """WARC headers and body of every record of an archive, one at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(stream.read(size))
    frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(stream, read_across_frames=True)
    lines = io.BufferedReader(frames, 1 << 20)
    while lines.readline():
        header = {}
        while (line := lines.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            header[name] = value
        yield header, lines.read(int(header["Content-Length"]))
        lines.read(4)


def _described(header: dict[str, str], body: bytes) -> tuple:
    """A row of ``RECORDS``; a response's payload is measured and checked against its header."""
    http, _, payload = body.partition(b"\r\n\r\n")
    number = lambda name: int(header[name].rpartition(":")[2].rstrip(">"))
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest, kind = header["WARC-Payload-Digest"].removeprefix("sha1:"), header["WARC-Type"]
    if kind == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (length, digest):
        raise ValueError(f"the payload of {header['WARC-Record-ID']} is damaged")
    return (number("WARC-Record-ID"), length, digest, kind,
            number("WARC-Refers-To") if kind == "revisit" else None)


def archive_pages(pages: DataFrame, folder: str | None = None, date: dt.datetime | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC archives; returns their ``location`` and ``records``.

    Every row becomes one record; a null page has an empty payload and a null
    url the page's own name.  Of pages with equal payloads of at least
    ``REVISIT_FROM_BYTES`` bytes, the one with the largest id keeps it.  The
    archives lie in ``folder``, by default in the shared working folder; an
    empty table gives none.  Further columns are ignored.
    """
    folder = folder or work_path(pages.sparkSession, "archives")
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    again = saved(revisits(pages), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(r["page_id"], r["url"], r["html"], r["refers_to"], stamp)
                   for batch in batches for k in range(0, batch.num_rows, 64) for r in batch.slice(k, 64).to_pylist())
        for location, count in write_archive(folder, records):
            yield pa.record_batch([pa.array([location]), pa.array([count], pa.int64())], names=["location", "records"])

    rows = pages.select("page_id", "url", "html").join(again, "page_id", "left")
    return saved(rows.mapInArrow(write, "location string, records long"), "archive-list")


def archived_records(archives: DataFrame) -> DataFrame:
    """One row per record of the given archives, read from the files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for location in batch.column("location").to_pylist():
                with open_file(location) as stream:
                    rows = [_described(*item) for item in read_archive(stream)]
                columns = zip(*rows)
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)],
                                      names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return archives.select("location").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)
