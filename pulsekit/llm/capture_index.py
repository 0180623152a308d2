"""Web capture archives with a two-level index.

Captures are written as WARC records, each its own gzip member.  The index
lists them by reversed-host URL key in compressed blocks; a sparse directory
holds each block's first key.  A lookup searches the directory, reads one
block and then just the record's bytes.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.staging import broadcast_if_small, staged

LEAST_SHARED_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LOCATION = "url_key string, page_id long, file string, offset long, length long"


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or address."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!//)/?", "file:///", folder))


def url_key(url: str | None) -> str:
    """``https://www.a.org/b?c`` as ``org,a,www)/b?c``, so that hosts of one domain
    sort together.  A null URL has the key ``-``."""
    if url is None:
        return "-"
    rest = url.split("://", 1)[-1]
    host = re.match(r"[^/?#]*", rest).group()
    return ",".join(reversed(host.lower().split("."))) + ")" + (rest[len(host) :].split("#", 1)[0] or "/")


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit has the headers of its capture but no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = ["WARC/1.1", "WARC-Type: " + ("response" if refers_to is None else "revisit")]
    if refers_to is None:
        block += payload
    else:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    headers += [
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%-._~') if url else 'about:blank'}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Page, type, payload and full payload size and digest of a record.

    Raises if a response's payload does not match its digest.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http).group(1))
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    number = lambda name: int(fields[name].removeprefix("<urn:page:").rstrip(">")) if name in fields else None
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"damaged record of page {number('WARC-Record-ID')}")
    return {
        "page_id": number("WARC-Record-ID"),
        "payload_bytes": size,
        "payload_digest": digest.hex(),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def repeated_payloads(pages: DataFrame) -> DataFrame:
    """(page_id, refers_to) of pages whose payload a larger page_id also has."""
    payload = F.coalesce("html", F.lit(""))
    marks = staged(
        pages.where(F.octet_length(payload) >= LEAST_SHARED_BYTES).select("page_id", F.sha1(payload).alias("digest")),
        "capture-digests",
    )
    last = marks.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return marks.join(staged(last.drop("_n"), "capture-repeated"), "digest").where("page_id < refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page and return where each one lies.

    Every task writes a file of its own name, so a repeated task leaves a spare
    file behind and never a broken one.  A null html is an empty payload.  The
    table has no capture times; ``date`` stands in every record.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        store.create_dir(path)
        name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as file:
            for frame in frames:
                rows = []
                for page_id, url, html, refers in zip(frame["page_id"], frame["url"], frame["html"], frame["refers_to"]):
                    payload = (html or "").encode("utf-8", "replace")
                    member = gzip.compress(warc_record(page_id, url, payload, None if pd.isna(refers) else int(refers), date), 6, mtime=0)
                    file.write(member)
                    rows.append((url_key(url), page_id, name, offset, len(member)))
                    offset += len(member)
                yield pd.DataFrame(rows, columns=["url_key", "page_id", "file", "offset", "length"])

    repeated = broadcast_if_small(staged(repeated_payloads(pages), "capture-revisits"))
    joined = pages.select("page_id", "url", "html").join(repeated, "page_id", "left")
    return staged(joined.mapInPandas(write, LOCATION), "capture-locations")


def write_index(locations: DataFrame, folder: str, block_lines: int = 1000) -> list[tuple[str, int, str]]:
    """Write the sorted index; return its top level: each part's first key.

    A part is a file of compressed blocks and a directory file with the first
    key, offset and length of each block.  The top level has one row a part.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        store.create_dir(path)
        name, offset, directory, lines = f"index-{uuid.uuid4().hex}", 0, [], []
        with store.open_output_stream(f"{path}/{name}.gz", compression=None) as file:

            def close_block() -> None:
                nonlocal offset
                block = gzip.compress("\n".join(map(json.dumps, lines)).encode(), 6, mtime=0)
                file.write(block)
                directory.append([*lines[0][:2], offset, len(block)])
                offset += len(block)
                lines.clear()

            for frame in frames:
                for row in frame.itertuples(index=False):
                    lines.append(list(row))
                    if len(lines) == block_lines:
                        close_block()
            if lines:
                close_block()
        if directory:
            with store.open_output_stream(f"{path}/{name}.dir", compression=None) as file:
                file.write(json.dumps(directory).encode())
            yield pd.DataFrame([(*directory[0][:2], name)], columns=["url_key", "page_id", "part"])

    ordered = locations.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    parts = staged(ordered.mapInPandas(write, "url_key string, page_id long, part string"), "capture-index-parts")
    return sorted((row["url_key"], row["page_id"], row["part"]) for row in parts.collect())


class IndexReader:
    """Finds captures in an index; keeps the directory and block used last."""

    def __init__(self, folder: str, top: list[tuple[str, int, str]]) -> None:
        self.store, self.path = open_store(folder)
        self.top, self.starts = top, [entry[:2] for entry in top]
        self.part, self.block = None, None

    def find(self, key: str, page_id: int) -> list | None:
        """The index line of a capture, or None."""
        at = bisect.bisect_right(self.starts, (key, page_id)) - 1
        if at < 0:
            return None
        part = self.top[at][2]
        if part != self.part:
            with self.store.open_input_file(f"{self.path}/{part}.dir") as file:
                self.directory = json.loads(file.read())
            self.firsts, self.part, self.block = [tuple(entry[:2]) for entry in self.directory], part, None
        block = bisect.bisect_right(self.firsts, (key, page_id)) - 1
        if block != self.block:
            _, _, offset, length = self.directory[block]
            with self.store.open_input_file(f"{self.path}/{part}.gz") as file:
                lines = gzip.decompress(file.read_at(length, offset)).decode().split("\n")
            self.lines, self.block = {tuple(line[:2]): line for line in map(json.loads, lines)}, block
        return self.lines.get((key, page_id))


def look_up(requests: DataFrame, folder: str, top: list[tuple[str, int, str]]) -> DataFrame:
    """Locations of the requested captures (url, page_id); unknown ones are left out."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = IndexReader(folder, top)
        for frame in frames:
            lines = (reader.find(key, page_id) for key, page_id in zip(frame["url_key"], frame["page_id"]))
            yield pd.DataFrame([line for line in lines if line], columns=["url_key", "page_id", "file", "offset", "length"])

    keys = F.pandas_udf(lambda urls: urls.map(url_key, na_action=None), "string")
    keyed = requests.select(keys("url").alias("url_key"), "page_id")
    return keyed.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id").mapInPandas(find, LOCATION)


def read_records(locations: DataFrame, folder: str, task_bytes: int = 64 << 20) -> DataFrame:
    """Read the records at the given locations, in the order they lie in the files.

    The work is cut by archive bytes, ``task_bytes`` a task at most, and over
    all cores at least: Spark would size tasks by the short location rows.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        for frame in frames:
            records = []
            for name, own in frame.groupby("file"):
                with store.open_input_file(f"{path}/{name}") as file:
                    records += [parse_record(gzip.decompress(file.read_at(n, at))) for at, n in zip(own["offset"], own["length"])]
            out = pd.DataFrame(records, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
            yield out.astype({"refers_to": "Int64"})

    columns = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    locations = staged(locations, "capture-locations")
    total = locations.agg(F.sum("length")).first()[0] or 0
    tasks = max(locations.sparkSession.sparkContext.defaultParallelism, -(-total // task_bytes))
    ordered = locations.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.select("file", "offset", "length").mapInPandas(read, columns)


def archive_and_read_back(pages: DataFrame, folder: str) -> DataFrame:
    """Archive all pages in ``folder``, index them, and read each back by its URL.

    Of equal payloads of ``LEAST_SHARED_BYTES`` or more, the largest page_id
    holds the payload and the others are revisits of it.  Rows without a
    page_id are left out.
    """
    pages = pages.where("page_id IS NOT NULL")
    top = write_index(write_archives(pages, f"{folder}/archives"), f"{folder}/index")
    return read_records(look_up(pages, f"{folder}/index", top), f"{folder}/archives")
