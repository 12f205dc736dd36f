"""Web archives with a two-level index of their captures.

Every page becomes one WARC record, compressed on its own. Of records with equal
payloads of at least ``MIN_REVISIT`` bytes, the one with the smallest page id holds
the payload; the others are revisits that refer to it.

The index lists all captures by URL key: the host reversed, so that the pages of a
domain are neighbours, then the path, then the page id. The sorted list is cut into
compressed blocks. A sparse directory holds the first key and the place of every
block; a lookup searches it by bisection, reads the one block by its range, searches
that, and reads the record by its range.

NULL payloads and URLs count as empty. Each row is a record, whether its page id is NULL or
repeats; keys end in the payload's digest, so that no record hides another. Only small columns take part in the search for equal payloads.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.files import new_file, new_folder, open_file

MIN_REVISIT = 100
#: Captures in an index block, at least; blocks grow so that the directory, which
#: every task gets, has no more than about ``MAX_BLOCKS`` rows.
BLOCK_LINES = 500
MAX_BLOCKS = 100_000
MAX_OPEN = 100
#: Time of capture where a table of pages has none.
NO_DATE = "1970-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None, page_id: int | None, digest: str = "") -> str:
    """``com,example,www)/path?query``, page id and digest, in an order that sorts as text."""
    rest = f"{'' if page_id is None else format(page_id, '020d')} {digest[:16]}"
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # not a URL
        return f"){url} {rest}"
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''} {rest}"


def _record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
            ("WARC-Date", NO_DATE), ("WARC-Target-URI", " ".join(url.split())), ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("Page-ID", "" if page_id is None else page_id), ("Payload-Length", len(payload))]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        block += payload
    else:
        head += [("WARC-Profile", _PROFILE), ("Refers-To-Page", refers_to)]
    head += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of an uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame) -> DataFrame:
    """Write ``page_id, url, html`` rows; returns ``key, file, offset, length`` per record."""
    folder = new_folder(pages.sparkSession, "warc")
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    facts = pages.where(F.octet_length("payload") >= MIN_REVISIT).select("page_id", "digest")
    firsts = facts.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = facts.join(firsts, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select(
        F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to").distinct()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        with new_file(name) as out:
            for batch in batches:
                rows = []
                for row in batch.itertuples():
                    page_id, refers_to = (None if i is None else int(i) for i in (row.page_id, row.refers_to))
                    data = gzip.compress(_record(page_id, row.url, row.payload, row.digest, refers_to), compresslevel=4, mtime=0)
                    out.write(data)
                    rows.append((url_key(row.url, page_id, row.digest), name, offset, len(data)))
                    offset += len(data)
                if rows:
                    yield pd.DataFrame(rows, columns=["key", "file", "offset", "length"]).astype({"key": object, "file": object})

    # Ids travel as text: pandas would turn them into fractions where some are NULL.
    found = pages.join(revisits, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")), "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "payload", "digest", F.col("refers_to").cast("string").alias("refers_to"))
    return found.mapInPandas(write, "key string, file string, offset long, length long").checkpoint()


def write_index(captures: DataFrame) -> DataFrame:
    """Write the sorted captures in blocks; returns the directory ``first_key, file, offset, length``."""
    folder = new_folder(captures.sparkSession, "warc-index")
    block_lines = max(BLOCK_LINES, captures.count() // MAX_BLOCKS)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, offset = f"{folder}/{uuid.uuid4().hex}.idx", 0
        waiting: list[list] = []
        with new_file(name) as out:

            def put(lines: list[list]) -> pd.DataFrame:
                nonlocal offset
                data = zlib.compress(json.dumps(lines).encode())
                out.write(data)
                offset += len(data)
                return pd.DataFrame({"first_key": [lines[0][0]], "file": [name], "offset": [offset - len(data)], "length": [len(data)]})

            for batch in batches:
                waiting += batch.to_numpy().tolist()
                while len(waiting) >= block_lines:
                    yield put(waiting[:block_lines])
                    del waiting[:block_lines]
            if waiting:
                yield put(waiting)

    return captures.repartitionByRange("key").sortWithinPartitions("key").mapInPandas(
        write, "first_key string, file string, offset long, length long").checkpoint()


def look_up(keys: DataFrame, directory: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of the records under ``keys.key``.

    Keys that the index lacks give no row. A digest is computed from the payload,
    or taken from the header of a revisit, which has none.
    """
    blocks = sorted(map(tuple, directory.select("first_key", "file", "offset", "length").collect()))
    shared = keys.sparkSession.sparkContext.broadcast(blocks)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks, opened = shared.value, {}
        firsts = [b[0] for b in blocks]
        current, lines, names = -1, [], []

        def part(file: str, offset: int, length: int) -> bytes:
            if file not in opened:
                if len(opened) >= MAX_OPEN:
                    opened.pop(next(iter(opened))).close()
                opened[file] = open_file(file)
            return opened[file].read_at(length, offset)

        for batch in batches:
            found = []
            for key in batch["key"]:
                block = bisect.bisect_right(firsts, key) - 1
                if block < 0:
                    continue
                if block != current:
                    current, lines = block, json.loads(zlib.decompress(part(*blocks[block][1:])))
                    names = [line[0] for line in lines]
                at = bisect.bisect_left(names, key)
                if at < len(names) and names[at] == key:
                    fields, payload = parse_record(gzip.decompress(part(*lines[at][1:])))
                    revisit = fields["WARC-Type"] == "revisit"
                    found.append((int(fields["Page-ID"]) if fields["Page-ID"] else None, int(fields["Payload-Length"]) if revisit else len(payload),
                                  fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
                                  fields["WARC-Type"], int(fields["Refers-To-Page"]) if revisit else None))
            if found:
                yield pd.DataFrame(found, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"], dtype=object)

    return keys.select("key").repartitionByRange("key").sortWithinPartitions("key").mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
