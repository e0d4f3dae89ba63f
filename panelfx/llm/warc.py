"""WARC archives with a two-level capture index.

Pages are sorted by their URL key (the host's labels reversed, then the path), so a site's
captures lie together.  Each task writes three files: an archive with one gzip member per record,
an index of the captures in compressed blocks of lines sorted by key, and a sparse directory with the
first key and place of each block.  A lookup searches the directory by bisection, reads
one block, and then the bytes of the record.

Of records with the same payload one is stored as a response; the others are revisits that name
it and carry its digest and length.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.staging import staged
from panelfx.llm.store import SharedFolder
from panelfx.session import run_folder, ship_package

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the last to the first, then port, path and query; null counts as empty."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][^:/]*:)?//([^/?#:]*)", 1))
    rest = F.regexp_replace(url, r"^(?:[a-zA-Z][^:/]*:)?//[^/?#:]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, r"[\r\n]", ""))


def archived(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """key, page_id, url, html and refers_to (null: a response) of each page.

    Payloads are grouped by their digest alone, so pages aren't moved for it; what was decided travels
    to the pages as rows that sort just before them.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select(url_key(F.col("url")).alias("key"), F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), html.alias("html"))
    long_ones = keyed.where(F.octet_length("html") >= least_bytes).select("key", "page_id", F.sha2(F.col("html").cast("binary"), 256).alias("digest"))
    first = staged(long_ones.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated_payloads")
    notes = long_ones.join(first, "digest").where("page_id > first").select("key", "page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), F.col("first").alias("refers_to"))
    return keyed.withColumn("refers_to", F.lit(None).cast("long")).unionByName(notes)


def record(page_id: int, url: str, html: str, refers_to: int | None) -> bytes:
    """One WARC record: the HTTP response, or for a revisit its head alone."""
    payload = html.encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
            "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """Headers, HTTP head and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return {"fields": fields, "http": dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), "payload": payload}


def write_archives(pages: DataFrame, folder: str, block_lines: int = 1000, partition_pages: int = 20_000) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives with their index.

    Returns one row per archive: first_key and last_key of its captures, archive, index and directory (file names).
    """
    ship_package(pages.sparkSession)
    rows = archived(pages)
    parts = max(1, -(-pages.count() // partition_pages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, names, lines, directory, at, index_at, noted = SharedFolder(folder), {}, [], [], 0, 0, None
        first = last = None

        def flush() -> None:
            nonlocal lines, index_at
            block = gzip.compress("\n".join(lines).encode("utf-8", "surrogatepass"), 6, mtime=0)
            files["index"].write(block)
            directory.append([lines[0].split("\t", 1)[0], index_at, len(block)])
            index_at, lines = index_at + len(block), []

        files = {}
        for b in batches:
            for key, page_id, url, html, refers_to in zip(*[c.to_pylist() for c in b.columns]):
                if not files:
                    for kind, suffix in (("archive", ".warc.gz"), ("index", ".cdx.gz"), ("directory", ".json")):
                        names[kind], files[kind] = store.create("pages", suffix)
                    first = key
                if html is None:  # the note on the page that follows
                    noted = (key, page_id, refers_to)
                    continue
                member = gzip.compress(record(page_id, url, html, noted[2] if noted and noted[:2] == (key, page_id) else None), 5, mtime=0)
                files["archive"].write(member)
                lines.append(f"{key}\t{page_id}\t{at}\t{len(member)}")
                at, last = at + len(member), key
                if len(lines) == block_lines:
                    flush()
        if files:
            if lines:
                flush()
            files["directory"].write(json.dumps(directory).encode())
            for f in files.values():
                f.close()
            yield pa.RecordBatch.from_pydict({"first_key": [first], "last_key": [last], **{k: [v] for k, v in names.items()}})

    # A note has no html and so comes before its page; a key's pages stay in the order of page_id.
    ordered = rows.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id", F.col("html").isNotNull())
    return staged(ordered.select("key", "page_id", "url", "html", "refers_to")
                  .mapInArrow(run, "first_key string, last_key string, archive string, index string, directory string"), "archives")


class CaptureIndex:
    """Lookup in one archive through its directory and index."""

    def __init__(self, store: SharedFolder, archive: str, index: str, directory: str):
        with store.open(directory) as f:
            self.blocks = json.loads(f.read())
        self.keys = [b[0] for b in self.blocks]
        self.index, self.archive, self.kept = store.open(index), store.open(archive), (-1, [])

    def block(self, number: int) -> list[list[str]]:
        if self.kept[0] != number:
            _, at, size = self.blocks[number]
            self.index.seek(at)
            lines = gzip.decompress(self.index.read(size)).decode("utf-8", "surrogatepass").split("\n")
            self.kept = (number, [line.rsplit("\t", 3) for line in lines])
        return self.kept[1]

    def captures(self, key: str) -> Iterator[dict]:
        """Page number and record of every capture of a key."""
        number = max(0, bisect.bisect_left(self.keys, key) - 1)
        while number < len(self.keys) and self.keys[number] <= key:
            lines = self.block(number)
            for found, page_id, at, size in lines[bisect.bisect_left(lines, key, key=lambda x: x[0]) :]:
                if found != key:
                    break
                self.archive.seek(int(at))
                yield {"page_id": int(page_id), **parse(gzip.decompress(self.archive.read(int(size))))}
            number += 1


def look_up(keys: DataFrame, archives: DataFrame, folder: str) -> DataFrame:
    """All captures of the different ``keys`` (column key), read from the archives.

    Returns page_id, payload_bytes and payload_digest (of the full payload), record_type and
    refers_to.  A response's figures are taken from its payload.
    """
    ends = [tuple(r) for r in archives.select("first_key", "last_key", "archive", "index", "directory").orderBy("first_key", "last_key").collect()]  # one per file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, held = SharedFolder(folder), {}
        lasts = [e[1] for e in ends]
        for b in batches:
            out = []
            for key in b.column(0).to_pylist():
                for first, last, *files in ends[bisect.bisect_left(lasts, key) :]:
                    if first > key:
                        break
                    if files[0] not in held:
                        held = {**dict(list(held.items())[-1:]), files[0]: CaptureIndex(store, *files)}
                    for c in held[files[0]].captures(key):
                        kind = c["fields"]["WARC-Type"]
                        if kind == "response":
                            out.append((c["page_id"], len(c["payload"]), hashlib.sha256(c["payload"]).hexdigest(), kind, None))
                        else:
                            out.append((c["page_id"], int(c["http"]["Content-Length"]), c["fields"]["WARC-Payload-Digest"].removeprefix("sha256:"), kind,
                                        int(c["fields"]["WARC-Refers-To"][len("<urn:page:") : -1])))
            if out:
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2]), pa.array(columns[3]), pa.array(columns[4], pa.int64())],
                                                 ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    spread = keys.select("key").distinct().repartitionByRange(max(1, 2 * len(ends)), "key").sortWithinPartitions("key")
    return spread.mapInArrow(run, RECORD)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages as WARC records, then read every capture back through the index.

    Null html counts as an empty payload, a null url as an empty one.  Repeated page numbers give a
    record each; an empty table gives no rows; other columns are not read.
    """
    folder = run_folder(pages.sparkSession, "archives")
    archives = write_archives(pages, folder)
    return look_up(pages.select(url_key(F.col("url")).alias("key")), archives, folder)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of every page, as read back from the archives."""
    return archive_pages(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))
