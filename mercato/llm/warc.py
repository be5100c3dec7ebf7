"""Write web pages as sharded WARC archives and read them back.

The same table gives the same records in the same order: pages are range-sorted by page_id, record
ids and headers follow from the row, and the capture date is a parameter. A page whose payload was stored
before (by digest) becomes a revisit record without a body.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import urllib.parse
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.work import SharedFile, open_shared, partitions, written
from mercato.session import output_dir

MANIFEST_SCHEMA = "folder string, file string, records long, bytes long"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def repeated_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """page_id, ``digest`` and ``refers_to`` of every payload that a smaller page_id has too.

    Only digests with at least two pages are kept after the map-side combined count, and the join works
    on digests alone, never on payloads.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = written(
        pages.where(F.octet_length(payload) >= min_bytes).select(
            "page_id", F.unhex(F.sha1(payload)).alias("digest")
        ),
        "page-digests",
    )
    shared = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages")
    )
    firsts = written(shared.where("pages > 1").select("digest", "refers_to"), "page-firsts")
    return digests.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


NO_ID = "<urn:page>"


def _uri(page_id: object) -> str:
    return NO_ID if page_id is None else f"<urn:page:{urllib.parse.quote(str(page_id), safe='')}>"


def _id(uri: str) -> str | None:
    return None if uri == NO_ID else urllib.parse.unquote(uri[len("<urn:page:") : -1])


def build_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC/1.1 record; ``refers_to`` makes it a revisit, which keeps digest and size only."""
    block = HTTP_HEAD % len(payload) + (payload if refers_to is None else b"")
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": urllib.parse.quote(url or _uri(page_id)[1:-1], safe="/:?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": digest(payload),
        "WARC-Block-Digest": digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _uri(refers_to)}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_warc(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    roll_bytes: int = 256 << 20,
    date: str = "2000-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per page and return the manifest, one row per committed file.

    A null html counts as empty, a null url as the page's own name. Repeated rows of the smallest
    page_id are all responses; pages without an id are responses as well. Of rows that share a page_id but not the html, each
    payload is judged on its own. A file closes at
    ``roll_bytes`` compressed bytes, and each record is a gzip member of its own. Files that are not in
    the manifest belong to failed attempts. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = output_dir(spark, "warc")
    revisits = repeated_payloads(pages.where("page_id is not null"), min_revisit_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, files, out, records = TaskContext.get().partitionId(), [], None, 0
        last, stored_before = object(), {}

        def close() -> None:
            out.commit()
            files.append({"folder": folder, "file": name, "records": records, "bytes": out.size})

        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to", "is_page")]
            for page_id, url, html, digest, first, is_page in zip(*columns):
                if page_id.as_py() != last:
                    last, stored_before = page_id.as_py(), {}
                if not is_page.as_py():
                    stored_before[digest.as_py()] = first.as_py()
                    continue
                if out is None:
                    name, records = f"part-{part:06d}-{len(files):05d}.warc.gz", 0
                    out = SharedFile(folder, name)
                payload = html.as_py() or b""
                refers_to = stored_before.get(hashlib.sha1(payload).digest()) if stored_before else None
                record = build_record(last, url.as_py(), payload, refers_to, date)
                out.write(gzip.compress(record, 6, mtime=0))
                records += 1
                if out.size >= roll_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        yield pa.RecordBatch.from_pylist(
            files,
            pa.schema([("folder", pa.string()), ("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]),
        )

    # The marker row of a repeated payload sorts before its page, so that pages are shuffled only once.
    rows = pages.select("page_id", "url", F.col("html").cast("binary").alias("html")).withColumns(
        {"refers_to": F.lit(None).cast(pages.schema["page_id"].dataType), "is_page": F.lit(True)}
    )
    marked = rows.unionByName(revisits.withColumn("is_page", F.lit(False)), allowMissingColumns=True)
    ordered = marked.repartitionByRange(partitions(spark), "page_id").sortWithinPartitions(
        "page_id", "is_page", "url", "html"
    )
    return written(ordered.mapInArrow(write, MANIFEST_SCHEMA), "warc-manifest")


def iter_records(stream, chunk: int = 1 << 20) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each gzip member, one at a time."""
    inflate, parts = zlib.decompressobj(31), []
    while data := stream.read(chunk):
        while data:
            parts.append(inflate.decompress(data))
            data = inflate.unused_data
            if inflate.eof:
                head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
                lines = head.decode().split("\r\n")[1:]
                headers = dict(line.split(": ", 1) for line in lines)
                yield headers, rest[: int(headers["Content-Length"])]
                inflate, parts = zlib.decompressobj(31), []


def read_warc(manifest: DataFrame, id_type: str = "long", keep_payload: bool = False) -> DataFrame:
    """One row per record: page_id, payload size and digest, record type and the page a revisit refers to.

    Size and digest of a response are computed from the payload read; a record whose digest header disagrees
    raises an error. ``keep_payload`` adds the payload, which is null for revisits.
    """
    fields = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names[:5]])
    if keep_payload:
        fields += ", payload binary"
        schema = schema.append(pa.field("payload", pa.binary()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            held, size = [], 0
            with open_shared(file["folder"], file["file"]) as source:
                for headers, block in iter_records(source):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    stored = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    revisit = headers["WARC-Type"] == "revisit"
                    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != stored:
                        raise ValueError(f"{file['file']}: payload of {headers['WARC-Record-ID']} is damaged")
                    row = {
                        "page_id": _id(headers["WARC-Record-ID"]),
                        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
                        "payload_digest": stored,
                        "record_type": headers["WARC-Type"],
                        "refers_to": _id(headers["WARC-Refers-To"]) if revisit else None,
                    }
                    held.append(row | ({"payload": None if revisit else payload} if keep_payload else {}))
                    size += len(payload) * keep_payload + 200
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, schema)

    rows = manifest.repartition(partitions(manifest.sparkSession)).mapInArrow(read, fields)
    typed = {c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")}
    return rows.withColumns(typed)
