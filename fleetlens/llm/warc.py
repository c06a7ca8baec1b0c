"""Write pages as WARC archives, normalise monolithic gzip archives, and read records back.

An archive compressed as one gzip stream can only be read from its start.  ``normalise`` inflates such a
stream once and writes every record as a gzip member of its own, with an index of offsets beside it, so
any record can be read alone.  Archives are written under a name of their own by each task attempt and
count only when listed in the returned table, so a task that is lost and run again leaves no wrong data.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import longs

_CHUNK = 1 << 20
_END = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_INDEX = "archive string, offset long, length long, record_id string, record_type string"
_RECORD = (
    "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string,"
    " refers_to long, archive string, offset long"
)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _page(page_id: int | str | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_number(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record_bytes(page_id: int | str | None, url: str | None, payload: bytes, refers_to: int | str | None = None) -> bytes:
    """One WARC/1.1 record: a response, or a revisit of page ``refers_to`` that leaves the payload out.

    Both keep the HTTP headers, so the length of the full payload is known, and the payload's SHA-256.
    Line breaks in the URL are escaped.
    """
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _page(page_id)),
        ("WARC-Target-URI", (url or "").replace("\r", "%0D").replace("\n", "%0A")),
        ("WARC-Payload-Digest", "sha256:" + hashlib.sha256(payload).hexdigest()),
        *([("WARC-Refers-To", _page(refers_to))] if revisit else []),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + _END


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def split_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, whole record) for each record of an inflated archive that arrives in chunks."""
    chunks, held = iter(chunks), bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            more = next(chunks, None)
            if more is None:
                return False
            held.extend(more)
        return True

    while True:
        seen = 0
        while (end := held.find(_END, max(0, seen - 3))) < 0:
            seen = len(held)
            if not fill(seen + 1):
                if held.strip():
                    raise ValueError("the archive ends inside a record's headers")
                return
        headers = _headers(bytes(held[:end]))
        size = end + len(_END) + int(headers["content-length"]) + len(_END)
        if not fill(size):
            raise ValueError("the archive ends inside a record")
        yield headers, bytes(held[:size])
        del held[:size]


def _inflated(stream) -> Iterator[bytes]:
    """The contents of a gzip file, whatever number of members it has; an error if the last one is cut off."""
    unzip, inside = zlib.decompressobj(_GZIP), False
    while data := stream.read(_CHUNK):
        while data:
            # Output is bounded too, so a highly compressed archive does not fill memory.
            yield unzip.decompress(data, _CHUNK)
            data, inside = unzip.unconsumed_tail, not unzip.eof
            if unzip.eof:
                data, unzip = unzip.unused_data, zlib.decompressobj(_GZIP)
    if inside:
        raise ValueError("the archive's gzip stream ends early")


def revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """(again_id, again_digest, refers_to) of the pages whose payload a smaller page_id has too."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.length(payload).alias("size"))
    hashed = hashed.filter(F.col("size") >= least_bytes)
    firsts = hashed.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    return (
        hashed.join(firsts, "digest")
        .filter(~F.col("page_id").eqNullSafe(F.col("refers_to")) & F.col("refers_to").isNotNull())
        .select(F.col("page_id").alias("again_id"), F.col("digest").alias("again_digest"), "refers_to")
        .distinct()
    )


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to new archives in ``folder``; returns their paths (archive).

    Each archive is one gzip stream.  Of pages with equal payloads of at least ``least_bytes`` bytes, that with
    the smallest page_id is a response and the others are revisits of it.  A null html is an empty payload.
    Rows that repeat a response's page_id and payload are responses too.  No pages give no archives.
    """
    seen = revisits(pages, least_bytes)
    digest = F.sha2(F.encode(F.coalesce("html", F.lit("")), "UTF-8"), 256)
    same = F.col("page_id").eqNullSafe(F.col("again_id")) & (digest == F.col("again_digest"))
    rows = pages.select("page_id", "url", "html").join(seen, same, "left").select(
        F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, out, pack = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz", None, zlib.compressobj(6, zlib.DEFLATED, _GZIP)
        for batch in batches:
            for page_id, url, html, refers_to in batch.itertuples(index=False, name=None):
                if out is None:
                    system, name = _open(path)
                    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
                    out = system.open_output_stream(name, compression=None)
                payload = (html or "").encode("utf-8", "surrogatepass")
                out.write(pack.compress(record_bytes(page_id, url, payload, refers_to)))
        if out is not None:
            out.write(pack.flush())
            out.close()
            yield pd.DataFrame({"archive": [path]})

    return rows.mapInPandas(write, "archive string")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite ``archives`` (archive: path of a gzip file) with one gzip member per record.

    Each archive is inflated once, as a stream, and its copy goes to ``folder`` with an index beside it
    (``.idx``, one JSON line per record).  Returns the index: archive, offset, length, record_id, record_type.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source in batch["archive"]:
                system, name = _open(source)
                target = f"{folder}/records-{uuid.uuid4().hex}.warc.gz"
                into, copy = _open(target)
                into.create_dir(copy.rsplit("/", 1)[0], recursive=True)
                at, rows = 0, []
                with (
                    system.open_input_stream(name, compression=None) as stream,
                    into.open_output_stream(copy, compression=None) as out,
                    into.open_output_stream(copy + ".idx", compression=None) as index,
                ):
                    for headers, record in split_records(_inflated(stream)):
                        pack = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
                        member = pack.compress(record) + pack.flush()
                        out.write(member)
                        row = (target, at, len(member), headers.get("warc-record-id"), headers.get("warc-type"))
                        index.write(json.dumps(dict(zip(("offset", "length", "id", "type"), row[1:]))).encode() + b"\n")
                        rows.append(row)
                        at += len(member)
                        if len(rows) == 10_000:
                            yield pd.DataFrame(rows, columns=["archive", "offset", "length", "record_id", "record_type"])
                            rows = []
                yield pd.DataFrame(rows, columns=["archive", "offset", "length", "record_id", "record_type"])

    return archives.mapInPandas(rewrite, _INDEX)


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists (archive, offset, length), each read by its offset alone.

    A response's size and digest come from its payload, which must match the digest it was stored with; a
    revisit has no payload of its own and takes both from its headers.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, group in batch.groupby("archive"):
                system, name = _open(archive)
                rows, held = [], 0
                with system.open_input_file(name) as stream:
                    for offset, length in zip(group["offset"], group["length"]):
                        record = zlib.decompress(stream.read_at(int(length), int(offset)), _GZIP)
                        head, _, rest = record.partition(_END)
                        fields = _headers(head)
                        http, _, payload = rest[: int(fields["content-length"])].partition(_END)
                        digest = fields["warc-payload-digest"].removeprefix("sha256:")
                        size = int(_headers(http)["content-length"])
                        revisit = fields["warc-type"] == "revisit"
                        if not revisit and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                            raise ValueError(f"damaged record at {offset} of {archive}")
                        refers_to = _page_number(fields.get("warc-refers-to"))
                        rows.append((_page_number(fields["warc-record-id"]), fields["warc-target-uri"], None if revisit else payload,
                                     size, digest, fields["warc-type"], refers_to, archive, offset))
                        held += len(payload)
                        if held > 8 * _CHUNK:
                            yield _frame(rows)
                            rows, held = [], 0
                yield _frame(rows)

    return index.select("archive", "offset", "length").mapInPandas(read, _RECORD)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [field.split()[0] for field in _RECORD.split(",")]
    frame = pd.DataFrame(rows, columns=names)
    return frame.assign(page_id=longs(r[0] for r in rows), refers_to=longs(r[6] for r in rows))
