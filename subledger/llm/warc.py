"""WARC archives of pages, compressed record by record with a dictionary of their own (``.warc.zst``)."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.texts import cut_lineage

#: Magic number of the skippable frame in front of an archive; its content is the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
#: Uncompressed records that one archive holds, and so what a task keeps in memory.
ARCHIVE_BYTES = 16_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose payload of at least ``least_bytes`` an earlier page has too: ``page_id``, ``refers_to``."""
    digests = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha2("payload", 256).alias("digest"))
    digests = cut_lineage(digests)
    # Stored first, so that adaptive execution can split the rows of a payload that very many pages have.
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    firsts = cut_lineage(firsts.where("n > 1").drop("n"))
    return digests.join(firsts, "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()


def record_id(page_id: int) -> str:
    """A record's URN; the page's id can be read from it."""
    return f"<urn:uuid:{uuid.UUID(int=page_id & (1 << 64) - 1)}>"


def page_of(urn: str) -> int:
    number = uuid.UUID(urn.strip("<>").removeprefix("urn:uuid:")).int
    return number - (1 << 64) if number >> 63 else number


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit that only has the response's headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url or "about:blank")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[2:2] = [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def compress(records: list[bytes]) -> bytes:
    """An archive: the dictionary in a skippable frame, then a frame for each record.

    The dictionary is built from the records themselves. Too few or too small records yield none; their
    archive then starts with the first record.
    """
    import zstandard

    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return b"".join(zstandard.ZstdCompressor(write_checksum=True).compress(r) for r in records)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    content = dictionary.as_bytes()
    return struct.pack("<II", DICTIONARY_FRAME, len(content)) + content + b"".join(map(compressor.compress, records))


def write_archives(pages: DataFrame, directory: str, least_bytes: int = 100, date: dt.datetime | None = None) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``payload`` binary) as archives under ``directory``.

    Returns the list of archives: ``path``, ``n_records``, ``n_bytes``. Of equal payloads of at least
    ``least_bytes`` the smallest ``page_id`` gets a response record, the others a revisit record that refers
    to it. Every attempt of a task writes files of its own and only those of the finished one are listed,
    so executors may be lost meanwhile. ``directory`` must be reachable from all executors.
    """
    from subledger.session import new_run_id

    when = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = f"{directory}/{new_run_id()}"
    later = revisits(pages, least_bytes).withColumnRenamed("page_id", "later_id")
    records = pages.join(later, F.col("page_id") == F.col("later_id"), "left").select("page_id", "url", "payload", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        store, at = FileSystem.from_uri(folder)
        store.create_dir(at, recursive=True)

        def close(held: list[bytes]) -> pa.RecordBatch:
            name, content = f"pages-{uuid.uuid4().hex}.warc.zst", compress(held)
            with store.open_output_stream(f"{at}/{name}", compression=None) as out:
                out.write(content)
            return pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "n_records": len(held), "n_bytes": len(content)}])

        held, size = [], 0
        for batch in batches:
            for row in range(len(batch)):
                page_id, url, payload, refers_to = (column[row].as_py() for column in batch)
                held.append(record(page_id, url, payload, refers_to, when))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield close(held)
                    held, size = [], 0
        if held:
            yield close(held)

    return cut_lineage(records.mapInArrow(write, "path string, n_records long, n_bytes long"))


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record in a stream of uncompressed records."""
    held = b""

    def more(n: int) -> bytes:
        nonlocal held
        parts, size = [held], len(held)
        while size < n and (part := stream.read(1 << 16)):
            parts.append(part)
            size += len(part)
        held = b"".join(parts)
        return held

    while more(1):
        while (end := held.find(b"\r\n\r\n")) < 0:
            before = len(held)
            if len(more(before + 1)) == before:
                raise ValueError("a record breaks off in its header")
        lines = held[:end].decode("utf-8").split("\r\n")
        fields = {k.lower(): v.strip() for k, v in (line.split(":", 1) for line in lines[1:])}
        to = end + 4 + int(fields["content-length"])
        if len(more(to + 4)) < to + 4:
            raise ValueError("a record breaks off in its block")
        yield fields, held[end + 4 : to]
        held = held[to + 4 :]


def read_archive(source) -> Iterator[dict]:
    """The records of one open archive."""
    import zstandard

    dictionary, head = None, source.read(8)
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", head)[1]))
    else:
        source.seek(0)
    frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True)
    for fields, block in parse_records(frames):
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        revisit = fields["warc-type"] == "revisit"
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{fields['warc-record-id']}: the payload doesn't match its digest")
        size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        yield {
            "page_id": page_of(fields["warc-record-id"]), "url": fields["warc-target-uri"], "record_type": fields["warc-type"],
            "refers_to": page_of(fields["warc-refers-to"]) if revisit else None, "payload_bytes": int(size[1]),
            "payload_digest": digest, "payload": None if revisit else payload,
        }


RECORDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives that ``path`` names.

    A revisit has the size and digest of the payload it stands for, but no ``payload``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        for batch in batches:
            for path in batch[0].to_pylist():
                store, at = FileSystem.from_uri(path)
                with store.open_input_file(at) as source:
                    rows, size = [], 0
                    for row in read_archive(source):
                        rows.append(row)
                        size += len(row["payload"] or b"")
                        if size > 4_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)

    count = max(1, archives.count())
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
              "payload binary")
    return archives.select("path").repartition(count).mapInArrow(read, schema)


def pages_with_payload(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Pages as ``write_archives`` takes them. A null html is an empty payload; rows without an id are left out."""
    payload = F.coalesce(F.encode(F.col(html_col), "UTF-8"), F.lit(b""))
    return pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        payload.alias("payload")).where("page_id IS NOT NULL")
