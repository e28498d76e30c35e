"""Web archives: writing pages as WARC, making archives seekable, reading them back.

Spark's text writer gives one gzip stream for a whole archive file, which can only
be read from its start.  The normaliser inflates such a stream once, rewrites every
record as a gzip member of its own and writes a sidecar index of their offsets, so
that readers can open any record directly.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botscope.llm.storage import new_file, open_storage
from botscope.session import fresh_path, written

READ_BYTES = 1 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(*parts: str) -> F.Column:
    """Header lines from SQL string expressions; a null line is left out."""
    return F.concat_ws("\r\n", *map(F.expr, parts))


def write_archives(
    pages: DataFrame, folder: str, min_shared_bytes: int = 100, date: str = "2024-01-01T00:00:00Z", records_per_file: int = 20_000
) -> None:
    """Write one record per row of (page_id, url, html) as gzip-compressed WARC files in a new folder.

    Of pages with equal payloads of at least ``min_shared_bytes`` bytes, the one with the
    smallest page_id is a response and the others revisit it without a payload.
    A null html is an empty payload; a page without id is always a response.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), F.regexp_replace("url", r"[\r\n]+", " ").alias("url"), F.coalesce("html", F.lit("")).alias("html")
    ).withColumns({"size": F.octet_length("html"), "digest": F.sha2("html", 256)})
    firsts = (
        rows.where(F.col("size") >= min_shared_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "first_id")
    )
    http = _lines(
        "'HTTP/1.1 200 OK'", "'Content-Type: text/html; charset=utf-8'", "concat('Content-Length: ', size)", "''", "''"
    )
    records = rows.join(firsts, "digest", "left").withColumn("again", F.coalesce(F.expr("page_id > first_id"), F.lit(False)))
    records = records.withColumn("block", F.concat(http, F.when(F.col("again"), "").otherwise(F.col("html"))))
    head = _lines(
        "'WARC/1.1'",
        "if(again, 'WARC-Type: revisit', 'WARC-Type: response')",
        "concat('WARC-Record-ID: <urn:page:', coalesce(string(page_id), ''), '>')",
        f"'WARC-Date: {date}'",
        "concat('WARC-Target-URI: ', url)",
        "concat('WARC-Payload-Digest: sha256:', digest)",
        f"if(again, 'WARC-Profile: {IDENTICAL}', null)",
        "if(again, concat('WARC-Refers-To: <urn:page:', first_id, '>'), null)",
        "'Content-Type: application/http; msgtype=response'",
        "concat('Content-Length: ', octet_length(block))",
        "''",
        "''",
    )
    options = {"compression": "gzip", "lineSep": "\r\n\r\n", "maxRecordsPerFile": records_per_file}
    records.select(F.concat(head, "block").alias("value")).write.options(**options).text(folder)


def _inflated(file) -> Iterator[bytes]:
    """The content of a gzip file, of one member or many, piece by piece."""
    unpack = zlib.decompressobj(31)
    while data := file.read(READ_BYTES):
        while data:
            yield unpack.decompress(data)
            data = unpack.unused_data
            if unpack.eof:
                unpack = zlib.decompressobj(31)
    yield unpack.flush()


def _header(head: bytes) -> dict[str, str]:
    lines = head.decode(errors="replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def records_in(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, closing line breaks included, from the pieces of an archive.  Raises on a cut-off record."""
    held, ended = bytearray(), False

    def fill(size: int) -> bool:
        nonlocal ended
        while len(held) < size and not ended:
            piece = next(pieces, None)
            ended = piece is None
            held.extend(piece or b"")
        return len(held) >= size

    while fill(1):
        looked = 0
        while (end := held.find(b"\r\n\r\n", looked)) < 0:
            looked = max(0, len(held) - 3)
            if not fill(len(held) + 1):
                raise ValueError("the archive ends inside a record header")
        size = end + 4 + int(_header(bytes(held[:end]))["content-length"]) + 4
        if not fill(size):
            raise ValueError("the archive ends inside a record")
        yield bytes(held[:size])
        del held[:size]


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (column ``path``) with one gzip member per record and a sidecar offset index each.

    Returns (file, n_records) of the new files; the index beside a file has the ending
    ``.idx`` and holds one line "offset length" per record.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names, counts = [], []
            for path in b.column("path").to_pylist():
                fs, at = open_storage(path)
                index, offset = [], 0
                with fs.open_input_stream(at, compression=None) as source, new_file(folder, "archive.warc.gz") as (out, name):
                    for record in records_in(_inflated(source)):
                        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = pack.compress(record) + pack.flush()
                        out.write(member)
                        index.append(f"{offset} {len(member)}\n")
                        offset += len(member)
                target, at = open_storage(f"{name}.idx")
                with target.open_output_stream(at, compression=None) as side:
                    side.write("".join(index).encode())
                names.append(name)
                counts.append(len(index))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(counts, pa.int64())], ["file", "n_records"])

    paths = files.select("path")
    spread = paths.repartition(max(1, paths.count()))
    return written(spread.mapInArrow(rewrite, "file string, n_records long"), "archives")


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(archives: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record, opened through the index.

    Size and digest are those of the full payload.  A response whose payload does not
    have the digest in its header raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name in b.column("file").to_pylist():
                fs, at = open_storage(name)
                with fs.open_input_stream(f"{at}.idx", compression=None) as side:
                    index = [tuple(map(int, line.split())) for line in side.read().splitlines()]
                rows = []
                with fs.open_input_file(at) as file:
                    for offset, length in index:
                        head, _, rest = zlib.decompress(file.read_at(length, offset), 31).partition(b"\r\n\r\n")
                        http, _, payload = rest[:-4].partition(b"\r\n\r\n")
                        fields = _header(head)
                        digest = fields["warc-payload-digest"].removeprefix("sha256:")
                        kind = fields["warc-type"]
                        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged payload at byte {offset} of {name}")
                        size = int(_header(http)["content-length"])
                        rows.append((_page(fields["warc-record-id"]), size, digest, kind, _page(fields.get("warc-refers-to"))))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                )

    fields = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return archives.select("file").repartition(max(1, archives.count())).mapInArrow(read, fields)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages as archives, normalise them and read every record back; see :func:`read_archives`."""
    spark = pages.sparkSession
    streams = fresh_path(spark, "warc-streams")
    write_archives(pages, streams)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(streams).select("path")
    return read_archives(normalise_archives(files, fresh_path(spark, "warc")))
