"""Web pages in WARC archives with an index of byte ranges, and reads of selected records by that index."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.scratch import stored
from orderflow.operators.common import broadcast_if_small
from orderflow.session import run_folder, ship_package

INDEX = ("page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
         "archive string, offset long, length long")
#: Payloads below this many bytes are always stored in full.
LEAST_SHARED = 1000


def write_archives(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z",
                   archive_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC records and return their index.

    ``folder`` is a path or URI on storage that all executors share.  Of
    pages with equal content of at least ``LEAST_SHARED`` bytes the one with
    the largest ``page_id`` is a response and the others revisit it.  The
    index (``INDEX``) gives each record's archive, offset, length, URL and
    digest.  Every task attempt writes archives of its own name, so those of
    a lost attempt are never in the index.

    Null html is an empty payload.  Rows repeated with one ``page_id`` have a
    record each; a page without an id is never referred to.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("payload_digest"))
    shared = rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("payload_digest").agg(
        F.count("*").alias("n"), F.max(F.struct("page_id", "url")).alias("first")).where("n > 1")
    shared = broadcast_if_small(stored(shared.where("first.page_id is not null").select(
        F.col("payload_digest").alias("_digest"), F.col("first.page_id").alias("refers_to"),
        F.col("first.url").alias("refers_to_url")), "shared"))
    known = rows.join(shared, F.col("payload_digest") == F.col("_digest"), "left").drop("_digest")
    other = F.col("refers_to").isNotNull() & ~F.col("refers_to").eqNullSafe(F.col("page_id"))
    # Ids go through pandas as text: a column with nulls would become floating point and lose digits.
    known = known.withColumn("refers_to", F.when(other, F.col("refers_to")).cast("string")).withColumn(
        "page_id", F.col("page_id").cast("string"))
    return stored(known.mapInPandas(lambda parts: _write(parts, folder, date, archive_bytes), INDEX), "index")


def _open(path: str):
    """File system and path for a URI such as ``hdfs://``, ``s3://`` or ``file:/``, or a plain path."""
    from pyarrow.fs import FileSystem
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{k}: {re.sub(r'[\r\n]+', ' ', v)}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _write(parts: Iterator[pd.DataFrame], folder: str, date: str, archive_bytes: int) -> Iterator[pd.DataFrame]:
    out, at, archive = None, 0, ""
    for part in parts:
        rows = []
        for page_id, url, html, digest, refers_to, refers_to_url in part[
                ["page_id", "url", "html", "payload_digest", "refers_to", "refers_to_url"]].astype(object).where(
                part.notna(), None).itertuples(index=False):
            if out is None or at >= archive_bytes:
                if out:
                    out.close()
                archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                system, path = _open(archive)
                system.create_dir(path.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(path, compression=None)
                at = out.write(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": _record_id(None), "WARC-Date": date,
                                        "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
            page_id, refers_to = (None if x is None else int(x) for x in (page_id, refers_to))
            payload = html.encode()
            block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            kind, profile = "response", None
            if refers_to is not None:
                kind, profile = "revisit", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            record = _record({
                "WARC-Type": kind, "WARC-Record-ID": _record_id(page_id), "WARC-Date": date, "WARC-Target-URI": url,
                "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(), "WARC-Profile": profile,
                "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
                "WARC-Refers-To-Target-URI": refers_to_url if refers_to is not None else None,
                "Content-Type": "application/http; msgtype=response"},
                block.encode() + (payload if kind == "response" else b""))
            out.write(record)
            rows.append((page_id, url, kind, refers_to, digest, len(payload), archive, at, len(record)))
            at += len(record)
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")], dtype=object)
    if out:
        out.close()


def read_records(index: DataFrame, gap: int = 1 << 16, most: int = 1 << 23) -> DataFrame:
    """The stored payloads of the response records in ``index``: ``page_id``, ``url`` and ``payload`` (binary).

    Records are sorted by archive and offset, and ranges less than ``gap``
    bytes apart are read together, up to ``most`` bytes at a time, so a
    selection costs few reads and an archive is split between tasks.
    """
    ship_package(index.sparkSession)
    wanted = index.where("record_type = 'response'").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "archive", "offset", "length")
    ordered = wanted.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    read = ordered.mapInPandas(lambda parts: _read(parts, gap, most), "page_id string, url string, payload binary")
    return read.withColumn("page_id", F.col("page_id").cast("long"))


def _read(parts: Iterator[pd.DataFrame], gap: int, most: int) -> Iterator[pd.DataFrame]:
    for part in parts:
        part = part.reset_index(drop=True)
        end = part["offset"] + part["length"]
        apart = (part["archive"] != part["archive"].shift()) | (part["offset"] - end.shift() > gap)
        far = (part["offset"] - part.groupby(apart.cumsum())["offset"].transform("min")) // most
        for _, run in part.groupby([apart.cumsum(), far]):
            system, path = _open(run["archive"].iloc[0])
            start = int(run["offset"].iloc[0])
            with system.open_input_file(path) as file:
                data = file.read_at(int(run["offset"].iloc[-1] + run["length"].iloc[-1]) - start, start)
            payloads = []
            for offset, length in zip(run["offset"] - start, run["length"]):
                block = zlib.decompress(data[offset:offset + length], wbits=31).partition(b"\r\n\r\n")[2]
                payloads.append(block.partition(b"\r\n\r\n")[2][:-4])
            yield run[["page_id", "url"]].assign(payload=payloads)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole ``pages`` table, read the archives back, and describe each page by what they hold.

    Size and digest are those of the payload read, for a revisit of the response it refers to.
    """
    index = write_archives(spark.read.parquet(f"{root}/pages.parquet"), run_folder(spark, "warc"))
    read = stored(read_records(index).select(
        F.col("page_id").alias("_page"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest")).dropDuplicates(["_page", "payload_digest"]), "read")
    holder = F.coalesce("refers_to", "page_id")
    found = index.select("page_id", "record_type", "refers_to", F.col("payload_digest").alias("_digest")).join(
        read, holder.eqNullSafe(F.col("_page")) & (F.col("_digest") == F.col("payload_digest")), "left")
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
