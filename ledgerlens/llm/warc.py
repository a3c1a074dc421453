"""WARC archives: writing pages, and a reader that salvages damaged files.

``write_pages`` turns pages into records. Of pages with equal content the one with
the largest id is stored whole and the others refer to it. Spark's text writer puts
the records down, so they commit like any table and reach every file system.

``read_records`` reads plain and gzip archives. Each record must pass its checks:
the gzip member's checksum, the header, the length, the closing blank lines and the
payload digest. After a failed check the reader looks for the next version line or
gzip member that passes them, goes on from there, and reports the bytes between as a
gap, so one damaged record costs no other.

Defined results: NULL content is an empty payload. Rows that share the largest id
and the content are each stored whole. A revisit's payload length and digest come
from its header. An empty file gives no rows, a file without any record one gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.bloom import may_be_in
from ledgerlens.llm.storage import stored

VERSION = re.compile(rb"WARC/\d\.\d\r\n")
#: The beginnings of a record: a version line or a gzip member.
START = re.compile(rb"WARC/\d\.\d\r\n|\x1f\x8b\x08")
ID = "urn:page:"
#: Two megabytes of marks for contents that several pages have, enough for a few million of them.
COPIED_BLOCKS = 1 << 18
RECORD = ("path string, offset long, length long, gap string, record_type string, record_id string, "
          "target_uri string, refers_to string, payload_bytes long, payload_digest string")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: every five hex digits are four base32 digits."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", content: str = "html",
                least_bytes: int = 0, records_per_file: int = 5000) -> None:
    """Write one record for each page into new archives in ``folder``.

    Pages whose content has at least ``least_bytes`` bytes and is equal to that of
    a page with a larger id become revisits of it. ``records_per_file`` keeps
    archives small enough to be read whole.
    """
    payload = F.coalesce(F.col(content), F.lit(""))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), payload.alias("payload"),
                        F.octet_length(payload).alias("bytes"), base32_sha1(payload.cast("binary")).alias("digest"),
                        F.xxhash64(payload).alias("mark"))  # cheaper than the digest, which the filter would compute again
    first = stored(rows.where(F.col("bytes") >= least_bytes).groupBy("digest", "bytes", "mark").agg(
        F.max("id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "copies")
    # Only pages with copies (and a few others, which the marks can't tell apart) are shuffled to meet their original.
    marked = may_be_in(["mark"], first, ["mark"], COPIED_BLOCKS)
    rows = (rows.where(marked).join(first, ["digest", "bytes", "mark"], "left")
            .unionByName(rows.where(~marked).withColumn("original", F.lit(None).cast(first.schema["original"].dataType))))
    revisit = F.coalesce(F.col("id") < F.col("original"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{ID}"), F.col("id").cast("string"), F.lit(">")),
        F.date_format(F.current_timestamp(), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit(
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
            f"WARC-Refers-To: <{ID}"), F.col("original").cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    (rows.select(F.concat(header, F.lit("\r\n\r\n"), block).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).text(folder))


def _record(data: bytes, at: int) -> tuple[dict, int] | str:
    """The record at ``at`` and where it ends, or which check it fails."""
    head_end = data.find(b"\r\n\r\n", at) if VERSION.match(data, at) else -1
    if head_end < 0:
        return "header"
    fields = {}
    for line in data[at:head_end].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            return "header"
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not fields.get("content-length", "").isdecimal() or "warc-type" not in fields:
        return "header"
    start, end = head_end + 4, head_end + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return "length"
    payload_at, size = start, end - start
    if fields.get("content-type", "").startswith("application/http"):
        http_end = data.find(b"\r\n\r\n", start, end)
        payload_at = http_end + 4 if http_end >= 0 else end
        size = end - payload_at
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "revisit":
        stated = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", data[start:payload_at])
        size = int(stated[1]) if stated else size
    else:
        actual = base64.b32encode(hashlib.sha1(memoryview(data)[payload_at:end]).digest()).decode()
        if digest and fields["warc-payload-digest"].startswith("sha1:") and digest != actual:
            return "digest"
        digest = actual
    strip = lambda name: fields[name].strip("<>") if name in fields else None
    return {"record_type": fields["warc-type"], "record_id": strip("warc-record-id"),
            "target_uri": strip("warc-target-uri"), "refers_to": strip("warc-refers-to"),
            "payload_bytes": size, "payload_digest": digest}, end + 4


def _member(data: bytes, at: int) -> tuple[bytes, int] | str:
    """The content of the gzip member at ``at`` and where it ends, or that it is damaged."""
    unpack = zlib.decompressobj(31)
    parts, end = [], at
    try:
        while not unpack.eof and end < len(data):
            parts.append(unpack.decompress(data[end:end + 65536]))
            end += 65536
    except zlib.error:
        return "gzip"
    if not unpack.eof:
        return "gzip"
    return b"".join(parts), min(end, len(data)) - len(unpack.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """Every record that passes its checks, and the gaps between, in the file's order."""
    at, gap_from, why = 0, None, ""
    while at < len(data):
        found, end = [], at
        if data.startswith(b"\x1f\x8b\x08", at):
            member = _member(data, at)
            if isinstance(member, str):
                problem = member
            else:
                inner, end = member
                found = [r for r in salvage(inner)]
                problem = next((r["gap"] for r in found if r["gap"]), "")
                found = [r for r in found if not r["gap"]]
                if problem and found:  # the member is sound but part of its content is not
                    yield {"offset": at, "length": end - at, "gap": problem}
                    problem = ""
                elif not problem and not found:  # an empty member
                    at = end
                    continue
        else:
            result = _record(data, at)
            problem = result if isinstance(result, str) else ""
            if not problem:
                found, end = [result[0]], result[1]
        if problem:
            gap_from, why = (at, problem) if gap_from is None else (gap_from, why)
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap_from is not None:
            yield {"offset": gap_from, "length": at - gap_from, "gap": why}
            gap_from = None
        for record in found:
            yield record | {"offset": at, "length": end - at, "gap": None}
        at = end
    if gap_from is not None:
        yield {"offset": gap_from, "length": len(data) - gap_from, "gap": why}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records and gaps of all archives under ``path``.

    ``gap`` names the failed check of a quarantined stretch of bytes and is NULL for
    records. ``offset`` and ``length`` are in bytes of the file.
    """
    names = [part.split()[0] for part in RECORD.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows = pd.DataFrame(list(salvage(bytes(content))), columns=names[1:])
                rows.insert(0, "path", file)
                yield rows.astype({"payload_bytes": "Int64"})

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(run, RECORD)
