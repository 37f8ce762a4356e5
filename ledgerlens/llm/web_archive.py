"""Web captures in WARC archives: write pages as request, response and metadata records, and put captures together again.

The records of one visit point at each other through ``WARC-Concurrent-To``.
Archives are written and read as text whose separator is the end of a record,
so Spark streams them record by record and no archive has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.shared import sized_side, table
from ledgerlens.session import run_scoped_path

END = "\r\n\r\n"
#: What stands between the text of one record and that of the next.
BETWEEN = END + "WARC/1."
RECORD = "header map<string,string>, payload binary, whole boolean"
CAPTURED = ("response", "revisit", "resource")
#: Payloads from this many bytes on are stored once.
LEAST_REVISIT = 1000


def _record(kind: Column | str, record_id: Column, block: Column, **fields: Column | str) -> Column:
    """Text of a record without its end; fields that are null are left out."""
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id} | {k.replace("_", "-"): v for k, v in fields.items()}
    lines = [F.concat(F.lit(f"{name}: "), v if isinstance(v, Column) else F.lit(v), F.lit("\r\n")) for name, v in named.items()]
    return F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(x, F.lit("")) for x in lines),
                    F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END), block)


def _identifier(part: str, page: Column) -> Column:
    """The same record id for the same page on every run."""
    digest = F.md5(F.concat_ws(" ", F.lit(part), F.to_json(page), "digest"))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def write_archive(pages: DataFrame, path: str, least_revisit: int = LEAST_REVISIT) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped archives into the new folder ``path``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the largest ``page_id`` is stored whole; the others revisit it. A null
    ``html`` is an empty payload. Addresses that are null are left out of the
    header; the metadata record keeps ``page_id`` and ``url`` as they were.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    first = (rows.where(F.octet_length("html") >= least_revisit).groupBy("digest")
             .agg(F.max(F.struct("page_id", "url")).alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages"))
    rows = rows.join(sized_side(first), "digest", "left")

    own = F.struct("page_id", "url")
    name = _identifier("response", own)
    kept = _identifier("response", F.col("first"))
    again = F.col("first").isNotNull() & (F.to_json("first") != F.to_json(own))
    address = {"WARC_Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
               "WARC_Target_URI": F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")}
    host, place = (F.coalesce(F.regexp_extract(address["WARC_Target_URI"], f"^[A-Za-z]+://([^/?#]*)([^#]*)", n), F.lit("")) for n in (1, 2))
    request = F.concat(F.lit("GET "), F.when(place.startswith("/"), place).otherwise(F.concat(F.lit("/"), place)), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(END))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      F.octet_length("html").cast("string"), F.lit(END), F.when(again, "").otherwise(F.col("html")))
    records = F.array(
        _record("request", _identifier("request", own), request,
                **address, WARC_Concurrent_To=name, Content_Type="application/http; msgtype=request"),
        _record(F.when(again, "revisit").otherwise("response"), name, answer,
                **address, WARC_Payload_Digest=F.concat(F.lit("sha1:"), "digest"), WARC_Refers_To=F.when(again, kept),
                WARC_Profile=F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), Content_Type="application/http; msgtype=response"),
        _record("metadata", _identifier("metadata", own), F.to_json(own),
                **address, WARC_Concurrent_To=name, Content_Type="application/json"))
    rows.select(F.explode(records)).write.option("lineSep", END).option("compression", "gzip").text(path)


class _Record:
    """One record, possibly still without the end of its block."""

    def __init__(self, text: bytes):
        head, _, block = text.partition(END.encode())
        self.header, self.parts = {}, [block]
        for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
            name, _, value = line.partition(":")
            self.header.setdefault(name.strip().lower(), value.strip())
        length = self.header.get("content-length", "")
        self.length = int(length) if length.isdecimal() else len(block)
        self.missing = self.length - len(block)

    def extend(self, text: bytes) -> None:
        self.parts += [BETWEEN.encode(), text]
        self.missing -= len(BETWEEN) + len(text)

    def row(self) -> tuple[list, bytes, bool]:
        block = b"".join(self.parts)[:self.length]
        if "http" in self.header.get("content-type", "") and self.header.get("warc-type") != "request":
            block = block.partition(END.encode())[2]
        return list(self.header.items()), block, self.missing <= 0


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse texts between separators; a block that holds a separator itself is put together again."""
    def rows(found: list[_Record]) -> pa.RecordBatch:
        header, payload, whole = zip(*(r.row() for r in found)) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(header, pa.map_(pa.string(), pa.string())), pa.array(payload, pa.binary()),
                                           pa.array(whole, pa.bool_())], ["header", "payload", "whole"])

    file, last = None, None
    for batch in batches:
        found = []
        for text, name in zip(batch["value"], batch["file"]):
            text, name = text.as_py(), name.as_py()
            if last and name == file and last.missing > 0:
                last.extend(text)
                continue
            if last:
                found.append(last)
            file, last = name, _Record(text) if text.strip() else None
        yield rows(found)
    yield rows([last] if last else [])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``: ``record_id``, ``kind``, ``concurrent_to``, ``refers_to``, ``uri``, ``date``, ``header``, ``payload``, ``whole``.

    ``payload`` is the block, without the HTTP header for responses.
    ``whole`` is false where an archive ends before the record does. Archives
    should be gzipped: Spark reads parts of plain files on their own, and a
    page that quotes a WARC record can then be cut at such a border.
    """
    lines = spark.read.text(path, lineSep=BETWEEN).select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"))
    field = F.col("header").getItem
    return lines.mapInArrow(_records, RECORD).select(
        field("warc-record-id").alias("record_id"), field("warc-type").alias("kind"), field("warc-concurrent-to").alias("concurrent_to"),
        field("warc-refers-to").alias("refers_to"), field("warc-target-uri").alias("uri"), field("warc-date").alias("date"), "header", "payload", "whole")


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: its record's columns, with ``requests`` and ``metadata``, arrays of ``(record_id, payload)``.

    The records of a visit name its first record in ``concurrent_to``, whether
    that is the response or the request. A record id that occurs again, as in
    archives that were delivered twice, counts once. Requests and metadata
    whose capture isn't there make a row of their own, with null in the
    columns of the capture.
    """
    visit = records.where("record_id is not null").withColumn("visit", F.coalesce("concurrent_to", "record_id"))
    captured = visit.where(F.col("kind").isin(*CAPTURED)).drop("header").repartition("visit").dropDuplicates(["visit", "record_id"])

    def gathered(kind: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("kind") == kind, F.struct("record_id", "payload")))).alias(f"{kind}s" if kind == "request" else kind)
    beside = visit.where(F.col("kind").isin("request", "metadata")).groupBy("visit").agg(gathered("request"), gathered("metadata"))
    return captured.join(beside, "visit", "full").drop("visit", "concurrent_to")


def page_payloads(records: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` per page in archives that ``write_archive`` made.

    Size and digest are those of the full payload, for revisits taken from the
    response that they refer to, whose ``page_id`` is in ``refers_to``.
    """
    sized = records.withColumns({"bytes": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    narrow = sized.withColumn("payload", F.when(F.col("kind") == "metadata", F.col("payload")))
    page = F.get_json_object(F.element_at("metadata", 1)["payload"].cast("string"), "$.page_id").cast("long")
    captures = assemble(narrow).select("record_id", "kind", "refers_to", "bytes", "digest", page.alias("page_id")).checkpoint()
    whole = captures.where("kind = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("first"), F.col("bytes").alias("all_bytes"), F.col("digest").alias("all_digest"))
    return captures.join(whole, "refers_to", "left").select(
        "page_id", F.coalesce("all_bytes", "bytes").alias("payload_bytes"), F.coalesce("all_digest", "digest").alias("payload_digest"),
        F.col("kind").alias("record_type"), F.col("first").alias("refers_to"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all pages as web archives in the shared folder and list what the archives hold for each page."""
    path = run_scoped_path(spark, "web_archive")
    write_archive(table(spark, tables_dir, "pages"), path)
    return page_payloads(read_records(spark, path))
