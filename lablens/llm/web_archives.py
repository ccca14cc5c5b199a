"""Write web pages as WARC archives and read archives back safely.

Pages with the payload of another page become revisit records, which point to
it instead of repeating it. Reading must not trust the record mark alone,
because a payload may contain it: every place that looks like a record gives a
link to the place where that record would end, and only places that the links
reach from the start of the file are records.

An archive is read as text that is cut at record marks, so many tasks share a
large file, and compressed files (.warc.gz) are read like others. Only places and
lengths are compared between tasks; payloads stay where they were read, but for those that contain a mark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lablens.session import cut_lineage, reuse

LINE = "\r\n"
#: Payloads of fewer bytes are always written in full.
LEAST_SHARED_BYTES = 1000
#: Records in one archive file.
RECORDS_PER_FILE = 10_000
#: Payload bytes that a reading task hands on at once.
BATCH_BYTES = 1 << 24
#: Every record but the first of a file starts after a line break with this mark.
MARK = "WARC/1."
LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*([0-9]+)\r\n", re.IGNORECASE)
FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")
ID_PREFIX = "urn:page:"


def _fields(**fields: Column) -> Column:
    """Header lines of the fields that have a value; control characters can't break a line."""
    return F.concat_ws("", *(
        F.concat(F.lit(name.replace("_", "-") + ": "), F.regexp_replace(value.cast("string"), r"[\x00-\x1F]", " "), F.lit(LINE))
        for name, value in fields.items()))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> None:
    """Write one record per page to new uncompressed archive files at ``path``.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes the
    one with the largest id is the response, the others revisit it. A NULL
    payload is empty. Rows that repeat the largest id are all responses.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "length": F.octet_length("payload")})
    shared = reuse(
        rows.where(F.col("length") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
            F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1").select("digest", "response"),
        "shared-payloads")
    rows = rows.join(shared, "digest", "left")
    revisit = F.coalesce(~F.col("id").eqNullSafe(F.col("response")) & F.col("response").isNotNull(), F.lit(False))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}{LINE}"),
                    F.when(revisit, "").otherwise(F.col("payload")))
    head = _fields(
        WARC_Type=F.when(revisit, "revisit").otherwise("response"),
        WARC_Record_ID=F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        WARC_Date=F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        WARC_Target_URI=F.col("url"),
        WARC_Refers_To=F.when(revisit, F.concat(F.lit(f"<{ID_PREFIX}"), F.col("response").cast("string"), F.lit(">"))),
        WARC_Profile=F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
        X_Payload_Length=F.col("length"),
        Content_Type=F.lit("application/http; msgtype=response"),
        Content_Length=F.octet_length(http))
    record = F.concat(F.lit(f"WARC/1.1{LINE}"), head, F.lit(LINE), http)
    # A record ends with two line breaks, which is what the text writer puts after each row.
    rows.select(record.alias("value")).write.option("lineSep", LINE * 2).option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every mark: ``file``, ``block`` (where the task's range starts) and ``piece``."""
    return spark.read.option("lineSep", f"\n{MARK}").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("piece"))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes]]:
    """(file, block, number, piece): pieces with the mark they start with, numbered within their block."""
    before, number = None, 0
    for batch in batches:
        for file, block, piece in zip(*(column.to_pylist() for column in batch.columns)):
            number = number + 1 if before == (file, block) else 0
            before = file, block
            yield file, block, number, piece if block == number == 0 else MARK.encode() + piece


def record_links(spark: SparkSession, path: str) -> DataFrame:
    """Every place that looks like a record: ``file``, ``block``, ``number``, ``start`` and ``link``.

    ``link`` is where the next record would start, NULL where none can be. ``following``
    is the start of the next such place, or the end of the file.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for file, block, number, piece in _numbered(batches):
            head = piece.find(b"\r\n\r\n")
            length = LENGTH.search(piece, 0, head + 2) if head >= 0 and piece.startswith(MARK.encode()) else None
            rows.append({"file": file, "block": block, "number": number, "size": len(piece),
                         "length": head + 8 + int(length[1]) if length else None})
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("file", pa.string()), ("block", pa.int64()), ("number", pa.int64()), ("size", pa.int64()), ("length", pa.int64())])
    found = reuse(_pieces(spark, path).mapInArrow(scan, "file string, block long, number long, size long, length long"), "record-marks")
    # A line break stands between two pieces.
    order = Window.partitionBy("file").orderBy("block", "number")
    end = F.sum(F.col("size") + 1).over(order)
    return found.select("file", "block", "number", (end - F.col("size") - 1).alias("start"), (
        end - F.col("size") - 1 + F.col("length")).alias("link"), F.when(F.lead("size").over(order).isNull(), end - 1).otherwise(end).alias("following"))


def true_records(links: DataFrame) -> DataFrame:
    """The pieces with ``record``, the start of the record that they belong to, and whether it is ``whole``.

    Pieces whose links lead from one to the next form a run, so only the places where
    a link lands elsewhere are followed one by one. Doubling their links (a link of a link)
    marks all that can be reached from the start of a file in about log2(places) rounds.
    """
    order = Window.partitionBy("file").orderBy("start")
    ends = ~F.col("link").eqNullSafe(F.col("following"))
    placed = reuse(links.withColumn("run", F.coalesce(
        F.sum(ends.cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))), "record-runs")
    jumps = placed.groupBy("file", "run").agg(F.max(F.struct("start", "link"))["link"].alias("next"))
    landings = jumps.select("file", F.col("next").alias("start")).union(placed.select("file", F.lit(0).alias("start"))).distinct()
    state = cut_lineage(placed.join(landings, ["file", "start"]).join(jumps, ["file", "run"]).select(
        "file", "run", "start", "next", (F.col("start") == 0).alias("reached")))
    while not state.where("next is not null").isEmpty():
        hit = state.where("reached").select("file", F.col("next").alias("start"), F.lit(True).alias("hit")).distinct()
        further = state.select("file", F.col("start").alias("next"), F.col("next").alias("further"))
        state = cut_lineage(state.join(hit, ["file", "start"], "left").join(further, ["file", "next"], "left").select(
            "file", "run", "start", F.col("further").alias("next"), (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached")))
    first = state.where("reached").groupBy("file", "run").agg(F.min("start").alias("first"))
    known = placed.join(first, ["file", "run"], "left").withColumn("true", F.coalesce(F.col("start") >= F.col("first"), F.lit(False)))
    # The record that a piece belongs to, and whether that one ends where the next one or the file does.
    record = F.max(F.when(F.col("true"), F.struct("start", "link"))).over(order)
    later = F.min(F.when(F.col("true"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    file_end = F.max("following").over(Window.partitionBy("file"))
    return known.select("file", "block", "number", "start", record.alias("_record"), F.coalesce(later, file_end).alias("_next")).select(
        "file", "block", "number", "start", F.col("_record.start").alias("record"),
        F.coalesce(F.col("_record.link") == F.col("_next"), F.lit(False)).alias("whole"))


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """The records of all archives at ``path``, compressed or not.

    Columns: ``record_id``, ``record_type``, ``refers_to``, ``target_uri``,
    ``payload_digest`` and ``payload_length`` as the header states them, and
    ``payload`` (without HTTP header). An archive in which a record doesn't end where
    another one or the file does raises an error; without ``strict`` its records up to there are returned.
    """
    names = {"record_id": b"warc-record-id", "record_type": b"warc-type", "refers_to": b"warc-refers-to",
             "target_uri": b"warc-target-uri", "payload_digest": b"warc-payload-digest",
             "payload_length": b"x-payload-length"}

    def fields(content: bytes) -> dict | None:
        head = content.find(b"\r\n\r\n")
        length = LENGTH.search(content, 0, head + 2) if head >= 0 else None
        if not length:
            return None
        found, end = {k.lower(): v for k, v in FIELD.findall(content, 0, head)}, head + 4 + int(length[1])
        body = content.find(b"\r\n\r\n", head + 4, end)
        return {n: found[k].decode("utf-8", "replace") if k in found else None for n, k in names.items()} | {
            "payload": content[body + 4 if body >= 0 else head + 4:end]}

    def batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows:
            held.append(row)
            size += len(row["payload"])
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    place = pa.schema([("file", pa.string()), ("block", pa.int64()), ("number", pa.int64())])
    record = pa.schema([*((n, pa.string()) for n in names), ("payload", pa.binary())])
    ddl = ", ".join(f"{n} string" for n in names) + ", payload binary"

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every piece as if it were a record."""
        yield from batched((row | {"file": f, "block": b, "number": n} for f, b, n, piece in _numbered(batches) if (row := fields(piece))),
                           pa.schema([*place, *record]))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batched(({"file": f, "block": b, "number": n, "payload": piece} for f, b, n, piece in _numbered(batches)),
                           place.append(pa.field("payload", pa.binary())))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batched((fields(b"\n".join(parts)) for batch in batches for parts in batch.column(0).to_pylist()), record)

    places = reuse(true_records(record_links(spark, path)), "true-records")
    if strict and (broken := places.where("not whole").orderBy("file", "start").select("file", "record").first()):
        raise ValueError(f"{broken.file} is broken from byte {broken.record or 0} on")
    # Records that contain marks lie in several pieces; few do.
    several = places.groupBy("file", "record").agg(F.count("*").alias("pieces")).where("pieces > 1").drop("pieces")
    apart = reuse(places.join(several.withColumn("split", F.lit(True)), ["file", "record"], "left").where("split or not whole"), "split-records")
    key = ["file", "block", "number"]
    whole = _pieces(spark, path).mapInArrow(each, f"file string, block long, number long, {ddl}").join(
        apart.select(*key), key, "left_anti").drop(*key)
    if apart.isEmpty():
        return whole
    parts = _pieces(spark, path).mapInArrow(pieces, "file string, block long, number long, payload binary").join(
        apart.where("whole").select(*key, "record", "start"), key)
    texts = parts.groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("start", "payload"))).alias("parts"))
    return whole.union(texts.select(F.col("parts.payload")).mapInArrow(joined, ddl))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page, told from its record: id, size and digest of the full payload, type, response."""
    def page(column: str) -> Column:
        return F.regexp_extract(column, rf"{ID_PREFIX}(-?[0-9]+)", 1).try_cast("long")

    revisit = F.col("record_type") == "revisit"
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("payload_length").cast("long")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
