"""Writes web pages as WARC archives and reads archives back in parallel.

An archive is cut at every ``WARC/1.1`` line, wherever Spark splits the files. Such a line
may also stand inside a page, so each cut is only a candidate: it names the offset at
which its successor must start. Following these offsets from the start of the file leaves
the true records. Candidates that simply follow each other are joined into runs first, and
pointer jumping then needs only about log2(runs) steps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.llm.common import scratch_table
from shopseg.sources.storage import shared_dir

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS_PER_FILE = 50_000
#: Up to so many pieces of cut records are sent to all executors; more are joined by a shuffle.
BROADCAST_PIECES = 200_000
#: What tells the pieces between two cuts apart, the same in every scan of an archive.
_PIECE = ("file", "block", "order")


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32: 160 bits are four times eight letters of five bits."""
    digest = F.sha1(data)
    letters = []
    for part in range(4):
        bits = F.conv(F.substring(digest, part * 10 + 1, 10), 16, 10).cast("long")
        for place in range(7, -1, -1):
            letter = F.shiftright(bits, 5 * place).bitwiseAND(F.lit(31)).cast("int") + 1
            letters.append(F.substring(F.lit(BASE32), letter, F.lit(1)))
    return F.concat(*letters)


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Writes one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Of pages with equal content of at least ``least_bytes`` bytes, the one with the largest
    ``page_id`` is stored in full; the others are revisit records that refer to it. NULL
    html is an empty page, a NULL url or id is left out of the header.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
        sha1_base32(body).alias("digest"), F.octet_length(body).alias("bytes"),
    )
    repeats = rows.where(F.col("bytes") >= least_bytes).groupBy(F.col("digest").alias("r_digest")).agg(
        F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies")
    )
    repeats = scratch_table(repeats.where("copies > 1").drop("copies"), "repeated-pages")
    rows = rows.join(repeats, F.col("digest") == F.col("r_digest"), "left")
    revisit = F.coalesce(F.col("page_id") < F.col("original"), F.lit(False))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    content = F.concat(F.lit(HTTP_HEAD + GAP), F.when(revisit, "").otherwise(F.col("html")))
    header = F.concat_ws(
        "\r\n",
        F.concat(F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("original"), F.lit(">"))),
        F.when(revisit, F.concat(F.lit("X-Payload-Length: "), "bytes")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(content)),
    )
    records = rows.select(F.concat(header, F.lit(GAP), content).alias("value"))
    records.write.option("lineSep", GAP).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _field(head: Column, name: str, pattern: str) -> Column:
    found = F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}:[ \t]*{pattern}", 1)
    return F.when(found != "", found)


def _parsed(record: Column) -> dict[str, Column]:
    """Fields of a record whose text starts right after its ``WARC/1.1`` line."""
    head = F.substring_index(record, GAP, 1)
    size = F.expr("try_cast(_length AS BIGINT)")
    content = F.substring(record.cast("binary"), F.octet_length(head) + 5, size.cast("int"))
    http = F.octet_length(F.substring_index(content.cast("string"), GAP, 1)) + 4
    return {
        "_length": _field(head, "Content-Length", r"(\d+)"),
        "_needs": F.octet_length(head) + 4 + size + 4,
        "record_type": _field(head, "WARC-Type", r"(\S+)"),
        "record_id": _field(head, "WARC-Record-ID", r"<([^>]*)>"),
        "url": _field(head, "WARC-Target-URI", r"([^\r\n]*)"),
        "refers_to": _field(head, "WARC-Refers-To", r"<([^>]*)>"),
        "stated_digest": _field(head, "WARC-Payload-Digest", r"sha1:(\S+)"),
        "stated_bytes": _field(head, "X-Payload-Length", r"(\d+)").cast("long"),
        "payload": F.substring(content, http + 1, F.greatest(F.octet_length(content) - http, F.lit(0))),
    }


def _cuts(spark: SparkSession, path: str) -> DataFrame:
    """The text after each ``WARC/1.1`` line with its file and place in reading order."""
    lines = spark.read.option("lineSep", MAGIC).text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("order"),
        "value",
        F.octet_length("value").cast("long").alias("size"),
    )


def _with_offsets(cuts: DataFrame) -> DataFrame:
    """Adds the offset in its file at which each candidate's ``WARC/1.1`` line starts."""
    before = Window.partitionBy("file").orderBy("block", "order").rowsBetween(Window.unboundedPreceding, -1)
    placed = cuts.withColumn("offset", F.sum(F.col("size") + len(MAGIC)).over(before) - len(MAGIC))
    return placed.where(F.col("offset").isNotNull())


def mark_reachable(candidates: DataFrame) -> DataFrame:
    """The candidates (``file``, ``offset``, ``successor``) with ``reachable``, which says
    whether they are on the chain from offset 0."""
    ordered = Window.partitionBy("file").orderBy("offset")
    joined = F.coalesce(F.lag("successor").over(ordered) == F.col("offset"), F.lit(False))
    runs = candidates.withColumn("_starts", F.when(joined, 0).otherwise(1)).withColumn("run", F.sum("_starts").over(ordered))
    runs = scratch_table(runs.drop("_starts"), "warc-candidates")
    ends = runs.groupBy("file", "run").agg(F.max_by("successor", "offset").alias("exit"))
    starts = runs.select("file", F.col("offset").alias("exit"), F.col("run").alias("to_run"))
    jumps = ends.join(starts, ["file", "exit"]).select("file", "run", "to_run", F.col("exit").alias("enter"))
    jumps = scratch_table(jumps, "warc-jumps")
    reached = runs.where("offset = 0").select("file", "run", F.col("offset").alias("enter"))
    while not jumps.isEmpty():
        onward = jumps.select("file", "run", F.col("to_run").alias("_to"), F.col("enter").alias("_enter"))
        new = reached.drop("enter").join(onward, ["file", "run"]).select("file", F.col("_to").alias("run"), F.col("_enter").alias("enter"))
        reached = scratch_table(reached.union(new).distinct(), "warc-reached")
        further = onward.select("file", F.col("run").alias("to_run"), F.col("_to").alias("_run"), "_enter")
        twice = jumps.select("file", "run", "to_run").join(further, ["file", "to_run"])
        jumps = scratch_table(twice.select("file", "run", F.col("_run").alias("to_run"), F.col("_enter").alias("enter")), "warc-jumps")
    marked = runs.join(reached, ["file", "run"], "left")
    return marked.withColumn("reachable", F.coalesce(F.col("offset") >= F.col("enter"), F.lit(False))).drop("run", "enter")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``: headers, payload size and digest.

    Digest and size are computed from the stored payload; a revisit record, which stores
    none, states those of the page it refers to. ``payload`` holds the content only where a
    page itself contains a ``WARC/1.1`` line, as that record had to be put together again.
    A record cut off by the end of its file is left out.
    """
    cuts = _cuts(spark, path)
    fields = _parsed(F.col("value"))
    parsed = cuts
    for name, column in fields.items():
        parsed = parsed.withColumn(name, column)
    whole = F.col("_needs") == F.col("size")
    parsed = parsed.withColumns({
        "whole": F.coalesce(whole, F.lit(False)),
        "payload_digest": F.when(whole, sha1_base32(F.col("payload"))),
        "payload_bytes": F.when(whole, F.octet_length("payload").cast("long")),
    }).drop("value", "_length", "payload")
    candidates = _with_offsets(parsed)
    candidates = candidates.withColumn("successor", F.col("offset") + len(MAGIC) + F.col("_needs")).drop("size", "_needs")
    marked = scratch_table(mark_reachable(candidates), "warc-records")
    records = marked.where("reachable")
    kept = [c for c in records.columns if c not in ("block", "order", "successor", "reachable", "whole", "payload_digest", "payload_bytes")]
    direct = records.where("whole").select(*kept, "payload_digest", "payload_bytes", F.lit(None).cast("binary").alias("payload"))
    broken = records.where("NOT whole").select(*kept)
    mended = broken.join(_mended_payloads(spark, path, marked), ["file", "offset"]).select(
        *kept, sha1_base32(F.col("payload")).alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes"), "payload"
    )
    found = direct.union(mended)
    revisit = F.col("record_type") == "revisit"
    return found.withColumns({
        "payload_digest": F.when(revisit, F.col("stated_digest")).otherwise(F.col("payload_digest")),
        "payload_bytes": F.when(revisit, F.col("stated_bytes")).otherwise(F.col("payload_bytes")),
    }).drop("stated_digest", "stated_bytes")


def _mended_payloads(spark: SparkSession, path: str, marked: DataFrame) -> DataFrame:
    """Contents (``file``, ``offset``, ``payload``) of the records that were cut inside.

    Which pieces belong together is worked out on the narrow candidates. Only those pieces are
    then taken from the archive, so the text of whole records is never moved.
    """
    cut_files = marked.where("reachable AND NOT whole").select("file").distinct()
    so_far = Window.partitionBy("file").orderBy("offset")
    owner = F.last(F.when(F.col("reachable"), F.struct(F.col("offset").alias("owner"), "whole")), ignorenulls=True).over(so_far)
    owned = marked.join(cut_files, "file", "left_semi").withColumn("o", owner).where("NOT o.whole")
    owned = scratch_table(owned.select(*_PIECE, F.col("offset").alias("at"), F.col("o.owner").alias("offset")), "warc-pieces")
    if owned.count() <= BROADCAST_PIECES:
        owned = F.broadcast(owned)
    pieces = _cuts(spark, path).join(owned, list(_PIECE)).groupBy("file", "offset").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("p"))
    record = pieces.withColumn("value", F.array_join(F.transform("p", lambda x: x["value"]), MAGIC)).drop("p")
    for name, column in _parsed(F.col("value")).items():
        if name in ("_length", "_needs", "payload"):
            record = record.withColumn(name, column)
    return record.where(F.col("_needs") <= F.octet_length("value")).select("file", "offset", "payload")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archives all pages in a new folder and lists the records read back from it."""
    spark = pages.sparkSession
    path = f"{shared_dir(spark)}/text/archive-{uuid.uuid4().hex}"
    write_archive(pages, path)
    number = r"urn:page:(-?\d+)"
    return read_archive(spark, path).select(
        F.expr(f"try_cast(regexp_extract(record_id, r'{number}', 1) AS BIGINT)").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.expr(f"try_cast(regexp_extract(refers_to, r'{number}', 1) AS BIGINT)").alias("refers_to"),
        "url",
    )
