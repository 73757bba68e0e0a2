"""Writing web pages as WARC archives and reading the archives back in parallel.

The archives are written by Spark's text writer: one record per row, each closed by the two line
breaks that end a WARC record. Pages with a payload that a later page repeats become `revisit`
records without it.

A task that starts in the middle of an archive finds records by their first line, but a payload may
hold that line too. So every place where a record could start is only a candidate. Its length header
gives the place of its successor, and of all these links only the chain that begins at the start of
the file is true. Pointer jumping follows the chain in a logarithmic number of rounds, doubling the
links' reach each time; candidates that it does not reach are payload.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostar.llm.common import cut, if_small, table
from velostar.operators import shared_dir

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
#: What a revisit record has in common with the one it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Smaller payloads are always stored whole.
MIN_REVISIT_BYTES = 1000


def _line(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))


def _uri(text: Column) -> Column:
    """The text without the characters that would end a header line."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\r\n]+", "")


def archive_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES, captured: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """One WARC record per page as `value`, without the line breaks that close it.

    Of pages with equal payloads of at least `min_revisit_bytes`, that with the largest `page_id`
    keeps it and the others refer to that page. A NULL html is an empty payload; repeated rows each
    get a record; pages with a NULL id never refer and are never referred to.
    """
    payload = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    large = known.filter(F.col("page_id").isNotNull() & (F.col("bytes") >= min_revisit_bytes)).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("__least"))
    repeated = first.filter("__least < refers_to").drop("__least")
    revisits = cut(large.distinct().join(repeated, "digest").filter("page_id < refers_to"))
    marked = known.join(if_small(revisits), ["page_id", "digest"], "left")
    again = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"), _line("Content-Type", "text/html; charset=utf-8"), _line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n")
    )
    block = F.concat(http, F.when(again, "").otherwise(payload))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit(MAGIC),
        _line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _line("WARC-Record-ID", urn("page_id")),
        F.when(again, F.concat(_line("WARC-Refers-To", urn("refers_to")), _line("WARC-Profile", SAME_PAYLOAD))).otherwise(""),
        _line("WARC-Target-URI", _uri(F.col("url"))),
        _line("WARC-Date", captured),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _line("Content-Type", "application/http; msgtype=response"),
        _line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    return marked.select(F.concat(header, block).alias("value"))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write the pages as WARC files to the new folder `path`, one file per task."""
    archive_records(pages, min_revisit_bytes).write.option("lineSep", BREAK).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut after every occurrence of a record's first line, in parallel within files."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("seq")
    )


def candidate_links(pieces: DataFrame) -> DataFrame:
    """Per piece its place in the file (`at`), where the next piece starts (`end`) and, if it
    reads like a record, where its successor would start (`next`)."""
    head = F.substring_index("value", BREAK, 1)
    length = F.expr(r"try_cast(regexp_extract(head, '(?imd)^Content-Length: *([0-9]+)', 1) AS bigint)")
    sized = (
        pieces.withColumn("head", head)
        .withColumn("size", F.octet_length("value").cast("long") + len(MAGIC))
        .withColumn("record", F.octet_length("head") + 2 * len(BREAK) + length + len(MAGIC))
        .select("file", "split", "seq", "size", "record")
    )
    splits = sized.groupBy("file", "split").agg(F.sum("size").alias("__bytes"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", F.coalesce(F.sum("__bytes").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy("file", "split").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("__upto", F.sum("size").over(within)).join(starts, ["file", "split"])
    end = F.col("__start") + F.col("__upto")
    return placed.select("file", "seq", (end - F.col("size")).alias("at"), end.alias("end"), (end - F.col("size") + F.col("record")).alias("next"))


def reachable(links: DataFrame) -> DataFrame:
    """The (`file`, `at`) that the chain from the first record of each file reaches."""
    # The piece at 0 is what precedes the first record: nothing.
    state = cut(links.filter("at > 0").select("file", "at", "next", (F.col("at") == len(MAGIC)).alias("reached")))
    while True:
        further = state.select("file", F.col("at").alias("next"), F.col("next").alias("__next"))
        hit = state.filter("reached AND next IS NOT NULL").select("file", F.col("next").alias("at")).distinct().withColumn("__hit", F.lit(True))
        state = cut(
            state.join(further, ["file", "next"], "left")
            .join(hit, ["file", "at"], "left")
            .select("file", "at", F.col("__next").alias("next"), (F.col("reached") | F.coalesce("__hit", F.lit(False))).alias("reached"))
        )
        if state.filter("reached AND next IS NOT NULL").isEmpty():
            return state.filter("reached").select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in `path`: `page_id`, `url`, `record_type`, `refers_to`, `payload`
    (NULL for revisits), `payload_bytes` and `payload_digest` (of the payload as it was captured)."""
    links = cut(candidate_links(_pieces(spark, path)))
    chain = reachable(links).withColumn("__true", F.lit(True))
    known = links.filter("at > 0").join(chain, ["file", "at"], "left")
    # A record whose payload holds the first line of a record lies in several pieces.
    broken = known.filter("__true IS NULL OR end != next").withColumn(
        "record", F.last(F.when(F.col("__true"), F.col("at")), ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    )
    broken = cut(broken.select("seq", "at", "record"))
    pieces = _pieces(spark, path)
    if broken.isEmpty():
        return _parsed(pieces.filter("value != ''").select("value"))
    parts = if_small(broken)
    whole = pieces.join(parts, "seq", "left_anti").filter("value != ''").select("value")
    rejoined = (
        pieces.join(parts, "seq")
        .groupBy("file", "record")
        .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
        .select(F.array_join("parts.value", MAGIC).alias("value"))
    )
    return _parsed(whole.unionByName(rejoined))


def _parsed(records: DataFrame) -> DataFrame:
    """The fields of records given from their second line on."""
    head = F.substring_index("value", BREAK, 1)
    rest = F.expr(f"substring(value, length(head) + {len(BREAK) + 1}, length(value) - length(head) - {2 * len(BREAK)})")
    http = F.substring_index("rest", BREAK, 1)
    field = lambda of, name: F.regexp_extract(of, rf"(?imd)^{name}: *([^\r\n]*)", 1)
    page = lambda name: F.expr("try_cast(" + f"regexp_extract(head, '(?imd)^{name}: *<urn:page:([^>]*)>', 1)" + " AS bigint)")
    body = F.expr(f"substring(rest, length(http) + {len(BREAK) + 1})")
    parsed = records.withColumn("head", head).withColumn("rest", rest).withColumn("http", http).withColumn("body", body)
    again = field("head", "WARC-Type") == "revisit"
    return parsed.select(
        page("WARC-Record-ID").alias("page_id"),
        field("head", "WARC-Target-URI").alias("url"),
        field("head", "WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        F.when(~again, F.col("body")).alias("payload"),
        F.when(again, field("http", "Content-Length").cast("long")).otherwise(F.octet_length("body")).cast("long").alias("payload_bytes"),
        F.when(again, F.regexp_replace(field("head", "WARC-Payload-Digest"), "^sha1:", "")).otherwise(F.sha1(F.col("body").cast("binary"))).alias("payload_digest"),
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to new archives in the shared folder, as they read back from there."""
    path = f"{shared_dir(spark)}/velostar-warc-{uuid.uuid4().hex}"
    write_archives(table(spark, source_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
