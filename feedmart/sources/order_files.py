"""Delivered order CSV files: declared schema, exact header check, line positions.

Files are read as text, once for per-split statistics and once for the lines, with no
shuffle of the lines:

- What is known per split or file is broadcast to the lines, so they stay where they were read.
- A line's position in its file is recovered across file splits. Within a split, rows keep
  file order and ``monotonically_increasing_id`` grows by one per row. Ordering a file's splits
  by ``_metadata.file_block_start`` and adding up the row counts of the earlier splits gives
  every line its exact index. The split table has one row per split, not per line.
- A quoted field may hold line breaks. A line with an odd number of quotes opens or closes such a
  field, so whether a line goes on with the record before it follows from the number of odd lines
  before it: counted within each split, and added up over the earlier splits of its file. Only the
  lines of such records are brought together. ``line_no`` then counts records. Quotes belong in
  quoted fields only; a file that leaves a quote open is rejected (``quotes``).
- Lines end at a newline. A carriage return before it belongs to the line end if every line of the
  file has one. Otherwise one in the header makes it a wrong header, and one at the end of a
  record is taken off.
- The text reader drops nothing but a UTF-8 byte-order mark. A file's bytes are then not all
  accounted for by its lines plus one newline each, its raw header is not the expected text, and
  the file is rejected whole.
- Compressed files (``.gz``, ``.bz2`` and the like) report their compressed size, so the byte
  accounting cannot apply to them; their header is checked on the decoded text alone, where a
  byte-order mark cannot be seen.
- Accepted data lines are parsed with ``from_csv`` against the declared schema: quotes doubled
  inside quoted fields, spaces kept, an empty unquoted field is null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.operators.quality import header_report
from feedmart.schemas import EXPECTED_ORDER_HEADER, ORDER_COLUMNS, ORDER_CSV_DDL

CSV_READ_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "nullValue": "", "mode": "PERMISSIVE"}
# File name endings of the compression codecs Spark decodes on read.
COMPRESSED_SUFFIXES = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst", ".xz")


@dataclass
class OrderFileScan:
    """The accepted lines (file_id, line_no and the seven renamed columns) and one row per
    file with its header verdict (file_id, file_name, header, ok, reason)."""
    lines: DataFrame
    files: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return self.files.where(~F.col("ok"))


def _text_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    text = spark.read.option("lineSep", "\n").text(paths)
    return text.select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("size"),
        F.monotonically_increasing_id().alias("row_id")).withColumn("odd", F.regexp_count("value", F.lit('"')) % 2)


def _positions(lines: DataFrame) -> DataFrame:
    """Per split: the index of its first line within the file and its byte count."""
    splits = lines.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row"),
        F.sum(F.octet_length("value")).alias("bytes"), F.max("size").alias("size"), F.sum("odd").alias("n_odd"),
        F.count_if(F.col("value").endswith("\r")).alias("returns"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))


def _joined_records(lines: DataFrame) -> DataFrame:
    """Records of files whose quoted fields hold line breaks: path, file_name, index (of the record) and value.

    ``lines`` are all lines of these files with their split (``block``), place in it (``row_id``) and index.
    """
    earlier = Window.partitionBy("path", "block").orderBy("row_id")
    # Were the split to start outside a quoted field, the line would go on with a record if ``inner`` is 1.
    marked = lines.withColumn("inner", (F.sum("odd").over(earlier) - F.col("odd")) % 2)
    marked = marked.withColumn("n_inner", F.sum("inner").over(earlier)).withColumn("nth", F.row_number().over(earlier))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = marked.groupBy("path", "block").agg(F.count("*").alias("n"), F.sum("odd").alias("n_odd"), F.sum("inner").alias("n_inner"))
    splits = splits.withColumn("open", F.coalesce(F.sum("n_odd").over(before), F.lit(0)) % 2)
    going_on = F.when(F.col("open") == 1, F.col("n") - F.col("n_inner")).otherwise(F.col("n_inner"))
    splits = splits.withColumn("going_on", going_on).select(
        "path", "block", "open", F.coalesce(F.sum("going_on").over(before), F.lit(0)).alias("skipped"))
    placed = marked.join(F.broadcast(splits), ["path", "block"]).select(
        "path", "file_name", "value", "index", "odd", ((F.col("inner") + F.col("open")) % 2).alias("inner"),
        (F.col("index") - F.col("skipped") - F.when(F.col("open") == 1, F.col("nth") - F.col("n_inner"))
         .otherwise(F.col("n_inner"))).alias("record"))
    whole = (F.col("inner") == 0) & (F.col("odd") == 0)
    parts = F.array_sort(F.collect_list(F.struct("index", "value")))
    folded = placed.where(~whole).groupBy("path", "file_name", "record").agg(
        F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("value"))
    return placed.where(whole).select("path", "file_name", F.col("record").alias("index"), "value").unionByName(
        folded.withColumnRenamed("record", "index"))


def scan_order_files(spark: SparkSession, paths: list[str] | str, catalog: DataFrame | None = None,
                     expected: str = EXPECTED_ORDER_HEADER) -> OrderFileScan:
    """Read order CSV deliveries. ``catalog`` (file_id, file_name) gives each file its id."""
    lines = _text_lines(spark, paths)
    # The tables of splits and of files are small and used several times, so each is worked out once, here.
    splits = _positions(lines).localCheckpoint()
    numbered = lines.join(F.broadcast(splits.select("path", "block", "first_row", "offset")), ["path", "block"]).select(
        "path", "block", "row_id", "file_name", "value", "odd", (F.col("offset") + F.col("row_id") - F.col("first_row")).alias("index"))

    unaccounted = F.max("size") - F.sum("bytes") - F.sum("n")
    per_file = splits.groupBy("path").agg(
        unaccounted.alias("unaccounted"), F.sum("n_odd").alias("n_odd"),
        (F.sum("returns") == F.sum("n") - F.when(unaccounted == -1, 1).otherwise(0)).alias("returns"))
    first_lines = numbered.where(F.col("index") == 0).select("path", "file_name", F.col("value").alias("first_line"))
    files = first_lines.join(F.broadcast(per_file), "path").withColumn(
        "first_line", F.when(F.col("returns"), F.regexp_replace("first_line", "\r$", "")).otherwise(F.col("first_line")))
    # A dropped three-byte BOM leaves 2 or 3 bytes unaccounted; put it back so the verdict
    # and the reported header show the raw first line.
    raw_header = F.when(F.col("unaccounted").isin(2, 3), F.concat(F.lit("﻿"), F.col("first_line"))).otherwise(
        F.col("first_line"))
    compressed = F.lower("file_name").rlike("(" + "|".join("\\" + x for x in COMPRESSED_SUFFIXES) + ")$")
    files = files.withColumn("header", raw_header).withColumn(
        "clean", F.col("unaccounted").isin(0, -1) | compressed)
    if catalog is not None:
        files = files.join(F.broadcast(catalog.select("file_id", "file_name")), "file_name", "left")
    else:
        files = files.withColumn("file_id", F.lit(None).cast("long"))
    verdict = header_report(files.select(F.col("path").alias("file_id"), "header"), expected).select(
        F.col("file_id").alias("path"), "ok", "reason")
    closed = F.col("n_odd") % 2 == 0
    files = files.join(F.broadcast(verdict), "path").select(
        "path", "file_id", "file_name", "header", "n_odd", (F.col("ok") & F.col("clean") & closed).alias("ok"),
        F.when(F.col("ok") & ~F.col("clean"), F.lit("names")).when(F.col("ok") & ~closed, F.lit("quotes"))
        .otherwise(F.col("reason")).alias("reason")).localCheckpoint()

    accepted = files.where("ok").select("path", "file_id", "n_odd")
    plain = numbered.join(F.broadcast(accepted.where("n_odd = 0")), "path").select("file_id", "index", "value")
    folded = _joined_records(numbered.join(F.broadcast(accepted.where("n_odd > 0").select("path")), "path", "left_semi"))
    folded = folded.join(F.broadcast(accepted.select("path", "file_id")), "path").select("file_id", "index", "value")
    data = plain.unionByName(folded).where(F.col("index") > 0)
    parsed = data.select("file_id", F.col("index").alias("line_no"),
                         F.from_csv(F.regexp_replace("value", "\r$", ""), ORDER_CSV_DDL, CSV_READ_OPTIONS).alias("_row"))
    out = parsed.select("file_id", "line_no", *[F.col("_row")[c].alias(c) for c in ORDER_COLUMNS])
    return OrderFileScan(lines=out, files=files.drop("path", "n_odd"))
