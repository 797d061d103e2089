"""Rebuild conversations from messages that quote each other.

Leading ``>`` marks give each line its quote level. What a message quotes at level 1 is matched as
one passage to the latest earlier message of the thread that wrote exactly that itself. Only a
passage that nobody wrote as a whole is matched line by line, to the message with most of its
lines. Where level 1 is blank or unknown, the next deeper level with a known message counts.
Following the replies up gives each conversation's first message and every message's place below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.session import work_area

MARKS = r"^(?:[ \t]*>)+[ \t]?"


def quoted_lines(text: Column | str) -> Column:
    """The lines of a text as an array of (level, line), quote marks removed; null is one empty line."""
    marked = F.transform(F.split(F.coalesce(text, F.lit("")), r"\r\n|\n|\r", -1), lambda line: F.struct(
        line.alias("whole"), F.when(line.contains(">"), F.regexp_extract(line, MARKS, 0)).otherwise("").alias("marks")))
    return F.transform(marked, lambda x: F.struct(
        (F.length(x["marks"]) - F.length(F.replace(x["marks"], F.lit(">")))).alias("level"),
        x["whole"].substr(F.length(x["marks"]) + 1, F.length(x["whole"])).alias("line")))


def _own_text(lines: Column) -> Column:
    own = F.transform(F.filter(lines, lambda x: x["level"] == 0), lambda x: x["line"])
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def _line_hash(line: Column) -> Column:
    """A line's hash, whatever its case and spacing; blank lines have none."""
    plain = F.trim(F.regexp_replace(F.lower(line), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain, F.length(plain)))


def _hashes(lines: Column, level: int | Column) -> Column:
    at_level = F.filter(lines, lambda x: x["level"] == level)
    return F.filter(F.transform(at_level, lambda x: _line_hash(x["line"])), lambda h: h.isNotNull())


def _quotes(lines: Column) -> Column:
    """What a message quotes, as an array of (level, hashes of its lines)."""
    levels = F.array_distinct(F.transform(F.filter(lines, lambda x: x["level"] > 0), lambda x: x["level"]))
    passages = F.transform(levels, lambda n: F.struct(n.alias("level"), _hashes(lines, n).alias("lines")))
    return F.filter(passages, lambda p: F.size(p["lines"]) > 0)


def _whole_passages(rows: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per message the nearest level whose passage an earlier message wrote, and the latest such writer."""
    wrote = rows.where(F.size("wrote") > 0).select(
        "thread", F.xxhash64("wrote").alias("passage"), "turn", F.lit(True).alias("own"), "id", F.lit(0).alias("level"))
    both = wrote.unionByName(quotes.select(
        "thread", F.xxhash64("lines").alias("passage"), "turn", F.lit(False).alias("own"), "id", "level"))
    # Within a turn quotes sort before own texts, so they meet only earlier turns.
    so_far = Window.partitionBy("thread", "passage").orderBy("turn", "own", "id").rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn("writer", F.last(F.when(F.col("own"), F.col("id")), ignorenulls=True).over(so_far))
            .where("not own and writer is not null").groupBy("id").agg(F.min(F.struct("level", "writer")).alias("w"))
            .select("id", "w.*"))


def _partial_passages(rows: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per message the nearest level with a known line, and the earlier message with most of that level's lines."""
    wrote = rows.select("thread", F.col("turn").alias("written"), F.col("id").alias("writer"),
                        F.explode(F.array_distinct("wrote")).alias("line"))
    shared = (quotes.select("id", "thread", "turn", "level", F.explode(F.array_distinct("lines")).alias("line"))
              .join(wrote, ["thread", "line"]).where("written < turn")
              .groupBy("id", "level", "written", "writer").agg(F.count("*").alias("n")))
    return (shared.groupBy("id").agg(F.max(F.struct((-F.col("level")).alias("near"), "n", "written", "writer")).alias("w"))
            .select("id", (-F.col("w.near")).alias("level"), "w.writer"))


def build_conversations(messages: DataFrame, id_col: str, thread_col: str, order_col: str, role_col: str,
                        text_col: str) -> DataFrame:
    """Messages without their quotes, in reply order.

    Returns per distinct id: ``conversation_id`` (the id of its first message), ``depth`` (replies
    between the two), ``reply_to`` (null for a first message), the id, the role and the text.
    Sorting by conversation_id, depth and id puts every message after the one it answers. Only an
    earlier message of the same thread can be replied to; equally well quoted ones give way to the
    latest. Messages without quotes, or whose quotes match nothing, start conversations, and so do
    those with a null thread or order. Of rows that repeat an id the first by order, role and text
    counts; rows with a null id are left out, and a null text is empty.
    """
    spark = messages.sparkSession
    root = work_area(spark, "conversations")
    first = F.min(F.struct(F.col(order_col).alias("turn"), F.col(role_col).alias("role"),
                           F.coalesce(text_col, F.lit("")).alias("text"), F.col(thread_col).alias("thread")))
    parsed = (messages.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(first.alias("m"))
              .select("id", "m.*").withColumn("lines", quoted_lines("text")))
    # Texts are parsed once; the linking below reads only ids and hashes.
    lines = F.col("lines")
    parsed.select("id", "thread", "turn", "role", _own_text(lines).alias("text"), _hashes(lines, 0).alias("wrote"),
                  _quotes(lines).alias("quoted")).write.parquet(f"{root}/messages")
    rows = spark.read.parquet(f"{root}/messages")
    placed = rows.where("thread is not null and turn is not null")
    quotes = placed.select("id", "thread", "turn", F.explode("quoted").alias("q")).select("id", "thread", "turn", "q.*")
    _whole_passages(placed, quotes).write.parquet(f"{root}/whole")
    whole = spark.read.parquet(f"{root}/whole")
    unknown = quotes.join(whole.select("id", F.col("level").alias("known")), "id", "left").where("known is null or level < known")
    parents = (whole.unionByName(_partial_passages(placed, unknown)).groupBy(F.col("id").alias("child"))
               .agg(F.min(F.struct("level", "writer")).alias("w")).select("child", F.col("w.writer").alias("parent")))
    places = rows.select("id").join(parents, F.col("id") == F.col("child"), "left").select(
        "id", F.col("parent").alias("reply_to"), F.coalesce("parent", "id").alias("top"),
        F.col("parent").isNotNull().cast("long").alias("depth"), F.col("parent").isNotNull().alias("open"))
    # Each round doubles how far up an open message has looked; those that have met a settled one are done.
    paths = [f"{root}/places/0"]
    places.write.parquet(paths[0])
    waiting = spark.read.parquet(paths[0]).where("open")
    while not waiting.isEmpty():
        above = spark.read.parquet(*paths).where("not open").unionByName(waiting).select(
            F.col("id").alias("up"), F.col("top").alias("next"), F.col("depth").alias("more"), F.col("open").alias("going"))
        paths.append(f"{root}/places/{len(paths)}")
        (waiting.join(above, F.col("top") == F.col("up")).select(
            "id", "reply_to", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("going").alias("open"))
         .write.parquet(paths[-1]))
        waiting = spark.read.parquet(paths[-1]).where("open")
    places = spark.read.parquet(*paths).where("not open").drop("open")
    return (rows.select("id", "role", "text").join(places, "id")
            .select(F.col("top").alias("conversation_id"), "depth", "reply_to", F.col("id").alias(id_col),
                    F.col("role").alias(role_col), F.col("text").alias(text_col)))
