"""Find secrets in texts and tell owner-specific ones from widely copied examples.

Everything runs as column expressions. Documents are scanned for three base kinds and for other
long random-looking tokens. All candidates of the corpus are then counted by value: a credential
that many owners share is a copied example, one that a single owner holds looks live. Tokens of
no base kind are reported only if they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.session import work_area

# A keyword, a colon or an equals sign, and a value: the match fails unless the value has 12 characters.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Access key ids of 18 characters or more, and runs of 16 or more lower-case hex digits.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# Other tokens of 20 characters or more; they must mix letters and digits.
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "token")


def _matches(text: Column, kind: str, pattern: str, value_group: int) -> Column:
    """All matches of a pattern as an array of (kind, nth, gap before the match, match, value).

    Splitting at the matches gives the texts between them, whose lengths lead to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if value_group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    rows = F.transform(F.arrays_zip(found.alias("found"), values.alias("value"), gaps.alias("gap")), lambda m, n: F.struct(
        F.lit(kind).alias("kind"), n.alias("nth"), m["gap"].alias("gap"),
        F.length(m["found"]).alias("length"), m["value"].alias("value")))
    none = F.array().cast("array<struct<kind:string,nth:int,gap:int,length:int,value:string>>")
    return F.when(text.rlike(pattern), F.filter(rows, lambda m: m["length"].isNotNull())).otherwise(none)


def find_candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str) -> DataFrame:
    """One row per candidate: row, id, owner, kind, start, end (exclusive) and the value's hash.

    Positions count code points. Rows without candidates appear once, with a null kind.
    """
    text = F.coalesce(text_col, F.lit(""))
    found = F.concat(_matches(text, "assign", ASSIGN, 1), _matches(text, "access", ACCESS, 0),
                     _matches(text, "hex", HEX, 0), _matches(text, "token", TOKEN, 0))
    rows = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.col(owner_col).cast("string").alias("owner"), found.alias("found"))
            .select("row", "id", "owner", F.explode_outer("found").alias("m")))
    value = F.col("m.value")
    # Hashes stand for the values from here on, so no secret is written anywhere.
    slim = rows.select("row", "id", "owner", "m.kind", "m.nth", "m.gap", "m.length",
                       F.length(value).alias("value_length"), F.sha2(value, 256).alias("value_hash"),
                       (value.rlike("[0-9]") & value.rlike("[A-Za-z]")).alias("mixed"))
    so_far = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return (slim.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
            .withColumn("holds", F.when(F.col("kind") == "assign", F.col("value_length") >= 12)
                        .when(F.col("kind") == "token", F.col("mixed")).otherwise(F.col("kind").isNotNull()))
            .select("row", "id", "owner", F.when(F.col("holds"), F.col("kind")).alias("kind"),
                    "start", "end", "value_hash"))


def ownership(candidates: DataFrame) -> DataFrame:
    """``owners`` and ``repositories`` per distinct value: how many different ones hold it.

    A value that repeats in very many places is counted down within each task first.
    """
    return (candidates.where("kind is not null").groupBy("value_hash", "owner", "id").agg(F.lit(1).alias("one"))
            .groupBy("value_hash", "owner").agg(F.count("*").alias("held"))
            .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("held").alias("repositories")))


def scan_secrets(docs: DataFrame, id_col: str, text_col: str, owner_col: str, example_owners: int = 3) -> DataFrame:
    """Secrets of every row of ``docs``: the id and ``spans``, ordered by start and kind.

    A span has ``start``, ``end``, ``kind`` (assign, access, hex or token), ``owners`` and
    ``repositories`` that hold its value, and ``live``: fewer than ``example_owners`` owners do.
    Each document counts as one repository of its owner; a null owner is one owner. A token that
    overlaps a base span, or is no live one, is left out. Null and empty texts and texts without
    secrets have no spans. Repeated rows and null ids keep their own result row.
    """
    spark = docs.sparkSession
    path = work_area(spark, "secrets")
    find_candidates(docs, id_col, text_col, owner_col).write.parquet(path)
    candidates = spark.read.parquet(path)
    spans = candidates.where("kind is not null").join(ownership(candidates), "value_hash")
    base = F.col("kind") != "token"
    by_start = Window.partitionBy("row").orderBy("start", F.desc("end"))
    before = F.max(F.when(base, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(base, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    live = F.col("owners") < example_owners
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    kept = (spans.withColumn("live", live).withColumn("free", free).where(base | (F.col("free") & F.col("live")))
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                "start", order.alias("turn"), "end", "kind", "owners", "repositories", "live"))).alias("spans")))
    every = candidates.groupBy("row").agg(F.first("id").alias("id"))
    empty = F.array().cast(kept.schema["spans"].dataType)
    return (every.join(kept, "row", "left")
            .select(F.col("id").alias(id_col), F.coalesce("spans", empty).alias("spans")))


def span_list(spans: Column | str) -> Column:
    """Spans written as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with each of its spans, ordered by start, replaced; overlapping ones share a mask."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    done = F.aggregate(
        F.transform(spans, lambda s: F.struct(s["start"].cast("int").alias("start"), s["end"].cast("int").alias("end"))),
        start, lambda acc, s: F.struct(
            F.when(s["start"] >= acc["at"], F.concat(
                acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)))
            .otherwise(acc["out"]).alias("out"), F.greatest(acc["at"], s["end"]).alias("at")),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return done
