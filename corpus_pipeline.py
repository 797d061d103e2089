"""Turn raw documents into training sequences, stage by stage.

Each stage takes the session, the documents so far and the folder of the landed tables, and
returns documents with the same columns; the last returns packed sequences. ``run`` writes every
stage to the shared work area before the next one starts, so a lost executor repeats little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import language, toxicity
from feedmart.llm.groupjoin import split_by_keys
from feedmart.llm.neardup import near_duplicates
from feedmart.llm.packing import pack_documents
from feedmart.llm.secrets import masked, scan_secrets
from feedmart.session import work_area
from feedmart.sources.tables import Tables

# A document goes if no language has this much of the belief, or if it is toxic with this score.
LEAST_LANGUAGE_SCORE = 0.35
TOXIC_SCORE = 0.7


def _with_text(docs: DataFrame) -> DataFrame:
    """Whole rows beside their texts, so that a scored row needs no join to find its columns again."""
    return docs.select(F.struct("*").alias("row"), "text")


def _keyed(spark: SparkSession, docs: DataFrame, stage: str) -> DataFrame:
    """Whole rows, each with a stored key of its own: ids can be null or repeat."""
    path = work_area(spark, f"{stage}-rows")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")).write.parquet(path)
    return spark.read.parquet(path)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or without a likely language."""
    model = language.fit(docs, "doc_id", "text", "lang")
    guesses = language.predict_languages(_with_text(docs), model, "row", "text")
    return guesses.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic."""
    model = toxicity.fit(docs, Tables(spark, folder).labels, "doc_id", "text", "toxic")
    return toxicity.toxicity_scores(_with_text(docs), model, "row", "text").where(F.col("score") < TOXIC_SCORE).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, if any has one."""
    rows, path = _keyed(spark, docs, "near-duplicates"), work_area(spark, "groups")
    (near_duplicates(rows.select("key", "row.text"), "key", "text").join(rows.select("key", "row.doc_id"), "key")
     .select("key", "component_id", "doc_id").write.parquet(path))
    groups = spark.read.parquet(path)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.col("key").alias("first")))
    shared = groups.groupBy("component_id").agg(first.alias("m"), F.count("*").alias("n")).where("n > 1")
    copies_path = work_area(spark, "copies")
    groups.join(shared, "component_id").where("key <> m.first").select("key").write.parquet(copies_path)
    copies = spark.read.parquet(copies_path)
    some, others = split_by_keys(rows, copies, "key")
    return some.join(copies, "key", "left_anti").unionByName(others).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace live-looking secrets by ``[secret]``; widely copied examples stay."""
    rows = _keyed(spark, docs, "secrets")
    spans = scan_secrets(rows.select("key", "row.text", "row.source"), "key", "text", "source")
    live_path = work_area(spark, "live-secrets")
    (spans.select("key", F.filter("spans", lambda s: s["live"]).alias("live")).where(F.size("live") > 0)
     .write.parquet(live_path))
    live = spark.read.parquet(live_path)
    some, others = split_by_keys(rows, live, "key")
    clean = F.when(F.col("live").isNotNull(), masked(F.col("text"), F.col("live"))).otherwise(F.col("text"))
    marked = some.join(live, "key", "left").unionByName(others.withColumn("live", F.lit(None).cast(live.schema["live"].dataType)))
    return (marked.select("row.*", "live").withColumn("text", clean)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences of 2048 tokens."""
    return pack_documents(docs, "doc_id", "text", keep_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs, root = Tables(spark, folder).documents, work_area(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
