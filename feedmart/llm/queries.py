"""Runnable jobs of this package: each takes a session and the folder holding the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import language, quality, toxicity
from feedmart.llm.alignment import align_tokens
from feedmart.llm.collocations import collocations
from feedmart.llm.fingerprints import bin_codes, likeness, packed, with_next_row
from feedmart.llm.neardup import near_duplicates
from feedmart.llm.packing import pack_documents
from feedmart.llm.pieces import encode_pieces
from feedmart.llm.sampling import id_bucket
from feedmart.llm.secrets import scan_secrets, span_list
from feedmart.llm.vectorsearch import nearest_vectors
from feedmart.llm.warc import archive_pages, archived_pages
from feedmart.session import work_area
from feedmart.sources.tables import Tables


def _judged(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside a held-out quarter."""
    t = Tables(spark, folder)
    model = quality.fit(t.documents, t.labels.where(id_bucket("doc_id", 4) != 2), "doc_id", "text", "quality")
    return _judged(quality.quality_scores(t.documents, model, "doc_id", "text"), id_bucket("doc_id", 4) == 2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the known ones outside a held-out fifth."""
    docs = Tables(spark, folder).documents
    model = language.fit(docs.where(id_bucket("doc_id", 5) != 0), "doc_id", "text", "lang")
    return language.predict_languages(docs, model, "doc_id", "text").select(
        "doc_id", (id_bucket("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return nearest_vectors(Tables(spark, folder).embeddings, "vec_id % 100 = 0", "vec_id", "embedding")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document placed in training sequences of 2048 tokens."""
    return pack_documents(Tables(spark, folder).documents, "doc_id", "text")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(Tables(spark, folder).documents, "doc_id", "text", width=3, percent=85)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside a held-out third."""
    t = Tables(spark, folder)
    model = toxicity.fit(t.documents, t.labels.where(id_bucket("doc_id", 3) != 1), "doc_id", "text", "toxic")
    return _judged(toxicity.toxicity_scores(t.documents, model, "doc_id", "text"), id_bucket("doc_id", 3) == 1)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with counts and a digest of those of the base kinds."""
    found = scan_secrets(Tables(spark, folder).documents, "doc_id", "text", "source")
    base = F.filter("spans", lambda s: s["kind"] != "token")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list("spans").alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).alias("n_live"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half comes from the next document."""
    docs = Tables(spark, folder).documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next_row(docs.withColumn("codes", bin_codes("text")), "doc_id", ["text", "codes"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "codes", "next_codes")
    rows = rows.withColumn("edited_codes", bin_codes("edited"))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       packed("codes").alias("fingerprint"), packed("edited_codes").alias("edited_fingerprint"),
                       likeness("codes", "edited_codes").alias("near_edited"),
                       likeness("codes", "next_codes").alias("near_next"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text back."""
    encoded = encode_pieces(Tables(spark, folder).documents, "doc_id", "text")
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), "restored")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    found = align_tokens(Tables(spark, folder).documents, "doc_id", "text", digest=True)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"), "n_group_links")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as a WARC record, written to archives and read back."""
    path = work_area(spark, "pages")
    archive_pages(Tables(spark, folder).pages, "page_id", "url", "html", path)
    return archived_pages(spark, path)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in the documents."""
    return collocations(Tables(spark, folder).documents, "lang", "text")
