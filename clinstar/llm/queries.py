"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.llm import (decontamination, exact_duplicates, fill_in_middle, html_text,
                          language_model, mixing, near_duplicates, sharding, surrogates, token_files, toxicity, warc, whitening)

SHARDS = 40


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


#: Reference for ``exact_copies``: the groups of equal texts and the row that stays.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the row that stays of its group of equal texts."""
    found = exact_duplicates.duplicate_groups(_table(spark, source_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probability of being toxic, from a model of labelled documents.

    A fifth of the documents, by hash of their id, is held out of training.
    """
    docs = _table(spark, source_dir, "documents")
    model = toxicity.train(docs, _table(spark, source_dir, "labels").where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"),
                        toxicity.toxicity_score(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def held_out():
    """Whether a document is kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near copies."""
    found = near_duplicates.near_duplicate_groups(_table(spark, source_dir, "documents"))
    return found.select("doc_id",
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode all documents into token files and report what the files hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    written = token_files.write_token_files(_table(spark, source_dir, "documents"), tokenizer)
    return token_files.read_token_files(written)


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as WARC files and report the records read back from them."""
    written = warc.write_archives(_table(spark, source_dir, "pages"))
    page = r"^urn:x-page:(\d+)$"
    return warc.read_archives(written, keep_payload=False).select(
        F.regexp_extract("record_id", page, 1).cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", page, 1).cast("long").alias("refers_to"), "verified")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    sized, plan = mixing.mix_sources(_table(spark, source_dir, "documents"))
    return mixing.take_copies(sized, plan).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in one of forty shards of nearly equal size in bytes."""
    found = sharding.assign_shards(_table(spark, source_dir, "documents"), SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document lie in spans of ten that benchmark items have too."""
    found = decontamination.contamination(_table(spark, source_dir, "documents"),
                                          _table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = _table(spark, source_dir, "pages")
    text = html_text.article_text(pages, html_text.train(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def surrogate_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data.

    The key comes from ``spark.clinstar.surrogates.secret``.  Without it a
    key is drawn for this run, which nobody can repeat or reverse.
    """
    key = spark.conf.get("spark.clinstar.surrogates.secret", None) or secrets.token_hex(32)
    return surrogates.replace_personal_data(_table(spark, source_dir, "documents"), key)


def middle_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, source_dir, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(text.cast("binary"), 256).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable embedding's place along the four components of greatest variance."""
    vectors = whitening.whole_vectors(_table(spark, source_dir, "embeddings").select(
        "vec_id", "embedding"))
    model = whitening.fit(vectors, components=4)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                         "whitened double, explained double, identity_error double")
    placed = whitening.whiten(vectors.select("vec_id", "x"), model)
    explained = F.lit(model.explained).cast("array<double>")
    return (placed.select("vec_id", F.lit(model.n).cast("long").alias("n"),
                          whitening.deviation(model).alias("deviation"), F.posexplode("whitened"))
            .select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation",
                    F.col("col").alias("whitened"), F.get(explained, F.col("pos")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log-likelihood under a language model of the others.

    A fifth of the documents, by hash of their id, is held out of training.
    """
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", apart.alias("held_out"))
    model = language_model.train(docs.where("NOT held_out"))
    return language_model.score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known",
        F.lit(model.known.total).cast("long").alias("train_tokens"), "base_score", "score")
