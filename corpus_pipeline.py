"""From raw documents to token files for training, stage by stage.

Each stage reads what its predecessor kept, as Parquet, and returns the
columns of ``documents``; the last one returns what its token files hold.
``python corpus_pipeline.py <folder>`` runs all of them over the tables
``documents``, ``labels`` and ``benchmark`` of a folder.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinstar.llm import decontamination, mixing, near_duplicates, queries, token_files, toxicity
from clinstar.sources.scratch import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~queries.held_out())
    model = toxicity.train(docs, labels)
    return docs.where(toxicity.toxicity_score(docs, model) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near copies only the document with the smallest id.

    Rows are told apart by id and text.  Different texts that share an id are
    judged each by itself, rows that repeat both become one, and a document
    without an id stays only if none of its near copies has one; then one of
    them stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("missing"),
                   F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("_row", row)
    groups = stored(near_duplicates.near_duplicate_groups(keyed, "_row")
                    .groupBy("_row", "component_id").count(), "near-copies")
    copies = groups.where("_row <> component_id").select("_row")
    repeated = stored(groups.where("_row = component_id AND count > 1").select("_row"),
                      "repeated-rows")
    # Both lists grow with the corpus: merged, they never pass through the driver.
    if repeated.isEmpty():
        return keyed.join(copies.hint("merge"), "_row", "left_anti").select(docs.columns)
    once = (keyed.join(repeated.hint("merge"), "_row", "left_semi").groupBy("_row")
            .agg(F.min(F.struct(*docs.columns)).alias("first")).select("first.*"))
    return (keyed.join(copies.unionByName(repeated).hint("merge"), "_row", "left_anti")
            .select(docs.columns).unionByName(once))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no span of ten words with a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.without_contaminated(docs, benchmark)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    _, plan = mixing.mix_sources(docs)
    taken = mixing.take_copies(docs, plan)
    repeats = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    return taken.select("*", F.explode(repeats).alias("_copy")).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents; returns what they hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_token_files(token_files.write_token_files(docs, tokenizer))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing to target weights", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of the folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).show()
