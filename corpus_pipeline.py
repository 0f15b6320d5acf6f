"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, table_dir)`` and returns the documents it
keeps, with their columns; the last returns the sequences' pieces. ``run``
writes each stage's result below the session's checkpoint folder and hands the
written table to the next, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import contamination, lines, packing, simhash, tokens, toxicity
from tidemark.llm.columns import free_name
from tidemark.llm.queries import table
from tidemark.session import apply_runtime_defaults, new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Leave out documents that a classifier learned from all labels calls toxic.

    Null and empty texts are scored too, repeated rows alike; an empty table stays empty.
    """
    apply_runtime_defaults(spark)
    model = toxicity.fit_toxicity(docs, table(spark, table_dir, "labels"), "doc_id", "text", "toxic")
    return toxicity.score_toxicity(docs, "text", model).filter("predicted = 0").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Leave out lines that over 30 % of a source's documents hold; ``n_chars`` follows the text.

    Documents that would lose over 80 % of their text are copies of each other,
    not pages with a menu. They don't count, so that copies of a clean document,
    edited ones too, don't make its lines boilerplate. Null and empty texts stay
    as they are, and so do the documents of sources with fewer than five others.
    """
    apply_runtime_defaults(spark)
    whole = docs.select("source", "text", F.col("text").alias("whole"))
    others = (lines.drop_site_lines(whole, "text", "source").filter(F.length("text") >= 0.2 * F.length("whole"))
              .select("source", F.col("whole").alias("text")))
    return (lines.drop_site_lines(docs, "text", "source", counted=others)
            .withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a key, never null, that only rows of equal id and text share; those with an id come first."""
    key = free_name(docs, "row_key")
    return docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("without_id"), F.col("doc_id").alias("id"),
                                         F.xxhash64("text").alias("text_hash"))), key


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that of smallest id, then of smallest text hash.

    Different texts under one id, or without an id, are documents of their own.
    """
    apply_runtime_defaults(spark)
    keyed, key = with_row_key(docs)
    groups = simhash.near_duplicates(keyed, key, "text", shingle=4, distance=4)
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(kept, key).dropDuplicates([key]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item, verbatim or edited.

    Null and empty texts hold none and stay; without benchmark items everything does.
    """
    apply_runtime_defaults(spark)
    keyed, key = with_row_key(docs)
    leaks = contamination.find_leaks(keyed, key, "text", table(spark, table_dir, "benchmark"), "item_id", "text")
    return keyed.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Cut and pack the documents' token ids into sequences of 1024.

    A null or empty text gives its end id alone; an empty table gives no pieces.
    """
    apply_runtime_defaults(spark)
    return packing.pack_texts(docs, "doc_id", "text", tokens.tokenizer_path("byte_bpe_50k.json"), end_id=0, length=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the documents of ``table_dir``."""
    docs, root = table(spark, table_dir, "documents"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, table_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
