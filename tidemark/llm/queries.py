"""Each corpus operation over the tables of a folder, as a function of ``(spark, table_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (articles, contamination, language, lines, packing, repeats, simhash, token_counts, token_files, tokens,
                          toxicity, vectors, whitening)
from tidemark.session import new_run_dir
from tidemark.sources.tables import table_path


def table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def pages_without_boilerplate(spark: SparkSession, table_dir: str) -> DataFrame:
    """The text of each web page without the lines that over 30 % of its host's pages repeat."""
    pages = table(spark, table_dir, "pages").select(
        "page_id", lines.page_host(F.col("url")).alias("host"), lines.page_text(F.col("html")).alias("text"))
    return lines.drop_site_lines(pages, "text", "host")


def linked_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every vector with its number of near duplicates (cosine 0.9 or more) and their component."""
    return vectors.near_duplicates(table(spark, table_dir, "embeddings"), "vec_id", "embedding", 0.9)


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of two folds in three."""
    documents = table(spark, table_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = toxicity.fit_toxicity(documents, table(spark, table_dir, "labels").filter(~held_out), "doc_id", "text", "toxic")
    return (toxicity.score_toxicity(documents, "text", model)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def near_duplicate_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, table_dir, "documents"), "doc_id", "text", shingle=4, distance=4)


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = packing.pack_texts(table(spark, table_dir, "documents"), "doc_id", "text",
                                tokens.tokenizer_path("byte_bpe_50k.json"), end_id=0, length=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def leaked_benchmark_items(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or edited, with the alignment's score."""
    return contamination.find_leaks(table(spark, table_dir, "documents"), "doc_id", "text",
                                    table(spark, table_dir, "benchmark"), "item_id", "text")


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's language, learned from the languages of three folds in four."""
    documents = table(spark, table_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = language.fit_language(documents.filter(~held_out), "text", "lang")
    return (language.identify_language(documents.select("doc_id", "text"), "text", model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def documents_in_token_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all documents' token ids to Parquet files and describe what the files hold."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, table_dir, "documents"), "doc_id", "text",
                                  tokens.tokenizer_path("word_bpe_49k.json"), path, end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it is over 2048 tokens."""
    documents = table(spark, table_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, "text", tokens.tokenizer_path("word_bpe_49k.json"), 2048).drop("text")


def documents_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document less the words in passages of 35 words that occur elsewhere."""
    documents = table(spark, table_dir, "documents").select("doc_id", "text")
    return (repeats.drop_repeats(documents, "text", window=35)
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def page_articles(spark: SparkSession, table_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, comments and other parts around it."""
    pages = table(spark, table_dir, "pages").select("page_id", "url", "html")
    return articles.extract_articles(pages, "html").drop("html")


def whitened_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every vector's four leading components, whitened; a deviation too large for a long is null."""
    return (whitening.whiten(table(spark, table_dir, "embeddings").select("vec_id", "embedding"), "vec_id", "embedding")
            .withColumn("deviation", F.col("deviation").try_cast("long")))
