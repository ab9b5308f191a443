"""The text operators applied to whole tables: each query takes the session
and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (jaccard, language, licenses, line_runs, mixing, neighbours, quality, tokens, url_filter,
                         vector_codes, whitening, word_windows)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return (quality.quality_report(_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule and verdict of every page's URL."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the weighted mixture takes of every document."""
    return mixing.mix(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.Model(language.count_trigrams(docs.where(~held_out)))
    return (language.identify(docs, model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "languages"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded bytes."""
    return tokens.encode_documents(_table(spark, tables_dir, "documents"), tokens.default_ranks(), ids=False)


def repeated_line_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without later copies of line runs that repeat."""
    return line_runs.drop_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents, with coverage and place."""
    return licenses.scan(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's set of 4-word shingles, and the group of
    documents that it is linked with at a similarity of 85 %."""
    return (jaccard.similar_texts(_table(spark, tables_dir, "documents"), n=4, percent=85)
            .select("doc_id", "n_shingles", "component_id"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return neighbours.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def vector_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of 16 bytes for every vector, and how far it is from the vector."""
    return vector_codes.encode(_table(spark, tables_dir, "embeddings"))


def unrepeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document an earlier one has in a passage of 50 or
    more, and a digest of the others."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return word_windows.drop_repeated_windows(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's first 32 whitened components; ``deviation`` is NULL beyond 64 bits."""
    out = whitening.whiten(_table(spark, tables_dir, "embeddings"))
    return out.withColumn("deviation", F.col("deviation").try_cast("bigint"))
