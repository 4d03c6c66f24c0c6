"""One runnable query per operator over a folder of stored tables.

Each takes ``(spark, tables_dir)``, applies its operator to the whole table
and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe,
    collocations,
    decontaminate,
    exact_dedup,
    html_text,
    language,
    near_vectors,
    pii,
    scoring,
    secrets,
    simhash,
    warc,
)
from tillroll.llm.spans import written
from tillroll.workspace import fresh_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(id_col: str, folds: int):
    """The fold of a row, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them to keep."""
    found = exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"), hash_all=True)
    return found.withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are within four bits."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), words_per_shingle=4, max_bits=4)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 3) == 1
    samples = language.learn_samples(docs.where(~held_out))
    return language.identify_language(docs, samples).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is under a model trained on six of seven folds."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold("doc_id", 7) == 2
    scored = scoring.score_texts(docs, scoring.train(docs.where(~held_out)))
    return scored.withColumn("held_out", held_out)


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_texts(_table(spark, tables_dir, "documents"), bpe.read_vocabulary(path), decode=True)
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        bpe.tokens_digest(F.col("tokens")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives and report what reading them back gives."""
    path = fresh_path(spark, "archives")
    warc.write_captures(_table(spark, tables_dir, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path))
    return captures.select(
        warc.page_of(F.element_at("metadata", 1)["record_id"]).alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        warc.page_of(F.col("response.refers_to")).alias("refers_to"),
        F.size("request").alias("n_requests"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_table(spark, tables_dir, "pages"))


def _count_of(spans: str, kind: str):
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *(_count_of("base", kind) for kind in ("assign", "access", "hex")),
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = pii.find_personal_data(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *(_count_of("base", kind) for kind in pii.KINDS),
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or edited."""
    return decontaminate.find_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that point in nearly the same direction."""
    return near_vectors.near_vectors(_table(spark, tables_dir, "embeddings"), least_cosine=0.95)


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(_table(spark, tables_dir, "documents"), min_count=100, per_language=2000)
