"""Corpus jobs over a folder of tables; each function takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busweave.llm import (
    byte_bpe,
    collocations,
    exact_dedup,
    html_text,
    language,
    near_dedup,
    neighbours,
    packing,
    quality,
    suffix_dedup,
    token_files,
    url_filter,
)
from busweave.llm.labelled import held_out, sample_per_label
from busweave.session import run_folder

# Reference SQL (DuckDB) for the exact de-duplication report.
EXACT_DUPLICATES_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents
)
SELECT doc_id, min(doc_id) OVER (PARTITION BY body) AS keep_id, count(*) OVER (PARTITION BY body) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY body) AS kept, sha256(body) AS text_sha256
FROM t
"""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stretch of every document lies where in the packed training sequences."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every text."""
    return exact_dedup.mark_exact_duplicates(_table(spark, tables_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes they decode to."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_documents(docs, _vocabulary("byte_bpe_50k.tiktoken"), decode=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats in passages of 400 bytes, and what is left, with its digest."""
    cleaned = suffix_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                          F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from two thirds of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "quality").where(~held_out(F.col("doc_id")))
    # Only the ids that are learned from meet the texts: a bounded number, so they travel to the documents.
    chosen = sample_per_label(labels.dropDuplicates(["doc_id"]), "quality", "doc_id", quality.LABELLED_ROWS)
    model = quality.learn_quality(docs.join(F.broadcast(chosen), "doc_id"))
    return quality.score_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                                     "score", "predicted")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


# Which addresses a crawl may keep: host, path prefix, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's address may be kept; addresses that repeat an earlier page's article are listed for blocking."""
    pages = _table(spark, tables_dir, "pages")
    article = F.regexp_extract("html", r"(?s)<(article|main)\b.*</\1>", 0)
    copies = pages.select("page_id", article.alias("body"), url_filter.canonical_url(F.col("url")).alias("address"))
    copies = copies.where("body != '' AND address IS NOT NULL").withColumn("body", F.md5("body"))
    originals = copies.groupBy("body").agg(F.min_by("address", "page_id").alias("original"), F.count("*").alias("n"))
    mirrors = copies.join(originals.where("n > 1"), "body").where("address != original").select("address").distinct()
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, rules, mirrors)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    extracted = html_text.extract_main_text(_table(spark, tables_dir, "pages"))
    return extracted.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the token files of all documents hold, read back from the files."""
    index = token_files.write_token_files(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"),
                                          run_folder(spark, "token_files"))
    return token_files.read_token_files(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return collocations.mine_collocations(_table(spark, tables_dir, "documents"))
