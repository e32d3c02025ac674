"""Exact de-duplication by content hash, with byte comparison inside hash groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised_text(text: Column) -> Column:
    """Null becomes the empty text; each run of ASCII white space becomes one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per input row: the id that stays for its text, the group's size, and whether this row stays.

    Rows are grouped by the 128-bit ``content_hash`` of the normalised text together
    with the text itself, so texts whose hashes collide land in the same shuffle
    bucket but never in the same group.  Counting and the minimum are combined
    before the shuffle: a text repeated in a third of all rows sends one row per
    task.  Only digests travel back to the documents, in a join whose skewed side
    adaptive execution splits.

    Null text counts as empty.  Among rows that share text and smallest id (a row
    delivered twice), one stays.  A null id loses to any other id.  An empty
    table gives an empty result.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised_text(F.col(text_col)).alias("body"))
    texts = (
        rows.withColumn("content_hash", content_hash(F.col("body")))
        .groupBy("content_hash", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("keep_id", "group_size", F.sha2("body", 256).alias("text_sha256"))
    )
    digests = rows.select("doc_id", F.sha2("body", 256).alias("text_sha256"))
    return (
        digests.join(texts, "text_sha256")
        .select("doc_id", "keep_id", "group_size",
                F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with their own columns and untouched text; a row delivered twice stays once."""
    kept = mark_exact_duplicates(docs, id_col, text_col).where("kept").select(
        F.struct("doc_id", "text_sha256").alias("__row"))
    row = F.struct(F.col(id_col).alias("doc_id"), F.sha2(normalised_text(F.col(text_col)), 256).alias("text_sha256"))
    return docs.withColumn("__row", row).join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
