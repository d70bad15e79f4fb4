"""Exact duplicates by progressive refinement.

Two texts are equal when they are identical after deleting white space. Most
documents are ruled out by cheap keys: the first pass keeps only each text's
length and a hash of its opening characters, and every (length, opening) that
occurs once is settled there. Full texts are hashed only for the groups that
survive. Copies therefore cost a count per group before any row is moved, and a
group holding a third of the corpus is summed where it lies.

Defined results for odd input: a null text counts as empty, and all empty texts
are copies of each other; rows without an id are left alone and join no group;
rows that repeat both id and text are counted in the group's size, and one of them
stays if their id does; an empty table gives an empty result; other columns are
ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavel.llm.rows import drop_ids, only_ids
from kavel.llm.text import or_empty, without_spaces
from kavel.session import materialize

#: Characters of the normalised text that the second key covers.
OPENING = 256


def content_digest(text: str | Column) -> Column:
    """SHA-256 of the text without white space, as lowercase hex."""
    return F.sha2(without_spaces(or_empty(text)), 256)


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The members of every group of two or more equal texts.

    Returns ``id, digest, keep_id, group_size``: of each group the row with the
    longest original text stays, then the smallest id.
    """
    bare = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), or_empty(text_column).alias("text")
    )
    keyed = bare.select("id", F.length("text").alias("original"), without_spaces(F.col("text")).alias("content")).select(
        "id",
        "original",
        "content",
        F.length("content").alias("size"),
        F.xxhash64(F.substring("content", 1, OPENING)).alias("opening"),
    )
    surviving = keyed.groupBy("size", "opening").count().where("count > 1").select("size", "opening")
    members = materialize(
        keyed.join(surviving, ["size", "opening"], "left_semi").select(
            "id", "original", F.sha2("content", 256).alias("digest")
        ),
        "exact-copies",
    )
    groups = (
        members.groupBy("digest")
        .agg(F.min(F.struct((-F.col("original")).alias("shorter"), "id")).alias("first"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select("digest", F.col("first.id").alias("keep_id"), "group_size")
    )
    return members.select("id", "digest").distinct().join(groups, "digest").select("id", "digest", "keep_id", "group_size")


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of equal texts; all columns stay as they are."""
    copies = materialize(exact_copies(docs, id_column, text_column), "copies")
    left = drop_ids(docs, copies.where("id != keep_id").select("id"), id_column)
    # A group of more rows than ids holds rows that repeat an id, perhaps the one that stays.
    groups = copies.groupBy("digest", "keep_id", "group_size").agg(F.count(F.lit(1)).alias("ids"))
    repeated = materialize(groups.where("ids < group_size").select("keep_id").distinct(), "repeated-ids")
    if repeated.isEmpty():
        return left
    once = only_ids(left, repeated, id_column).withColumn("__digest", content_digest(text_column))
    return drop_ids(left, repeated, id_column).unionByName(once.dropDuplicates([id_column, "__digest"]).drop("__digest"))
