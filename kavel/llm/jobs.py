"""The corpus operators applied to a folder of corpus tables.

Every job takes ``(spark, base)``, reads the tables under ``base`` whole and
returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kavel.llm import (
    exact_dedup,
    language,
    line_dedup,
    mixing,
    nearest,
    packing,
    passage_dedup,
    pii,
    ranking,
    secrets,
    simhash_dedup,
    spans,
    vector_dedup,
)


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the document that stands for its text.

    One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    docs = read(spark, base, "documents")
    copies = exact_dedup.exact_copies(docs)
    digests = docs.select("doc_id", exact_dedup.content_digest("text").alias("text_sha256"))
    found = copies.withColumnsRenamed({"id": "doc_id", "digest": "text_sha256"})
    keep = F.coalesce("keep_id", "doc_id")
    return digests.join(found, ["doc_id", "text_sha256"], "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(keep == F.col("doc_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its fingerprint over four-word shingles and its group of
    fingerprints at most four bits apart: ``doc_id, fingerprint, component_id``."""
    groups = simhash_dedup.near_duplicates(read(spark, base, "documents"), words=4, bits=4)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def predicted_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, learnt from four fifths of the labelled ones.

    The rest, those whose CRC-32 of the id is divisible by five, are marked
    ``held_out``: ``doc_id, held_out, lang_pred, score, rejected``.
    """
    docs = read(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.identify(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix of half as many words again takes.

    Sources weigh 5, 2 and 1 in turn and give at most twice their words:
    ``doc_id, size, source_size, target, taken``, plus ``source`` and ``copies``.
    """
    return mixing.mix_copies(read(spark, base, "documents")).select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.copies") * F.col("mix.size")).alias("taken"),
        "source",
        "mix.copies",
    )


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece:
    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``."""
    return packing.pack(read(spark, base, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def _span_digest(rows: DataFrame, base_kinds: list[str]) -> DataFrame:
    """``id, spans`` rows as counts and a digest of the base kinds, and all spans written out."""
    base = F.filter("spans", lambda s: s["kind"].isin(base_kinds))
    return rows.select(
        F.col("id").alias("doc_id"),
        *[spans.count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in base_kinds],
        F.sha2(spans.written(base), 256).alias("base_sha256"),
        spans.written(F.col("spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds secrets: ``doc_id, n_assign, n_access, n_hex,
    base_sha256, spans``; spans also hold keys and tokens of published formats."""
    found = secrets.find_secrets(read(spark, base, "documents"))
    return _span_digest(found, [rule.kind for rule in secrets.BASE_RULES])


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds personal data: ``doc_id, n_email, n_ip, n_card,
    n_phone, base_sha256, spans``; spans also hold what the judge of looser forms adds."""
    return _span_digest(pii.find_personal_data(read(spark, base, "documents")), list(pii.BASE_KINDS))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one, by inner product:
    ``query_id, rank, vec_id, score``."""
    found = nearest.nearest(read(spark, base, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.withColumnRenamed("id", "vec_id")


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the runs of lines that stood in the corpus before:
    ``doc_id, removed, runs, text``, the runs as ``first-last`` line numbers."""
    docs = line_dedup.drop_repeated_runs(read(spark, base, "documents").select("doc_id", "text"), runs_column="runs")
    lines = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    written = F.array_join(F.transform("runs", lambda r: F.concat_ws("-", r["first"], r["last"])), ",")
    return docs.select("doc_id", F.coalesce(lines, F.lit(0)).alias("removed"), F.coalesce(written, F.lit("")).alias("runs"), "text")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of documents that stood in the corpus before:
    ``doc_id, start, words, first_doc_id, places``."""
    found = passage_dedup.repeated_passages(read(spark, base, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})


def best_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that match each benchmark item best: ``item_id, rank, doc_id, score``."""
    found = ranking.best_documents(read(spark, base, "documents"), read(spark, base, "benchmark"), k=20)
    return found.withColumnRenamed("id", "doc_id")


def near_equal_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every vector with its group of vectors linked by a cosine of 0.95 or more:
    ``vec_id, n_links, component_id, kept``."""
    found = vector_dedup.near_equal(read(spark, base, "embeddings"), cosine=0.95)
    return found.select(
        F.col("id").alias("vec_id"),
        F.col("links").alias("n_links"),
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )
