"""Predefined corpus jobs. Each takes a SparkSession and a directory of ``<table>.parquet`` inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import language_id, personal_data, warc
from tablewright.llm.columns import null_to_empty
from tablewright.llm.embedding_dedup import find_embedding_duplicates
from tablewright.llm.exact_dedup import find_exact_duplicates
from tablewright.llm.mixing import Mixture
from tablewright.llm.near_dedup import find_near_duplicates
from tablewright.llm.repeated_passages import remove_repeated_passages
from tablewright.llm.sentence_pieces import with_round_trip
from tablewright.llm.sharding import stored_size, with_shards
from tablewright.llm.span_labelers import BASE_KINDS
from tablewright.runtime import scratch_dir, scratch_scope

NUM_SHARDS = 40
TRAINING_MIXTURE = Mixture(weights=(5, 2, 1), budget=1.0, max_epochs=3)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and check that decoding restores the original text."""
    encoded = with_round_trip(
        _table(spark, data_dir, "documents").select("doc_id", "text")
    )
    round_trip = (F.col("decoded") == null_to_empty("text")).alias("round_trip")
    return encoded.select(
        "doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), round_trip
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 size-balanced shards and return each document's position and checksum."""
    # Compute size and checksum up front so that later stages do not need the text and it is never shuffled.
    text_stats = {
        "size": stored_size("text"),
        "text_crc32": F.crc32(null_to_empty("text").cast("binary")),
    }
    docs = (
        _table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .withColumns(text_stats)
    )
    return with_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, make the files splittable, and summarize the records read back."""
    indexed_dir = scratch_dir(spark, "archives")
    with scratch_scope():
        streams_dir = f"{scratch_dir(spark, 'streams')}/pages"
        warc.write_archives(_table(spark, data_dir, "pages"), streams_dir)
        warc.normalize(spark, streams_dir, indexed_dir)
    headers = F.col("headers")
    payload = F.col("payload")
    is_revisit = headers["warc-type"] == "revisit"
    declared_bytes = F.col("http_headers")["content-length"].cast("long")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_records(warc.read_index(spark, indexed_dir)).select(
        headers["warc-page-id"].cast("long").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.octet_length(payload))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(warc.base32_sha1(payload))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["warc-refers-to-page-id"].cast("long").alias("refers_to"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict every document's language."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    predictions = language_id.with_language(
        docs.drop("lang"), language_id.train(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document, with counts and a digest for the well-formed base kinds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    annotated = personal_data.with_spans(docs, personal_data.train(docs))
    annotated = annotated.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    )
    kinds = F.col("base.kind")
    return annotated.select(
        "doc_id",
        *(
            (F.size(kinds) - F.size(F.array_remove(kinds, kind)))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans(F.col("base")), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte substring that has an earlier occurrence, and return per-document removal stats."""
    span_lengths = F.transform("removed", lambda span: span["stop"] - span["start"])
    removed_bytes = F.aggregate(
        span_lengths, F.lit(0).cast("long"), lambda total, length: total + length
    )
    return remove_repeated_passages(
        _table(spark, data_dir, "documents"), least_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and flag the one to keep in each group."""
    return find_exact_duplicates(
        _table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity of at least 0.93, and flag one to keep per connected component."""
    return find_embedding_duplicates(_table(spark, data_dir, "embeddings"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a similarity of at least 0.8."""
    return find_near_duplicates(_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mixture."""
    return TRAINING_MIXTURE.plan(_table(spark, data_dir, "documents"))
