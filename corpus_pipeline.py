"""From raw documents to token ids for training: filter by language, deduplicate, mix and tokenize.

Each stage consumes the full output of the previous one. Results are checkpointed to Parquet between
stages, so losing an executor never recomputes more than one stage. All stages but the last preserve
the input schema, including any extra columns, and empty input produces empty output.

    spark-submit corpus_pipeline.py FOLDER_WITH_DOCUMENTS NEW_OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import language_id
from tablewright.llm.exact_dedup import drop_exact_duplicates
from tablewright.llm.execution import freeing_shuffles
from tablewright.llm.jobs import TRAINING_MIXTURE
from tablewright.llm.near_dedup import drop_near_duplicates
from tablewright.llm.sentence_pieces import with_token_ids
from tablewright.runtime import scratch_dir, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop the documents it rejects.

    Texts that are null, empty or have no letters are dropped. A null ``lang`` gets no special handling,
    but if no document is labelled, all are dropped. Duplicate rows are kept or dropped together.
    """
    return language_id.drop_rejected(docs, language_id.train(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace and treating null as empty. Keep the longest, then the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document zero to three times according to the mixture weights. Null counts as a source."""
    return TRAINING_MIXTURE.apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's full text with SentencePiece. Duplicates are kept; null or empty text yields no ids."""
    encoded = with_token_ids(docs.select("doc_id", "lang", "source", "text"))
    return encoded.drop("text").withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    checkpoint_dir = scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(), freeing_shuffles(spark):
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    options = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), options.data_dir
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
