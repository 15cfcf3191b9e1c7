"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Usage: ``spark-submit corpus_pipeline.py <table directory> <new output directory>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.llm import bpe, mixing, near_duplicates, personal_data, toxicity
from pulseward.llm.frames import unique_column_name, ensure_parallelism, materialize
from pulseward.llm.queries import multilingual_ranks, read_table, toxicity_model
from pulseward.llm.texts import sanitized_text
from pulseward.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels table. Null and empty texts are kept."""
    score_col = unique_column_name(docs, "score")
    scored = toxicity.with_toxicity(
        ensure_parallelism(docs), toxicity_model(spark, docs, tables_dir), score_col
    )
    return scored.filter(F.col(score_col) < toxicity.THRESHOLD).drop(score_col)


def drop_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group. Null text is treated as empty."""
    return near_duplicates.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace PII in each document with a placeholder for its type. Null text stays null."""
    return _update_char_counts(personal_data.redact_personal_data(docs))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Resample sources with weights cycling through 1, 2 and 3, using the input word count as the budget.

    Each document gets one row per epoch in which it is sampled. Documents without words are dropped.
    """
    return _update_char_counts(
        mixing.mix_documents(docs, mixing.cyclic_source_weights(docs))
    )


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count and round-trip check result. Null text is treated as empty."""
    encoded = bpe.with_tokens(docs, multilingual_ranks(), ["ids", "decoded"])
    ids = F.col("tokens.ids")
    round_trips = F.col("tokens.decoded") == sanitized_text().cast("binary")
    return encoded.select(
        "doc_id",
        "source",
        F.size(ids).cast("long").alias("n_tokens"),
        ids,
        round_trips.alias("decodes_back"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("personal_data", redact),
    ("mix", mix),
    ("tokens", encode),
]


def run_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output to shared storage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs


def main() -> None:
    """Run all stages and write the tokens as a Parquet table."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run_pipeline(build_session(), args.tables).write.parquet(args.output)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()
