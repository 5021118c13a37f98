"""Pipeline that turns raw documents into training sequences, materializing each stage.

Each stage takes the Spark session, the previous stage's output and the input data directory. All
stages except the last preserve their input columns. See each operator's docstring for how it
handles null or empty text, null IDs, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from grandlivre.llm import reports
from grandlivre.llm.minhash import drop_near_duplicates
from grandlivre.llm.packing import pack_documents
from grandlivre.llm.repeated_passages import cut_repeated_passages
from grandlivre.llm.secret_scan import redact_secrets
from grandlivre.llm.tokenization import resolve_tokenizer_path
from grandlivre.llm.toxicity import drop_toxic
from grandlivre.workspace import materialize_as_table


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, reports.toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document; drop documents with no words."""
    return _recompute_char_count(cut_repeated_passages(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact each secret with a placeholder. No documents are dropped."""
    return _recompute_char_count(redact_secrets(docs))


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Split tokenized documents into pieces of packed sequences that mix sources evenly."""
    tokenizer_path = resolve_tokenizer_path(reports.PACKING_TOKENIZER)
    return pack_documents(docs, tokenizer_path, reports.END_OF_DOCUMENT_ID)


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", packed_into_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = reports.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
