"""Run each operator with production parameters on a full Parquet table in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
)

from grandlivre.llm.columns import WHITESPACE, format_spans
from grandlivre.llm.embedding_duplicates import near_duplicate_vectors
from grandlivre.llm.minhash import near_duplicates
from grandlivre.llm.packing import pack_documents
from grandlivre.llm.personal_data import (
    HIGH_CONFIDENCE_KINDS,
    find_personal_data,
    train_personal_data,
)
from grandlivre.llm.quality import score_quality
from grandlivre.llm.repeated_passages import remove_repeated_passages
from grandlivre.llm.secret_scan import BASE_RULES, find_secrets
from grandlivre.llm.sentence_pieces import encode_pieces
from grandlivre.llm.tasks import limit_arrow_batches
from grandlivre.llm.tokenization import resolve_tokenizer_path
from grandlivre.llm.toxicity import score_toxicity, train_toxicity
from grandlivre.llm.toxicity_model import ToxicityModel
from grandlivre.llm.url_filter import filter_urls

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table and limit the session's Arrow batch size to handle large rows."""
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never trained on."""
    return crc32(doc_id.cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encode_pieces(docs, model_path).select(
        "doc_id", n_tokens, "ids", "round_trip"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score. Use the ``held_out`` rows to evaluate accuracy."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and remaining-text hash."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    single_spaced = trim(
        regexp_replace("text", rf"{WHITESPACE}(?:{WHITESPACE}+|(?<! ))", " ")
    )
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(single_spaced, lit("")), 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return chunks.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, cluster and keep flag at a cosine similarity threshold of 0.95."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main signals and keep flag. Very short or repetitive texts fail."""
    n_words = col("n_words")
    fails_base_checks = (n_words < 20) | (100 * col("n_repeat_words") > 30 * n_words)
    return score_quality(read_table(spark, data_dir, "documents")).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        fails_base_checks.alias("base_failed"),
        (~fails_base_checks & (col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash for the fixed-format kinds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    findings = find_personal_data(docs, train_personal_data(docs))
    return _span_report(findings, col("personal_data"), HIGH_CONFIDENCE_KINDS)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a hash for the base rules."""
    findings = find_secrets(read_table(spark, data_dir, "documents"))
    return _span_report(findings, col("secrets"), [rule.kind for rule in BASE_RULES])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched."""
    rules = spark.range(1).select(
        inline(array(*[struct(*map(lit, rule)) for rule in URL_RULES]))
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, rules.toDF("host", "path", "verdict")).drop("url")


def _span_report(
    findings: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return findings.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
