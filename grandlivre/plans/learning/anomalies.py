"""Anomaly scoring and ranking of documents within each journal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    stddev_pop,
    struct,
    when,
)

from grandlivre.functions.amounts import magnitude
from grandlivre.functions.text import words
from grandlivre.operators.evaluation import ensure_parallelism
from grandlivre.operators.joins import broadcast_if_small, fit_in_broadcast, keyed_join
from grandlivre.operators.lookups import statutory_prefix
from grandlivre.operators.ordering import running_sums
from grandlivre.sources.books import Books
from grandlivre.workspace import materialize, materialize_as_table

FEATURE_GROUPS = ("account", "amount", "dates", "wording")
_DOCUMENT_KEY = ["doc_type", "doc_number"]
_FEATURE_KEY = ["doc_type", "aspect", "trait"]
_COMMON_WORD_DOC_THRESHOLD = 10_000


def rank_anomalous_documents(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Score each document and rank it within its journal (``place``), most anomalous first.

    A feature found in one in 2**n of a journal's documents has a surprisal of n bits. In each
    feature group, a document is scored by how far its rarest feature's surprisal exceeds the
    journal mean, since rare words are normal in a free-text journal. ``score`` sums the groups;
    ``reason`` and ``detail`` give the top group and its feature, and are null if the score is zero.
    """
    features = _extract_features(
        statutory_prefix(lines.dropna(subset="doc_number"), accounts)
    )
    counts = _count_features(features)
    rarest_features = materialize_as_table(
        _join_feature_counts(features, counts)
        .groupBy(*_DOCUMENT_KEY)
        .agg(*[_rarest_feature(group).alias(group) for group in FEATURE_GROUPS])
    )

    # Journal size adds a constant to every surprisal, so it cancels when subtracting the mean.
    surprisal = {group: -log2(col(group)["count"]) for group in FEATURE_GROUPS}
    journal_stats = rarest_features.groupBy("doc_type").agg(
        *[avg(surprisal[group]).alias(f"{group}_mean") for group in FEATURE_GROUPS],
        *[
            stddev_pop(surprisal[group]).alias(f"{group}_spread")
            for group in FEATURE_GROUPS
        ],
    )

    def score_group(group: str) -> Column:
        deviation = (surprisal[group] - col(f"{group}_mean")) / (
            col(f"{group}_spread") + 1
        )
        return F.round(greatest(deviation, lit(0.0)), 4)

    def build_score_struct(group: str) -> Column:
        reason = lit(group).alias("reason")
        feature_id = col(group).trait_no.alias("trait_no")
        return struct(score_group(group).alias("excess"), reason, feature_id)

    scored = keyed_join(
        rarest_features, broadcast_if_small(materialize(journal_stats)), "doc_type"
    ).select(
        *_DOCUMENT_KEY,
        F.round(sum(map(score_group, FEATURE_GROUPS)), 4).alias("score"),
        greatest(*map(build_score_struct, FEATURE_GROUPS)).alias("main"),
    )
    ranked = running_sums(
        scored, ["doc_type"], [desc("score"), "doc_number"], place=lit(1)
    )
    details = broadcast_if_small(
        counts.select("trait_no", col("trait").alias("detail"))
    )
    enriched = keyed_join(
        ranked.select("*", "main.reason", "main.trait_no"), details, "trait_no"
    )
    explanation_cols = [
        when(col("score") > 0, col(c)).alias(c) for c in ("reason", "detail")
    ]
    return enriched.select(*_DOCUMENT_KEY, "place", "score", *explanation_cols)


def _count_features(features: DataFrame) -> DataFrame:
    """Count documents per feature and assign an ID (``trait_no``) ordered by count, then feature.

    Spark uses hash aggregation for ``min`` on numbers, but sorts all rows for ``min`` on strings.
    """
    sorted_counts = (
        features.groupBy(*_FEATURE_KEY)
        .count()
        .orderBy("count", "trait", "doc_type", "aspect")
    )
    indexed_counts = sorted_counts.withColumn("trait_no", monotonically_increasing_id())
    return materialize_as_table(indexed_counts)


def _join_feature_counts(features: DataFrame, counts: DataFrame) -> DataFrame:
    """Join each feature to its count and ID. At most the rare words need a shuffle join."""
    if fit_in_broadcast(counts):
        return keyed_join(features, broadcast(counts), _FEATURE_KEY)
    is_word = col("aspect") == "wording"
    is_common = ~is_word | (col("count") >= _COMMON_WORD_DOC_THRESHOLD)
    common_counts = broadcast_if_small(counts.filter(is_common))
    rare_words = keyed_join(
        features.filter(is_word), common_counts, _FEATURE_KEY, "anti"
    )
    common_features = keyed_join(features, common_counts, _FEATURE_KEY, "inner")
    return common_features.union(
        keyed_join(rare_words, counts.filter(~is_common), _FEATURE_KEY)
    )


def _extract_features(lines: DataFrame) -> DataFrame:
    """Return each document's distinct features as human-readable (``aspect``, ``trait``) pairs.

    Features are shuffled and materialized as one row per document, and only exploded on read.
    """
    side = when(col("amount") < 0, "credit to ").otherwise("debit to ")
    lags = _lag_feature("entered", "entry_date"), _lag_feature(
        "voucher dated", "document_date"
    )
    feature_aggs = {
        "account": collect_set(concat(side, "prefix")),
        "amount": collect_set(concat(magnitude("amount"), lit(" digits"))),
        "dates": concat(*map(collect_set, lags)),
        "wording": array_distinct(words(array_join(collect_set("text"), " "))),
    }
    documents = materialize_as_table(
        lines.groupBy("doc_number", "doc_type").agg(
            *[v.alias(k) for k, v in feature_aggs.items()]
        )
    )
    unpivoted = documents.unpivot(
        _DOCUMENT_KEY, list(FEATURE_GROUPS), "aspect", "traits"
    )
    return unpivoted.select(*_DOCUMENT_KEY, "aspect", explode("traits").alias("trait"))


def _lag_feature(event: str, date_col: str) -> Column:
    days = datediff(date_col, "posting_date")
    bucket = (
        when(F.abs(days) > 365, "years")
        .when(F.abs(days) > 60, "months")
        .when(F.abs(days) > 14, "weeks")
        .otherwise("days")
    )
    direction = when(days < 0, " before posting").when(days >= 0, " after posting")
    return concat_ws(
        " ", lit(event), coalesce(concat(bucket, direction), lit("unknown"))
    )


def _rarest_feature(group: str) -> Column:
    in_group = col("aspect") == group
    return struct(
        *[F.min(when(in_group, col(c))).alias(c) for c in ("count", "trait_no")]
    )


def unusual_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents for review by anomalies in their accounts, amounts, dates or text."""
    books = Books(spark, data_dir)
    return rank_anomalous_documents(
        ensure_parallelism(books.lines, books.posted), books.accounts
    )
