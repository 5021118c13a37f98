"""URL allowlist and blocklist matching as a sort-merge range join, using only Spark built-ins.

Reversing a host's labels makes each parent domain a prefix of it, just as each matching rule path
is a prefix of the URL path. Keys that share a prefix form a contiguous range, so rules and URLs are
sorted together and matched in one sweep. The rule table is never collected to the driver and can be
as large as the crawl. A skewed host with most of the URLs or rules is spread across many tasks.
"""

from __future__ import annotations

import string
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_get,
    coalesce,
    col,
    concat,
    desc,
    explode,
    left,
    lit,
    map_from_arrays,
    regexp_extract,
    reverse,
    split,
    stack,
    struct,
    translate,
    try_element_at,
)

from grandlivre.llm.columns import unpack_row_struct, pack_row_struct
from grandlivre.operators.joins import (
    explode_salts,
    compute_salt,
    replicate_for_salts,
    collect_salt_mask,
)
from grandlivre.operators.ordering import running_sums

_OPEN, _POINT, _CLOSE = 1, 0, -1
_BITS_PER_WORD = 62


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. Returns an empty string if there is no ``://``.
    """
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, up to the next ``?`` or ``#``, or an empty string if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``page_id`` and a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. A null rule path matches every path, and rules
    with a null host or verdict are ignored. The longest combined host and path takes precedence,
    then the longer host, then block over allow. If no rule matches, ``rule`` is null and the verdict
    is ``default``. A null URL has an empty host and path. Duplicate rows are preserved.

    URLs are never truncated, and empty input produces empty output. Existing columns are preserved
    unless an output column has the same name.
    """
    rule_host = _ascii_lower(col("host"))
    rule_path = coalesce("path", lit(""))
    deduped_rules_df = (
        rules.dropna(subset=["host", "verdict"])
        .groupBy(rule_host.alias("host"), rule_path.alias("path"))
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", concat("host", "path"))
    )
    priority = struct(F.length("rule"), F.length("host"), "rule", "verdict").alias(
        "ranked"
    )
    rule_key = _path_key(_host_key(col("host")), col("path")).alias("prefix")

    url = col("url")
    packed_df = pack_row_struct(
        pages,
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        compute_salt("page_id"),
    )
    hosts_df = (
        packed_df.groupBy("host")
        .agg(collect_salt_mask())
        .withColumn("key", _host_key(col("host")))
    )
    domains_df = prefix_join(
        hosts_df, deduped_rules_df.select(_host_key(col("host")).alias("prefix"))
    )
    join_keys = ["host", "path", "salt"]
    path_keys_df = packed_df.join(explode_salts(domains_df), ["host", "salt"]).select(
        *join_keys, _path_key(col("prefix"), col("path")).alias("key")
    )
    matches_df = prefix_join(path_keys_df, deduped_rules_df.select(rule_key))
    best_matches_df = (
        matches_df.join(
            replicate_for_salts(
                deduped_rules_df.select(rule_key, priority), matches_df, "prefix"
            ),
            ["prefix", "salt"],
        )
        .groupBy(*join_keys)
        .agg(F.max("ranked").alias("winner"))
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    joined_df = packed_df.join(best_matches_df, join_keys, "left")
    return unpack_row_struct(
        joined_df, struct("host", "path", col("winner.rule").alias("rule"), verdict)
    )


def prefix_join(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each row of ``df`` to every distinct ``prefix`` that its ``key`` starts with.

    A sweep in sorted order pushes each prefix at the start of its interval and pops it at the end.
    Open intervals are nested and are all prefixes of the current key, so each has a unique length.
    The stack is therefore stored as a bitmask with one bit per length, and a running sum carries it
    across partitions.
    """
    distinct_df = prefixes.select("prefix").distinct()
    prefix_length = F.length("prefix")
    lengths = sorted(
        length for (length,) in distinct_df.select(prefix_length).distinct().collect()
    )
    lengths_by_mask = {
        f"stack{n}": batch
        for n, batch in enumerate(batched(lengths or [0], _BITS_PER_WORD))
    }

    # 0xFF never occurs in UTF-8, so prefix + 0xFF sorts after every key with that prefix.
    start = col("prefix").cast("binary")
    boundary_events_df = distinct_df.select(
        prefix_length.alias("length"),
        stack(
            lit(2), start, lit(_OPEN), concat(start, lit(b"\xff")), lit(_CLOSE)
        ).alias("place", "event"),
    )
    sort_key = col("key").cast("binary").alias("place")
    point_events_df = pack_row_struct(df, sort_key, lit(_POINT).alias("event"))

    def compute_mask_delta(mask_lengths: tuple[int, ...]) -> Column:
        bits = map_from_arrays(
            lit(list(mask_lengths)), lit([1 << bit for bit in range(len(mask_lengths))])
        )
        return col("event") * try_element_at(bits, "length").cast("long")

    def get_active_lengths(mask_col: str) -> Column:
        return F.filter(
            lit(list(lengths_by_mask[mask_col])),
            lambda _, bit: bit_get(mask_col, bit) == 1,
        )

    masks_df = running_sums(
        point_events_df.unionByName(boundary_events_df, allowMissingColumns=True),
        [],
        ["place", desc("event")],
        **{
            mask_col: compute_mask_delta(mask_lengths)
            for mask_col, mask_lengths in lengths_by_mask.items()
        },
    )
    return (
        masks_df.filter(col("event") == _POINT)
        .select(
            "row",
            explode(concat(*map(get_active_lengths, lengths_by_mask))).alias("length"),
        )
        .select("row.*", left("row.key", "length").alias("prefix"))
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column) -> Column:
    """Reverse ``a.example.org`` to ``org.example.a.``; the trailing dot prevents partial label matches."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: Column, path: Column) -> Column:
    """Concatenate the host key and path with a ``?`` delimiter, which cannot occur in a host."""
    return concat(host_key, lit("?"), path)
