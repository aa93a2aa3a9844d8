"""Point-in-time URL filtering of web captures against the blocklists and allowlists in effect on each fetch date.

A list entry specifies a domain, which also matches its subdomains, and an optional prefix of path segments. Entries
have daily granularity, so each list and pattern has at most one interval per day, however many rows refer to it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    spark_partition_id,
    struct,
    substring_index,
)

from ledgerhound.llm.columns import other_columns, unique_column_name
from ledgerhound.plans.lineage import stage
from ledgerhound.plans.skew import lookup_join

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

# Scheme, user, host (group 1), port and path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::[0-9]*)?(/[^?#\s]*)?"
_DECISION_COLUMNS = ["blocked", "list_name", "pattern", "valid_from", "valid_to"]


def _extract_host(url: Column) -> Column:
    return btrim(regexp_extract(lower(url), _URL_PATTERN, 1), lit("*."))


def _extract_path(url: Column) -> Column:
    """Extract the URL path with empty segments removed, e.g. '' or '/a/b'."""
    return regexp_replace(regexp_extract(lower(url), _URL_PATTERN, 2), "/+(?=/|$)", "")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated ``entries`` to non-overlapping intervals with an ``action``, ``valid_from`` and ``valid_to``.

    An entry has a ``list_name``, a ``pattern``, an ``action`` (block, allow or remove), a ``listed_on`` date and an
    optional ``expires_on`` date column. It is valid from ``listed_on`` until it expires or is superseded by the next
    entry for the same list and pattern. ``valid_to`` is exclusive, and null means open-ended. Same-day entries are
    resolved by action (remove, then allow, then block) and then by latest expiry. Entries without a host, a date or a
    known action are ignored.
    """
    expiry = (
        col("expires_on").try_cast("date")
        if "expires_on" in entries.columns
        else lit(None).cast("date")
    )
    precedence = array_position(lit([BLOCK, ALLOW, REMOVE]), lower("action"))
    decision = struct(
        precedence,
        expiry.isNull(),
        expiry.alias("expires_on"),
        lower("action").alias("action"),
    )
    histories = (
        entries.filter((precedence > 0) & (_extract_host(col("pattern")) != ""))
        .groupBy(
            "list_name",
            concat(_extract_host(col("pattern")), _extract_path(col("pattern"))).alias(
                "pattern"
            ),
            col("listed_on").try_cast("date").alias("day"),
        )
        .agg(F.max(decision).alias("decision"))
        .filter("day IS NOT NULL")
        .groupBy("list_name", "pattern")
        .agg(
            expr(
                "array_sort(collect_list(struct(day, decision.action, decision.expires_on)))"
            ).alias("days")
        )
    )
    intervals_sql = """transform(days, (entry, place) -> struct(
        entry.action, entry.day AS valid_from, least(entry.expires_on, get(days, place + 1).day) AS valid_to))"""
    return histories.selectExpr(
        "list_name", "pattern", f"inline({intervals_sql})"
    ).filter(f"action != '{REMOVE}' AND (valid_to IS NULL OR valid_from < valid_to)")


def _candidate_patterns(max_labels: int, max_segments: int) -> Column:
    """Generate every pattern matching the ``capture`` struct, up to the given host label and path segment limits."""
    return expr(
        f"""flatten(transform(sequence(1, least(size(split(capture.host, '[.]')), {max_labels})), labels ->
            transform(sequence(0, least(size(split(capture.path, '/')) - 1, {max_segments})), segments -> struct(
                labels AS labels,
                segments AS segments,
                substring_index(capture.host, '.', -labels)
                    || substring_index(capture.path, '/', segments + 1) AS pattern
            ))))"""
    )


def flag_blocked_captures(
    captures: DataFrame, entries: DataFrame, timestamp_col: str = "fetched_at"
) -> DataFrame:
    """Add a ``blocked`` flag to each capture, based on its ``url`` and the fetch time in ``timestamp_col``.

    The deciding interval, if any, is added as ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``. Among the
    intervals active on the fetch date (in the session time zone), the most specific match applies: by host, then by
    path. Ties prefer an allow, then the list name that sorts last. Matching ignores case, scheme, user, port, query
    and fragment.

    The output has one row per input row. A capture without a URL or timestamp matches nothing and is not blocked.
    """
    intervals = stage(build_validity_intervals(entries))
    depth_exprs = (
        "max(size(split(substring_index(pattern, '/', 1), '[.]')))",
        "max(size(split(pattern, '/')) - 1)",
    )
    max_labels, max_segments = (
        depth or default
        for depth, default in zip(intervals.selectExpr(*depth_exprs).first(), (1, 0))
    )
    history = collect_list(
        struct("list_name", "action", "valid_from", "valid_to")
    ).alias("history")
    pattern_histories = intervals.groupBy("pattern").agg(history)

    # Captures with the same truncated host, truncated path and date share a join key and are evaluated only once.
    capture_key = struct(
        substring_index(_extract_host(col("url")), ".", -max_labels).alias("host"),
        substring_index(_extract_path(col("url")), "/", max_segments + 1).alias("path"),
        col(timestamp_col).try_cast("date").alias("day"),
    )
    distinct_keys = stage(captures.select(capture_key.alias("capture")).distinct())
    candidates = distinct_keys.select(
        "capture", inline(_candidate_patterns(max_labels, max_segments))
    )
    active_sql = "filter(history, entry -> entry.valid_from <= capture.day AND (capture.day < entry.valid_to) IS NOT FALSE)"
    precedence = struct(
        "labels",
        "segments",
        (col("action") == ALLOW).alias("allowed"),
        *_DECISION_COLUMNS[1:],
    )
    key_col = unique_column_name(captures, "capture")
    match_col = unique_column_name(captures, "best")
    best_matches = stage(
        lookup_join(
            candidates, pattern_histories, ["pattern"], "inner", spread="capture"
        )
        .selectExpr("capture", "labels", "segments", "pattern", f"inline({active_sql})")
        .groupBy(col("capture").alias(key_col))
        .agg(F.max(precedence).alias(match_col))
    )
    joined = lookup_join(
        captures.withColumn(key_col, capture_key),
        best_matches,
        [key_col],
        spread=spark_partition_id(),
    )
    blocked = col(match_col)["allowed"].eqNullSafe(False).alias("blocked")
    return joined.select(
        *other_columns(captures, _DECISION_COLUMNS),
        blocked,
        *(f"{match_col}.{name}" for name in _DECISION_COLUMNS[1:]),
    )
