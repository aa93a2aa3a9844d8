"""Ordinal encoding of string columns. The mapping is a DataFrame because cardinality can reach one value per customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ledgerhound.plans.lineage import stage
from ledgerhound.plans.ordering import with_rank
from ledgerhound.plans.skew import KeySample, fits_broadcast, lookup_join

UNKNOWN_CODE = -1


def fit_ordinal_encoding(
    df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Map each distinct ``value`` to its 0-based index in code point order, per group and ``attribute``."""
    values = (
        df.unpivot(list(groups), list(columns), "attribute", "value")
        .filter("value IS NOT NULL")
        .distinct()
    )
    ranked = with_rank(values, ["value"], [*groups, "attribute"])
    return stage(ranked.selectExpr(*groups, "attribute", "value", "rank - 1 AS code"))


def apply_ordinal_encoding(
    df: DataFrame,
    mapping: DataFrame,
    columns: Sequence[str],
    groups: Sequence[str] = (),
    spread: str | None = None,
) -> DataFrame:
    """Replace each of ``columns`` with ``<column>_code``. Nulls and unseen values get ``UNKNOWN_CODE``."""
    can_broadcast = fits_broadcast(mapping)
    encoded = df
    sample = KeySample(df.select(*groups, *columns))
    for column in columns:
        codes = mapping.filter(col("attribute") == column).selectExpr(
            *groups, f"value AS {column}", "code"
        )
        # Staging gives each column's codes their own size estimate, so they may be broadcast even if the mapping can't.
        codes = codes if can_broadcast else stage(codes)
        encoded = lookup_join(
            encoded, codes, [*groups, column], spread=spread, keys_from=sample
        )
        encoded = encoded.withColumn(
            f"{column}_code", coalesce("code", lit(UNKNOWN_CODE))
        ).drop(column, "code")
    return encoded.select(
        *df.drop(*columns).columns, *(f"{column}_code" for column in columns)
    )
