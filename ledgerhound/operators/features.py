"""Compute 32 behavioural features per account and month, in five feature groups.

Undefined features, such as the standard deviation of a single amount, are filled with 0, but only after
any derived features have been computed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    inline,
    lag,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from ledgerhound.functions.numeric import (
    round_count_ratio,
    round_double,
    round_money_ratio,
)
from ledgerhound.operators import history
from ledgerhound.operators.history import HISTORY_INPUTS, IS_BUSY, SLICE, with_history
from ledgerhound.operators.lists import get_valid_rows
from ledgerhound.plans.lineage import materialize
from ledgerhound.schemas import ACCOUNT_MONTH, require_columns
from ledgerhound.settings import DEFAULT_SETTINGS, FeatureSettings

# Feature names and types, in model input order.
AMOUNT_SCHEMA = {
    "avg_tx_amount": "double",
    "std_tx_amount": "double",
    "max_tx_amount": "double",
    "min_tx_amount": "double",
    "total_tx_amount": "double",
    "avg_balance": "double",
    "min_balance": "double",
    "large_tx_ratio": "double",
    "balance_usage_ratio": "double",
}
TIME_PATTERN_SCHEMA = {
    "high_risk_hour_ratio": "double",
    "high_risk_hour_count": "bigint",
    "avg_tx_interval_hours": "double",
    "std_tx_interval_hours": "double",
    "min_tx_interval_hours": "double",
    "avg_daily_tx_count": "double",
    "std_daily_tx_count": "double",
}
CHANNEL_SCHEMA = {
    "high_risk_channel_ratio": "double",
    "high_risk_channel_count": "bigint",
    "channel_diversity": "bigint",
    "main_channel": "bigint",
    "channel_change_ratio": "double",
}
COUNTERPARTY_SCHEMA = {
    "unique_counterparties": "bigint",
    "total_transactions": "bigint",
    "top_counterparty_ratio": "double",
    "counterparty_diversity_ratio": "double",
}
RISK_INDICATOR_SCHEMA = {
    "total_ip_reuse": "bigint",
    "max_ip_reuse": "bigint",
    "total_uuid_reuse": "bigint",
    "max_uuid_reuse": "bigint",
    "has_cancel_no_contact": "bigint",
    "digital_service_ratio": "double",
    "risk_score": "double",
}
FEATURE_SCHEMA = {
    **AMOUNT_SCHEMA,
    **TIME_PATTERN_SCHEMA,
    **CHANNEL_SCHEMA,
    **COUNTERPARTY_SCHEMA,
    **RISK_INDICATOR_SCHEMA,
}
FEATURE_NAMES = list(FEATURE_SCHEMA)

# Stored alongside the features to weight accounts in training and to track row freshness.
ACTIVITY_SCHEMA = {"tx_count": "bigint", "last_tx_seq": "bigint"}
FEATURE_TABLE_SCHEMA = {
    "data_month": "int",
    "acct_nbr": "string",
    **FEATURE_SCHEMA,
    **ACTIVITY_SCHEMA,
}

SHARING_INPUTS = ["same_number_ip", "same_number_uuid"]
ACCOUNT_FLAG_INPUTS = ["cancel_no_contact", "is_digital"]
FEATURE_INPUTS = [
    *HISTORY_INPUTS,
    "tx_time",
    "pb_bal",
    "own_trans_acct",
    *SHARING_INPUTS,
]

Aggregates = dict[str, Column]


def _aggregate_by_account_month(df: DataFrame, aggregates: Aggregates) -> DataFrame:
    return df.groupBy(*ACCOUNT_MONTH).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def _finalize_features(
    accounts: DataFrame, schema: dict[str, str], *passthrough_cols: str
) -> DataFrame:
    filled = (
        f"coalesce(cast({name} AS {dtype}), 0) AS {name}"
        for name, dtype in schema.items()
    )
    return accounts.selectExpr(*ACCOUNT_MONTH, *filled, *passthrough_cols)


def _ratio_and_count_aggregates(prefix: str, condition: Column) -> Aggregates:
    count = count_if(condition)
    return {f"{prefix}_ratio": count / F.count("*"), f"{prefix}_count": count}


def _amount_aggregates() -> Aggregates:
    return {
        "avg_tx_amount": round_money_ratio(F.sum("tx_amt"), F.count("tx_amt"), 2),
        # Use exact offsets from the minimum, because doubles lose cent precision on very large amounts.
        "std_tx_amount": round_double(stddev_samp("above_lowest_amount"), 2),
        "max_tx_amount": F.max("tx_amt"),
        "min_tx_amount": F.min("tx_amt"),
        "total_tx_amount": F.sum("tx_amt"),
        "avg_balance": round_money_ratio(F.sum("pb_bal"), F.count("pb_bal"), 2),
        "min_balance": F.min("pb_bal"),
        "large_tx_ratio": F.expr("count_if(is_large_amount) / count(*)"),
    }


def _with_balance_usage(accounts: DataFrame) -> DataFrame:
    usage = round_money_ratio(col("total_tx_amount"), col("avg_balance") + 1, 4)
    return accounts.withColumn("balance_usage_ratio", usage)


def _tx_interval_aggregates() -> Aggregates:
    # Take the daily count from each day's first transaction only, so each active day is counted once.
    daily_count = F.expr(
        "if(tx_date IS NOT NULL AND gap_hours IS DISTINCT FROM 0, day_tx_count, NULL)"
    )
    return {
        "avg_tx_interval_hours": round_count_ratio(
            F.sum("gap_hours"), F.count("gap_hours"), 2
        ),
        "std_tx_interval_hours": round_double(stddev_samp("gap_hours"), 2),
        "min_tx_interval_hours": F.min("gap_hours"),
        "avg_daily_tx_count": round_count_ratio(
            F.count("tx_date"), F.count(daily_count), 2
        ),
        "std_daily_tx_count": round_double(stddev_samp(daily_count), 2),
    }


def _night_activity_aggregates(settings: FeatureSettings) -> Aggregates:
    return _ratio_and_count_aggregates("high_risk_hour", settings.is_night())


def _risky_channel_aggregates(settings: FeatureSettings) -> Aggregates:
    return _ratio_and_count_aggregates("high_risk_channel", settings.is_risky_channel())


def _channel_change_aggregates() -> Aggregates:
    return {"channel_change_ratio": F.expr("count_if(channel_changed) / count(*)")}


def _shared_access_aggregates(rows_carry_markers: bool) -> Aggregates:
    aggregates = {
        "total_ip_reuse": F.sum("same_number_ip"),
        "max_ip_reuse": F.max("same_number_ip"),
        "total_uuid_reuse": F.sum("same_number_uuid"),
        "max_uuid_reuse": F.max("same_number_uuid"),
    }
    if rows_carry_markers:
        aggregates["has_cancel_no_contact"] = F.max("cancel_no_contact")
        aggregates["digital_service_ratio"] = avg("is_digital")
    return aggregates


def _count_value_usage(transactions: DataFrame, *columns: str) -> DataFrame:
    """Count rows per account, month and value. Two-stage aggregation distributes a hot key's values across tasks."""
    return transactions.groupBy(*ACCOUNT_MONTH, *columns).agg(
        F.count("*").alias("rows")
    )


def _channel_mix_aggregates() -> Aggregates:
    # Most frequent channel, lowest code on ties. A numeric ordering key, unlike a struct, avoids a sort aggregate.
    main_channel = F.expr(f"max_by(channel_code, rows * {2**32}BD - channel_code)")
    return {"channel_diversity": F.count("channel_code"), "main_channel": main_channel}


def _counterparty_mix_aggregates() -> Aggregates:
    transfer_count = when(col("own_trans_acct").isNotNull(), col("rows"))
    return {
        "unique_counterparties": F.count(transfer_count),
        "total_transactions": F.sum(transfer_count),
        "top_counterparty_ratio": F.max(transfer_count) / F.sum(transfer_count),
        "counterparty_diversity_ratio": round_count_ratio(
            F.count(transfer_count), F.sum(transfer_count), 4
        ),
    }


def _single_slice_mix_aggregates() -> Aggregates:
    """Build the channel and counterparty mix aggregates for single-slice accounts.

    Each value's occurrences are numbered: counting the 1s gives the distinct count, and the last is its frequency.
    """
    distinct_count = count_if(col("own_trans_acct_use") == 1)
    transfer_count = F.count("own_trans_acct_use")
    return {
        "channel_diversity": count_if(col("channel_code_use") == 1),
        "main_channel": F.expr(
            f"max_by(channel_code, channel_code_use * {2**32}L - channel_code)"
        ),
        "unique_counterparties": distinct_count,
        "total_transactions": transfer_count,
        "top_counterparty_ratio": try_divide(
            F.max("own_trans_acct_use"), transfer_count
        ),
        "counterparty_diversity_ratio": round_count_ratio(
            distinct_count, transfer_count, 4
        ),
    }


def _aggregate_busy_accounts(sliced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute channel and counterparty mixes and slice totals for high-volume accounts in one pass, without sorting."""
    mix_aggs = _channel_mix_aggregates() | _counterparty_mix_aggregates()
    slice_aggs = history.slice_aggregates()
    # Expand each transaction into three rows: one each for its channel, counterparty and slice.
    stack_expr = f"""stack(3,
        channel_code, NULL, NULL, NULL, NULL, NULL, NULL,
        NULL, own_trans_acct, NULL, NULL, NULL, NULL, NULL,
        NULL, NULL, {SLICE}, tx_seq, tx_date, tx_amt, channel_code
    ) AS (channel, own_trans_acct, {SLICE}, tx_seq, tx_date, tx_amt, channel_code)"""
    summary = materialize(
        sliced.filter(IS_BUSY)
        .selectExpr(*ACCOUNT_MONTH, stack_expr)
        .filter(
            f"channel IS NOT NULL OR own_trans_acct IS NOT NULL OR {SLICE} IS NOT NULL"
        )
        .groupBy(*ACCOUNT_MONTH, SLICE, "channel", "own_trans_acct")
        .agg(*(expr.alias(name) for name, expr in slice_aggs.items()))
        .withColumnRenamed("channel", "channel_code")
        .groupBy(*ACCOUNT_MONTH, SLICE)
        .agg(
            *(expr.alias(name) for name, expr in mix_aggs.items()),
            *(F.max(name).alias(name) for name in slice_aggs),
        )
    )
    is_slice = col(SLICE).isNotNull()
    return summary.filter(~is_slice).select(*ACCOUNT_MONTH, *mix_aggs), summary.filter(
        is_slice
    )


def _select_account_flags(account_list: DataFrame) -> DataFrame:
    return get_valid_rows(account_list, "acct_nbr").selectExpr(
        *ACCOUNT_MONTH,
        "cancel_no_contact AS has_cancel_no_contact",
        "is_digital AS digital_service_ratio",
    )


def _with_rule_score(
    accounts: DataFrame, account_list: DataFrame | None, settings: FeatureSettings
) -> DataFrame:
    if account_list is not None:
        # Account list flags are constant per account and month, so join them after aggregation.
        accounts = accounts.join(
            _select_account_flags(account_list), ACCOUNT_MONTH, "left"
        )
    signals = [
        "total_ip_reuse > 0",
        "total_uuid_reuse > 0",
        "has_cancel_no_contact",
        "digital_service_ratio",
    ]
    return accounts.withColumn("risk_score", settings.rule_score(*map(F.expr, signals)))


def amount_features(
    transactions: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute amount and balance statistics, without distinguishing inflows from outflows."""
    return _finalize_features(
        _with_balance_usage(
            _aggregate_by_account_month(
                with_history(transactions, settings), _amount_aggregates()
            )
        ),
        AMOUNT_SCHEMA,
    )


def time_pattern_features(
    transactions: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute night activity, transaction intervals at day granularity, and transactions per active day."""
    daily_totals = transactions.groupBy(*ACCOUNT_MONTH, "tx_date").agg(
        F.count("*").alias("rows"), count_if(settings.is_night()).alias("night_rows")
    )
    # Only a day's first transaction has a nonzero gap, so only one row per day needs to be sorted.
    previous_day = lag("tx_date").over(
        Window.partitionBy(*ACCOUNT_MONTH).orderBy("tx_date")
    )
    daily_totals = daily_totals.withColumn(
        "gap", 24 * (col("tx_date").cast("double") - previous_day)
    )
    daily_count = when(col("tx_date").isNotNull(), col("rows"))
    num_gaps = F.sum(daily_count) - 1.0
    gap_sum = F.sum("gap")
    sum_squares = F.expr("sum(gap * gap)")
    aggregates = {
        "high_risk_hour_ratio": F.sum("night_rows") / F.sum("rows"),
        "high_risk_hour_count": F.sum("night_rows"),
        "avg_tx_interval_hours": round_count_ratio(gap_sum, num_gaps, 2),
        "std_tx_interval_hours": round_double(
            sqrt(
                try_divide(
                    num_gaps * sum_squares - gap_sum**2, num_gaps * (num_gaps - 1)
                )
            ),
            2,
        ),
        "min_tx_interval_hours": when(F.max(daily_count) == 1, F.min("gap")),
        "avg_daily_tx_count": round_count_ratio(
            F.sum(daily_count), F.count(daily_count), 2
        ),
        "std_daily_tx_count": round_double(stddev_samp(daily_count), 2),
    }
    return _finalize_features(
        _aggregate_by_account_month(daily_totals, aggregates), TIME_PATTERN_SCHEMA
    )


def channel_features(
    transactions: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute high-risk channel usage, the most frequent channel, and the channel change rate."""
    accounts = _aggregate_by_account_month(
        with_history(transactions),
        _risky_channel_aggregates(settings) | _channel_change_aggregates(),
    )
    channel_mix = _aggregate_by_account_month(
        _count_value_usage(transactions, "channel_code"), _channel_mix_aggregates()
    )
    return _finalize_features(
        accounts.join(channel_mix, ACCOUNT_MONTH, "left"), CHANNEL_SCHEMA
    )


def counterparty_features(transactions: DataFrame) -> DataFrame:
    """Compute counterparty counts and concentration. ``total_transactions`` excludes cash transactions."""
    return _finalize_features(
        _aggregate_by_account_month(
            _count_value_usage(transactions, "own_trans_acct"),
            _counterparty_mix_aggregates(),
        ),
        COUNTERPARTY_SCHEMA,
    )


def risk_indicator_features(
    transactions: DataFrame,
    account_list: DataFrame | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute IP address and device reuse, account flags, and the rule-based score that combines them."""
    accounts = _aggregate_by_account_month(
        transactions, _shared_access_aggregates(rows_carry_markers=account_list is None)
    )
    return _finalize_features(
        _with_rule_score(accounts, account_list, settings), RISK_INDICATOR_SCHEMA
    )


def _history_aggregates(
    settings: FeatureSettings, rows_carry_markers: bool
) -> Aggregates:
    return {
        **_amount_aggregates(),
        **_night_activity_aggregates(settings),
        **_tx_interval_aggregates(),
        **_risky_channel_aggregates(settings),
        **_channel_change_aggregates(),
        **_shared_access_aggregates(rows_carry_markers),
        "tx_count": F.count("*"),
        "last_tx_seq": F.max("tx_seq"),
    }


def build_features(
    transactions: DataFrame,
    account_list: DataFrame | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    with_label: bool = False,
) -> DataFrame:
    """Build all five feature groups (``FEATURE_TABLE_SCHEMA``) for each account and month with transactions.

    Account flags come from ``account_list`` if provided, otherwise from the transaction columns.
    ``with_label`` adds the maximum ``is_fraud`` of the labelled transactions.
    """
    rows_carry_markers = account_list is None
    label_cols = ["is_fraud"] if with_label else []
    required_cols = [
        *FEATURE_INPUTS,
        *(ACCOUNT_FLAG_INPUTS if rows_carry_markers else []),
        *label_cols,
    ]
    transactions = require_columns(transactions, required_cols, "the transaction table")
    aggregates = _history_aggregates(settings, rows_carry_markers) | {
        name: F.max(name) for name in label_cols
    }
    sliced = history.with_slices(transactions)
    busy_mixes, busy_slices = _aggregate_busy_accounts(sliced)
    enriched = history.with_sliced_history(
        sliced, busy_slices, settings, numbered=["own_trans_acct", "channel_code"]
    )
    mix_aggs = _single_slice_mix_aggregates()
    accounts = (
        _with_balance_usage(
            _aggregate_by_account_month(enriched, aggregates | mix_aggs)
        )
        .join(
            busy_mixes.withColumnsRenamed({name: f"busy_{name}" for name in mix_aggs}),
            ACCOUNT_MONTH,
            "left",
        )
        .withColumns({name: coalesce(f"busy_{name}", name) for name in mix_aggs})
    )
    return _finalize_features(
        _with_rule_score(accounts, account_list, settings),
        FEATURE_SCHEMA | ACTIVITY_SCHEMA,
        *label_cols,
    )


def build_features_prepartitioned(
    transactions: DataFrame, account_list: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Variant of ``build_features`` for transactions partitioned by ``acct_nbr``, with no high-volume accounts.

    Avoids reshuffling the transactions and their aggregates. ``account_list`` must be a single month's snapshot,
    and is applied to all transaction months.
    """
    accounts = _aggregate_by_account_month(
        history.with_history_prepartitioned(transactions, settings),
        _history_aggregates(settings, False),
    )
    stack_expr = "stack(2, channel_code, NULL, NULL, own_trans_acct) AS (channel_code, own_trans_acct)"
    value_counts = _count_value_usage(
        transactions.selectExpr(*ACCOUNT_MONTH, stack_expr),
        "channel_code",
        "own_trans_acct",
    )
    mix_features = _aggregate_by_account_month(
        value_counts, _channel_mix_aggregates() | _counterparty_mix_aggregates()
    )
    mix_features = mix_features.withColumnsRenamed(
        {"data_month": "_month", "acct_nbr": "_account"}
    )
    # Use a range condition: equality would make the month a join key and shuffle both sides.
    same_account_month = F.expr(
        "acct_nbr = _account AND data_month >= _month AND data_month <= _month"
    )
    accounts = _with_balance_usage(accounts).join(
        mix_features, same_account_month, "left"
    )
    accounts = accounts.join(
        _select_account_flags(account_list).drop("data_month"), "acct_nbr", "left"
    )
    return _finalize_features(
        _with_rule_score(accounts, None, settings), FEATURE_SCHEMA | ACTIVITY_SCHEMA
    )


def compare_settings(
    transactions: DataFrame, settings_by_name: dict[str, FeatureSettings]
) -> DataFrame:
    """Compute the night activity and high-risk channel features for each settings variant in one pass."""
    variants = []
    for name, settings in settings_by_name.items():
        aggregates = _night_activity_aggregates(settings) | _risky_channel_aggregates(
            settings
        )
        feature_cols = (expr.alias(feature) for feature, expr in aggregates.items())
        variants.append(
            struct(lit(name).alias("settings"), struct(*feature_cols).alias("values"))
        )
    accounts = _aggregate_by_account_month(transactions, {"variants": array(*variants)})
    return accounts.select(*ACCOUNT_MONTH, inline("variants")).select(
        "settings", *ACCOUNT_MONTH, "values.*"
    )


def feature_array() -> Column:
    """Return the feature values as an array of doubles, in ``FEATURE_NAMES`` order."""
    return F.expr(f"array({', '.join(FEATURE_NAMES)})")


def feature_name(index_expr: str) -> Column:
    """Return the name of the feature at a 0-based index into ``feature_array``."""
    return F.expr(f"array{tuple(FEATURE_NAMES)}[{index_expr}] AS feature")
