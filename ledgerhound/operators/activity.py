"""Account activity aggregations beyond the model's features: by day, by burst, and by counterparty."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lag,
    least,
    lit,
    when,
)

from ledgerhound.functions.numeric import money_total, safe_divide
from ledgerhound.plans.lineage import materialize
from ledgerhound.plans.skew import fits_broadcast, lookup_join
from ledgerhound.schemas import ACCOUNT_MONTH
from ledgerhound.settings import DEFAULT_SETTINGS, FeatureSettings

MONEY_IN, MONEY_OUT = 1, 0


def _sum_amount_by_direction(direction: int) -> Column:
    return money_total(when(col("drcr") == direction, col("tx_amt")))


def daily_activity(
    transactions: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate transactions by account and day, with deltas from the account's previous active day."""
    daily_totals = (
        transactions.filter("tx_date IS NOT NULL")
        .groupBy("acct_nbr", "tx_date")
        .agg(
            count("*").alias("tx_count"),
            count_if(settings.is_night()).alias("night_count"),
            _sum_amount_by_direction(MONEY_IN).alias("money_in"),
            _sum_amount_by_direction(MONEY_OUT).alias("money_out"),
            F.min("pb_bal").alias("min_balance"),
        )
    )
    window = Window.partitionBy("acct_nbr").orderBy("tx_date")
    return daily_totals.withColumns(
        {
            "days_since_previous": col("tx_date").cast("bigint")
            - lag("tx_date").over(window),
            "count_change": col("tx_count") - lag("tx_count").over(window),
        }
    )


def pass_through(transactions: DataFrame) -> DataFrame:
    """Compute how much of each account's monthly inflow was paid out on the day it was received.

    Reversals (negative amounts) are ignored. Undated transactions count toward inflow only.
    """
    movements = transactions.withColumn(
        "tx_amt", when(col("tx_amt") > 0, col("tx_amt"))
    )
    daily_totals = movements.groupBy(*ACCOUNT_MONTH, "tx_date").agg(
        _sum_amount_by_direction(MONEY_IN).alias("received"),
        _sum_amount_by_direction(MONEY_OUT).alias("paid"),
    )
    pass_through_amount = when(col("tx_date").isNotNull(), least("received", "paid"))
    accounts = daily_totals.groupBy(*ACCOUNT_MONTH).agg(
        money_total("received").alias("money_in"),
        money_total(pass_through_amount).alias("passed_on"),
        count_if(pass_through_amount > 0).alias("pass_through_days"),
    )
    return accounts.withColumn(
        "pass_through_ratio", safe_divide(col("passed_on").cast("double"), "money_in")
    )


def single_day_bursts(transactions: DataFrame) -> DataFrame:
    """Build one burst per account and active day, as input to ``merge_bursts``."""
    return (
        transactions.filter("tx_date IS NOT NULL")
        .groupBy("acct_nbr", "tx_date")
        .agg(count("*").alias("tx_count"), money_total("tx_amt").alias("total_amount"))
        .selectExpr(
            "acct_nbr",
            "tx_date AS first_day",
            "tx_date AS last_day",
            "tx_count",
            "total_amount",
        )
    )


def merge_bursts(bursts: DataFrame) -> DataFrame:
    """Merge each account's overlapping or adjacent bursts into runs of consecutive active days."""
    window = Window.partitionBy("acct_nbr").orderBy("first_day")
    previous_max_day = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn(
            "follows_idle_day", col("first_day") > previous_max_day.cast("bigint") + 1
        )
        .withColumn("run", count_if("follows_idle_day").over(window))
        .groupBy("acct_nbr", "run")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("tx_count").alias("tx_count"),
            money_total("total_amount").alias("total_amount"),
        )
        .drop("run")
    )


def new_counterparties(transactions: DataFrame) -> DataFrame:
    """Count the counterparties each account transacted with for the first time in each month."""
    # The set is bounded by the number of monthly extracts, regardless of the pair's transaction volume.
    pairs = transactions.groupBy("acct_nbr", "own_trans_acct").agg(
        collect_set("data_month").alias("months")
    )
    accounts = (
        pairs.selectExpr(
            "*", "array_min(months) AS first_month", "explode(months) AS data_month"
        )
        .groupBy(*ACCOUNT_MONTH)
        .agg(
            count("own_trans_acct").alias("unique_counterparties"),
            expr(
                "count(own_trans_acct) FILTER (WHERE data_month = first_month) AS new_counterparties"
            ),
        )
    )
    return accounts.withColumns(
        {
            "new_counterparty_ratio": safe_divide(
                "new_counterparties", "unique_counterparties"
            ),
            "has_history": col("data_month")
            > F.min("data_month").over(Window.partitionBy("acct_nbr")),
        }
    )


def money_by_outcome(account_outcomes: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the account count, active account count, and total inflow and outflow for each ``outcome``."""
    accounts = transactions.groupBy("acct_nbr").agg(
        _sum_amount_by_direction(MONEY_IN).alias("received"),
        _sum_amount_by_direction(MONEY_OUT).alias("paid"),
    )
    return (
        account_outcomes.join(accounts, "acct_nbr", "left")
        .groupBy("outcome")
        .agg(
            count("*").alias("account_count"),
            count("paid").alias("active_accounts"),
            money_total("received").alias("money_in"),
            money_total("paid").alias("money_out"),
        )
    )


def cross_bank_dealings(transactions: DataFrame, account_list: DataFrame) -> DataFrame:
    """Aggregate each account's monthly transfers with counterparties that never appear in ``account_list``."""
    internal = (
        account_list.selectExpr("acct_nbr AS own_trans_acct")
        .distinct()
        .withColumn("is_own", lit(True))
    )
    pairs = transactions.groupBy(*ACCOUNT_MONTH, "own_trans_acct").agg(
        count("own_trans_acct").alias("transfers"),
        _sum_amount_by_direction(MONEY_IN).alias("money_in"),
        _sum_amount_by_direction(MONEY_OUT).alias("money_out"),
    )
    # Materialize for a shuffle join, which reads the pairs twice: once to detect hot keys and once to join.
    pairs = lookup_join(
        pairs if fits_broadcast(internal) else materialize(pairs),
        internal,
        ["own_trans_acct"],
        spread="acct_nbr",
    )
    is_external = expr("own_trans_acct IS NOT NULL AND is_own IS NULL")
    external_transfers = F.sum(when(is_external, col("transfers")).otherwise(0))
    return pairs.groupBy(*ACCOUNT_MONTH).agg(
        external_transfers.alias("cross_bank_count"),
        count_if(is_external).alias("cross_bank_counterparties"),
        safe_divide(external_transfers, F.sum("transfers")).alias("cross_bank_ratio"),
        money_total(when(is_external, col("money_in"))).alias("cross_bank_in"),
        money_total(when(is_external, col("money_out"))).alias("cross_bank_out"),
    )
