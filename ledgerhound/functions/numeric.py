"""Arithmetic expressions with explicit rounding and division-by-zero behaviour."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, rint, try_divide, when

from ledgerhound.schemas import MONEY, MONEY_TOTAL

SCORE_PLACES = 4


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce_zero(try_divide(numerator, denominator))


def round_double(value: Column, places: int) -> Column:
    """Round to ``places`` decimal places by scaling up, rounding half to even and scaling back."""
    return rint(value * 10**places) / 10**places


def round_score(score: Column | str) -> Column:
    """Round a probability half to even, to the four decimal places used in published scores."""
    return bround(score, SCORE_PLACES)


def round_count_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two integers and round half to even; null if the denominator is zero.

    Scaling before dividing keeps rounding ties exactly representable in binary. Adding 0 normalises -0.0 to 0.0.
    """
    return (
        rint(try_divide(numerator * float(10**places), denominator)) / 10**places + 0.0
    )


def round_money_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide an amount by an amount or count, as a double rounded half to even; null if the denominator is zero.

    Whole cents are divided as doubles where the result is exact, which is much faster than decimal division.
    """
    numerator_cents, denominator_cents = (
        rint(value.cast("double") * 100) for value in (numerator, denominator)
    )
    decimal_ratio = bround(
        try_divide(numerator, denominator.cast("decimal(20,2)")), places
    )
    is_exact = F.abs(numerator_cents) < 2**52 / 10**places
    return when(
        is_exact, round_count_ratio(numerator_cents, denominator_cents, places)
    ).otherwise(decimal_ratio)


def money_mean(total: Column, count: Column) -> Column:
    """Return the mean amount as a decimal, rounded half to even to the cent; null if ``count`` is zero."""
    return bround(try_divide(total, count), 2).cast(MONEY)


def money_total(amount: Column | str) -> Column:
    """Return an aggregate that sums the amounts, defaulting to 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL)
