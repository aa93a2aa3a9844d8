"""Configuration that must match between training and scoring: feature settings and the decision threshold."""

import logging
import math
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from ledgerhound.schemas import DEFAULT_THRESHOLD
from ledgerhound.sources import files
from ledgerhound.sources.versions import current_version

log = logging.getLogger(__name__)

SETTINGS_FILE = "feature_settings.json"
THRESHOLD_FILE = "threshold.txt"


@dataclass(frozen=True)
class FeatureSettings:
    """Parameters that define the risk signals used by the features."""

    # 00:00 to 05:59.
    night_hours: tuple[int, ...] = (0, 1, 2, 3, 4, 5)
    # ATM, web and mobile.
    risky_channels: tuple[int, ...] = (15, 17, 18)
    # An amount counts as large if it exceeds this multiple of the account's mean.
    large_amount_factor: int = 2
    # Rule score weights, in integer tenths so that equal scores compare equal without floating-point error.
    shared_address_tenths: int = 3
    shared_device_tenths: int = 3
    revived_tenths: int = 2
    digital_tenths: int = 2
    # An account counts as digital if the mean of its digital flag exceeds this value.
    digital_share: float = 0.8

    def is_night(self) -> Column:
        return coalesce(col("tx_time").isin(list(self.night_hours)), lit(False))

    def is_risky_channel(self) -> Column:
        return coalesce(col("channel_code").isin(list(self.risky_channels)), lit(False))

    def is_large_amount(self, mean_amount: Column) -> Column:
        return coalesce(
            col("tx_amt") > mean_amount * self.large_amount_factor, lit(False)
        )

    def rule_score(
        self,
        shared_ip: Column,
        shared_device: Column,
        reactivated: Column,
        digital_mean: Column,
    ) -> Column:
        """Compute the rule-based risk score. Null signals add nothing, but a null ``reactivated`` yields null."""
        score_tenths = (
            when(shared_ip, self.shared_address_tenths).otherwise(0)
            + when(shared_device, self.shared_device_tenths).otherwise(0)
            + reactivated.cast("bigint") * self.revived_tenths
            + when(digital_mean > self.digital_share, self.digital_tenths).otherwise(0)
        )
        return score_tenths / 10

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(
            spark, f"{current_version(spark, folder)}/{SETTINGS_FILE}", asdict(self)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureSettings":
        """Load the settings saved in ``folder``. If there are none, log a warning and return the defaults."""
        try:
            saved_values = files.read_json(
                spark, f"{current_version(spark, folder)}/{SETTINGS_FILE}"
            )
        except FileNotFoundError:
            log.warning("No feature settings in %s; using the defaults", folder)
            return cls()
        return cls.of(saved_values)

    @classmethod
    def of(cls, values: dict) -> "FeatureSettings":
        """Build settings from a dict of JSON or command-line values, converting lists to tuples."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in values.items()
            }
        )


DEFAULT_SETTINGS = FeatureSettings()


def save_threshold(spark: SparkSession, folder: str, threshold: float) -> None:
    files.write_text(
        spark,
        f"{current_version(spark, folder)}/{THRESHOLD_FILE}",
        repr(float(threshold)),
    )


def load_threshold(spark: SparkSession, folder: str | None) -> float:
    """Load the saved threshold, or return the default if ``folder`` is None or the value is missing or unreadable."""
    if folder is None:
        return DEFAULT_THRESHOLD
    try:
        threshold = float(
            files.read_text(spark, f"{current_version(spark, folder)}/{THRESHOLD_FILE}")
        )
    except (FileNotFoundError, ValueError, Py4JJavaError):
        threshold = math.nan
    if not math.isfinite(threshold):
        log.warning("No readable threshold in %s; using %s", folder, DEFAULT_THRESHOLD)
        return DEFAULT_THRESHOLD
    return threshold
