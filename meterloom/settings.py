"""Thresholds and state names used to validate and meter readings."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, lit


@dataclass(frozen=True)
class Settings:
    """Configuration for metering and for the range, fault, spike and silence rules.

    Attributes:
        min_value, max_value: The valid range of ``value``, inclusive.
        fault_state, active_state: State names, compared exactly.
        spike_history: How many preceding readings form a reading's baseline.
        spike_sigmas: The spike threshold, in standard deviations from the baseline.
        silence_interval_s: Devices that report at least this often must have data every hour.
        whole_seconds: Whether hourly metering floors timestamps to seconds before
            subtracting them. If ``False``, fractional seconds are preserved.
    """

    min_value: float = 0.0
    max_value: float = 1000.0
    fault_state: str = "FAULT"
    active_state: str = "ACTIVE"
    spike_history: int = 30
    spike_sigmas: float = 5.0
    silence_interval_s: int = 300
    whole_seconds: bool = True

    def __post_init__(self) -> None:
        if self.min_value > self.max_value:
            raise ValueError("min_value must not exceed max_value")
        if self.spike_history < 2:
            raise ValueError("spike_history must be at least 2")

    def in_range(self) -> Column:
        """Check whether ``value`` is within the valid range; never true for null or NaN."""
        return col("value").between(self.min_value, self.max_value)

    def out_of_range(self) -> Column:
        """Check whether ``value`` is outside the valid range; never true for null or NaN."""
        return ~self.in_range() & ~isnan("value")

    def is_fault(self, state_col: str = "state") -> Column:
        """Check whether the column equals the fault state; false for null."""
        return col(state_col).eqNullSafe(self.fault_state)

    def is_active(self, state_col: str = "state") -> Column:
        """Check whether the column equals the active state; false for null."""
        return col(state_col).eqNullSafe(self.active_state)

    def must_fill_every_hour(self) -> Column:
        """Check whether a device's expected interval makes it subject to the silence rule."""
        return coalesce(
            col("expected_interval_s") <= self.silence_interval_s, lit(False)
        )


DEFAULT_SETTINGS = Settings()

# Default split point for queries that compare two periods or use a holdout period.
DEFAULT_CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)
