"""Run parameters shared by every job.

One frozen object carries the date window, the run date and the business
thresholds, so a job never reads the wall clock or a global setting.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one build of the marts.

    start_date: first order, campaign start and spend day that is kept.
    as_of: the run date; it closes the date window and anchors recency,
        tenure and campaign status.
    high/medium/low_value_threshold: lifetime dollars of the customer
        value tiers.
    high_ctr_threshold, high_conversion_threshold: daily rates above which
        an ad spend day is flagged.
    """

    start_date: dt.date = dt.date(2020, 1, 1)
    as_of: dt.date = field(default_factory=dt.date.today)
    high_value_threshold: Decimal = Decimal("1000")
    medium_value_threshold: Decimal = Decimal("500")
    low_value_threshold: Decimal = Decimal("100")
    high_ctr_threshold: Decimal = Decimal("0.05")
    high_conversion_threshold: Decimal = Decimal("0.10")
    high_spend_threshold: Decimal = Decimal("100")

    def with_as_of(self, as_of: dt.date) -> "RunConfig":
        return RunConfig(
            start_date=self.start_date,
            as_of=as_of,
            high_value_threshold=self.high_value_threshold,
            medium_value_threshold=self.medium_value_threshold,
            low_value_threshold=self.low_value_threshold,
            high_ctr_threshold=self.high_ctr_threshold,
            high_conversion_threshold=self.high_conversion_threshold,
            high_spend_threshold=self.high_spend_threshold,
        )


# The shipped data set was extracted on 2025-01-31; its jobs run as of that day.
DATASET_RUN_DATE = dt.date(2025, 1, 31)
DATASET_CONFIG = RunConfig(as_of=DATASET_RUN_DATE)

# Freshness reports on the shipped data set are evaluated at this moment.
DATASET_FRESHNESS_NOW = dt.datetime(2025, 2, 1, 6, 0, 0)
