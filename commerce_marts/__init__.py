"""Commerce marts on Spark.

Turns raw customer, order, payment, campaign and ad-spend tables into
analysis-ready tables: order histories, customer segments and RFM scores,
lifetime value, monthly revenue growth, campaign performance, customer
change history, data-quality checks and freshness reports.
"""

from commerce_marts.config import RunConfig

__all__ = ["RunConfig"]
