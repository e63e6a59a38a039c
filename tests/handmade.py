"""A small shop, made up for the tests, whose expected marts were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

D = dt.date
T = dt.datetime

CUSTOMERS = "id long, first_name string, last_name string, email string, created_at timestamp_ntz, updated_at timestamp_ntz"
ORDERS = "id long, customer_id long, order_date date, status string, created_at timestamp_ntz, updated_at timestamp_ntz"
PAYMENTS = "id string, order_id long, payment_method string, amount long, created_at timestamp_ntz"
CAMPAIGNS = (
    "campaign_id long, campaign_name string, channel string, start_date date, end_date date, "
    "budget decimal(18,2), created_at timestamp_ntz, updated_at timestamp_ntz"
)
AD_SPEND = "campaign_id long, date date, spend decimal(18,2), impressions long, clicks long, conversions long"

customers = [
    (1, "Ada", "Lee", "Ada@GMAIL.com", T(2023, 12, 31, 23, 59), T(2024, 1, 1)),
    (2, None, "Ray", "ray@yahoo.com", T(2024, 3, 1), None),
    (3, "Kim", "Oh", "nope", T(2024, 1, 1), None),
    (4, "Sam", "Poe", "sam@example.org", None, None),
]
orders = [
    (10, 1, D(2024, 1, 6), "delivered", T(2024, 1, 6, 6), T(2024, 1, 7)),
    (11, 1, D(2024, 1, 16), "cancelled", T(2024, 1, 16, 23), T(2024, 1, 17)),
    # an older version of order 12 that the later row supersedes
    (12, 1, D(2024, 3, 6), "pending", T(2024, 3, 6, 12), T(2024, 3, 6, 13)),
    (12, 1, D(2024, 3, 6), "delivered", T(2024, 3, 6, 12), T(2024, 3, 8)),
    (13, 2, D(2024, 3, 1), "delivered", T(2024, 3, 1, 18), None),
    (14, 1, D(2019, 12, 31), "delivered", T(2019, 12, 31, 9), None),
]
payments = [
    ("p1", 10, "credit_card", 8000, T(2024, 1, 6, 10, 0, 59)),
    ("p2", 10, "coupon", 2000, T(2024, 1, 6, 10, 1, 1)),
    ("p2", 10, "coupon", 2000, T(2024, 1, 6, 10, 1, 1)),  # delivered twice
    ("p3", 11, "cash", 5000, T(2024, 1, 16, 23, 30)),
    ("p4", 12, "gift_card", 45000, T(2024, 3, 6, 12, 5)),
    ("p5", 12, "cash", 0, T(2024, 3, 6, 12, 6)),
]
campaigns = [
    (1, "Spring", "search", D(2024, 3, 1), D(2024, 3, 31), Decimal("1000"), None, None),
    (2, "Launch", "social", D(2024, 4, 10), None, None, None, None),
    (3, "Winter", "email", D(2024, 1, 1), D(2024, 1, 31), Decimal("500"), None, None),
]
ad_spend = [
    (1, D(2024, 3, 1), Decimal("100.00"), 1000, 50, 5),
    (1, D(2024, 3, 20), Decimal("2.01"), 1000, 200, 0),
    (1, D(2024, 3, 21), Decimal("5.00"), 10, 11, 0),
]

TABLES = {
    "raw_customers": (customers, CUSTOMERS),
    "raw_orders": (orders, ORDERS),
    "raw_payments": (payments, PAYMENTS),
    "raw_campaigns": (campaigns, CAMPAIGNS),
    "raw_ad_spend": (ad_spend, AD_SPEND),
}
AS_OF = D(2024, 3, 31)
