"""Sales warehouse on Spark: bronze ingest, silver cleansing, a gold star schema and sales analytics.

The library turns raw CRM and ERP extracts of a retailer into typed bronze tables, cleanses them into
silver tables, models a customer/product/sales star schema and computes KPIs, rankings, trends,
segments and per-customer and per-product reports. Every step is a DataFrame function built from
Spark's own operators, so Catalyst plans and distributes the work.
"""

from datetime import date, datetime

AS_OF = date(2025, 6, 30)
"""Reference date of the analyses shipped with the data set (ages, recency, future birth dates)."""

LOADED_AT = datetime(2025, 6, 30, 0, 0, 0)
"""Load stamp written to dwh_create_date by the silver load of the shipped data set."""
