"""Default run parameters of the jobs and reports.

The shipped usage history runs from 2026-01-01 to 2026-07-01; these instants place the
scheduled runs at the end of it. Every job takes them as keyword arguments.
"""

from __future__ import annotations

# Instant of the operator and anomaly reports.
REPORT_AS_OF = "2026-06-30T18:30:00Z"
# Instant of the tenant dashboard queries.
DASHBOARD_AS_OF = "2026-06-30T12:30:00Z"
# When the hourly windows read by the anomaly job were last built.
WINDOWS_BUILT_AT = "2026-06-30T18:20:00Z"
# Monthly invoice run: bills the month before it.
INVOICE_RUN_AT = "2026-07-01T00:00:00Z"
# Backfill run: bills every earlier month still lacking an invoice.
BACKFILL_AS_OF = "2026-07-01T06:00:00Z"
# Mid-month forecast of the running month's bills.
FORECAST_AS_OF = "2026-06-16T00:00:00Z"
# First hourly usage check of the replayed history.
FIRST_CHECK = "2026-01-01T01:00:00Z"
# Billing months reported by the plan and period-usage reports.
FIRST_BILLING_MONTH = "2026-01-01T00:00:00Z"
LAST_BILLING_MONTH = "2026-06-01T00:00:00Z"
# Shared secret that signs payment notices (ASCII).
PAYMENT_SECRET = b"whsec_synthetic_4f1d9c0b7e2a46a8b35c"
# Tenant usage filter: closed range and key prefix pattern.
USAGE_FILTER_START = "2026-06-01T00:00:00Z"
USAGE_FILTER_END = "2026-06-30T23:59:59Z"
USAGE_FILTER_PREFIX = "SK_%a"
# Usage page cursor (timestamp, id) and page size.
USAGE_CURSOR = ("2026-06-15T00:00:00Z", "")
USAGE_PAGE_SIZE = 50
# Usage totals range, inclusive.
TOTALS_START = "2026-06-01T00:00:00Z"
TOTALS_END = "2026-06-30T23:59:59.999999Z"
# Operator customer search text.
CUSTOMER_SEARCH = "LAB"
# The tenant whose records are shown.
TENANT_EMAIL = "billing@hyperion-sandbox.example"
