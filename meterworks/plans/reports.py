"""Tenant and operator reports over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators import ledger, reports, usage
from meterworks.plans import settings as S
from meterworks.session import materialize
from meterworks.sources.tables import TableFolder


def _credits(t: TableFolder) -> DataFrame:
    return ledger.created_credits(ledger.credit_outcomes(t.ops_requests, t.customers))


# -- tenant views -----------------------------------------------------------------------------
def tenant_usage_filter(spark: SparkSession, tables_dir: str, start: str = S.USAGE_FILTER_START,
                        end: str = S.USAGE_FILTER_END, key_prefix: str = S.USAGE_FILTER_PREFIX) -> DataFrame:
    """Each tenant's own events in a closed range, narrowed by a key prefix pattern."""
    t = TableFolder(spark, tables_dir)
    return usage.tenant_usage_filter(t.usage_events, t.api_keys, start, end, key_prefix)


def usage_keyset_page(spark: SparkSession, tables_dir: str, cursor: tuple = S.USAGE_CURSOR,
                      limit: int = S.USAGE_PAGE_SIZE) -> DataFrame:
    """For every tenant, the page of events just older than the cursor."""
    return usage.usage_keyset_page(TableFolder(spark, tables_dir).usage_events, cursor[0], cursor[1], limit)


def usage_totals(spark: SparkSession, tables_dir: str, start: str = S.TOTALS_START,
                 end: str = S.TOTALS_END) -> DataFrame:
    """Per tenant totals over an inclusive range."""
    t = TableFolder(spark, tables_dir)
    return usage.usage_totals(t.usage_events, t.customers, start, end)


def usage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant and UTC day over the whole history."""
    return usage.usage_daily(TableFolder(spark, tables_dir).usage_events)


def customer_invoice_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tenant's invoice headers, newest period first."""
    return usage.list_invoices(TableFolder(spark, tables_dir).invoices)


def invoice_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice with its line items."""
    t = TableFolder(spark, tables_dir)
    return usage.invoice_detail(t.invoices, t.invoice_line_items)


def list_api_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tenant's active keys, newest first."""
    return usage.list_api_keys(TableFolder(spark, tables_dir).api_keys)


def usage_with_key_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event labelled with its key's prefix."""
    t = TableFolder(spark, tables_dir)
    return usage.usage_with_key(t.usage_events, t.api_keys)


def usage_period_comparison(spark: SparkSession, tables_dir: str, as_of: str = S.DASHBOARD_AS_OF) -> DataFrame:
    """Last 7, 30, 90 days and month to date against the preceding periods."""
    t = TableFolder(spark, tables_dir)
    return usage.usage_period_comparison(t.usage_events, t.customers, as_of)


def usage_buckets(spark: SparkSession, tables_dir: str, as_of: str = S.DASHBOARD_AS_OF) -> DataFrame:
    """Daily rows of the last 30 days squeezed into 12 chart buckets."""
    return usage.usage_buckets(TableFolder(spark, tables_dir).usage_events, as_of)


def peak_usage_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tenant's busiest UTC day."""
    daily = usage.usage_daily(TableFolder(spark, tables_dir).usage_events)
    return usage.peak_usage_day(daily)


def recent_activity(spark: SparkSession, tables_dir: str, as_of: str = S.REPORT_AS_OF) -> DataFrame:
    """Latest events and invoices and the newest unpaid invoice per tenant."""
    t = TableFolder(spark, tables_dir)
    return usage.recent_activity(t.usage_events, t.invoices, t.customers, as_of)


def customer_dashboard(spark: SparkSession, tables_dir: str, as_of: str = S.DASHBOARD_AS_OF) -> DataFrame:
    """One row per tenant with its 30-day dashboard figures."""
    t = TableFolder(spark, tables_dir)
    return usage.customer_dashboard(t.usage_events, t.customers, as_of)


# -- operator views --------------------------------------------------------------------------
def list_customers_page(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """First page of customers, newest sign-ups first, with the total."""
    return reports.list_customers(TableFolder(spark, tables_dir).customers, limit)


def search_customers(spark: SparkSession, tables_dir: str, text: str = S.CUSTOMER_SEARCH) -> DataFrame:
    """Customers whose name or email contains the text, ignoring case."""
    return reports.search_customers(TableFolder(spark, tables_dir).customers, text)


def customer_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer with its invoices and credits."""
    t = TableFolder(spark, tables_dir)
    return reports.customer_detail(t.customers, t.invoices, _credits(t))


def customer_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime billed, open balance and number of credits per customer."""
    t = TableFolder(spark, tables_dir)
    return reports.customer_balances(t.customers, t.invoices, _credits(t))


def customer_usage_30d(spark: SparkSession, tables_dir: str, as_of: str = S.REPORT_AS_OF) -> DataFrame:
    """Daily units of the last 30 UTC days per customer, zero-filled."""
    t = TableFolder(spark, tables_dir)
    return reports.customer_usage_30d(t.customers, t.usage_events, as_of)


def ops_overview_kpis(spark: SparkSession, tables_dir: str, as_of: str = S.REPORT_AS_OF,
                      days: int = 30) -> DataFrame:
    """The operator overview KPIs in one row."""
    t = TableFolder(spark, tables_dir)
    return reports.overview(t.customers, t.invoices, t.anomaly_flags, as_of, days)


def revenue_daily(spark: SparkSession, tables_dir: str, as_of: str = S.REPORT_AS_OF,
                  days: int = 90) -> DataFrame:
    """Paid revenue per UTC day, zero-filled."""
    return reports.revenue_daily(TableFolder(spark, tables_dir).invoices, as_of, days)


def events_by_hour(spark: SparkSession, tables_dir: str, as_of: str = S.REPORT_AS_OF) -> DataFrame:
    """Events since UTC midnight by hour of day, with the peak hour."""
    return reports.events_by_hour(TableFolder(spark, tables_dir).usage_events, as_of)


def list_all_invoices_page(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """First page of all invoices with customer names and the total."""
    t = TableFolder(spark, tables_dir)
    return reports.list_all_invoices(t.invoices, t.customers, limit)


def list_all_credits_page(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """First page of all credits with customer names and the total."""
    t = TableFolder(spark, tables_dir)
    return reports.list_all_credits(_credits(t), t.customers, limit)


def list_anomalies_page(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """First page of all flags with customer names; the total counts open flags."""
    t = TableFolder(spark, tables_dir)
    return reports.list_anomalies(t.anomaly_flags, t.customers, limit)


def signup_curve(spark: SparkSession, tables_dir: str, as_of: str = S.REPORT_AS_OF) -> DataFrame:
    """Cumulative sign-ups over the last 12 rolling weeks."""
    return reports.signup_curve(TableFolder(spark, tables_dir).customers, as_of)


def new_customers_this_month(spark: SparkSession, tables_dir: str, as_of: str = S.REPORT_AS_OF) -> DataFrame:
    """Sign-ups in the current UTC calendar month."""
    return reports.new_customers_this_month(TableFolder(spark, tables_dir).customers, as_of)


# -- every page of the operator lists --------------------------------------------------------
def _entries(t: TableFolder) -> DataFrame:
    return reports.list_entries(t.customers, t.invoices, _credits(t), t.anomaly_flags)


def operator_list_pages(spark: SparkSession, tables_dir: str, size: int = 100) -> DataFrame:
    """All pages of the customer, invoice, credit and anomaly lists."""
    return reports.list_pages(_entries(TableFolder(spark, tables_dir)), size, lambda df: materialize(df, "list-pages"))


def operator_list_page(spark: SparkSession, tables_dir: str, name: str, after: tuple | None = None,
                       size: int = 100) -> DataFrame:
    """One page of one list, after a given entry."""
    return reports.list_page(_entries(TableFolder(spark, tables_dir)), name, size, after)


# -- one tenant, one invoice --------------------------------------------------------------------
def tenant_scope(spark: SparkSession, tables_dir: str, email: str = S.TENANT_EMAIL,
                 record_id: str | None = None) -> DataFrame:
    """Everything the tenant with this email may see, or one record of it."""
    t = TableFolder(spark, tables_dir)
    tenant = t.customers.filter(F.col("email") == email).agg(F.min("id")).first()[0]
    return reports.tenant_records(tenant, t.usage_events, t.invoices, t.invoice_line_items, record_id)


def invoice_lines_of(spark: SparkSession, tables_dir: str, invoice_id: str | None = None) -> DataFrame:
    """The line items of an invoice; without an id, of the one with the greatest total."""
    t = TableFolder(spark, tables_dir)
    if invoice_id is None:
        top = t.invoices.orderBy(F.desc("total_minor"), "id").select("id").first()
        invoice_id = top["id"] if top else None
    return reports.invoice_lines(t.invoice_line_items, F.lit(invoice_id))
