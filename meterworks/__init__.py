"""meterworks: usage metering and billing analytics on Apache Spark.

Usage events are validated, deduplicated and labelled late or normal, rolled into
hourly windows, rated monthly against graduated price plans in exact integer money,
and turned into invoices. Payments, credits and line overrides are applied with an
audit trail; anomaly jobs flag usage spikes, drops and invoice spikes; customer and
operator reports read the same tables.

Layout:
    sources/    typed table scans, raw batch and payment-log decoding, the job store
    functions/  column helpers (time bounds, money text, HMAC, percentages)
    operators/  DataFrame -> DataFrame building blocks, one module per domain
    plans/      runnable jobs and reports over a table folder, with their writes
    streaming/  Structured Streaming versions of ingest, windows and payments
"""

__version__ = "0.1.0"
