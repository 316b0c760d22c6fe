"""Typed scans of the billing tables, raw-input decoders and the job store."""
