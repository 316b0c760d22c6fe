"""Runnable jobs and reports.

Each function takes a session and the folder holding the input tables, reads what it
needs, and returns a DataFrame. Jobs that change state write through a
:class:`~meterworks.sources.store.Store`; pass ``store=`` to keep state between runs,
otherwise a fresh store is used. Run parameters default to the values in
:mod:`meterworks.plans.settings` and can be passed as keyword arguments.
"""
