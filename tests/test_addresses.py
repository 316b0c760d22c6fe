"""Keys used from several client addresses. Addresses and events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import ipaddress
import random
from collections import defaultdict

from pyspark.sql import functions as F

from meterworks.functions.address import canonical_address

START = dt.datetime(2026, 5, 1)
MINUTE = dt.timedelta(minutes=1)


def expected(uses, minutes, least):
    """Every event as the start of a window, compared with all events of its key."""
    by_key, found = defaultdict(list), {}
    for key, at, ip in uses:
        by_key[key].append((at, ip))
    for key, rows in by_key.items():
        windows = []
        for start, _ in rows:
            inside = [(at, ip) for at, ip in rows if start <= at <= start + minutes * MINUTE]
            if len({ip for _, ip in inside}) >= least:
                windows.append((-len({ip for _, ip in inside}), start, max(inside)[0], len(inside)))
        if windows:
            n, start, end, events = min(windows)
            found[key] = (start, end, -n, events, min(w[1] for w in windows))
    return found


def result(df):
    return {r.api_key_id: (r.window_start, r.window_end, r.addresses, r.events, r.first_seen) for r in df.collect()}


def groups(text):
    address = ipaddress.ip_address(text.strip())
    return address.packed.hex(":", 2) if address.version == 6 else str(address)


def test_equal_addresses_have_one_spelling(spark):
    texts = ["2001:DB8::1", "2001:db8:0:0::1", "::", "::1", "1::", "::ffff:10.1.2.3", "::FFFF:0a01:203", "fe80::1:0:0:2", " 10.0.0.7 ", "10.0.0.7",
             "2001:db8:7f56:a44d::c541", "1:2:3:4:5:6:7:8"]
    rows = spark.createDataFrame([(t,) for t in texts], "ip string").select("ip", canonical_address(F.col("ip")).alias("c")).collect()
    assert {r.ip: r.c for r in rows} == {t: groups(t) for t in texts}
