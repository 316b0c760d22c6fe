"""One spelling for every client address."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED_END = r"^(.*:)(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"


def canonical_address(ip: Column) -> Column:
    """IPv6 text as eight groups of four lower-case digits; IPv4 text without outer spaces.

    ``2001:DB8::1`` and ``2001:db8:0:0:0:0:0:1`` are one address. A dotted end, as in ``::ffff:10.0.0.1``,
    becomes two groups. Text that is no address is kept, in lower case.
    """
    text = F.lower(F.trim(ip))

    def group(i: int) -> Column:
        high, low = (F.regexp_extract(text, _DOTTED_END, j).cast("int") for j in (i, i + 1))
        return F.hex(high * 256 + low)
    plain = F.when(text.rlike(_DOTTED_END), F.concat(F.regexp_extract(text, _DOTTED_END, 1), group(2), F.lit(":"), group(4))).otherwise(text)
    halves = F.split(F.lower(plain), "::")
    head, tail = (F.filter(F.split(F.coalesce(F.get(halves, F.lit(i)), F.lit("")), ":"), lambda g: g != "") for i in (0, 1))
    zeros = F.array_repeat(F.lit("0"), F.greatest(8 - F.size(head) - F.size(tail), F.lit(0)))
    long = F.array_join(F.transform(F.concat(head, zeros, tail), lambda g: F.lpad(g, 4, "0")), ":")
    return F.when(F.contains(text, F.lit(":")), long).otherwise(text)
