"""Strict JSON field checks on Spark's VARIANT type.

``from_json`` quietly turns a mistyped field into null or text; the variant's own type
tells a JSON number from a string, so well-formedness is decided JVM-side.
"""

from __future__ import annotations

from pyspark.sql import functions as F

# Patterns end in \z, since $ also matches before a final line break.
# Canonical 8-4-4-4-12 hexadecimal UUID text.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# RFC 3339 date-time: date, 'T', time, optional fraction, then 'Z' or a numeric offset.
RFC3339_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}"
                   r"(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})\z")

# The strict parser refuses a repeated field of any name. These options keep the schema-based one as strict otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def variant_fields(fields) -> str:
    return "struct<" + ",".join(f"`{f}`:variant" for f in fields) + ">"


def _once(names, fields):
    """Whether no name out of ``fields`` is repeated."""
    known = F.filter(names, lambda n: n.isin(*fields))
    return F.size(known) == F.size(F.array_distinct(known))


def parse_object(text, *fields):
    """A JSON object as VARIANT, null if it does not parse.

    An object that repeats a field is reduced to ``fields``, and is null only if it repeats one of these."""
    reduced = F.to_variant_object(F.from_json(text, variant_fields(fields), STRICT))
    whole = F.get_json_object(text, "$").isNotNull()
    return F.coalesce(F.try_parse_json(text), F.when(whole & _once(F.json_object_keys(text), fields), reduced))


def parse_object_list(text, name: str, fields):
    """The list under ``name`` of a JSON object as an array of VARIANT, null if there is none.

    Where the object or a member of the list repeats a field, members are reduced to ``fields``; the list is
    null only if ``name`` or one of ``fields`` is repeated."""
    listed = F.try_variant_get(F.try_parse_json(text), f"$.{name}", "array<variant>")
    members = F.from_json(text, f"struct<`{name}`:array<{variant_fields(fields)}>>", STRICT)[name]
    # Maps read from JSON keep repeated keys, so they tell which names a member repeats.
    names = F.from_json(text, f"struct<`{name}`:array<map<string,string>>>", STRICT)[name]
    once = F.forall(names, lambda m: F.coalesce(_once(F.map_keys(m), fields), F.lit(True)))
    whole = F.get_json_object(text, "$").isNotNull() & _once(F.json_object_keys(text), [name])
    return F.coalesce(listed, F.when(whole & once, F.transform(members, F.to_variant_object)))
