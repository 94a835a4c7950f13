"""Expressions over change envelopes (Debezium-style JSON).

An envelope is ``{"before": image|null, "after": image|null, "source": {...},
"op": "c|u|d|r|t", "ts_ms": long}``.  Row images are parsed into
``map<string, variant>``: the map keeps the key order of the text (needed to
list changed fields in column order) and variants keep exact decimals and the
difference between ``1`` and ``"1"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt"

# Operation codes: snapshot read, insert, update, delete, truncate.
OPS = ["r", "c", "u", "d", "t"]

ENVELOPE_DDL = (
    "before map<string,variant>, after map<string,variant>, "
    "source struct<connector:string,db:string,schema:string,`table`:string,ts_ms:bigint>, "
    f"op string, ts_ms bigint, {CORRUPT} string"
)


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def parse_envelope(text) -> Column:
    """Parse envelope text; unparsable text sets the ``_corrupt`` field."""
    return F.from_json(_c(text), ENVELOPE_DDL, {"columnNameOfCorruptRecord": CORRUPT})



def parsed_once(expr: Column) -> Column:
    """Wrap a parse expression in a generator (``explode`` of a one-element
    array) so its result is computed once per row.

    Without it, Catalyst pushes filters on the parsed fields -- including
    filters it infers itself, such as ``size(x) > 0`` before an explode --
    below the projection and copies the parser into each of them.
    """
    return F.explode(F.array(expr))


def quarantine_reason(value, env) -> Column:
    """Why a record is not a usable change envelope, or null if it is usable.

    A null value (a tombstone) is usable: it carries no change.
    """
    value, env = _c(value), _c(env)
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(env[CORRUPT].isNotNull(), F.lit("value is not a JSON object"))
            .when(env["op"].isNull(), F.lit("op is missing"))
            .when(~env["op"].isin(OPS), F.concat(F.lit("unknown op "), env["op"]))
            .when(env["source"]["table"].isNull(), F.lit("source.table is missing")))


def field_differs(before, after, field) -> Column:
    """Whether two row images hold different JSON values of one field."""
    def value(image):
        return F.to_json(F.try_element_at(_c(image), _c(field)))

    return ~value(before).eqNullSafe(value(after))


def changed_fields(op, before, after) -> Column:
    """Columns an update changed, in the before image's column order.

    A key of ``before`` is listed when ``after`` lacks it or holds a different
    JSON value (null equals null; ``1`` differs from ``"1"``).  A key only in
    ``after`` is not listed.  Null unless ``op`` is ``u`` and ``before`` exists;
    a no-op update gives an empty list.
    """
    op, before, after = _c(op), _c(before), _c(after)
    diff = F.filter(F.map_keys(before), lambda k: field_differs(before, after, k))
    return F.when((op == "u") & before.isNotNull(), diff)


def image_text(image) -> Column:
    """A row image as JSON text (null stays null)."""
    return F.to_json(_c(image))


def field_as_double(image, field) -> Column:
    """``image[field]`` read as a double; null or non-numeric text gives 0.0."""
    v = F.try_variant_get(F.try_element_at(_c(image), _c(field)), "$", "double")
    return F.coalesce(v, F.lit(0.0))


def typed_image(image, schema: T.StructType, epoch_day_dates: bool = True) -> Column:
    """Convert a ``map<string, variant>`` image to a struct of ``schema``.

    Each field is read with ``try_variant_get`` so a value that does not fit
    its type becomes null instead of failing the job.  DATE fields hold epoch
    day numbers in the feed (day 0 = 1970-01-01).  A null image stays null and
    an absent field is null.
    """
    image = _c(image)
    fields = []
    for f in schema.fields:
        v = F.try_element_at(image, F.lit(f.name))
        if isinstance(f.dataType, T.DateType) and epoch_day_dates:
            out = F.date_from_unix_date(F.try_variant_get(v, "$", "int"))
        else:
            out = F.try_variant_get(v, "$", f.dataType.simpleString())
        fields.append(out.alias(f.name))
    return F.when(image.isNotNull(), F.struct(*fields))
