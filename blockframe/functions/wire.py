"""JSON documents and messages: parsing, wire names, serialization, display.

Block documents are parsed with ``from_json`` against an explicit wire
schema, so parsing stays in the JVM and unknown keys (the node's own
``inputs`` / ``outputs`` lists) are skipped. Wire and model schemas list the
same fields in the same order, so a struct ``cast`` renames the five fields
that differ (``hash``/``tx_id``, ``version``/``version_no``,
``nLockTime``/``lock_time``, ``prevHash``/``prev_hash``,
``merkleRoot``/``merkle_root``) at every nesting level in either direction.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockframe import schemas as S

_SCRIPT_FIELDS = {"script_sig", "script_pub_key"}


def _without_scripts(t: T.DataType) -> T.DataType:
    """The same type with script text fields removed, for jobs that never read them."""
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _without_scripts(f.dataType), True)
                             for f in t.fields if f.name not in _SCRIPT_FIELDS])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_without_scripts(t.elementType), True)
    return t


def document_schemas(scripts: bool = False) -> tuple[T.StructType, T.StructType]:
    """(wire, model) schemas of a full block document, with or without script text.

    Leaving scripts out shrinks what the JSON parser materializes: most jobs
    only need amounts, addresses and keys.
    """
    if scripts:
        return S.WIRE_FULL_BLOCK, S.FULL_BLOCK
    return _without_scripts(S.WIRE_FULL_BLOCK), _without_scripts(S.FULL_BLOCK)


def wire_to_model(col: Column, model: T.DataType) -> Column:
    """Rename wire fields to model fields by a positional struct cast."""
    return col.cast(model)


def model_to_wire(col: Column, wire: T.DataType) -> Column:
    """Rename model fields back to wire fields by a positional struct cast."""
    return col.cast(wire)


def clean_address(addr: Column) -> Column:
    """The text "false" or an empty string means "no address"."""
    return F.when(~addr.isin("false", ""), addr)


def clean_lists(tx: Column) -> Column:
    """Null out placeholder addresses in both lists and fill ``vout`` from list position."""
    outs = F.transform(F.coalesce(tx["tx_out_list"], F.array()), lambda o, i: o.withField(
        "address", clean_address(o["address"])).withField("vout", F.coalesce(o["vout"], i)))
    ins = F.transform(F.coalesce(tx["tx_in_list"], F.array()),
                      lambda x: x.withField("address", clean_address(x["address"])))
    return tx.withField("tx_out_list", outs).withField("tx_in_list", ins)


def with_columns_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns that are computed exactly once per row.

    Filters on a projected column are normally pushed below the projection
    with the column's expression substituted in, so a JSON parse would run
    again in every filter. Producing the columns from a one-row generator
    keeps later filters above them.
    """
    row = F.struct(*[F.col(c) for c in df.columns], *[e.alias(n) for n, e in exprs.items()])
    return df.select(F.inline(F.array(row)))


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strict_json(text: Column, schema: T.DataType) -> Column:
    """The one JSON value that ``text`` holds, as ``schema``; NULL if it holds none, several or more than that.

    Spark's parser stops after the first value and by default takes single
    quotes and ``NaN``. Parsed as the first of two list elements, trailing text
    shows, and white space around the value does no harm.
    """
    values = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(schema), STRICT_JSON)
    # through a one-element list, so that the parse stands in the plan once
    return F.transform(F.array(values), lambda v: F.when(F.size(v) == 2, v[0]))[0]


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value of any kind; never NULL."""
    values = F.variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",{}]"))), "$", "array<variant>")
    return F.coalesce(F.size(values) == 2, F.lit(False))


def parse_document(block_json: Column, scripts: bool = False) -> Column:
    """Parse an archive document into a model-named ``FullBlock`` struct.

    Non-JSON text yields NULL; use ``document_valid`` to tell. An element of
    ``tx`` that is no object spoils the typed list as a whole. The elements are
    then parsed one by one, so that it becomes a transaction without any field.
    """
    wire, model = document_schemas(scripts)

    def with_list(doc: Column) -> Column:
        texts = F.transform(F.try_variant_get(F.try_parse_json(block_json), "$.tx", "array<variant>"), lambda t: F.to_json(t))
        parsed = F.transform(texts, lambda t: strict_json(F.coalesce(t, F.lit("{}")), wire["tx"].dataType.elementType))
        fields = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in wire["tx"].dataType.elementType.fields])
        unread = doc["tx"].isNull() & doc["block"]["block_id"].isNotNull()
        return F.when(unread, doc.withField("tx", F.transform(parsed, lambda t: F.coalesce(t, fields)))).otherwise(doc)

    return wire_to_model(F.transform(F.array(strict_json(block_json, wire)), with_list)[0], model)


def document_valid(doc: Column) -> Column:
    """A document is usable when it has ``block.block_id`` and a ``tx`` list."""
    return doc["block"]["block_id"].isNotNull() & doc["tx"].isNotNull()


def document_reject_reason(block_json: Column, doc: Column) -> Column:
    """Why a document is unusable, or NULL when it is fine."""
    return (F.when(~is_json(block_json), F.lit("not_json"))
            .when(doc["block"]["block_id"].isNull(), F.lit("no_block_id"))
            .when(doc["block"]["header"]["hash"].isNull(), F.lit("no_header_hash"))
            .when(doc["tx"].isNull(), F.lit("no_tx_list")))


def to_document_json(block: Column, tx: Column) -> Column:
    """Serialize model-named block and transactions into one compact JSON document."""
    wire_block = model_to_wire(block, S.WIRE_BLOCK)
    wire_tx = model_to_wire(tx, T.ArrayType(S.WIRE_TX))
    return F.to_json(F.struct(wire_block.alias("block"), wire_tx.alias("tx")))


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _pretty(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_refuse)
    except ValueError:
        return None
    pretty = json.dumps(value, indent=2, separators=(",", " : "), ensure_ascii=False)
    # half of a surrogate pair is no character, so it stays an escape
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", pretty)


@F.arrow_udf(T.StringType())
def _pretty_udf(texts):
    import pyarrow as pa
    return pa.array([_pretty(t) for t in texts.to_pylist()], type=pa.string())


def prettify(json_text: Column) -> Column:
    """Indent JSON with two spaces, ``" : "`` after keys, keys in their original order.

    No schema is needed, so any document shape is kept as written; text that
    is not JSON gives NULL.
    """
    return _pretty_udf(json_text)
