"""Compatibility of a new schema for offer messages with everything stored in the topics.

A schema reads a message if each required field is there with its type and each optional one is absent,
null or of its type. Before producers change to a schema, every stored message of a topic must be
readable with it; otherwise the schema is refused for that topic and nothing lands under it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.functions.offers import OFFER_FIELDS
from skyfare.sources.bus import parsed_offer_values

STRING, NUMBER = "string", "number"
# How stored values name their types; a number may be whole, decimal or floating.
_TYPE_PATTERNS = {STRING: "^STRING$", NUMBER: r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"}
_NULL = "VOID"


@dataclass(frozen=True)
class Field:
    """A field of a message schema."""

    name: str
    type: str = STRING
    required: bool = True

    def unreadable(self) -> Column:
        """True where the stored type (column ``type_<name>``) does not fit this field."""
        stored = F.col(f"type_{self.name}")
        fits = F.coalesce(stored.rlike(_TYPE_PATTERNS[self.type]), F.lit(False))
        return ~fits if self.required else ~fits & stored.isNotNull() & (stored != _NULL)


_NINE = tuple(Field(n) for n in OFFER_FIELDS)
#: Changes of the offer message under consideration.
CANDIDATES = {
    "optional_currency": (*_NINE, Field("currency", required=False)),
    "required_currency": (*_NINE, Field("currency")),
    "no_airline": tuple(f for f in _NINE if f.name != "airline"),
    "numeric_price": tuple(Field("price", NUMBER) if f.name == "price" else f for f in _NINE),
}


def check_offer_schemas(messages: DataFrame, schemas: dict[str, tuple[Field, ...]]) -> DataFrame:
    """One row per schema and topic: landed messages, those the schema cannot read, and whether it is compatible.

    All schemas are judged in one pass and one aggregate over the messages.
    """
    extra = tuple({f.name for fields in schemas.values() for f in fields} - set(OFFER_FIELDS))
    landed = parsed_offer_values(messages, extra, types=True).filter(F.col("reason").isNull())
    counts = landed.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), *[
        F.count_if(_any([f.unreadable() for f in fields])).alias(name) for name, fields in schemas.items()])
    per_schema = F.explode(F.array(*[F.struct(F.lit(name).alias("schema"), F.col(name).alias("unreadable")) for name in schemas]))
    return (counts.select("topic", "messages", per_schema.alias("s"))
            .select("s.schema", "topic", "messages", "s.unreadable", (F.col("s.unreadable") == 0).alias("compatible")))


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | c
    return out


def accepted_messages(messages: DataFrame, checked: DataFrame, schema: str) -> DataFrame:
    """The messages that may land under ``schema``: those of topics for which it was not refused.

    ``checked`` is the result of :func:`check_offer_schemas`; a topic without stored messages accepts any schema.
    """
    refused = checked.filter((F.col("schema") == schema) & ~F.col("compatible")).select("topic")
    return messages.join(refused, "topic", "left_anti").select(*messages.columns)
