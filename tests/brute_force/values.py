"""JSON parsing and field type conversion in plain Python."""

import datetime
import json
import math
import re
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Context, Decimal

MISSING = type("Missing", (), {})()
INVALID = type("Invalid", (), {})()
ZERO = Decimal(0)


@dataclass(frozen=True)
class Number:
    """A JSON number that preserves its source text."""

    text: str

    def __float__(self):
        return float(self.text)


def parse_json(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            body, parse_int=Number, parse_float=Number, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return INVALID


def member(value, key):
    return value.get(key, MISSING) if isinstance(value, dict) else MISSING


def kind(value):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        Number: "number",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "missing")


def is_truthy(value):
    if isinstance(value, Number):
        return float(value) != 0
    return not (value is MISSING or value is None or value is False or value == "")


def to_integer(value, bits=None):
    if not isinstance(value, Number) or Decimal(value.text) != int(Decimal(value.text)):
        return None
    number = int(Decimal(value.text))
    return (
        number
        if bits is None or -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)
        else None
    )


def nonempty_string(value):
    return value if isinstance(value, str) and value else None


def quantize_to_cents(amount):
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=400))


def round_amount(amount):
    """Round the exact binary value to cents and return the nearest double."""
    return (
        float(quantize_to_cents(Decimal(amount))) + 0.0
        if math.isfinite(amount)
        else amount
    )


def typed(value, field_type):
    if field_type == "flag":
        return value == "true"
    if field_type == "string":
        if isinstance(value, bool):
            return json.dumps(value)
        if isinstance(value, Number):
            return value.text if re.fullmatch("-?[0-9]+", value.text) else None
        return value if isinstance(value, str) else None
    if field_type == "decimal":
        if isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
            value = Number(value)
        amount = (
            quantize_to_cents(Decimal(value.text))
            if isinstance(value, Number)
            else None
        )
        return amount if amount is not None and abs(amount) < 10**16 else None
    try:
        return datetime.date.fromisoformat(
            re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value)[0]
        )
    except (TypeError, ValueError):
        return None


def size(text):
    return None if text is None else len(text.encode())


def total(amounts):
    return sum((amount for amount in amounts if amount is not None), ZERO)


def group_by(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


class JsonText:
    """Matcher for any JSON string that parses to the given value. Numbers are compared as doubles."""

    def __init__(self, value):
        self.value = self._comparable(value)

    def __eq__(self, text):
        return (
            isinstance(text, str) and self._comparable(parse_json(text)) == self.value
        )

    def __repr__(self):
        return f"JsonText({self.value!r})"

    @classmethod
    def _comparable(cls, value):
        if isinstance(value, dict):
            return {
                key: cls._comparable(item)
                for key, item in value.items()
                if item is not MISSING
            }
        if isinstance(value, list):
            return [cls._comparable(item) for item in value]
        return ("number", float(value)) if isinstance(value, Number) else value
