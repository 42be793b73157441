"""Plain Python reference implementation of the sales parsing rules, one record at a time."""

import json
import re
from dataclasses import dataclass
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

FIELDS = ("saleId", "city", "salesman", "amount", "eventTime", "source")

_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
_PADDING = "".join(map(chr, range(0x21)))


@dataclass(frozen=True)
class RawJsonNumber:
    """A JSON number that preserves its original text."""

    text: str


def strict_loads(text):
    """Parse the text as JSON, returning None unless it is exactly one valid document."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None


def as_text(value):
    if isinstance(value, RawJsonNumber):
        return value.text
    if isinstance(value, (dict, list)):
        return ""
    return value if isinstance(value, str) else json.dumps(value)


def optional_text(record, field, default=None):
    return default if record.get(field) is None else as_text(record[field])


def parse_amount(text):
    if not _NUMBER.fullmatch(text) or abs(Decimal(text)) >= 10**12:
        return None
    return Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)


def parse_timestamp(text):
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo and "T" in text else None


def read_csv(content):
    """Yield (line_no, rejection reason, raw line or parsed sale) for each line after the header."""
    lines = re.split(r"\r\n|\r|\n", content)
    if lines[-1] == "":
        lines.pop()
    is_abandoned = False
    for line_no, line in enumerate(lines[1:], start=2):
        fields = [field.strip(_PADDING) for field in line.rstrip(",").split(",")]
        if is_abandoned or len(fields) < 5:
            yield line_no, "abandoned" if is_abandoned else "short", line
        elif parse_amount(fields[3]) is None:
            is_abandoned = True
            yield line_no, "bad_amount", line
        else:
            sale_id, city, salesman, amount, event_time, source = [*fields, ""][:6]
            values = (
                city,
                salesman,
                parse_amount(amount),
                parse_timestamp(event_time),
                source or "FS",
            )
            yield line_no, None, (sale_id or None, *values)


def read_element(element, received_at, default_source):
    """Return the JSON element as a dict, with its (city, salesman, amount, event time, source)."""
    record = element if isinstance(element, dict) else {}
    raw_amount = as_text(record.get("amount", ""))
    fallback_amount = Decimal(record.get("amount") is True)
    event_time = optional_text(record, "eventTime")
    return record, (
        as_text(record.get("city", "")),
        as_text(record.get("salesman", "")),
        parse_amount(raw_amount) if _NUMBER.fullmatch(raw_amount) else fallback_amount,
        received_at if event_time is None else parse_timestamp(event_time),
        optional_text(record, "source", default_source),
    )


def decode(event_value):
    """Return the event's validation status, followed by the six sale fields."""
    record = strict_loads(event_value)
    null_fields = [None] * 6
    if not isinstance(record, dict):
        return "malformed", *null_fields
    if set(record) - set(FIELDS):
        return "unknown_field", *null_fields
    amount = parse_amount(optional_text(record, "amount", "0"))
    if amount is None or any(
        isinstance(field, (dict, list)) for field in record.values()
    ):
        return "bad_value", *null_fields
    return (
        "accepted",
        optional_text(record, "saleId"),
        optional_text(record, "city", "null"),
        optional_text(record, "salesman", "null"),
        amount,
        parse_timestamp(optional_text(record, "eventTime", "")),
        optional_text(record, "source", "null"),
    )
