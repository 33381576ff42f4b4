"""Regex-free helpers for parsing, validating and normalizing text and JSON."""

import json
import unicodedata

WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
DIGITS = "0123456789"
INVALID_JSON = object()


def skip_chars(text, pos, characters):
    while pos < len(text) and text[pos] in characters:
        pos += 1
    return pos


def parse_int(digits):
    is_numeric = digits and skip_chars(digits, 0, DIGITS) == len(digits)
    return int(digits) if is_numeric and int(digits) < 2**31 else None


def exceeds_text_limit(text):
    return text is not None and len(text.encode()) > 65535


def _reject_constant(constant):
    raise ValueError(constant)


def parse_strict_json(text):
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except (TypeError, ValueError):
        return INVALID_JSON


def compact(value):
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def parse_stored_options(text):
    value = parse_strict_json(text)
    is_string_map = isinstance(value, dict) and all(
        isinstance(item, str) for item in value.values()
    )
    return value if is_string_map else {}


def parse_stored_links(text):
    value = parse_strict_json(text)
    return (
        value
        if isinstance(value, list) and all(isinstance(item, str) for item in value)
        else []
    )


def normalize_category(text):
    base_chars = (
        c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn"
    )
    unaccented = "".join(base_chars).lower().replace("đ", "d")
    return {"dai so": "Đại số", "hinh hoc": "Hình học"}.get(unaccented)


def normalize_text(text):
    normalized = "".join(
        " " if c in WHITESPACE else c for c in unicodedata.normalize("NFC", text)
    )
    return " ".join(word for word in normalized.split(" ") if word)
