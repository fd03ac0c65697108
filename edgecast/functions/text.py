"""Text column expressions: white-space handling, tag stripping and entity decoding.

All of them are native Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space, including the no-break space that Java's \s misses.
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"

# Every named HTML reference that ends in a semicolon, with its text, as JSON.
NAMED_REFERENCES = json.dumps({name[:-1]: text for name, text in html5.items() if name.endswith(";")})


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")


def normalize_label(col: Column) -> Column:
    """Trim, lower-case and collapse inner white-space runs to one space."""
    return F.lower(F.regexp_replace(strip_ws(col), rf"{_WS}+", " "))


def strip_tags(col: Column) -> Column:
    """Remove HTML tags and comments, keeping the text between them; a bare ``<`` is text.

    A tag never reaches over U+0001, which separates cells cleaned together.
    """
    return F.regexp_replace(col, r"</?[A-Za-z!][^>\x01]*>", "")


def _code_point_to_text(code_point: Column) -> Column:
    """Render a Unicode code point (a bigint column) as a one-character string."""
    return F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")


_DECIMAL_REF = r"^#([0-9]{1,7});"
_HEX_REF = r"^#[xX]([0-9a-fA-F]{1,6});"
_NAMED_REF = r"^([A-Za-z][A-Za-z0-9]*);"


def decode_entities(col: Column) -> Column:
    """Decode HTML character references in one pass.

    The text is split on ``&``; each piece that starts with a decimal
    (``#233;``), hexadecimal (``#xE9;``) or known named (``amp;``)
    reference has it replaced by its character, and any other piece keeps
    its ``&``. Decoded text is never decoded again, so ``&amp;lt;`` gives
    ``&lt;``. Text without ``&`` passes untouched.
    """
    names = F.from_json(F.lit(NAMED_REFERENCES), "map<string,string>")
    parts = F.split(col, "&")
    rest = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))

    def piece(p: Column) -> Column:
        dec = F.regexp_extract(p, _DECIMAL_REF, 1).try_cast("bigint")
        hexa = F.conv(F.regexp_extract(p, _HEX_REF, 1), 16, 10).try_cast("bigint")
        name = F.try_element_at(names, F.regexp_extract(p, _NAMED_REF, 1))
        return (
            F.when(dec <= 0x10FFFF, F.concat(_code_point_to_text(dec), F.regexp_replace(p, _DECIMAL_REF, "")))
            .when(hexa <= 0x10FFFF, F.concat(_code_point_to_text(hexa), F.regexp_replace(p, _HEX_REF, "")))
            .when(name.isNotNull(), F.concat(name, F.regexp_replace(p, _NAMED_REF, "")))
            .otherwise(F.concat(F.lit("&"), p))
        )

    decoded = F.concat(F.element_at(parts, 1), F.array_join(F.transform(rest, piece), ""))
    return F.when(F.instr(col, "&") > 0, decoded).otherwise(col)


def html_text(col: Column) -> Column:
    """Text content of an HTML fragment: tags removed and entities decoded."""
    return decode_entities(strip_tags(col))
