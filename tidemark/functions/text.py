"""Text helpers with Python string semantics, kept on the JVM where possible."""

from __future__ import annotations

import html
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.isspace() set: Unicode white space plus the ASCII separators
# 0x1c-0x1f, which Java's Unicode \s leaves out.
WS = r"(?U)[\s\x1c-\x1f]"


def strip(x: Column) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip``."""
    return F.regexp_replace(x, rf"^{WS}+|{WS}+$", "")


def squash_spaces(x: Column) -> Column:
    """Every run of white space to one space, then strip."""
    return strip(F.regexp_replace(x, rf"{WS}+", " "))


def blank_to_null(x: Column) -> Column:
    return F.when(F.length(x) > 0, x)


# What ``html.unescape`` takes for a character reference; none holds a space.
REFERENCE = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"


# What a reference stands for, as hexadecimal UTF-8, by its text after the ``&``.  Numbers
# below 160 are listed too, since HTML gives many of them another meaning.  A lookup
# compares entry by entry, so short names, which are the usual ones, come first.
MEANINGS = html5 | {f"#{n}": html.unescape(f"&#{n};") for n in range(160)}
LISTED = " ".join(f"{name}={MEANINGS[name].encode().hex()}" for name in sorted(MEANINGS, key=lambda n: (len(n), n)))
# Names that count without a semicolon, even at the start of a longer word.
OPEN_NAMES = "^(?:" + "|".join(sorted((n for n in html5 if not n.endswith(";")), key=len, reverse=True)) + ")"
NO_CHARACTER = 0x110000


def _normal(reference: Column) -> Column:
    """A reference without its ``&``; a numeric one as ``#`` and the decimal number."""
    digits = F.regexp_extract(reference, "^&#[xX]?0*([0-9a-fA-F]*)", 1)
    number = (F.when(digits == "", "0").when(F.length(digits) > 7, str(NO_CHARACTER))
              .when(F.lower(F.substring(reference, 3, 1)) == "x", F.conv(digits, 16, 10)).otherwise(digits))
    return F.when(reference.startswith("&#"), F.concat(F.lit("#"), number)).otherwise(F.substring(reference, 2, 40))


def _character(number: Column) -> Column:
    """The character of a code point from 160 on, as HTML reads it."""
    # The space before it keeps U+FEFF from being taken for a byte order mark.
    encoded = F.unhex(F.concat(F.lit("00000020"), F.lpad(F.hex(number), 8, "0")))
    return (F.when((number >= NO_CHARACTER) | number.between(0xD800, 0xDFFF), "\ufffd")
            .when(number.between(0xFDD0, 0xFDEF) | (number % 0x10000 >= 0xFFFE), "")
            .otherwise(F.substring(F.decode(encoded, "UTF-32"), 2, 1)))


def _decoded(reference: Column) -> Column:
    """What a reference in its normal form stands for; an unknown one stays as it is."""
    def listed(name: Column) -> Column:
        return F.decode(F.unhex(F.element_at(F.str_to_map(F.lit(LISTED), F.lit(" "), F.lit("=")), name)), "UTF-8")

    number, start = F.substring(reference, 2, 8).try_cast("int"), F.regexp_extract(reference, OPEN_NAMES, 0)
    return (F.when(reference.startswith("#") & (number >= 160), _character(number))
            .otherwise(F.coalesce(listed(reference), F.concat(listed(start), F.substr(reference, F.length(start) + 1)),
                                  F.concat(F.lit("&"), reference))))


def unescape_html(x: Column) -> Column:
    """Decode HTML character references once, as Python's ``html.unescape``."""
    decoded = F.transform(F.transform(F.regexp_extract_all(x, F.lit(REFERENCE), F.lit(0)), _normal), _decoded)
    pieces = F.zip_with(F.split(x, REFERENCE, -1), decoded, lambda text, ref: F.concat(text, F.coalesce(ref, F.lit(""))))
    return F.when(F.contains(x, F.lit("&")), F.array_join(pieces, "")).otherwise(x)


def clean_markup(x: Column) -> Column:
    """Replace tags with a space, decode entities once, squash white space.

    All of it is native, so no text and no reference goes to Python.
    """
    return squash_spaces(unescape_html(F.regexp_replace(x, "<[^>]+>", " ")))
