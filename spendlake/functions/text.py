"""Text normalisation of statement lines, as Column expressions.

Every function here is a JVM built-in composition, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the statement cleaning trims from both
# ends of a field and what makes a line count as blank.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# The phrase that marks a line whose payee or type is withheld by law,
# matched after upper-casing, with precomposed accents.
SECRECY_PHRASE = "INFORMAÇÕES PROTEGIDAS POR SIGILO, NOS TERMOS DA LEGISLAÇÃO"

# Quote characters deleted from every cleaned line.
QUOTE_CHARS = "\"'"

FIELD_SEPARATOR = "\t"


def has_phrase(c: Column, phrase: str) -> Column:
    """Whether the text contains ``phrase``, each accented letter of which may
    be one character or a letter followed by its accent."""
    forms = ((re.escape(char), re.escape(unicodedata.normalize("NFD", char))) for char in phrase)
    return c.rlike("".join(one if one == two else f"(?:{one}|{two})" for one, two in forms))


def strip_quotes(c: Column) -> Column:
    """Delete every double and single quote, inside names too.

    Two ``replace`` calls run about three times faster than ``translate``,
    which goes through a per-character dictionary.
    """
    out = c
    for quote in QUOTE_CHARS:
        out = F.replace(out, F.lit(quote), F.lit(""))
    return out


def fold_case(c: Column) -> Column:
    """Upper-case the whole text; accented letters keep their accents."""
    return F.upper(c)


def _starts_clean(c: Column) -> Column:
    # Text compares bytewise and U+0000-U+0020 are one-byte characters, so text
    # that doesn't sort before U+0021 starts with a character that trimming keeps.
    return c >= F.lit("!")


def _ends_clean(c: Column) -> Column:
    # The last byte tells as much as the last character, which can only be
    # found by walking through the text.
    return F.substring(c.cast("binary"), -1, 1) > F.lit(b" ")


def trim_field(c: Column) -> Column:
    """Trim every character from U+0000 to U+0020 from both ends.

    ``btrim`` with a character set walks and copies the whole string, so it
    runs only when the first or last character is one to remove; most
    fields need no trimming.
    """
    return F.when(_starts_clean(c) & _ends_clean(c), c).otherwise(F.btrim(c, F.lit(CONTROL_AND_SPACE)))


def is_blank(c: Column) -> Column:
    """True when the text holds only characters U+0000 to U+0020 (a text
    whose first character is kept by trimming is never blank)."""
    return F.when(_starts_clean(c), F.lit(False)).otherwise(
        F.btrim(c, F.lit(CONTROL_AND_SPACE)) == F.lit("")
    )


def remove_spaces(c: Column) -> Column:
    """Remove every U+0020 (other white space stays)."""
    return F.replace(c, F.lit(" "), F.lit(""))


def split_fields(c: Column) -> Column:
    """Split a line on tab with no quoting rules, keeping trailing empties."""
    return F.split(c, FIELD_SEPARATOR, -1)


def field(parts: Column, pos: int) -> Column:
    """Zero-based field of a split line; NULL when the line is shorter."""
    return F.get(parts, F.lit(pos))


def repair_text(raw: Column, encoding: str = "ISO-8859-1", nul_replacement: str = "-") -> Column:
    """Decode a line's bytes (``raw``, binary) from a legacy encoding, with
    every NUL byte replaced first and a trailing carriage return removed."""
    decoded = F.decode(raw, encoding)
    repaired = F.replace(decoded, F.lit("\x00"), F.lit(nul_replacement))
    return F.regexp_replace(repaired, "\r$", "")
