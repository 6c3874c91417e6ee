"""Scalar column expressions for cleaning text cells and codes.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  Hex, 'Inf', 'NaN', '12f' and
# accounting negatives like '(12)' are not numbers.  ``parse_plain_number``
# accepts exactly these without running the pattern.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Unicode white-space characters (the White_Space property): ASCII blanks and
# controls, next line, no-break space, ogham space, the en quad to hair space
# range, line and paragraph separators, narrow no-break, medium mathematical
# and ideographic spaces.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")

# Formatting characters removed from published money and percent cells:
# commas, dollar and percent signs and every white-space character.
NUMBER_FORMAT_CHARS = ",$%" + WHITE_SPACE

# The usual form of published numbers, which always parse: '$4,100', '62.50%'.
PRINTED_NUMBER = r"^\$?[0-9][0-9,]*(\.[0-9]+)?%?\z"

# Characters a plain decimal number is written with.
NUMBER_CHARS = "0123456789+-.eE"


def strip_number_format(c: Column) -> Column:
    """Remove every comma, '$', '%' and white-space character anywhere."""
    return F.translate(c, NUMBER_FORMAT_CHARS, "")


def parse_plain_number(c: Column) -> Column:
    """Read text as a double when it is a plain decimal number, else null.

    Text made only of digits, signs, '.', 'e' and 'E' is handed to the
    double parser, which rejects any malformed arrangement of them; every
    other character ('12f', 'Inf', '0x1A', '(12)', spaces) makes it null.
    This is the plain-number pattern without a regular expression.
    """
    return F.when(F.length(F.translate(c, NUMBER_CHARS, "")) == 0, c.try_cast("double"))


def parse_formatted_number(c: Column) -> Column:
    """Parse a published cell such as '$ 4,100' or '62.50%'."""
    return parse_plain_number(strip_number_format(c))


def is_unparsable(raw: Column) -> Column:
    """True when a cell has content that does not parse as a number."""
    cleaned = strip_number_format(raw)
    unparsable = raw.isNotNull() & (cleaned != "") & parse_plain_number(cleaned).isNull()
    return F.when(raw.rlike(PRINTED_NUMBER), F.lit(False)).otherwise(unparsable)


def trim_cell(c: Column) -> Column:
    """Trim edge white space; empty text becomes null.

    Most cells begin and end with a visible ASCII character and stay as they are, which is
    quicker to see than to search their ends for every kind of white space.
    """
    return F.when(c.rlike(r"^[!-~](.*[!-~])?\z"), c).otherwise(F.nullif(F.trim(c, F.lit(WHITE_SPACE)), F.lit("")))


def pad_code(c: Column, width: int = 3) -> Column:
    """Left-pad a code with zeros to ``width``; longer codes stay as they are."""
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def code_prefix(c: Column, n: int = 2) -> Column:
    """The leading ``n`` characters of a system id: its county code."""
    return F.substring(c, 1, n)


def remove_first(c: Column, literal: str) -> Column:
    """Remove the first occurrence of ``literal`` (plain text) from ``c``."""
    import re
    return F.regexp_replace(c, "(?s)^(.*?)" + re.escape(literal), "$1")


def contains_any(c: Column, needles: list[str]) -> Column:
    """True when ``c`` contains any of ``needles`` as plain text."""
    out = F.lit(False)
    for needle in needles:
        out = out | F.contains(c, F.lit(needle))
    return out


def digits_exactly(c: Column, n: int) -> Column:
    return F.coalesce(c.rlike(f"^[0-9]{{{n}}}$"), F.lit(False))


def format_rounded(c: Column, scale: int = 4) -> Column:
    """Round half to even and print as a plain decimal.

    No exponent and no trailing zeros: 2.2, 0.0001, 12345.5; -0 prints as 0.
    """
    r = F.bround(c, scale)
    if scale <= 0:
        s = r.try_cast("decimal(38,0)").cast("string")
    else:
        s = r.try_cast(f"decimal(38,{scale})").cast("string")
        s = F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    s = F.when(s == "-0", F.lit("0")).otherwise(s)
    return F.when(c.isNotNull(), s)


def round_half_even(c: Column) -> Column:
    """Round to a whole number, halves to even (2.5 gives 2, 3.5 gives 4).

    The value is first reduced to 6 decimals, so that a decimal half carried
    as 5365.4999999999991 by floating-point summation is still a half; the
    result then does not depend on the order in which a sum was added up.
    """
    return F.bround(F.bround(c, 6), 0)


def signed_ratio(num: Column, den: Column) -> Column:
    """num / den with x/0 giving signed infinity and 0/0 giving null."""
    inf = F.lit(float("inf"))
    return (F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
            .when(den != 0, num / den)
            .when(num > 0, inf)
            .when(num < 0, -inf))
