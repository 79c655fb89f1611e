"""Text splitting and tokenizing with the exact rules the jobs need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters of the `\s` whitespace class: space, tab, LF, VT, FF, CR.
# No-break space and other Unicode spaces are not separators.
JAVA_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# Word tokens: runs of ASCII lower-case letters, digits and underscore, after lower-casing.
WORD_TOKEN = "[a-z0-9_]+"


def lower_case(col: Column) -> Column:
    """Full Unicode lower-casing."""
    return F.lower(col)


def split_fields(col: Column, separator: str = JAVA_WHITESPACE) -> Column:
    """Split at every single occurrence of a separator character, the classic split rule.

    `separator` is JAVA_WHITESPACE or one literal character such as ",". Each separator is one
    boundary, so two in a row leave an empty field between them; leading and inner empty fields
    stay, trailing ones are dropped. An empty string gives one empty field and a string made
    only of separators gives none.

    The whitespace characters are first mapped to a space so that the split is on one plain
    character, which avoids compiling a regular expression per row.
    """
    if separator == JAVA_WHITESPACE:
        unified = F.translate(col, "\t\n\x0b\f\r", "     ")
        sep = " "
    elif len(separator) == 1:
        unified, sep = col, separator
    else:
        raise ValueError("separator must be JAVA_WHITESPACE or a single character")
    # A single character that is not a regex metacharacter splits without a regex engine.
    pattern = sep if sep not in ".$|()[{^?*+\\" else "\\" + sep
    stripped = F.rtrim(unified, F.lit(sep))
    empty = F.array().cast("array<string>")
    return (F.when(col == "", F.array(F.lit("")))
            .when(stripped == "", empty)
            .otherwise(F.split(stripped, pattern, -1)))


def word_tokens(col: Column) -> Column:
    """Lower-cased word tokens of a text, as an array without empty pieces.

    Lower-casing comes first, so a character whose lower case is ASCII joins its token; every
    run of characters outside `[a-z0-9_]` (non-ASCII letters, punctuation, newlines) separates.
    The tokens are the maximal runs of `[a-z0-9_]`, extracted with one compiled pattern.
    """
    return F.regexp_extract_all(lower_case(col), F.lit(WORD_TOKEN), 0)


def join_values(values: Column) -> Column:
    """Each value in decimal followed by one space: [2, 3, 4] gives '2 3 4 '."""
    as_text = F.transform(values, lambda v: v.cast("string"))
    return F.when(F.size(values) == 0, F.lit("")).otherwise(
        F.concat(F.array_join(as_text, " "), F.lit(" ")))
