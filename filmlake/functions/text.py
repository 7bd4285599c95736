"""Case- and accent-insensitive text comparison and search.

Names are compared by a normalized key rather than a collation. The key is a plain string, so it can
be hash-aggregated, split into substrings, matched with ``LIKE`` and stored in Parquet.
"""

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    replace,
    translate,
    when,
)

# A distinct letter in Russian, although Unicode decomposes it into и and a breve.
_SHORT_I = "й"
_DECOMPOSED_SHORT_I = unicodedata.normalize("NFD", _SHORT_I)

# Letters that Unicode collation treats as variants of a base letter, but that don't decompose into it.
_LETTER_VARIANTS = {
    "ª": "a",
    "ð": "d",
    "đ": "d",
    "ħ": "h",
    "ŀ": "l",
    "ł": "l",
    "ø": "o",
    "º": "o",
    "ſ": "s",
    "ґ": "г",
}

# Unicode blocks for accented Latin, Greek and Cyrillic letters, and for combining marks.
_LETTER_BLOCKS = (range(0x00A0, 0x0250), range(0x0370, 0x0500), range(0x1E00, 0x1F00))
_COMBINING_MARKS = range(0x0300, 0x0370)
# Fast path: most names are ASCII or basic Cyrillic, and this check is much cheaper than translate().
_NON_BASIC_CHAR_PATTERN = "[^ -~А-я]"

# Spark's LIKE accepts a backslash only before a wildcard or another backslash. This replacement keeps
# those escapes, drops a backslash before any other character and escapes a trailing backslash.
_LIKE_ESCAPES = (r"(?s)(\\[%_\\])|\\(.)|(\\)", "$1$2$3$3")


def _build_accent_table() -> tuple[str, str]:
    """Build ``translate`` arguments that map accented letters to base letters and remove combining marks."""
    letters = (chr(code_point) for code_point in chain(*_LETTER_BLOCKS))
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in letters
        if letter.islower()
    }
    base_letters = {
        letter: _LETTER_VARIANTS.get(base, base)
        for letter, base in base_letters.items()
    }
    base_letters = {
        letter: base
        for letter, base in base_letters.items()
        if letter not in (base, _SHORT_I)
    }
    # Lowercasing picks the final sigma by position in the word, which would break substring matching.
    base_letters["ς"] = "σ"
    return "".join(base_letters) + "".join(map(chr, _COMBINING_MARKS)), "".join(
        base_letters.values()
    )


_ACCENTED, _PLAIN = _build_accent_table()


def fold(text: Column | str) -> Column:
    """Normalize case and accents for comparison: é matches e and ё matches е, but й differs from и. Whitespace is preserved."""
    text = col(text) if isinstance(text, str) else text
    lowercased = lower(text)
    unaccented = translate(
        replace(lowercased, lit(_DECOMPOSED_SHORT_I), lit(_SHORT_I)), _ACCENTED, _PLAIN
    )
    return when(text.rlike(_NON_BASIC_CHAR_PATTERN), unaccented).otherwise(lowercased)


def normalize_text_sql(text: str) -> str:
    """Return the SQL equivalent of ``fold`` for the expression ``text``, for use in SQL function bodies."""
    return f"translate(replace(lower({text}), '{_DECOMPOSED_SHORT_I}', '{_SHORT_I}'), '{_ACCENTED}', '{_PLAIN}')"


def like_anywhere(text: Column) -> Column:
    """Build a ``LIKE`` pattern that matches ``text`` as a substring, treating ``%`` and ``_`` as wildcards.

    A backslash escapes the next character. A trailing backslash is matched literally.
    """
    return concat(lit("%"), regexp_replace(text, *_LIKE_ESCAPES), lit("%"))


def like_contains_sql(text: str) -> str:
    """Return the SQL equivalent of ``like_anywhere`` for the expression ``text``."""
    return "'%' || regexp_replace({}, r'{}', '{}') || '%'".format(text, *_LIKE_ESCAPES)


def prefixed_key(prefix: str, number: Column) -> Column:
    """Build a key from a table prefix and a number zero-padded to at least eight digits."""
    digits = number.cast("string")
    return concat(lit(prefix), lpad(digits, greatest(length(digits), lit(8)), "0"))
