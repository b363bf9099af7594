"""Text expressions: proper case, spacing, email normalisation, folding.

Every function returns a Spark Column built from built-in expressions, so
the work stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from shopsmith.functions.vocab import (
    BUSINESS_NAME_KEYWORDS,
    KEEP_AS_IS_PREFIXES,
    UPPER_CASE_WORDS,
)

# Valid normalised email: exactly one '@'; after it, a first dot with at
# least one character before it and at least two characters after it.
EMAIL_PATTERN = r"\A[^@]*@[^@.]+\.[^@]{2,}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def fold(c: Column | str) -> Column:
    """Key for comparing address text: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def proper_case(
    c: Column | str,
    keep_prefixes: tuple[str, ...] = KEEP_AS_IS_PREFIXES,
    upper_words: tuple[str, ...] = UPPER_CASE_WORDS,
) -> Column:
    """Proper-case a name or address.

    Outer spaces are trimmed. Text that starts (ignoring case) with an
    organisation prefix is returned as typed. Otherwise the text is split on
    spaces only (runs of spaces collapse; tabs, hyphens and dots do not split
    words), the listed abbreviations are written in upper case and every other
    word gets an upper-case first character and a lower-case rest. NULL stays
    NULL and an empty string stays empty.
    """
    c = _col(c)
    trimmed = F.trim(c)
    lowered = F.lower(trimmed)
    keep = _any([lowered.startswith(p.lower()) for p in keep_prefixes])
    titled = F.initcap(F.regexp_replace(trimmed, " {2,}", " "))
    for word in upper_words:
        titled = F.regexp_replace(titled, rf"(^| ){word.capitalize()}(?= |\z)", rf"$1{word}")
    return F.when(keep, trimmed).otherwise(titled)


def tidy_spacing(c: Column | str) -> Column:
    """Tabs become spaces, one left-to-right pass turns each pair of spaces
    into one, then outer spaces are trimmed."""
    return F.trim(F.replace(F.replace(_col(c), F.lit("\t"), F.lit(" ")), F.lit("  "), F.lit(" ")))


def normalize_email(c: Column | str) -> Column:
    """Normalised email, or NULL when it is missing, blank or malformed.

    Every space is removed and the text lower-cased; the result is kept only
    when it matches EMAIL_PATTERN. The part before '@' is not checked.
    """
    squeezed = F.lower(F.replace(_col(c), F.lit(" "), F.lit("")))
    return F.when(squeezed.rlike(EMAIL_PATTERN), squeezed)


# Vietnamese tone marks as combining characters: grave, acute, tilde, hook
# above and dot below. Vowel marks (breve, circumflex, horn) are not tones.
TONE_MARKS = "\u0300\u0301\u0303\u0309\u0323"

# Letters whose vowel mark makes them a letter of their own.
MARKED_LETTERS = "ăâêôơưĂÂÊÔƠƯ"


def _toneless(ch: str) -> str:
    decomposed = unicodedata.normalize("NFD", ch)
    return unicodedata.normalize("NFC", "".join(x for x in decomposed if x not in TONE_MARKS))


def _tone_table() -> tuple[str, str]:
    """Precomposed Latin letters carrying a tone mark, and the same letters
    without it. Generated from the Unicode decompositions."""
    source, target = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        bare = _toneless(ch)
        if bare != ch and len(bare) == 1:
            source.append(ch)
            target.append(bare)
    return "".join(source), "".join(target)


_TONED, _UNTONED = _tone_table()


def tone_fold(c: Column | str) -> Column:
    """Comparison key that ignores case, Unicode form and the five tone marks
    while keeping ă, â, ê, ô, ơ, ư and đ apart from their base letters."""
    x = F.regexp_replace(_col(c), f"[{TONE_MARKS}]", "")
    x = F.translate(x, _TONED, _UNTONED)
    for letter in MARKED_LETTERS:
        x = F.replace(x, F.lit(unicodedata.normalize("NFD", letter)), F.lit(letter))
    return F.lower(x)


def tone_fold_text(text: str) -> str:
    """Python counterpart of tone_fold for literal keywords."""
    return _toneless(unicodedata.normalize("NFC", text)).lower()


def has_business_keyword(
    name: Column | str, keywords: tuple[str, ...] = BUSINESS_NAME_KEYWORDS
) -> Column:
    """True when the name contains any keyword, compared with tone_fold."""
    key = tone_fold(name)
    return _any([key.contains(tone_fold_text(k)) for k in keywords])


@pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column | str) -> Column:
    """Unicode NFC form of the text.

    Spark has no built-in normaliser, so this is an Arrow-batched pandas UDF;
    use it only on bounded columns such as the product catalogue.
    """
    return _nfc(_col(c))


def category_key(c: Column | str) -> Column:
    """Product category spelling key: trimmed, NFC, lower case."""
    return F.lower(nfc(F.trim(_col(c))))
