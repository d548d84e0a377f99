"""Tokenizer presets as Spark column expressions.

Three tokenizers are in use, one per workflow, and they differ on purpose:

``terms``      (term workflow) lower-case, split on Unicode white space and
               separators, Unicode decimal digits, and the listed symbols;
               drop tokens shorter than two code points.
``delimited``  (tuned classifier) lower-case, split on ASCII white space,
               ASCII digits and the same symbols; keep one-character tokens.
``words``      (fixed classifier) lower-case, then every character outside
               ``a-z``, ``0-9`` and ``_`` separates tokens.

All of them run inside the JVM (``lower`` and ``split`` with a Java regular
expression), so tokenising never leaves whole-stage code generation except
for the short ``filter`` over the split array.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 30 symbols that separate tokens: the euro and section signs and all
# ASCII punctuation except < > ^ |.  Spelled as Java regex class members:
# ! to / is the range !"#$%&'()*+,-./ and \[-\] is the range [\].
SYMBOLS = r"!-/:;=?@\[-\]_`{}~€§"

# Unicode white space as Python's str.isspace() sees it: separators (Z),
# the C0 controls 09-0D and 1C-1F, and NEL.
UNICODE_SPACE = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"

TERMS_PATTERN = "[" + UNICODE_SPACE + r"\p{Nd}" + SYMBOLS + "]+"
DELIMITED_PATTERN = r"[\x09-\x0D\x200-9" + SYMBOLS + "]+"
WORDS_PATTERN = r"[^a-z0-9_]+"

# Matches a string made only of Unicode white space.
BLANK_PATTERN = "^[" + UNICODE_SPACE + "]+$"


@dataclass(frozen=True)
class Preset:
    name: str
    pattern: str
    min_length: int


PRESETS = {
    "terms": Preset("terms", TERMS_PATTERN, 2),
    "delimited": Preset("delimited", DELIMITED_PATTERN, 1),
    "words": Preset("words", WORDS_PATTERN, 1),
}


def preset(name: str) -> Preset:
    try:
        return PRESETS[name]
    except KeyError:
        raise ValueError(f"unknown tokenizer preset {name!r}; choose from {sorted(PRESETS)}") from None


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_tokens(text, preset_name: str = "terms") -> Column:
    """Lower-cased text split on the preset's separators, empty pieces included.

    Null text gives null; callers that explode can filter afterwards, which
    keeps the filter inside generated code.
    """
    p = preset(preset_name)
    return F.split(F.lower(_col(text)), p.pattern)


def keep_token(token, preset_name: str = "terms") -> Column:
    """Predicate for one raw token: long enough for the preset."""
    return F.length(_col(token)) >= preset(preset_name).min_length


def tokenize(text, preset_name: str = "terms") -> Column:
    """Token array of a text under a preset; null text gives an empty array."""
    p = preset(preset_name)
    kept = F.filter(raw_tokens(text, preset_name), lambda t: F.length(t) >= p.min_length)
    return F.coalesce(kept, F.array().cast("array<string>"))


def is_blank(text) -> Column:
    """True for a non-empty text made only of Unicode white space."""
    return _col(text).rlike(BLANK_PATTERN)
