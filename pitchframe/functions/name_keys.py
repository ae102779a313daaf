"""Normalised lookup keys for case- and accent-insensitive name matching.

Filtering on the key enables Parquet data skipping, whereas a collated comparison needs a full scan. The key is only
a prefilter for that comparison, so false positives are acceptable but false negatives are not. A name containing a
character whose collation equivalents aren't all known therefore gets the empty key, which every lookup includes.
"""

import re
import unicodedata
from collections.abc import Sequence
from functools import cache

from pitchframe.functions.text import ACCENTED_BLOCKS

NAME_KEY = "name_key"

# Characters allowed in a key: ASCII, Greek and Cyrillic base letters, thorn, Han characters and Hangul syllables.
_KEY_CHARACTERS = " -~α-ωа-џþ一-鿿가-힣"
# Letters that have collation equivalents but no Unicode decomposition, plus the Turkish dotless i.
_TRANSLITERATIONS = {
    "æ": "ae",
    "ð": "d",
    "ø": "o",
    "đ": "d",
    "ħ": "h",
    "ı": "i",
    "ł": "l",
    "œ": "oe",
}
_COMBINING_ACCENTS = range(0x0300, 0x0363)


def name_key_sql(parts: Sequence[str]) -> str:
    """Build SQL that computes a name's lookup key from the SQL expressions for its parts."""
    fold_map = _build_fold_map()
    text = f"concat_ws('|', {', '.join(parts)})"
    for base in sorted({base for base in fold_map.values() if len(base) > 1}):
        text = f"regexp_replace({text}, '[{''.join(c for c in fold_map if fold_map[c] == base)}]', '{base}')"
    single_char_map = {
        letter: base for letter, base in fold_map.items() if len(base) == 1
    }
    # Combining accents have no replacement character, so translate() removes them.
    source_chars = "".join([*single_char_map, *map(chr, _COMBINING_ACCENTS)])
    folded = (
        f"translate({text}, '{source_chars}', '{''.join(single_char_map.values())}')"
    )
    return rf"regexp_extract({folded}, r'^[{_KEY_CHARACTERS}]*+\z', 0)"


def name_prefilter_sql(parts: Sequence[str]) -> str:
    """Build a SQL predicate matching the keys of all equivalent names. It is pushed down if ``parts`` are constant."""
    key = name_key_sql(parts)
    return f"({NAME_KEY} IN ('', {key}) OR {key} = '')"


@cache
def _build_fold_map() -> dict[str, str]:
    fold_map = {}
    for letter in (
        chr(code_point)
        for block in (range(0x80), *ACCENTED_BLOCKS)
        for code_point in block
    ):
        base = unicodedata.normalize("NFD", letter)[0].casefold()
        base = _TRANSLITERATIONS.get(base, base)
        if (
            letter.isalpha()
            and base != letter
            and re.fullmatch(f"[{_KEY_CHARACTERS}]+", base)
        ):
            fold_map[letter] = base
    return fold_map
