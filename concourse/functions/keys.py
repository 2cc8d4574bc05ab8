"""Key rendering and key comparison helpers."""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
SURROGATES = range(0xD800, 0xE000)


def key_text(columns: Sequence[str]) -> Column:
    """A key as text: integers in decimal, composite parts joined by ','.

    NULL when any part is NULL.
    """
    parts = [F.col(c).cast("string") for c in columns]
    if len(parts) == 1:
        return parts[0]
    return F.when(~any_null(columns), F.concat_ws(",", *parts))


def any_null(columns: Sequence[str]) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in columns]) if len(columns) > 1 \
        else F.col(columns[0]).isNull()


@cache
def _folding() -> tuple[str, str, dict[str, str]]:
    """What folding does to each character, from Python's Unicode tables.

    Returns characters, what each becomes (the last ones nothing: they are accents), and the
    few results of several letters with the characters that become them.
    """
    single, accents, several = {}, [], defaultdict(str)
    for code in range(sys.maxunicode + 1):
        if code in HANGUL_SYLLABLES or code in SURROGATES:
            continue
        char = chr(code)
        parts = unicodedata.normalize("NFD", char.casefold())
        plain = "".join(part for part in parts if not unicodedata.combining(part))
        if plain == char:
            continue
        if not plain:
            accents.append(char)
        elif len(plain) == 1:
            single[char] = plain
        else:
            several[plain] += char
    return "".join(single) + "".join(accents), "".join(single.values()), dict(several)


def folded(c: Column | str) -> Column:
    """A key to compare by, ignoring letter case and accents; spaces and all other signs count.

    Texts have the same key when they are equal after full Unicode case folding and removing
    accents, so 'ß' equals 'ss' and 'É' equals 'e', but '¹' is not '1'. NULL stays NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    characters, replacements, several = _folding()
    longer = c
    for plain, chars in several.items():
        longer = F.regexp_replace(longer, f"[{chars}]", plain)
    whole = F.when(c.rlike(f"[{''.join(several.values())}]"), longer).otherwise(c)
    return F.when(c.rlike(r"^[\x00-\x7F]*\z"), F.lower(c)).otherwise(F.translate(whole, characters, replacements))
