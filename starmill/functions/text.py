"""Text normalization."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmill.functions import ColumnOrName, as_column

# Unicode whitespace plus the separators U+001C to U+001F. The highest such code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def trim(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace. Spark's built-in ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def trim_lower(text: ColumnOrName) -> Column:
    return F.lower(trim(text))


def trim_upper(text: ColumnOrName) -> Column:
    return F.upper(trim(text))


def ascii_fold(text: ColumnOrName) -> Column:
    """Normalize a place name: apply NFKD, drop non-ASCII characters, trim and lowercase.

    Spark has no Unicode normalization, but each character folds independently once non-ASCII output is dropped. A
    single ``translate`` therefore covers accents and width variants, and only strings with multi-character expansions,
    such as ligatures, are split into characters.
    """
    text = as_column(text)
    single_char_map, multi_char_map = _build_ascii_folding_maps()
    has_no_expansions = F.translate(text, "".join(multi_char_map), "") == text
    expanded = F.when(has_no_expansions, text).otherwise(
        _replace_characters(text, multi_char_map)
    )
    translated = F.translate(
        expanded, "".join(single_char_map), "".join(single_char_map.values())
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return trim_lower(
        F.when(is_ascii, text).otherwise(
            F.regexp_replace(translated, r"\P{ASCII}+", "")
        )
    )


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _replace_characters(text: Column, replacements: dict[str, str]) -> Column:
    entries = "\n".join(
        f"{char}\t{replacement}" for char, replacement in replacements.items()
    )
    char_map = F.str_to_map(F.lit(entries), F.lit("\n"), F.lit("\t"))
    replaced = F.transform(
        F.split(text, ""), lambda c: F.coalesce(F.try_element_at(char_map, c), c)
    )
    return F.array_join(replaced, "")


@cache
def _build_ascii_folding_maps() -> tuple[dict[str, str], dict[str, str]]:
    """Build the ASCII folding maps for single-character and multi-character replacements.

    All foldable characters are in the first two Unicode planes.
    """
    single_char_map, multi_char_map = {}, {}
    for char in filter(unicodedata.decomposition, map(chr, range(0x80, 0x20000))):
        if folded := "".join(filter(str.isascii, unicodedata.normalize("NFKD", char))):
            (single_char_map if len(folded) == 1 else multi_char_map)[char] = folded
    return single_char_map, multi_char_map
