"""Text expressions. All operate on entire values and on Unicode code points."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    initcap,
    left,
    length,
    lit,
    lower,
    sort_array,
    split,
    substr,
    transform,
)

from tallyhouse.columns import ColumnOrName, to_column

# Characters trimmed from each item of a bracketed list.
LIST_PUNCTUATION = " '[]"


def capitalize(text: ColumnOrName) -> Column:
    """Title-case the first character and lowercase the rest, without trimming.

    The whole string is lowercased at once, since the lowercase form of a Greek sigma depends on
    the preceding letter.
    """
    text = to_column(text)
    first_char = left(text, lit(1))
    return concat(
        initcap(first_char), substr(lower(text), length(lower(first_char)) + 1)
    )


def split_tokens(text: ColumnOrName) -> Column:
    """The items of a list such as `[Rice, [Kale, 'Fig']]`. Nesting flattens; empty items stay."""
    return transform(
        split(to_column(text), ","), lambda token: btrim(token, lit(LIST_PUNCTUATION))
    )


def character_signature(text: ColumnOrName) -> Column:
    """Sort the characters into a key that two strings share if and only if they are anagrams."""
    return array_join(sort_array(split(to_column(text), "")), "")
