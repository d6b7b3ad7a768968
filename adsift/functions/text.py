"""Text pieces, token sets and character similarity as column expressions.

Splitting is on the single space character, never on whitespace runs, so a
doubled space yields an empty piece.  Case, Unicode form and punctuation are
kept as given.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_pieces(text: ColumnOrName) -> Column:
    """Every piece of ``text`` split on single spaces, empty pieces included.

    ``'a  b '`` gives ``['a', '', 'b', '']``; NULL text gives NULL.
    """
    return F.split(_col(text), " ", -1)


def trailing_trimmed_pieces(text: ColumnOrName) -> Column:
    """Pieces as a line splitter that drops trailing empty pieces produces.

    Leading and interior empty pieces stay; an empty text is one empty piece and
    a text made only of spaces has none.
    """
    t = _col(text)
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(F.rtrim(t) == "", F.array().cast("array<string>"))
        .otherwise(F.split(F.rtrim(t), " ", -1))
    )


def text_lines(text: ColumnOrName) -> Column:
    """Lines of ``text`` cut at every ``\\r\\n``, ``\\n`` or ``\\r``, as a text reader sees them."""
    return F.split(_col(text), "\r\n|\r|\n", -1)


def query_terms(query: ColumnOrName) -> Column:
    """Distinct pieces longer than one character, sorted; an empty array for NULL text."""
    pieces = F.coalesce(space_pieces(query), F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.filter(pieces, lambda p: F.length(p) > 1)))


def param_keys(params: ColumnOrName) -> Column:
    """Distinct maximal runs of ASCII digits directly followed by ``:``.

    This is deliberately not a parser: the value ``'10:30'`` contributes key
    ``10``, and leading zeros are kept.  NULL, empty and ``{}`` give an empty array.
    """
    found = F.regexp_extract_all(_col(params), F.lit("([0-9]+):"), 1)
    return F.array_sort(F.array_distinct(F.coalesce(found, F.array().cast("array<string>"))))


def _char_count(text: Column, ch: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, ch, F.lit("")))


def dice(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Character Dice similarity ``2 * |A & B| / (|A| + |B|)`` over character multisets.

    Lengths count code points; comparison is case-sensitive and spaces count.
    Either side NULL or empty gives 0.  The overlap sums, over the distinct
    characters of ``a``, the smaller of the two occurrence counts.
    """
    left, right = _col(a), _col(b)
    overlap = F.aggregate(
        F.array_distinct(F.split(left, "")),
        F.lit(0).cast("long"),
        lambda acc, ch: acc + F.least(_char_count(left, ch), _char_count(right, ch)),
    )
    total = F.length(left) + F.length(right)
    return (
        F.when(left.isNull() | right.isNull(), F.lit(0.0))
        .when((F.length(left) == 0) | (F.length(right) == 0), F.lit(0.0))
        .otherwise((F.lit(2) * overlap).cast("double") / total.cast("double"))
    )
