"""Exact sets of channel or category names, encoded as bitmasks.

Counting distinct names per scene would normally shuffle one row per fact. But a fleet uses only
a few dozen names, so each can be assigned a bit, and a set becomes a bitmask that ``bit_or``
merges before the shuffle. Out-of-vocabulary names are kept as plain rows, so the result is exact
at any cardinality.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.functions.shapes import array_literal

WORD_BITS = 64
MAX_NAMES = 4 * WORD_BITS


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent non-null values of a column.

    Attributes:
        column: The column that holds the names.
        names: The names that are assigned a bit.
        complete: Whether ``names`` covers every non-null value in the column.
    """

    column: str
    names: tuple[str, ...]
    complete: bool

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> Vocabulary:
        """Build a vocabulary from the most frequent values of a column."""
        counts_df = rows.where(F.col(column).isNotNull()).groupBy(column).count()
        top_rows = counts_df.orderBy(F.desc("count"), column).take(MAX_NAMES + 1)
        return cls(
            column,
            tuple(row[0] for row in top_rows[:MAX_NAMES]),
            len(top_rows) <= MAX_NAMES,
        )

    @property
    def words(self) -> dict[str, tuple[str, ...]]:
        """A mapping from each 64-bit bitmask column to the names it encodes."""
        return {
            f"_{self.column}_bits_{offset}": self.names[offset : offset + WORD_BITS]
            for offset in range(0, max(len(self.names), 1), WORD_BITS)
        }

    def gathered(self) -> dict[str, Column]:
        """Return aggregate expressions that encode the name column as bitmasks."""
        bit_index = vocabulary_index(self.names, F.col(self.column)) - 1
        bitmasks = {}
        for word, offset in zip(self.words, count(step=WORD_BITS)):
            in_word = bit_index.between(offset, offset + WORD_BITS - 1).cast("long")
            bitmasks[word] = F.bit_or(
                F.call_function("shiftleft", in_word, bit_index - offset)
            )
        return bitmasks

    def merged(self) -> dict[str, Column]:
        """Return aggregate expressions that compute the union of existing bitmasks."""
        return {word: F.bit_or(word) for word in self.words}

    def size(self) -> Column:
        """Count the names encoded in a row's bitmasks."""
        return _bit_count([F.col(word) for word in self.words])

    def members(self) -> Column:
        """Decode a row's bitmasks into an array of names."""
        return F.concat(
            *(decode_bitmask(F.col(word), names) for word, names in self.words.items())
        )

    def has_no_bit(self) -> Column:
        """Return whether a row's name is non-null and out of vocabulary."""
        name = F.col(self.column)
        return name.isNotNull() & ~name.isin(list(self.names))

    def count_distinct(self) -> Column:
        """Return an aggregate expression for the exact distinct count of the name column."""
        if self.complete:
            return _bit_count(list(self.gathered().values()))
        return F.count_distinct(self.column)


def vocabulary_index(names: tuple[str, ...], name: Column) -> Column:
    """Return the 1-based index of ``name`` in ``names``, or 0 if it is not found."""
    return F.array_position(array_literal(names, "string"), name).cast("int")


def decode_bitmask(word: Column, names: tuple[str, ...]) -> Column:
    """Return the names whose bits are set in ``word``, in the order given."""
    present = F.filter(
        array_literal(names, "string"), lambda _, bit: F.getbit(word, bit) == 1
    )
    return F.when(word != 0, present).otherwise(F.array())


def _bit_count(words: list[Column]) -> Column:
    return reduce(
        add, (F.coalesce(F.bit_count(word), F.lit(0)) for word in words)
    ).cast("long")
