"""Expressions over integer periods, such as years."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


@dataclass(frozen=True)
class Span:
    """An inclusive range of periods from ``first`` to ``last``."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"A span cannot start in {self.first} and end in {self.last}"
            )

    def __len__(self) -> int:
        return self.last - self.first + 1

    def contains(self, period_col: str) -> Column:
        """Check whether the period is within the span."""
        return F.expr(
            f"`{period_col}` >= {self.first} AND `{period_col}` <= {self.last}"
        )

    def spine(self) -> Column:
        """Return all periods in the span as an ascending array."""
        return F.expr(f"sequence({self.first}, {self.last})")

    def bitmap(self, period_col: str) -> Column:
        """Aggregate a group's periods into a bitmap, ignoring those outside the span.

        Unlike ``collect_set``, the buffer is fixed-width, so Spark aggregates it with codegen
        and shuffles only a few bytes per group, regardless of group size.
        """
        word_exprs = [
            f"bit_or(CASE WHEN `{period_col}` BETWEEN {start} AND {min(start + WORD_BITS - 1, self.last)}"
            f" THEN shiftleft(1L, `{period_col}` - {start}) ELSE 0L END)"
            for start in range(self.first, self.last + 1, WORD_BITS)
        ]
        return F.expr(f"array({', '.join(word_exprs)})")

    def marked(self, bitmap_col: str, period: Column) -> Column:
        """Test a period's bit in a :meth:`bitmap`; false if out of range or the bitmap is null."""
        offset = period - self.first
        word = F.get(bitmap_col, F.floor(offset / WORD_BITS).cast("int"))
        return F.getbit(word, F.pmod(offset, F.lit(WORD_BITS))).eqNullSafe(1)


def decade(year_col: str) -> Column:
    """Round the year down to a multiple of ten, aliased as ``decade``."""
    return F.expr(f"`{year_col}` - pmod(`{year_col}`, 10) AS decade")


def consecutive_runs(periods_col: str) -> Column:
    """Collapse an ascending period array into one ``(first, last)`` struct per consecutive run."""
    run_starts = F.filter(
        periods_col, lambda p, i: ~F.get(periods_col, i - 1).eqNullSafe(p - 1)
    )
    run_ends = F.filter(
        periods_col, lambda p, i: ~F.get(periods_col, i + 1).eqNullSafe(p + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda start, end: F.struct(start.alias("first"), end.alias("last")),
    )
