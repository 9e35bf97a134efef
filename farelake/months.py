"""Calendar months, the granularity at which trip data is published, ingested and overwritten."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import batched
from typing import NamedTuple


class Month(NamedTuple):
    """A calendar month. The ``(year, month)`` tuple also serves as a partition key in the lake."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> "Month":
        """Parse a ``YYYY-MM`` string."""
        match = re.fullmatch(r"([0-9]{4})-(0[1-9]|1[0-2])", text)
        if not match:
            raise ValueError(f"{text!r} is not a month written YYYY-MM")
        return cls(int(match[1]), int(match[2]))

    @classmethod
    def of(cls, day: date) -> "Month":
        return cls(day.year, day.month)

    def through(self, last: "Month") -> list["Month"]:
        """Return all months from this one to ``last``, inclusive."""
        ordinals = range(self.year * 12 + self.month - 1, last.year * 12 + last.month)
        return [Month(ordinal // 12, ordinal % 12 + 1) for ordinal in ordinals]

    def label(self, separator: str = "-") -> str:
        return f"{self.year:04d}{separator}{self.month:02d}"


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months. If ``last`` is omitted, the range ends at the latest published month."""

    first: Month
    last: Month | None = None

    def __post_init__(self):
        if self.last is not None and self.last < self.first:
            raise ValueError(f"{self.last.label()} lies before {self.first.label()}")

    @classmethod
    def parse(cls, first: str, last: str | None = None) -> "MonthRange":
        return cls(Month.parse(first), Month.parse(last) if last else None)

    @classmethod
    def year(cls, year: int) -> "MonthRange":
        return cls(Month(year, 1), Month(year, 12))

    def split(self, size: int) -> list["MonthRange"]:
        """Split into consecutive ranges of at most ``size`` months."""
        if self.last is None:
            raise ValueError("only a range with a last month can be split")
        return [
            MonthRange(batch[0], batch[-1])
            for batch in batched(self.first.through(self.last), size)
        ]

    def expected(self, published: Iterable[Month]) -> list[Month]:
        """Return the months expected to have a file, using ``published`` to bound an open-ended range."""
        return self.first.through(self.last or max(published, default=self.first))
