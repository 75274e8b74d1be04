"""What a contract demands of a delivered row. Each rule is a value that says which rows break it.

A rule's number is the end of its reason code: ``E04:cost_eur`` in quarantine comes from rule 04 on
``cost_eur``. The same kinds of rules serve the enforced contract (E) and the documented one (D).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.parse import is_present, parse_as, parse_timestamp

REFERENCE = "03"


class Row:
    """Columns of a delivered row: each field's text and its typed value, and the day it came on."""

    def __init__(self, types: dict[str, str], text: Callable[[str], Column], day: Column):
        self.text = {name: text(name) for name in types}
        self.value = {name: parse_as(self.text[name], type_name) for name, type_name in types.items()}
        self.day = day


@dataclass(frozen=True)
class Rule:
    field: str
    number: ClassVar[str] = ""

    def broken(self, row: Row) -> Column:
        """True for rows that break the rule; null and false are the same."""
        raise NotImplementedError

    def names(self) -> set[str]:
        """Fields of the row that the rule reads."""
        return {self.field}


class Filled(Rule):
    number = "01"

    def broken(self, row: Row) -> Column:
        return ~is_present(row.text[self.field])


class Readable(Rule):
    number = "07"

    def broken(self, row: Row) -> Column:
        return is_present(row.text[self.field]) & row.value[self.field].isNull()


@dataclass(frozen=True)
class OneOf(Rule):
    values: tuple[str, ...]
    number = "06"

    def broken(self, row: Row) -> Column:
        text = row.text[self.field]
        return is_present(text) & ~text.isin(*self.values)


@dataclass(frozen=True)
class Within(Rule):
    """Bounds of a number: ``above`` and ``below`` exclude their value, ``least`` and ``most`` don't.

    NaN breaks every bound, and an infinite value those that leave its side open.
    """

    above: float | None = None
    most: float | None = None
    least: float | None = None
    below: float | None = None
    number = "04"

    def broken(self, row: Row) -> Column:
        value = row.value[self.field].cast("double")
        outside = [F.isnan(value)]
        if self.least is None:
            outside.append(value == float("-inf") if self.above is None else value <= self.above)
        else:
            outside.append(value < self.least)
        if self.below is None:
            outside.append(value == float("inf") if self.most is None else value > self.most)
        else:
            outside.append(value >= self.below)
        return outside[0] | outside[1] | outside[2]


@dataclass(frozen=True)
class After(Rule):
    """Strictly later than another time of the row, if both are there."""

    start: str
    number = "05"

    def broken(self, row: Row) -> Column:
        return row.value[self.field] <= row.value[self.start]

    def names(self) -> set[str]:
        return {self.field, self.start}


@dataclass(frozen=True)
class Matches(Rule):
    """The whole text matches a pattern, which brings its own anchors."""

    pattern: str
    number = "08"

    def broken(self, row: Row) -> Column:
        text = row.text[self.field]
        return is_present(text) & ~text.rlike(self.pattern)


class NotInFuture(Rule):
    """A date, or a time in UTC, no later than the day on which the row was delivered."""

    number = "09"

    def broken(self, row: Row) -> Column:
        next_day = F.date_format(F.date_add(row.day, 1), "yyyy-MM-dd")
        return row.value[self.field] >= parse_timestamp(F.concat(next_day, F.lit("T00:00:00Z")))


@dataclass(frozen=True)
class DuringParent(Rule):
    """A time within the life of the row that a reference leads to: not before ``start``, which must be
    there, nor after ``end``."""

    reference: str
    start: str
    end: str
    number = "10"

    def outside(self, time: Column, start: Column, end: Column) -> Column:
        return start.isNull() | (time < start) | (time > end)

    def names(self) -> set[str]:
        return {self.field, self.reference}


def broken_rules(rules: Iterable[Rule], row: Row, letter: str) -> list[Column]:
    """A reason for each rule, or null where the row keeps it."""
    return [F.when(r.broken(row), F.lit(f"{letter}{r.number}:{r.field}")) for r in rules]
