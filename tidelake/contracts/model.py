"""Contract definitions: typed fields, row rules and references between entities.

A contract is a plain immutable value. Operators compile it into Spark ``Column``
expressions; nothing here touches data.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Mapping

from .rules import Filled, Readable, Rule

FIELD_TYPES = ("string", "int", "long", "double", "boolean", "timestamp", "date")


@dataclass(frozen=True)
class Field:
    name: str
    type: str = "string"
    required: bool = True

    def __post_init__(self):
        if self.type not in FIELD_TYPES:
            raise ValueError(f"unsupported field type {self.type!r} for {self.name!r}")


@dataclass(frozen=True)
class Reference:
    """A field whose non-empty value must be a valid key of a parent entity on the same day."""

    field: str
    parent: str


@dataclass(frozen=True)
class Contract:
    """Fields, rules and references of an entity.

    Required fields must be filled and readable; ``rules`` adds the rest. ``documented`` rules are
    agreed on with the senders but not enforced, unless a job asks for the documented contract.
    """

    entity: str
    key: str
    fields: tuple[Field, ...]
    file_format: str = "csv"
    snapshot: bool = False
    rules: tuple[Rule, ...] = ()
    references: tuple[Reference, ...] = ()
    documented: tuple[Rule, ...] = ()

    def __post_init__(self):
        known = {f.name for f in self.fields}
        if len(known) != len(self.fields):
            raise ValueError(f"{self.entity}: duplicate field names")
        used = {self.key, *(r.field for r in self.references)}.union(*(r.names() for r in self.rules + self.documented))
        if used - known:
            raise ValueError(f"{self.entity}: rules name unknown fields {sorted(used - known)}")
        if self.file_format not in ("csv", "jsonl"):
            raise ValueError(f"{self.entity}: file format must be csv or jsonl")

    def enforced(self) -> list[Rule]:
        """All enforced rules but the references, in the order in which reasons are listed."""
        basic = [rule(f.name) for f in self.fields if f.required for rule in ((Filled,) if f.type == "string" else (Filled, Readable))]
        return [*basic, *self.rules]

    def types(self) -> dict[str, str]:
        return {f.name: f.type for f in self.fields}

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]


def parents_first(contracts: Mapping[str, Contract]) -> list[str]:
    """Entities ordered so every parent precedes the entities that reference it."""
    order: list[str] = []
    visiting: set[str] = set()

    def visit(name: str):
        if name in order:
            return
        if name in visiting:
            raise ValueError(f"reference cycle through {name!r}")
        visiting.add(name)
        for ref in contracts[name].references:
            if ref.parent not in contracts:
                raise ValueError(f"{name} references unknown entity {ref.parent!r}")
            visit(ref.parent)
        visiting.discard(name)
        order.append(name)

    for name in contracts:
        visit(name)
    return order
