"""Builds one host's template from its equivalence classes.

The method follows Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). Tokens whose
occurrence counts match on every page were most likely generated by the same part of the template.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import astuple, dataclass
from functools import cached_property
from typing import NamedTuple

from starmart.llm.html_pages import Token

_MIN_CLASS_SIZE = 2


class TokenSummary(NamedTuple):
    """A token's statistics aggregated over a host's pages.

    ``vector`` is a hash of its occurrence vector. ``position`` and ``mass`` (text length) are per-page means.
    """

    role: int
    parent: int
    depth: int
    is_text: bool
    vector: int
    position: float
    mass: float


@dataclass(frozen=True)
class EquivalenceClass:
    """The ``roles`` of one part of a template, in document order. ``outer`` indexes the enclosing class, if any.

    ``fixed`` holds the roles of its static text, and ``masses`` the mean length of variable text under each role.
    """

    outer: int | None
    roles: list[int]
    fixed: list[int]
    masses: list[float]


@dataclass(frozen=True)
class Template:
    """Nested equivalence classes, ordered outermost first."""

    classes: list[EquivalenceClass]

    @classmethod
    def deduce(cls, summaries: Iterable[TokenSummary]) -> Template:
        """Group a host's frequent tokens by occurrence vector, and nest the groups."""
        tokens = {
            token.role: token
            for token in sorted(summaries, key=lambda token: (token.depth, token.role))
        }
        # A valid class lies within one slot, so split tokens under different elements whose vectors match by chance.
        slots: dict[int, int] = {}
        groups = defaultdict(list)
        for token in tokens.values():
            parent = tokens.get(token.parent)
            slots[token.role] = (
                slots[parent.role]
                if parent and parent.vector == token.vector
                else token.parent
            )
            groups[token.vector, slots[token.role]].append(token)

        # Text is static (part of the template) if its parent element never occurs without it.
        static_roles = {
            token.role
            for token in tokens.values()
            if token.is_text and slots[token.role] != token.parent
        }
        static_lengths: Counter[int] = Counter()
        for token in reversed(tokens.values()):
            static_lengths[token.parent] += (
                token.mass if token.role in static_roles else static_lengths[token.role]
            )

        classes, enclosing_classes = [], {}
        for (_, slot), members in groups.items():
            class_index = enclosing_classes.get(slot)
            if len(members) >= _MIN_CLASS_SIZE:
                roles = [
                    token.role
                    for token in sorted(members, key=lambda token: token.position)
                ]
                mean_lengths = [
                    round(max(tokens[role].mass - static_lengths[role], 0), 1)
                    for role in roles
                ]
                classes.append(
                    EquivalenceClass(
                        class_index,
                        roles,
                        sorted(static_roles.intersection(roles)),
                        mean_lengths,
                    )
                )
                class_index = len(classes) - 1
            enclosing_classes.update((token.role, class_index) for token in members)
        return cls(classes)

    @classmethod
    def from_json(cls, content: str | None) -> Template:
        return cls(
            [EquivalenceClass(*fields) for fields in json.loads(content or "[]")]
        )

    def to_json(self) -> str:
        return json.dumps(
            [astuple(eq_class) for eq_class in self.classes], separators=(",", ":")
        )

    def classes_in(self, tokens: list[Token]) -> list[EquivalenceClass]:
        """Return the classes valid on a page: their roles always occur in order, and any enclosing class is valid."""
        seen_roles = defaultdict(list)
        for token in tokens:
            seen_roles[self._class_numbers.get(token.role)].append(token.role)
        valid_classes: dict[int, EquivalenceClass] = {}
        for index, eq_class in enumerate(self.classes):
            in_order = seen_roles[index] and seen_roles[index] == eq_class.roles * (
                len(seen_roles[index]) // len(eq_class.roles)
            )
            if in_order and (eq_class.outer is None or eq_class.outer in valid_classes):
                valid_classes[index] = eq_class
        return list(valid_classes.values())

    @cached_property
    def _class_numbers(self) -> dict[int, int]:
        return {
            role: index
            for index, eq_class in enumerate(self.classes)
            for role in eq_class.roles
        }
