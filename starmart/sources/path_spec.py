"""Path specs: mappings from JSONPath expressions to table columns."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from starmart.warehouse.tables import STAGING_EVENTS, STAGING_SONGS, Table

_DOT_PATH = re.compile(r"\$(\.[A-Za-z0-9_]+)+")
_BRACKET_STEP = re.compile(r"\['([A-Za-z0-9_]+)'\]")


class PathSpecError(ValueError):
    """Raised when a path spec cannot be used to load the table."""


@dataclass(frozen=True)
class PathSpec:
    """One JSONPath expression, such as ``$.key`` or ``$.outer.inner``, per column of ``table``.

    Paths map to columns by position, not by name. The spec is validated against the table on
    construction, so an invalid spec fails before any data is read.
    """

    table: Table
    paths: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.paths) != len(self.table.fields):
            raise PathSpecError(
                f"{self.table.name} needs {len(self.table.fields)} paths, got {len(self.paths)}"
            )
        for path in self.paths:
            if not (isinstance(path, str) and _DOT_PATH.fullmatch(path)):
                raise PathSpecError(
                    f"not a path like '$.key' or '$.outer.inner': {path!r}"
                )

    @classmethod
    def parse(cls, table: Table, text: str, allow_brackets: bool = False) -> PathSpec:
        """Parse ``{"jsonpaths": [...]}``. With ``allow_brackets``, ``$['key']`` is normalized to ``$.key``."""
        try:
            document = json.loads(text)
        except ValueError as error:
            raise PathSpecError(f"the path spec is not JSON: {error}") from error
        paths = document.get("jsonpaths") if isinstance(document, dict) else None
        if not isinstance(paths, list):
            raise PathSpecError('the path spec has no "jsonpaths" list')
        if allow_brackets:
            paths = [
                _BRACKET_STEP.sub(r".\1", path) if isinstance(path, str) else path
                for path in paths
            ]
        return cls(table, tuple(paths))

    @classmethod
    def by_name(cls, table: Table) -> PathSpec:
        """Build a spec that maps each column to the top-level key with exactly the same name."""
        return cls(table, tuple(f"$.{name}" for name in table.columns))


# JSON keys of the activity log, in staging column order.
_EVENT_KEYS = (
    "artist auth firstName gender itemInSession lastName length level location method page registration "
    "sessionId song status ts userAgent userId"
)

DEFAULT_EVENT_SPEC = PathSpec(
    STAGING_EVENTS, tuple(f"$.{key}" for key in _EVENT_KEYS.split())
)
SONG_SPEC = PathSpec.by_name(STAGING_SONGS)
