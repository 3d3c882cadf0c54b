"""Schema definition for an exported spreadsheet."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Sheet:
    """An export type: CSV files named ``<name>_*`` that are staged as ``stg_<name>``.

    Attributes:
        headers: Maps each staging column to its CSV header name, in table order.
        natural_key: The business key column that identifies a record.
        feed: The table of incremental records exported after the main export.
        secret: Sensitive columns that must not appear in logs, profiles or reject reports.
        positional: Whether other sheets reference rows by position, in which case none may be dropped.
    """

    name: str
    headers: Mapping[str, str]
    natural_key: str | None = None
    feed: str | None = None
    secret: tuple[str, ...] = ()
    positional: bool = False

    @property
    def table(self) -> str:
        return f"stg_{self.name}"

    @property
    def columns(self) -> list[str]:
        return list(self.headers)

    @property
    def staged_types(self) -> dict[str, str]:
        return {"src_row": "bigint"} | dict.fromkeys(self.headers, "string")

    @property
    def feed_types(self) -> dict[str, str]:
        return {"feed_id": "bigint", "exported_at": "timestamp"} | dict.fromkeys(
            self.headers, "string"
        )
