"""Table state recorded in the journal: the table definition, committed segments and counters."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from playmart.warehouse.layout import Segment
from playmart.warehouse.tables import Table

SegmentFilter = Callable[[Segment], bool]


class OutOfOrderError(ValueError):
    """A write's sequence number is lower than the last one its writer committed."""


class IdempotencyKey(NamedTuple):
    """Identifies a write so that replays are skipped. A writer's sequence numbers must increase."""

    writer: str
    sequence: int = 0


class Commit(NamedTuple):
    """The result of a committed write."""

    load_id: str
    stored_rows: int
    rejected_rows: int
    sequence: int | None = None

    def __str__(self) -> str:
        return f"load {self.load_id} stored {self.stored_rows} rows, rejected {self.rejected_rows}"


def row_count(segments: Iterable[Segment]) -> int:
    return sum(segment.rows for segment in segments)


@dataclass(frozen=True)
class TableState:
    """A snapshot of a table's metadata at one version."""

    columns: list[dict]
    sort_key: str | None
    distribution: str | None
    shards: int
    segments: list[Segment] = field(default_factory=list)
    quarantine: list[Segment] = field(default_factory=list)
    next_id: int = 0
    last_commits: dict[str, Commit] = field(default_factory=dict)

    @classmethod
    def empty(cls, table: Table, shards: int) -> TableState:
        persisted_attrs = ("name", "type", "required", "max_bytes")
        columns = [
            {attr: getattr(column, attr) for attr in persisted_attrs}
            for column in table.fields
        ]
        return cls(columns, table.sort_key, table.distribution, shards)

    @classmethod
    def from_entry(cls, entry: dict) -> TableState:
        nested_fields = {
            "segments": [Segment(**segment) for segment in entry["segments"]],
            "quarantine": [Segment(**segment) for segment in entry["quarantine"]],
            "last_commits": {
                writer: Commit(*values)
                for writer, values in entry["last_commits"].items()
            },
        }
        return cls(**entry | nested_fields)

    def to_entry(self) -> dict:
        return asdict(self)

    @property
    def stored_rows(self) -> int:
        return row_count(self.segments)

    @property
    def rejected_rows(self) -> int:
        return row_count(self.quarantine)

    @property
    def load_ids(self) -> set[str]:
        """The ids of loads that still have rows in the table."""
        return {segment.load_id for segment in self.segments}

    def commit_covering(self, idempotency_key: IdempotencyKey | None) -> Commit | None:
        """Return the existing commit for ``idempotency_key``, if any.

        Only a writer's latest sequence number is stored. A lower one may never have been applied,
        so it raises ``OutOfOrderError`` instead of being skipped.
        """
        last_commit = (
            self.last_commits.get(idempotency_key.writer) if idempotency_key else None
        )
        if last_commit and last_commit.sequence > idempotency_key.sequence:
            raise OutOfOrderError(
                f"{idempotency_key.writer} {idempotency_key.sequence} comes after {idempotency_key.writer} {last_commit.sequence}; "
                "if it has not been applied, give it a higher number"
            )
        return (
            last_commit
            if last_commit and last_commit.sequence == idempotency_key.sequence
            else None
        )

    def with_load(
        self,
        accepted: Sequence[Segment],
        rejected: Sequence[Segment],
        should_replace: SegmentFilter,
    ) -> TableState:
        """Return the state with a load added and segments matching ``should_replace`` removed."""
        next_ids = [
            segment.last_id + 1 for segment in accepted if segment.last_id is not None
        ]
        return replace(
            self,
            segments=[
                *(segment for segment in self.segments if not should_replace(segment)),
                *accepted,
            ],
            quarantine=[*self.quarantine, *rejected],
            next_id=max([self.next_id, *next_ids]),
        )

    def with_quarantine(
        self, rejected: Sequence[Segment], should_replace: SegmentFilter
    ) -> TableState:
        """Return the state with the matching quarantine segments replaced by ``rejected``."""
        retained_segments = (
            segment for segment in self.quarantine if not should_replace(segment)
        )
        return replace(self, quarantine=[*retained_segments, *rejected])

    def with_mark(
        self, idempotency_key: IdempotencyKey | None, commit: Commit
    ) -> TableState:
        if idempotency_key is None:
            return self
        return replace(
            self, last_commits=self.last_commits | {idempotency_key.writer: commit}
        )
