"""Business rules used to configure the operators."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import pairwise

EVENT_FIELDS = ("ts", "user_id", "path", "referrer", "device")
EVENT_KEY = ("user_id", "ts", "path")
SESSION_KEY = ("user_id", "date", "session_idx")
LINEAGE_FIELDS = ("source_file", "ingest_ts", "batch_id")
LINE_METADATA_FIELDS = ("delivery", "source_part", "extra")
LINK_RULES = ("absolute", "relative", "shortest")
DATE_ORIGINS = ("frontmatter", "git", "filesystem")


def utc_now() -> datetime:
    """Return the current UTC time. This is the default clock for all jobs."""
    return datetime.now(UTC)


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules for events.

    Attributes:
        devices: The accepted device names.
        sources: Referrers that identify a traffic source rather than a page.
        required: Fields that must be non-null after normalisation, in order of precedence for the rejection reason.
        reject_urls: Treat a full URL in ``path`` or ``referrer`` as missing.
    """

    devices: tuple[str, ...] = ("mobile", "desktop", "tablet")
    sources: tuple[str, ...] = ("direct", "google", "facebook")
    required: tuple[str, ...] = EVENT_FIELDS
    reject_urls: bool = False


@dataclass(frozen=True)
class SessionRules:
    """Rules for sessionization and the purchase funnel.

    Attributes:
        timeout_min: Inactivity timeout in minutes. A strictly longer gap starts a new session.
        steps: The funnel's pages in order. The first is the entry step and the last completes a purchase.
        slice_rows: Maximum number of a user's events held together in one task before they are partitioned by
            second. Affects only partitioning, never the result.
    """

    timeout_min: float = 30
    steps: tuple[str, ...] = ("/", "/productos", "/carrito", "/checkout")
    slice_rows: int = 100_000

    def __post_init__(self) -> None:
        if self.timeout_micros < 1:
            raise ValueError("timeout_min must be positive")
        if self.slice_rows < 1:
            raise ValueError("slice_rows must be positive")
        if len(self.steps) < 2 or len(set(self.steps)) < len(self.steps):
            raise ValueError(
                "a purchase funnel needs at least two steps, all different"
            )

    @property
    def timeout_micros(self) -> int:
        """The timeout in microseconds, matching Spark's timestamp precision."""
        return round(self.timeout_min * 60_000_000)

    @property
    def step_names(self) -> list[str]:
        """The step names used in column names, e.g. ``root`` and ``productos``."""
        return [
            re.sub(r"\W+", "_", step.removeprefix("/")) or "root" for step in self.steps
        ]

    @property
    def flag_names(self) -> list[str]:
        """The flag column name for each step, e.g. ``saw_root`` and ``saw_productos_after_root``."""
        names = self.step_names
        return [
            f"saw_{names[0]}",
            *(
                f"saw_{step}_after_{previous_step}"
                for previous_step, step in pairwise(names)
            ),
        ]


@dataclass(frozen=True)
class SiteRules:
    """Rules for selecting the site's files and resolving their links and dates.

    Attributes:
        ignored: Glob patterns for files and folders to exclude. Names starting with a dot are always excluded.
        link_rule: Strategy for resolving link targets to slugs; one of ``LINK_RULES``.
        opt_in: Publish only notes marked ``publish``, instead of all that are not marked ``draft``.
        build_time: Fallback for missing and invalid dates.
        index_empty: Include pages with no text in the content index.
        all_link_forms: Include titled links, reference links and HTML anchors as well as wikilinks and plain links.
        date_order: The ``DATE_ORIGINS`` to read a note's dates from, in order of precedence.
    """

    ignored: tuple[str, ...] = ("private", "templates")
    link_rule: str = "shortest"
    opt_in: bool = False
    build_time: datetime = field(default_factory=utc_now)
    index_empty: bool = True
    all_link_forms: bool = False
    date_order: tuple[str, ...] = DATE_ORIGINS

    def __post_init__(self) -> None:
        if self.link_rule not in LINK_RULES:
            raise ValueError(
                f"link_rule must be one of {LINK_RULES}, not {self.link_rule!r}"
            )
        if not self.date_order or not set(self.date_order) <= set(DATE_ORIGINS):
            raise ValueError(
                f"date_order must name some of {DATE_ORIGINS}, not {self.date_order}"
            )
