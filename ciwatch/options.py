"""Run parameters shared by every job.

All clock arithmetic is relative to an explicit ``as_of`` instant, so a run can
be replayed and two runs with the same inputs and options give the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta, timezone


@dataclass(frozen=True)
class RunOptions:
    """Parameters of one notification run.

    ``as_of`` replaces the database clock; lookbacks have no upper bound, so rows
    stamped after ``as_of`` still count (cut the inputs first to replay the past).
    """

    as_of: datetime
    origin: str = "ci"
    # Issues whose versions were written within this window are candidates.
    new_issue_window: timedelta = timedelta(days=4)
    # Passing runs younger than this are candidates for the last clean pass.
    clean_pass_window: timedelta = timedelta(days=18)
    # Branch summaries look this far back for test history.
    history_window: timedelta = timedelta(days=25)
    # A checkout is settled (done testing) when it is between these ages.
    settle_min_age: timedelta = timedelta(hours=5)
    settle_max_age: timedelta = timedelta(hours=29)
    # Runs kept per test path in a branch summary.
    history_depth: int = 9
    # Columns the depth cap applies to, besides the watch entry: by default one
    # cap per path shared by all its platforms and configurations.
    history_cap_keys: tuple[str, ...] = ("path",)
    # Passing runs kept per platform when looking for the last pass.
    pass_candidates: int = 10
    # The exact test paths that count as boot tests (not a prefix match).
    boot_paths: tuple[str, ...] = ("boot", "boot.nfs")
    # Platforms left out of branch summaries (container runs).
    excluded_platforms: tuple[str, ...] = ("kubernetes",)
    # History options: use one time per anchor commit, or include the anchor's runs.
    dedupe_anchor: bool = False
    include_anchor: bool = False
    # Link bases used in report text.
    dashboard_base: str = "https://dash.example.org"
    metrics_base: str = "https://metrics.example.org"
    # Addressing of reports.
    sender: str = "CI bot <bot@example.org>"
    to_address: str = "ci-results@example.org"
    list_mode: bool = False
    list_address: str = "ci-reports@lists.example.org"
    regression_list: str = "regressions@lists.example.org"
    regression_trees: tuple[str, ...] = ("trunk", "next")
    caller_cc: tuple[str, ...] = field(default_factory=tuple)
    notify_subscribers: bool = True

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            object.__setattr__(self, "as_of", self.as_of.replace(tzinfo=timezone.utc))

    @property
    def issue_link_base(self) -> str:
        return f"{self.dashboard_base}/issue/"

    @property
    def metrics_link_base(self) -> str:
        return f"{self.metrics_base}/d/issue/issue?var-id="

    @property
    def build_link_base(self) -> str:
        return f"{self.dashboard_base}/build/"

    @property
    def test_link_base(self) -> str:
        return f"{self.dashboard_base}/test/"

    @property
    def tree_link_base(self) -> str:
        return f"{self.dashboard_base}/tree/"

    def at(self, as_of: datetime) -> "RunOptions":
        """The same options at another instant."""
        return replace(self, as_of=as_of)
