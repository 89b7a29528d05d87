"""Concurrent execution of data quality checks, with a result for each check."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from panelkit.session import run_concurrently

Subject = TypeVar("Subject")

ERROR, WARN = "error", "warn"
PASS, FAIL, SKIPPED = "pass", "fail", "skipped"


@dataclass(frozen=True, eq=False)
class Check(Generic[Subject]):
    """A named data quality check.

    The SQL aggregate ``tally`` counts violations in the DataFrame returned by ``examine``. Any
    violation fails the check, unless its severity is ``WARN``.
    """

    name: str
    examine: Callable[[Subject], DataFrame]
    tally: str = "count(*)"
    severity: str = ERROR


class CheckResult(NamedTuple):
    """The result of a check. ``violations`` is None if the check was skipped."""

    name: str
    severity: str
    violations: int | None = None
    seconds: float = 0.0

    @property
    def status(self) -> str:
        """One of ``PASS``, ``WARN``, ``FAIL`` or ``SKIPPED``."""
        if self.violations is None:
            return SKIPPED
        if self.violations == 0:
            return PASS
        return WARN if self.severity == WARN else FAIL


def run_checks(
    spark: SparkSession, checks: Sequence[Check[Subject]], subject: Subject
) -> list[CheckResult]:
    """Run the checks against ``subject`` and return their results in input order.

    Checks with the same ``examine`` share one aggregation and report the same duration. The
    aggregations run concurrently, and each collects a single row to the driver.
    """
    check_groups: dict[Callable, list[Check]] = {}
    for check in checks:
        check_groups.setdefault(check.examine, []).append(check)
    actions = [
        partial(_run_check_group, group, subject) for group in check_groups.values()
    ]
    results: dict[Check, CheckResult] = {}
    for group_results in run_concurrently(spark, actions):
        results |= group_results
    return [results[check] for check in checks]


def _run_check_group(
    checks: Sequence[Check[Subject]], subject: Subject
) -> dict[Check, CheckResult]:
    start_time = time.perf_counter()
    df = checks[0].examine(subject)
    [violation_counts] = df.selectExpr(*(check.tally for check in checks)).collect()
    elapsed_seconds = time.perf_counter() - start_time
    return {
        check: CheckResult(check.name, check.severity, count or 0, elapsed_seconds)
        for check, count in zip(checks, violation_counts, strict=True)
    }
