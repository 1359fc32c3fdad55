"""Service-level alert rules: signals, thresholds, hold durations and annotations."""

import operator
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, printf

from tillwatch.functions.columns import map_lookup, explode_records, make_struct
from tillwatch.metrics.ranges import STEP_SECONDS, Signal

_COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
    "!=": operator.ne,
}


@dataclass(frozen=True)
class Rule:
    """An alert rule that fires once ``value comparison limit`` has been true for ``hold_seconds``.

    ``value`` is a SQL expression over the signals and labels; a null value is not a breach.
    ``description`` is a format string applied to the value multiplied by ``shown_times``.
    """

    name: str
    severity: str
    value: str
    comparison: str
    limit: float
    hold_seconds: int
    summary: str
    description: str
    shown_times: int = 1
    runbook: str = ""
    dashboard: str = ""
    team: str = "data-engineering"
    project: str = "retail-analytics"

    def __post_init__(self):
        if self.comparison not in _COMPARISONS:
            raise ValueError(
                f"{self.name} must compare with one of {' '.join(_COMPARISONS)}"
            )
        if self.hold_seconds < 0 or self.hold_seconds % STEP_SECONDS:
            raise ValueError(
                f"the hold of {self.name} must be a multiple of {STEP_SECONDS} s"
            )

    @property
    def hold_slots(self) -> int:
        """The hold duration in evaluation steps."""
        return self.hold_seconds // STEP_SECONDS

    def outcome(self) -> Column:
        """Return a struct of the rule's name, value and breach flag for a row of signals."""
        value = expr(self.value).cast("double")
        breached = _COMPARISONS[self.comparison](value, float(self.limit))
        return make_struct(alertname=self.name, rule_value=value, breached=breached)


@dataclass(frozen=True)
class RuleGroup:
    """Rules evaluated together in a single pass, and the signals available to them."""

    rules: Sequence[Rule]
    signals: Mapping[str, Signal]

    def __post_init__(self):
        if len({rule.name for rule in self.rules}) < len(self.rules):
            raise ValueError("every rule needs a name of its own")
        for rule in self.rules:
            if not self.signals_of(rule):
                raise ValueError(f"the value of {rule.name} uses no declared signal")

    def signals_of(self, rule: Rule) -> set[str]:
        """Return the names of the signals referenced in a rule's value expression."""
        return set(re.findall(r"\w+", rule.value)) & self.signals.keys()

    def only(self, predicate: Callable[[Rule], bool]) -> "RuleGroup":
        """Return a new group containing the rules that match ``predicate``."""
        return replace(self, rules=list(filter(predicate, self.rules)))

    @property
    def used_signals(self) -> dict[str, Signal]:
        """The signals that at least one rule uses."""
        used_names = set().union(*map(self.signals_of, self.rules))
        return {
            name: signal for name, signal in self.signals.items() if name in used_names
        }

    @property
    def memory_seconds(self) -> int:
        """The lookback period, in seconds, within which a sample can affect a state transition."""
        longest_range = max(signal.seconds for signal in self.used_signals.values())
        return (
            longest_range + max(rule.hold_seconds for rule in self.rules) + STEP_SECONDS
        )

    def outcomes(self) -> Column:
        """Explode each row of signals into one :meth:`Rule.outcome` per rule; use in ``select``."""
        return explode_records(*(rule.outcome() for rule in self.rules))

    def setting(self, name: str) -> Column:
        """Look up a rule field by the ``alertname`` column."""
        return map_lookup(
            "alertname", {rule.name: getattr(rule, name) for rule in self.rules}
        )

    def described(self, value_col: str) -> Column:
        """Format the description of each row's rule with the scaled value of ``value_col``."""
        return printf(
            self.setting("description"), col(value_col) * self.setting("shown_times")
        )
