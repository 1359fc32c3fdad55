"""Alert routing configuration: receivers, group wait times and repeat intervals."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from tillwatch.functions.columns import map_lookup
from tillwatch.functions.times import MICROS

# Alerts that share these keys are sent together; the subject identifies an alert within its group.
GROUP = ["alertname", "severity"]
ALERT_KEYS = [*GROUP, "subject"]


@dataclass(frozen=True)
class Route:
    """A group's receiver, initial wait, repeat interval for unchanged messages, and colors."""

    receiver: str
    wait_seconds: int
    repeat_seconds: int
    firing_color: str = "warning"
    resolved_color: str = "good"


@dataclass(frozen=True)
class Routing:
    """Routes by severity, and the timings that all groups share.

    ``inhibits`` maps a severity to the severity it suppresses among alerts of the same name.
    """

    routes: Mapping[str, Route]
    default_route: Route
    check_seconds: int
    resolve_seconds: int
    inhibits: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.check_seconds < 1 or self.resolve_seconds < 1:
            raise ValueError("check_seconds and resolve_seconds must be positive")

    def setting(self, name: str) -> Column:
        """Look up a route field by the ``severity`` column, falling back to the default route."""
        by_severity = {
            severity: getattr(route, name) for severity, route in self.routes.items()
        }
        return map_lookup("severity", by_severity, getattr(self.default_route, name))

    def micros(self, name: str) -> Column:
        """Return a :meth:`setting` converted from seconds to microseconds."""
        return self.setting(name).cast("bigint") * MICROS

    def silenced(self) -> Column:
        """Return the severity inhibited by the row's ``severity``, or null if there is none."""
        return map_lookup("severity", self.inhibits).cast("string")
