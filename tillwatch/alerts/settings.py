"""Load alert rules and routes from TOML. The defaults are defined in ``alerting.toml``."""

import tomllib
from dataclasses import dataclass
from importlib.resources import files

from tillwatch.alerts.routing import Route, Routing
from tillwatch.alerts.rules import Rule, RuleGroup
from tillwatch.metrics.ranges import LatestValue, CounterIncrease

_SIGNAL_KINDS = {"latest": LatestValue, "rise": CounterIncrease}


@dataclass(frozen=True)
class AlertingSettings:
    """Alert rules and their routing configuration."""

    rules: RuleGroup
    routing: Routing


def parse_settings(toml_text: str) -> AlertingSettings:
    """Parse settings in the ``alerting.toml`` format, rejecting missing or unknown entries."""
    settings = tomllib.loads(toml_text)
    try:
        signals = {
            name: _SIGNAL_KINDS[signal.pop("kind")](**signal)
            for name, signal in settings["signals"].items()
        }
        rules = RuleGroup([Rule(**rule) for rule in settings["rules"]], signals)
        routing = settings["routing"]
        routes = {
            severity: Route(**route)
            for severity, route in routing.pop("routes", {}).items()
        }
        return AlertingSettings(
            rules, Routing(routes, Route(**routing.pop("default_route")), **routing)
        )
    except (KeyError, TypeError) as error:
        raise ValueError(
            f"missing or unknown entry in the alerting settings: {error}"
        ) from error


DEFAULT_SETTINGS_TOML = (
    files(__package__).joinpath("alerting.toml").read_text(encoding="utf-8")
)
DEFAULT_SETTINGS = parse_settings(DEFAULT_SETTINGS_TOML)
