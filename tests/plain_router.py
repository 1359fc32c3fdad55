"""Pure-Python reference implementation of alert routing, used to verify the Spark jobs."""

import re
from collections import defaultdict
from datetime import timedelta
from itertools import groupby, zip_longest

FIVE_MINUTES = timedelta(minutes=5)
_WAIT_SECONDS = {"critical": 10, "warning": 60}


def active_periods(posts: list[dict], *labels: str) -> list[tuple]:
    """Return ``(alertname, severity, subject, start, end, *labels)`` per non-empty firing period."""

    def get_alert_key(post: dict) -> tuple:
        return post["alertname"], post["severity"] or "", post["subject"]

    periods = []
    sorted_posts = sorted(
        posts,
        key=lambda post: (get_alert_key(post), post["received_at"], post["post_id"]),
    )
    for alert_key, group in groupby(sorted_posts, get_alert_key):
        alert_posts = list(group)
        for post, next_post in zip_longest(alert_posts, alert_posts[1:]):
            start = post["received_at"]
            end = post["received_at"] + FIVE_MINUTES
            if next_post:
                end = min(end, next_post["received_at"])
            if post["post_status"] == "firing" and start < end:
                periods.append((*alert_key, start, end, *map(post.get, labels)))
    return periods


def is_valid(silence: dict) -> bool:
    try:
        for matcher in silence["matchers"]:
            if None in matcher.values() or matcher["match_op"] not in (
                "=",
                "!=",
                "=~",
                "!~",
            ):
                return False
            if "~" in matcher["match_op"]:
                re.compile(matcher["label_value"])
        return bool(silence["matchers"]) and silence["starts_at"] < silence["ends_at"]
    except (TypeError, AttributeError, re.error):
        return False


def unmuted_periods(posts: list[dict], silences: list[dict]) -> list[tuple]:
    """Subtract the intervals of valid, matching silences from the :func:`active_periods`."""

    def matches_labels(
        labels: dict, label_name: str, match_op: str, label_value: str
    ) -> bool:
        actual_value = labels.get(label_name) or ""
        matched = (
            re.fullmatch(label_value, actual_value)
            if "~" in match_op
            else actual_value == label_value
        )
        return bool(matched) == (match_op in ("=", "=~"))

    valid_silences = list(filter(is_valid, silences))
    unmuted = []
    for *alert_key, start, end, project in active_periods(posts, "project"):
        labels = dict(
            zip(("alertname", "severity", "subject"), alert_key), project=project
        )
        remaining = [(start, end)]
        for silence in valid_silences:
            if all(
                matches_labels(labels, **matcher) for matcher in silence["matchers"]
            ):
                before = [(a, min(b, silence["starts_at"])) for a, b in remaining]
                after = [(max(a, silence["ends_at"]), b) for a, b in remaining]
                remaining = [(a, b) for a, b in before + after if a < b]
        unmuted += [(*alert_key, *period) for period in remaining]
    return unmuted


def messages(periods: list[tuple], unmuted: list[tuple] | None = None) -> list[tuple]:
    """Return notifications as sorted ``(alertname, severity, sent_at, firing subjects)`` tuples."""
    active_by_group = defaultdict(list)
    unmuted_by_group = defaultdict(list)
    for by_group, source_periods in (
        (active_by_group, periods),
        (unmuted_by_group, periods if unmuted is None else unmuted),
    ):
        for alertname, severity, *period in source_periods:
            by_group[alertname, severity].append(period)

    def get_active_subjects(group_periods: list, timestamp) -> set:
        return {
            subject for subject, start, end in group_periods if start <= timestamp < end
        }

    notifications = []
    for (alertname, severity), group_periods in sorted(unmuted_by_group.items()):
        repeat_interval = timedelta(hours=1 if severity == "critical" else 4)
        starts = sorted(start for _, start, _ in group_periods)
        while starts:
            eval_time = starts[0] + timedelta(seconds=_WAIT_SECONDS.get(severity, 30))
            last_sent_subjects, last_sent_at = set(), None
            while True:
                firing = get_active_subjects(group_periods, eval_time)
                is_inhibited = severity == "warning" and get_active_subjects(
                    active_by_group[alertname, "critical"], eval_time
                )
                if not is_inhibited and (
                    firing
                    or not get_active_subjects(
                        active_by_group[alertname, severity], eval_time
                    )
                ):
                    if firing != last_sent_subjects or (
                        firing and eval_time - last_sent_at >= repeat_interval
                    ):
                        notifications.append((alertname, severity, eval_time, firing))
                        last_sent_subjects = firing
                        last_sent_at = eval_time
                    if not firing:
                        break
                eval_time += FIVE_MINUTES
            starts = [start for start in starts if start > eval_time]
    return notifications


def route(posts: list[dict]) -> list[tuple]:
    """Return the notifications triggered by the posts, in :func:`counted` format."""
    return counted(messages(active_periods(posts)))


def counted(notifications: list[tuple]) -> list[tuple]:
    """Replace each notification's firing subjects with their count."""
    return [(*fields, len(subjects)) for *fields, subjects in notifications]
