"""The check and notification timers of an alert group. Both are stateful, so they run sequentially.

Neither processes individual alerts: one reads the boundaries of the group's merged periods, the
other reads one row per check. Times are in microseconds.
"""

from collections.abc import Iterable, Iterator


def check_series(
    edges: Iterable[tuple], interval: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(opened_at, first, last)`` for each evenly spaced series of checks that is executed.

    Each edge holds a timestamp, the deltas in the counts of unmuted, active (muted or not) and
    inhibiting periods, and the first check time to use if the edge opens the group. A check is
    skipped if it is inhibited or finds only muted alerts. One that finds no alerts closes the group.
    """
    opened_at = None
    next_check = None
    unmuted_count = 0
    active_count = 0
    inhibiting_count = 0
    for timestamp, unmuted_delta, active_delta, inhibiting_delta, first_check in edges:
        if next_check is not None and next_check < timestamp:
            last_check = (
                next_check + (timestamp - 1 - next_check) // interval * interval
            )
            is_skipped = inhibiting_count or (active_count and not unmuted_count)
            if not is_skipped:
                yield opened_at, next_check, last_check if unmuted_count else next_check
            next_check = last_check + interval if unmuted_count or is_skipped else None
        unmuted_count += unmuted_delta
        active_count += active_delta
        inhibiting_count += inhibiting_delta
        if next_check is None:
            opened_at, next_check = timestamp, first_check
    if next_check is not None:
        yield opened_at, next_check, next_check


def decisions(checks: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each check that notifies or closes the group, with the last message's time and alert count.

    A check is ``(timestamp, opened_at, firing count, muted count, fingerprint of the firing alerts,
    repeat interval)``. With no firing alerts and no prior message, the group closes without notifying.
    """
    sent_at, sent_count, sent_fingerprint = initial_state = None, 0, None
    for (
        timestamp,
        opened_at,
        firing_count,
        muted_count,
        fingerprint,
        repeat_interval,
    ) in checks:
        has_changed = (firing_count, fingerprint) != (sent_count, sent_fingerprint)
        if not firing_count or has_changed or timestamp - sent_at >= repeat_interval:
            yield timestamp, opened_at, firing_count, muted_count, sent_at, sent_count
            next_state = (
                (timestamp, firing_count, fingerprint)
                if firing_count
                else initial_state
            )
            sent_at, sent_count, sent_fingerprint = next_state
