"""Row-at-a-time Python reference implementations of the business rules, used as test oracles."""

import json
import math
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo, available_timezones

DAY = timedelta(days=1)
TIME_ZONES = available_timezones()


def periods_conflict(left, right) -> bool:
    return any(
        None not in (endpoint, *period) and period[0] <= endpoint <= period[1]
        for endpoints, period in ((left, right), (right, left))
        for endpoint in endpoints
    )


def nights(checkin, checkout, threshold) -> int:
    if checkin is None or checkout is None:
        return 0
    duration = checkout - checkin
    is_late_checkout = (threshold or 0) > 0 and duration % DAY >= timedelta(
        hours=threshold
    )
    return math.ceil(duration / DAY) + is_late_checkout


def line_amounts(line: dict) -> tuple[Decimal, Decimal]:
    net = (line["qty"] or 0) * (line["price_unit"] or Decimal(0))
    return net, (net * (line["tax_rate"] or 0)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def distinct_companions(folio: dict) -> list[int]:
    return sorted(set(folio["companion_ids"] or []) - {None})


def components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {}
    for edge in edges:
        merged = set().union(*(component_by_node.get(node, {node}) for node in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def edit_distance(source: str, target: str) -> int:
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        curr_row = [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_row[j] + (source_char != target_char)
            curr_row.append(
                min(substitution_cost, prev_row[j + 1] + 1, curr_row[-1] + 1)
            )
        prev_row = curr_row
    return prev_row[-1]


def wall_time(text: str | None) -> datetime | None:
    match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)", text or "", re.ASCII
    )
    try:
        return datetime(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def to_utc(local_time: datetime, zone: str | None) -> datetime:
    """Convert local time to UTC, using the larger (daylight time) offset at a DST transition."""
    if zone not in TIME_ZONES:
        return local_time
    return local_time - max(
        local_time.replace(tzinfo=ZoneInfo(zone), fold=f).utcoffset() for f in (0, 1)
    )


def default_dates(action: dict) -> tuple:
    now = wall_time(action["wall_time"])
    if now is None:
        return None, None
    checkout = to_utc(now.replace(hour=13, minute=0, second=0), action["tz"]) + DAY
    return to_utc(now, action["tz"]) + timedelta(minutes=20), checkout


def parse_edit(text: str | None) -> dict | None:
    """Return the column updates in an edit, or None if the text is not a JSON object."""
    try:
        payload = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    if not isinstance(payload, dict):
        return None
    editable_columns = ("notes", "hotel_policy", "invoice_status")
    return {
        k: v
        for k, v in payload.items()
        if k in editable_columns and isinstance(v, str | None)
    }


def sort_actions_by_time(actions: list[dict], *kinds: str) -> list[dict]:
    filtered = [action for action in actions if not kinds or action["kind"] in kinds]
    return sorted(filtered, key=lambda action: (action["ts"], action["action_id"]))
