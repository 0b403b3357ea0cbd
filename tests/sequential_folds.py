"""Per-key folds used by the stateful streams: ordered funnel levels and cart replay.

Each fold keeps the key's relevant rows in state, so rows may arrive in any
order: every update re-sorts by event time and recomputes from scratch.
"""

from __future__ import annotations

import json

FUNNEL_STEPS = ("page_view", "product_view", "add_to_cart", "purchase")
WEEK_US = 7 * 24 * 3600 * 1_000_000


def funnel_level(steps: list[tuple[int, int]], window_ms: int) -> int:
    """Level 0-4 from (epoch ms, step 1-4) pairs; equal times chain, any page view may start.

    Walks distinct times in order keeping, per step k, the latest start of a
    chain that reached k so far (later starts leave more room in the window).
    """
    by_time: dict[int, set[int]] = {}
    for ms, step in steps:
        by_time.setdefault(ms, set()).add(step)
    best = [None] * 5
    level = 0
    for t in sorted(by_time):
        present = by_time[t]
        if 1 in present:
            best[1] = t
            level = max(level, 1)
        for k in (2, 3, 4):
            start = best[k - 1]
            if k in present and start is not None and t - start <= window_ms:
                best[k] = start if best[k] is None else max(best[k], start)
                level = max(level, k)
    return level


def replay_cart(actions: list[dict], expiry_us: int = WEEK_US) -> tuple[list[list], int | None]:
    """Replay one cart's actions in (time, id) order; returns (lines [slug, qty], last action time).

    Actions are dicts with ``t`` (µs), ``id``, ``action``, ``slug``, ``user``
    (signed in) and ``known`` (the slug is a catalog product). add raises a
    line by one (new lines go last), remove deletes the line, sign_out clears,
    place_order clears only when signed in and some line is a real product.
    More than ``expiry_us`` between consecutive actions empties the cart first.
    """
    lines: list[list] = []
    last = None
    for a in sorted(actions, key=lambda r: (r["t"], r["id"])):
        if last is not None and a["t"] - last > expiry_us:
            lines = []
        last = a["t"]
        act, slug = a["action"], a["slug"]
        if act == "add_to_cart" and slug is not None:
            for line in lines:
                if line[0] == slug:
                    line[1] += 1
                    break
            else:
                lines.append([slug, 1, bool(a["known"])])
        elif act == "remove_from_cart" and slug is not None:
            lines = [l for l in lines if l[0] != slug]
        elif act == "sign_out":
            lines = []
        elif act == "place_order" and a["user"] and any(l[2] for l in lines):
            lines = []
    return [l[:2] for l in lines], last


def dumps(rows) -> str:
    return json.dumps(rows, separators=(",", ":"))


def loads(text: str | None):
    return json.loads(text) if text else []
