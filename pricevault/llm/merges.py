"""Byte-pair merging with an agenda of adjacent symbol pairs."""

from __future__ import annotations

from heapq import heapify, heappop, heappush


def merge(symbols: list[str], ranks: dict[str, int]) -> list[str]:
    """Merge adjacent symbols, the pair whose joined text ranks lowest first and of
    equal ones the leftmost, until no joined pair has a rank."""
    parts: list[str | None] = list(symbols)
    n, rank = len(parts), ranks.get
    agenda = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank(a + b)) is not None]
    if not agenda:
        return parts
    heapify(agenda)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    while agenda:
        _, i, left, right = heappop(agenda)
        j = after[i]
        if parts[i] != left or j >= n or parts[j] != right:
            continue  # one of the two has been merged meanwhile
        parts[i], parts[j] = joined, _ = left + right, None
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := rank(joined + parts[k])) is not None:
                heappush(agenda, (r, i, joined, parts[k]))
        if (h := before[i]) >= 0 and (r := rank(parts[h] + joined)) is not None:
            heappush(agenda, (r, h, parts[h], joined))
    return [p for p in parts if p is not None]
