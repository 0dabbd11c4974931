"""A request allowance for every client that refills with time, followed over a stream.

An allowance starts full.  A request that finds a whole one left uses it up; any
other is refused and uses nothing.  Amounts are kept in seconds of refilling, so
fractions are exact.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, repeat
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

#: Seconds that a request may come late and still take its place in the order.
LATENESS_SECONDS = 3600
#: The clients of a group, one element each, then the requests that aren't settled yet: ``waiting`` of them a client.
STATE_SCHEMA = ("ip array<string>, last array<bigint>, left array<bigint>, requests array<bigint>, refused array<bigint>, "
                "first_refused array<bigint>, settled array<bigint>, waiting array<bigint>, seconds array<bigint>, counts array<bigint>")
ALERT_SCHEMA = "ip string, requests bigint, refused bigint, first_refused bigint"


class Allowance(NamedTuple):
    """What a client has left at second ``last``, and what it sent until then."""

    last: int
    left: int
    requests: int = 0
    refused: int = 0
    first_refused: int | None = None


def spend(state: Allowance, arrivals: Iterable[tuple[int, int]], size: int, refill_seconds: int) -> Allowance:
    """The allowance after ``arrivals``: seconds in ascending order, each with its number of requests."""
    last, left, requests, refused, first = state
    for second, n in arrivals:
        left = min(size * refill_seconds, left + second - last)
        taken = min(n, left // refill_seconds)
        if taken < n and first is None:
            first = second
        last, left, requests, refused = second, left - taken * refill_seconds, requests + n, refused + n - taken
    return Allowance(last, left, requests, refused, first)


def count_seconds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Folds requests (``ip, second``) to counts within each batch, so a busy client crosses the shuffle as few rows."""
    for batch in batches:
        counts = pa.table(batch).group_by(["ip", "second"]).aggregate([([], "count_all")])
        yield from counts.select(["ip", "second", "count_all"]).rename_columns(["ip", "second", "requests"]).to_batches()


def follow_allowance(size: int, refill_seconds: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """The function that updates allowances in every micro-batch and reports clients once requests were refused.

    A group is one client, named by its key, or a share of all clients, told apart by
    column ``ip``.  Shares spare most of what a group costs, which is far more than
    a client's own work.

    Requests of a client's last hour stay in the state as counts per second, as
    earlier ones may still arrive; what is older is settled.  So the state holds at
    most 3,600 counts a client besides those of the newest micro-batch.
    """
    def run(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        clients = _unpacked(state.get) if state.exists else {}
        arrived = defaultdict(Counter)
        for chunk in chunks:
            ips = chunk["ip"].tolist() if "ip" in chunk else repeat(key[0])
            for ip, second, n in zip(ips, chunk["second"].tolist(), chunk["requests"].tolist()):
                arrived[ip][second] += n
        alerts = []
        for ip, waiting in arrived.items():
            done, settled, before = clients.get(ip, (Allowance(0, size * refill_seconds), None, ()))
            if settled is not None:
                waiting = Counter({second: n for second, n in waiting.items() if second >= settled})
                waiting.update(dict(before))
            horizon = max(waiting) - LATENESS_SECONDS
            settled = horizon if settled is None else max(settled, horizon)
            ordered = sorted(waiting.items())
            cut = bisect_left(ordered, (settled,))
            done = spend(done, ordered[:cut], size, refill_seconds)
            clients[ip] = done, settled, ordered[cut:]
            now = spend(done, ordered[cut:], size, refill_seconds)
            if now.refused:
                alerts.append((ip, now.requests, now.refused, now.first_refused))
        if arrived:
            state.update(_packed(clients))
        if alerts:
            yield pd.DataFrame(alerts, columns=["ip", "requests", "refused", "first_refused"])

    return run


def _packed(clients: dict[str, tuple[Allowance, int, list[tuple[int, int]]]]) -> tuple[list, ...]:
    """Clients as the columns of ``STATE_SCHEMA``; the counts of all follow one another."""
    rows = [(ip, *done, settled, len(waiting)) for ip, (done, settled, waiting) in clients.items()]
    waiting = [count for *_, counts in clients.values() for count in counts]
    return *map(list, zip(*rows)), [second for second, _ in waiting], [n for _, n in waiting]


def _unpacked(state: tuple[list, ...]) -> dict[str, tuple[Allowance, int, list[tuple[int, int]]]]:
    *columns, seconds, counts = state
    waiting = zip(seconds, counts)
    return {ip: (Allowance(*done), settled, list(islice(waiting, n))) for ip, *done, settled, n in zip(*columns)}
