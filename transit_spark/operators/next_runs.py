"""The next departures of many board keys at once, for one part of the network."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KEY = ["_category", "stop_id", "service_date", "now_seconds", "k"]
# Order of departures in the same second.
TIE_ORDER = ["route_id", "trip_id", "stop_sequence", "service_id", "direction_id", "headsign", "short_name",
             "long_name", "color"]
# More departures than this are generated for one span of the day after the other.
MOST_DEPARTURES = 4_000_000
NEVER = np.int64(2) ** 31


def boards_of_part(keys: pa.Table, bands: pa.Table) -> pa.Table:
    """The first ``k`` departures at or after ``now_seconds`` of every key, with their rank from 1.

    A key lists the ``services`` that run on its date. A band reaches its stop
    ``runs`` times: at ``first`` and then every ``headway`` seconds.
    """
    bands = bands.sort_by([(x, "ascending") for x in TIE_ORDER])
    services = keys["services"].combine_chunks()
    owner = pc.list_parent_indices(services).to_numpy(zero_copy_only=False).astype(np.int64)
    lines = _timelines(keys.select(["_category", "stop_id", "_hour"]).take(owner).append_column("service_id", services.flatten()),
                       bands.select(["_category", "stop_id", "_hour", "service_id"]))
    now, k = (keys[x].to_numpy().astype(np.int64) for x in ("now_seconds", "k"))
    first, headway, runs = (bands[x].to_numpy() for x in ("first", "headway", "runs"))
    found = _next_runs(owner, lines[:len(owner)], now, k, lines[len(owner):], first, headway, runs)
    key, band, seconds, rank = (np.concatenate(x) for x in zip(*found))
    out = keys.select(KEY).take(key)
    for name in bands.column_names:
        if name in TIE_ORDER:
            out = out.append_column(name, bands[name].take(pa.array(band)))
    out = out.append_column("predicted_seconds", pa.array(seconds)).append_column("rank", pa.array(rank))
    return out


def _timelines(asked: pa.Table, bands: pa.Table) -> np.ndarray:
    """One number for each distinct row of both tables together."""
    number = np.zeros(len(asked) + len(bands), np.int64)
    for name in asked.column_names:
        both = pa.chunked_array([*asked[name].chunks, *bands[name].chunks], asked[name].type).combine_chunks()
        code = pc.fill_null(both.dictionary_encode().indices, -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        number = np.unique(number * (code.max(initial=0) + 1) + code, return_inverse=True)[1]
    return number


def _next_runs(owner, asked, now, k, line, first, headway, runs):
    """Yields (key, band, second, rank) arrays; ``owner`` and ``asked`` pair keys with the timelines they read."""
    size = max(asked.max(initial=-1), line.max(initial=-1)) + 1
    begin, end, most = np.full(size, NEVER), np.full(size, -1), np.zeros(size, np.int64)
    np.minimum.at(begin, asked, now[owner])
    np.maximum.at(end, asked, now[owner])
    np.maximum.at(most, asked, k[owner])
    # After the latest key of a timeline, as many departures as its longest board are enough.
    after = np.maximum(0, -((first - end[line]) // headway))
    after = np.where(after < runs, first + after * headway, NEVER)
    order = np.lexsort((after, line))
    place = np.searchsorted(line[order], np.arange(size)) + most - 1
    ends = np.searchsorted(line[order], np.arange(size), "right")
    until = np.full(size, NEVER)
    full = (most > 0) & (place < ends)
    until[full] = after[order][place[full]]
    low = np.maximum(0, -((first - begin[line]) // headway))
    high = np.minimum(runs - 1, (until[line] - first) // headway)
    count = np.where(most[line] > 0, np.maximum(0, high - low + 1), 0)
    if count.sum() > MOST_DEPARTURES and now[owner].min() < now[owner].max():
        early = now[owner] <= (now[owner].min() + now[owner].max()) // 2
        for half in (early, ~early):
            yield from _next_runs(owner[half], asked[half], now, k, line, first, headway, runs)
        return
    band, n = _spread(count)
    seconds = first[band] + (low[band] + n) * headway[band]
    order = np.lexsort((band, seconds, line[band]))
    band, seconds = band[order], seconds[order]
    at = line[band] * (2 * NEVER) + seconds
    start = np.searchsorted(at, asked * (2 * NEVER) + now[owner])
    stop = np.searchsorted(at, (asked + 1) * (2 * NEVER) - NEVER)
    pair, n = _spread(np.minimum(k[owner], stop - start))
    found, key = start[pair] + n, owner[pair]
    order = np.lexsort((band[found], seconds[found], key))
    found, key = found[order], key[order]
    rank = np.arange(len(key)) - np.searchsorted(key, key) + 1
    kept = rank <= k[key]
    yield key[kept], band[found][kept], seconds[found][kept], rank[kept]


def _spread(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every index as often as ``count`` says, and the number of each repeat from 0."""
    index = np.repeat(np.arange(len(count)), count)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(count) - count, count)
