"""Plain-Python versions of the graph queries, used as independent checks."""

from __future__ import annotations

from collections import defaultdict


def components(vertices, edges):
    """Union-find over undirected edges; label = smallest member."""
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, _, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def distances(vertices, edges, src, limit=None):
    out = defaultdict(list)
    for s, _, d in edges:
        out[s].append(d)
    if src not in vertices:
        return {}
    dist = {src: 0}
    frontier = [src]
    level = 0
    while frontier and (limit is None or level < limit):
        level += 1
        nxt = []
        for u in frontier:
            for w in out[u]:
                if w not in dist:
                    dist[w] = level
                    nxt.append(w)
        frontier = nxt
    return dist


def shortest_trips(vertices, edges, src, dst, max_hops):
    """All fewest-leg edge sequences as (hops, airports, route_ids)."""
    if max_hops < 0 or src not in vertices or dst not in vertices:
        return []
    if src == dst:
        return [(0, (src,), ())]
    dist = distances(vertices, edges, src, max_hops)
    if dst not in dist:
        return []
    h = dist[dst]
    back = distances(vertices, [(d, r, s) for s, r, d in edges], dst, h)
    out = defaultdict(list)
    for s, r, d in edges:
        out[s].append((r, d))
    trips = [((src,), ())]
    for step in range(1, h + 1):
        grown = []
        for airports, routes in trips:
            for r, w in out[airports[-1]]:
                if dist.get(w) == step and back.get(w) == h - step:
                    grown.append((airports + (w,), routes + (r,)))
        trips = grown
    return [(h, a, r) for a, r in trips]
