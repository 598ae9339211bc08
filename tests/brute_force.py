"""Pure-Python reference graph algorithms, for graphs of a few hundred edges."""

from collections import Counter, defaultdict
from itertools import permutations


def build_adjacency(pairs, self_loops=False):
    adjacency = defaultdict(set)
    for src, dst in pairs:
        if None not in (src, dst) and (self_loops or src != dst):
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return dict(adjacency)


def edges(pairs):
    return {
        (a, b)
        for a, neighbors in build_adjacency(pairs).items()
        for b in neighbors
        if a < b
    }


def triangles(pairs):
    adjacency = build_adjacency(pairs)
    return {
        (a, b, c) for a, b in edges(pairs) for c in adjacency[a] & adjacency[b] if c > b
    }


def clustering(pairs):
    """Return ``(vertex, degree, tc, lcc)`` rows for the undirected graph."""
    counts = Counter(vertex for triangle in triangles(pairs) for vertex in triangle)
    return _with_coefficients(build_adjacency(pairs, self_loops=True), counts)


def clustering_as_given(pairs):
    """Return ``(vertex, degree, tc, lcc)`` rows for the directed graph."""
    pairs = {pair for pair in pairs if None not in pair}
    out_degree = Counter(src for src, _ in pairs)
    in_neighbors = defaultdict(set)
    for src, dst in pairs:
        in_neighbors[dst].add(src)
    higher = {
        v: {u for u in us if (out_degree[u], u) > (len(us), v)}
        for v, us in in_neighbors.items()
    }
    counts = Counter(
        vertex
        for v in higher
        for u, w in permutations(higher[v], 2)
        if (out_degree[u], u) < (out_degree[w], w) and w in higher.get(u, ())
        for vertex in (v, u, w)
    )
    return _with_coefficients(in_neighbors, counts)


def components(pairs):
    """Map each vertex to the smallest vertex in its connected component."""
    adjacency = build_adjacency(pairs, self_loops=True)
    labels = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            vertex = stack.pop()
            if vertex not in labels:
                labels[vertex] = start
                stack.extend(adjacency[vertex])
    return labels


def core_numbers(pairs):
    adjacency = build_adjacency(pairs)
    cores = {}
    level = 0
    while adjacency:
        vertex = min(adjacency, key=lambda v: len(adjacency[v]))
        cores[vertex] = level = max(level, len(adjacency[vertex]))
        for neighbor in adjacency.pop(vertex):
            adjacency[neighbor].remove(vertex)
    return cores


def k_truss(pairs, k):
    """Return the support of each edge in the k-truss."""
    remaining_edges = edges(pairs)
    while True:
        adjacency = build_adjacency(remaining_edges)
        supports = {
            (a, b): len(adjacency[a] & adjacency[b]) for a, b in remaining_edges
        }
        remaining_edges = {
            edge for edge, support in supports.items() if support >= k - 2
        }
        if len(remaining_edges) == len(supports):
            return supports


def truss_numbers(pairs):
    trussness, k = {}, 2
    while truss := k_truss(pairs, k):
        trussness.update(dict.fromkeys(truss, k))
        k += 1
    return trussness


def maximal_cliques(pairs):
    adjacency, cliques = build_adjacency(pairs), []
    stack = [([vertex], neighbors) for vertex, neighbors in adjacency.items()]
    while stack:
        clique, common = stack.pop()
        if not common:
            cliques.append(clique)
        stack += [
            ([*clique, v], common & adjacency[v]) for v in common if v > clique[-1]
        ]
    return cliques


def count_pairs_within_hops(pairs, hops):
    adjacency = build_adjacency(pairs)
    reachable = {vertex: {vertex} for vertex in adjacency}
    for _ in range(hops):
        reachable = {
            v: reachable[v].union(*(reachable[u] for u in adjacency[v]))
            for v in adjacency
        }
    return sum(len(vertices) - 1 for vertices in reachable.values())


def modularity(pairs, communities):
    """Compute the modularity of a partition, weighting each edge by 1 plus its triangle count."""
    adjacency = build_adjacency(pairs)
    volumes = Counter()
    internal_weight = 0
    for vertex, neighbors in adjacency.items():
        for neighbor in neighbors:
            weight = 1 + len(neighbors & adjacency[neighbor])
            volumes[communities[vertex]] += weight
            internal_weight += weight * (communities[vertex] == communities[neighbor])
    total = volumes.total()
    return internal_weight / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )


def live_pairs(snapshot, events):
    """Return the active pairs after replaying ``event_id, src, dst, kind, event_time`` in order."""
    active = {(src, dst) for src, dst, *_ in snapshot if None not in (src, dst)}
    valid_events = [
        e for e in events if None not in e[:5] and e[3] in ("follow", "unfollow")
    ]
    for _, src, dst, kind, *_ in sorted(valid_events, key=lambda e: (e[4], e[0], e[3])):
        (active.add if kind == "follow" else active.discard)((src, dst))
    return active


def _with_coefficients(adjacency, counts):
    degrees = {vertex: len(neighbors) for vertex, neighbors in adjacency.items()}
    return [
        (v, d, counts[v], 2 * counts[v] / (d * (d - 1)) if d > 1 else 0.0)
        for v, d in degrees.items()
    ]
