"""Brute-force, all-pairs reference implementations used to verify the distributed graph algorithms."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations


def generate_skewed_links(
    seed: int, n_entities: int = 40, n_links: int = 40, n_rows: int = 150
) -> set[tuple[str, str]]:
    """Generate random ``(entity, link)`` pairs skewed towards a few high-degree links and entities."""
    rng = random.Random(seed)
    return {
        (
            f"e{int(n_entities * rng.random() ** 2)}",
            f"l{int(n_links * rng.random() ** 3)}",
        )
        for _ in range(n_rows)
    }


def links_by_entity(pairs) -> dict:
    links = defaultdict(set)
    for entity, link in pairs:
        links[entity].add(link)
    return links


def count_shared_links(pairs) -> dict:
    """Count the links shared by each ``(smaller, larger)`` entity pair, omitting pairs that share none."""
    links = links_by_entity(pairs)
    return {
        (a, b): n
        for a, b in combinations(sorted(links), 2)
        if (n := len(links[a] & links[b]))
    }


def components(edges) -> dict:
    """Map each vertex to the smallest vertex in its connected component."""
    groups = {}
    for a, b in edges:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))
    return {vertex: min(group) for vertex, group in groups.items()}


def compute_neighbour_votes(typed_links) -> dict:
    """Map each ``(name, kind)`` vertex to its neighbours' vote weights, given ``(org, kind, link)`` rows."""
    pairs = {((org, "Org"), (link, kind)) for org, kind, link in typed_links}
    votes = defaultdict(Counter)
    for (a, b), weight in [
        *((pair, 1) for pair in pairs),
        *count_shared_links(pairs).items(),
    ]:
        votes[a][b] = votes[b][a] = weight
    return votes


def sum_votes_by_label(neighbours: Counter, labels: dict) -> Counter:
    totals = Counter()
    for neighbour, weight in neighbours.items():
        totals[labels[neighbour]] += weight
    return totals


def label_history(votes: dict, n_iterations: int) -> list[dict]:
    history = [{vertex: vertex for vertex in votes}]
    for _ in range(n_iterations):
        label_votes = {
            vertex: sum_votes_by_label(neighbours, history[-1])
            for vertex, neighbours in votes.items()
        }
        history.append(
            {
                vertex: max(sorted(totals), key=totals.get)
                for vertex, totals in label_votes.items()
            }
        )
    return history
