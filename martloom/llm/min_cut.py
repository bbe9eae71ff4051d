"""Minimum-cost binary labelling of a small graph via max-flow/min-cut (Greig et al., 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut.

    A positive terminal capacity connects the source to the node, and a negative one connects the
    node to the sink. An undirected edge `(u, v, capacity)` costs its capacity if it crosses the
    cut. Ties are broken in favour of the cut with the smallest source side.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            end, predecessors = _find_augmenting_path(
                start, excess, residual, source_side
            )
            if end is None:
                # No later augmentation can make the sink reachable from these nodes.
                for node in predecessors:
                    source_side[node] = True
            else:
                _augment_flow(start, end, predecessors, excess, residual)
    return source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    """Run a breadth-first search for a node with residual capacity to the sink."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return neighbour, predecessors
                queue.append(neighbour)
    return None, predecessors


def _augment_flow(
    start: int,
    end: int,
    predecessors: dict[int, int],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
