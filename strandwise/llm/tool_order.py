"""Ordering of a conversation's tool call and tool result messages, using only their identifiers.

An *exchange* is a message followed, depth first, by the results of its calls and of any nested calls.
An exchange keeps its log position unless it depends on a later exchange, in which case it is moved after that one.
"""

import heapq
from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping


def topological_sort[Node: Hashable](
    dependencies: Mapping[Node, set[Node]],
) -> Iterator[tuple[Node, bool]]:
    """Yield each node after its dependencies, smallest first, with whether it was emitted early to break a cycle."""
    pending = {node: set(deps) for node, deps in dependencies.items()}
    dependents = defaultdict(list)
    for node, deps in dependencies.items():
        for dep in deps:
            dependents[dep].append(node)
    fallback = sorted(dependencies, reverse=True)
    ready = sorted(node for node in dependencies if not dependencies[node])
    while pending:
        node = heapq.heappop(ready) if ready else fallback.pop()
        if node in pending:
            yield node, bool(pending.pop(node))
            for dependent in filter(pending.__contains__, dependents[node]):
                pending[dependent].remove(node)
                if not pending[dependent]:
                    heapq.heappush(ready, dependent)


def order_calls(calls: list[dict]) -> tuple[list[dict], list[dict]]:
    """Return one message's calls in topological order, ties in log order, and separately those blocked by a cycle."""
    index_by_id = {
        call["id"]: idx
        for idx, call in reversed(list(enumerate(calls)))
        if call["id"] is not None
    }
    dependencies = [
        {index_by_id[dep] for dep in call["depends_on"] or () if dep in index_by_id}
        for call in calls
    ]
    order = list(topological_sort(dict(enumerate(dependencies))))
    num_unblocked = next(
        (pos for pos, (_, breaks_cycle) in enumerate(order) if breaks_cycle), len(order)
    )
    return [calls[idx] for idx, _ in order[:num_unblocked]], [
        calls[idx] for idx, _ in sorted(order[num_unblocked:])
    ]


def place_messages(messages: list[dict]) -> list[dict]:
    """Return each message's sort keys (``anchor``, ``step``), the tool it ``answered`` and its ``problems``.

    Each input message has its log position (``place``), its ``calls``, the call id it ``answers`` with the position
    of the ``caller``, and its external dependencies (``needs``), each with the position of its ``owner``. Messages
    not connected by these references are independent, so they can be processed together or separately.
    """
    by_position = {message["place"]: message for message in messages}
    exchanges = _group_exchanges(by_position)
    root_of = {pos: root for root, members in exchanges.items() for pos in members}
    dependencies = {
        root: {
            root_of.get(dep["owner"], root)
            for pos in members
            for dep in by_position[pos]["needs"]
        }
        - {root}
        for root, members in exchanges.items()
    }
    anchors, ordered = {}, {}
    for root, _ in topological_sort(dependencies):
        anchors[root] = max(
            [root, *[anchors[dep] for dep in dependencies[root] if dep in anchors]]
        )
        for pos, metadata in exchanges[root].items():
            unmet = [
                f"unmet_dependency: {dep['id']}"
                for dep in by_position[pos]["needs"]
                if dep["owner"] not in ordered
            ]
            sort_fields = {"place": pos, "anchor": anchors[root], "step": len(ordered)}
            ordered[pos] = (
                metadata | sort_fields | {"problems": metadata["problems"] + unmet}
            )
    return list(ordered.values())


def _group_exchanges(by_position: dict[bytes, dict]) -> dict[bytes, dict[bytes, dict]]:
    """Map each exchange's root position to its ordered members. A cycle of results is broken at its first message."""
    results = {
        (message["caller"], message["answers"]): pos
        for pos, message in by_position.items()
    }
    exchanges, visited = {}, set()
    for root in sorted(
        by_position, key=lambda pos: (by_position[pos]["caller"] is not None, pos)
    ):
        if root in visited:
            continue
        root = _find_root_message(root, by_position)
        members = exchanges.setdefault(root, {})
        stack = [(root, None)]
        visited.add(root)
        while stack:
            (pos, parent_call), children, missing = stack.pop(), [], []
            for call in sum(order_calls(by_position[pos]["calls"]), []):
                if (result_pos := results.get((pos, call["id"]), root)) in visited:
                    missing.append(f"missing_result: {call['id']}")
                else:
                    visited.add(result_pos)
                    children.append((result_pos, call))
            stack += reversed(children)
            problems = missing + [
                f"repeated_call_id: {call_id}" for call_id in by_position[pos]["reused"]
            ]
            members[pos] = {
                "answered": parent_call and {"name": parent_call["name"]},
                "problems": problems,
            }
    return exchanges


def _find_root_message(pos: bytes, by_position: dict[bytes, dict]) -> bytes:
    """Follow ``caller`` references to a message with no caller, or to the earliest message in a cycle."""
    path = {}
    while pos not in path and by_position[pos]["caller"] is not None:
        path[pos] = len(path)
        pos = by_position[pos]["caller"]
    return min(list(path)[path[pos] :]) if pos in path else pos
