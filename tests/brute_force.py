"""Naive pure-Python reference implementations for verifying the distributed code."""

from collections import Counter, defaultdict
from datetime import timedelta


def split_words(text: str) -> list[str]:
    """Tokenize text into lowercase ASCII words, one character at a time."""
    words = [""]
    for character in text:
        if character in " \t\n\x0b\f\r'":
            words.append("")
        elif character.isascii() and (character.isalnum() or character == "_"):
            words[-1] += character.lower()
    return [word for word in words if word]


def parse_csv_fields(
    text: str, separator: str, backslash_escapes: bool
) -> list[str] | None:
    """Parse a CSV record into fields, or return None if it has an unterminated quote."""
    fields = [""]
    remaining = list(reversed(text))
    in_quotes = False
    at_field_start = True
    while remaining:
        character = remaining.pop()
        is_opening_quote = at_field_start and character == '"'
        at_field_start = False
        if is_opening_quote:
            in_quotes = True
        elif character == "\\" and backslash_escapes:
            fields[-1] += remaining.pop() if remaining else ""
        elif character == '"' and in_quotes:
            in_quotes = remaining[-1:] == ['"']
            fields[-1] += remaining.pop() if in_quotes else ""
        elif character == separator and not in_quotes:
            fields.append("")
            at_field_start = True
        else:
            fields[-1] += character
    return None if in_quotes else fields


def split_csv_records(content: str) -> list[str]:
    """Split a message export into CSV records.

    A record with an unterminated quote ends on the line where that quote was opened.
    """
    records, content, start, pos = [], content.removeprefix("\ufeff"), 0, 0
    while start < len(content):
        quote_pos, at_field_start = None, True
        while pos < len(content) and (
            quote_pos is not None or content[pos] not in "\r\n"
        ):
            character = content[pos]
            lookahead = content[pos + 1 : pos + 2]
            if character == "\\":
                pos += quote_pos is not None or lookahead not in "\r\n"
            elif character == '"' and at_field_start:
                quote_pos = pos
            elif character == '"' and quote_pos is not None:
                pos, quote_pos = (
                    (pos + 1, quote_pos) if lookahead == '"' else (pos, None)
                )
            pos = pos + 1
            at_field_start = character == "," and quote_pos is None
        if quote_pos is not None:
            line_ends = (
                end for end in range(quote_pos, len(content)) if content[end] in "\r\n"
            )
            pos = next(line_ends, len(content))
        records.append(content[start:pos])
        start = pos = pos + 1 + (content[pos : pos + 2] == "\r\n")
    return records


def sessionize(rows: list[dict], gap: timedelta) -> list[tuple]:
    """Return the ``user_id``, start time, end time and message count of each session."""
    sessions = []
    for user, time in sorted(
        (r["user_id"], r["sent_at"]) for r in rows if all(r.values())
    ):
        if sessions and sessions[-1][0] == user and time - sessions[-1][2] <= gap:
            _, start, _, count = sessions.pop()
            sessions.append((user, start, time, count + 1))
        else:
            sessions.append((user, time, time, 1))
    return sessions


def page_rank(edges: list[tuple], iterations: int) -> dict[str, float]:
    """Compute weighted PageRank with a damping factor of 0.85."""
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        inflow = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(out_weights)) / len(nodes)
        )
        for source, target, weight in edges:
            inflow[target] += scores[source] * weight / out_weights[source]
        scores = {node: 0.15 / len(nodes) + 0.85 * inflow[node] for node in nodes}
    return scores


def components(edges: list[tuple]) -> list[tuple]:
    """Return each node with the minimum node id and size of its connected component."""
    component_by_node = defaultdict(frozenset)
    for source, target in edges:
        merged = (
            component_by_node[source] | component_by_node[target] | {source, target}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    samples = list(zip(scores, labels, strict=True))
    positives, negatives = (
        [s for s, label in samples if label == target] for target in (True, False)
    )
    concordant = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant / len(positives) / len(negatives)
