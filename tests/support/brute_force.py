"""Pure Python reference implementations of the text and graph operators, for in-memory inputs."""

import random
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import regex

WHITESPACE = " \t\n\x0b\f\r"
Span = tuple[int, int, str]


def random_texts(
    fragments: Sequence[str], count: int, max_fragments: int = 30
) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def sentence_spans(text: str) -> Iterator[Span]:
    for match in regex.finditer(r"[^.!?\n]+[.!?]*", text):
        if sentence := match[0].strip(WHITESPACE):
            start = match.end() - len(match[0].lstrip(WHITESPACE))
            yield start, start + len(sentence) - 1, sentence


def token_spans(sentence: Span) -> Iterator[Span]:
    start, _, text = sentence
    for match in regex.finditer(
        rf"[\p{{L}}\p{{N}}]+|[^{WHITESPACE}\p{{L}}\p{{N}}]", text
    ):
        yield start + match.start(), start + match.end() - 1, match[0]


def chunks(
    text: str, entity_by_term: Mapping[str, str]
) -> Iterator[tuple[list[Span], str]]:
    """Yield (tokens, entity) for each run of consecutive same-entity tokens in a sentence."""
    for sentence in sentence_spans(text):
        runs = groupby(
            token_spans(sentence), lambda token: entity_by_term.get(token[2].lower())
        )
        yield from ((list(run), entity) for entity, run in runs if entity)


def match_phrases(text: str, terms: set[str]) -> Iterator[tuple[int, int, int, str]]:
    """Yield the sentence index, token range and term of each leftmost-longest match."""
    for sentence_no, sentence in enumerate(sentence_spans(text)):
        words = [token.lower() for _, _, token in token_spans(sentence)]
        start = 0
        while start < len(words):
            ends = [
                end
                for end in range(len(words) + 1)
                if " ".join(words[start:end]) in terms
            ]
            if ends:
                yield sentence_no, start, ends[-1] - 1, " ".join(
                    words[start : ends[-1]]
                )
            start = max(ends, default=start + 1)


def page_rank(
    weights: Mapping[tuple[str, str], int], iterations: int
) -> dict[str, float]:
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component, including itself."""
    components = {}
    for edge in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return components
