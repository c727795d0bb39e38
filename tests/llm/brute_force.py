"""Brute-force reference implementations used to verify the operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

import numpy as np


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def compute_text_metrics(text):
    """Count words, characters in words, symbols, duplicate lines, and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_indices = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def build_shingles(text):
    words = split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def find_near_duplicates(texts, threshold):
    """Cluster texts by exact Jaccard similarity and return (id, shingle count, component id, is kept) rows."""
    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if Fraction(
                overlap, len(shingles) + len(shingle_sets[other_id]) - overlap
            ) >= Fraction(str(threshold)):
                edges.append((doc_id, other_id))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(shingle_sets, edges).items()
    ]


def find_nearest_neighbours(vectors, query_ids, k=10):
    """Return the exact k nearest neighbours of each query as (query id, rank, neighbour id, distance) rows."""
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()), float)
    rows = []
    for query_id in query_ids:
        distances = np.sqrt(
            ((points - np.array(vectors[query_id], float)) ** 2).sum(axis=1)
        )
        top_k = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(top_k, start=1)
        ]
    return rows


def remove_shared_lines(rows, min_documents, min_chars=1):
    """Remove lines shared across documents, yielding (id, cleaned text, original line count, dropped line count)."""

    def normalize_line(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize_line(line)].add(text if doc_id is None else doc_id)
    shared_lines = {
        key
        for key, docs in docs_by_line.items()
        if len(key) >= min_chars and len(docs) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if normalize_line(line) not in shared_lines
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def find_nearest_centroid(point, codebook):
    """Return the squared distance and index of the nearest centroid, breaking ties by lowest index."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid, strict=True)), i)
        for i, centroid in enumerate(codebook)
    )


def product_quantize(vectors, parts=16, entries=64, rounds=2):
    """Return the trained codebooks and each vector's code and quantization error. Vectors must be sorted by id."""
    subspace_dim = math.ceil(max(map(len, vectors)) / parts)

    def get_subvector(vector, part):
        dim = math.ceil(len(vector) / parts)
        return (
            [math.floor(256 * x) for x in vector[part * dim : (part + 1) * dim]]
            + [0] * subspace_dim
        )[:subspace_dim]

    codebooks, assignments = [], []
    for part in range(parts):
        points = [get_subvector(vector, part) for vector in vectors]
        codebook = points[:entries]
        for _ in range(rounds):
            clusters = defaultdict(list)
            for point in points:
                clusters[find_nearest_centroid(point, codebook)[1]].append(point)
            for i, cluster in clusters.items():
                codebook[i] = [
                    sum(values) // len(cluster) for values in zip(*cluster, strict=True)
                ]
        codebooks.append(codebook)
        assignments.append([find_nearest_centroid(point, codebook) for point in points])
    by_vector = zip(*assignments, strict=True)
    return codebooks, [
        (bytes(i for _, i in nearest), sum(distance for distance, _ in nearest))
        for nearest in by_vector
    ]


def build_trie_rows(conversations):
    """Build a trie from lists of (role, text) turns keyed by conversation id, and yield one row per node.

    Each row holds the node's id, depth and parent id, its counts of conversations, children, leaves and bytes
    saved, and a digest of the ids of the conversations that end at the node.
    """
    nodes = [{"members": [], "children": {}, "depth": 0, "size": 0, "parent": None}]
    for conv_id, turns in sorted(conversations.items()):
        node = nodes[0]
        node["members"].append(conv_id)
        for depth, turn in enumerate(turns, start=1):
            if turn not in node["children"]:
                size = len(turn[1].encode())
                nodes.append(
                    {
                        "members": [],
                        "children": {},
                        "depth": depth,
                        "size": size,
                        "parent": node,
                    }
                )
                node["children"][turn] = nodes[-1]
            node = node["children"][turn]
            node["members"].append(conv_id)
    for node in reversed(nodes if conversations else []):
        members, children = node["members"], node["children"].values()
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = (
            sum(child["saved"] for child in children)
            + (len(members) - 1) * node["size"]
        )
        terminal_ids = ",".join(
            str(member)
            for member in members
            if len(conversations[member]) == node["depth"]
        )
        counts = len(members), len(children), node["leaves"], node["saved"]
        yield members[0], node["depth"], node["parent"] and node["parent"]["members"][
            0
        ], *counts, sha256(terminal_ids)


def passes_luhn(value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def _count_digits(match):
    return len(re.findall("[0-9]", match[0]))


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PERSONAL_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= _count_digits(match) <= 19 and passes_luhn(match[0]),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= _count_digits(match) <= 15,
    ),
}


def find_base_spans(text, rules):
    """Return (kind, start, end) for every valid match, sorted by start offset and then by rule order."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def summarize_base_spans(text, rules):
    """Return the number of base spans of each kind and a digest of the span list."""
    spans = find_base_spans(text, rules)
    counts = [sum(span[0] == kind for span in spans) for kind in rules]
    return *counts, sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    )
