"""Single-machine reference implementations of the corpus operators."""

from collections import Counter, defaultdict

import numpy as np
from xxhash import xxh64_intdigest


def utf8(text):
    return (text or "").encode()


def remove_duplicate_windows(docs, window):
    """Return (id, word count, removed word count, kept text) for each (id, text)."""

    def get_ngrams(text):
        words = utf8(text).split()
        return [
            b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in docs:
        for ngram in get_ngrams(text) if doc_id is not None else []:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    results = []
    for doc_id, text in docs:
        words = utf8(text).split()
        removed = np.zeros(len(words), bool)
        for start, ngram in enumerate(get_ngrams(text) if doc_id is not None else []):
            if min_doc_ids[ngram] < doc_id:
                removed[start : start + window] = True
        kept_bytes = b" ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        results.append((doc_id, len(words), int(removed.sum()), kept_bytes.decode()))
    return results


def remove_duplicate_bytes(docs, length):
    """Return (id, byte count, removed byte count, span count, kept bytes) for each (id, text)."""

    def hash_substrings(data):
        return (hash(data[i : i + length]) for i in range(len(data) - length + 1))

    counts = Counter(
        digest for _, text in set(docs) for digest in hash_substrings(utf8(text))
    )
    results = []
    for doc_id, text in docs:
        data = utf8(text)
        removed = np.zeros(len(data), bool)
        for start, digest in enumerate(hash_substrings(data)):
            if counts[digest] > 1:
                removed[start : start + length] = True
        n_spans = int((np.diff(removed.astype(int), prepend=0) == 1).sum())
        kept_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results.append((doc_id, len(data), int(removed.sum()), n_spans, kept_bytes))
    return results


def remove_common_lines(docs, min_chars, min_documents):
    """Return (id, line count, dropped line count, kept text) for each (id, text)."""

    def to_key(line):
        return line.encode().strip().lower().decode()

    doc_ids = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n") if doc_id is not None else []:
            doc_ids[to_key(line)].add(doc_id)

    def should_keep(doc_id, line):
        if doc_id is None or len(to_key(line)) < min_chars:
            return True
        return len(doc_ids[to_key(line)]) < min_documents or doc_id == max(
            doc_ids[to_key(line)]
        )

    results = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        results.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return results


def simhash(text, shingle_words):
    """Return the unsigned 64-bit SimHash fingerprint of ``text``."""
    words = utf8(text).lower().split()
    starts = range(max(1, len(words) - shingle_words + 1)) if words else []
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in starts
    ]
    values = np.array(hashes, np.uint64)
    bit_counts = [
        int((values >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}
