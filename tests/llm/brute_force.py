"""Brute-force reference implementations of the corpus operators, on lists of `(doc_id, text)`."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import xxhash


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def sliding_windows(items, length):
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = sliding_windows(tokens, min(4, len(tokens))) if tokens else []
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def simhash_groups(docs):
    hashes = [fingerprint(text) for _, text in docs]
    edges = [
        pair
        for pair in combinations(set(hashes), 2)
        if (pair[0] ^ pair[1]).bit_count() <= 4
    ]
    clusters = components(hashes, edges)
    rows = []
    for (doc_id, _), simhash in zip(docs, hashes):
        ids = [
            n
            for (n, _), h in zip(docs, hashes)
            if h in clusters[simhash] and n is not None
        ]
        rows.append((doc_id, f"{simhash:016x}", min(ids, default=None)))
    return rows


def contamination(docs, benchmark):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        if tokens := tuple(tokenize(text)):
            for ngram in sliding_windows(tokens, min(13, len(tokens))):
                item_ids_by_ngram[ngram].add(item_id)
    rows = []
    for doc_id, text in docs:
        tokens = tuple(tokenize(text))
        matched_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, item_ids))))
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(tokens)
        rows.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                len(item_ids),
                digest,
                is_contaminated,
            )
        )
    return rows


def removal_masks(sequences, length):
    """For each `(doc_id, items)`, mask items in windows that also occur under a lower doc ID."""
    min_doc_ids = {}
    for doc_id, items in sequences:
        for window in sliding_windows(items, length) if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, items in sequences:
        mask = [False] * len(items)
        for start, window in enumerate(
            sliding_windows(items, length) if doc_id is not None else ()
        ):
            if min_doc_ids[window] < doc_id:
                mask[start : start + length] = [True] * length
        yield doc_id, mask, [item for item, removed in zip(items, mask) if not removed]


def repeated_passages(docs, length=50):
    masked_docs = removal_masks([(n, tuple(words(text))) for n, text in docs], length)
    return [
        (n, len(mask), sum(mask), sha256(" ".join(kept)))
        for n, mask, kept in masked_docs
    ]


def repeated_bytes(docs, length=50):
    masked_docs = removal_masks(
        [(n, (text or "").encode()) for n, text in docs], length
    )
    return [
        (
            n,
            len(mask),
            sum(mask),
            sum(removed for removed, _ in groupby(mask)),
            sha256(bytes(kept)),
        )
        for n, mask, kept in masked_docs
    ]


def shingles(line):
    return set(sliding_windows(line, min(8, len(line))))


def jaccard(left, right):
    return len(left & right) / len(left | right)


def dedup_lines(docs):
    """Remove near-duplicate lines, assuming unique doc IDs.

    Uses prefix filtering: lines with Jaccard similarity >= 0.8 must share a shingle among the
    rarest 20% of their shingles.
    """
    lines = {
        line for _, text in docs for line in (text or "").split("\n") if words(line)
    }
    shingles_by_line = {line: shingles(line) for line in lines}
    counts = Counter(
        shingle for ngrams in shingles_by_line.values() for shingle in ngrams
    )
    inverted_index = defaultdict(list)
    for line, ngrams in shingles_by_line.items():
        for shingle in sorted(ngrams, key=lambda s: (counts[s], s))[
            : len(ngrams) // 5 + 1
        ]:
            inverted_index[shingle].append(line)
    candidate_pairs = {
        pair for group in inverted_index.values() for pair in combinations(group, 2)
    }
    edges = [
        pair
        for pair in candidate_pairs
        if jaccard(*map(shingles_by_line.get, pair)) >= 0.8
    ]
    clusters = components(lines, edges)
    seen = set()
    rows = []
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        doc_lines = (text or "").split("\n")
        kept_lines = []
        for line in doc_lines:
            if line not in seen:
                kept_lines.append(line)
                seen |= clusters.get(line, set())
        rows.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(doc_lines),
                len(doc_lines) - len(kept_lines),
            )
        )
    return rows


def base_quality(docs):
    rows = []
    for doc_id, text in docs:
        tokens = tuple(words(text))
        lines = [line for line in (text or "").split("\n") if words(line)]
        counts = Counter(sliding_windows(tokens, 5))
        starts = [
            n for n, ngram in enumerate(sliding_windows(tokens, 5)) if counts[ngram] > 1
        ]
        num_repeated = len({start + n for start in starts for n in range(5)})
        num_symbols = sum(char in "#*$%&|<>" for char in text or "")
        stats = (
            len(tokens),
            sum(map(len, tokens)),
            num_symbols,
            len(lines) - len(set(lines)),
        )
        rows.append(
            (
                doc_id,
                *stats,
                num_repeated,
                len(tokens) < 10 or 5 * num_repeated > len(tokens),
            )
        )
    return rows
