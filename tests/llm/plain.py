"""Slow, plain versions of the text preparation jobs, to compare results with."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def components(ids: list, links: list[tuple]) -> dict:
    """The smallest id reachable from each id."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in ids}


def shingle_groups(rows: list[tuple[int, str | None]]) -> set[tuple[int, int, int]]:
    """(doc_id, n_shingles, component_id) by comparing every two sets of shingles that share one."""
    sets, holders = {}, defaultdict(list)
    for doc_id, text in rows:
        found = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in words(text)]
        sets[doc_id] = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    common = defaultdict(int)
    for some in holders.values():
        for i, a in enumerate(some):
            for b in some[i + 1 :]:
                common[a, b] += 1
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n)]
    group = components(list(sets), links)
    return {(d, len(s), group[d]) for d, s in sets.items()}


def without_repeats(rows: list[tuple[int, str | None]], length: int = 200) -> set[tuple]:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) by counting every string of ``length`` bytes."""
    count = defaultdict(int)
    texts = [(d, (t or "").encode()) for d, t in rows]
    for _, t in texts:
        for i in range(len(t) - length + 1):
            count[hash(t[i : i + length])] += 1
    found = set()
    for doc_id, t in texts:
        gone, end, spans, kept = 0, 0, 0, []
        for i in range(len(t) - length + 1):
            if count[hash(t[i : i + length])] > 1:
                if i > end or not spans:
                    kept.append(t[end:i])
                    spans += 1
                    end = i
                gone += i + length - end
                end = i + length
        kept.append(t[end:])
        found.add((doc_id, len(t), gone, spans, hashlib.sha256(b"".join(kept)).hexdigest()))
    return found


def usable(vector: list | None) -> bool:
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def nearest(queries: list[int], vectors: dict[int, list | None], k: int = 5) -> set[tuple[int, int, int, int]]:
    """(query_id, rank, vec_id, score) by scoring every query against every vector."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items() if usable(v)}
    found = set()
    for q in queries:
        if q in whole:
            scores = [(-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q]
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def vector_groups(vectors: dict[int, tuple[list | None, int | None]], least: float = 0.98) -> set[tuple[int, int, int, bool]]:
    """(vec_id, n_links, component_id, kept) by comparing every two vectors with one label."""
    fit = [(i, v, label) for i, (v, label) in vectors.items() if usable(v) and any(v) and label is not None]
    norm = {i: math.sqrt(sum(x * x for x in v)) for i, v, _ in fit}
    links = [
        (a, b) for k, (a, v, x) in enumerate(fit) for b, w, y in fit[k + 1 :]
        if x == y and sum(p * q for p, q in zip(v, w, strict=True)) / (norm[a] * norm[b]) >= least]
    group, count = components(list(vectors), links), defaultdict(int)
    for pair in links:
        for i in pair:
            count[i] += 1
    return {(i, count[i], group[i], group[i] == i) for i in vectors}


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> dict[str | None, float]:
    """Words to take of each source, by sharing out again and again what full sources can't take."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, rest, free = {}, float(sum(sizes.values())), set(order)
    while free:
        share = rest / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in free}
        target |= {s: float(most * sizes[s]) for s in full}
        rest -= sum(most * sizes[s] for s in full)
        free -= full
    return target
