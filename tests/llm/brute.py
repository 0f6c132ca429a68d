"""Plain versions of the operators for small inputs, each written from its definition."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def lowered(text: str | None) -> str:
    return (text or "").translate(UPPER)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def components(nodes: list, links: list[tuple]) -> dict:
    """The smallest node that each one reaches."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found: dict = {}
    for node in sorted(nodes):
        todo = [node] if node not in found else []
        while todo:
            here = todo.pop()
            if here not in found:
                found[here] = node
                todo += near[here]
    return found


def fingerprint(text: str | None, size: int = 3) -> int:
    words = BLANKS.findall(lowered(text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_copies(docs: list[tuple]) -> list[tuple]:
    """(doc_id, fingerprint, component_id)"""
    marks = {i: fingerprint(t) for i, t in docs}
    ids = sorted(marks)
    values = np.array([marks[i] for i in ids], np.uint64)
    links = []
    for n, mark in enumerate(values):
        links += [(ids[n], ids[m]) for m in np.flatnonzero(np.bitwise_count(values ^ mark) <= 3)]
    named = components(ids, links)
    return [(i, f"{marks[i]:016x}", named[i]) for i, _ in docs]


def repeats(docs: list[tuple], length: int) -> list[tuple]:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256)"""
    data = [(t or "").encode() for _, t in docs]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for (doc, _), d in zip(docs, data):
        gone = np.zeros(len(d) + 2, bool)
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k + 1:k + 1 + length] = True
        kept = bytes(b for b, g in zip(d, gone[1:]) if not g)
        out.append((doc, len(d), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), sha256(kept)))
    return out


def contamination(docs: list[tuple], items: list[tuple], window: int = 13) -> list[tuple]:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)"""
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = cut.findall(lowered(text))
        size = min(window, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[k:k + size])].add(item)
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        words = cut.findall(lowered(text))
        hit, found = set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                here = windows.get(tuple(words[k:k + size]))
                if here:
                    hit.update(range(k, k + size))
                    found |= here
        names = sorted(str(i) for i in found if i is not None)
        out.append((doc, len(words), len(hit), len(names), sha256(",".join(names)),
                    len(hit) > 0 and 20 * len(hit) >= len(words)))
    return out


def embedding_links(rows: list[tuple], least: float = 0.95) -> list[tuple]:
    """(vec_id, n_links, component_id, kept)"""
    sound = [(i, np.array(v, float)) for i, v in rows
             if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    count, links = Counter(), []
    for n, (i, a) in enumerate(sound):
        for j, b in sound[n + 1:]:
            if len(a) == len(b) and a @ b / math.sqrt((a @ a) * (b @ b)) >= least:
                links.append((i, j))
                count.update((i, j))
    named = components([i for i, _ in rows], links)
    return [(i, count[i], named[i], named[i] == i) for i, _ in rows]


def base_scores(docs: list[tuple], held_out) -> list[tuple]:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score)"""
    tokens = [[*BLANKS.findall(lowered(t)), None] for _, t in docs]
    counts = Counter(w for (i, _), ws in zip(docs, tokens) if not held_out(i) for w in ws)
    total = counts.total()
    floor = total + 0.5 * (len(counts) + 1)
    return [(i, held_out(i), len(ws), sum(counts[w] > 0 for w in ws), total,
             sum(math.log10((counts[w] + 0.5) / floor) for w in ws))
            for (i, _), ws in zip(docs, tokens)]


def captures(pages: list[tuple], least: int = 1000) -> list[tuple]:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to)"""
    first: dict = {}
    data = [(i, (h or "").encode()) for i, h in pages]
    for i, d in data:
        first[d] = max(i, first.get(d, i))
    return [(i, len(d), hashlib.sha1(d).hexdigest(),
             *(("revisit", first[d]) if len(d) >= least and first[d] != i else ("response", None)))
            for i, d in data]


def verdict(url: str | None, rules: list[tuple]) -> tuple:
    """(host, path, rule, verdict)"""
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = lowered(host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def conversation(turns: list[tuple]) -> tuple:
    """(n_turns, turns_sha256, loss_chars, loss_sha256) of (role, text) in order"""
    loss = "".join(t or "" for r, t in turns if r == "assistant")
    return (len(turns), sha256("".join(f"{r}\n{t or ''}\n" for r, t in turns)), len(loss),
            sha256(loss))


def clusters(rows: list[tuple], size: int = 64, count: int = 8, rounds: int = 10) -> list[tuple]:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid)"""
    points = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
              if v and len(v) == size and None not in v and all(map(math.isfinite, v))]
    places = [p for _, p in sorted(points, key=lambda r: sha256(f"3:{r[0]}"))[:count]]

    def nearest(p: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(places))

    for _ in range(rounds):
        parts = defaultdict(list)
        for _, p in points:
            parts[nearest(p)[1]].append(p)
        places = [[sum(x) // len(x) for x in zip(*parts[n])] if parts[n] else c
                  for n, c in enumerate(places)]
    found = [(i, *nearest(p)) for i, p in points]
    inertia = Counter()
    for _, d, n in found:
        inertia[n] += d
    return [(i, n, d, inertia[n], inertia.total(), places[n]) for i, d, n in found]


def leaf(row: tuple) -> str:
    texts = [None if v is None else str(v) for v in row]
    return sha256("".join("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def proofs(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and for each of them its siblings, left and right, level by level"""
    steps: list[list[tuple[str, str]]] = [[] for _ in nodes]
    owners = [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for n in owners[k]:
                    steps[n].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        owners = [[n for k in run for n in owners[k]] for run in runs]
        nodes = [sha256("".join(nodes[run[0]:run[-1] + 1])) for run in runs]
    return nodes[0], steps


def verified_copies(rows: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for rows of doc_id,
    source, lang, n_chars, text, copy"""
    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append((row[0], leaf(row[:5]), leaf((*row[:4], row[5]))))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    parts = [proofs([r[1] for r in sorted(trees[s])]) for s in names]
    root, above = proofs([p[0] for p in parts])
    out = []
    for name, (subroot, steps), rest in zip(names, parts, above):
        for (doc, registered, found), own in zip(sorted(trees[name]), steps):
            for left, right in own + rest:
                found = sha256(left + found + right)
            out.append((doc, registered, subroot, root,
                        sha256("".join(a + b for a, b in own + rest)), found, found == root))
    return out


def smoothed_score(grams: Counter, line: str, order: int, discount: float) -> float:
    """Log-chance of the characters of ``line`` after the first ``order`` - 1, by interpolated
    Kneser-Ney smoothing over counted ``grams``"""
    counts = {order: grams}
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(g[1:] for g in counts[size + 1])
    letters = len({c for g in grams for c in g}) + 1

    def chance(gram: str) -> float:
        if not gram:
            return 1 / letters
        own = counts[len(gram)]
        after = [n for g, n in own.items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        return (max(own[gram] - discount, 0) + discount * len(after) * chance(gram[1:])) / sum(after)

    return sum(math.log(chance(line[k:k + order])) for k in range(len(line) - order + 1))
