"""Slow, plain versions of the corpus operators, to compare results with."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VISIBLE = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def alphanumeric_words(text):
    return ALPHANUMERIC.findall((text or "").translate(UPPER))


def visible_words(text):
    return VISIBLE.findall((text or "").translate(UPPER))


def components(ids, links):
    """The smallest id that each id reaches."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {i: root(i) for i in parent}


def shingles(text, size=5):
    words = visible_words(text)
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1)))


def similar_groups(documents):
    """``(id, text)`` rows as ``id, number of shingles, component``, comparing all pairs."""
    sets = [(i, shingles(text)) for i, text in documents]
    holders = {}
    for at, (_, found) in enumerate(sets):
        for shingle in found:
            holders.setdefault(shingle, []).append(at)
    links = set()
    for at, (i, found) in enumerate(sets):
        for other in {o for shingle in found for o in holders[shingle] if o > at}:
            j, theirs = sets[other]
            if 100 * len(found & theirs) >= 80 * len(found | theirs):
                links.add((i, j))
    component = components([i for i, _ in sets], links)
    return sorted((i, len(found), component[i]) for i, found in sets)


def passages(documents, benchmark, window=10):
    """``id, words, hit words, items, digest of the items, contaminated`` of each document."""
    owners = {}
    for item, text in benchmark:
        words = alphanumeric_words(text)
        for k in range(max(1, len(words) - window + 1) if words else 0):
            owners.setdefault(tuple(words[k : k + window]), set()).add(item)
    lengths = {len(pattern) for pattern in owners}
    rows = []
    for i, text in documents:
        words = alphanumeric_words(text)
        hit, items = set(), set()
        for length in lengths:
            for k in range(len(words) - length + 1):
                found = owners.get(tuple(words[k : k + length]))
                if found:
                    hit.update(range(k, k + length))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        rows.append((i, len(words), len(hit), len(items), digest, bool(hit)))
    return sorted(rows)


def base_licenses(text):
    """Number of words, starts of plain licence names and their labels."""
    words = alphanumeric_words(text)
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    starts, labels = [], set()
    for phrase, label in phrases.items():
        phrase = phrase.split()
        for k in range(len(words) - len(phrase) + 1):
            if words[k : k + len(phrase)] == phrase:
                starts.append(k)
                labels.add(label)
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def vector_groups(vectors, least=0.98):
    """``id, links, component`` of ``(id, vector, label)`` rows, comparing all pairs."""
    usable = []
    for i, vector, label in vectors:
        if label is not None and vector and None not in vector:
            array = np.array(vector, dtype=np.float64)
            if np.isfinite(array).all() and array.any():
                usable.append((i, label, array / np.linalg.norm(array)))
    links, count = set(), {i: 0 for i, _, _ in vectors}
    for at, (i, label, unit) in enumerate(usable):
        for j, other_label, other in usable[at + 1 :]:
            if label == other_label and len(unit) == len(other) and unit @ other >= least:
                links.add((i, j))
                count[i] += 1
                count[j] += 1
    component = components(list(count), links)
    return sorted((i, count[i], component[i]) for i in count)


def conversation_digests(turns):
    """``id, turns, digest of turns, learnt characters, their digest`` of ``(id, turn, role, text)``."""
    grouped = {}
    for i, turn, role, text in turns:
        grouped.setdefault(i, []).append((turn is not None, turn or 0, role or "", text or ""))
    rows = []
    for i, found in grouped.items():
        found.sort()
        said = "".join(f"{role}\n{text}\n" for _, _, role, text in found)
        learnt = "".join(text for _, _, role, text in found if role == "assistant")
        digests = [hashlib.sha256(part.encode()).hexdigest() for part in (said, learnt)]
        rows.append((i, len(found), digests[0], len(learnt), digests[1]))
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))


def text_crc32(text):
    return zlib.crc32((text or "").encode())


def ranked_documents(documents, items, best=10):
    """``item, rank, id, score`` of the best documents, every document scored for every item."""
    counts = [(i, Counter(alphanumeric_words(text))) for i, text in documents]
    filled = sum(bool(found) for _, found in counts)
    total = sum(sum(found.values()) for _, found in counts)
    holders = Counter(term for _, found in counts for term in found)
    rows = []
    for item, text in items:
        scored = []
        for i, found in counts:
            norm = 100 - 90 + (90 * sum(found.values()) * filled) // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * holders[term] + 1)))
                * ((1000000000 * found[term]) // (1000 * found[term] + 8 * norm))
                for term in set(alphanumeric_words(text))
                if term in found
            )
            if score > 0:
                scored.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:best], 1)]
    return rows
