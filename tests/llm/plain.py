"""Plain versions of the corpus operators, to compare results with."""

from __future__ import annotations

from collections import Counter, defaultdict


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def groups_of(ids, linked) -> dict:
    """Smallest id reachable from each id; ``linked`` gives pairs."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def near_copies(texts: dict, width: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        words = [w.lower() for w in words_of(text)]
        size = min(width, len(words))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()
    ids = sorted(texts)
    links = [
        (a, b) for n, a in enumerate(ids) for b in ids[:n]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    roots = groups_of(ids, links)
    return {i: (len(sets[i]), roots[i], roots[i] == i) for i in ids}


def without_repeats(texts: dict, window: int) -> dict:
    """The words of each text that no window of a smaller id covers."""
    first = {}
    for i in sorted(texts):
        words = words_of(texts[i])
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k : k + window]), i)
    kept = {}
    for i, text in texts.items():
        words = words_of(text)
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        kept[i] = [w for k, w in enumerate(words) if k not in gone]
    return kept


def quality_figures(text: str | None) -> tuple:
    text = text or ""
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    places = defaultdict(list)
    for k in range(len(words) - 7):
        places[tuple(words[k : k + 8])].append(k)
    repeated = {k + j for found in places.values() if len(found) > 1 for k in found for j in range(8)}
    return (
        len(words),
        sum(len(w.decode()) for w in words),
        sum(text.count(c) for c in "#*$%&|<>"),
        sum(n - 1 for n in Counter(lines).values()),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )
