"""Plain Python versions of the corpus jobs' results, one text or pair at a time."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SECRETS = [
    ("assign", re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def base_secrets(text: str | None) -> list[tuple[int, int, str, int]]:
    """Start, order of the kind, kind and end of each match that is long enough."""
    found = [
        (m.start(), order, kind, m.end())
        for order, (kind, pattern, group, least) in enumerate(SECRETS)
        for m in pattern.finditer(text or "")
        if len(m[group]) >= least
    ]
    return sorted(found)


def overlap(documents: dict, items: dict, width: int = 13) -> dict:
    """Per document: number of words, words in windows of the items, and the items found."""
    windows: dict[tuple, set] = {}
    for item, text in items.items():
        words = BENCHMARK_WORD.findall(fold(text))
        n = min(width, len(words))
        for k in range(len(words) - n + 1) if n else ():
            windows.setdefault(tuple(words[k : k + n]), set()).add(str(item))
    out = {}
    for doc, text in documents.items():
        words, hit, found = BENCHMARK_WORD.findall(fold(text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if owners := windows.get(tuple(words[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= owners
        out[doc] = (len(words), len(hit), sorted(found))
    return out


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        sum(line in lines[:k] for k, line in enumerate(lines)),
        len(repeated),
    )


def shingle_set(text: str | None, width: int) -> frozenset:
    words = WORD.findall(fold(text))
    return frozenset(tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()


def groups(documents: dict, width: int, percent: int = 80) -> dict:
    """Smallest document that each one is connected with, from comparing all pairs."""
    sets = {d: shingle_set(t, width) for d, t in documents.items()}
    holders: dict[tuple, list] = {}
    for d in sorted(sets):
        for s in sets[d]:
            holders.setdefault(s, []).append(d)
    root = {d: d for d in documents}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for d in sorted(sets):
        shared = Counter(e for s in sets[d] for e in holders[s] if e > d)
        for e, both in shared.items():
            if 100 * both >= percent * (len(sets[d]) + len(sets[e]) - both):
                a, b = sorted((find(d), find(e)))
                root[b] = a
    return {d: find(d) for d in documents}


def common_lines_dropped(documents: list[str | None], least: int) -> list[tuple[int, int, str]]:
    """Per document: lines, dropped lines and what is left."""
    key = lambda line: fold(line.strip(" \t\n\x0b\x0c\r"))
    lines = [(text or "").split("\n") for text in documents]
    count = Counter(k for doc in lines for k in {key(line) for line in doc})
    common = {k for k, n in count.items() if k and n >= least}
    left = [[line for line in doc if key(line) not in common] for doc in lines]
    return [(len(a), len(a) - len(b), "\n".join(b)) for a, b in zip(lines, left)]


def url_parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match("[^/?#]*", rest)[0]
    return fold(host), re.match("[^?#]*", rest[len(host) :])[0]


def crc32(ids: list[int]) -> int:
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def letter_runs(text: str | None) -> list[str]:
    return [fold(w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or "")]


def word_forms(words: list[str], least_letters: int = 5, least_count: int = 3) -> set[tuple]:
    """Rows of word, form, root, n, n_near and form_n, from comparing all pairs of words."""
    count = {w: n for w, n in Counter(words).items() if len(w) >= least_letters and n >= least_count}
    near = {w: set() for w in count}
    without = lambda w: [w[:k] + w[k + 1 :] for k in range(len(w))]
    for a in count:
        for b in count:
            same = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
            if same or (len(a) == len(b) + 1 and b in without(a)):
                near[a].add(b)
                near[b].add(a)
    best = {w: min(near[w], key=lambda v: (-count[v], v)) for w in count if near[w]}
    form = {w: f for w, f in best.items() if count[f] >= 2 * count[w]}

    def root(w: str) -> str:
        while w in form:
            w = form[w]
        return w

    return {(w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items()}


def source_audit(rows: list[tuple], least_docs: int = 30, most_terms: int = 50) -> set[tuple]:
    """Rows of lang, source, part, item, value and rank, from (lang, source, text) of each document."""
    count, docs, out = {}, {}, set()
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", fold(text))
        count.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        docs.setdefault(lang or "", Counter()).update(set(terms))
    for lang, sources in count.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(terms: Counter) -> dict:
            total = sum(terms[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (terms[t] + 5) // total for t in kept}

        share, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            apart = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in sources if o != s]
            above = [(whole[t] - share[s][t], t) for t in kept if sources[s][t] and share[s][t] > whole[t]]
            for part, found in (("pair", sorted(apart)), ("term", sorted(above)[:most_terms])):
                out |= {(lang, s, part, item, -value, k + 1) for k, (value, item) in enumerate(found)}
    return out
