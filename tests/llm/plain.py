"""Plain Python versions of the document scans, for comparison on small tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

SPACE = "\x20\x09-\x0d"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def secrets(text: str | None) -> tuple:
    text = text or ""
    name = "(" + "|".join("".join(f"[{c}{c.upper()}]" for c in w) for w in ("password", "passwd", "secret", "token"))
    name += "|[aA][pP][iI]_?[kK][eE][yY])"
    found = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(name + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
        if len(m[2]) >= 12
    ]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    spans = ",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(found))
    return (*(sum(f[2] == k for f in found) for k in ("assign", "access", "hex")), sha256(spans))


def luhn(digits: str) -> bool:
    values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def personal_data(text: str | None) -> tuple:
    text = text or ""
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    found = {
        kind: [(m.start(), m.end()) for m in re.finditer(pattern, text) if valid(m[0])]
        for kind, (pattern, valid) in kinds.items()
    }
    spans = ",".join(f"{k}:{s}:{e}" for k, places in found.items() for s, e in places)
    return (*(len(v) for v in found.values()), sha256(spans))


def benchmark_hits(texts: dict, items: list[tuple]) -> dict:
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(t))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(str(item))
    sizes = {len(w) for w in windows}
    result = {}
    for key, text in texts.items():
        words, hit, owners = split(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (w := tuple(words[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    owners |= windows[w]
        digest = sha256(",".join(sorted(owners)))
        result[key] = (len(words), len(hit), len(owners), digest, bool(hit) and 20 * len(hit) >= len(words))
    return result


def url_parts(url: str | None) -> tuple[str, str]:
    rest = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", rest)[0]
    return lower(host), re.match("[^?#]*", rest[len(host) :])[0]


def page_rule(host: str, path: str) -> str | None:
    fits = [
        rule
        for rule in ("net/", "example.net/en/", "example.com/de/", "org/fr/")
        if ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])
    ]
    return max(fits, key=len, default=None)


def exact_copies(texts: dict) -> dict:
    groups = defaultdict(list)
    for key, text in texts.items():
        groups[lower(text)].append(key)
    return {k: (max(g), len(g), k == max(g), sha256(t)) for t, g in groups.items() for k in g}


def shingles(text: str | None) -> frozenset:
    words = re.findall(f"[^{SPACE}]+", lower(text))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def components(texts: dict) -> dict:
    """Per id: number of shingles and the smallest id reachable through similar texts."""
    sets = {k: shingles(t) for k, t in texts.items()}
    label = {k: k for k in texts}

    def root(k):
        while label[k] != k:
            k = label[k]
        return k

    holders = defaultdict(list)
    for k, s in sets.items():
        for x in s:
            holders[x].append(k)
    pairs = {(a, b) for h in holders.values() for a in h for b in h if a < b}
    for a, b in pairs:
        both = len(sets[a] & sets[b])
        if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((root(a), root(b)))
            label[b] = a
    return {k: (len(s), root(k)) for k, s in sets.items()}


def word_scores(texts: dict) -> dict:
    """Per id: held out, tokens, known tokens, training tokens and the smoothed word count score."""
    split = {k: [*re.findall(f"[^{SPACE}]+", lower(t)), None] for k, t in texts.items()}
    held = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in texts}
    counts = Counter(w for k, words in split.items() if not held[k] for w in words)
    total = sum(counts.values())
    room = total + 0.1 * (len(counts) + 1)
    return {
        k: (held[k], len(w), sum(x in counts for x in w), total, sum(math.log10((counts[x] + 0.1) / room) for x in w))
        for k, w in split.items()
    }
