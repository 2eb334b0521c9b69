"""Plain-Python versions of what the text operators count."""

import hashlib
import math
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def low(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def quality(text):
    text = text or ""
    words = WORD.findall(text)
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i:i + 8])].append(i)
    repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def without_shared_lines(docs, share=0.002, least=5, most=100, depleted=0.7):
    """Words removed, whether the rules keep it and the text left, by id, for rows of id, text and host."""
    norm = lambda line: re.sub(r"[\x20\x09-\x0D0-9]+", " ", line.lower()).strip(" ")
    texts, holders = defaultdict(set), defaultdict(set)
    for _, text, host in docs:
        texts[host].add(text)
        for line in (text or "").split("\n"):
            holders[host, norm(line)].add(text)
    out = {}
    for doc, text, host in docs:
        limit = max(least, min(share * len(texts[host] - {None}), most))
        lines = [(x, len(norm(x).split()), norm(x) != "" and len(holders[host, norm(x)]) > limit) for x in (text or "").split("\n")]
        removed, words = sum(n for _, n, b in lines if b), sum(n for _, n, _ in lines)
        out[doc] = (removed, not quality(text)[-1] and removed <= depleted * words, "\n".join(x for x, _, b in lines if not b))
    return out


def overlap(docs, items, window=13):
    wanted = defaultdict(set)
    for item, text in items:
        words = ALPHANUMERIC.findall(low(text))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            wanted[tuple(words[i:i + size])].add(item)
    sizes, out = {len(w) for w in wanted}, {}
    for doc, text in docs:
        words, hit, found = ALPHANUMERIC.findall(low(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (at := wanted.get(tuple(words[i:i + size]))):
                    hit.update(range(i, i + size))
                    found |= at
        out[doc] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    return out


def components(docs, percent=75, size=5):
    sets, holders, parent = {}, defaultdict(list), {}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for doc, text in docs:
        words = WORD.findall(low(text))
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        parent[doc] = doc
        for other, both in Counter(o for s in sets[doc] for o in holders[s]).items():
            if 100 * both >= percent * (len(sets[doc]) + len(sets[other]) - both):
                a, b = root(doc), root(other)
                parent[max(a, b)] = min(a, b)
        for s in sets[doc]:
            holders[s].append(doc)
    return {d: (len(s), root(d)) for d, s in sets.items()}


def licence_places(text, phrases):
    words = ALPHANUMERIC.findall(low(text))
    at = [(i, label) for phrase, label in phrases.items() for p in [phrase.split()] for i in range(len(words)) if words[i:i + len(p)] == p]
    return len(words), len(at), min((i for i, _ in at), default=None), max((i for i, _ in at), default=None), ",".join(sorted({n for _, n in at}))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def base_secrets(text):
    text = text or ""
    assign = r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    names = ("assign", "access", "hex")
    return [(s, names[k], e) for s, k, e in sorted(spans)]


def fill_in_middle(key, text):
    """Form, units, characters of prefix and middle, and the output."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    seed = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(seed[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def without_repeats(texts, size=35):
    """Words, words removed and the text left, for each text."""
    found = [WORD.findall(t or "") for t in texts]
    count = Counter(tuple(w[i:i + size]) for w in found for i in range(len(w) - size + 1))
    out = []
    for w in found:
        gone = {j for i in range(len(w) - size + 1) if count[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def vector_codes(rows, parts=4, entries=256, rounds=4):
    """Codes and errors by id, and the codebooks, comparing everything with everything."""
    rows = {i: [math.floor(x * 1024) for x in v] for i, v in sorted(rows) if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(rows.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in rows.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(p, v[p])[1]].append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[k])] if members[k] else old for k, old in enumerate(books[p])]
    found = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in found.items()}, books


def context_tree_bits(learned, texts, depth=5):
    """Bits of each text and its end under a weighted tree of byte contexts, with a dictionary for everything."""
    def steps(text):
        data = (text or "").encode() + b"\0"
        for i, byte in enumerate(data):
            context = bytes(data[j] if j >= 0 else 0 for j in range(i - 1, i - 1 - depth, -1))
            for level in range(8):
                yield context, (1 << level) | (byte >> (8 - level)), byte >> (7 - level) & 1

    seen, children = defaultdict(lambda: [0, 0]), defaultdict(set)
    for text in learned:
        for context, so_far, bit in steps(text):
            for d in range(depth + 1):
                seen[context[:d], so_far][bit] += 1
                children[context[:d - 1], so_far].add(context[:d]) if d else None
    own, weight = {}, {}
    for (context, so_far), (a, b) in sorted(seen.items(), key=lambda x: -len(x[0][0])):
        own[context, so_far] = o = math.lgamma(a + .5) + math.lgamma(b + .5) - 2 * math.lgamma(.5) - math.lgamma(a + b + 1)
        longer = sum(weight[c, so_far] for c in children[context, so_far])
        weight[context, so_far] = o if len(context) == depth else math.log((math.exp(o - max(o, longer)) + math.exp(longer - max(o, longer))) / 2) + max(o, longer)

    def chance(context, so_far, d=0):
        if (context[:d], so_far) not in seen:
            return 0.5
        a, b = seen[context[:d], so_far]
        if d == depth or (context[:d + 1], so_far) not in seen:
            return (b + .5) / (a + b + 1)
        stop = math.exp(own[context[:d], so_far] - weight[context[:d], so_far]) / 2
        return stop * (b + .5) / (a + b + 1) + (1 - stop) * chance(context, so_far, d + 1)

    return [sum(-math.log2(p if bit else 1 - p) for context, so_far, bit in steps(t) for p in [chance(context, so_far)]) for t in texts]
