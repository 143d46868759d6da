"""Plain versions of operators, for comparison on small inputs."""

import re
from itertools import combinations


def groups_of_links(ids, links):
    """Smallest reachable id for each id."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def ngram_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def jaccard_groups(rows, width, percent):
    """{id: (set size, smallest reachable id)} by comparing all pairs."""
    sets = {i: ngram_set(t, width) for i, t in rows}
    links = []
    for (a, x), (b, y) in combinations(sets.items(), 2):
        if x and y and len(x & y) * 100 >= percent * len(x | y):
            links.append((a, b))
    group = groups_of_links(sets, links)
    return {i: (len(s), group[i]) for i, s in sets.items()}


def benchmark_hits(text, items, window=13):
    """Words, hit words and items of one text, by comparing every window with every position."""
    def words_of(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))

    words, hit, names = words_of(text), set(), set()
    at = {}
    for i, w in enumerate(words):
        at.setdefault(w, []).append(i)
    for item, passage in items:
        of = words_of(passage)
        size = min(window, len(of))
        for s in range(len(of) - size + 1 if size else 0):
            for i in at.get(of[s], ()):
                if words[i : i + size] == of[s : s + size]:
                    hit.update(range(i, i + size))
                    names.add(str(item))
    return len(words), len(hit), sorted(names)


def _luhn(digits):
    worth = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(w - 9 * (w > 9) for w in worth) % 10 == 0


def protected_values(text):
    """[(kind, start, end)] by the plain patterns, kind by kind."""
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(re.sub("[^0-9]", "", v)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (p, ok) in patterns.items() for m in re.finditer(p, text or "") if ok(m[0])]
