"""Benchmark leaks against a search of every window of small texts."""

import random
from collections import Counter

from posrisk.llm.decontamination import drop_leaks, find_leaks


def bag(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def best(text, item):
    """Highest similarity of any window as long as the item."""
    t, i = (text or "").lower().split(), item.lower().split()
    if len(i) < 5 or len(t) < 5:
        return 0
    windows = [t[s : s + len(i)] for s in range(max(len(t) - len(i), 0) + 1)]
    return max(sum((bag(w) & bag(i)).values()) / sum((bag(w) | bag(i)).values()) for w in windows)


def test_same_as_every_window(spark):
    rng = random.Random(2)
    prose = lambda n: [rng.choice("of the and to été in on is".split()) + str(rng.randint(0, 40)) for _ in range(n)]
    items = [prose(rng.randint(15, 60)) for _ in range(8)] + [prose(3), ["same"] * 20]
    texts = [None, "", "one", "same " * 90, " ".join(items[0])]
    for _ in range(60):
        part = list(rng.choice(items))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 8])):
            part[rng.randrange(len(part))] = "other"
        texts.append(" ".join(prose(rng.randint(0, 90)) + part + prose(rng.randint(0, 90))))
    for item in items[:8]:
        half = len(item) // 2
        texts.append(" ".join(prose(30) + item[half:] + item[:half] + prose(30)))
        texts.append(" ".join(item[half:] + item[:half]))
    texts += [texts[7], texts[7]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, text_key string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(docs, bench).collect()}
    want = {(d, i): best(t, " ".join(b)) for d, t in enumerate(texts) for i, b in enumerate(items)}
    assert set(found) == {k for k, s in want.items() if s >= 0.8}
    assert all(s <= want[k] + 1e-9 for k, s in found.items())
    clean = {d for d in range(len(texts)) if all(want[d, i] < 0.8 for i in range(len(items)))}
    assert {r.doc_id for r in drop_leaks(docs, bench).collect()} == clean
    assert find_leaks(docs.limit(0), bench).count() == 0 and drop_leaks(docs, bench.limit(0)).count() == len(texts)
