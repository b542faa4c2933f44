"""Source departures against direct sums over all terms, on the test tables and on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from posrisk.llm.source_terms import audit_sources, source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain(rows):
    """All result rows for (text, lang, source)."""
    docs, uses, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        docs[lang].update(set(terms))
        uses[lang, source].update(terms)
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        whole = shares(sum((uses[lang, s] for s in sources), Counter()))
        by_source = {s: shares(uses[lang, s]) for s in sources}
        departure = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            p = by_source[s]
            pairs = [(x, sum(departure(p[t], by_source[x][t]) for t in kept)) for x in sources if x != s]
            terms = [(t, departure(p[t], whole[t])) for t in kept if uses[lang, s][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 200)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(found[:most], 1)}
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_same_as_direct_sums(spark, data_root, name):
    docs = spark.read.parquet(f"{data_root}/{name}/documents.parquet")
    got = source_divergence(spark, f"{data_root}/{name}").collect()
    assert {tuple(r) for r in got} == plain([(r.text, r.lang, r.source) for r in docs.collect()])


def test_long_terms_ties_and_empty_groups(spark):
    rng = random.Random(5)
    stem = "überlanges" * 8
    terms = ["a", "A", "b", stem, stem + "x", stem + "y", stem[:30], "only" * 40, "Éa", "éa", "eightlet", "eightlets"]
    rows = [(" ".join(rng.choices(terms, k=rng.randint(0, 6))), "de", rng.choice("pqr")) for _ in range(60)]
    rows += [("12 -", "de", "none"), (None, "de", "none"), ("x1y", None, None), ("unique", "xx", "s"), ("", "xx", "t")]
    rows += [("copy copy", "fr", "one")] * 4 + [("copy", "fr", None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "text string, lang string, source string, prefix int").repartition(3)
    got = [tuple(r) for r in audit_sources(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows)
    assert audit_sources(docs.limit(0)).count() == 0
