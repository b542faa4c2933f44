"""Licence scans against a plain search over every window of words."""

import math
import random
import re

from posrisk.llm.licenses import CONTAINMENT, PHRASES, SPARE_WORDS, TEMPLATES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(text):
    w = WORD.findall(lowered(text))
    places, base = [], set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(w)) if w[i : i + len(p)] == p]
        places += at
        base |= {label} if at else set()
    labels, score = set(base), 1.0 if places else 0.0
    for name, template in TEMPLATES.items():
        t = WORD.findall(lowered(template))
        width, t = len(t) + SPARE_WORDS, set(t)
        for i in range(len(w)):
            held = set(w[i : i + width])
            if len(t & held) >= math.ceil(CONTAINMENT * len(t) - 1e-9):
                labels.add(name)
                score = max(score, len(t & held) / len(t))
    return (
        len(w), len(places), min(places, default=None), max(places, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels)), score,
    )


def test_same_as_plain_search(spark):
    rng = random.Random(4)
    filler = "the of version license and under in été 3 Ünder work".split()
    texts = [None, "", "cc by", "CC-BY cc.by", "all rights", "reserved", "all rights reserved", "all\nrights\nreserved"]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(0, 5)):
            t = rng.choice([*TEMPLATES.values(), *PHRASES]).split()
            parts.append(" ".join(x for x in t if rng.random() > 0.07))
            parts.append(" ".join(rng.choices(filler, k=rng.randint(0, 12))))
        texts.append(rng.choice(["\n", " "]).join(parts))
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = scan_licenses(docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == [expected(t) for t in texts]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_wrapped_statements_count_and_scattered_words_do_not(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided"
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy"
    scattered = (" far apart" * 10).join(["Released", " under", " the", " MIT", " License"])
    texts = [bsd, mpl, scattered, "Released under the terms of the\nMIT License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in scan_licenses(docs).orderBy("doc_id").collect()] == ["bsd", "mpl-2.0", "", "mit"]
