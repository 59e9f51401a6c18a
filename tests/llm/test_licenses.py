"""License scan against plain loops over all windows and notices."""

from __future__ import annotations

import random
import re

import pytest

from crmworks.llm import licenses


def _tokens(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", lowered)


def _scan(text, threshold=0.9):
    words = _tokens(text)
    places, base, found, best = [], set(), set(), 0.0
    for phrase, label in licenses.PHRASES:
        parts = phrase.split()
        here = [i for i in range(len(words)) if words[i:i + len(parts)] == parts]
        places += here
        base |= {label} if here else set()
    for notice, label in licenses.NOTICES:
        want, width = set(_tokens(notice)), int(len(_tokens(notice)) / threshold + 1e-9)
        if len(want & set(words)) < threshold * len(want):
            continue
        share = max(len(want & set(words[i:i + width])) / len(want) for i in range(len(words)))
        if share >= threshold:
            found.add(label)
            best = max(best, share)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | found)), pytest.approx(1.0 if base else best))


def test_scan_matches_plain_loops(spark):
    rng = random.Random(4)
    vocabulary = sorted({w for text, _ in licenses.NOTICES for w in text.split()} | {"mit", "LICENSE", "word", "été", "Apache"})
    texts = [None, "", "MIT License", "the mit-license: MIT LICENSE", "general public\nlicense", "mit licenses", "K license",
             "word " * 30_000 + "apache license", "License mit", "mit license mit license"]
    texts += ["intro words\n" + text + " or so\nend" for text, _ in licenses.NOTICES]
    texts += ["\n".join(" ".join(rng.choices(vocabulary, k=rng.randrange(0, 60))) for _ in range(4)) for _ in range(120)]
    for text, _ in licenses.NOTICES * 12:  # notices with a word or two left out, added or moved to the next line
        words = text.split()
        for _ in range(rng.randrange(3)):
            words.insert(rng.randrange(len(words)), rng.choice(["\n * ", "\n", "word", "NC"]))
        if rng.random() < 0.4:
            words.pop(rng.randrange(len(words)))
        texts.append(" ".join(rng.choices(vocabulary, k=rng.randrange(9)) + words + rng.choices(vocabulary, k=rng.randrange(9))))
    texts += ["Licensed under CC BY-NC 4.0."] * 50
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = {r.doc_id: tuple(r)[1:] for r in licenses.scan_licenses(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i] == _scan(text), text and text[:200]
    assert licenses.scan_licenses(docs.limit(0)).collect() == []


def test_wrapped_notices_and_related_licenses(spark):
    cases = [
        ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that", "bsd"),
        ("# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated", "mit"),
        ("Licensed under CC BY 4.0.", "cc-by"), ("Licensed under CC BY-NC 4.0.", "cc-by-nc"), ("Licensed under CC\nBY-SA 4.0.", "cc-by-sa"),
        ("Licensed under CC BY-NC 4.0.\nPhotos: licensed under CC BY 4.0.", "cc-by,cc-by-nc")]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(cases))] == [labels for _, labels in cases]
