"""Differences between the sources of a made-up corpus, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from carestar.llm.divergence import PrefixFilter, frequent_terms, source_divergence
from tests.llm.made_up import ODD, documents


def plain_divergence(rows, least, top):
    docs = [(lang or "", source or "", re.findall(rb"[A-Za-z\x80-\xff]+", (text or "").encode().lower())) for _, text, lang, source in rows]
    holders, uses = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in docs:
        holders[lang].update(set(terms))
        uses[lang, source].update(terms)
    kept = {lang: [t for t, n in c.items() if n >= least] for lang, c in holders.items()}
    chances = {}
    for lang, terms in kept.items():
        own = {s: c for (l, s), c in uses.items() if l == lang}
        for source, counts in [*own.items(), (None, sum(own.values(), Counter()))]:
            total = sum(counts[t] for t in terms)
            chances[lang, source] = {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(terms)) for t in terms}
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    out = []
    for lang, source in uses:
        own, usual = chances[lang, source], chances[lang, None]
        pairs = [(-sum(apart(own[t], chances[lang, s][t]) for t in own), s) for l, s in uses if l == lang and s != source]
        terms = [(-apart(p, usual[t]), t.decode()) for t, p in own.items() if uses[lang, source][t] and p > usual[t]]
        order = lambda x: (x[0], x[1].encode())
        out += [(lang, source, "pair", s, -v, i) for i, (v, s) in enumerate(sorted(pairs, key=order), 1)]
        out += [(lang, source, "term", t, -v, i) for i, (v, t) in enumerate(sorted(terms, key=order)[:top], 1)]
    return out


def made_up_rows():
    rng = random.Random(3)
    words = [w + end for w in ("the", "Tür", "été", "mill", "millwheel", "millwheels" * 4, "x", "日本語") for end in ("", "s", "ing", "Ä")]
    rows = []
    for i in range(400):
        source = rng.choice(["hot", "hot", "web", "book", "é"])
        rare = "".join(rng.choices("abcdefgh", k=12))
        text = " ".join(rng.choices(words[hash_of(source) :], k=rng.randrange(30))) + f", {rare}1{rare.upper()}"
        rows.append((i, text, rng.choice(["en", "en", "de"]), source))
    return [*rows, (500, "only here", "fr", "one"), (501, "", "fr", "two"), (502, "12 34", "fr", "three"), *ODD]


def hash_of(source: str) -> int:
    return len(source) * 3


def test_equals_the_plain_version(spark):
    rows = made_up_rows()
    got = source_divergence(documents(spark, rows), min_documents=5, top_terms=4)
    assert got.dtypes[-1] == ("rank", "int")
    assert sorted(map(tuple, got.collect())) == sorted(plain_divergence(rows, 5, 4))


def test_prefixes_lead_to_all_frequent_terms_and_no_others(spark):
    long = "a" * 5000
    rows = [(i, f"{long} {long}b abcd abcde abc{i} ABCD", "en", None) for i in range(3)] + [(9, f"{long}b abcd", "en", None)]
    docs = documents(spark, rows).select("text", "lang")
    assert {(r.lang, r.term.decode()) for r in frequent_terms(docs, 4).collect()} == {("en", "abcd"), ("en", f"{long}b")}
    assert frequent_terms(docs.limit(0)).count() == source_divergence(documents(spark, [])).count() == 0


def test_filter_passes_every_member(spark):
    members = [("en", f"word{i}".encode()) for i in range(2000)]
    known = PrefixFilter(spark.createDataFrame(members, "lang string, term binary"))
    assert all(known.may_hold(*m) for m in members)
    assert sum(known.may_hold("de", m[1]) for m in members) < 5
