"""Operators over documents, against plain versions and with odd rows. All texts and secrets are made up."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash

from carestar.llm.grams import hashed_stems
from carestar.llm.language import detect_languages, held_out, learn_languages
from carestar.llm.mixing import mixed_documents, mixing_plan
from carestar.llm.piece_codec import encode_digests, encode_documents
from carestar.llm.quality import fit_on_ratings, grade_documents
from carestar.llm.secret_scan import ASSIGN, linked_parts, redact_secrets, scan_secrets
from carestar.llm.simhash import simhash_groups
from tests.llm.made_up import ODD, SCHEMA, documents, sentences

# Credentials that no service ever issued.
SECRETS = [
    (1, 'config password = "Sommer-2031/abc=" and api-key: short', "en", "web"),
    (2, "AKIA" + "Z9" * 8 + " then " + "0a1b" * 5 + "ABC, AKIASHORT", "en", "web"),
    (3, "é😀 TOKEN:'abcdefghijklmnop' secret=abcdefghijkl", "en", "web"),
    (4, "user=carol password=hunter2 at https://files.example.org:8080/x", "en", "web"),
    (5, "password=hunter2 with nothing near it", "en", "web"),
]


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Each source's words in the mix: by weights 1, 2, 3 in turn, and three times its size at most."""
    weight = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full: dict[str | None, float] = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        shared = sum(w for s, w in weight.items() if s not in full)
        parts = {s: left * w / shared for s, w in weight.items() if s not in full}
        over = {s: 3.0 * sizes[s] for s, part in parts.items() if part > 3 * sizes[s]}
        if not over:
            return full | parts
        full |= over


def base_spans(text: str) -> list[tuple[int, int, str]]:
    assign = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    found = [(*m.span(), 0) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 12]
    found += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(s, e, ("assign", "access", "hex")[k]) for s, e, k in sorted(found, key=lambda x: (x[0], x[2]))]


def test_long_lists_of_credentials_are_scanned_in_one_go():
    # Made-up accounts with weak passwords and strong ones, which a pairwise comparison would take minutes for.
    text = "".join(f"login: user{n} password=abc{n % 10} secret=abcdefgh{n:08d}\n" for n in range(20_000))
    base = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    kinds = Counter(kind for _, _, kind in linked_parts(text, base))
    assert len(base) == 20_000 and kinds == {"secret": 20_000, "account": 20_000}
    # A bare token within a strong span is no part of its own.
    token = "Ab1" * 13 + "C"
    inner = f"login: someone secret={token}"
    assert [k for _, _, k in linked_parts(inner, [(15, len(inner), "assign")])] == ["account"]


def test_secrets_are_found_and_masked(spark):
    docs = documents(spark, SECRETS + ODD)
    found = scan_secrets(docs).collect()
    texts = [t or "" for _, t, _, _ in SECRETS + ODD]
    assert len(found) == len(texts)
    by_digest = Counter(r.base_sha256 for r in found)
    spans = [",".join(f"{k}:{s}:{e}" for s, e, k in base_spans(t)) for t in texts]
    assert by_digest == Counter(hashlib.sha256(s.encode()).hexdigest() for s in spans)
    of = {r.doc_id: r for r in found}
    assert (of[1].n_assign, of[2].n_access, of[2].n_hex, of[3].n_assign) == (1, 1, 1, 2)
    # A weak password counts beside the account that it opens, and not alone.
    assert {s.split(":")[0] for s in of[4].spans.split(",")} == {"account", "secret", "endpoint"}
    assert of[5].spans == ""
    masked = {r.doc_id: r for r in redact_secrets(docs).collect()}
    assert "hunter2" not in masked[4].text and masked[5].text == SECRETS[4][1] and masked[900].text is None
    assert masked[4].n_chars == len(masked[4].text)


def plain_fingerprint(text: str, shingle: int = 3) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_plain_comparison(spark):
    words = [f"w{n}" for n in range(50)]
    rows = [(i, sentences(i // 4, words, 300) + (f" Extra{i}" if i % 4 else ""), "en", "web") for i in range(60)]
    rows += [(n, t, lang, s) for n, t, lang, s in ODD if n is not None]
    prints = [(i, plain_fingerprint(t or "")) for i, t, _, _ in rows]
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 3 and group[b] < group[a]:
                    group[a], changed = group[b], True
    found = simhash_groups(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == Counter((i, f"{x:016x}", group[i]) for i, x in prints)
    assert len({r.component_id for r in found}) < len(rows) - 20


def test_mix_reaches_targets_and_repeats_documents(spark):
    rows = [(1000 + n, sentences(n, ["a", "bb", "c"], 20 + n % 30), "en", "large" if n % 10 else ("tiny" if n % 100 else None)) for n in range(2000)]
    docs = documents(spark, rows + ODD)
    plan = mixing_plan(docs).collect()
    assert len(plan) == len(rows) + len(ODD)
    by_size, taken, target = defaultdict(int), defaultdict(int), {}
    source = {i: s for i, _, _, s in rows + ODD}
    for r in plan:
        by_size[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.taken <= 3 * r["size"]
    total = sum(by_size.values())
    assert sum(target.values()) == pytest.approx(total)
    assert target == pytest.approx(plain_targets(by_size))
    for name, wanted in target.items():
        assert wanted <= 3 * by_size[name] + 1e-6
        assert abs(taken[name] - wanted) <= max(0.02 * wanted, 3 * 50), name
    assert sorted(map(tuple, plan), key=str) == sorted(map(tuple, mixing_plan(docs).collect()), key=str)
    mix = mixed_documents(docs)
    assert mix.columns == docs.columns
    copies = Counter(r.doc_id for r in mix.collect())
    assert {r.doc_id for r in plan if r.taken} == {i for i in copies if any(r["size"] for r in plan if r.doc_id == i)}


def test_pieces_match_library_and_round_trip(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = [(1, "Hello  world,\n\nça va? 漢字 12345 <s> ▁x", "en", "web"), (2, " leading and trailing ", "en", "web")]
    rows += [(3, "ab" * 3000, "en", "web"), *ODD]
    docs = documents(spark, rows)
    coded = encode_documents(docs, model).collect()
    wanted = [library.encode(t or "") for _, t, _, _ in rows]
    assert Counter(tuple(r.ids or ()) for r in coded) == Counter(map(tuple, wanted))
    assert Counter(r.decoded for r in coded) == Counter(library.decode(ids) if ids else "" for ids in wanted)
    digests = Counter((r.n_tokens, r.ids_sha256) for r in encode_digests(docs, model).collect())
    assert digests == Counter((len(i), hashlib.sha256(",".join(map(str, i)).encode()).hexdigest()) for i in wanted)


def test_quality_grades_follow_ratings(spark):
    kinds = [["buy", "cheap", "click", "now"], ["vile", "nasty", "click", "argue"], ["theorem", "lemma", "argue", "proof"]]
    rows = [(n, sentences(n, kinds[n % 3], 40), "en", "web") for n in range(600)]
    docs = documents(spark, rows + ODD)
    ratings = spark.createDataFrame([(n, n % 3) for n in range(0, 400)] + [(None, 1), (5, None)], "doc_id long, grade int")
    graded = grade_documents(docs, fit_on_ratings(docs, ratings)).collect()
    assert len(graded) == len(rows) + len(ODD)
    held = [r for r in graded if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert np.mean([round(r.expected_grade) == r.doc_id % 3 for r in held]) > 0.95
    assert np.mean([r.kept == (r.doc_id % 3 == 2) for r in held]) > 0.95


def test_languages_of_held_out_documents(spark):
    words = {"en": ["the", "house", "through", "with"], "fr": ["été", "maison", "dans", "que"], "de": ["über", "straße", "und", "nicht"]}
    rows = [(n, sentences(n, words[lang], 30), lang, "web") for n in range(600) for lang in [("en", "fr", "de")[n % 3]]]
    docs = documents(spark, rows + ODD)
    found = detect_languages(docs, learn_languages(docs.where(~held_out()))).collect()
    kept_out = {r.doc_id for r in docs.where(held_out()).collect()}
    assert 150 < len(kept_out) < 250 and len(found) == len(rows) + len(ODD)
    assert np.mean([r.lang_pred == ("en", "fr", "de")[r.doc_id % 3] for r in found if r.doc_id in kept_out and r.doc_id < 600]) > 0.98
    of = {r.doc_id: r.lang_pred for r in found}
    assert of[900] == of[901] == of[902] == "und" != of[903]
    assert all(0 <= r.score <= 1 for r in found)


def test_rare_languages_are_learned_from_large_tables(spark):
    words = {"en": ["the", "house", "through", "with"], "fr": ["été", "maison", "dans", "que"]}
    rows = [(n, sentences(n, words[lang], 30), lang, "web") for n in range(3000) for lang in ["fr" if n % 1000 == 7 else "en"]]
    docs = documents(spark, rows)
    found = detect_languages(docs, learn_languages(docs, sample_rows=100)).collect()
    assert {r.doc_id for r in found if r.lang_pred == "fr"} == {7, 1007, 2007}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    ratings = spark.createDataFrame([], "doc_id long, grade int")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    results = [scan_secrets(docs), redact_secrets(docs), simhash_groups(docs), mixing_plan(docs), mixed_documents(docs)]
    results += [encode_documents(docs, model), grade_documents(docs, fit_on_ratings(docs, ratings))]
    results += [detect_languages(docs, learn_languages(docs))]
    assert [r.count() for r in results] == [0] * len(results)


def test_stems_are_the_first_letters_of_words():
    texts = ["Stemming is. stem", "", "...", "a stems", "\u00fc. Stem,STEMMED is"]
    stems, offsets = hashed_stems(pa.array(texts), 4, 18)
    assert list(np.diff(offsets)) == [3, 0, 0, 2, 4]
    assert len(set(stems[[0, 2, 4, 6, 7]])) == 1 and stems[1] == stems[8] and len(set(stems)) == 4


def test_one_word_decides_about_a_long_text(spark):
    # Made-up insults, one to a text, in sentences that say nothing else about it.
    words = ["tree", "river", "cloud", "stone", "field", "walk", "under", "green", "sings", "early"]
    rude = [n % 3 == 0 for n in range(600)]
    last = [f" you {'grumblehead' if r else 'neighbour'}" for r in rude]
    rows = [(n, sentences(n, words, 400) + last[n], "en", "web") for n in range(600)]
    docs = documents(spark, rows)
    ratings = spark.createDataFrame([(n, 1 if rude[n] else 2) for n in range(400)], "doc_id long, grade int")
    kept = {r.doc_id for r in grade_documents(docs, fit_on_ratings(docs, ratings)).collect() if r.kept}
    assert kept == {n for n in range(600) if not rude[n]}
