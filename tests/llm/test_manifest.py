"""The manifest of a corpus against trees built in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from carestar.llm.manifest import manifest_job
from tests.llm.made_up import ODD, documents


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a list of hashes, and each one's path: what is around it in its run, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for path, place in zip(paths, at):
            run = runs[place // 16]
            path.append(("".join(run[: place % 16]), "".join(run[place % 16 + 1 :])))
        nodes, at = [sha(*run) for run in runs], [place // 16 for place in at]
    return nodes[0], paths


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    sources: dict = {}
    for i, text, lang, source, count in rows:
        sources.setdefault(source, []).append((i, text, lang, count))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    grown = []
    for source in order:
        leaf = lambda r, text: sha(*map(field, (r[0], source, r[2], r[3], text)))
        found = sorted(((r, leaf(r, r[1])) for r in sources[source]), key=lambda x: (x[0][0] is None, x[0][0] or 0, x[1]))
        top, paths = tree([h for _, h in found])
        lower = [leaf(r, r[1] and "".join(c.lower() if c.isascii() else c for c in r[1])) for r, _ in found]
        grown.append((top, [(r[0], h, low, path) for (r, h), low, path in zip(found, lower, paths)]))
    root, above = tree([top for top, _ in grown]) if grown else ("", [])
    out = []
    for (top, found), higher in zip(grown, above):
        for i, leaf, lower, path in found:
            reached = lower if i is not None and zlib.crc32(str(i).encode()) % 5 == 0 else leaf
            for before, after in path + higher:
                reached = sha(before, reached, after)
            out.append((i, leaf, top, root, sha(*[b + a for b, a in path + higher]), reached, reached == root))
    return out


@pytest.mark.parametrize(
    "rows",
    [
        [(1, "Alone", "en", "web")],
        [],
        # One, 16, 17 and 600 documents in a source, and more sources than one run holds.
        [(1, "One", "en", "a"), *[(i, f"T{i}", "en", "b") for i in range(2, 18)], *[(i, f"T{i}", None, "é") for i in range(18, 35)]]
        + [(i, f"Long {i}", "de", "hot") for i in range(40, 640)]
        + [(i, "x", "en", f"s{i}") for i in range(700, 730)]
        + ODD,
    ],
)
def test_manifest_equals_the_plain_one(spark, tmp_path, rows):
    docs = documents(spark, rows)
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in manifest_job(spark, str(tmp_path)).collect()]
    expected = plain_manifest([(i, t, lang, source, len(t or "")) for i, t, lang, source in rows])
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert len(rows) < 2 or {r[-1] for r in got} == {True, False}
