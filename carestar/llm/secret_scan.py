"""Finding credentials in texts, alone or as parts that only mean something together.

Three kinds of span stand on their own: a value assigned to a credential name (``assign``), a cloud
access key id (``access``) and a long run of hexadecimal digits (``hex``). Weaker parts are common
in harmless text: a short password, a bare 40-character token, an account name, an address. They are
reported only if complementary parts meet: the parts are joined by interval, each identifier opening
a scope around itself. A weak secret counts if an identifier's scope holds it; an endpoint or account
name counts if such a secret is in reach as well.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.batches import map_texts

NAMES = "password|passwd|secret|token|api_?key"
ASSIGN = re.compile(rf"({NAMES})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
ACCOUNT = re.compile(
    r"\b(?:user(?:name)?|login|account|client_?id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._-]{3,}", re.IGNORECASE | re.ASCII
)
TOKEN = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])")
ENDPOINT = re.compile(r"\b(?:[a-z][a-z0-9+]*://[^\s\"'<>]+|[a-z0-9-]+(?:\.[a-z0-9-]+)+:[0-9]{2,5}\b)", re.ASCII)

# Cheap tests over whole Arrow batches; only texts that pass one are searched for spans.
MAY_ASSIGN = rf"(?i)({NAMES})[\"']? *[:=]"
MAY_ACCESS = "AKIA[A-Z0-9]{14}"
MAY_HEX = "[0-9a-f]{16}"
MAY_ACCOUNT = r"(?i)(user|username|login|account|client_?id)[\"']? *[:=]"

MIN_ASSIGNED, MIN_ACCESS = 12, 18
# Characters on either side of an identifier that its scope covers.
SCOPE = 200
KINDS = ("assign", "access", "hex", "secret", "account", "endpoint")


def _mixed(value: str) -> bool:
    """Whether a bare token has lower-case and upper-case letters and digits, as random keys do."""
    return any(c.islower() for c in value) and any(c.isupper() for c in value) and any(c.isdigit() for c in value)


def _near(points: np.ndarray, others: np.ndarray, reach: int) -> np.ndarray:
    """For each point, whether any of the sorted ``others`` lies within ``reach``."""
    return np.searchsorted(others, points + reach, "right") > np.searchsorted(others, points - reach, "left")


def linked_parts(text: str, base: list[tuple[int, int, str]], reach: int = SCOPE) -> list[tuple[int, int, str]]:
    """Weak parts of ``text`` that complementary parts in one scope turn into credentials."""
    accounts = [(*m.span(), "account") for m in ACCOUNT.finditer(text)]
    identifiers = np.array(sorted(s for s, _, _ in [*accounts, *(b for b in base if b[2] == "access")]), dtype=np.int64)
    if not len(identifiers):
        return []
    weak = [(*m.span(), "secret") for m in ASSIGN.finditer(text) if 4 <= len(m[2]) < MIN_ASSIGNED]
    weak += [(*m.span(), "secret") for m in TOKEN.finditer(text) if _mixed(m[0])]
    strong = [b for b in base if b[2] == "assign"]
    # Strong spans ascend without overlap: only the first that ends behind a weak one's start can meet it.
    starts, ends = (np.array([b[i] for b in strong] + [len(text) + 1], dtype=np.int64) for i in (0, 1))
    behind = np.searchsorted(ends, np.array([s for s, _, _ in weak], dtype=np.int64), "right")
    weak = [w for w, start in zip(weak, starts[behind], strict=True) if start >= w[1]]
    at = np.array([s for s, _, _ in weak], dtype=np.int64)
    weak = [w for w, held in zip(weak, _near(at, identifiers, reach), strict=True) if held]
    secrets = np.array(sorted(s for s, _, _ in [*weak, *strong]), dtype=np.int64)
    if not len(secrets):
        return []
    others = accounts + [(*m.span(), "endpoint") for m in ENDPOINT.finditer(text)]
    at = np.array([s for s, _, _ in others], dtype=np.int64)
    held = _near(at, secrets, reach) & _near(at, identifiers, reach)
    return weak + [o for o, near in zip(others, held, strict=True) if near]


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{s}:{e}" for s, e, kind in sorted(spans, key=lambda x: (x[0], KINDS.index(x[2]), x[1])))


def _spans(texts: pa.Array) -> tuple[list[list], list[list]]:
    may = {k: pc.match_substring_regex(texts, p).to_numpy(zero_copy_only=False) for k, p in (
        ("assign", MAY_ASSIGN), ("access", MAY_ACCESS), ("hex", MAY_HEX), ("account", MAY_ACCOUNT))}
    found, linked = [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
    for i in np.flatnonzero(np.logical_or.reduce(list(may.values()))):
        text = texts[i].as_py()
        if may["assign"][i]:
            found[i] += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
        if may["access"][i]:
            found[i] += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
        if may["hex"][i]:
            found[i] += [(*m.span(), "hex") for m in HEX.finditer(text)]
        if may["access"][i] or may["account"][i]:
            linked[i] = linked_parts(text, found[i])
    return found, linked


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The credentials in each text: one row per row of ``docs``, no shuffle.

    Returns the id, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (over the spans that stand
    on their own) and ``spans`` (all spans as kind:start:end, in code points, end exclusive). A null
    or empty text has no spans; repeated rows are each reported.
    """

    def scan(texts: pa.Array) -> dict[str, list]:
        found, linked = _spans(texts)
        out = {f"n_{k}": [sum(kind == k for _, _, kind in spans) for spans in found] for k in KINDS[:3]}
        out["base_sha256"] = [hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in found]
        out["spans"] = [_joined(a + b) for a, b in zip(found, linked, strict=True)]
        return out

    fields = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(docs, scan, fields, id_col, text_col)


def _masked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with each run of overlapping spans replaced by one mark."""
    out, end = [], 0
    for s, e, _ in sorted(spans):
        if s >= end:
            out += [text[end:s], "[SECRET]"]
        end = max(end, e)
    return "".join([*out, text[end:]])


def redact_secrets(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with every found span masked in its text; all rows and columns stay.

    ``length_col`` is set to the new length if the table has it. Null texts stay null.
    """

    @F.pandas_udf("string")
    def masked(texts):
        found, linked = _spans(pa.array(texts.fillna(""), type=pa.string()))
        return pd.Series([_masked(t, a + b) if a or b else t for t, a, b in zip(texts, found, linked, strict=True)], dtype=object)

    out = docs.withColumn(text_col, masked(F.col(text_col)))
    if length_col in docs.columns:
        out = out.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
    return out


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every text of ``documents`` under ``folder``."""
    return scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
