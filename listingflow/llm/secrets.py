"""Secrets in documents: passwords, tokens and keys that were pasted into text.

Three plain patterns find keyed values, cloud access keys and long hex runs.
On top of them, assignments in source code and configuration (`name = "x"`,
`name: x`, `"name": "x"`, joined literals, names that stand for earlier
literals) are read as pairs of a name and its literals. A literal counts when
the name it ends up under is a sensitive one and the literal looks generated,
so `seed = "k3J9..."; db_password = seed` points at the first line.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.rows import pack, unpack
from listingflow.sources.tables import read_table

KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_KEYED = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Parts of a name that tell of a secret, with how strongly they do.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.9,
             "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "auth": 0.6, "bearer": 0.7, "private": 0.5,
             "key": 0.6, "access": 0.4}
#: A literal is reported when its name's weight times its strength reaches this.
LEAST_SCORE = 0.5
# Names may have signs or digits between the letters of a part, as in pass_word.
_HINTS = re.compile("|".join(r"[0-9_$.-]*".join(part) for part in SENSITIVE))
_TERM = r"""(?:"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|[A-Za-z0-9_$][A-Za-z0-9_$./+=-]*)"""
_STATEMENT = re.compile(
    r"""(?<![\w.$-])["']?(?P<name>[A-Za-z_$][\w$.-]*+)["']?[ \t]*(?::=|=>|=(?!=)|:(?![:/]))[ \t]*"""
    rf"""(?P<value>{_TERM}(?:[ \t]*\+[ \t]*{_TERM})*)""", re.ASCII)
_ONE_TERM = re.compile(_TERM, re.ASCII)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the three plain patterns, each kind matched from
    the left without overlaps."""
    found = [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    lower = text.lower()
    if any(k in lower for k in _KEYED):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    return found


def sensitivity(name: str) -> float:
    """How strongly a variable's or setting's name tells of a secret, 0 to 1."""
    parts = [p.lower() for p in _NAME_PART.findall(name)]
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in {*parts, *map("".join, zip(parts, parts[1:]))}))


def strength(letters: Counter[str]) -> float:
    """How much a literal looks generated rather than written, 0 to 1, by how
    often it has each character: its bits of entropy against those of 12
    random letters and digits, halved without a digit, and nothing for less
    than 8 characters or with spaces."""
    n = sum(letters.values())
    if n < 8 or any(map(str.isspace, letters)):
        return 0.0
    bits = -sum(c * math.log2(c / n) for c in letters.values())
    return min(1.0, bits / 36) * (1.0 if any(map(str.isdecimal, letters)) else 0.5)


@dataclass(eq=False)
class Assigned:
    """What a name stands for: how often each character is in it, the places
    of its own literals, and the earlier assignments that it joins."""

    letters: Counter[str] = field(default_factory=Counter)
    places: list[tuple[int, int]] = field(default_factory=list)
    earlier: list[Assigned] = field(default_factory=list)

    def add(self, letters: Counter[str]) -> None:
        """Join a literal. Names that double themselves over and over reach
        any length; past 1e200 characters only the proportions are kept."""
        for c, times in letters.items():
            self.letters[c] += times
        if sum(self.letters.values()) > 1e200:
            self.letters = Counter({c: times * 1e-100 for c, times in self.letters.items()})


def assigned_literals(text: str) -> Iterator[tuple[str, Assigned]]:
    """(name, what it stands for) of every assignment in `text`; names
    assigned earlier refer to what they stood for."""
    known: dict[str, Assigned] = {}
    for m in _STATEMENT.finditer(text):
        value = Assigned()
        for term in _ONE_TERM.finditer(text, m.start("value"), m.end("value")):
            word, quoted = term[0], term[0][0] in "\"'"
            if not quoted and word in known:
                value.add(known[word].letters)
                value.earlier.append(known[word])
            else:
                value.add(Counter(word[1:-1] if quoted else word))
                value.places.append((term.start() + quoted, term.end() - quoted))
        known[m["name"]] = value
        yield m["name"], value


def literal_places(values: list[Assigned]) -> set[tuple[int, int]]:
    """The places of all literals that `values` are joined from."""
    left, seen, places = list(values), set(), set()
    while left:
        value = left.pop()
        if value not in seen:
            seen.add(value)
            places.update(value.places)
            left += value.earlier
    return places


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """Every secret in `text` as (start, end, kind), by start and then kind;
    code points, end exclusive."""
    found = plain_spans(text)
    if _HINTS.search(text.lower()):
        secret = [value for name, value in assigned_literals(text)
                  if (weight := sensitivity(name)) and weight * strength(value.letters) >= LEAST_SCORE]
        found += [(start, end, "literal") for start, end in literal_places(secret)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


REPORT = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def _report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            spans = secret_spans(text or "")
            plain = ",".join(f"{k}:{a}:{b}" for a, b, k in spans if k != "literal")
            count = Counter(k for _, _, k in spans)
            rows.append((count["assign"], count["access"], count["hex"], hashlib.sha256(plain.encode()).hexdigest(),
                         ",".join(f"{k}:{a}:{b}" for a, b, k in spans)))
        yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """`docs` (text, ...) with `n_assign`, `n_access` and `n_hex`, the matches
    of each plain pattern, `base_sha256` over them, and `spans`, all findings
    as `kind:start:end`. Null and empty texts have none. Texts are read whole,
    at any length; rows that repeat are reported alike."""
    rows = pack(docs, found=F.pandas_udf(_report, REPORT)("text"))
    return unpack(rows, docs.columns, **{c: F.col("found").getField(c) for c in
                                         ("n_assign", "n_access", "n_hex", "base_sha256", "spans")})


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """The secrets in every document."""
    return find_secrets(read_table(spark, base, "documents").select("doc_id", "text")).drop("text")
