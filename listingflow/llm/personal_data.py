"""Personal data in documents: e-mail and IP addresses, card and phone numbers.

Plain patterns find the usual spellings. A linear-chain conditional random
field over the shapes of words finds others, such as `ann dot lee at mail dot
example dot org` or a phone number without its country code. It is trained on
the small table `LABELLED` below and decoded by Viterbi, many lines at once.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.rows import pack, unpack
from listingflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

#: Lines invented for training; braces hold a kind and a span of it.
LABELLED = """
write to {email ann dot lee at mail dot example dot org} about the flat
reach me: {email b.stone [at] example [dot] com} any time
mail {email tom at example dot net} or call the desk
contact {email info (at) shop (dot) example (dot) com} for details.
her address is {email eva_22 @ example.org}, he said
ask {email joe.doe at mail7 dot example dot com} and wait
you can send it to {email k dot weber at example dot de}.
write to {email ann at example.org} about the keys
mail {email joe.doe at mail.example.com} or come by
send it to {email eva_b at example.net} today
contact {email info at shop.example.com} for details.
her address is {email tom at example.de}, he said
you can reach me under {email k.lee at example.net} all day
call {phone (212) 555-0147} after six
phone {phone 212-555-0182} or come by
tel. {phone 030 555 01 22} in the morning
my number is {phone 555-867-5309}, ask for Sam
fax: {phone (020) 7946 0123} office
ring {phone 0171 555 0199} today
the call came from {phone 415.555.0133} at night
reach us on {phone +44 20 7946 0958} now
card {card 4111 1111 1111 1111} was charged
paid with {card 5500-0000-0000-0004} in May
number {card 4012888888881881} on file
the card {card 3714 496353 98431} has expired
host {ip 10 . 0 . 0 . 12} did not answer
server at {ip 192.168.0.14} went down
from {ip 172.16.254.1:8080} to the gate
login by {ip 203.0.113.9}, twice
Licensed under CC BY-NC 4.0.
Licensed under the Apache License, Version 2.0.
Copyright (c) 2019-2024 the authors
token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" is set
sold 1,250 units in 1998 and 2,400 in 1999
open from 10:30 to 18:00 on 2024-05-01
see pages 12-15 and figure 3.2 of part 2
it costs $1,299.99 or 3 x 450 EUR
room 214 on floor 2 has 3 beds
about 45% of 1200 people said so
order 88213 shipped on 12/05/2023 at noon
add 2 cups, 3 eggs and 250 g of flour
the dot at the end of the line is red
one dot and then another dot at noon
a dot com company at the market
just a dot or another dot and no more
put a dot here, a dot there, at last
version 3.11.4 came out in June 2023
ISBN 978-3-16-148410-0 is in print
section 4.2.1 covers 17 of 20 cases
we met at 9 at the gate of number 12
the first 100 of 12345678 rows
lat 52.5200 lon 13.4050 is the centre
in 2020 , 2021 and 2022 it rose
have a look at example.org for more
find the list at www.example.com or ask
we met at example.net last year
read more at news.example.org.
he works at shop.example.com and likes it
the house is listed at homes.example.org for sale
@home we say hello
follow @sam_22 for news
x = [1, 2, 3, 4, 5, 6] in code
1 2 3 4 5 6 7 8 9 10 11 12
| 12 | 15 | 18 | 2024 |
name | price | 12 | colour | weight | red | 40 kg | stock |
the long road | goes on | and on | for 300 miles | to the sea |
and so the day went on and on for 12 hours and the night came at last
key = "9b0b3c6a43eb78aa" | and | so | on | it | goes |
"""

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never starts inside a run of digits, so looking behind keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOLD = re.compile(r"[0-9@]|\bdot\b|\bat\W+\w[\w-]*\.\w", re.IGNORECASE)
#: Words before an address; `ann at example.org` is one after them, and `look at example.org` is none.
_LEADS = frozenset(("to", "mail", "email", "e-mail", "contact", "is", "ask", "me", "reach"))
_WORD = re.compile(r"\S+")
_AT = re.compile(r"\bat\b|@", re.IGNORECASE)
_NO_WORD = re.compile(r"\W")
_EDGE = ".,;:!?\"'*$&%#|"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, (done := domain.end())
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[::-2]))) % 10 == 0


def is_byte(number: str) -> bool:
    """Whether a run of digits, however long, is at most 255."""
    digits = number.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the plain patterns, by kind and then start."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(is_byte, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def word_features(word: str) -> tuple[str, ...]:
    """What the model knows of a word: its shape, with letters as a and
    digits as 9, the same with runs joined, how many digits it has, the word
    itself if it spells a sign, and whether it often leads to an address."""
    core = word.strip(_EDGE)
    shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]", "9", core))
    short = re.sub("9+", "9", shape)
    digits = sum(c in "0123456789" for c in core)
    told = core.lower().strip("()[]")
    return ("any", f"shape {shape}", f"short {short}", f"digits {min(digits, 17)}",
            f"word {told}" if told in ("at", "dot") else "plain" if short == "a" else "signs",
            *["leads"] * (told.strip(":") in _LEADS))


#: Words whose scores a task remembers, at most; longer ones than this many
#: signs are rare, and scored each time.
KNOWN_WORDS, KNOWN_SIGNS = 200_000, 40
#: Words that are decoded together, with lines filled up to the longest one. A
#: longer line is decoded by itself.
DECODED_WORDS = 100_000


@dataclass(frozen=True)
class Tagger:
    """Scores of features for each tag, at the word, the one before and the
    one after it, and of each tag after another. Tag 0 is no finding."""

    index: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray
    known: dict[str, np.ndarray] = field(default_factory=dict)

    def scores(self, words: list[str]) -> np.ndarray:
        """One row of tag scores per word of a line."""
        near = np.zeros((len(words) + 2, 3, self.moves.shape[0]))
        for i, word in enumerate(words):
            near[i + 1] = self.word_scores(word)
        return near[1:-1, 0] + near[:-2, 1] + near[2:, 2]

    def word_scores(self, word: str) -> np.ndarray:
        scores = self.known.get(word)
        if scores is None:
            scores = self.weights[[self.index[f] for f in word_features(word) if f in self.index]].sum(axis=0)
            if len(word) <= KNOWN_SIGNS:
                if len(self.known) >= KNOWN_WORDS:
                    self.known.clear()
                self.known[word] = scores
        return scores

    def tags(self, lines: list[np.ndarray]) -> list[np.ndarray]:
        """The best tags of each line, given its scores, by Viterbi over
        batches of lines of similar length."""
        order = sorted(range(len(lines)), key=lambda i: len(lines[i]))
        out: list[np.ndarray] = [np.empty(0, int)] * len(lines)
        while order:
            steps = len(lines[order[-1]])
            batch = order[-max(1, DECODED_WORDS // max(1, steps)):]
            del order[-len(batch):]
            scores = np.zeros((steps, len(batch), len(self.moves)))
            for b, i in enumerate(batch):
                scores[:len(lines[i]), b] = lines[i]
            lengths, every = np.array([len(lines[i]) for i in batch]), np.arange(len(batch))
            back = np.zeros(scores.shape, np.int8)
            best = scores[0] if steps else np.zeros((len(batch), len(self.moves)))
            last = best.copy()
            for t in range(1, steps):
                through = best[:, :, None] + self.moves
                back[t] = through.argmax(axis=1)
                best = through.max(axis=1) + scores[t]
                last[lengths > t] = best[lengths > t]
            tag = last.argmax(axis=1)
            path = np.zeros((steps, len(batch)), np.int8)
            for t in range(steps - 1, -1, -1):
                path[t] = tag
                tag = np.where(t < lengths, back[t, every, tag], tag)
            for b, i in enumerate(batch):
                out[i] = path[:lengths[b], b]
        return out


def parse_labelled(table: str = LABELLED) -> list[tuple[list[str], list[int]]]:
    """The words and tags of each line of a labelled table."""
    lines = []
    for line in table.strip().split("\n"):
        words, tags = [], []
        for kind, inside, outside in re.findall(r"\{(\w+) ([^}]*)\}|([^{]+)", line):
            for k, word in enumerate(_WORD.findall(inside or outside)):
                if outside and not k and tags and not outside[0].isspace():
                    words[-1] += word
                else:
                    words.append(word)
                    tags.append(KINDS.index(kind) + 1 if inside else 0)
        lines.append((words, tags))
    return lines


def train_tagger(lines: list[tuple[list[str], list[int]]], steps: int = 600, decay: float = 0.004) -> Tagger:
    """Fit the random field to labelled `lines` by gradient ascent on its log
    likelihood, whose slope is what was seen less what the model expects."""
    index = {f: i for i, f in enumerate(dict.fromkeys(f for words, _ in lines for w in words for f in word_features(w)))}
    n, longest, tags = len(lines), max(len(w) for w, _ in lines), len(KINDS) + 1
    has = np.zeros((longest, n, 3, len(index)))
    seen, real = np.zeros((longest, n, tags)), np.zeros((longest, n, 1))
    for b, (words, truth) in enumerate(lines):
        for t, word in enumerate(words):
            seen[t, b, truth[t]] = real[t, b] = 1
            for place, at in enumerate((t, t + 1, t - 1)):
                if 0 <= at < len(words):
                    has[at, b, place, [index[f] for f in word_features(word)]] = 1
    has = has.reshape(longest, n, -1)
    seen_moves = np.einsum("tbi,tbj->ij", seen[:-1], seen[1:])
    weights, moves = np.zeros((has.shape[2], tags)), np.zeros((tags, tags))
    speed = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(steps):
        local = np.exp(has @ weights - (has @ weights).max(axis=2, keepdims=True)) * real + (1 - real)
        step = np.exp(moves)
        ahead, behind = local.copy(), np.ones_like(local)
        for t in range(1, longest):
            ahead[t] = np.where(real[t] > 0, (ahead[t - 1] @ step) * local[t], ahead[t - 1])
            ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            behind[t] = np.where(real[t + 1] > 0, (behind[t + 1] * local[t + 1]) @ step.T, behind[t + 1])
            behind[t] /= behind[t].sum(axis=1, keepdims=True)
        each = ahead * behind
        each = each / each.sum(axis=2, keepdims=True) * real
        pairs = ahead[:-1, :, :, None] * step * (local[1:] * behind[1:])[:, :, None, :]
        pairs = pairs / pairs.sum(axis=(2, 3), keepdims=True) * real[1:, :, :, None]
        slopes = (np.einsum("tbf,tbk->fk", has, seen - each) - decay * weights, seen_moves - pairs.sum(axis=(0, 1)) - decay * moves)
        for value, pace, slope in zip((weights, moves), speed, slopes):
            pace *= 0.9
            pace += slope
            value += 0.01 * pace
    return Tagger(index, np.moveaxis(weights.reshape(3, len(index), tags), 0, 1), moves)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of what the tagger finds in each text. A line is one
    sequence; lines without a digit, an @, the word dot, or the word at before
    a dotted name hold no findings."""
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    lines: list[tuple[int, np.ndarray]] = []
    scores: list[np.ndarray] = []

    def decode() -> None:
        for (n, places), tags in zip(lines, tagger.tags(scores)):
            edges = np.flatnonzero(np.diff(np.r_[0, tags, 0]))
            for a, b in zip(edges, edges[1:]):
                if tags[a]:
                    start, end = int(places[a, 0]), int(places[b - 1, 1])
                    inner = texts[n][start:end]
                    start += len(inner) - len(inner.lstrip(_EDGE))
                    end -= len(inner) - len(inner.rstrip(_EDGE))
                    if start < end:
                        found[n].append((KINDS[tags[a] - 1], start, end))
        lines.clear()
        scores.clear()

    waiting = 0
    for n, text in enumerate(texts):
        start = 0
        for line in text.split("\n"):
            if _TOLD.search(line):
                places = np.array([m.span() for m in _WORD.finditer(line)]).reshape(-1, 2)
                lines.append((n, places + start))
                scores.append(tagger.scores([line[a:b] for a, b in places]))
                waiting += len(places)
                if waiting >= DECODED_WORDS:
                    decode()
                    waiting = 0
            start += len(line) + 1
    decode()
    return found


def last_dot(found: str) -> int | None:
    """Where the last dot before the last word of `found` is, as a sign or as
    a word."""
    name = len(found)
    while name and not _NO_WORD.match(found, name - 1):
        name -= 1
    if name == len(found):
        return None
    before = name
    while before and _NO_WORD.match(found, before - 1):
        before -= 1
    if "." in found[before:name]:
        return found.index(".", before)
    spelled = found[max(0, before - 4):before].lower()
    return before - 3 if spelled.endswith("dot") and (len(spelled) == 3 or _NO_WORD.match(spelled)) else None


def is_whole(kind: str, found: str) -> bool:
    """Whether a tagged span has the parts that its kind cannot do without."""
    numbers = [int(n) for n in re.findall("[0-9]{1,20}", found)]
    digits = re.sub("[^0-9]", "", found)
    if kind == "email":
        at, dot = _AT.search(found, 1), last_dot(found)
        return at is not None and dot is not None and bool(found[at.end():dot].strip())
    if kind == "ip":
        return len(numbers) in (4, 5) and max(numbers[:4]) <= 255
    return passes_luhn(digits) and 13 <= len(digits) <= 19 if kind == "card" else 7 <= len(digits) <= 15


def unusual_spans(text: str, plain: list[tuple[str, int, int]], tagged: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Those of the `tagged` spans that are whole and touch no `plain` one."""
    return [(kind, a, b) for kind, a, b in tagged
            if is_whole(kind, text[a:b]) and all(b <= c or d <= a for _, c, d in plain)]


REPORT = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """`docs` (text, ...) with `n_email`, `n_ip`, `n_card` and `n_phone`, the
    matches of each plain pattern, `base_sha256` over them, and `spans`, all
    findings as `kind:start:end`; code points, end exclusive. Null and empty
    texts have none. Texts are read whole; repeated rows are reported alike."""
    tagger = tagger or train_tagger(parse_labelled())

    def report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts, rows = [t or "" for t in texts], []
            for text, tagged in zip(texts, tagged_spans(texts, tagger)):
                plain = plain_spans(text)
                spans = sorted(plain + unusual_spans(text, plain, tagged), key=lambda s: (KINDS.index(s[0]), s[1]))
                count = Counter(k for k, _, _ in plain)
                base, every = (",".join(f"{k}:{a}:{b}" for k, a, b in s) for s in (plain, spans))
                rows.append((*(count[k] for k in KINDS), hashlib.sha256(base.encode()).hexdigest(), every))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in REPORT.split(", ")])

    rows = pack(docs, found=F.pandas_udf(report, REPORT)("text"))
    return unpack(rows, docs.columns, **{c.split()[0]: F.col("found").getField(c.split()[0]) for c in REPORT.split(", ")})


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """`text` with each span replaced by its kind in angle brackets."""
    for kind, start, end in sorted(spans, key=lambda s: -s[1]):
        text = f"{text[:start]}<{kind}>{text[end:]}"
    return text


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """The personal data in every document."""
    return find_personal_data(read_table(spark, base, "documents").select("doc_id", "text")).drop("text")
