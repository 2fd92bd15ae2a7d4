"""Secret scans: fixed patterns, and credential formats learned from labelled examples.

One probabilistic automaton per format scores every long token of a text.  A
token is a secret when it starts like the labelled tokens of a format and that
format explains it much better than the automaton of ordinary tokens does.  Tokens may follow a name or a path, as in
``name=token``.
"""

from __future__ import annotations

import itertools
import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabulon.functions.columns import col
from tabulon.llm.automata import Automaton

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Shortest assigned value that counts.
ASSIGN_CHARS = 6
#: Characters of the tokens that the automata score.
TOKEN_CHARS = "A-Za-z0-9+/_.=-"
#: Parts of a run of these characters: names, values and steps of a path.
PART = re.compile(r"[^=/]+")
#: A format may fix so many first characters; after those only the kinds of characters count.
START_CHARS = 8
#: A place is fixed if it holds at most this share of distinct characters among the labelled tokens.
START_VARIETY = 0.05
#: Least mean log probability per character under a secret's own format.
LEAST_LIKELIHOOD = -2.5

_ALNUM = string.ascii_letters + string.digits
_UPPER = string.ascii_uppercase + string.digits
#: Made-up credential formats: fixed parts, and alphabets with a length to draw from.
FORMATS = {
    "github": ["ghp_", (_ALNUM, 36)],
    "gitlab": ["glpat-", (_ALNUM + "_-", 20)],
    "google": ["AIza", (_ALNUM + "_-", 35)],
    "jwt": ["eyJ", (_ALNUM, 30), ".eyJ", (_ALNUM, 40), ".", (_ALNUM + "_-", 43)],
    "npm": ["npm_", (_ALNUM, 36)],
    "sendgrid": ["SG.", (_ALNUM + "_-", 22), ".", (_ALNUM + "_-", 43)],
    "slack": ["xoxb-", (string.digits, 12), "-", (string.digits, 12), "-", (_ALNUM, 24)],
    "stripe": ["sk_live_", (_ALNUM, 24)],
    "temporary": ["ASIA", (_UPPER, 16)],
}
#: Ordinary long tokens: file names, versions, dates, identifiers, addresses and long words.
ORDINARY = [
    [(string.ascii_lowercase, 8), "_", (string.ascii_lowercase, 6), "_", (string.digits, 4), ".txt"],
    ["www.", (string.ascii_lowercase, 9), ".com/", (string.ascii_lowercase, 7), "/", (string.digits, 3)],
    [(string.ascii_lowercase, 6), "-", (string.ascii_lowercase, 7), "-", (string.digits, 1), ".", (string.digits, 2), ".tar.gz"],
    ["2024-", (string.digits, 2), "-", (string.digits, 2), "T", (string.digits, 2), "-", (string.digits, 2), "-", (string.digits, 2)],
    [(string.ascii_uppercase, 1), (string.ascii_lowercase, 14), (string.digits, 6)],
    [(string.digits, 24)],
    [(string.ascii_uppercase, 24)],
    [(string.ascii_lowercase, 2), "_", (string.ascii_lowercase, 4), "_", (string.ascii_lowercase, 9), "_", (string.ascii_lowercase, 5), "_", (string.digits, 4)],
]


def labelled_tokens(per_format: int = 80, seed: int = 7) -> list[tuple[str, str]]:
    """The training table: ``(kind, token)``, with kind ``ordinary`` for tokens that are no secret."""
    draw = random.Random(seed)

    def make(parts) -> str:
        return "".join(p if isinstance(p, str) else "".join(draw.choices(p[0], k=p[1])) for p in parts)

    shapes = [(kind, parts) for kind, parts in FORMATS.items()] + [("ordinary", parts) for parts in ORDINARY]
    return [(kind, make(parts)) for kind, parts in shapes for _ in range(per_format)]


def symbols(token: str, start: int) -> list[str]:
    """What the automata read: the first ``start`` characters as they are, then upper case, lower case, digit or the sign itself."""
    kinds = ("A" if c.isupper() else "a" if c.islower() else "0" if c.isdigit() else c for c in token[start:])
    return [*(f"={c}" for c in token[:start]), *kinds]


class Format:
    """One kind of token: the characters that its first places may hold, and an automaton over all of it."""

    def __init__(self, tokens: list[str]):
        places = [set(place) for place in zip(*(t[:START_CHARS] for t in tokens), strict=False)]
        most = max(1, START_VARIETY * len(tokens))
        self.start = list(itertools.takewhile(lambda place: len(place) <= most, places))
        self.automaton = Automaton([symbols(t, len(self.start)) for t in tokens])

    def log_likelihood(self, token: str) -> float:
        """Mean log probability per character; minus infinity for a token with a foreign start."""
        if len(token) < len(self.start) or any(c not in place for c, place in zip(token, self.start, strict=False)):
            return float("-inf")
        return self.automaton.log_likelihood(symbols(token, len(self.start)))


class Formats:
    """The formats of secrets, that of ordinary tokens, and the length of the shortest labelled secret."""

    def __init__(self, labelled: Iterable[tuple[str, str]]):
        examples: dict[str, list[str]] = {}
        for kind, token in labelled:
            examples.setdefault(kind, []).append(token)
        ordinary = examples.pop("ordinary", None)
        self.ordinary = Format(ordinary) if ordinary else None
        self.secrets = {kind: Format(examples[kind]) for kind in sorted(examples)}
        self.least_chars = max(1, min((len(t) for tokens in examples.values() for t in tokens), default=1))
        self.run = re.compile(rf"(?<![{TOKEN_CHARS}])[{TOKEN_CHARS}]{{{self.least_chars},}}")

    def classify(self, token: str, margin: float) -> tuple[str, float, float] | None:
        """The token's format, how much better than ordinary it fits, and how well it fits; None if it is no secret."""
        fit, kind = max(((secret.log_likelihood(token), kind) for kind, secret in self.secrets.items()), default=(float("-inf"), ""))
        if fit < LEAST_LIKELIHOOD:
            return None
        gain = fit - (self.ordinary.log_likelihood(token) if self.ordinary else float("-inf"))
        return (kind, gain, fit) if gain >= margin else None

    def candidates(self, run: re.Match) -> set[tuple[int, int]]:
        """Where a secret may lie in a run: all of it, the value after its first ``=``, and each part between ``=`` and ``/``.

        Each also counts without the full stops that end a sentence.
        """
        text, at = run[0], run.start()
        places = {(0, len(text)), *(part.span() for part in PART.finditer(text))}
        if value := text.partition("=")[2]:
            places.add((len(text) - len(value), len(text)))
        places |= {(a, a + len(text[a:b].rstrip("."))) for a, b in places if text[b - 1] == "."}
        return {(at + a, at + b) for a, b in places if b - a >= self.least_chars}


def learn_formats(labelled: Iterable[tuple[str, str]]) -> Formats:
    """Learn the format of each kind of labelled token."""
    return Formats(labelled)


def find_spans(text: str, formats: Formats, margin: float) -> list[tuple[str, int, int, float | None]]:
    """All ``(kind, start, end, score)`` of a text; offsets count code points, and patterns have no score."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [("assign", *m.span(), None) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    if "AKIA" in text:
        spans += [("access", *m.span(), None) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    fixed = sorted(spans, key=lambda s: s[1])
    near, ahead = [], 0
    for run in formats.run.finditer(text) if formats.secrets else ():
        while ahead < len(fixed) and fixed[ahead][1] < run.end():
            near.append(fixed[ahead])
            ahead += 1
        near = [s for s in near if run.start() < s[2]]
        found = []
        for start, end in formats.candidates(run):
            if (secret := formats.classify(text[start:end], margin)) and all(end <= s[1] or s[2] <= start for s in near):
                found.append((secret[2], (secret[0], start, end, secret[1])))
        taken = []
        for _, secret in sorted(found, reverse=True):
            if all(secret[2] <= s[1] or s[2] <= secret[1] for s in taken):
                taken.append(secret)
        spans += taken
    rank = {"assign": 0, "access": 1, "hex": 2}
    return sorted(spans, key=lambda s: (s[1], rank.get(s[0], 3), s[2]))


SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def _scan(docs: DataFrame, text_col: str, labelled, margin: float, result: pa.DataType, sql_type: str, make) -> DataFrame:
    """Replace every text by ``make(text, spans)``; all other columns stay."""
    formats = learn_formats(labelled if labelled is not None else labelled_tokens())
    names = [text_col, *(c for c in docs.columns if c != text_col)]

    def scan(batches):
        for batch in batches:
            made = pa.array([make(t, find_spans(t, formats, margin) if t else []) for t in batch.column(0).to_pylist()], result)
            yield pa.record_batch([made, *batch.columns[1:]], names=names)

    rows = docs.select(col(text_col).cast("string").alias(text_col), *map(col, names[1:]))
    made_field = T.StructField(text_col, T.StructType.fromDDL(f"made {sql_type}")["made"].dataType)
    plain = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))  # mapInArrow reads a dot in a name as a path
    return plain.mapInArrow(scan, T.StructType([made_field, *rows.schema.fields[1:]]))


def find_secrets(
    docs: DataFrame, labelled: Iterable[tuple[str, str]] | None = None, margin: float = 1.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id`` and the ``spans`` of its secrets, by start.

    Kinds ``assign``, ``access`` and ``hex`` come from fixed patterns.  The
    others are the formats of ``labelled`` (kind, token) pairs: a token must be
    as long as the shortest labelled secret, start like its format, be likelier under its format than as an ordinary one by ``margin`` nats a
    character, and lie outside the fixed patterns' spans.  A token may be a
    part of a longer run that follows ``=`` or ``/``; of overlapping ones the
    one that fits best counts.  Offsets count code points.  A null or empty
    text has no spans; repeated rows are scanned each by itself.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    as_rows = lambda _, spans: [dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in spans]
    found = _scan(docs.select(col(id_col), col(text_col)), text_col, labelled, margin, kind, SPANS, as_rows)
    return found.select(col(id_col).alias("doc_id"), col(text_col).alias("spans"))


def redact_secrets(
    docs: DataFrame, labelled: Iterable[tuple[str, str]] | None = None, margin: float = 1.5, text_col: str = "text"
) -> DataFrame:
    """The same rows and columns with every secret in the text replaced by ``[secret]``; a null text stays null."""
    masked = _scan(docs, text_col, labelled, margin, pa.string(), "string", lambda text, spans: redact(text, spans) if spans else text)
    return masked.select(*map(col, docs.columns))


def redact(text: str, spans: Iterable[tuple], mask: str = "[secret]") -> str:
    """Put ``mask`` in place of every ``(kind, start, end, ...)`` span; overlapping spans become one."""
    kept, at = [], 0
    for _, start, end, *_ in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            kept += [text[at:start], mask]
        at = max(at, end)
    return "".join([*kept, text[at:]])
