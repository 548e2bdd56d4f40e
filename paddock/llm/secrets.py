"""Secrets in text: fixed patterns, and literals assigned to sensitive names."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import feed_path

# Kinds of span, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # takes the same runs as [0-9a-f]+ does, without the short ones
ASSIGN_STEMS = ("passw", "secret", "token", "api")
MIN_ASSIGN, MIN_ACCESS = 12, 18

# What the lexer tells apart in source code and configuration. A quote inside a word is an apostrophe.
TOKEN = re.compile(
    r"""(?P<string>(?:(?<!\w)[bfruBFRU]{1,2})?(?:\"{3}(?:[^\\]|\\.)*?\"{3}|"(?:[^"\\\n]|\\.)*+"|(?<!\w)'(?:[^'\\\n]|\\.)*+'|(?<=\b[bfru])'(?:[^'\\\n]|\\.)*+'))"""
    r"""|(?P<name>\$?\{?[A-Za-z_][\w-]*+\}?)|(?P<assign>:=|=>|=(?![=>])|:(?!:))|(?P<line>\n)|(?P<other>[^\s\w]|\d+)""",
    re.DOTALL,
)
QUOTES = re.compile(r"""\w*("{3}|"|')""")
TYPE_SIGNS = set(".|[]<>?,&*")
# A line that is nothing but a name and a value without quotes, as in .env, .ini and YAML files.
SETTING = re.compile(r"""(?m)^[ \t]*(?:export[ \t]+|-[ \t]+)?(?P<name>[A-Za-z_][\w.-]*+)[ \t]*[:=][ \t]*(?P<bare>[^\s"'(){}\[\],;$|>]++)[ \t]*(?:#.*)?$""")
# A YAML value that stands on the indented lines below its name.
BLOCK = re.compile(r"(?m)^(?P<indent>[ \t]*)(?:-[ \t]+)?(?P<name>[A-Za-z_][\w.-]*+):[ \t]*[|>][+-]?[ \t]*\n(?P<block>(?:(?P=indent)[ \t]+\S.*(?:\n|$))+)")
REFERENCE = re.compile(r"\$\{?([A-Za-z_]\w*)\}?")
# Texts without any part of a sensitive name and without a key file have no assigned secret.
MAY_NAME = re.compile(r"(?i)pass|pwd|secret|token|api|credential|private|auth|access|key")
IDENTIFIER = re.compile(r"[A-Za-z_.-]+")
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

# How strongly a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "pwd": 0.9,
    "secret": 1.0,
    "token": 0.9,
    "apikey": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "private": 0.6,
    "auth": 0.6,
    "access": 0.5,
    "api": 0.5,
    "key": 0.5,
    "pass": 0.7,
}
# Values that stand for a secret without being one.
PLACEHOLDER = re.compile(r"(?i)x{4,}|\*{3,}|<.*>|.*(example|changeme|placeholder|your[_-]).*|none|null|true|false")
# A private key in PEM form, with line breaks as such or escaped, is a secret under any name.
PRIVATE_KEY = re.compile(r"(?s)\s*-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----.")
MIN_LITERAL = 8
THRESHOLD = 0.5
STRONG_NAME = 0.9  # from here on a value may hold blanks, as passphrases do; under weaker names that is prose


def name_score(name: str) -> float:
    """0 to 1: how likely a variable of this name holds a secret."""
    parts = {p.lower() for p in NAME_PARTS.findall(name)}
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in parts))


def literal_score(literal: str) -> float:
    """0 to 1: how much a value looks like a secret, by its length and the variety of its characters."""
    if len(literal) < MIN_LITERAL or PLACEHOLDER.fullmatch(literal):
        return 0.0
    counts = Counter(literal)
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    return min(1.0, bits / 3)


def is_secret(name: str, literal: str) -> bool:
    """Whether a value assigned to this name is taken for a secret."""
    if PRIVATE_KEY.match(literal):
        return True
    named = name_score(name)
    if named < THRESHOLD or (named < STRONG_NAME and re.search(r"\s", literal)):
        return False
    return named * literal_score(literal) >= THRESHOLD


def _string(token: re.Match) -> tuple[int, int]:
    """Where the content of a string token stands."""
    quote = QUOTES.match(token[0])
    return token.start() + quote.end(), token.end() - len(quote[1])


def _value_at(tokens: list[re.Match], at: int) -> int:
    """The place of the value after the ``:`` or ``=`` at a place, past a type as in ``name: str = value``."""
    if tokens[at][0] == ":":
        for i in range(at + 1, min(at + 12, len(tokens))):
            if tokens[i][0] == "=" and i > at + 1:
                return i + 1
            if tokens[i].lastgroup != "name" and tokens[i][0] not in TYPE_SIGNS:
                break
    return at + 1


def _assignments(text: str) -> Iterator[tuple[int, str, list[tuple[int, int]] | str]]:
    """(place, name, value) of everything assigned in a text; a value is the spans of its literals or another name."""
    for m in SETTING.finditer(text):
        reference = IDENTIFIER.fullmatch(m["bare"])
        yield m.start("name"), m["name"], m["bare"] if reference else [m.span("bare")]
    for m in BLOCK.finditer(text):
        start, end = m.span("block")
        block = text[start:end]
        yield m.start("name"), m["name"], [(start + len(block) - len(block.lstrip()), start + len(block.rstrip()))]
    tokens = list(TOKEN.finditer(text))
    for i, sign in enumerate(tokens):
        if sign.lastgroup != "assign" or i == 0:
            continue
        key = tokens[i - 2] if tokens[i - 1][0] == "]" and i > 1 else tokens[i - 1]
        if key.lastgroup not in ("name", "string"):
            continue
        name = text[slice(*_string(key))] if key.lastgroup == "string" else key[0]
        at, parts = _value_at(tokens, i), []
        while at < len(tokens) and tokens[at].lastgroup == "string":
            parts.append(_string(tokens[at]))
            at += 2 if at + 1 < len(tokens) and tokens[at + 1][0] == "+" else 1
        if parts:
            yield key.start(), name, parts
        elif at < len(tokens) and tokens[at].lastgroup == "name" and (at + 1 == len(tokens) or tokens[at + 1][0] not in ("(", ".", "[")):
            yield key.start(), name, tokens[at][0].strip("${}")


def assigned_secrets(text: str) -> set[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names.

    Each name keeps the literal assigned to it last, so a later ``token = NAME`` scores
    that literal by the name ``token``. Joined strings are one literal, from the first to the
    last. Calls and other expressions have no literal; a value without quotes counts only
    where a line holds nothing but its name and itself.
    """
    found: set[tuple[int, int]] = set()
    if ("=" not in text and ":" not in text) or not MAY_NAME.search(text):
        return found
    constants: dict[str, list[tuple[int, int]]] = {}
    for _, name, value in sorted(_assignments(text), key=lambda a: a[0]):
        spans = constants.get(value, []) if isinstance(value, str) else value
        if len(spans) == 1 and (named := REFERENCE.fullmatch(text[slice(*spans[0])])):
            spans = constants.get(named[1], [])
        constants[name] = spans
        if spans and is_secret(name, "".join(text[start:end] for start, end in spans)):
            found.add((spans[0][0], spans[-1][1]))
    return found


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, end exclusive, by start and then kind."""
    found = []
    lower = text.lower()
    if any(stem in lower for stem in ASSIGN_STEMS):
        found += [(0, *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGN]
    if "AKIA" in text:
        found += [(1, *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(2, *m.span()) for m in HEX.finditer(text)]
    found += [(3, *span) for span in assigned_secrets(text)]
    return [(KINDS[kind], start, end) for kind, start, end in sorted(found, key=lambda s: (s[1], s[0], s[2]))]


def _spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(t)] for t in texts], dtype=object)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``secrets``, an array of (kind, start, end).

    Kinds ``assign``, ``access`` and ``hex`` are fixed patterns; ``literal`` is a value
    assigned to a sensitive name. Null and empty texts give an empty array, repeated rows
    each give a row, and other columns of the input do not matter.
    """
    spans = F.pandas_udf(_spans, "array<struct<kind:string,start:long,end:long>>")
    return docs.select(key, spans(F.coalesce(F.col(text), F.lit(""))).alias("secrets"))


def run_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets by kind, all spans as text, and a digest of the fixed patterns' spans."""
    found = find_secrets(spark.read.parquet(feed_path(tables_dir, "documents")))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
