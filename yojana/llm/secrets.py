"""Secrets in texts: named credentials, access keys, long hex strings, and strings no tokenizer packs well.

Three patterns find the usual forms. The fourth kind, ``random``, is a string of at least
``MIN_LENGTH`` characters whose characters per token under a byte-pair vocabulary stay below
``MAX_CHARS_PER_TOKEN``: words and names split into few tokens, random strings into many. Digests of
the usual lengths, UUIDs and plain numbers are known identifiers and excluded, as is what lies within
another span.

Offsets count code points, the end exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

import base64
import os
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from yojana.llm.words import worker_cache

KINDS = ("assign", "access", "hex", "random")
MIN_LENGTH = 20
MAX_CHARS_PER_TOKEN = 2.2

_NAMES = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"
ASSIGN = re.compile(_NAMES + r"\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % MIN_LENGTH)
#: UUIDs, MD5, SHA-1 and SHA-2 digests in hex, and numbers.
KNOWN = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}"
                   r"|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}|[0-9_=+/-]+")
#: How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_vocabulary(path: str):
    """The tiktoken encoding of a rank file, read once per worker."""
    cache = worker_cache()
    if path not in cache:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        cache[path] = tiktoken.Encoding("scan", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return cache[path]


def find_spans(text: str, vocabulary) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret in start order; ``kind`` is a place in ``KINDS``."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found = []
    for m in OPAQUE.finditer(text):
        if KNOWN.fullmatch(m[0]) or any(a <= m.start() and m.end() <= b for a, _, b in spans):
            continue
        if len(m[0]) / len(vocabulary.encode_ordinary(m[0])) < MAX_CHARS_PER_TOKEN:
            found.append((m.start(), 3, m.end()))
    return sorted(spans + found)


def scan_secrets(vocabulary: str | None = None):
    """A column function: text to an array of (kind, start, end) in start order.

    ``vocabulary`` is the path of a tiktoken rank file that every worker can read; the default is
    ``byte_bpe_50k.tiktoken`` in the folder that the variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    schema = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(texts: pa.Array) -> pa.Array:
        may = pc.match_substring_regex(texts, _NAMES, ignore_case=True)
        for pattern in ("[0-9a-f]{24}", OPAQUE.pattern[:-2] + "}"):
            may = pc.or_(may, pc.match_substring_regex(texts, pattern))
        rows: list = [[] for _ in range(len(texts))]
        for i in pc.indices_nonzero(may.fill_null(False)).to_pylist():
            spans = find_spans(texts[i].as_py(), load_vocabulary(path))
            rows[i] = [{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in spans]
        return pa.array(rows, pa.list_(schema))

    return F.arrow_udf(scan, "array<struct<kind:string,start:long,end:long>>")
