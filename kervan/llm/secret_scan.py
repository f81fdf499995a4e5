"""Find credentials in text: known shapes, and strings that a primed compressor cannot shrink.

Three patterns find the usual shapes: a value assigned to a credential name, a cloud
access key, a long hexadecimal run.  Secrets of any other shape are found by novelty.
A candidate is a long token with a word such as "key" or "auth" shortly before it, in
``NAME=value`` also in the name.  It is appended to the text around it and compressed with
a dictionary of common identifiers.
The bytes that it adds are compared with those that a random string of its length and
alphabet would add.  Identifiers, paths and words add less, since the dictionary and the
text already hold their parts.  A secret found is context for what directly follows it, such
as its next line, and a private key between its BEGIN and END lines is taken whole.
"""

from __future__ import annotations

import random
import re
import string
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_.-]{14,}=*")  # "=" only ends a token: what stands before it in NAME=value is a name
_LEAST = 16  # characters of a candidate
_KEY_BEGINS = re.compile(r"-{4,5}\x20?BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?\x20?-{4,5}")
_KEY_ENDS = re.compile(r"-{4,5}\x20?END ")
_SIGNS = re.compile(r"[^A-Za-z0-9]+")
_WORD = re.compile(r"\w")
# Of the first that holds a candidate's letters and digits, random strings are made to compare it with.
_ALPHABETS = [
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits,
]
_SENSITIVE = re.compile(
    r"key|secret|token|passw|passphrase|pwd|auth|bearer|credential|private|signature|cookie|session", re.ASCII | re.IGNORECASE
)

# Words that programs and configuration files use in names; they prime the compressor.
IDENTIFIERS = """
access account action active address admin allow api app application archive array async auth authorization
backend backup base batch binary block body bool branch bucket buffer build byte cache callback cert certificate
channel char check class client cluster code collection column command commit common component config configuration
connection const container content context control cookie copy count create credential current data database date
debug default delete description destination device dict directory disable document domain download enable encoding
endpoint engine entry environment error event example exception export expression factory false field file filter
float format frame from function gateway generate get global group handler hash header height host http https
identifier image import index info init input insert instance int interface internal item iterator java json key
label lambda language length level library license limit list load local lock log login manager map master match
max member memory message meta method min mode model module name namespace network node null number object offset
option order output owner package page parameter parent parse password path pattern payload permission pipeline
plugin policy port position private process production profile project property protocol provider proxy public
query queue random range read record reference region register registry release remote remove render replace
repository request resource response result return role root route rule runtime sample schema scope script search
secret section security select self sequence server service session set setting signature size socket source
stack staging start state static status storage stream string struct style submit system table tag target task
template test text thread time timeout timestamp title token total trace transaction true type unique unit update
upload url user username util uuid valid value variable vector version view void volume width window worker write
""".strip()

# Common words cost little after this text, so that they stand out also where there is no other text or only keys.
PROSE = """
When they came back to the house it was already dark, and nobody had thought of the lamp. She put her bag on the
table, looked for matches and asked what the others would like to eat. There was bread, some cheese and half a cake
from Sunday. He said that he wasn't hungry, but he would gladly make tea for everyone while the soup got warm again.
""".strip()

WINDOW = 500  # characters of text on either side that prime the compressor
CONTEXT = 40  # characters before a candidate that are searched for a sensitive word
NOVELTY = 0.75  # least share of the bytes that a random string adds; random ones have about 1, identifiers 0.5

Span = tuple[int, int, str]


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=words, write_content_size=False)


def _added_bytes(around: str, candidate: str) -> int:
    """Compressed bytes that ``candidate`` adds to the text around it."""
    z, text = _compressor(), around.encode(errors="replace")
    return len(z.compress(text + candidate.encode())) - len(z.compress(text))


def _random_string(alphabet: str, length: int) -> str:
    return "".join(random.Random(length).choices(alphabet, k=length))


@lru_cache(maxsize=4096)
def _random_bytes(alphabet: str, length: int) -> int:
    """Bytes that a random string adds to ``PROSE``."""
    return _added_bytes(PROSE, _random_string(alphabet, length))


def is_novel(before: str, candidate: str, after: str, novelty: float = NOVELTY) -> bool:
    """Whether ``candidate`` adds at least ``novelty`` of the bytes that a random string of its
    length and alphabet would add, both to common prose, in small letters, and to the text around it."""
    candidate = candidate.rstrip("=")
    if not candidate:
        return False
    used = set(_SIGNS.sub("", candidate))
    alphabet = next(a for a in _ALPHABETS if used.issubset(a))
    folded = "".join(sorted(set(alphabet.lower())))
    if _added_bytes(PROSE, candidate.lower()) < novelty * _random_bytes(folded, len(candidate)):
        return False
    around = before + "\n" + after + "\n"
    return _added_bytes(around, candidate) >= novelty * _added_bytes(around, _random_string(alphabet, len(candidate)))


def _private_keys(text: str, novelty: float) -> list[Span]:
    """What stands between the BEGIN and END lines of private keys, unless it is only a placeholder."""
    found = []
    for m in _KEY_BEGINS.finditer(text):
        end = text.find("----", m.end())
        body = text[m.end() : max(end, m.end())]
        if _KEY_ENDS.match(text, end if end >= 0 else len(text)) and is_novel("", "".join(_TOKEN.findall(body)), "", novelty):
            found.append((m.end() + len(body) - len(body.lstrip()), m.end() + len(body.rstrip()), "novel"))
    return found


def spans_of(text: str | None, novelty: float = NOVELTY) -> list[Span]:
    """Spans (start, end, kind) by start, then by the order of ``KINDS``; none for null."""
    if not text:
        return []
    found: list[Span] = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    found += _private_keys(text, novelty)
    known = sorted(found)
    at, reach = 0, 0  # the known spans that start before a candidate's end, and how far they reach
    value = 0  # where the value of the last name would start
    named, searched = False, 0  # whether a name joined to it by "=" is sensitive, of those before ``searched``
    for m in _TOKEN.finditer(text):
        start, end = m.span()
        if start != value:
            named, searched = False, start
        value = end
        if end - start < _LEAST:
            continue
        while at < len(known) and known[at][0] < end:
            reach = max(reach, known[at][1])
            at += 1
        if reach > start:
            continue
        follows = 0 < reach >= start - CONTEXT and not _WORD.search(text, reach, start)
        named, searched = named or bool(_SENSITIVE.search(text, searched, start)), start
        if not (follows or named or _SENSITIVE.search(text, max(0, start - CONTEXT), start)):
            continue
        if is_novel(text[max(0, start - WINDOW) : start], m[0], text[end : end + WINDOW], novelty):
            found.append((start, end, "novel"))
            reach = end
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def masked(text: str | None, mask: str = "[secret]", novelty: float = NOVELTY) -> str | None:
    """``text`` with each secret, overlapping spans taken together, replaced by ``mask``."""
    spans = spans_of(text, novelty)
    if not spans:
        return text
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def find_secrets(text: Column | str, novelty: float = NOVELTY) -> Column:
    """Secrets in ``text`` as array<struct<start, end, kind>>: code points from 0, end exclusive.

    Null and empty text give an empty array.  Known shapes and private keys are always
    reported; another novel string only where none of them overlaps it.
    """

    @F.arrow_udf("array<struct<start:int,end:int,kind:string>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("start", "end", "kind"), s)) for s in spans_of(t.as_py(), novelty)] for t in texts], _SPANS)

    return spans(text)


def mask_secrets(text: Column | str, mask: str = "[secret]", novelty: float = NOVELTY) -> Column:
    """``text`` with every secret that ``find_secrets`` reports replaced by ``mask``; null stays null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([masked(t.as_py(), mask, novelty) for t in texts], pa.string())

    return clean(text)
