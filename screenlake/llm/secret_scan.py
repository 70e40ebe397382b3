"""Secrets in texts: known forms, and strings that nothing around them explains.

Known forms are assignments to telling names, access key ids and long
hexadecimal numbers.  Other credentials have no form, but they are new: a
compressor primed with common words and the text around a string saves
little on it.  Such strings are reported where the context is sensitive.
"""

from __future__ import annotations

import re

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlake.llm.tables import read_table, without

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings to measure.  An equals sign belongs to one only as padding at its end.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_!@#$%^*~-]{8,}(?:={1,2}(?![A-Za-z0-9+/_!@#$%^*~=-]))?")
SENSITIVE = re.compile(r"key|auth|bearer|credential|pwd|passw|secret|token|private|signature|connection|login", re.I | re.A)
KINDS = ("assign", "access", "hex", "novel")
#: Characters around a candidate that the compressor sees, and those before it that make it sensitive.
CONTEXT_CHARS = 200
SENSITIVE_CHARS = 32
#: Marginal bytes per character from which a string counts as unexplained; words mostly add less, however short.
MIN_NOVELTY = 0.62

#: Words that code, configuration and the prose around them use everywhere.
IDENTIFIERS = (
    "abstract access account action address admin application argument array attribute authentication authorization "
    "background boolean buffer button callback certificate character class client collection column command component "
    "config configuration connection constant constructor container content context controller cookie counter create "
    "credential database dataset default definition delete description destination development directory document "
    "element encoding endpoint environment error event example exception execute expression extension factory false "
    "filename filter format function generator getElementById group handler header height identifier implementation "
    "import index initialize input instance integer interface internal iterator javascript language length library "
    "listener location logger manager message method module namespace network notification number object operation "
    "option output package parameter parent password path pattern permission placeholder position private process "
    "production profile project property protected protocol provider public query readonly reference register "
    "repository request resource response result return schema script secret security selector service session "
    "settings signature source static status storage string structure template temporary test timeout timestamp token "
    "transaction true undefined update username validation value variable version visible website width window "
    "bearer login logging passwords credentials tokens connected authenticated authorized although another available "
    "because before between business children community company complete consider continue could customer day different "
    "during everyone everything following government however hundred important included information interest international "
    "material morning national necessary nothing particular people perhaps personal political position possible present "
    "probably problem question received remember required research something sometimes together tomorrow understand "
    "university usually without yesterday Monday Tuesday Wednesday Thursday Friday Saturday Sunday January September "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ http:// https:// www. .com .org = \": { } ; "
)


class Novelty:
    """Bytes that a string adds to its compressed surroundings."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        # As part of the input, unlike a dictionary, they also tell how frequent each character is.
        self.known = identifiers.encode()
        self.compressor = zstandard.ZstdCompressor(level=9, write_content_size=False)

    def per_char(self, text: str, start: int, end: int) -> float:
        around = text[max(0, start - CONTEXT_CHARS) : start] + text[end : end + CONTEXT_CHARS]
        context, candidate = self.known + around.encode("utf-8", "replace"), text[start:end].encode()
        added = len(self.compressor.compress(context + candidate)) - len(self.compressor.compress(context))
        return added / len(candidate)


def find_secrets(text: str | None, novelty: Novelty) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all secrets by start, in characters; ends are exclusive."""
    text = text or ""
    spans = []
    if ":" in text or "=" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = list(spans)
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if not SENSITIVE.search(text, max(0, start - SENSITIVE_CHARS), start):
            continue
        if any(s < end and start < e for _, s, e in known):
            continue
        if novelty.per_char(text, start, end) >= MIN_NOVELTY:
            spans.append(("novel", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def with_secrets(df: DataFrame) -> DataFrame:
    """``df`` and ``secrets``, an array of ``kind``, ``start`` and ``end`` per row.

    Null and empty texts have none.  A column named ``secrets`` is replaced.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def secrets(texts: pd.Series) -> pd.Series:
        novelty = Novelty()
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, novelty)] for t in texts])

    return without(df, "secrets").withColumn("secrets", secrets("text"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets: counts by known form, a checksum of those spans, and all spans."""
    found = with_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != KINDS[3])
    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )
