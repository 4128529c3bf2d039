"""Find personal data by its form, and more of it by the words that usually stand before it.

E-mail addresses, IP addresses, card numbers and phone numbers with a regular
form are the seeds, and so are long hexadecimal strings.  The words before them,
or the name they are assigned to, become patterns.  Patterns and the
tokens found after them form a graph: a pattern is as reliable as its tokens, a
token as credible as its patterns.  After a few rounds of scoring, reliable
patterns mark tokens that no regular form covers.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling._shipping import ship_with_tasks
from starling.llm.near_dedup import may_be_in
from starling.llm.tables import row_key, saved
from starling.llm.words import each_slice, text_bytes

ship_with_tasks(__name__)

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Tokens that may be identifiers: at least six characters, one of them a digit or @.
_TOKEN = re.compile(r"[^\s,;<>\"']{6,}")
#: Keys and tokens of programs are seeds too, though only their context tells them from harmless checksums.
_SECRET = re.compile(r"[0-9a-f]{32,}|[0-9A-F]{32,}")
_ASSIGNED = re.compile(r"([\w-]{1,40})\s?[=:]\s?[\"']?$")
_SPAN = "struct<kind:string,start:int,end:int>"


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Spans of e-mail addresses. Searching from each @ outwards keeps the time linear on long runs of letters."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        begin = at
        while begin > end and (text[begin - 1].isascii() and (text[begin - 1].isalnum() or text[begin - 1] in "._%+-")):
            begin -= 1
        if domain and begin < at:
            end = domain.end()
            found.append((begin, end))
        at = text.find("@", max(at + 1, end))
    return found


def regular_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data of regular form: (kind, start, end) in code points, by start and then kind."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _mentions(text: str, spans: list[tuple[str, int, int]]) -> list[dict[str, object]]:
    """Tokens that are or may be identifiers, each with its context: the name it is assigned to, or else the two words before it in its line."""
    places = [(start, end, kind) for kind, start, end in spans]
    taken = sorted((start, end) for _, start, end in spans)
    at = 0
    for m in _TOKEN.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if re.search("[0-9@]", m[0]) and not (at < len(taken) and taken[at][0] < m.end()):
            places.append((*m.span(), "secret" if _SECRET.fullmatch(m[0]) else None))
    out = []
    for start, end, kind in places:
        line = re.sub(r"[0-9]+", "0", text[max(0, start - 60) : start].rpartition("\n")[2].lower())
        assigned = _ASSIGNED.search(line)
        before = [assigned[1], "="] if assigned else line.split()[-2:]
        if len(before) == 2:
            # Tables that are kept between steps hold no personal data, only hashes of it.
            token = hashlib.blake2b(text[start:end].encode(), digest_size=12).hexdigest()
            out.append({"start": start, "end": end, "kind": kind, "before": " ".join(before), "token": token})
    return out


def _scan(part: pa.RecordBatch) -> pa.RecordBatch:
    """Regular spans and mentions of each text; only texts with a digit or @ are looked at character by character."""
    texts = part.column("text")
    data, at = text_bytes(texts)
    marks = np.concatenate([[0], np.cumsum((data == 64) | ((data >= 48) & (data <= 57)))])
    spans: list[list] = [[] for _ in range(part.num_rows)]
    mentions: list[list] = [[] for _ in range(part.num_rows)]
    for i in np.flatnonzero(marks[at[1:]] > marks[at[:-1]]):
        text = texts[int(i)].as_py()
        found = regular_spans(text)
        spans[i] = [{"kind": k, "start": s, "end": e} for k, s, e in found]
        mentions[i] = _mentions(text, found)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    mention = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("before", pa.string()), ("token", pa.string())])
    return pa.record_batch({"key": part.column("key"), "spans": pa.array(spans, pa.list_(span)), "mentions": pa.array(mentions, pa.list_(mention))})


def reliable_patterns(mentions: DataFrame, rounds: int = 3, reliability: float = 0.7) -> DataFrame:
    """Patterns (``before``) that personal data nearly always follows, and the ``kind`` of it.

    A pattern's reliability is the mean credibility of its different tokens,
    with two doubtful tokens added, so a pattern seen once or twice never
    qualifies.  Seeds are fully credible; another token is as credible as its
    best pattern.
    """
    edges = saved(mentions.groupBy("before", "token").agg(F.max("kind").alias("kind")), "mentions")
    credible = F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0)
    scored = edges.withColumn("credible", credible)
    for step in range(rounds):
        patterns = scored.groupBy("before").agg((F.sum("credible") / (F.count("*") + 2)).alias("reliable"), F.max_by("kind", F.struct(F.col("kind").isNotNull(), "token")).alias("found_kind"))
        patterns = saved(patterns.where("reliable > 0 and found_kind is not null"), "patterns")
        if step + 1 < rounds:
            # Only patterns with seeds can pass belief on; tokens gather it over all their patterns.
            tokens = saved(edges.join(patterns, "before").groupBy("token").agg(F.max("reliable").alias("belief")), "tokens")
            scored = edges.join(tokens, "token", "left").withColumn("credible", F.greatest(credible, F.coalesce("belief", F.lit(0.0))))
    return patterns.where(F.col("reliable") >= reliability).select("before", F.col("found_kind").alias("kind"))


def personal_data(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """List the personal data of every document.

    Returns one row per row of ``docs``: its ``key``, ``regular`` (spans of
    regular form) and ``learnt`` (spans that reliable patterns add, which never
    overlap regular ones).  A span has a kind, and a start and end in code
    points.  A null text has no spans.
    """
    texts = docs.select(row_key(id_col).alias("key"), "text")
    kind = texts.schema["key"].dataType.simpleString()
    schema = f"key {kind}, spans array<{_SPAN}>, mentions array<struct<start:int,end:int,kind:string,before:string,token:string>>"
    scanned = saved(texts.mapInArrow(each_slice(_scan, "text"), schema), "scanned")
    mentions = scanned.select("key", F.explode("mentions").alias("m")).select("key", "m.*")
    patterns = reliable_patterns(mentions.drop("key"))
    unseen = mentions.where("kind is null or kind = 'secret'").drop("kind").join(patterns, "before")
    learnt = saved(unseen.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("learnt")), "learnt")
    return scanned.join(learnt, "key", "left").select("key", F.col("spans").alias("regular"), F.coalesce("learnt", F.array().cast(f"array<{_SPAN}>")).alias("learnt"))


def in_order(spans: Column) -> Column:
    """Spans by start, then by kind in the order of ``KINDS``; secrets come last."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, (*KINDS, "secret"))), s["kind"])
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def redacted(docs: DataFrame) -> DataFrame:
    """Replace personal data by its kind in brackets, such as ``[email]``, and update ``n_chars`` where there is one."""
    names = docs.columns
    found = personal_data(docs).select("key", in_order(F.concat("regular", "learnt")).alias("spans")).where("size(spans) > 0")
    found = saved(found.distinct(), "spans")
    rows = docs.select(row_key().alias("_key"), F.struct(*names).alias("_row"))
    # Documents without personal data stay where they are.
    listed = may_be_in(found, "_key")
    joined = rows.where(listed).join(found.withColumnRenamed("key", "_key"), "_key", "left")
    text = F.col("_row.text")
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    # Overlapping spans (a phone number within a card number) become one mark.
    step = lambda a, s: F.when(s["start"] >= a["at"], F.struct(F.concat(a["text"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), s["kind"], F.lit("]")).alias("text"), s["end"].alias("at"))).otherwise(F.struct(a["text"].alias("text"), F.greatest(a["at"], s["end"]).alias("at")))
    clean = F.aggregate("spans", start, step, lambda a: F.concat(a["text"], F.substring(text, a["at"] + 1, F.length(text))))
    out = joined.select("_row.*", F.when(F.col("spans").isNull(), text).otherwise(clean).alias("_clean"), F.col("spans").isNotNull().alias("_changed"))
    new = {"text": F.col("_clean"), "n_chars": F.when(F.col("_changed"), F.length("_clean").cast("long")).otherwise(F.col("n_chars")) if "n_chars" in names else None}
    return out.select(*[new[n].alias(n) if n in new else F.col(n) for n in names]).union(rows.where(~listed).select("_row.*"))
