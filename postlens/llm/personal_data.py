"""Personal data: identifiers found by pattern, and the words that give them away.

Patterns find email and IP addresses, card and phone numbers. Hiding these is not always enough: if a word
occurs almost only in texts with one address, the word discloses the address. How strongly it does is measured over
the whole corpus, as the pointwise mutual information of word and identifier relative to the identifier's own
information: 1 means that whoever reads the word knows the identifier. Words above a threshold are generalised,
those above a higher one removed.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import scratch_root

KINDS = ["email", "ip", "card", "phone", "term"]
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# No number can start inside a run of digits where it cannot start at its beginning.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Words on each side of a word or an identifier that make up its surroundings.
AROUND = 5
WORD = re.compile(r"[^\W\d_]+")
#: Different surroundings in which a word and an identifier meet before their tie counts.
SUPPORT = 3
GENERALISED_FROM, REMOVED_FROM = 0.8, 0.95
SPANS = "array<struct<kind:int,start:int,end:int,value:string,around:long>>"


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Starts from each @, so long runs without one cost nothing."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            last = domain.end()
            yield start, last
        at = text.find("@", at + 1)


def find_identifiers(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` by kind and start, in code points. A match that fails its check is dropped, not retried."""
    found = [(0, *span) for span in find_emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _print(words: list[str]) -> int:
    return zlib.crc32(" ".join(words).encode("utf-8", "surrogatepass"))


def describe(text: str) -> list[tuple]:
    """Identifiers of a text, each with a fingerprint of the words around it."""
    out = []
    for kind, start, end in find_identifiers(text):
        before = WORD.findall(text, max(0, start - 20 * AROUND), start)[-AROUND:]
        after = WORD.findall(text, end, end + 20 * AROUND)[:AROUND]
        out.append((kind, start, end, text[start:end].lower() if kind < 2 else _digits(text[start:end]), _print(before + after)))
    return out


def free_words(text: str) -> list[tuple[str, int, int]]:
    """``word, start, end`` of all words outside identifiers, in small letters."""
    taken = bytearray(len(text))
    for _, start, end in find_identifiers(text):
        taken[start:end] = b"\1" * (end - start)
    return [(m[0].lower(), *m.span()) for m in WORD.finditer(text) if taken.find(1, *m.span()) < 0]


def terms_of(text: str) -> list[tuple[str, int]]:
    """The distinct words of a text outside identifiers, each with a fingerprint of the words around its first place."""
    words = [w for w, _, _ in free_words(text)]
    first = {w: k for k, w in reversed([*enumerate(words)])}
    return [(w, _print(words[max(0, k - AROUND) : k + AROUND + 1])) for w, k in first.items()]


def _word_counts(texts: DataFrame) -> DataFrame:
    """``term, n``: in how many texts each word occurs, over the whole corpus."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter()
            for text in batch["text"]:
                counts.update(set(WORD.findall(text.lower())))
            yield pd.DataFrame({"term": list(counts), "n": list(counts.values())})

    return texts.mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, spans`` for every document: all personal data, by kind and start.

    A span has ``kind`` (email, ip, card, phone or term), ``start`` and ``end`` in code points and, for terms, the
    ``disclosure`` that decides what ``redact`` does. Patterns decide alone on the first four. A term can stand
    anywhere in a text with its identifier, and each of its places there is a span; it is added only if the
    two met in several different surroundings, so copies of one text prove nothing.
    Null and empty texts have no spans. Rows that repeat an identifier are told apart by their texts.
    """
    scratch_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).select("id", F.xxhash64("id", "text").alias("key"), "text")

    def find(batch: pd.Series) -> pd.Series:
        return batch.map(describe)

    def list_terms(batch: pd.Series) -> pd.Series:
        return batch.map(terms_of)

    def places(batch: pd.Series, told: pd.Series) -> pd.Series:
        out = []
        for text, terms in zip(batch, told):
            known = {t["term"]: t["disclosure"] for t in terms}
            out.append([("term", start, end, known[word]) for word, start, end in free_words(text) if word in known])
        return pd.Series(out, dtype=object)

    value = ["kind", "value"]
    rows = texts.select("id", "key", F.pandas_udf(find, SPANS)("text").alias("found"), "text")
    # Later steps read only texts that hold an identifier, so only these are kept and shuffled.
    rows = rows.select("id", "key", "found", F.when(F.size("found") > 0, F.col("text")).alias("text")).checkpoint()
    holding = rows.where("text IS NOT NULL").select("key", "text")
    held = rows.select("key", F.inline("found")).groupBy("key", *value).agg(F.min("around").alias("around"))
    often = held.groupBy(*value).agg(F.count("*").alias("n_value")).where(F.col("n_value") >= SUPPORT)
    holders = held.join(often, value).checkpoint()
    listed = holding.join(holders.groupBy("key").agg(F.collect_list(F.struct(*value, "around")).alias("values")), "key").dropDuplicates(["key"])
    terms = listed.select("values", F.explode(F.pandas_udf(list_terms, "array<struct<term:string,near:long>>")("text")).alias("t"))
    met = terms.select("t.*", F.inline("values")).groupBy(*value, "term", F.xxhash64("around", "near").alias("surroundings")).agg(F.count("*").alias("n"))
    ties = met.groupBy(*value, "term").agg(F.sum("n").alias("n_both"), F.count("*").alias("surroundings")).where(F.col("surroundings") >= SUPPORT)
    everything = float(max(2, rows.count()))
    # A word cannot occur in fewer texts than it shares with an identifier.
    shared = F.log(F.col("n_both") * everything / (F.col("n_value") * F.greatest("n", "n_both")))
    telling = (
        ties.join(often, value).join(_word_counts(texts.select("text")), "term")
        .withColumn("disclosure", shared / F.greatest(F.log(everything / F.col("n_value")), F.lit(1e-9)))
        .where((F.col("disclosure") >= GENERALISED_FROM) & (F.col("n_value") < everything)).select(*value, "term", "disclosure")
    )
    told = holders.join(telling, value).groupBy("key", "term").agg(F.max("disclosure").alias("disclosure")).groupBy("key").agg(
        F.collect_list(F.struct("term", "disclosure")).alias("told"))
    added = holding.join(told, "key").dropDuplicates(["key"]).select(
        "key", F.pandas_udf(places, "array<struct<kind:string,start:int,end:int,disclosure:double>>")("text", "told").alias("terms"))
    names = F.array(*map(F.lit, KINDS))
    base = F.transform("found", lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(None).cast("double").alias("disclosure")))
    joined = rows.drop("text").join(added, "key", "left")
    return joined.select(F.col("id").alias(id_col), F.when(F.col("terms").isNull(), base).otherwise(F.concat(base, "terms")).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with identifiers and telling words replaced by their kind in brackets, or taken out."""

    def replace(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for one, own in zip(texts, found):
            parts, at = [], 0
            for s in sorted(own if own is not None else [], key=lambda s: (s["start"], -s["end"])):
                if one is None or s["end"] <= at:
                    continue
                removed = s["kind"] == "term" and s["disclosure"] >= REMOVED_FROM
                parts += [one[at : max(at, s["start"])], "" if removed else f"[{s['kind'].upper()}]"]
                at = s["end"]
            out.append(None if one is None else "".join(parts) + one[at:])
        return pd.Series(out, dtype=object)

    return F.pandas_udf(replace, "string")(text, spans)
