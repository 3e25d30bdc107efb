"""Personal data in texts: fixed patterns, and a span classifier trained by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers that fit the
fixed patterns are always found. Looser candidates (phone numbers as written
within a country, card numbers of 13 to 15 digits, addresses spelled with "at"
and "dot") are left to the classifier; numbers that fail a check only serve it
as counterexamples. All of them are judged by labelers that may say yes, say no
or abstain: a pattern labeler, gazetteers and
checksums, the words before the span, and the characters around it. No span is
labelled by hand. Expectation-maximisation estimates how reliable each labeler
is from how often they agree over the whole corpus, and its posteriors train a
logistic classifier on the words and shapes in and around each span.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.quality import fit_ftrl
from tidepool.llm.terms import WordHashes, ngram_buckets
from tidepool.session import work_dir

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED_EMAIL = re.compile(
    r"(?<![\w.])[a-z0-9][a-z0-9._+-]{0,63} ?(?:\(at\)|\[at\]| at ) ?[a-z0-9-]{1,63}(?: ?(?:\(dot\)|\[dot\]| dot ) ?[a-z]{2,12})+\b",
    re.IGNORECASE | re.ASCII,
)
#: Phone numbers as written in North America, France, Germany or Britain, and Spain; a country code may stand before them.
_LOCAL_PHONE = re.compile(
    r"(?=[+(0-9])(?<![\w+.-])(?:\+[0-9]{1,3}[ .-]?)?(?:"
    r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    r"|0[1-9](?P<gap>[ .-]?)[0-9]{2}(?:(?P=gap)[0-9]{2}){3}"
    r"|(?:\(0[1-9][0-9]{1,4}\) ?|0[1-9][0-9]{1,4}(?: ?[/-] ?| ))(?:[0-9]{5,9}|[0-9]{2,4}(?:[ -][0-9]{2,4}){1,3})"
    r"|[6-9][0-9]{2}(?:(?: [0-9]{3}){2}|(?: [0-9]{2}){3})|[89][0-9] [0-9]{3} [0-9]{2} [0-9]{2}|(?P<bare>[6-9][0-9]{8})"
    r")(?![\w-])",
    re.ASCII,
)
#: First digits of the card networks whose numbers are shorter than 16 digits.
_SHORT_CARDS = {13: ("4",), 14: ("30", "36", "38", "39"), 15: ("34", "37", "1800", "2131")}

#: Generic top-level domains and those of large countries.
TOP_DOMAINS = frozenset("com org net edu gov info io de fr es it uk eu nl ch at pl ru cn jp in br ca au us".split())
#: Words that announce each kind of data, and words that announce other numbers.
CUES = {
    "email": frozenset("email mail e-mail contact write correo courriel".split()),
    "ip": frozenset("ip address host server client from adresse".split()),
    "card": frozenset("card credit visa mastercard amex payment karte carte tarjeta".split()),
    "phone": frozenset(
        "phone call tel telephone mobile cell fax telefon appelez llame tél téléphone portable mobil handy teléfono móvil".split()
    ),
}
OTHER_CUES = frozenset("version order isbn issue ticket page token key id sku build release no number".split())


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = ord(c) - 48
        total += d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9)
    return total % 10 == 0


def _octets(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in text.split("."))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses: the whole run of local characters before an @, and a domain with a dot after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Spans ``(kind, start, end)`` that fit the fixed patterns, and those that look alike but fail a check."""
    good = [("email", a, b) for a, b in _emails(text)]
    failed = []
    for found in _IP.finditer(text):
        (good if _octets(found[0]) else failed).append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 13:
            digits = _digits(found[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                good.append(("card", *found.span()))
            elif 13 <= len(digits) <= 19:
                failed.append(("card", *found.span()))
    if "+" in text:
        for found in _PHONE.finditer(text):
            (good if 8 <= len(_digits(found[0])) <= 15 else failed).append(("phone", *found.span()))
    return good, failed


def loose_spans(text: str, failed: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Further candidates that no fixed pattern covers; ``failed`` are the text's spans that fail a check.

    Nine digits in a row may be any number, so they are one only after a word that announces a phone.
    """
    found = []
    for kind, a, b in failed:
        if kind == "card" and len(digits := _digits(text[a:b])) < 16 and luhn(digits):
            found.append((kind, a, b))
    for m in _LOCAL_PHONE.finditer(text):
        if not m["bare"] or _announced("phone", text, m.start()) == "y":
            found.append(("phone", *m.span()))
    if "dot" in (lower := text.lower()) and "at" in lower:
        found += [("email", *m.span()) for m in _SPELLED_EMAIL.finditer(text)]
    return found


def _listed(kind: str, value: str) -> str:
    """Vote of the gazetteers and checksums."""
    if kind == "email":
        return "y" if re.split(r"[^A-Za-z]+", value.lower())[-1] in TOP_DOMAINS else "-"
    if kind == "ip":
        return "y" if _octets(value) else "n"
    digits = _digits(value)
    if kind == "phone":
        return "y" if 9 <= len(digits) <= 13 else "n"
    if not luhn(digits):
        return "n"
    if len(digits) in _SHORT_CARDS:
        return "y" if digits.startswith(_SHORT_CARDS[len(digits)]) else "n"
    # Major card networks start with 3 to 6.
    return "y" if digits[0] in "3456" else "-"


def _announced(kind: str, text: str, start: int) -> str:
    """Vote of the words before a span."""
    before = {*re.findall(r"(?:[^\W\d_]|-)+", text[max(0, start - 40) : start].lower())[-4:]}
    return "y" if CUES[kind] & before else "n" if OTHER_CUES & before else "-"


class _Taken:
    """Stretches of a text that are spoken for, in order, so that a text with very many spans takes no longer a span."""

    def __init__(self, spans: list[tuple[str, int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, a, b in sorted(spans, key=lambda s: s[1:]):
            if self.ends and a < self.ends[-1]:
                self.ends[-1] = max(b, self.ends[-1])
            else:
                self.starts.append(a)
                self.ends.append(b)

    def is_free(self, a: int, b: int) -> bool:
        after = bisect_right(self.ends, a)
        return after == len(self.starts) or b <= self.starts[after]

    def add(self, a: int, b: int) -> None:
        """Take a stretch that is free."""
        after = bisect_right(self.ends, a)
        self.starts.insert(after, a)
        self.ends.insert(after, b)


def votes(text: str, span: tuple[str, int, int], fits: bool) -> str:
    """One letter for each labeler: ``y``, ``n`` or ``-`` to abstain."""
    kind, a, b = span
    around = text[max(0, a - 1) : a] + text[b : b + 1]
    edges = "n" if any(c.isalnum() or c in "\"'=_/" for c in around) else "y"
    return ("y" if fits else "n") + _listed(kind, text[a:b]) + _announced(kind, text, a) + edges


def span_terms(text: str, span: tuple[str, int, int], hashes: WordHashes, bits: int = 20) -> np.ndarray:
    """Hashed terms of a span: its kind with its shape, size and edges, the words before it, and two labelers' votes."""
    kind, a, b = span
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[A-Za-z]+", "a", text[a:b]))[:40]
    words = re.findall(r"\w+", text[max(0, a - 40) : a].lower())[-3:]
    terms = [shape, f"{len(_digits(text[a:b]))} digits", f"{text[max(0, a - 1) : a]}|{text[b : b + 1]}", *words]
    terms += [f"listed {_listed(kind, text[a:b])}", f"announced {_announced(kind, text, a)}"]
    return ngram_buckets(hashes.of([f"{kind} {t}" for t in terms]), 1, bits)


def estimate_posteriors(patterns: list[tuple[str, str, int]], rounds: int = 50) -> dict[tuple[str, str], float]:
    """Chance that candidates of each kind and vote pattern are personal data.

    Expectation-maximisation over ``(kind, votes, count)``: each labeler has its
    own chances of each vote for true and for false candidates (Dawid and Skene,
    1979), shared by all kinds; each kind has its own share of true ones. It
    starts from the majority of votes.
    """
    if not patterns:
        return {}
    kinds = np.array([KINDS.index(k) for k, _, _ in patterns])
    given = np.array([["yn-".index(c) for c in v] for _, v, _ in patterns])
    counts = np.array([n for _, _, n in patterns], float)
    yes, no = (given == 0).sum(axis=1), (given == 1).sum(axis=1)
    true = (yes + 0.5) / (yes + no + 1)
    for _ in range(rounds):
        prior = (np.bincount(kinds, counts * true, len(KINDS)) + 1) / (np.bincount(kinds, counts, len(KINDS)) + 2)
        odds = np.log(prior / (1 - prior))[kinds]
        for labeler in range(given.shape[1]):
            rates = []
            for weight in (counts * true, counts * (1 - true)):
                seen = np.bincount(given[:, labeler], weight, 3) + 0.1
                rates.append(seen / seen.sum())
            odds = odds + np.log(rates[0] / rates[1])[given[:, labeler]]
        true = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return {(k, v): float(t) for (k, v, _), t in zip(patterns, true)}


@dataclass
class SpanModel:
    """Weights of the span classifier; the last one is its bias."""

    weights: np.ndarray
    threshold: float = 0.5

    def accepts(self, terms: np.ndarray) -> bool:
        odds = float(self.weights[-1]) + float(self.weights[terms].sum())
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30))) > self.threshold


def fit_span_model(documents: DataFrame, *, max_spans: int = 20_000) -> SpanModel:
    """Weigh the labelers on all candidates of all texts, and train the classifier on at most ``max_spans`` of them.

    Candidates that look alike, such as a footer's on every page, are one of these, with their number as weight.
    """

    def propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                if text:
                    good, failed = pattern_spans(text)
                    taken = _Taken(good)
                    others = {*failed, *[s for s in loose_spans(text, failed) if taken.is_free(*s[1:])]}
                    for spans, fits in ((good, True), (sorted(others), False)):
                        rows += [(s[0], votes(text, s, fits), span_terms(text, s, hashes).astype("<u4").tobytes()) for s in spans]
            yield pd.DataFrame(rows, columns=["kind", "votes", "terms"])

    spark = documents.sparkSession
    folder = work_dir(spark, "candidates")
    documents.select("text").mapInPandas(propose, "kind string, votes string, terms binary").write.parquet(folder)
    candidates = spark.read.schema("kind string, votes string, terms binary").parquet(folder)
    patterns = [tuple(r) for r in candidates.groupBy("kind", "votes").count().orderBy("kind", "votes").collect()]
    true = estimate_posteriors(patterns)
    alike = candidates.groupBy("kind", "votes", "terms").agg(F.count(F.lit(1)).alias("n"))
    sample = alike.orderBy(F.xxhash64("terms", "votes"), "terms", "votes", "kind").limit(max_spans).collect()
    rows = [np.frombuffer(r["terms"], "<u4").astype(np.int64) for r in sample]
    chances = np.array([true[r["kind"], r["votes"]] for r in sample])
    return SpanModel(fit_ftrl(rows, chances, counts=np.array([r["n"] for r in sample], float), l1=0.5))


def personal_spans(text: str, model: SpanModel, hashes: WordHashes) -> tuple[list, list]:
    """Spans of the fixed patterns, and all spans with those that the model adds; both by kind, then start.

    Numbers that fail their checksum or range are never added, nor are spans
    that overlap one found already.
    """
    if not text:
        return [], []
    base, failed = pattern_spans(text)
    found, taken = list(base), _Taken(base)
    for span in loose_spans(text, failed):
        if taken.is_free(*span[1:]) and model.accepts(span_terms(text, span, hashes)):
            found.append(span)
            taken.add(*span[1:])
    order = lambda s: (KINDS.index(s[0]), s[1])
    return sorted(base, key=order), sorted(found, key=order)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``(doc_id, base, found)`` of every row: its spans as arrays of ``(kind, start, end)``.

    Places count code points, ends are exclusive. ``base`` has the spans of the
    fixed patterns, ``found`` those and the ones that the model adds. A null text
    counts as empty and has none. Reads only ``doc_id`` and ``text``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            both = [personal_spans(text, shared.value, hashes) for text in batch["text"]]
            named = [[[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in pair] for pair in both]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "base": [n[0] for n in named], "found": [n[1] for n in named]}
            )

    span = "array<struct<kind: string, start: int, end: int>>"
    return documents.select("doc_id", "text").mapInPandas(find, f"doc_id long, base {span}, found {span}")


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """The rows with each span of personal data replaced by its kind, as in ``<email>``; null texts stay null."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for batch in batches:
            yield batch.map(lambda text: text and _without(text, personal_spans(text, shared.value, hashes)[1]))

    replaced = F.pandas_udf(replace, "string")
    return documents.withColumn("text", replaced("text"))


def _without(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: s[1:]):
        # Spans of different patterns may overlap; together they are replaced once.
        if a >= at:
            parts += [text[at:a], f"<{kind}>"]
        at = max(at, b)
    return "".join([*parts, text[at:]])
