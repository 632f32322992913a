"""Personal data: e-mail and IP addresses, payment cards and phone numbers.

Fixed patterns find the regular forms. A semi-Markov conditional random field adds what they
miss, such as phone numbers without a country code: it scores whole candidate spans, not
single tokens, and dynamic programming picks the best set of non-overlapping typed spans of
bounded length. The field is trained here on the spans that the patterns find.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.texts import in_slices, release, texts_of
from kestrel.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Documents with digits or @ that the field is fitted on, the first by a hash of their text.
TRAINING_DOCUMENTS = 600
#: Atoms (runs of letters or of digits, single signs) in the longest span that can be added.
LONGEST = 12
#: An added span must be this much more likely than no span there, in natural logarithms.
MARGIN = 2.0

Span = tuple[int, int, int]
"""Kind (index into ``KINDS``), start and end (exclusive) in code points."""

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# a match never begins inside a run of digits, so looking behind only saves time
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and start; spans of different kinds may overlap."""
    spans: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            spans.append((0, start, done := domain.end()))
        at = text.find("@", max(done, at + 1))
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
            spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return spans


_SIGN = re.compile(r"[0-9@]")
_ATOM = re.compile(r"[0-9]+|[^\W\d_]+|\S|\s")
_BREAK = re.compile(r"\s(?![0-9(+])")


def zones(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Stretches that may hold more personal data: digits or @ with what adjoins them, up to the
    pattern spans around."""
    edges = sorted((a, b) for _, a, b in taken)
    at = done = i = 0
    while found := _SIGN.search(text, at):
        start = found.start()
        while i < len(edges) and edges[i][1] <= start:
            done = max(done, edges[i][1])
            i += 1
        if i < len(edges) and edges[i][0] <= start:
            at = done = edges[i][1]
            continue
        while start > done and not text[start - 1].isspace():
            start -= 1
        gap = _BREAK.search(text, found.end())
        end = min(gap.start() if gap else len(text), edges[i][0] if i < len(edges) else len(text))
        yield start, end
        at = done = end


def features(text: str, start: int, end: int) -> list[float]:
    """What a whole span looks like, whatever its kind."""
    span = text[start:end]
    digits = digits_of(span)
    groups = re.findall("[0-9]+", span)
    letters = any(c.isalpha() for c in span)
    local, sign, domain = span.partition("@")
    before, after = text[start - 1 : start], text[end : end + 1]
    inner = not before.isalnum() and not after.isalnum() and after not in ("@", "+")
    return [
        1.0,
        inner,
        not (span[0].isspace() or span[-1].isspace() or span[-1] in ".,;:-("),
        bool(sign and local and "." in domain.strip(".") and "@" not in domain and " " not in span),
        letters and not sign,
        len(groups) == 4 and span.count(".") == 3 and not letters and all(len(g) <= 3 and int(g) <= 255 for g in groups),
        13 <= len(digits) <= 19 and not letters,
        13 <= len(digits) <= 19 and not letters and luhn(digits),
        9 <= len(digits) <= 15 and not letters,
        len(groups) >= 3 and [*map(len, groups[-3:])] == [3, 3, 4] and not letters,
        "(" in span and ")" in span and span.index("(") < span.index(")"),
        span[0] == "+",
        len(digits) < 9 and not sign,
        len(groups) == 1 and not sign,
        min(len(span), 40) / 20,
    ]


@dataclass(frozen=True)
class Zone:
    """Candidate spans of a zone or a part of it: atom bounds within the part, features, and code points."""

    first: int
    atoms: int
    spans: list[tuple[int, int]]
    places: list[tuple[int, int]]
    features: np.ndarray


def candidates(text: str, start: int, end: int) -> Iterator[Zone]:
    """The zone's candidate spans, in parts of bounded size for a very long one.

    A part holds the spans that begin in its first ``20 * LONGEST`` atoms and reaches far enough
    for the longest of them, so each span of the zone is in exactly one part.
    """
    atoms = [m.span() for m in _ATOM.finditer(text, start, end)]
    for first in range(0, len(atoms), 20 * LONGEST):
        part = atoms[first : first + 21 * LONGEST - 1]
        spans = [
            (i, j)
            for i in range(min(20 * LONGEST, len(part)))
            for j in range(i + 1, min(i + LONGEST, len(part)) + 1)
            if not text[part[i][0]].isspace() and not text[part[j - 1][0]].isspace()
        ]
        places = [(part[i][0], part[j - 1][1]) for i, j in spans]
        yield Zone(first, len(part), spans, places, np.array([features(text, *p) for p in places], float))


def _marginals(zone: Zone, scores: np.ndarray) -> np.ndarray:
    """Probability of each span and kind under the field; an atom outside all spans scores 0."""
    forward, backward = np.full(zone.atoms + 1, -np.inf), np.full(zone.atoms + 1, -np.inf)
    forward[0] = backward[-1] = 0.0
    total = np.logaddexp.reduce(scores, axis=1)
    by_end = sorted(range(len(zone.spans)), key=lambda s: zone.spans[s][1])
    at = 0
    for end in range(1, zone.atoms + 1):
        forward[end] = np.logaddexp(forward[end], forward[end - 1])
        while at < len(by_end) and zone.spans[by_end[at]][1] == end:
            forward[end] = np.logaddexp(forward[end], forward[zone.spans[by_end[at]][0]] + total[by_end[at]])
            at += 1
    at = len(zone.spans) - 1
    for start in range(zone.atoms - 1, -1, -1):
        backward[start] = backward[start + 1]
        while at >= 0 and zone.spans[at][0] == start:
            backward[start] = np.logaddexp(backward[start], backward[zone.spans[at][1]] + total[at])
            at -= 1
    a, b = np.array(zone.spans).T
    return np.exp((forward[a] + backward[b])[:, None] + scores - forward[-1])


def fit_field(texts: list[str], rounds: int = 60) -> np.ndarray:
    """Weights (features x kinds) that make the pattern spans of ``texts`` most likely.

    Phone numbers are seen a second time without their country code and keep their label, so
    that the field learns the national form, which the patterns don't know.
    """
    examples: list[tuple[Zone, np.ndarray]] = []
    for text in texts:
        found = pattern_spans(text)
        shown = [(text, found)]
        for kind, a, b in found:
            if kind == 3 and (national := re.sub(r"^\+[0-9]{1,3}[\x20.-]?", "", text[a:b])) and len(digits_of(national)) >= 9:
                near = text[max(0, a - 20) : a]
                shown.append((near + national + text[b : b + 20], [(3, len(near), len(near) + len(national))]))
        for own, spans in shown:
            wanted = {(a, b): kind for kind, a, b in reversed(spans)}
            for start, end in zones(own, []):
                for zone in candidates(own, start, end):
                    if zone.spans:
                        label = np.zeros((len(zone.spans), len(KINDS)))
                        for i, place in enumerate(zone.places):
                            if place in wanted:
                                label[i, wanted[place]] = 1
                        examples.append((zone, label))
    width = len(features("0", 0, 1))
    weights, moment = np.zeros((width, len(KINDS))), np.full((width, len(KINDS)), 1e-6)
    weights[0] = -3.0
    for _ in range(rounds if examples else 0):
        slope = -0.05 * weights
        for zone, label in examples:
            slope += zone.features.T @ (label - _marginals(zone, zone.features @ weights))
        moment += slope**2
        weights += slope / np.sqrt(moment)
    return weights


def best_spans(zone: Zone, weights: np.ndarray, later: Iterable[Zone] = ()) -> list[Span]:
    """The most probable non-overlapping spans of a zone, each worth ``MARGIN`` at least.

    ``later`` are the further parts of a long zone; only one part's features are held at a time.
    """
    best: list[float] = [0.0]
    back: list[tuple[int, Span] | None] = [None]
    at = 0

    def settle(end: int) -> None:
        """Spans come by start, so what ends up to the next start is final."""
        nonlocal at
        while at < end:
            at += 1
            if best[at - 1] >= best[at]:
                best[at], back[at] = best[at - 1], None

    for part in chain([zone], later):
        more = part.first + part.atoms + 1 - len(best)
        best += [0.0] * more
        back += [None] * more
        if not part.spans:
            continue
        scores = part.features @ weights - MARGIN
        kinds, gains = scores.argmax(axis=1), scores.max(axis=1)
        for i in np.flatnonzero(gains > 0):
            start, end = (part.first + x for x in part.spans[i])
            settle(start)
            if best[start] + gains[i] > best[end]:
                best[end], back[end] = best[start] + float(gains[i]), (start, (int(kinds[i]), *part.places[i]))
    settle(len(best) - 1)
    spans, end = [], len(best) - 1
    while end > 0:
        if step := back[end]:
            end = step[0]
            spans.append(step[1])
        else:
            end -= 1
    return spans


def all_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and those with the field's additions, both by kind and start."""
    base = pattern_spans(text)
    added: list[Span] = []
    for zone in zones(text, base):
        parts = candidates(text, *zone)
        added += best_spans(next(parts), weights, parts)
    return base, sorted(base + added)


def train_field(docs: DataFrame) -> np.ndarray:
    """Fit the field on a bounded sample: ``TRAINING_DOCUMENTS`` texts that hold digits or @,
    at most 20,000 characters long, chosen by a hash of their text."""
    rows = texts_of(docs).where(F.col("text").rlike("[0-9@]") & (F.length("text") <= 20_000)).select("text").distinct()
    return fit_field([r.text for r in rows.orderBy(F.xxhash64("text"), "text").limit(TRAINING_DOCUMENTS).collect()])


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``base`` and ``spans`` (arrays of kind, start, end; code
    points, end exclusive) and ``masked``, the text with each span replaced by its kind in brackets.

    Null and empty texts have no spans; repeated rows each get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        weights = shared.value
        for batch in in_slices(batches):
            texts = batch.column("text").to_pylist()
            found = [all_spans(t, weights) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([named(base) for base, _ in found], pa.list_(span)),
                    pa.array([named(spans) for _, spans in found], pa.list_(span)),
                    pa.array([masked(t, spans) for t, (_, spans) in zip(texts, found)], pa.string()),
                ],
                ["doc_id", "base", "spans", "masked"],
            )

    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts_of(docs).mapInArrow(find, f"doc_id {kind}, base {spans}, spans {spans}, masked string")


def masked_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; all columns and null texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    at = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        weights = shared.value
        for batch in in_slices(batches):
            texts = [t and masked(t, all_spans(t, weights)[1]) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(mask, docs.schema)


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with spans replaced by ``[kind]``; overlapping ones become one, of the first's kind."""
    parts, done = [], 0
    for a, b, kind in sorted((a, b, kind) for kind, a, b in spans):
        if a >= done:
            parts += [text[done:a], f"[{KINDS[kind]}]"]
        done = max(done, b)
    return "".join([*parts, text[done:]])


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern spans, and all spans."""
    docs = read_table(spark, root, "documents")
    found = find_personal_data(docs, train_field(docs))
    listed = lambda c: F.concat_ws(",", F.transform(c, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
