"""Personal data by a semi-Markov conditional random field.

Addresses and numbers in their fixed form come from patterns. The field finds
what the patterns miss: phone numbers without a country code, cards in unusual
groups, addresses written to hide from harvesters. It scores whole candidate
segments by features of the entire span (its shape, digits, separators, check
digit and neighbours), and one pass of dynamic programming over segments of a
bounded length chooses boundaries and kinds together.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.llm.spans import KINDS, Span, fixed_spans, luhn

MAX_TOKENS = 16
MAX_DIGITS = 19
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")
_TRIGGER = re.compile(r"[0-9@]|[(\[](?:at|dot|\.)[)\]]")
_SIGN = re.compile(r"@|[(\[]at[)\]]")
# A line break, or a run of words without digits or signs.
_STOP = re.compile(r"\n|(?:\s[^\W\d_]{2,}){3}")


@dataclass(frozen=True)
class SegmentField:
    """Weights by (kind, feature)."""

    weights: dict[tuple[str, str], float]

    def score(self, kind: str, features: list[str]) -> float:
        get = self.weights.get
        return sum(get((kind, f), 0.0) for f in features)


def _features(text: str, start: int, end: int) -> list[str]:
    """Features of the whole span and of the characters beside it."""
    span = text[start:end]
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", span))
    joints = "".join(sorted(set(re.sub(r"[\w]", "", span))))
    before, after = text[start - 1:start] or " ", text[end:end + 1] or " "
    side = lambda c: "word" if c.isalnum() or c in "_=" else "blank" if c.isspace() else "mark"
    return ["bias", f"shape {shape[:40]}", f"digits {len(digits)}", f"groups {[len(g) for g in groups][:6]}",
            f"joints {joints}", f"check {len(digits) >= 16 and luhn(digits)}", f"sign {bool(_SIGN.search(span))}",
            f"ends {side(span[0])} {side(span[-1])}", f"sides {side(before)} {side(after)}",
            f"letters {bool(re.search(r'[^\W\d_]', span))}",
            f"bytes {len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups)}"]


def _candidates(text: str) -> Iterator[list[tuple[int, int, int, list[str]]]]:
    """For every token the segments ``(last token, start, end, features)`` from it on that may be personal data."""
    tokens = [m.span() for m in _TOKEN.finditer(text)]
    digits = list(accumulate((("0" <= c <= "9") for c in text), initial=0))
    apart = lambda at: not text[at:at + 1].isalnum()
    for i, (start, _) in enumerate(tokens):
        out: list[tuple[int, int, int, list[str]]] = []
        opens = not start or text[start - 1].isspace() or text[start - 1] in "\"'([{<:=,;"
        for j in range(i, min(len(tokens), i + MAX_TOKENS) if opens else i):
            end = tokens[j][1]
            held = digits[end] - digits[start]
            if held > MAX_DIGITS:
                break
            if apart(end) and (held >= 7 or _SIGN.search(text, start, end) or text.count("[.]", start, end) == 3):
                out.append((j, start, end, _features(text, start, end)))
        yield out


def best_segments(text: str, field: SegmentField) -> list[Span]:
    """The segmentation of ``text`` with the highest score; tokens outside any segment score 0."""
    # The best score up to each token, with the last segment and where it began; segments are
    # scored as they are found, so that a long text holds few of them at a time.
    best: list[tuple[float, Span | None, int]] = [(0.0, None, 0)]
    for i, segments in enumerate(_candidates(text)):
        so_far = best[i][0]
        best += [(-math.inf, None, 0)] * (max((s[0] for s in segments), default=i) + 2 - len(best))
        if so_far >= best[i + 1][0]:
            best[i + 1] = (so_far, None, i)
        for j, start, end, features in segments:
            for kind in KINDS:
                score = so_far + field.score(kind, features)
                if score > best[j + 1][0]:
                    best[j + 1] = (score, (kind, start, end), i)
    out, j = [], len(best) - 1
    while j:
        _, span, j = best[j]
        if span:
            out.append(span)
    return out[::-1]


def _slopes(text: str, gold: set[Span], field: SegmentField) -> Counter:
    """Observed minus expected feature counts: the gradient of the log-likelihood."""
    starting = list(_candidates(text))
    n = len(starting)
    scored = [(i, j, (kind, start, end), features, math.exp(min(30.0, field.score(kind, features))))
              for i, segments in enumerate(starting) for j, start, end, features in segments for kind in KINDS]
    ahead, behind = [1.0] + [0.0] * n, [0.0] * n + [1.0]
    by_end: dict[int, list] = {}
    by_start: dict[int, list] = {}
    for s in scored:
        by_end.setdefault(s[1], []).append(s)
        by_start.setdefault(s[0], []).append(s)
    for j in range(n):
        ahead[j + 1] = ahead[j] + sum(ahead[s[0]] * s[4] for s in by_end.get(j, ()))
    for i in reversed(range(n)):
        behind[i] = behind[i + 1] + sum(behind[s[1] + 1] * s[4] for s in by_start.get(i, ()))
    slope: Counter = Counter()
    for i, j, span, features, weight in scored:
        change = (span in gold) - ahead[i] * weight * behind[j + 1] / ahead[n]
        if abs(change) > 1e-4:
            for f in features:
                slope[span[0], f] += change
    return slope


def invented_examples(count: int, seed: int = 7) -> Iterator[tuple[str, set[Span]]]:
    """Lines with made-up personal data and with numbers that are none, for training."""
    rng = random.Random(seed)
    number = lambda pattern: re.sub("9", lambda _: str(rng.randint(0, 9)), pattern)
    word = lambda: "".join(rng.choice("aeionrstlmd") for _ in range(rng.randint(2, 9)))

    def card(pattern: str) -> str:
        while not luhn(re.sub("[^0-9]", "", made := number(pattern))):
            pass
        return made

    def unchecked(pattern: str) -> str:
        while luhn(re.sub("[^0-9]", "", made := number(pattern))):
            pass
        return made

    octet = lambda: str(rng.randint(1, 255))
    makers = [
        ("phone", lambda: number(rng.choice(["(999) 999-9999", "999-999-9999", "999.999.9999", "0099 999 9999999"]))),
        ("email", lambda: f"{word()}{rng.choice([' (at) ', ' [at] ', '(at)', ' @ '])}{word()}.{word()[:3]}"),
        ("email", lambda: f"{word()} [at] {word()} [dot] {word()[:3]}"),
        ("card", lambda: card(rng.choice(["9999.9999.9999.9999", "9999/9999/9999/9999", "9999  9999  9999  9999"]))),
        ("ip", lambda: "[.]".join(octet() for _ in range(4))),
        (None, lambda: unchecked(rng.choice(["9999999999999999", "9999.9999.9999.9999"]))),
        (None, lambda: number(rng.choice(["2099-09-09 09:99", "99,999,999", "99999999", "9.9.9", "99/99/2099", "999999999999",
                                          "9999999999", "9999-99-99 99", "2099 2099 2099", "99 999 999", "9.99 9.99 9.99"]))),
        (None, lambda: "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([18, 40])))),
        (None, lambda: f"@{word()}"),
        (None, lambda: f"{word()} @ {number('99')}"),
    ]
    for i in range(count):
        kind, make = makers[i % len(makers)]
        head, made = " ".join(word() for _ in range(rng.randint(0, 2))), make()
        head += " " if head else ""
        start = len(head)
        yield f"{head}{made} {word()}", {(kind, start, start + len(made))} if kind else set()


@lru_cache(maxsize=1)
def train_field(examples: int = 400, rounds: int = 8, penalty: float = 0.002) -> SegmentField:
    """Fit the weights on invented lines by adaptive gradient steps; the same in every process."""
    lines, squares = list(invented_examples(examples)), Counter()
    field = SegmentField({})
    for _ in range(rounds):
        for text, gold in lines:
            for key, slope in _slopes(text, gold, field).items():
                slope -= penalty * field.weights.get(key, 0.0)
                squares[key] += slope * slope
                field.weights[key] = field.weights.get(key, 0.0) + 0.5 * slope / math.sqrt(squares[key] + 1e-6)
    return field


def _regions(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Stretches of text around digits and at-signs that no fixed span covers."""
    covered, k, end = sorted((s, e) for _, s, e in taken), 0, 0
    for m in _TRIGGER.finditer(text):
        at = m.start()
        while k < len(covered) and covered[k][1] <= at:
            k += 1
        if at < end or k < len(covered) and covered[k][0] <= at:
            continue
        low = max(end, at - 40, covered[k - 1][1] if k else 0)
        high = covered[k][0] if k < len(covered) else len(text)
        # However long the stretch, it ends only where no segment can cross.
        stop = _STOP.search(text, at, high)
        end = stop.start() if stop else high
        if end - at >= 5:
            yield low, end


def find_personal(text: str | None, field: SegmentField) -> tuple[list[Span], list[Span]]:
    """Spans of fixed form, and those with the field's additions, by kind and start."""
    if not text:
        return [], []
    fixed = fixed_spans(text)
    more = [(kind, low + s, low + e) for low, high in _regions(text, fixed)
            for kind, s, e in best_segments(text[low:high], field)]
    return fixed, sorted(fixed + more, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


SPAN = "array<struct<kind:string,start:long,end:long>>"


def tag_personal(documents: DataFrame, field: SegmentField) -> DataFrame:
    """``doc_id``, the ``fixed`` spans and all ``spans`` of every row; a map without a shuffle.

    A null or empty text has none. Repeated rows are tagged alike.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_personal(t.as_py(), field) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([rows(f[i]) for f in found], kind) for i in (0, 1))],
                names=["doc_id", "fixed", "spans"])

    return documents.select("doc_id", "text").mapInArrow(tag, f"doc_id long, fixed {SPAN}, spans {SPAN}")


def mask_text(text: str | None, field: SegmentField) -> str | None:
    """The text with every span replaced by its kind in angle brackets; touching or nested spans become one."""
    out, end = [], 0
    for kind, start, stop in sorted(find_personal(text, field)[1], key=lambda s: s[1:]):
        if start >= end:
            out += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join(out) + text[end:] if out else text


def mask_personal(text: Column, field: SegmentField) -> Column:
    """A text column with personal data masked; null stays null."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: mask_text(t, field), na_action="ignore")

    return mask(text)
