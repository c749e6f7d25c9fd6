"""Detect and mask PII using regex matching, checksum validation and context-based scoring.

Each batch is prefiltered with Arrow regex matching, so only matching texts are processed in Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.llm.words import apply_text_udf

MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_CONTEXT_WEIGHT = 0.35
# Context words that suggest a nearby number is a false positive.
_NON_PII_CONTEXT_WORDS = frozenset(
    "build invoice isbn order serial sku tracking version".split()
)

_SPAN_TYPE = pa.struct(
    {"kind": "string", "start": "int64", "end": "int64", "score": "float64"}
)


def _extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0


def passes_mod97(span: str) -> bool:
    iban = span.replace(" ", "")
    rotated = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(rotated) % 97 == 1


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda span: min_digits <= len(
        _extract_digits(span)
    ) <= max_digits and passes_luhn(_extract_digits(span))


def _is_valid_ipv4(span: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_ssn(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recogniser:
    """A PII pattern valid in both Python and RE2. An optional ``span`` group narrows the match.

    Spans from a ``base`` recogniser are reported regardless of score. ``not_after`` lists
    characters that cannot precede a match, which keeps the search linear on long runs of them.
    """

    kind: str
    pattern: str
    score: float
    context: str = ""
    confirms: Callable[[str], bool] = bool
    not_after: str = ""
    base: bool = False

    def _proposals(self, text: str) -> Iterator[tuple[int, int]]:
        regex = re.compile(self.pattern, re.ASCII)
        lookbehind = f"(?<![{self.not_after}])" if self.not_after else ""
        guarded_regex = re.compile(lookbehind + self.pattern, re.ASCII)
        position = 0
        while match := regex.match(text, position) or guarded_regex.search(
            text, position
        ):
            yield match.span(regex.groupindex.get("span", 0))
            position = match.end()

    def spans(self, text: str) -> Iterator[dict]:
        for start, end in self._proposals(text):
            if self.confirms(text[start:end]):
                before = text[max(start - _CONTEXT_CHARS, 0) : start]
                after = text[end : end + _CONTEXT_CHARS]
                nearby_words = set(
                    re.findall(r"[^\W\d_]+", f"{before} {after}".lower())
                )
                boost = bool(nearby_words.intersection(self.context.split())) - bool(
                    nearby_words & _NON_PII_CONTEXT_WORDS
                )
                score = min(max(self.score + boost * _CONTEXT_WEIGHT, 0.0), 1.0)
                yield {
                    "kind": self.kind,
                    "start": start,
                    "end": end,
                    "score": round(score, 2),
                }


_EMAIL_LOCAL_CHARS = "A-Za-z0-9._%+-"
_DIGIT_RUN = "[0-9](?:[ -]?[0-9])+"
_CARD_WORDS = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_PHONE_WORDS = (
    "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone"
)

RECOGNISERS = (
    Recogniser(
        "email",
        rf"[{_EMAIL_LOCAL_CHARS}]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        score=0.9,
        context="contact correo courriel email kontakt mail",
        not_after=_EMAIL_LOCAL_CHARS,
        base=True,
    ),
    Recogniser(
        "ip",
        r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        score=0.6,
        context="address adresse client dirección host ip server",
        confirms=_is_valid_ipv4,
        not_after="0-9",
        base=True,
    ),
    Recogniser(
        "card", _DIGIT_RUN, 0.8, _CARD_WORDS, _make_card_validator(16, 19), base=True
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        context=_PHONE_WORDS,
        confirms=lambda span: 8 <= len(_extract_digits(span)) <= 15,
        base=True,
    ),
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        score=0.9,
        context="account bank compte cuenta iban konto",
        confirms=passes_mod97,
    ),
    Recogniser(
        "short_card", _DIGIT_RUN, 0.3, _CARD_WORDS, _make_card_validator(13, 15)
    ),
    Recogniser(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.5,
        "security social ssn",
        _is_valid_ssn,
    ),
    Recogniser(
        "local_phone",
        r"(?:\([0-9]{2,5}\) ?|\b[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b",
        score=0.2,
        context=_PHONE_WORDS,
        confirms=lambda span: 9 <= len(_extract_digits(span)) <= 12,
    ),
    Recogniser(
        "access_key", r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b", 0.9, "access key secret"
    ),
    Recogniser(
        "secret",
        r"""(?i:password|passwd|secret|token|api_?key)["']? ?[=:] ?["']?(?P<span>[\w+/-]{8,})""",
        score=0.5,
        context="apikey key passwd password secret token",
        confirms=lambda span: not span.isalpha(),
    ),
)


def _find_spans(
    texts: pa.Array, recognisers: Sequence[Recogniser], min_score: float
) -> list[list]:
    """Return each text's spans by recogniser, then start. Skip fully covered non-base spans."""
    match_matrix = np.array(
        [pc.match_substring_regex(texts, rec.pattern) for rec in recognisers]
    )
    spans_by_text: list[list] = [[] for _ in range(len(texts))]
    for index in np.flatnonzero(match_matrix.any(axis=0)):
        text = texts[index].as_py()
        covered = np.zeros(len(text), dtype=bool)
        for recogniser, has_match in zip(
            recognisers, match_matrix[:, index], strict=True
        ):
            for span in recogniser.spans(text) if has_match else ():
                span_slice = slice(span["start"], span["end"])
                if (
                    recogniser.base
                    or span["score"] >= min_score
                    and not covered[span_slice].all()
                ):
                    covered[span_slice] = True
                    spans_by_text[index].append(span)
    return spans_by_text


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``: the (``kind``, ``start``, ``end``, ``score``) of PII in each full ``text``.

    Offsets are in code points, with ``end`` exclusive. Matches of one kind are leftmost and
    non-overlapping; those that fail validation are not retried. Null or empty text has no spans.
    Rows are processed independently, and an existing ``spans`` column is overwritten.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _find_spans(texts, recognisers, min_score), pa.list_(_SPAN_TYPE)
        )

    return_type = (
        "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
    )
    return docs.withColumn("spans", apply_text_udf(docs, detect_batch, return_type))


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= position:
            parts += text[position : span["start"]], f"[{span['kind'].upper()}]"
        position = max(position, span["end"])
    return "".join(parts) + text[position:]


def mask_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace ``find_personal_data`` spans in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans share one placeholder. No rows are dropped, and texts without spans,
    including nulls, are unchanged.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        text_spans = zip(texts, _find_spans(texts, recognisers, min_score), strict=True)
        masked = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in text_spans
        ]
        return pa.array(masked, pa.string())

    return docs.withColumn(
        "text", F.coalesce(apply_text_udf(docs, mask_batch, "string"), "text")
    )
