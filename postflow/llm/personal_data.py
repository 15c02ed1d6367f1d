"""Detect personal data (PII) using regex rules for standard formats and a semi-Markov CRF for formats they miss.

The model can be trained on any table of labelled snippets. If none is available, ``build_weakly_labelled_snippets``
generates one from the corpus by weak supervision: rule matches in their original context, augmented with common
alternative formats and with similar-looking non-PII numbers as hard negatives.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from postflow.llm import semi_crf
from postflow.llm.batches import BatchResult, map_texts
from postflow.llm.documents import deterministic_uniform
from postflow.llm.semi_crf import Example, Segments, SemiMarkovCrf
from postflow.llm.span_features import TokenizedLine, luhn_sum
from postflow.llm.spans import SPANS_TYPE, Rule, Span, find_matching_spans


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _has_domain(match: re.Match[str]) -> bool:
    return match[1] is not None


def _is_ip_address(match: re.Match[str]) -> bool:
    """Validate the octets as strings, since they may exceed Python's digit limit for int conversion."""
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(match: re.Match[str]) -> bool:
    return 16 <= len(digits := _digits(match[0])) <= 19 and luhn_sum(digits) % 10 == 0


# Standard formats. The first two patterns skip a non-matching run entirely, so they take linear time on long runs.
RULES = (
    Rule(
        "email",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        _has_domain,
    ),
    Rule("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    Rule("card", re.compile(r"[0-9](?:[\x20-]?[0-9])++"), _is_card_number),
    Rule(
        "phone",
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda match: 8 <= len(_digits(match[0])) <= 15,
    ),
)
KINDS = tuple(rule.kind for rule in RULES)

# Every entity of these kinds contains a match for this pattern, regardless of format.
ANCHOR = r"[0-9@]|[\[(]at[\])]"

# Regex substitutions that produce alternative formats: obfuscated addresses, national numbers and grouped digits.
_OBFUSCATIONS = {
    "email": (
        ("@", " [at] "),
        ("@", "(at)"),
        ("@", " @ "),
        (r"@(.*)\.", r" [at] \1 [dot] "),
    ),
    "ip": ((r"\.", "[.]"), (r"\.(\d+)$", r"[.]\1")),
    "card": (
        (r"(\d{4})[ -]?(?=\d)", r"\1 "),
        (r"(\d{4})[ -]?(?=\d)", r"\1-"),
        (r"(\d{4})[ -]?(?=\d)", r"\1."),
    ),
    "phone": (
        (r"^\+\d{1,3}[ .-]", ""),
        (r"^.*(\d{3})\D*(\d{3})\D*(\d{4})$", r"(\1) \2-\3"),
        (r"^.*(\d{3})\D*(\d{3})\D*(\d{4})$", r"\1-\2-\3"),
        (r"^.*(\d{3})\D*(\d{3})\D*(\d{4})$", r"\1.\2.\3"),
    ),
}

# Non-PII numbers, where # is any digit: dates, times, amounts, versions, references and ranges.
_HARD_NEGATIVE_TEMPLATES = (
    "20##-0#-1#",
    "1#.0#.20##",
    "0#/1#/19##",
    "20##-0#-2# 1#:3#:0#",
    "$#,###.##",
    "#,###,###,###",
    "##.####",
    "v#.##.#",
    "#.#.#",
    "3##.4##.5##.6##",
    "ISBN 978-#-###-#####-#",
    "(19##) ###-###",
    "19##-20##",
    "+##.#%",
    "#######",
    "## @ #.##",
)
_CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class Tagger:
    """A trained model that tags single-line entities of the given ``kinds``, up to ``max_tokens`` tokens long."""

    crf: SemiMarkovCrf
    kinds: tuple[str, ...]
    anchor: re.Pattern[str]
    max_tokens: int

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the entity spans in ``text``. Lines without an anchor cannot contain an entity and are skipped."""
        for start, end in _find_anchored_lines(text, self.anchor):
            line = TokenizedLine(text[start:end], self.anchor)
            for token_start, token_end, label in self.crf.decode(
                line.n_tokens, line.segments(self.max_tokens)
            ):
                yield Span(
                    self.kinds[label - 1],
                    start + int(line.starts[token_start]),
                    start + int(line.ends[token_end - 1]),
                )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Detect PII in each row and return ``doc_id``, ``rule_spans``, ``model_spans`` and ``added_spans``.

    ``added_spans`` are the model spans that overlap no rule span. Null and empty texts have no spans, duplicate rows
    are each scanned, and null ids are preserved. The broadcast model has a fixed size, and no shuffle is needed.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (tagger.crf.weights, tagger.crf.transitions)
    )
    settings = tagger.kinds, tagger.anchor, tagger.max_tokens

    def scan_batch(texts: pa.Array) -> BatchResult:
        strings = texts.to_pylist()
        model = Tagger(SemiMarkovCrf(*broadcast_params.value), *settings)
        rule_spans = [_find_rule_spans(text) for text in strings]
        model_spans = [list(model.spans(text)) for text in strings]
        return None, [
            rule_spans,
            model_spans,
            list(map(_drop_overlapping_spans, model_spans, rule_spans)),
        ]

    added_schema = (
        f"rule_spans {SPANS_TYPE}, model_spans {SPANS_TYPE}, added_spans {SPANS_TYPE}"
    )
    return map_texts(docs.select("doc_id", "text"), scan_batch, added_schema)


def build_weakly_labelled_snippets(
    docs: DataFrame, max_documents: int = 20_000
) -> DataFrame:
    """Generate training snippets (``text``, ``spans``) from a sample of about ``max_documents`` documents."""
    sample = docs.where(
        deterministic_uniform("text") * docs.count() < max_documents
    ).select("text")
    return map_texts(
        sample, _generate_batch_snippets, f"snippet string, spans {SPANS_TYPE}"
    ).toDF("text", "spans")


def train_tagger(
    snippets: DataFrame,
    kinds: Sequence[str] = KINDS,
    anchor: str = ANCHOR,
    max_tokens: int = 16,
    max_snippets: int = 3000,
) -> Tagger:
    """Fit a tagger on at most ``max_snippets`` distinct rows, each with a short ``text`` and all of its ``spans``.

    A snippet is skipped if any span is not a valid candidate: too long, missing the ``anchor`` or not aligned to
    token boundaries. A tagger trained on no snippets predicts no entities.
    """
    labelled = snippets.select("text", "spans").dropna().distinct()
    sample = labelled.orderBy(F.xxhash64("text"), "spans").limit(max_snippets).collect()
    pattern = re.compile(anchor)
    examples = [
        example
        for row in sample
        for example in _build_examples(row, kinds, pattern, max_tokens)
    ]
    return Tagger(
        semi_crf.fit(examples, len(kinds) + 1), tuple(kinds), pattern, max_tokens
    )


def _build_examples(
    snippet: Row, kinds: Sequence[str], anchor: re.Pattern[str], max_tokens: int
) -> Iterator[Example]:
    for start, end in _find_anchored_lines(snippet["text"], anchor):
        line = TokenizedLine(snippet["text"][start:end], anchor)
        segments = Segments(*map(np.concatenate, zip(*line.segments(max_tokens))))
        starts = start + line.starts[segments.starts]
        ends = start + line.ends[segments.ends - 1]
        spans = [span for span in snippet["spans"] if start <= span["start"] < end]
        labels = np.zeros(len(starts), np.int8)
        for span in spans:
            labels[(starts == span["start"]) & (ends == span["end"])] = (
                kinds.index(span["kind"]) + 1
            )
        if np.count_nonzero(labels) == len(spans):
            yield Example(line.n_tokens, segments, labels)


def _find_anchored_lines(
    text: str, anchor: re.Pattern[str]
) -> Iterator[tuple[int, int]]:
    end = 0
    while match := anchor.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, end


def _find_rule_spans(text: str) -> list[Span]:
    """Apply the rules to anchored lines only, since no rule matches across lines or without an anchor."""
    return [
        span
        for line in _find_anchored_lines(text, re.compile(ANCHOR))
        for span in find_matching_spans(RULES, text, *line)
    ]


def _drop_overlapping_spans(spans: list[Span], others: list[Span]) -> list[Span]:
    covered = np.zeros(max((span.end for span in others), default=0), bool)
    for span in others:
        covered[span.start : span.end] = True
    return [span for span in spans if not covered[span.start : span.end].any()]


def _generate_batch_snippets(texts: pa.Array) -> BatchResult:
    snippets = [
        (i, *snippet)
        for i, text in enumerate(texts.to_pylist())
        for snippet in _generate_snippets(text)
    ]
    row_indices, *columns = zip(*snippets) if snippets else ((), (), ())
    return np.array(row_indices, np.int64), columns


def _generate_snippets(text: str) -> Iterator[tuple[str, list[Span]]]:
    """Yield the original, obfuscated and hard-negative variants of each rule match, with context from its line.

    An anchored line with no rule matches yields one snippet without spans.
    """
    anchor = re.compile(ANCHOR)
    for start, end in _find_anchored_lines(text, anchor):
        spans = sorted(
            find_matching_spans(RULES, text, start, end), key=lambda span: span.start
        )
        if not spans:
            offset = anchor.search(text, start, end).start()
            yield text[
                max(start, offset - _CONTEXT_CHARACTERS) : min(
                    end, offset + _CONTEXT_CHARACTERS
                )
            ], []
        for prev_end, span, next_start in zip(
            [start, *(s.end for s in spans)],
            spans,
            [*(s.start for s in spans[1:]), end],
        ):
            prefix = text[max(prev_end, span.start - _CONTEXT_CHARACTERS) : span.start]
            suffix = text[span.end : min(next_start, span.end + _CONTEXT_CHARACTERS)]
            for variant, is_pii in _generate_variants(
                span.kind, text[span.start : span.end]
            ):
                snippet_span = Span(span.kind, len(prefix), len(prefix) + len(variant))
                yield prefix + variant + suffix, [snippet_span] if is_pii else []


def _generate_variants(kind: str, matched_text: str) -> Iterator[tuple[str, bool]]:
    choose = random.Random(matched_text).choice
    yield matched_text, True
    yield re.sub(*choose(_OBFUSCATIONS[kind]), matched_text), True
    yield re.sub(
        "#", lambda _: choose("0123456789"), choose(_HARD_NEGATIVE_TEMPLATES)
    ), False
    if kind == "card":
        invalid_card = matched_text[:-1] + choose(
            "0123456789".replace(matched_text[-1], "")
        )
        yield choose(
            [invalid_card, re.sub(*choose(_OBFUSCATIONS[kind]), invalid_card)]
        ), False
