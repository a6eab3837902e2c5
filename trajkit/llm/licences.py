"""Detect licence texts and notices in documents, tolerating filled-in names and changed words."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    array_union,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trajkit.llm.arrays import run_boundaries
from trajkit.llm.licence_notices import NOTICES
from trajkit.llm.steps import select_id_and_text
from trajkit.llm.suffix_automaton import SuffixAutomaton
from trajkit.llm.words import LETTERS_AND_DIGITS, Words, split_batches

_SCAN_SCHEMA = """doc_id long, n_words long, mentions array<struct<label: string, start: long>>,
    spans array<struct<label: string, start: long, end: long, template_start: long, template_end: long,
        coverage: double, earns_label: boolean>>, tagged array<string>"""

# Source files declare licences with SPDX expressions, such as "(MIT OR GPL-2.0+ WITH Linux-syscall-note)".
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_NAME = r"[A-Za-z0-9](?:[\w.:-]*\w)?"
_SPDX_EXPRESSION = rf"{_SPDX_TAG}[ \t(]*({_SPDX_NAME}(?:[+ \t)]+(?i:AND|OR|WITH)[ \t(]+{_SPDX_NAME})*+)"
_NON_LICENCE_PATTERN = (
    rf"\b(and|or|with\s+{_SPDX_NAME}|\w+ref-{_SPDX_NAME})(?![\w-])|-only\b|-or-later\b"
)


@dataclass(frozen=True)
class LicenceRules:
    """Licence matching configuration. ``templates`` and ``phrases`` are (label, text) pairs.

    A phrase must match word for word. A template, which may be a full licence text, is matched by chaining exact
    matches of at least ``min_match`` words, in order and at most ``max_gap`` words apart. Its label is assigned if the
    chain covers ``min_coverage`` of its words and each required span in ``[[double brackets]]`` lies within one match.
    """

    templates: Sequence[tuple[str, str]] = NOTICES
    phrases: Sequence[tuple[str, str]] = ()
    min_match: int = 4
    max_gap: int = 20
    min_coverage: float = 0.9


class _MatchChain(NamedTuple):
    """One or more matches that occur in the same order in a document and a template.

    ``held`` is a bitmask of the template's required spans that are contained in one of the matches.
    """

    covered: int
    start: int
    end: int
    template_start: int
    template_end: int
    held: int = 0


def _chain_matches(matches: list[_MatchChain], max_gap: int) -> list[_MatchChain]:
    """Return the highest-coverage chain ending at each match. ``matches`` are for one template, sorted by end."""
    chains: list[_MatchChain] = []
    for match in matches:
        best = match
        for prev in reversed(chains):
            if match.start - prev.end > max_gap:
                break
            added = min(
                match.covered,
                match.end - prev.end,
                match.template_end - prev.template_end,
            )
            is_within_gap = match.template_start - prev.template_end <= max_gap
            if added > 0 and is_within_gap and prev.covered + added > best.covered:
                ends = {"end": match.end, "template_end": match.template_end}
                best = prev._replace(
                    covered=prev.covered + added, held=prev.held | match.held, **ends
                )
        chains.append(best)
    return chains


def _parse_required_spans(template: str) -> list[list[int]]:
    """Return the start and end word offsets of each span in double brackets."""
    parts = Words.of(pa.array(re.split(r"\[\[|]]", template)), LETTERS_AND_DIGITS)
    return parts.bounds[1:-1].reshape(-1, 2).tolist()


def _bigram_codes(tokens: np.ndarray) -> pa.Array:
    """Encode each token and its predecessor as one 64-bit integer."""
    return pa.array((np.roll(tokens, 1).astype(np.int64) << 32) | tokens)


class LicenceScanner:
    """Matches a task's documents against one word-level suffix automaton built from all templates and phrases."""

    def __init__(self, rules: LicenceRules):
        self._rules = rules
        self._labels = [label for label, _ in (*rules.templates, *rules.phrases)]
        texts = pa.array(
            [text for _, text in (*rules.templates, *rules.phrases)], pa.string()
        )
        words = Words.of(texts, LETTERS_AND_DIGITS, lower=True)
        tokens, self._vocabulary = words.numbered()
        sequences = [part.tolist() for part in np.split(tokens, words.bounds[1:-1])]
        self._sizes = words.counts.tolist()
        self._required = [_parse_required_spans(text) for _, text in rules.templates]
        self._shortest = max(1, min([rules.min_match, *self._sizes]))
        self._automaton = SuffixAutomaton(sequences)
        self._neighbours = _bigram_codes(tokens)

    def _runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, start, tokens) for each run of in-vocabulary words long enough to contain a match.

        A match cannot span an unknown word or bigram, so this prefilter leaves little input for the automaton.
        """
        tokens = pc.index_in(words.strings, self._vocabulary).fill_null(-1).to_numpy()
        known = np.flatnonzero(tokens >= 0)
        text_indices = np.searchsorted(words.bounds, known, side="right") - 1
        is_unknown_bigram = ~pc.is_in(
            _bigram_codes(tokens[known]), self._neighbours
        ).to_numpy(zero_copy_only=False)
        bounds = run_boundaries(
            text_indices, known - np.arange(len(known)), np.cumsum(is_unknown_bigram)
        )
        for run in np.flatnonzero(np.diff(bounds) >= self._shortest):
            first = known[bounds[run]]
            last = known[bounds[run + 1] - 1]
            text_idx = text_indices[bounds[run]]
            yield int(text_idx), int(first - words.bounds[text_idx]), tokens[
                first : last + 1
            ].tolist()

    def _held(self, template_idx: int, match: _MatchChain) -> int:
        contained = (
            match.template_start <= start and end <= match.template_end
            for start, end in self._required[template_idx]
        )
        return sum(is_contained << bit for bit, is_contained in enumerate(contained))

    def _stream(
        self,
        start: int,
        tokens: list[int],
        mentions: list[dict],
        matches: dict[int, list[_MatchChain]],
    ) -> None:
        """Append a run's phrase matches to ``mentions`` and its long enough maximal template matches to ``matches``."""
        previous: dict[tuple[int, int], _MatchChain] = {}
        for end, (length, state) in enumerate(
            self._automaton.matching_statistics([*tokens, -1]), start + 1
        ):
            current = {}
            # Follow suffix links to the shorter matches that also end here, at other offsets or in other templates.
            while length >= self._shortest:
                for rule_idx, pos in self._automaton.places[state]:
                    current.setdefault(
                        (rule_idx, pos),
                        _MatchChain(length, end - length, end, pos - length, pos),
                    )
                state = self._automaton.link[state]
                length = self._automaton.longest[state]
            for (rule_idx, pos), match in previous.items():
                if rule_idx >= len(self._rules.templates):
                    if match.covered == self._sizes[rule_idx]:
                        mentions.append(
                            {"label": self._labels[rule_idx], "start": match.start}
                        )
                elif (rule_idx, pos + 1) not in current and match.covered >= min(
                    self._rules.min_match, self._sizes[rule_idx]
                ):
                    matches[rule_idx].append(
                        match._replace(held=self._held(rule_idx, match))
                    )
            previous = current

    def _spans(self, matches: dict[int, list[_MatchChain]]) -> list[dict]:
        """Select non-overlapping spans, preferring the longest that qualifies for a label, then the highest coverage."""
        candidates = []
        for template_idx, template_matches in sorted(matches.items()):
            for chain in _chain_matches(template_matches, self._rules.max_gap):
                coverage = chain.covered / self._sizes[template_idx]
                has_required = chain.held.bit_count() == len(
                    self._required[template_idx]
                )
                result = {
                    "coverage": coverage,
                    "earns_label": has_required
                    and coverage >= self._rules.min_coverage,
                }
                candidates.append(
                    {"label": self._labels[template_idx], **result, **chain._asdict()}
                )
        used_positions, spans = set(), []
        for candidate in sorted(
            candidates,
            key=lambda span: (
                -span["covered"] * span["earns_label"],
                -span["coverage"],
            ),
        ):
            if used_positions.isdisjoint(
                positions := range(candidate["start"], candidate["end"])
            ):
                used_positions.update(positions)
                spans.append(candidate)
        return sorted(spans, key=lambda span: span["start"])

    def scan(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, list[list[dict]], list[list[dict]]]:
        """Return the word count, phrase mentions and template spans of each text."""
        words = Words.of(texts, LETTERS_AND_DIGITS, lower=True)
        mentions = [[] for _ in range(len(texts))]
        matches = [defaultdict(list) for _ in range(len(texts))]
        for text_idx, start, tokens in self._runs(words):
            self._stream(start, tokens, mentions[text_idx], matches[text_idx])
        return words.counts, mentions, list(map(self._spans, matches))


def _extract_spdx_licences(text: Column) -> Column:
    """Extract the IDs of listed licences from the text's SPDX expressions, without '-only' or '-or-later' suffixes."""
    expressions = when(
        text.contains(_SPDX_TAG), regexp_extract_all(text, lit(_SPDX_EXPRESSION))
    )
    names = regexp_replace(
        lower(concat_ws(" ", expressions)), _NON_LICENCE_PATTERN, " "
    )
    return array_distinct(regexp_extract_all(names, lit(_SPDX_NAME), 0))


def scan_licences(docs: DataFrame, rules: LicenceRules = LicenceRules()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions``, ``spans``, ``tagged``, ``labels`` and ``score`` for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, and are indexed from 0.
    ``mentions`` lists every occurrence of a phrase. ``spans`` lists the ranges that match a template, with the fraction
    of the template they cover; among overlapping spans the best is kept, and ties go to the earlier template.
    ``tagged`` lists every licence named in an SPDX expression. ``labels`` is the sorted union of those licences and the
    labels of the mentions and qualifying spans. ``score`` is the maximum coverage; a mention or a tag counts as 1.

    Texts are scanned in full, without a shuffle. A null or empty text has no words, no labels and a score of 0. IDs are
    passed through, so they may be null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(rules)
        for batch in split_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], *scanner.scan(batch["text"]), batch["tagged"]],
                arrow_schema,
            )

    span_labels = F.filter("spans", lambda span: span["earns_label"])["label"]
    explicit_labels = concat("mentions.label", "tagged")
    score = when(size(explicit_labels) > 0, 1.0).otherwise(
        zeroifnull(array_max("spans.coverage"))
    )
    scanned = (
        select_id_and_text(docs)
        .withColumn("tagged", _extract_spdx_licences(col("text")))
        .mapInArrow(scan_partition, schema)
    )
    return scanned.withColumns(
        {
            "labels": array_sort(array_union(explicit_labels, span_labels)),
            "score": score,
        }
    )
