from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm.corpus import run_corpus_sql, documents, random_text
from trajkit.llm import queries, queries_sql
from trajkit.llm.licence_notices import NOTICES
from trajkit.llm.licences import (
    LicenceRules,
    LicenceScanner,
    _MatchChain,
    _chain_matches,
    scan_licences,
)
from trajkit.llm.suffix_automaton import SuffixAutomaton

TOKENS = st.text("abc", max_size=14)


@given(st.lists(TOKENS, max_size=4), TOKENS)
@settings(deadline=None, database=None, max_examples=300)
def test_matching_statistics_match_brute_force_substring_search(sequences, text):
    automaton = SuffixAutomaton(sequence.encode() for sequence in sequences)
    for end, (length, state) in enumerate(
        automaton.matching_statistics(text.encode()), 1
    ):
        matched_suffixes = [
            text[start:end]
            for start in range(end)
            if any(text[start:end] in sequence for sequence in sequences)
        ]
        assert length == max(map(len, matched_suffixes), default=0)
        end_positions = (
            (i, pos)
            for i, sequence in enumerate(sequences)
            for pos in range(1, len(sequence) + 1)
        )
        assert automaton.places[state] == [
            (i, pos)
            for i, pos in end_positions
            if matched_suffixes and sequences[i][:pos].endswith(matched_suffixes[0])
        ]


@given(
    st.lists(st.text("abc", min_size=1, max_size=3), max_size=3, unique=True),
    st.text("abcd", max_size=20),
)
@settings(deadline=None, database=None)
def test_finds_all_occurrences_of_overlapping_phrases(phrases, text):
    rules = LicenceRules(
        [("long", "a b c a b c a a")],
        [(phrase, " ".join(phrase)) for phrase in phrases],
    )
    (mentions,) = LicenceScanner(rules).scan(pa.array([" ".join(text)]))[1]
    expected = [
        (phrase, start)
        for phrase in phrases
        for start in range(len(text))
        if text.startswith(phrase, start)
    ]
    assert sorted(
        (mention["label"], mention["start"]) for mention in mentions
    ) == sorted(expected)


def test_each_known_notice_gets_only_its_own_label():
    spans_per_doc = LicenceScanner(LicenceRules()).scan(
        pa.array([f"w1 {text.upper()} w2" for _, text in NOTICES])
    )[2]
    assert [
        [(span["label"], span["start"], span["coverage"]) for span in spans]
        for spans in spans_per_doc
    ] == [[(label, 1, 1.0)] for label, _ in NOTICES]


@pytest.mark.parametrize(
    ("parts", "expected"),
    [
        ([range(10), ["acme", "inc"], range(11, 30)], [(0, 31, 29 / 30)]),
        ([range(10), range(14, 30)], [(0, 26, 26 / 30)]),
        ([range(15), ["far"] * 21, range(15, 30)], [(0, 15, 0.5), (36, 51, 0.5)]),
        ([range(18, 30), range(18)], [(0, 12, 0.4), (12, 30, 0.6)]),
        ([range(30), range(30)], [(0, 30, 1.0), (30, 60, 1.0)]),
        ([range(3), ["x"], range(4, 7)], []),
    ],
)
def test_matches_are_chained_in_order_across_small_gaps(parts, expected):
    scanner = LicenceScanner(
        LicenceRules([("counting", " ".join(map(str, range(30))))])
    )
    (spans,) = scanner.scan(
        pa.array([" ".join(str(word) for part in parts for word in part)])
    )[2]
    assert [
        (span["start"], span["end"], span["coverage"]) for span in spans
    ] == expected


@given(
    st.lists(
        st.tuples(st.integers(0, 25), st.integers(0, 25), st.integers(1, 8)), max_size=6
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_best_chain_matches_exhaustive_search(match_specs):
    def compute_coverage(subset):
        gains = [
            min(b.covered, b.end - a.end, b.template_end - a.template_end)
            for a, b in pairwise(subset)
        ]
        gaps = [
            max(b.start - a.end, b.template_start - a.template_end)
            for a, b in pairwise(subset)
        ]
        return (
            subset[0].covered + sum(gains)
            if min(gains, default=1) > 0 and max(gaps, default=0) <= 3
            else 0
        )

    matches = [
        _MatchChain(size, start, start + size, template_start, template_start + size)
        for start, template_start, size in match_specs
    ]
    matches.sort(key=lambda match: match.end)
    subsets = [
        subset
        for count in range(len(matches))
        for subset in combinations(matches, count + 1)
    ]
    expected = [
        max(compute_coverage(subset) for subset in subsets if subset[-1] is match)
        for match in matches
    ]
    assert [chain.covered for chain in _chain_matches(matches, 3)] == expected


def get_longest_notice(label):
    return max(
        (text for notice_label, text in NOTICES if notice_label == label), key=len
    ).replace("\n", " ")


@pytest.mark.parametrize(
    ("label", "old", "new", "expected"),
    [
        ("gpl-2.0", "version 2", "version 1", ["gpl-1.0"]),
        ("gpl-2.0", "version 2", "version 7", []),
        ("gpl-2.0", "GNU General", "GNU Library General", ["lgpl-2.0"]),
        ("gpl-3.0", "GNU General", "GNU Imaginary General", []),
        ("apache-2.0", "2.0", "1.1", []),
        ("mpl-2.0", "2.0", "1.1", []),
        (
            "bsd-2-clause",
            "distribution. This",
            "distribution. No use on Sundays. This",
            [],
        ),
        (
            "bsd-3-clause",
            "Neither the name of the copyright holder",
            "3. Neither the name of Acme",
            ["bsd-3-clause"],
        ),
        (
            "bsd-4-clause",
            "developed by",
            "developed by Acme and its contributors. 4.",
            ["bsd-4-clause"],
        ),
    ],
)
def test_notice_with_modified_name_version_or_clause_gets_correct_label_or_none(
    label, old, new, expected
):
    # The modified notices are synthetic.
    assert old in get_longest_notice(label)
    (spans,) = LicenceScanner(LicenceRules()).scan(
        pa.array([get_longest_notice(label).replace(old, new)])
    )[2]
    assert (
        spans and [span["label"] for span in spans if span["earns_label"]] == expected
    )


def test_full_licence_template_takes_precedence_over_quoted_notices():
    licence_text = f"{random_text(1, 1500)} unlike the GNU General Public License, version 2 {random_text(2, 1500)}"
    (spans,) = LicenceScanner(LicenceRules([*NOTICES, ("own", licence_text)])).scan(
        pa.array([licence_text.replace("w17 ", "")])
    )[2]
    assert [(span["label"], span["earns_label"]) for span in spans] == [("own", True)]


def test_query_matches_sql_and_adds_labels(spark, sample_dir):
    actual = queries.licence_scan(spark, sample_dir).toArrow()
    expected = run_corpus_sql(queries_sql.LICENCE_PHRASE_PLACES, sample_dir)
    assert_same_rows(actual.select(expected.column_names), expected)
    expected_labels = {
        "",
        "mit",
        "apache-2.0",
        "reserved",
        "gpl,gpl-3.0",
        "cc-by,cc-by-nc-4.0",
    }
    assert set(actual["labels"].to_pylist()) == expected_labels


def test_labels_spdx_tags_urls_and_older_versions(spark):
    expected = {
        "// SPDX-License-Identifier: GPL-2.0-only\nint main;": ["gpl-2.0"],
        "# SPDX-License-Identifier: MIT-0": ["mit-0"],
        "# SPDX-License-Identifier: LicenseRef-own": [],
        "SPDX-License-Identifier: MIT AND GPL-3.0-only. More prose": ["gpl-3.0", "mit"],
        "SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR LGPL-2.1-or-later": [
            "gpl-2.0",
            "lgpl-2.1",
        ],
        '<a href="https://creativecommons.org/licenses/by-nc-sa/2.5/">terms</a>': [
            "cc-by-nc-sa-2.5"
        ],
        "Text under CC BY-SA 3.0 and the GNU Free Documentation License.": [
            "cc-by-sa-3.0",
            "gfdl",
        ],
    }
    actual = (
        scan_licences(documents(spark, enumerate(expected))).orderBy("doc_id").collect()
    )
    assert [row.labels for row in actual] == list(expected.values())


def test_handles_edge_case_rows(spark):
    expected = {
        None: (0, [], 0),
        "": (0, [], 0),
        "all rights": (2, [], 0),
        "reserved. Äcc by": (3, [], 0),
        "CC_BY": (2, ["cc-by"], 1),
        "the Apache License, Version 2.1": (6, [], 0.8),
        f"{random_text(0, 300_000)}\nALL rights\n\nreserved": (
            300_003,
            ["reserved"],
            1,
        ),
    }
    rules = LicenceRules(phrases=queries.LICENCE_PHRASES)
    actual = scan_licences(
        documents(spark, [(None, text) for text in expected] * 2), rules
    ).collect()
    assert sorted((row.n_words, row.labels, row.score) for row in actual) == sorted(
        [*expected.values()] * 2
    )
    assert scan_licences(documents(spark, [])).isEmpty()
