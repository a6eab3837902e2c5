import functools
import itertools
import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    random_text,
    read_input_rows,
    tokenize_words,
)
from trajkit.llm import queries, queries_sql
from trajkit.llm.arrays import pack, pack_counts, unpack, unpack_counts
from trajkit.llm.pitman_yor import pitman_yor_scores
from trajkit.llm.routing import ShardRouter
from trajkit.llm.seating import (
    DISCOUNT,
    PitmanYorSampler,
    GibbsSweep,
    resample_table_counts,
)
from trajkit.llm.words import hash_strings

DISH_FIELDS = ("shard", "keys", "counts", "tables", "kept")


@functools.cache
def seating_weight(customers, tables):
    """Return the total weight of all seatings of `customers` at `tables` tables (a generalized Stirling number)."""
    if not customers or not tables:
        return float(customers == tables)
    existing_table_weight = (
        (customers - 1 - DISCOUNT * tables) * seating_weight(customers - 1, tables)
        if tables < customers
        else 0
    )
    return existing_table_weight + seating_weight(customers - 1, tables - 1)


def collect_model_state(shards_df, key_width):
    """Map each key that occurs more than once to its count, followed by its retained sample statistics."""
    state = {}
    for row in shards_df.toArrow().to_struct_array():
        keys = map(
            tuple, unpack(row["keys"], np.int64).reshape(key_width, -1).T.tolist()
        )
        counts = unpack_counts(row["counts"])
        stats = np.concatenate([counts, unpack_counts(row["kept"])])
        state |= {key: stats[i :: len(counts)].tolist() for i, key in enumerate(keys)}
    return state


@pytest.mark.parametrize(
    ("customers", "weight"), [(1, 1.0), (2, 0.3), (7, 2.0), (40, 9.0)]
)
def test_resampled_table_counts_match_chinese_restaurant_posterior(customers, weight):
    num_draws = 100_000
    tables = resample_table_counts(
        np.full(num_draws, customers),
        np.ones(num_draws, int),
        weight,
        np.random.default_rng(0),
        steps=8,
    )
    exact_weights = np.array(
        [
            weight**count * seating_weight(customers, count)
            for count in range(customers + 1)
        ]
    )
    assert np.bincount(tables, minlength=customers + 1) / num_draws == pytest.approx(
        exact_weights / exact_weights.sum(), abs=0.006
    )


def test_gibbs_sweeps_match_exact_hierarchical_posterior():
    """Compare with the exact posterior of a two-word bigram model, computed by enumerating all table counts."""
    pair_counts = {(1, 1): 4, (1, 2): 2, (2, 1): 2, (2, 2): 1}
    strength = 1.0
    vocab_size = 2

    def new_tables_weight(tables):
        return math.prod(strength + DISCOUNT * i for i in range(tables))

    exact_weights = Counter()
    for tables in itertools.product(
        *(range(1, count + 1) for count in pair_counts.values())
    ):
        weight = math.prod(map(seating_weight, pair_counts.values(), tables))
        weight *= new_tables_weight(sum(tables[:2])) * new_tables_weight(
            sum(tables[2:])
        )
        parent_customers = sum(tables[::2]), sum(tables[1::2])
        for parent_table_counts in itertools.product(
            *(range(1, count + 1) for count in parent_customers)
        ):
            parent_weight = math.prod(
                map(seating_weight, parent_customers, parent_table_counts)
            ) * new_tables_weight(sum(parent_table_counts))
            parent_weight /= math.gamma(strength + sum(parent_customers)) * (
                vocab_size + 1
            ) ** sum(parent_table_counts)
            exact_weights[tables[:3]] += weight * parent_weight

    def to_struct(fields):
        return pa.Table.from_pylist(
            [{name: fields.get(name) for name in DISH_FIELDS}]
        ).to_struct_array()[0]

    def make_shard(keys, counts):
        return to_struct(
            {
                "shard": 0,
                "keys": pack(np.array(keys, np.uint64)),
                "counts": pack_counts(counts),
            }
        )

    words = make_shard([1, 2], [6, 3])
    pairs = make_shard([[1, 1, 2], [1, 2, 1]], [4, 2, 2])
    sample_counts = Counter()
    parent_tables = 2
    rng = np.random.default_rng(0)
    for iteration in range(2000):
        auxiliary_weight = rng.standard_gamma(strength / DISCOUNT + parent_tables) / (
            vocab_size + 1
        )
        sweep = GibbsSweep(
            seed=0,
            routes=ShardRouter(1),
            number=iteration,
            strength=strength,
            appetite_per_word=auxiliary_weight,
        )
        (parent,) = sweep.reseat_words(
            words, pa.Table.from_pylist(list(sweep.report_tables(pairs)))
        )
        sweep = replace(
            sweep,
            total_mass=parent["mass"]
            + rng.wald(auxiliary_weight / 2, auxiliary_weight**2 / 2),
        )
        (resampled_pairs,) = sweep.reseat_pairs(
            pairs, pa.table({"shard": [0], "answers": [parent["replies"][0][1]]})
        )
        words = to_struct(parent)
        pairs = to_struct(resampled_pairs)
        parent_tables = parent["parent_tables"]
        sample_counts[tuple(unpack_counts(pairs["tables"]))] += 1
    assert (
        max(
            abs(
                sample_counts[tables] / sample_counts.total()
                - weight / exact_weights.total()
            )
            for tables, weight in exact_weights.items()
        )
        < 0.025
    )


def test_query_matches_sql_baseline_and_outperforms_it_on_held_out_text(
    spark, sample_dir
):
    scores = queries.language_model_scores(spark, sample_dir).toArrow()
    docs = read_input_rows(sample_dir, "documents")
    folds = pa.Table.from_pylist(
        [doc | {"held_out": zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 1} for doc in docs]
    )
    expected = run_corpus_sql(
        queries_sql.UNIGRAM_BASE_SCORES, sample_dir, documents_with_folds=folds
    )
    assert_same_rows(scores.select(expected.column_names), expected)
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert held_out.score.sum() > held_out.base_score.sum()


def test_scores_match_mean_prediction_over_posterior_samples(
    spark, cluster_like, monkeypatch
):
    rng, captured = random.Random(0), {}
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 50_000, 300),
        *(" ".join(rng.choices(["a b", "B c", "c"], k=9)) for _ in range(40)),
    ]
    rows = [
        *enumerate(texts),
        (None, "a b unheard"),
        (20, texts[20]),
        (50, "never seen"),
    ]

    def sweep_and_capture(model, keep, original_sweep=PitmanYorSampler.sweep):
        original_sweep(model, keep)
        if keep:
            captured.update(
                model=model,
                words=collect_model_state(model.words, 1),
                pairs=collect_model_state(model.pairs, 2),
            )

    monkeypatch.setattr(PitmanYorSampler, "sweep", sweep_and_capture)
    options = {
        "burn_in": 1,
        "samples": 2,
        "block_bytes": 2000,
        "tokens_per_shard": 4000,
    }
    actual = pitman_yor_scores(
        documents(spark, rows), col("doc_id") % 5 == 0, **options
    ).collect()

    def hash_tokens(text):
        return [
            0,
            *hash_strings(pa.array(tokenize_words(text, lower=True), pa.binary()))
            .view(np.int64)
            .tolist(),
            0,
        ]

    training_docs = [
        hash_tokens(text) for doc_id, text in rows if doc_id is None or doc_id % 5
    ]
    pair_counts = Counter(
        pair for tokens in training_docs for pair in itertools.pairwise(tokens)
    )
    word_counts = Counter(word for tokens in training_docs for word in tokens[1:])
    assert {pair: stats[0] for pair, stats in captured["pairs"].items()} == {
        p: n for p, n in pair_counts.items() if n > 1
    }
    model = captured["model"]

    @functools.cache
    def probability(context, word):
        count, summed_tables = captured["pairs"].get(
            (context, word), [pair_counts[context, word] * n for n in (1, 2)]
        )
        numerator = count - DISCOUNT * summed_tables / 2
        context_stats, word_stats = (
            captured["words"].get((token,), [word_counts[token]] * 7)[1:]
            for token in (context, word)
        )
        for sample, (total_customers, total_tables) in enumerate(model.samples):
            context_tables, (customers, tables) = (
                context_stats[3 * sample],
                word_stats[3 * sample + 1 : 3 * sample + 3],
            )
            base_mass = (model.parent_strength + DISCOUNT * total_tables) / (
                len(word_counts) + 1
            )
            parent_prob = (customers - DISCOUNT * tables + base_mass) / (
                model.parent_strength + total_customers
            )
            numerator += (model.strength + DISCOUNT * context_tables) * parent_prob / 2
        return numerator / (model.strength + word_counts[context])

    for context in hash_tokens("b w7 unheard never"):
        assert sum(
            probability(context, word) for word in [*word_counts, "unknown"]
        ) == pytest.approx(1)
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        expected = sum(
            math.log10(probability(*pair))
            for pair in itertools.pairwise(hash_tokens(dict(rows)[row.doc_id]))
        )
        assert (row.score, row.train_tokens) == (
            pytest.approx(expected),
            word_counts.total(),
        )
        assert row.perplexity == pytest.approx(10 ** (-expected / row.n_tokens))


def test_scores_are_independent_of_shuffle_partitions(spark, request):
    request.addfinalizer(lambda: spark.conf.set("spark.sql.shuffle.partitions", "8"))
    docs_df = documents(
        spark, [(doc_id, random_text(doc_id, 80, 15)) for doc_id in range(20)]
    )
    scores = []
    for num_partitions in (2, 7):
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
        scores_df = pitman_yor_scores(
            docs_df, lit(False), burn_in=0, samples=1, tokens_per_shard=2000
        )
        scores.append([row.score for row in scores_df.orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1], rel=1e-12)


def test_multi_hop_routing_does_not_change_scores(spark):
    docs_df = documents(
        spark, [(doc_id, random_text(doc_id, 80, 15)) for doc_id in range(20)]
    )
    options = {"burn_in": 0, "samples": 1, "block_bytes": 500, "tokens_per_shard": 2000}
    single_hop_scores, multi_hop_scores = (
        [
            row.score
            for row in pitman_yor_scores(
                docs_df, col("doc_id") < 3, fan_out=fan_out, **options
            )
            .sort(1)
            .collect()
        ]
        for fan_out in (4, 2)
    )
    assert multi_hop_scores == pytest.approx(single_hop_scores, rel=1e-12)


@pytest.mark.parametrize("rows", [[], [(1, "only held out")]])
def test_handles_empty_training_set(spark, rows):
    actual = pitman_yor_scores(
        documents(spark, rows), lit(True), burn_in=1, samples=1
    ).collect()
    assert actual == [(doc_id, True, 4, 0, 0, 0.0, 0.0, 1.0) for doc_id, _ in rows]
