"""Score documents with a hierarchical Pitman-Yor bigram model that is learnt from the corpus itself."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from trajkit.llm.arrays import sizes_to_offsets, pack, unpack, unpack_counts
from trajkit.llm.routing import FAN_OUT, ShardRouter
from trajkit.llm.seating import DISCOUNT, PitmanYorSampler
from trajkit.llm.steps import select_id_and_text, settle, flat_map_with_messages
from trajkit.llm.tally import Tally
from trajkit.llm.words import Words, hash_strings, split_batches
from trajkit.sources.scratch import release_materialized

BLOCK_BYTES = 12 * 2**20
TOKENS_PER_SHARD = 1_250_000

_SHARDS_OF_SMALL_CORPUS = 24
_BLOCK_SCHEMA = "doc_ids array<long>, held_out array<boolean>, lengths array<long>, size long, words binary, tokens binary"
_SCORE_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double,
    score double"""


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """One row with the hashes of the documents' distinct words, and their tokens as places among those.

    The last word is the boundary, which ends each document and is the context of its first token.
    """
    words = Words.of(docs["text"], lower=True)
    numbers, distinct = words.numbered()
    tokens = np.insert(numbers, words.bounds[1:], len(distinct))
    lists = docs["doc_id"], docs["held_out"], pa.array(words.counts + 1)
    row = [pa.ListArray.from_arrays([0, len(docs)], values) for values in lists]
    row += [
        [len(tokens)],
        [pack(np.append(hash_strings(distinct), np.uint64(0)))],
        [pack(tokens)],
    ]
    return pa.record_batch(
        row, ["doc_ids", "held_out", "lengths", "size", "words", "tokens"]
    )


class _Block:
    """A stored block, opened inside a task."""

    def __init__(self, row: pa.StructScalar):
        self.words = unpack(row["words"], np.uint64)
        self.tokens = unpack(row["tokens"], np.int32)
        self.lengths = row["lengths"].values.to_numpy()
        self.is_training = np.repeat(
            ~row["held_out"].values.to_numpy(zero_copy_only=False), self.lengths
        )

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs, as a row of contexts above a row of words, and the pair of each token."""
        codes, pair = np.unique(
            (np.roll(self.tokens, 1).astype(np.int64) << 32) | self.tokens,
            return_inverse=True,
        )
        return np.array([codes >> 32, codes & 0xFFFFFFFF], np.int32), pair

    def counted_words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.words[None], np.bincount(
            self.tokens[self.is_training], minlength=len(self.words)
        )

    def counted_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        ends, pair = self.pairs()
        return self.words[ends], np.bincount(
            pair[self.is_training], minlength=ends.shape[1]
        )


@dataclass(frozen=True)
class _Scorer:
    """The model's constants. ``samples`` has the parent's guests and tables in each sampled seating."""

    routes: ShardRouter
    vocabulary: int
    tokens: int
    strength: float
    parent_strength: float
    samples: list[tuple[int, int]]

    def word_figures(self, shard: pa.StructScalar) -> np.ndarray:
        """A word's count and, in each sample, its restaurant's tables and its guests and tables in the parent."""
        figures = np.concatenate(
            [unpack_counts(shard["counts"]), unpack_counts(shard["kept"])]
        )
        figures = figures.reshape(1 + 3 * len(self.samples), -1).T
        return np.insert(figures, [0, 0], [[0], [1]], axis=0)

    def pair_figures(self, shard: pa.StructScalar) -> np.ndarray:
        """A pair's count, and the sum of its tables over the samples."""
        figures = np.column_stack(
            [unpack_counts(shard["counts"]), unpack_counts(shard["kept"])]
        )
        return np.vstack([[0, 0], [1, len(self.samples)], figures])

    def score(self, row: pa.StructScalar, answers: pa.Table) -> list[dict]:
        block = _Block(row)
        ends, pair = block.pairs()
        context, word = ends
        counts, *seated = self.routes.in_key_order(
            answers.filter(pc.invert(answers["of_pairs"])), block.words[None]
        )
        together, summed_tables = self.routes.in_key_order(
            answers.filter(answers["of_pairs"]), block.words[ends]
        )
        weight = together * len(self.samples) - DISCOUNT * summed_tables
        for sample, (all_guests, all_tables) in enumerate(self.samples):
            own_tables, guests, tables = seated[3 * sample : 3 * sample + 3]
            unseated = (self.parent_strength + DISCOUNT * all_tables) / (
                self.vocabulary + 1
            )
            in_parent = (guests - DISCOUNT * tables + unseated) / (
                self.parent_strength + all_guests
            )
            weight += (self.strength + DISCOUNT * own_tables)[context] * in_parent[word]
        probability = weight / ((self.strength + counts) * len(self.samples))[context]

        base = (counts + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1))
        starts = sizes_to_offsets(block.lengths)[:-1]
        scores = {
            "doc_id": row["doc_ids"].values,
            "held_out": row["held_out"].values,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(
                (counts > 0)[block.tokens], starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(starts), self.tokens),
            "base_score": np.add.reduceat(np.log10(base)[block.tokens], starts),
            "score": np.add.reduceat(np.log10(probability)[pair], starts),
        }
        return pa.table(scores).to_pylist()


def pitman_yor_scores(
    docs: DataFrame,
    held_out: Column,
    burn_in: int = 3,
    samples: int = 4,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Learn from all documents that are not ``held_out``, and score every document.

    Tokens are the runs between ASCII white space, with A to Z in lower case, and one end per document. They are
    told apart by 64-bit hashes. Every word and word pair is counted; nothing is pruned. The first ``burn_in`` Gibbs
    sweeps also tune the strengths, and a token's probability is its mean over the next ``samples`` seatings. No block or
    shard writes to more than ``fan_out`` others; that bound changes the number of shuffles and never a score.

    The result has, per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that training
    has), ``train_tokens``, ``base_score`` (log10 probability under a unigram model that adds one half to each count,
    as a yardstick), ``score`` (log10 probability under the model) and ``perplexity``.

    A null text is an empty one, whose only token is the end. A null ``held_out`` counts as false. Ids are only
    passed on, so they may be null, and a repeated row is counted and scored each time. Without training documents
    every token is unknown, which has probability 1. A very long text is scored whole, in a task that takes some forty
    times its size. Other columns are ignored, and no rows give no rows.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError(
            "At least one sample is needed, and the burn-in cannot be negative."
        )
    texts = select_id_and_text(docs, coalesce(held_out, lit(False)).alias("held_out"))
    blocks = texts.mapInArrow(
        lambda batches: map(_encode_block, split_batches(batches, block_bytes)),
        _BLOCK_SCHEMA,
    )
    blocks = settle(blocks.withColumn("block", monotonically_increasing_id()), "none")
    tokens = blocks.select(F.sum("size")).first()[0] or 0
    # Draws are seeded by shard, so the number of shards follows from the corpus and not from the session. A small
    # corpus gets smaller ones, to keep the cores busy.
    shards = 1 + max(
        tokens // tokens_per_shard,
        min(4 * tokens // tokens_per_shard, _SHARDS_OF_SMALL_CORPUS - 1),
    )
    routes = ShardRouter(shards, fan_out)
    pairs = Tally.of(blocks, routes, lambda row: _Block(row).counted_pairs())
    words = Tally.of(blocks, routes, lambda row: _Block(row).counted_words())

    model = PitmanYorSampler(words, pairs, routes, seed)
    for sweep in range(burn_in + samples):
        model.sweep(keep=sweep >= burn_in)

    scorer = _Scorer(
        routes,
        model.vocabulary,
        model.tokens,
        model.strength,
        model.parent_strength,
        model.samples,
    )
    about_words = words.answers(
        model.words.select("shard", "counts", "kept"), scorer.word_figures
    )
    about_pairs = pairs.answers(
        model.pairs.select("shard", "counts", "kept"), scorer.pair_figures
    )
    answers = about_words.withColumn("of_pairs", lit(False)).union(
        about_pairs.withColumn("of_pairs", lit(True))
    )
    answers = settle(answers, "none")
    release_materialized(*words.stored, *pairs.stored, *model.stored)
    scores = flat_map_with_messages(
        blocks, "block", answers, "to", scorer.score, _SCORE_SCHEMA
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
