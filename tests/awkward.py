"""Generate small random tables of edge cases. All conversations, scores and reports are synthetic."""

import json
import random
from math import inf, nan

from tests.helpers import timestamp_at
from trajkit.models.ready_made import BASE_MODEL, TEXT_ENCODER

NUM_PAIRS = 400

WORDS = ["a", "b", "c", "A", "é", "e\u0301", "😀", "\uffee", "x\u200by"]
WORDS += ["1", "3.5", "1,000", "2-3", "end.", "(so)", "it's"]
WORDS += [
    "&amp;lt;",
    "&quot;",
    "<skipped>",
    "well-\nknown",
    "true",
    "[1]",
    '"q"',
    "\\",
    "...",
    "user:",
]
WHITESPACE = [" "] * 12 + [
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u2028",
    "\u3000",
]
BOILERPLATE_WORDS = "this notice was left by a bot and is made up for the test".split()
SHARD_NAMES = [
    "reddit_shard_00000",
    "reddit_shard_00001",
    "reddit_archive_shard_00002",
    "Reddit_shard_00003",
    "manual",
]
SHARD_NAMES += [
    "hacker_news_shard_00004",
    "a_shard_b_shard_00005",
    "reddit é+%41 [x]_shard_00006",
]
SCORES = [0.0, -0.0, 0.5, 0.5, 1.25, -2.0, 3.0, 0.1, None, nan, inf, -inf]
SUBJECTS = ["chosen", "rejected"] * 2 + [
    "chosen_first",
    "rejected_first",
    "chosen_start",
    "Chosen",
]

# Deliberately corrupted conversations.
MALFORMED_TURN_LISTS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"[]"',
    "[] x",
    "[]]",
    "[],[]",
    '[{"role": "user", "content": "cut',
]
MALFORMED_TURN_LISTS += [
    '{"role": "user", "content": "x"}',
    "[{'role': 'user', 'content': 'x'}]",
    "[null]",
    '["x"]',
    "[[]]",
]
MALFORMED_TURN_LISTS += [
    '[{"role": "user"}]',
    '[{"Role": "user", "content": "x"}]',
    '[{"role": "user", "content": 5}]',
]
MALFORMED_TURN_LISTS += [
    '[{"role": true, "content": "x"}]',
    '[{"role": "user", "content": {"text": "x"}}]',
]
MALFORMED_TURN_LISTS += [
    '[{"content": "x", "flair": {"role": "user"}}]',
    '[{"role": "user", "content": "\\q"}]',
]
MALFORMED_REPORT_BODIES = [
    None,
    "",
    "[]",
    '"dpo"',
    '{"eval_mode": "dpo"',
    '{"eval_mode": "DPO", "x": 1}',
    '{"epoch": 1}',
]
MALFORMED_REPORT_BODIES += [
    '{"eval_mode": "dpo", "x": 1} {}',
    '{"eval_mode": ["dpo"], "x": 1}',
]


class _RandomDataGenerator(random.Random):
    def text(self) -> str | None:
        if self.random() < 0.15:
            return self.choice([None, "", " \n", "a", "stop-\n"])
        tokens = self.choices(WORDS, k=self.randrange(1, 12))
        while self.random() < 0.4:
            tokens += [
                *BOILERPLATE_WORDS[self.randrange(4) : self.randrange(9, 15)],
                self.choice(WORDS),
            ]
        return "".join(token + self.choice(WHITESPACE) for token in tokens)[
            : self.choice([None, -1])
        ]

    def turns(self, max_turns: int) -> list[dict]:
        roles = ["user", "assistant", "assistant", "assistant", "Assistant", None]
        return [
            {"role": self.choice(roles), "content": self.text()}
            for _ in range(self.randrange(max_turns + 1))
        ]

    def side(self, prompt: list[dict]) -> list[dict]:
        long_turn = {"role": "assistant", "content": "a b c " * 1400 + "A " * 50}
        variants = [
            prompt + self.turns(4),
            self.turns(3),
            prompt[:-1],
            [*prompt, long_turn],
        ]
        return self.choices(variants, [80, 10, 7, 3])[0]

    def as_json(self, turns: list[dict]) -> str | None:
        if self.random() < 0.05:
            return self.choice(MALFORMED_TURN_LISTS)
        extra_fields = self.choice(
            [{}, {"author": "anon", "flair": {"role": "regular", "badges": [1]}}]
        )
        json_options = {
            name: self.choice([None, True])
            for name in ("ensure_ascii", "sort_keys", "indent")
        }
        return self.choice(["", " \n"]) + json.dumps(
            [turn | extra_fields for turn in turns], **json_options
        )

    def shard_row(self, pair_id: int) -> dict:
        prompt = self.turns(5)
        return {
            "pair_id": pair_id,
            "folder": self.choice(["v0", "v1", "V 2"]),
            "file_name": self.choice(SHARD_NAMES) + ".parquet",
            "row_index": self.randrange(20),
            "prompt": self.as_json(prompt),
            "chosen": self.as_json(self.side(prompt)),
            "rejected": self.as_json(self.side(prompt)),
            "score_delta": self.choice(
                [0.5, 1.0, 2.0, 10.0, 10.5, 200.0, self.random()] * 3 + SCORES
            ),
            "crawled_at": self.choice(
                [
                    None,
                    timestamp_at(-30_000_000),
                    timestamp_at(-1),
                    timestamp_at(self.randrange(4000)),
                ]
            ),
        }

    def logprob(self) -> float | None:
        return (
            self.choice([None, nan, -inf, -5000.0])
            if self.random() < 0.02
            else -self.randrange(32) / 8
        )

    def tokens(self, make_token) -> list | None:
        length = self.choices([None, 0, 1, 2, 3, 6, 4100], [5, 5, 10, 20, 30, 30, 0.5])[
            0
        ]
        return (
            None
            if length is None
            else [None if self.random() < 0.01 else make_token() for _ in range(length)]
        )

    def sides(self, make_token) -> dict:
        return {
            "chosen_tokens": self.tokens(make_token),
            "rejected_tokens": self.tokens(make_token),
        }

    def vector(self, mean: float) -> list | None:
        values = [self.gauss(mean, 1 / (1 + i)) for i in range(32)]
        edge_cases = [
            None,
            [],
            values[:31],
            [0.0] * 32,
            [nan, *values[1:]],
            [None, *values[1:]],
            [1.0] * 32,
            [2.0] * 32,
        ]
        return self.choice(edge_cases) if self.random() < 0.2 else values

    def body(self) -> str | None:
        if self.random() < 0.15:
            return self.choice(MALFORMED_REPORT_BODIES)

        def random_metric():
            return self.choice(
                [
                    self.random(),
                    self.randrange(9),
                    self.random(),
                    None,
                    nan,
                    inf,
                    "0.5",
                    True,
                ]
            )

        steps = ["1", "01", "20", "70000", "999999999", "1234567890", "5/", "5\n", "٣"]
        optional_fields = {
            "model_name": self.choice(["m", "m", "M", None, 3]),
            "profile": self.choice(["local", "cloud"]),
            "checkpoint": self.choice(["out/a", "out/a/checkpoint-2", "b"])
            + "/checkpoint-"
            + self.choice(steps),
            "implicit_reward_accuracy": random_metric(),
            "samples": [{"rm_score_delta": 1.0}],
            "dotted.key": {"x": 1},
            "extra_metrics": {
                "diversity": {"distinct_1": random_metric()},
                "mauve": {"mauve": random_metric()},
            },
            "one": {"two": {"three": {"four": {"five": random_metric()}}}},
        }
        sampled_fields = {
            key: value for key, value in optional_fields.items() if self.random() < 0.8
        }
        return json.dumps(
            {"eval_mode": self.choice(["baseline", "dpo", "dpo"]), **sampled_fields},
            indent=2,
        )

    def log(self, id_column: str, num_ids: int, make_row) -> list[dict]:
        """Return shuffled rows with ids counting from 0. About 5% of ids are skipped and 10% of rows are duplicated."""
        rows = [
            {id_column: row_id, **make_row()}
            for row_id in range(num_ids)
            if self.random() < 0.95
        ]
        return self.sample(rows + rows[::10], len(rows) + len(rows[::10]))


def tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    choice = rng.choice

    def random_timestamp():
        return timestamp_at(25 * rng.randrange(6))

    def random_keys(num_pairs: int = NUM_PAIRS) -> dict:
        return {
            "run_id": choice([0, 0, 0, 1, 1, 2, 3, 4, 99]),
            "pair_id": rng.randrange(choice([3, num_pairs, num_pairs])) - 5,
        }

    def make_config(config_id: int) -> dict:
        return {
            "config_id": config_id,
            "folder": choice(["v0", "v0", "v1", "gone"]),
            "source_filter": choice([None, "", "reddit", "reddit_", "r%", "Reddit"]),
            "test_split": choice([None, 0.0, 0.1, 0.5, 1.0]),
            "score_delta_threshold": choice([None, -2.0, 2.0, inf]),
            "beta": choice([0.0, 0.05, 0.3, 0.3]),
            "loss_type": ["sigmoid", "hinge", "ipo", "ipo", "other"][config_id % 5],
            "rpo_alpha": choice([None, 0.1, 1.0]) if config_id % 5 else 0.5,
            "ld_alpha": choice([None, 0.0, 0.25]),
            "logging_steps": choice([-1, 0, 3, 10]),
        }

    def make_run(run_id: int) -> dict:
        paths = ["final", "out/a/final", "out/a/checkpoint-2", "./out/./b/"]
        paths += ["/abs//x", "../up/x", "_h/ü %41+*/x", "file://host/x"]
        is_inconsistent = run_id > 3 and rng.random() < 0.25
        return {
            "run_id": run_id,
            "baseline": run_id % 3 == 0,
            "checkpoint_path": (
                choice([None, ""])
                if (run_id % 3 == 0) != is_inconsistent
                else choice(paths)
            ),
            "model_name": "org/small" if run_id < 4 else choice(["org/large", "plain"]),
            "model_override": choice([None, "", "preset"]),
            "profile": "local",
            "reward_model": "judge" if run_id < 3 else choice([None, "", "judge"]),
            "best_of_n": 4 if run_id < 2 else choice([0, 0, 4]),
            "extra_metrics": run_id != 2,
            "started_at": random_timestamp(),
        }

    def make_generation() -> dict:
        kind = choice(["sample", "best_of_n", "best_of_n", "diversity", "Diversity"])
        keys = random_keys(25 if kind == "diversity" else NUM_PAIRS)
        return {
            **keys,
            "kind": kind,
            "sample_no": rng.randrange(4),
            "reply": rng.text(),
            "created_at": random_timestamp(),
        }

    def make_eval_logprobs() -> dict:
        token_columns = rng.sides(
            lambda: {"token_id": choice([0, 1, 2, 3, None]), "logprob": rng.logprob()}
        )
        return {
            **random_keys(150),
            "pad_token_id": choice([0, 1]),
            **token_columns,
            "scored_at": random_timestamp(),
        }

    def make_trainer_logprobs() -> dict:
        token_columns = rng.sides(
            lambda: {"policy_lp": rng.logprob(), "ref_lp": rng.logprob()}
        )
        entry = {
            "step": choice([1, 2, 3, 10, 11, 50_000, 2**31 - 1]),
            "phase": choice(["train", "eval", "other"]),
        }
        return {
            "config_id": rng.randrange(17),
            **entry,
            "pair_id": 0,
            **token_columns,
            "logged_at": random_timestamp(),
        }

    def make_tone_prediction() -> dict:
        label = choice(["informal", "INFORMAL", "very Informal", "formal", "", None])
        return {
            "tone_label": label,
            "score": choice([0.5, 0.75, 0.9, None, nan]),
            "scored_at": random_timestamp(),
        }

    def make_text_features() -> dict:
        run_id = choice([None, None, 0, 0, 1, 3])
        return {
            "run_id": run_id,
            "pair_id": 0,
            "features": rng.vector((run_id or 0) / 10),
        }

    def make_report() -> dict:
        return {
            "report_path": f"out/{rng.randrange(60)}.json",
            "body": rng.body(),
            "written_at": random_timestamp(),
        }

    def make_score() -> dict:
        return {"score": choice(SCORES), "scored_at": random_timestamp()}

    def make_network(network_id: int, kind: str, path: str, num_outputs: int) -> dict:
        vocab = [
            "",
            "",
            *rng.sample(WORDS + BOILERPLATE_WORDS, 25),
            "a b",
            "a b c a",
            "a",
            " ",
            ":\n",
            ".",
        ]
        sizes = {
            "embedding": 3 * len(vocab),
            "head": 3 * num_outputs,
            "bias": num_outputs,
        }
        weights = {
            name: [rng.randrange(-64, 64) / 256 for _ in range(size)]
            for name, size in sizes.items()
        }
        return dict(
            weights,
            network_id=network_id,
            model_path=path,
            kind=kind,
            pieces=vocab,
            decay=[0.0, 0.75, 1.0],
        )

    singleton_generation = {
        "gen_id": -1,
        "run_id": 5,
        "pair_id": 0,
        "kind": "diversity",
        "sample_no": 0,
        "created_at": timestamp_at(0),
    }
    return {
        "shard_rows": [rng.shard_row(i - 5) for i in range(NUM_PAIRS)],
        "train_configs": [make_config(config_id) for config_id in range(16)],
        "eval_runs": [make_run(run_id) for run_id in range(30)],
        "scorer_weights": [
            {"word": word, "weight": rng.randrange(-999, 999) / 1024}
            for word in WORDS[1::2]
        ],
        "generations": [
            *rng.log("gen_id", 1500, make_generation),
            singleton_generation,
        ],
        "generation_scores": rng.log("gen_id", 1550, make_score),
        "pair_scores": rng.log(
            "score_id",
            6000,
            lambda: {**random_keys(), "subject": choice(SUBJECTS), **make_score()},
        ),
        "eval_logprobs": rng.log("log_id", 600, make_eval_logprobs),
        "trainer_logprobs": rng.log("entry_id", 600, make_trainer_logprobs),
        "tone_predictions": rng.log("gen_id", 1550, make_tone_prediction),
        "text_features": rng.log("feature_id", 400, make_text_features),
        "eval_reports": rng.log("report_id", 200, make_report),
        "networks": [
            make_network(2, "features", TEXT_ENCODER, 5),
            *(make_network(n, "chat", BASE_MODEL, 33) for n in (1, 0)),
        ],
    }
