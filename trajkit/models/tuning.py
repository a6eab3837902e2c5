"""Fine-tuning losses and optimiser. Losses depend only on token log-probabilities, so they work with any chat model."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa

from trajkit.operators.inference import ChatModel
from trajkit.operators.losses import TIE_TOLERANCE
from trajkit.sources.schemas import SIDES

# Standard AdamW decay rates for the first and second moments, and the epsilon that prevents division by zero.
_ADAM_BETAS = (0.9, 0.999)
_ADAM_EPSILON = 1e-8


class TrainableModel(ChatModel, Protocol):
    @property
    def weights(self) -> np.ndarray:
        """All weights, flattened into one vector."""

    def with_weights(self, weights: np.ndarray) -> Self:
        """Return a copy of the model with the given weights."""

    def gradient(
        self, sides: Sequence[pa.ListArray], starts: np.ndarray, loss_grad_fn: Callable
    ) -> np.ndarray:
        """Return the loss gradient with respect to ``weights``. Each record has one sequence in each of ``sides``.

        ``loss_grad_fn(record_idx, logprobs)`` is called once per record with the log-probabilities of its sides and
        returns the loss gradient with respect to them, so one forward pass yields both the loss and its gradient.
        """


class LossSums(NamedTuple):
    """Partial sums for a batch of pairs. A step's loss and gradient are the totals divided by ``units``."""

    pairs: int
    units: int
    loss: float
    wins: int
    gradient: np.ndarray


class Loss(Protocol):
    def sums(
        self, model: TrainableModel, batch: pa.RecordBatch, learn: bool
    ) -> LossSums:
        """Return the loss sums for a batch of tokenised records. The gradient is empty unless ``learn`` is true."""


class SupervisedLoss:
    """Mean negative log-likelihood over the tokens of the chosen conversations, excluding the first token of each."""

    def sums(
        self, model: TrainableModel, batch: pa.RecordBatch, learn: bool
    ) -> LossSums:
        sequences = batch["chosen"].field("token_ids")
        starts = np.ones(len(batch), int)
        logprobs = (
            [None] * len(batch)
            if learn
            else model.logprobs(sequences, starts).to_numpy(False)
        )

        def loss_grad_fn(
            record_idx: int, side_logprobs: Sequence[np.ndarray]
        ) -> list[np.ndarray]:
            logprobs[record_idx] = side_logprobs[0]
            return [np.full(len(side_logprobs[0]), -1.0)]

        gradient = (
            model.gradient([sequences], starts, loss_grad_fn) if learn else np.empty(0)
        )
        return LossSums(
            len(batch),
            sum(map(len, logprobs)),
            -sum(map(np.sum, logprobs)),
            0,
            gradient,
        )


@dataclass(frozen=True)
class PreferenceLoss:
    """Mean per-pair preference loss against a ``frozen`` reference model.

    This is the same loss that ``operators.losses`` recomputes from logs.
    """

    frozen: ChatModel
    loss_type: str
    beta: float
    rpo_alpha: float = 0.0
    ld_alpha: float = 1.0

    def __post_init__(self):
        if self.loss_type not in ("sigmoid", "hinge", "ipo"):
            raise ValueError(f"There is no loss {self.loss_type!r}.")
        if not (
            self.beta > 0 and math.isfinite(self.beta + self.rpo_alpha + self.ld_alpha)
        ):
            raise ValueError("The loss settings must be finite, and beta positive.")

    def _loss_and_slope(self, margin: float) -> tuple[float, float]:
        if self.loss_type == "sigmoid":
            return np.logaddexp(0, -margin), -np.exp(-np.logaddexp(0, margin))
        if self.loss_type == "hinge":
            return max(1 - margin, 0), -float(margin < 1)
        residual = margin - 1 / (2 * self.beta)
        return residual**2, 2 * residual

    def _of_pair(
        self, policy_logprobs: Sequence[np.ndarray], ref_logprobs: Sequence[np.ndarray]
    ) -> tuple:
        """Return the pair's loss, whether the chosen side wins, and each side's per-token loss gradients."""
        lengths = np.array(list(map(len, policy_logprobs)))
        token_weights = [
            np.where(np.arange(length) < lengths.min(), 1.0, self.ld_alpha)
            for length in lengths
        ]
        log_ratios = np.array(
            [
                weight @ (policy - ref)
                for weight, policy, ref in zip(
                    token_weights, policy_logprobs, ref_logprobs
                )
            ]
        )
        scales = np.array([1, -1]) * (
            1 / lengths if self.loss_type == "ipo" else self.beta
        )
        loss, grad_margin = self._loss_and_slope(scales @ log_ratios)
        grad_chosen, grad_rejected = (
            grad_margin * scale * weight for scale, weight in zip(scales, token_weights)
        )
        chosen_wins = self.beta * (log_ratios[0] - log_ratios[1]) > TIE_TOLERANCE
        return (
            loss - self.rpo_alpha * policy_logprobs[0].mean(),
            chosen_wins,
            grad_chosen - self.rpo_alpha / lengths[0],
            grad_rejected,
        )

    def sums(
        self, model: TrainableModel, batch: pa.RecordBatch, learn: bool
    ) -> LossSums:
        starts = np.maximum(batch["chosen"].field("prompt_tokens").to_numpy(), 1)
        sides = [batch[side].field("token_ids") for side in SIDES]

        def compute_pair_logprobs(chat_model: ChatModel) -> zip:
            return zip(
                *(chat_model.logprobs(side, starts).to_numpy(False) for side in sides)
            )

        ref_logprobs = list(compute_pair_logprobs(self.frozen))
        losses = [0.0] * len(batch)
        wins = [False] * len(batch)

        def loss_grad_fn(
            record_idx: int, policy_logprobs: Sequence[np.ndarray]
        ) -> list[np.ndarray]:
            losses[record_idx], wins[record_idx], *grads = self._of_pair(
                policy_logprobs, ref_logprobs[record_idx]
            )
            return grads

        gradient = model.gradient(sides, starts, loss_grad_fn) if learn else np.empty(0)
        if not learn:
            for record_idx, policy_logprobs in enumerate(
                ref_logprobs if model is self.frozen else compute_pair_logprobs(model)
            ):
                loss_grad_fn(record_idx, policy_logprobs)
        return LossSums(len(batch), len(batch), sum(losses), sum(wins), gradient)


@dataclass(frozen=True)
class Schedule:
    """Training settings. An epoch has a fixed number of steps, each a Spark job, so batch size grows with the data."""

    learning_rate: float = 0.003
    steps_per_epoch: int = 8
    epochs: int = 1
    warmup_share: float = 0.1
    weight_decay: float = 0.01
    max_gradient_norm: float = 1.0
    evaluate_every: int = 4
    save_every: int = 4
    keep_checkpoints: int = 5
    batch_seed: int = 42

    def __post_init__(self):
        if (
            min(self.steps_per_epoch, self.epochs, self.evaluate_every, self.save_every)
            < 1
        ):
            raise ValueError("The numbers of steps and epochs must be at least 1.")

    @property
    def steps(self) -> int:
        return self.steps_per_epoch * self.epochs

    def rate(self, step: int) -> float:
        """Return the learning rate for a 1-based step, using linear warm-up followed by cosine decay."""
        warmup_steps = math.ceil(self.warmup_share * self.steps)
        if step <= warmup_steps:
            return self.learning_rate * step / warmup_steps
        return (
            self.learning_rate
            * (
                1
                + math.cos(
                    math.pi * (step - 1 - warmup_steps) / (self.steps - warmup_steps)
                )
            )
            / 2
        )


@dataclass(frozen=True)
class Learner:
    """A model and its AdamW state: the first (``mean``) and second (``square``) moments after ``updates`` steps."""

    model: TrainableModel
    mean: np.ndarray
    square: np.ndarray
    updates: int = 0

    @classmethod
    def starting(cls, model: TrainableModel) -> "Learner":
        return cls(model, *np.zeros((2, len(model.weights))))

    def updated(
        self, gradient: np.ndarray, learning_rate: float, schedule: Schedule
    ) -> "Learner":
        clipped = gradient / max(
            1, np.linalg.norm(gradient) / schedule.max_gradient_norm
        )
        (beta1, beta2), step = _ADAM_BETAS, self.updates + 1
        exp_avg = beta1 * self.mean + (1 - beta1) * clipped
        exp_avg_sq = beta2 * self.square + (1 - beta2) * clipped**2
        direction = (
            exp_avg
            / (1 - beta1**step)
            / (np.sqrt(exp_avg_sq / (1 - beta2**step)) + _ADAM_EPSILON)
        )
        weights = (
            self.model.weights * (1 - learning_rate * schedule.weight_decay)
            - learning_rate * direction
        )
        return Learner(self.model.with_weights(weights), exp_avg, exp_avg_sq, step)
