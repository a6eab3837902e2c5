"""Nucleus sampling: sample from the smallest set of most likely tokens whose total probability reaches ``top_p``."""

import numpy as np

_BLOCK_SIZE = 16
# Twice the maximum error, relative to the total, from casting to float32 and summing one block in float32.
_ROUNDING_TOLERANCE = 2 * (_BLOCK_SIZE + 1) * 2.0**-24


def _sample_by_argsort(
    weights: np.ndarray, uniforms: np.ndarray, top_p: float
) -> np.ndarray:
    rows = np.arange(len(uniforms))
    order = np.argsort(-weights, axis=1)
    cumulative = weights[rows[:, None], order].cumsum(axis=1)
    mass = cumulative[
        rows, (cumulative[:, :-1] < top_p * cumulative[:, -1:]).sum(axis=1)
    ]
    return order[rows, (cumulative <= (uniforms * mass)[:, None]).sum(axis=1)]


def sample_top_p(weights: np.ndarray, uniforms: np.ndarray, top_p: float) -> np.ndarray:
    """Sample one token per row of unnormalized ``weights``, by inverse CDF over the nucleus in descending order.

    ``uniforms`` holds one uniform random draw per row. An argsort costs ten times as much as sorting just the weights
    in float32, so it is only the fallback for rows where rounding error or a tie could change the sampled token.
    """
    (num_rows, vocab_size), rows = weights.shape, np.arange(len(weights))
    rounded = weights.astype(np.float32)
    ascending = np.zeros((num_rows, vocab_size + -vocab_size % _BLOCK_SIZE), np.float32)
    ascending[:, :vocab_size] = rounded
    # Non-negative floats sort in the same order as their integer bit patterns.
    ascending.view(np.int32).sort(axis=1)
    descending = ascending[:, ::-1]
    blocks = ascending.reshape(num_rows, -1, _BLOCK_SIZE)[:, ::-1, ::-1]
    prefix_sums = np.zeros((num_rows, blocks.shape[1] + 1))
    prefix_sums[:, :0:-1] = (
        ascending.reshape(-1, _BLOCK_SIZE) @ np.ones(_BLOCK_SIZE, np.float32)
    ).reshape(num_rows, -1)
    prefix_sums = prefix_sums.cumsum(axis=1)
    tolerance = _ROUNDING_TOLERANCE * prefix_sums[:, -1]

    def search_cumsum(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, per row, the first index where the cumulative sum exceeds the target, the sum at that index, and
        whether the index is stable under rounding error."""
        block = (prefix_sums[:, 1:] > targets[:, None]).argmax(axis=1)
        sums = (
            blocks[rows, block].cumsum(axis=1, dtype=float)
            + prefix_sums[rows, block, None]
        )
        offset = (sums > targets[:, None]).argmax(axis=1)
        index = _BLOCK_SIZE * block + offset
        cumulative = sums[rows, offset]
        return (
            index,
            cumulative,
            (cumulative - targets > tolerance)
            & (cumulative - targets < descending[rows, index] - tolerance),
        )

    _, mass, mass_is_stable = search_cumsum(top_p * prefix_sums[:, -1])
    index, _, index_is_stable = search_cumsum(uniforms * mass)
    sampled_weight = descending[rows, index]
    is_tied = (sampled_weight == descending[rows, index - 1]) | (
        sampled_weight == descending[rows, (index + 1) % descending.shape[1]]
    )
    tokens = (rounded == sampled_weight[:, None]).argmax(axis=1)
    needs_fallback = is_tied | ~(mass_is_stable & index_is_stable)
    if needs_fallback.any():
        tokens[needs_fallback] = _sample_by_argsort(
            weights[needs_fallback], uniforms[needs_fallback], top_p
        )
    return tokens
