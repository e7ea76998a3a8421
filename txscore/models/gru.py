"""NumPy forward and backward passes for one batch of equal-length sequences, run inside Spark tasks.

Embeddings feed a bidirectional GRU (Cho et al., 2014). Its hidden states are max- and mean-pooled,
concatenated with the product embedding, and mapped to a logit by one hidden layer.
Codes have shape [sequence, feature, step]. Training caches the gates of all steps, as [gate, step, sequence, unit].
Inference holds only the current step, as [gate, sequence, unit]. Both work in place and keep each gate contiguous.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np

from txscore.sources.release import Tensors

# Maps each direction to the slice that puts the time steps in its processing order.
DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}
# Approximate number of rows, spanning several steps, looked up in one gate's tables before moving to the next gate.
LOOKUP_ROWS = 8192
# Rows summed per chunk, sized so that the partial sums fit in a core's cache alongside the lookup tables.
SUMMED_ROWS = 384
# OpenBLAS multiplies matrices without copying up to this many multiplications. Above that, it copies both operands.
SMALL_PRODUCT = 1_000_000
# Splitting a matmul into chunks with fewer rows than this costs more than those copies.
MIN_PIECE_ROWS = 32
# Maximum rows in a lookup table that holds all code combinations of a group of features.
MAX_TABLE_ROWS = 512
# Sequences per ablation chunk, sized so that all their variants fit in a core's cache.
BLANKED_AT_ONCE = 8
# SIMD instructions are slower on values that straddle two cache lines.
CACHE_LINE_BYTES = 64


class Workspace:
    """Scratch buffers reused across batches. Allocating them per batch costs as much as the computation."""

    def __init__(self):
        self._held = {}

    def array(self, name: str, shape: Sequence[int], dtype: np.dtype) -> np.ndarray:
        """Return an uninitialized array, reusing the buffer with this name and dtype if it is large enough."""
        size = math.prod(shape)
        if len(self._held.get((name, dtype), ())) < size:
            self._held[name, dtype] = _aligned_empty([size], dtype)
        return self._held[name, dtype][:size].reshape(shape)


class _TrainingPass:
    """Forward pass of one GRU direction over `inputs` [step, sequence, channel], cached for backpropagation."""

    def __init__(
        self, tensors: Tensors, direction: str, inputs: np.ndarray, workspace: Workspace
    ):
        self._direction = direction
        self._order = DIRECTIONS[direction]
        self._space = workspace
        self._w_input = tensors[f"{direction}.w_input"]
        self._w_state = tensors[f"{direction}.w_state"]
        w_input, w_state, b_input, b_candidate = _gate_weights(tensors, direction)
        (steps, batch_size, channels), units = inputs.shape, len(b_candidate)
        self._inputs = inputs.reshape(-1, channels)

        # Slots 0-2 hold the gates. Slot 3 holds the candidate's state projection, scaled by the reset gate.
        activations = workspace.array(
            f"{direction}.gates", (4, steps * batch_size, units), inputs.dtype
        )
        np.matmul(self._inputs, w_input, out=activations[:3])
        self._kept = activations.reshape(4, steps, batch_size, units).swapaxes(0, 1)[
            self._order
        ]
        states = workspace.array(
            f"{direction}.states", (steps + 1, batch_size, units), inputs.dtype
        )[self._order]
        states[0], self._before, self._after = 0, states[:-1], states[1:]

        state_proj = _aligned_empty((3, batch_size, units), inputs.dtype)
        biases = _aligned_copy(
            np.stack([*b_input[:2], b_candidate, b_input[2]])[:, None].repeat(
                batch_size, axis=1
            )
        )
        with np.errstate(over="ignore"):
            for step, prev_state, state in zip(self._kept, self._before, self._after):
                gates, candidate, gated_proj = step[:2], step[2], step[3]
                np.matmul(prev_state, w_state, out=state_proj)
                state_proj += biases[:3]
                gates += state_proj[:2]
                np.exp(gates, out=gates)
                gates += 1
                np.divide(1, gates, out=gates)
                np.multiply(state_proj[2], gates[0], out=gated_proj)
                candidate += biases[3]
                candidate += gated_proj
                np.tanh(candidate, out=candidate)
                np.subtract(prev_state, candidate, out=state)
                state *= gates[1]
                state += candidate
        self.pools = self._after.max(axis=0), self._after.mean(axis=0, dtype=np.float64)

    def back(self, d_max: np.ndarray, d_mean: np.ndarray) -> tuple[Tensors, np.ndarray]:
        """Backpropagate the max- and mean-pooling gradients, returning the parameter and input gradients."""
        (steps, batch_size, units), dtype = self._after.shape, self._after.dtype
        # Of the four slots, the first three are the state projection's gradient, the last three the input projection's.
        d_proj = self._space.array("d_sides", (steps, batch_size, 4, units), dtype)
        w_state = _aligned_copy(np.roll(self._w_state, units, axis=0))
        d_state, d_carry, d_candidate, scratch = _aligned_copy(
            np.zeros((4, batch_size, units), dtype)
        )
        per_step = (
            self._kept,
            self._after,
            self._spread(d_max, d_mean),
            d_proj[self._order],
        )
        for (reset, update, candidate, gated_proj), state, d_pooled, d_step in zip(
            *(arr[::-1] for arr in per_step)
        ):
            d_state += d_pooled
            np.multiply(d_state, update, out=d_carry)
            d_state -= d_carry
            np.subtract(state, candidate, out=scratch)
            d_step[:, 2] = np.multiply(scratch, d_state, out=scratch)
            np.multiply(candidate, candidate, out=d_candidate)
            np.subtract(1, d_candidate, out=d_candidate)
            d_step[:, 3] = np.multiply(d_candidate, d_state, out=d_candidate)
            d_step[:, 0] = np.multiply(d_candidate, reset, out=scratch)
            d_candidate -= scratch
            d_step[:, 1] = np.multiply(d_candidate, gated_proj, out=scratch)
            np.matmul(d_step[:, :3].reshape(batch_size, -1), w_state, out=d_state)
            d_state += d_carry

        d_proj = d_proj.reshape(steps * batch_size, -1)
        d_biases = d_proj.sum(axis=0)
        d_input_proj = d_proj[:, units:]
        prev_states = self._before[self._order]
        gradients = {
            "w_input": d_input_proj.T @ self._inputs,
            "w_state": np.roll(
                d_proj[:, :-units].T @ prev_states.reshape(-1, units), -units, axis=0
            ),
            "b_input": d_biases[units:],
            "b_state": np.roll(d_biases[:-units], -units),
        }
        d_inputs = self._space.array(
            f"{self._direction}.d_inputs", self._inputs.shape, dtype
        )
        np.matmul(d_input_proj, self._w_input, out=d_inputs)
        return {
            f"{self._direction}.{name}": grad for name, grad in gradients.items()
        }, d_inputs.reshape(steps, batch_size, -1)

    def _spread(self, d_max: np.ndarray, d_mean: np.ndarray) -> np.ndarray:
        """Return the pooling gradient for each hidden state. Max-pooling ties go to the first step processed."""
        steps = len(self._after)
        remaining = np.arange(steps, dtype=np.min_scalar_type(steps))[::-1, None, None]
        argmax_steps = (
            steps
            - 1
            - ((self._after == self.pools[0]) * remaining).max(axis=0, keepdims=True)
        )
        d_states = self._space.array("d_pooled", self._after.shape, self._after.dtype)
        d_states[:] = d_mean / steps
        np.put_along_axis(d_states, argmax_steps, d_states[0] + d_max, axis=0)
        return d_states


class _InferencePass:
    """Inference-only forward pass of one GRU direction."""

    def __init__(self, tensors: Tensors, direction: str):
        self._w_input, self._w_state, b_input, self._b_fresh = _gate_weights(
            tensors, direction
        )
        self._b_input = b_input[:, None]
        self._order = DIRECTIONS[direction]

    def group_tables(
        self, embeddings: Sequence[np.ndarray], groups: Sequence[Sequence[int]]
    ) -> list[np.ndarray]:
        """Build one lookup table per feature group, with each code combination's term of the input projection."""
        baseline, deltas = self.code_table(embeddings)
        feature_deltas = np.split(
            deltas, np.cumsum([len(table) for table in embeddings])[:-1], axis=1
        )
        tables = []
        for group in groups:
            table = np.zeros_like(baseline) if tables else baseline
            for feature_idx in group:
                table = (
                    table[:, :, None] + feature_deltas[feature_idx][:, None]
                ).reshape(3, -1, baseline.shape[2])
            tables.append(_aligned_copy(table))
        return tables

    def of_combinations(
        self, tables: Sequence[np.ndarray], rows: np.ndarray, workspace: Workspace
    ) -> Iterator[np.ndarray]:
        """Yield each step's input projection, given the indices `rows` [group, step, sequence] into `group_tables`.

        Lookups cover many steps at once, one gate at a time, because the tables of all gates would not stay in cache.
        """
        (num_groups, steps, batch_size), units, dtype = (
            rows.shape,
            len(self._b_fresh),
            tables[0].dtype,
        )
        chunk_steps = max(LOOKUP_ROWS // batch_size, 1)
        scratch = workspace.array("shares", (SUMMED_ROWS, units), dtype)
        for start in range(0, steps, chunk_steps):
            indices = rows[:, self._order][:, start : start + chunk_steps].reshape(
                num_groups, -1
            )
            input_proj = workspace.array("sums", (3, indices.shape[1], units), dtype)
            for gate, sums in enumerate(input_proj):
                _sum_table_rows(
                    [table[gate] for table in tables], indices, sums, scratch
                )
            yield from input_proj.reshape(3, -1, batch_size, units).swapaxes(0, 1)

    def code_table(
        self, embeddings: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the baseline input projection (all codes 0) and the delta from it for every code of every feature."""
        weights = np.split(
            self._w_input,
            np.cumsum([table.shape[1] for table in embeddings])[:-1],
            axis=1,
        )
        baseline = (
            self._b_input
            + np.hstack([table[:1] for table in embeddings]) @ self._w_input
        )
        return baseline, np.hstack(
            [(table - table[0]) @ weight for table, weight in zip(embeddings, weights)]
        )

    def of_blanked(
        self, baseline: np.ndarray, deltas: np.ndarray, numbered: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each step's input projections with one feature ablated at a time. `numbered` indexes into `deltas`."""
        input_proj = _aligned_empty(
            (3, *numbered.T.shape[1:], deltas.shape[2]), deltas.dtype
        )
        for step_indices in numbered.T[self._order]:
            deltas.take(step_indices, axis=1, out=input_proj, mode="clip")
            np.subtract(
                (baseline + input_proj.sum(axis=1))[:, None], input_proj, out=input_proj
            )
            yield input_proj.reshape(3, -1, input_proj.shape[3])

    def pool(
        self, steps: Iterable[np.ndarray], batch_size: int, padding: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the max- and mean-pooled hidden states of sequences that all end in the same `padding` steps.

        In the backward direction the padding comes first and gives every sequence the same states, so it is run once.
        """
        state = np.zeros((1, len(self._b_fresh)), self._w_state.dtype)
        shared_steps, batch_steps = (
            (padding, steps) if self._order.step else ([], chain(steps, padding))
        )
        initial = state, state - np.inf, np.zeros(state.shape)
        length = self._read(shared_steps, min(batch_size, 2), *initial)
        state, running_max, total = (
            _aligned_copy(arr.repeat(batch_size, axis=0)) for arr in initial
        )
        length += self._read(batch_steps, batch_size, state, running_max, total)
        return running_max, total / length

    def _read(
        self,
        steps: Iterable[np.ndarray],
        rows: int,
        state: np.ndarray,
        running_max: np.ndarray,
        total: np.ndarray,
    ) -> int:
        """Run the GRU over `steps`, updating the state and its running max and sum in place. Return the step count.

        A single state is repeated `rows` times for the matmul, because one row is rounded differently from a batch.
        """
        matmul_out = _aligned_empty((3, rows, state.shape[1]), state.dtype)
        state_proj = matmul_out[:, : len(state)]
        b_candidate = _aligned_copy(np.tile(self._b_fresh, (len(state), 1)))
        gates, (inv_reset, inv_update, candidate), length = (
            state_proj[:2],
            state_proj,
            0,
        )
        row_slices = _matmul_row_slices(rows, self._w_state[0].size)
        with np.errstate(over="ignore"):
            for input_proj in steps:
                prev_state = state if len(state) == rows else state.repeat(rows, axis=0)
                for row_slice in row_slices:
                    np.matmul(
                        prev_state[row_slice],
                        self._w_state,
                        out=matmul_out[:, row_slice],
                    )
                gates += input_proj[:2]
                np.exp(gates, out=gates)
                gates += 1
                candidate += b_candidate
                candidate /= inv_reset
                candidate += input_proj[2]
                np.tanh(candidate, out=candidate)
                state -= candidate
                state /= inv_update
                state += candidate
                np.maximum(running_max, state, out=running_max)
                total += state
                length += 1
        return length


class Encoder:
    """Sequence encoder with precomputed lookup tables, for reuse across batches.

    A gate's input projection is a sum of one vector per code. These sums are precomputed for groups of
    features, so each step needs a few table lookups instead of a matrix multiplication.
    """

    def __init__(self, tensors: Tensors, features: Sequence[str]):
        embeddings = [tensors[f"embedding.{feature}"] for feature in features]
        self._sizes = np.array([len(table) for table in embeddings])
        self._groups = _group_features(self._sizes)
        self._readers = [_InferencePass(tensors, direction) for direction in DIRECTIONS]
        self._tables = [
            gru_pass.group_tables(embeddings, self._groups)
            for gru_pass in self._readers
        ]
        self._space = Workspace()

    def encode(self, codes: np.ndarray) -> np.ndarray:
        """Return the pooled vectors, ordered as forward max, backward max, forward mean, backward mean."""
        codes, pad_length = _strip_padding(codes)
        by_feature = np.ascontiguousarray(codes.transpose(1, 2, 0))
        rows = np.stack(
            [
                np.ravel_multi_index(by_feature[group], self._sizes[group])
                for group in self._groups
            ]
        )
        pools = []
        for gru_pass, tables in zip(self._readers, self._tables):
            baseline = sum(table[:, :1] for table in tables)
            pools.append(
                gru_pass.pool(
                    gru_pass.of_combinations(tables, rows, self._space),
                    len(codes),
                    [baseline] * pad_length,
                )
            )
        return _concat_pooled(pools)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function. Overflow in the exponential is ignored because it still gives the correct 0."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def encode_with_feature_ablation(
    tensors: Tensors, features: Sequence[str], codes: np.ndarray
) -> np.ndarray:
    """Return pooled vectors [variant, sequence, value]: one variant per feature set to code 0, then the original."""
    embeddings = [tensors[f"embedding.{feature}"] for feature in features]
    sizes = np.array([len(table) for table in embeddings])[:, None]
    if (codes >= sizes).any():
        raise ValueError("a sequence holds a code without a vector")
    codes, pad_length = _strip_padding(codes)
    indices = np.pad(codes + sizes.cumsum(axis=0) - sizes, ((0, 0), (0, 1), (0, 0)))
    passes = [_InferencePass(tensors, direction) for direction in DIRECTIONS]
    tables = [gru_pass.code_table(embeddings) for gru_pass in passes]

    def encode_chunk(chunk: np.ndarray) -> np.ndarray:
        batch_size = len(chunk) * (len(features) + 1)
        pools = [
            gru_pass.pool(
                gru_pass.of_blanked(baseline, deltas, chunk),
                batch_size,
                [baseline] * pad_length,
            )
            for gru_pass, (baseline, deltas) in zip(passes, tables)
        ]
        return _concat_pooled(pools).reshape(len(features) + 1, len(chunk), -1)

    return np.hstack(
        [
            encode_chunk(indices[i : i + BLANKED_AT_ONCE])
            for i in range(0, len(codes), BLANKED_AT_ONCE)
        ]
    )


def compute_logits(
    tensors: Tensors, pooled: np.ndarray, products: np.ndarray
) -> np.ndarray:
    """Return the logit for each pooled vector and its product code."""
    return _forward_head(tensors, pooled.astype(np.float64), products)[-1]


def compute_loss_and_gradients(
    tensors: Tensors,
    features: Sequence[str],
    codes: np.ndarray,
    products: np.ndarray,
    labels: np.ndarray,
    channel_scale: np.ndarray,
    workspace: Workspace | None = None,
) -> tuple[float, Tensors]:
    """Return the batch's summed cross-entropy loss and its gradient with respect to every tensor.

    `channel_scale` [sequence, channel] scales each input channel at all steps; a zero drops the channel.
    Consecutive batches should share a `workspace`.
    """
    workspace, dtype = workspace or Workspace(), np.result_type(
        tensors["forward.w_input"], channel_scale
    )
    inputs = _embed(
        tensors,
        features,
        codes,
        workspace.array("inputs", (codes.shape[2], *channel_scale.shape), dtype),
    )
    inputs *= channel_scale
    passes = [
        _TrainingPass(tensors, direction, inputs, workspace) for direction in DIRECTIONS
    ]
    pooled = _concat_pooled([gru_pass.pools for gru_pass in passes])
    head_input, hidden, logit = _forward_head(tensors, pooled, products)

    d_logit = (sigmoid(logit) - labels).astype(inputs.dtype)[:, None]
    d_hidden = (d_logit @ tensors["output.w"]) * (hidden > 0)
    d_pooled, d_product = np.hsplit(d_hidden @ tensors["hidden.w"], [pooled.shape[1]])
    gradients = {
        "output.w": d_logit.T @ hidden,
        "output.b": d_logit.sum(axis=0),
        "hidden.w": d_hidden.T @ head_input,
        "hidden.b": d_hidden.sum(axis=0),
        "embedding.product": _embedding_gradient(
            tensors["embedding.product"], products, d_product
        ),
    }

    d_pools = np.hsplit(d_pooled, 4)
    (fwd_grads, d_inputs), (bwd_grads, d_inputs_bwd) = (
        gru_pass.back(*d_pools[n::2]) for n, gru_pass in enumerate(passes)
    )
    gradients |= fwd_grads | bwd_grads
    d_inputs += d_inputs_bwd
    d_inputs *= channel_scale

    names = [f"embedding.{feature}" for feature in features]
    end_offsets = np.cumsum([tensors[name].shape[1] for name in names])
    for n, (name, d_vectors) in enumerate(
        zip(names, np.split(d_inputs, end_offsets[:-1], axis=2))
    ):
        gradients[name] = _embedding_gradient(tensors[name], codes[:, n].T, d_vectors)
    return float(np.sum(np.logaddexp(0, logit) - logit * labels)), gradients


def _aligned_empty(shape: Sequence[int], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized array aligned to a cache line."""
    nbytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.empty(nbytes + CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % CACHE_LINE_BYTES :][:nbytes]
        .view(dtype)
        .reshape(shape)
    )


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    copy = _aligned_empty(values.shape, values.dtype)
    copy[...] = values
    return copy


def _sum_table_rows(
    tables: Sequence[np.ndarray], rows: np.ndarray, out: np.ndarray, scratch: np.ndarray
) -> None:
    """Gather `rows` [table, output row] from the tables and sum them into `out`, in chunks of `len(scratch)`."""
    for start in range(0, len(out), len(scratch)):
        sums, (first_rows, *other_rows) = (
            out[start : start + len(scratch)],
            rows[:, start : start + len(scratch)],
        )
        gathered = scratch[: len(sums)]
        tables[0].take(first_rows, axis=0, out=sums, mode="clip")
        for table, table_rows in zip(tables[1:], other_rows):
            sums += table.take(table_rows, axis=0, out=gathered, mode="clip")


def _matmul_row_slices(rows: int, weights: int) -> list[slice]:
    """Split `rows` evenly so that each matmul with `weights` elements stays within `SMALL_PRODUCT`.

    Returns a single slice if that limit allows fewer than `MIN_PIECE_ROWS` rows per slice.
    """
    max_rows = SMALL_PRODUCT // weights
    num_slices = math.ceil(rows / max_rows) if max_rows >= MIN_PIECE_ROWS else 1
    return [
        slice(rows * i // num_slices, rows * (i + 1) // num_slices)
        for i in range(num_slices)
    ]


def _strip_padding(codes: np.ndarray) -> tuple[np.ndarray, int]:
    """Drop the trailing steps that are 0 across the batch. Return the trimmed codes and the number of steps dropped."""
    length = np.flatnonzero(codes.any(axis=(0, 1))).max(initial=0) + 1
    return codes[:, :, :length], codes.shape[2] - length


def _embed(
    tensors: Tensors, features: Sequence[str], codes: np.ndarray, out: np.ndarray
) -> np.ndarray:
    vectors = [
        tensors[f"embedding.{feature}"].take(codes[:, n].T, axis=0)
        for n, feature in enumerate(features)
    ]
    return np.concatenate(vectors, axis=2, out=out)


def _group_features(sizes: np.ndarray) -> list[list[int]]:
    """Group feature indices by first-fit decreasing bin packing, merging features up to `MAX_TABLE_ROWS`."""
    groups = []
    for feature_idx in np.argsort(-sizes, kind="stable"):
        if candidates := [
            group
            for group in groups
            if sizes[[*group, feature_idx]].prod() <= MAX_TABLE_ROWS
        ]:
            candidates[0].append(feature_idx)
        else:
            groups.append([feature_idx])
    return groups


def _gate_weights(tensors: Tensors, direction: str) -> tuple[np.ndarray, ...]:
    """Return a direction's input weights, state weights and input biases by gate, and the candidate's state bias.

    The reset and update gates are 1 / (1 + exp(-x)), so the negation and their state biases are folded in up front.
    """
    w_input, w_state, b_input, b_state = (
        _aligned_copy(np.stack(np.split(tensors[f"{direction}.{name}"].T, 3, axis=-1)))
        for name in ("w_input", "w_state", "b_input", "b_state")
    )
    b_input[:2] += b_state[:2]
    for weights in (w_input, w_state, b_input):
        weights[:2] *= -1
    return w_input, w_state, b_input, b_state[2]


def _concat_pooled(pools: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    maxima, means = zip(*pools)
    return np.hstack(maxima + means, dtype=maxima[0].dtype)


def _forward_head(
    tensors: Tensors, pooled: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    head_input = np.hstack([pooled, tensors["embedding.product"][products]])
    hidden = np.maximum(head_input @ tensors["hidden.w"].T + tensors["hidden.b"], 0)
    return head_input, hidden, hidden @ tensors["output.w"][0] + tensors["output.b"]


def _embedding_gradient(
    table: np.ndarray, codes: np.ndarray, d_vectors: np.ndarray
) -> np.ndarray:
    flat_indices = codes.reshape(-1, 1) * table.shape[1] + np.arange(table.shape[1])
    return (
        np.bincount(flat_indices.ravel(), d_vectors.ravel(), table.size)
        .reshape(table.shape)
        .astype(table.dtype)
    )
