"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) from byte n-gram counts.

Each byte is decomposed into eight binary decisions. Each decision has its own context tree,
which is identified by the byte's earlier bits and branches on the preceding bytes. A node mixes
its Krichevsky-Trofimov (KT) estimate with that of its children, weighted by the likelihood of
the training counts under each.

A gram packs a byte and its context into one integer: the byte in the lowest eight bits and the
context in the higher bits, with the most recent byte most significant. A node key packs the tree
ID above the context, so shifting it right by eight bits gives the parent's key.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geoseason.llm.kernels.batches import sizes_to_offsets

# Start padding and end-of-text marker; this byte never occurs in UTF-8.
BOUNDARY = b"\xff"
# Subtrees are rooted at this depth. The level above them has at most 257 * 255 nodes.
ROOT_DEPTH = 2


def extract_grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a gram for every byte and end-of-text marker, and the number of grams per text."""
    padding = BOUNDARY * depth
    lowercased = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
    stream = b"".join(padding + text + BOUNDARY for text in lowercased)
    windows = np.ndarray(len(stream), "<i8", stream + bytes(8), strides=(1,))
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    within_text = np.ones(len(stream), bool)
    within_text[sizes_to_offsets(sizes + depth)[1:, None] - 1 - np.arange(depth)] = (
        False
    )
    windows = windows[within_text]
    return (windows & (256**depth - 1)) << 8 | (windows >> 8 * depth) & 255, sizes


@dataclass(frozen=True)
class Level:
    """The sorted nodes at one depth, with their bit counts and their KT estimates' weights."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_probability: np.ndarray
    own_weight: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        child_log_probs: np.ndarray | None,
    ) -> tuple["Level", np.ndarray]:
        """Aggregate rows by node, and return the level and each row's node index.

        The nodes are leaves if `child_log_probs` is None.
        """
        nodes, node_indices = np.unique(nodes, return_inverse=True)
        zeros = np.bincount(node_indices, zeros)
        ones = np.bincount(node_indices, ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        if child_log_probs is None:
            return cls(nodes, zeros, ones, log_kt, np.ones(len(nodes))), node_indices
        log_total = np.logaddexp(log_kt, np.bincount(node_indices, child_log_probs))
        return (
            cls(
                nodes, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
            ),
            node_indices,
        )

    def parents(self) -> tuple["Level", np.ndarray]:
        """Return the parent level and the index of each node's parent in it."""
        return self.of(self.nodes >> 8, self.zeros, self.ones, self.log_probability)

    def mix(
        self,
        node_indices: np.ndarray,
        bits: np.ndarray,
        child_probs: np.ndarray | float,
    ) -> np.ndarray:
        """Return each bit's probability, mixing its node's KT estimate with `child_probs`."""
        zeros = self.zeros[node_indices]
        ones = self.ones[node_indices]
        weight = self.own_weight[node_indices]
        kt_probs = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        return weight * kt_probs + (1 - weight) * child_probs


def subtree_roots(grams: np.ndarray, counts: np.ndarray, depth: int) -> list[Level]:
    """Return the subtree roots for each bit position. The grams must form complete subtrees."""
    return [
        _weight_leaf_to_root(grams, counts, depth, bit_position)[0]
        for bit_position in range(8)
    ]


def code_lengths(
    grams: np.ndarray, counts: np.ndarray, depth: int, parent_level: Level
) -> np.ndarray:
    """Return the code length of each gram in bits.

    The grams must form complete subtrees, and `parent_level` is the level above their roots.
    """
    top_level, top_indices = parent_level.parents()
    lengths = np.zeros(len(grams))
    for bit_position in range(8):
        roots, node_indices, bits, probs = _weight_leaf_to_root(
            grams, counts, depth, bit_position
        )
        node_indices = np.searchsorted(parent_level.nodes, roots.nodes >> 8)[
            node_indices
        ]
        lengths -= np.log2(
            top_level.mix(
                top_indices[node_indices],
                bits,
                parent_level.mix(node_indices, bits, probs),
            )
        )
    return lengths


def _weight_leaf_to_root(
    grams: np.ndarray, counts: np.ndarray, depth: int, bit_position: int
) -> tuple[Level, np.ndarray, np.ndarray, np.ndarray]:
    """Compute weighted probabilities for one bit position, from the leaves to the subtree roots.

    Returns the roots and each gram's root index, bit value and probability.
    """
    bits = grams >> bit_position & 1
    tree_ids = (grams & 255 | 256) >> bit_position + 1
    leaves = tree_ids << 8 * depth | grams >> 8
    level, node_indices = Level.of(leaves, counts * (1 - bits), counts * bits, None)
    probs = level.mix(node_indices, bits, 0.0)
    for _ in range(depth - ROOT_DEPTH):
        level, parent_indices = level.parents()
        node_indices = parent_indices[node_indices]
        probs = level.mix(node_indices, bits, probs)
    return level, node_indices, bits, probs


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct])[inverse]
