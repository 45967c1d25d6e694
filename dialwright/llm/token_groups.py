"""Group similar shingle sets and find similarity links between pairs of groups."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dialwright.llm.batches import sorted_distinct

# Limits on members and matrix cells (members times tokens); overflow starts a new group.
_MOST_MEMBERS, _MOST_CELLS = 512, 1 << 21
NO_FAMILY = -1

GROUP_SCHEMA = """group bigint, family bigint, prefix array<bigint>, indexed array<boolean>,
    content struct<
        nodes: array<bigint>, sizes: array<bigint>, copies: array<bigint>,
        union: array<bigint>, matrix: binary>"""


class GroupMember(NamedTuple):
    """A shingle set that represents all of its exact duplicates.

    Attributes:
        node: Node id.
        size: Number of shingles.
        copies: Number of documents it represents.
        shared: Shingles that also occur in other sets, rarest first.
        family: Id of its known connected component. All members of a group have the same family.
    """

    node: int
    size: int
    copies: int
    shared: np.ndarray
    family: int = NO_FAMILY


def build_groups(members: Iterable[GroupMember], threshold: Fraction) -> Iterator[dict]:
    """Group consecutive sets that share at least half their tokens into ``GROUP_SCHEMA`` rows.

    ``content`` holds the union of the members' tokens and a member-by-token bit matrix. ``prefix``
    is the union of their rarest tokens, of which the very rarest are ``indexed`` for prefix
    filtering: if two sets are linked, the larger's prefix contains an indexed token of the smaller.
    """
    group: list[GroupMember] = []
    union: set[int] = set()
    for member in members:
        tokens = set(member.shared.tolist())
        n_new_tokens = len(tokens - union)
        n_cells = (len(group) + 1) * (len(union) + n_new_tokens)
        is_full = len(group) >= _MOST_MEMBERS or n_cells > _MOST_CELLS
        if group and (
            is_full
            or 2 * n_new_tokens > len(tokens)
            or member.family != group[0].family
        ):
            yield _build_group_row(group, threshold)
            group, union = [], set()
        group.append(member)
        union |= tokens
    if group:
        yield _build_group_row(group, threshold)


def _build_group_row(group: list[GroupMember], threshold: Fraction) -> dict:
    def get_prefix_tokens(min_overlap: Fraction) -> np.ndarray:
        ends = (len(m.shared) - math.ceil(min_overlap * m.size) + 1 for m in group)
        prefixes = [m.shared[: max(end, 0)] for m, end in zip(group, ends, strict=True)]
        return sorted_distinct(np.concatenate(prefixes))

    nodes, sizes, copies, shared, families = zip(*group, strict=True)
    union, columns = np.unique(np.concatenate(shared), return_inverse=True)
    matrix = np.zeros((len(group), len(union)), bool)
    matrix[
        np.repeat(np.arange(len(group)), [len(tokens) for tokens in shared]), columns
    ] = True
    prefix = get_prefix_tokens(threshold)
    return {
        "group": nodes[0],
        "family": families[0],
        "prefix": prefix,
        "indexed": np.isin(
            prefix,
            get_prefix_tokens(2 * threshold / (1 + threshold)),
            assume_unique=True,
        ),
        "content": (nodes, sizes, copies, union, np.packbits(matrix, axis=1).tobytes()),
    }


class TokenGroup:
    """A NumPy view of a stored group's ``content`` struct."""

    def __init__(self, content: pa.StructScalar) -> None:
        self.nodes, self.sizes, self.copies, self.union = (
            content[name].values.to_numpy()
            for name in ("nodes", "sizes", "copies", "union")
        )
        self._bits = np.frombuffer(content["matrix"].as_buffer(), np.uint8)

    def qualifying(
        self, columns: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and token masks of members with enough of the given tokens to link.

        When ``columns`` selects the tokens shared with another group's union, a member's token
        count is an upper bound on its overlap with any member of that group.
        """
        token_masks = np.unpackbits(self._bits.reshape(len(self.nodes), -1), axis=1)[
            :, columns
        ]
        rows = np.flatnonzero(
            _meets_threshold(
                token_masks.sum(axis=1, dtype=np.int64), self.sizes, threshold
            )
        )
        return rows, token_masks[rows]


def find_links_between(
    first: TokenGroup, second: TokenGroup, threshold: Fraction
) -> np.ndarray:
    """Return (node, anchor, linked document count) rows for the linked members of two groups.

    Members of a connected component share an anchor, so the output grows with the number of members
    rather than links. A group may be paired with itself.
    """
    _, first_cols, second_cols = np.intersect1d(
        first.union, second.union, True, return_indices=True
    )
    first_rows, first_tokens = first.qualifying(first_cols, threshold)
    if not len(first_rows):
        return np.empty((0, 3), np.int64)

    second_rows, second_tokens = second.qualifying(second_cols, threshold)
    overlaps = (first_tokens.astype(float) @ second_tokens.T.astype(float)).astype(
        np.int64
    )
    union_sizes = first.sizes[first_rows, None] + second.sizes[second_rows] - overlaps
    left = first.nodes[first_rows]
    right = second.nodes[second_rows]
    adjacency = _meets_threshold(overlaps, union_sizes, threshold)
    left_anchors, right_anchors = _find_anchors(adjacency, left, right)

    adjacency &= left[:, None] != right
    rows = np.c_[left, left_anchors, adjacency @ second.copies[second_rows]]
    if first.nodes[0] != second.nodes[0]:
        rows = np.r_[
            rows, np.c_[right, right_anchors, first.copies[first_rows] @ adjacency]
        ]
    return rows[rows[:, 2] > 0]


def _meets_threshold(
    overlap: np.ndarray, total: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= total * threshold.numerator


def _find_anchors(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum node id in the connected component of each matrix row and column."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right,
            np.where(adjacency, left[:, None], sentinel).min(axis=0, initial=sentinel),
        )
        new_left = np.minimum(
            left, np.where(adjacency, right, sentinel).min(axis=1, initial=sentinel)
        )
        if np.array_equal(new_left, left):
            return left, right
        left = new_left
