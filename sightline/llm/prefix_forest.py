"""Build a trie from a sorted run of paths, using union-find over the common prefixes of adjacent paths.

A path is a concatenation of turn digests. In sorted order the paths under any node are contiguous, so merging
adjacent paths from the longest common prefix to the shortest visits every branching node bottom-up.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import pairwise

DIGEST_BYTES = 16


@dataclass(slots=True)
class Branch:
    """A partial aggregate for the node at ``path``, covering conversations that end there and finalized children.

    A single conversation is a branch with no children. ``words`` holds the word count of each turn in the path.
    """

    path: bytes
    words: list[int]
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    # Rows of finalized children whose ``parent_conv_id`` is set once this node's minimum ``conv_id`` is known.
    waiting: list[dict] = field(default_factory=list)

    def absorb(self, other: "Branch") -> "Branch":
        """Merge another partial aggregate for the same node into this one."""
        self.conv_id = min(
            (branch.conv_id for branch in (self, other) if branch.n_convs), default=None
        )
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.waiting += other.waiting
        return self


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the number of leading turns that two paths share."""
    length = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:length]) ^ int.from_bytes(second[:length])
    return (8 * length - diff_bits.bit_length()) // (8 * DIGEST_BYTES)


class Forest:
    """The finalized ``nodes`` of a sorted run of branches, with the remainder collapsed into ``open_branches``.

    Unless ``is_whole`` is set, ancestors of the first and last branch may also have conversations in other runs.
    These nodes stay open, and the finalized subtrees under each one are aggregated into a single branch.
    """

    def __init__(self, branches: Sequence[Branch], is_whole: bool):
        self.nodes: list[dict] = []
        self.open_branches: list[Branch] = []
        self._branches = list(branches)
        self._leaders = list(range(len(branches)))
        self._is_open = [
            not is_whole and index in (0, len(branches) - 1) for index in self._leaders
        ]
        prefix_lengths = [
            common_prefix_length(left.path, right.path)
            for left, right in pairwise(branches)
        ]
        for edge in sorted(
            range(len(prefix_lengths)), key=lambda edge: -prefix_lengths[edge]
        ):
            self._unite(self._find(edge), self._find(edge + 1), prefix_lengths[edge])
        self._close(self._lift(0, 0), not is_whole, -1)

    def _find(self, index: int) -> int:
        parents = self._leaders
        while parents[index] != index:
            parents[index] = index = parents[parents[index]]
        return index

    def _unite(self, left: int, right: int, depth: int) -> None:
        """Merge two components into the branching node at the depth of their common prefix."""
        self._branches[left] = self._lift(left, depth).absorb(self._lift(right, depth))
        self._leaders[right] = left
        self._is_open[left] |= self._is_open[right]

    def _lift(self, component: int, depth: int) -> Branch:
        """Roll a component up to its ancestor at ``depth`` and return its contribution to that node."""
        branch = self._branches[component]
        if len(branch.words) == depth:
            return branch
        path = branch.path[: depth * DIGEST_BYTES]
        word_counts = branch.words[:depth]
        if child := self._close(branch, self._is_open[component], depth):
            return Branch(
                path,
                word_counts,
                branch.conv_id,
                branch.n_convs,
                1,
                child["n_leaves"],
                child["saved_tokens"],
                [child],
            )
        return Branch(path, word_counts)

    def _close(self, branch: Branch, is_open: bool, parent_depth: int) -> dict | None:
        """Finalize a branch's node and its ancestors below ``parent_depth``. Return the topmost, or None if open."""
        if is_open:
            if branch.n_convs:
                self.open_branches.append(branch)
            return None
        hasher = sha256(branch.path[: max(parent_depth, 0) * DIGEST_BYTES])
        node_ids = {-1: None}
        for depth in range(max(parent_depth, 0), len(branch.words) + 1):
            node_ids[depth] = hasher.digest()[:DIGEST_BYTES]
            hasher.update(
                branch.path[depth * DIGEST_BYTES : (depth + 1) * DIGEST_BYTES]
            )
        children = branch.waiting
        n_children = branch.n_children
        saved_tokens = branch.saved_tokens
        for depth in range(len(branch.words), parent_depth, -1):
            for child in children:
                child["parent_conv_id"] = branch.conv_id
            saved_tokens += (branch.n_convs - 1) * (
                branch.words[depth - 1] if depth else 0
            )
            node = {
                "node_id": node_ids[depth],
                "parent_id": node_ids[depth - 1],
                "conv_id": branch.conv_id,
                "depth": depth,
                "n_convs": branch.n_convs,
                "n_children": n_children,
                "n_leaves": branch.n_leaves or 1,
                "saved_tokens": saved_tokens,
            }
            self.nodes.append(node)
            children, n_children = [node], 1
        return children[0]
