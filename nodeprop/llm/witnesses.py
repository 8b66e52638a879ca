"""Append-only Merkle tree that updates its witnesses (inclusion proofs) incrementally."""

from collections import defaultdict
from dataclasses import dataclass
from hashlib import sha256


@dataclass(slots=True)
class Subtree:
    """A completed subtree and the part of the witness shared by all its leaves.

    The shared part is the `left` and `right` sibling digests, followed by the parent's witness.
    """

    digest: str
    left: str
    right: str = ""
    parent: "Subtree | None" = None

    def witness(self) -> list[tuple[str, str]]:
        """Return the (left, right) sibling digests for each completed level, from this one up."""
        return [(self.left, self.right), *self.parent.witness()] if self.parent else []


class WitnessTree:
    """Merkle tree that buffers open subtrees per level until `arity` of them form a parent."""

    def __init__(self, arity: int):
        self._arity = arity
        self._open: dict[int, list[Subtree]] = defaultdict(list)

    def append(self, digest: str, level: int = 0) -> Subtree:
        """Append a subtree and update its siblings' witnesses, completing the group if full."""
        siblings = self._open[level]
        subtree = Subtree(
            digest, left=siblings[-1].left + siblings[-1].digest if siblings else ""
        )
        for sibling in siblings:
            sibling.right += digest
        siblings.append(subtree)
        if len(siblings) == self._arity:
            self._complete(level)
        return subtree

    def close(self, height: int) -> str:
        """Complete any partial sibling groups below `height` and return the root digest."""
        for level in range(height):
            if self._open[level]:
                self._complete(level)
        (root,) = self._open[height]
        return root.digest

    def _complete(self, level: int) -> None:
        children = self._open.pop(level)
        child_digests = children[-1].left + children[-1].digest
        parent = self.append(sha256(child_digests.encode()).hexdigest(), level + 1)
        for child in children:
            child.parent = parent
