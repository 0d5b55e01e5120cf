"""SentencePiece segmentation lattice with Viterbi and n-best decoding.

A forward Viterbi pass computes the best score at every byte position. The backward A* search
(Nagata, 1994) uses that score as its heuristic for the remaining path. Because the heuristic is
exact, complete paths are dequeued in score order, no expansion is wasted, and the queue only needs
as many entries as there are paths left to return.
"""

from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tallyloom.llm.arrays import lengths_to_offsets, concat_ranges
from tallyloom.llm.texts import flatten_to_bytes

# Edges are kept in memory for this many input bytes at a time, regardless of word length.
SECTION_BYTES = 1 << 16

# Few words are longer than this, so vectorizing edge relaxation gains nothing beyond this depth.
_SHALLOW_BYTES = 64

_MAX_CHAR_BYTES = 4


class PieceModel(NamedTuple):
    """Piece bytes and scores indexed by ID, plus the IDs of text and byte-fallback pieces."""

    spellings: list[bytes]
    scores: list[float]
    text_ids: list[int]
    byte_ids: list[int]
    unknown_id: int


def load_piece_model(path: str) -> PieceModel:
    """Load the vocabulary from a SentencePiece model file. Executors do not need the file."""
    sp = SentencePieceProcessor(model_file=path)
    ids = range(sp.get_piece_size())
    byte_ids = [sp.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    special_pieces = {piece: bytes([value]) for value, piece in enumerate(byte_ids)}
    special_pieces |= {piece: b"" for piece in ids if sp.is_control(piece)}
    special_pieces |= {
        p: "�".encode() for p in ids if sp.is_unknown(p) or sp.is_unused(p)
    }
    return PieceModel(
        spellings=[
            special_pieces.get(p, sp.id_to_piece(p).replace("▁", " ").encode())
            for p in ids
        ],
        scores=[sp.get_score(piece) for piece in ids],
        text_ids=[piece for piece in ids if piece not in special_pieces],
        byte_ids=byte_ids,
        unknown_id=sp.unk_id(),
    )


class PieceTrie:
    """Byte-level trie of a model's pieces. Node 0 is both the root and the null sentinel."""

    def __init__(self, model: PieceModel):
        self.scores = np.array(model.scores)
        self._byte_ids = np.array(model.byte_ids, np.int32)
        self.reach = max(_MAX_CHAR_BYTES, *map(len, model.spellings))
        children, pieces = {}, {}
        for piece in model.text_ids:
            node = 0
            for byte in model.spellings[piece]:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            pieces[node] = piece
        self._children = np.zeros(
            (len(children) + 1) << 8, np.min_scalar_type(len(children))
        )
        self._children[list(children)] = list(children.values())
        self._pieces = np.full(len(children) + 1, -1, np.int32)
        self._pieces[list(pieces)] = list(pieces.values())

        transitions = np.array([0, *children])
        non_root = transitions[transitions >> 8 > 0]
        self._apart = np.ones(1 << 16, bool)
        self._apart[(transitions[non_root >> 8] & 0xFF) << 8 | non_root & 0xFF] = False
        self._apart.reshape(256, 256)[:, _is_continuation_byte(np.arange(256))] = False

    def breaks(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of the character start bytes that no piece joins to the previous byte."""
        return self._apart[np.roll(content, 1).astype(np.uint16) << 8 | content]

    def matches(self, content: np.ndarray, max_lengths: np.ndarray) -> list[np.ndarray]:
        """Return the start, length and ID of each piece that matches within `max_lengths[start]`."""
        starts = char_starts = np.flatnonzero(~_is_continuation_byte(content))
        widths = np.zeros(len(content), np.int8)
        widths[char_starts] = np.diff(char_starts, append=len(content))
        results = []
        nodes = np.zeros(len(starts), np.intp)
        for length in count(1):
            nodes = self._children[nodes << 8 | content[starts + (length - 1)]].astype(
                np.intp
            )
            pieces = self._pieces[nodes]
            matched = np.flatnonzero(pieces >= 0)
            positions = starts[matched]
            results.append(
                (positions, np.full(len(positions), length), pieces[matched])
            )
            widths[positions[widths[positions] == length]] = 0
            active = np.flatnonzero((nodes > 0) & (max_lengths[starts] > length))
            starts, nodes = starts[active], nodes[active]
            if not len(starts):
                break
        fallback_starts = np.flatnonzero(widths)
        positions = concat_ranges(fallback_starts, widths[fallback_starts])
        results.append(
            (positions, np.ones_like(positions), self._byte_ids[content[positions]])
        )
        return [np.concatenate(column) for column in zip(*results)]


class _Edges(NamedTuple):
    """Lattice edges: pieces that span bytes `start:stop` and end `depth` bytes into their word.

    `origin` indexes the forward score that an edge extends: `start`, or 0 at the start of a word.
    """

    start: np.ndarray
    stop: np.ndarray
    piece: np.ndarray
    origin: np.ndarray
    depth: np.ndarray


class Lattice:
    """Segmentation lattice over consecutive words.

    An edge's loss is its score gap to the best path ending at the same position. Only a few values
    are stored per byte. Edges are far more numerous, so they are computed one section at a time.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        self._trie = trie
        self._content, self._offsets = flatten_to_bytes(words)
        num_positions = len(self._content) + 1
        self._forward = np.append(0.0, np.full(num_positions - 1, -np.inf))
        # Per position: the best incoming edge, and the minimum loss among the other incoming edges.
        self._best_start, self._best_piece = np.zeros((2, num_positions), np.int32)
        self._detour = np.full(num_positions, np.inf)
        self._section, self._by_stop = None, []
        for section_start in range(0, num_positions - 1, SECTION_BYTES):
            edges = self._edges(section_start)
            self._relax(edges)
            self._note_best(edges)

    def best_paths(self) -> pa.StructArray:
        """Return the IDs and score of each word's best path, and the loss of its second best."""
        on_path = np.zeros(len(self._forward), bool)
        pos = len(self._content)
        on_path_view = memoryview(on_path)
        backpointers = memoryview(self._best_start)
        while pos:
            on_path_view[pos] = True
            pos = backpointers[pos]
        stops = np.flatnonzero(on_path)
        bounds = stops.searchsorted(self._offsets, "right")
        ids = pa.LargeListArray.from_arrays(bounds, self._best_piece[stops])
        second_best_losses = np.minimum.reduceat(self._detour[stops], bounds[:-1])
        fields = [ids, self._forward[self._offsets[1:]], second_best_losses]
        return pa.StructArray.from_arrays(fields, ["ids", "score", "detour"])

    def search(
        self, first: int, end: int, n: int
    ) -> Iterator[tuple[float, list[array]]]:
        """Yield the n best paths through words `first:end` as (loss, piece IDs per word)."""
        bounds = self._offsets[first : end + 1].tolist()
        # A path is a flat array of (piece, start) pairs, last edge first. Each queue entry
        # shares a prefix with its parent path, then branches off along a different edge.
        queue = [(0.0, array("i"), 0, ())]
        while queue:
            loss, parent_path, prefix_len, branch_edge = queue.pop(0)
            path = parent_path[:prefix_len] + array("i", branch_edge)
            n = n - 1
            pos = path[-1] if path else bounds[-1]
            while pos > bounds[0]:
                next_edge = None
                for edge_loss, piece, start in self._arrivals(pos):
                    # A zero-loss edge keeps this path at the head of the queue.
                    if not edge_loss and not next_edge:
                        next_edge = piece, start
                    elif len(queue) < n or (n and loss + edge_loss < queue[-1][0]):
                        entry = loss + edge_loss, path, len(path), (piece, start)
                        insort(queue, entry, key=itemgetter(0))
                        del queue[n:]
                path.extend(next_edge)
                pos = path[-1]
            pieces, starts = path[-2::-2], path[::-2]
            split_indices = [bisect_left(starts, bound) for bound in bounds]
            yield loss, [pieces[start:stop] for start, stop in pairwise(split_indices)]

    def _edges(self, first: int) -> _Edges:
        """Return the edges whose last byte is in the section starting at byte `first`."""
        end = first + SECTION_BYTES
        low = max(0, first - self._trie.reach)
        high = end + _MAX_CHAR_BYTES
        content = self._content[low:high]
        positions = np.arange(low, low + len(content))
        word_indices = self._offsets.searchsorted(positions, "right") - 1
        max_lengths = np.minimum(self._offsets[word_indices + 1], high) - positions
        local_start, length, piece = self._trie.matches(content, max_lengths)
        in_section = (local_start + length > first - low) & (
            local_start + length <= end - low
        )
        local_start = local_start[in_section]
        length = length[in_section]
        piece = piece[in_section]
        start = local_start + low
        depth = (positions - self._offsets[word_indices])[local_start]
        return _Edges(
            start, start + length, piece, np.where(depth, start, 0), depth + length
        )

    def _relax(self, edges: _Edges) -> None:
        """Relax shallow edges in vectorized batches by depth, then deep edges sequentially."""
        forward = self._forward
        scores = self._trie.scores[edges.piece]
        capped_depth = np.minimum(edges.depth, _SHALLOW_BYTES).astype(np.uint8)
        batch_ends = np.cumsum(np.bincount(capped_depth))[:_SHALLOW_BYTES]
        *shallow, deep = np.split(np.argsort(capped_depth, kind="stable"), batch_ends)
        for batch in shallow:
            np.maximum.at(
                forward, edges.stop[batch], scores[batch] + forward[edges.origin[batch]]
            )

        deep, best_scores = deep[
            np.argsort(edges.stop[deep], kind="stable")
        ], memoryview(forward)
        deep_columns = (
            memoryview(column[deep]) for column in (edges.origin, edges.stop, scores)
        )
        for origin, stop, score in zip(*deep_columns):
            if (path_score := score + best_scores[origin]) > best_scores[stop]:
                best_scores[stop] = path_score

    def _losses(self, edges: _Edges) -> np.ndarray:
        path_scores = self._trie.scores[edges.piece] + self._forward[edges.origin]
        return self._forward[edges.stop] - path_scores

    def _note_best(self, edges: _Edges) -> None:
        losses = self._losses(edges)
        zero_loss = np.flatnonzero(losses == 0)
        stops, first_indices = np.unique(edges.stop[zero_loss], return_index=True)
        best = zero_loss[first_indices]
        self._best_start[stops], self._best_piece[stops] = (
            edges.start[best],
            edges.piece[best],
        )
        losses[best] = np.inf
        np.minimum.at(self._detour, edges.stop, losses)

    def _arrivals(self, stop: int) -> Iterator[tuple[float, int, int]]:
        """Return (loss, piece, start) for each incoming edge at position `stop`."""
        section, offset = divmod(stop - 1, SECTION_BYTES)
        if section != self._section:
            edges = self._edges(section * SECTION_BYTES)
            order = np.argsort(edges.stop, kind="stable")
            bounds = lengths_to_offsets(np.bincount((edges.stop - 1) % SECTION_BYTES))
            columns = (
                column[order]
                for column in (self._losses(edges), edges.piece, edges.start)
            )
            self._section, self._by_stop = section, [
                *map(memoryview, (bounds, *columns))
            ]
        bounds, losses, pieces, starts = self._by_stop
        incoming = slice(bounds[offset], bounds[offset + 1])
        return zip(losses[incoming], pieces[incoming], starts[incoming])


def _is_continuation_byte(content: np.ndarray) -> np.ndarray:
    return content & 0xC0 == 0x80
