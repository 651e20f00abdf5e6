"""Word-piece counts of whole texts by one pass of a longest-match automaton."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.llm.words import slices, split_words

# Stands before each word, so that pieces with it match at a word's start only.
START = b" "
# Longer words are cut into blocks of so many bytes, which are read side by side.
BLOCK_BYTES = 256


class PieceCounter:
    """Counts the pieces that greedy longest match cuts a word into.

    The vocabulary is a trie.  Where a node has no child for the next byte, its
    failure link leads to the node that the automaton is in after the longest
    pieces so far have been split off, and ``popped`` says how many those are.
    So every byte is read once and no piece is built.
    """

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        ends = {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = bool(piece)
        links, popped = np.full(len(children), -1), np.zeros(len(children), np.int64)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, node in children[parent].items():
                waiting.append(node)
                if ends.get(node):
                    links[node], popped[node] = 0, 1
                    continue
                back, count = links[parent], popped[parent]
                while back >= 0 and byte not in children[back]:
                    count += popped[back]
                    back = links[back]
                if back >= 0:
                    links[node], popped[node] = children[back][byte], count
        edges = sorted((node << 8 | byte, to) for node, found in enumerate(children) for byte, to in found.items())
        self.edges, self.targets = (np.array(c, np.int64) for c in zip(*edges)) if edges else (np.array([-1]), np.array([-1]))
        self.links, self.popped = links, popped

    def _step(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        keys = nodes << 8 | data.astype(np.int64)
        at = np.minimum(np.searchsorted(self.edges, keys), len(self.edges) - 1)
        return np.where(self.edges[at] == keys, self.targets[at], -1)

    def _read(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read a stretch of ``data`` from each node; the node it ends in (-1: no piece fits) and the pieces popped."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes, nodes, counts = starts[order], sizes[order], nodes[order], np.zeros(len(order), np.int64)
        for k in range(int(sizes[0]) if len(sizes) else 0):
            rows = np.arange(np.searchsorted(-sizes, -k))
            rows = rows[nodes[rows] >= 0]
            symbols = data[starts[rows] + k]
            while len(rows):
                to = self._step(nodes[rows], symbols)
                found = to >= 0
                nodes[rows[found]] = to[found]
                rows, symbols = rows[~found], symbols[~found]
                counts[rows] += self.popped[nodes[rows]]
                nodes[rows] = self.links[nodes[rows]]
                left = nodes[rows] >= 0
                rows, symbols = rows[left], symbols[left]
        back = np.argsort(order)
        return nodes[back], counts[back]

    def _read_blocks(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, first: np.ndarray, node: int):
        """Read words cut into blocks; ``first`` marks where a word starts, in ``node``.

        The node that a block starts in is a guess at first.  Whatever it starts in,
        the automaton soon runs the same way, so where a block ends is nearly always
        right at once, and the next blocks are read again from there.  Equal blocks
        are read once for each node.
        """
        names: dict[bytes, int] = {}
        blocks = [names.setdefault(data[start:start + size].tobytes(), len(names)) for start, size in zip(starts.tolist(), sizes.tolist())]
        known: dict[tuple[int, int], tuple[int, int]] = {}
        guesses, heads, settled = np.where(first, node, 0).tolist(), first.tolist(), False
        while not settled:
            missing = {key: row for row, key in enumerate(zip(blocks, guesses)) if key not in known}
            rows = np.array(list(missing.values()), np.int64)
            ends, counts = self._read(data, starts[rows], sizes[rows], np.array(guesses, np.int64)[rows])
            known.update(zip(missing, zip(ends.tolist(), counts.tolist())))
            settled, now = True, node
            for row, block in enumerate(blocks):
                now = node if heads[row] else now
                before, guesses[row] = guesses[row], now
                settled = settled and before == now
                now = known.get((block, now), known[block, before])[0]
        return (np.array(c, np.int64) for c in zip(*(known[key] for key in zip(blocks, guesses))))

    def count(self, words: pa.Array) -> np.ndarray:
        """Pieces of each word; 1 for a word that the vocabulary can't spell."""
        if not len(words):
            return np.zeros(0, np.int64)
        words = words.cast(pa.large_binary())
        ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        one = np.ones(1, np.int64)
        begun, popped = (int(c[0]) for c in self._read(np.frombuffer(START, np.uint8), 0 * one, one, 0 * one))
        sizes, nodes, counts = np.diff(ends), np.full(len(words), begun), np.full(len(words), popped)
        short, long = np.flatnonzero(sizes <= BLOCK_BYTES), np.flatnonzero(sizes > BLOCK_BYTES)
        nodes[short], more = self._read(data, ends[:-1][short], sizes[short], nodes[short])
        counts[short] += more
        if len(long):
            pieces = -(-sizes[long] // BLOCK_BYTES)
            heads = np.cumsum(pieces) - pieces
            inside = (np.arange(pieces.sum()) - np.repeat(heads, pieces)) * BLOCK_BYTES
            left = np.repeat(sizes[long], pieces) - inside
            last, more = self._read_blocks(data, np.repeat(ends[:-1][long], pieces) + inside, np.minimum(left, BLOCK_BYTES), inside == 0, begun)
            nodes[long] = last[heads + pieces - 1]
            counts[long] += np.add.reduceat(more, heads)
        rows = np.flatnonzero(nodes > 0)
        while len(rows):
            counts[rows] += self.popped[nodes[rows]]
            nodes[rows] = self.links[nodes[rows]]
            rows = rows[nodes[rows] > 0]
        return np.where(nodes < 0, 1, counts)


def word_piece_vocabulary(pieces: Iterable[str], prefix: str = "##") -> list[bytes]:
    """Pieces of a vocabulary that marks the ones inside a word by ``prefix``."""
    return [p[len(prefix):].encode() if p.startswith(prefix) else START + p.encode() for p in pieces]


def _count(counter):
    def run(batches):
        for batch in slices(batches):
            words, bounds = split_words(batch.column("text"), lower=False)
            coded = words.dictionary_encode()
            pieces = counter.value.count(coded.dictionary)[coded.indices.to_numpy()]
            before = np.concatenate([[0], np.cumsum(pieces)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(before[bounds[1:]] - before[bounds[:-1]])],
                ["doc_id", "n_words", "n_pieces"])
    return run


def count_pieces(docs: DataFrame, pieces: Iterable[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_pieces`` of every row, over the whole text.

    Words are runs of characters other than space and U+0009 to U+000D.  In
    ``pieces``, those that begin a word start with a space.  A word that they
    can't spell counts as one piece.  Null and empty texts have no pieces;
    repeated rows are counted each.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))
    return docs.mapInArrow(_count(counter), T.StructType([
        docs.schema["doc_id"], T.StructField("n_words", T.LongType()), T.StructField("n_pieces", T.LongType())]))
