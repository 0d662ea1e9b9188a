"""Tokenization lattice, with perturbed A* search to sample segmentations without replacement."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece

from kithlink.llm.batches import mix64, pack

_SPACE_MARK = "▁"
# Sentinel node that follows the last piece of every chunk.
_END = -1
# Processing is vectorised across chunks, one byte or piece per step. Long chunks, such as a line of
# dashes, are scored in fixed-size spans of _STRETCH_BYTES and traversed individually after
# _SHARED_STEPS pieces. The span size is divisible by 1 through 8, so a repeating pattern of up to
# eight bytes produces identical spans.
_STRETCH_BYTES, _SHARED_STEPS = 840, 256
# Nodes per block, sized so that a block's edges fit in the CPU cache.
_BLOCK_NODES = 8192


class Vocabulary:
    """A SentencePiece vocabulary stored as a trie over UTF-8 bytes, with a log-weight per piece.

    Unigram scores are log-probabilities. BPE scores are only integer ranks, so BPE pieces are
    assigned probabilities by rank using Zipf's law.
    """

    def __init__(self, model: bytes, alpha: float = 1.0):
        self.processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        ids = list(range(len(processor)))
        scores = np.array(processor.get_score(ids))
        if np.all(scores == scores.round()):
            ranks = np.arange(1.0, len(ids) + 1)
            scores = -np.log(ranks * np.sum(1 / ranks))
        self.log_weights = alpha * scores
        self.byte_pieces = np.array(
            processor.piece_to_id([f"<0x{b:02X}>" for b in range(256)])
        )
        self.adds_space = processor.normalize("a").startswith(_SPACE_MARK)

        checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        is_special = np.any([check(ids) for check in checks], axis=0)
        surfaces = [
            b"" if skip else piece.replace(_SPACE_MARK, " ").encode()
            for piece, skip in zip(processor.id_to_piece(ids), is_special)
        ]
        self._build_trie(surfaces)
        for byte, piece in enumerate(self.byte_pieces):
            surfaces[piece] = bytes([byte])
        surfaces[processor.unk_id()] = "\ufffd".encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def _build_trie(self, surfaces: list[bytes]) -> None:
        prefixes = {text[:n] for text in surfaces for n in range(len(text))}
        leaves = set(surfaces) - prefixes
        nodes = {text: n for n, text in enumerate(sorted(prefixes) + sorted(leaves))}
        # Leaves share one empty row of the transition table. No transition leads to the root (0).
        self.rows = np.minimum(np.arange(len(nodes)), len(prefixes)) * 256
        self.steps = np.zeros((len(prefixes) + 1) * 256, np.int32)
        transitions = {
            nodes[text[:-1]] * 256 + text[-1]: n for text, n in nodes.items() if text
        }
        self.steps[list(transitions)] = list(transitions.values())
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[text] for text in surfaces]] = np.arange(len(surfaces))
        # Byte pairs that occur in no piece are safe split points.
        self.separable = np.ones(1 << 16, bool)
        self.separable[
            [text[-2] << 8 | text[-1] for text in nodes if len(text) > 1]
        ] = False

    def normalise(self, text: str) -> bytes:
        """Apply the model's normaliser. A literal U+2581 is preserved and uses byte fallback."""
        if _SPACE_MARK not in text:
            return self.processor.normalize(text).replace(_SPACE_MARK, " ").encode()
        used_chars = set(text)
        placeholder = next(
            c for c in map(chr, range(0xF0000, 0x110000)) if c not in used_chars
        )
        escaped = self.normalise(text.replace(_SPACE_MARK, placeholder))
        return escaped.replace(placeholder.encode(), _SPACE_MARK.encode())

    def decode(self, ids: np.ndarray) -> str:
        pieces = self._surfaces.take(ids)
        text = (
            pieces.buffers()[2].to_pybytes()[: pieces.total_values_length]
            if len(ids)
            else b""
        )
        return text.removeprefix(b" " * self.adds_space).decode(errors="replace")


@dataclass(frozen=True)
class Segmentation:
    ids: np.ndarray
    log_prob: float
    log_inclusion: float


@dataclass(order=True)
class _Branch:
    """The paths that match ``path`` up to byte ``position`` and avoid the ``banned`` edges there.

    ``cost`` is the negated maximum perturbed log-probability of these paths.
    """

    cost: float
    path: np.ndarray | None = field(compare=False, default=None)
    position: int = field(compare=False, default=0)
    banned: tuple[int, ...] = field(compare=False, default=())


class Lattice:
    """All segmentations of a batch of normalised texts, weighted by the product of piece weights.

    Texts are split into chunks (mostly words) that no piece crosses, and the chunks are
    deduplicated. A node is a byte position in a chunk, and an edge is a piece starting there.
    ``log_p`` is an edge's log-probability given its source node, marginalised over all
    continuations, which makes it an exact A* heuristic.
    """

    def __init__(self, vocabulary: Vocabulary, texts: Sequence[bytes]):
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.bounds = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = vocabulary.separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.bounds] = True
        splits = np.flatnonzero(is_boundary)
        chunks = pack(data, splits).dictionary_encode()
        _, offsets, chunk_bytes = chunks.dictionary.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(chunks.dictionary) + 1).astype(
            np.intp
        )
        self.chunk_starts = splits[:-1]
        self.chunk_nodes = offsets.take(chunks.indices.to_numpy())
        bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
        self._chunk_ends = offsets[1:]
        self._spelling = np.frombuffer(chunk_bytes or b"", np.uint8, offsets[-1])
        self._match(vocabulary, self._spelling, bytes_left)
        self._weigh(vocabulary.log_weights, bytes_left)

    def _match(
        self, vocabulary: Vocabulary, data: np.ndarray, bytes_left: np.ndarray
    ) -> None:
        """Build edges by vectorised trie traversal. They are grouped by node, longest first."""
        matches, degree = [], np.zeros(len(data), np.intp)
        nodes, rows = np.arange(len(data)), 0
        while len(nodes):
            length = len(matches) + 1
            states = vocabulary.steps.take(rows + data.take(nodes + length - 1))
            pieces = vocabulary.piece_at.take(states)
            terminal = np.flatnonzero((pieces >= 0) & (states > 0))
            matches.append((nodes.take(terminal), pieces.take(terminal)))
            degree[matches[-1][0]] += 1
            active = np.flatnonzero((states > 0) & (bytes_left.take(nodes) > length))
            nodes = nodes.take(active)
            rows = vocabulary.rows.take(states.take(active))

        # Use byte fallback at nodes where no piece matches.
        self.degree = np.maximum(degree, 1)
        self.first = np.cumsum(self.degree) - self.degree
        self.source = np.repeat(np.arange(len(data)), self.degree)
        self.piece = np.repeat(
            vocabulary.byte_pieces.take(data).astype(np.int32), self.degree
        )
        self.length = np.ones(len(self.piece), np.int16)
        next_slot = self.first.copy()
        for length, (nodes, pieces) in reversed(list(enumerate(matches, 1))):
            edges = next_slot.take(nodes)
            self.piece[edges], self.length[edges], next_slot[nodes] = (
                pieces,
                length,
                edges + 1,
            )
        self.target = self.source + self.length
        self.target[self.length == bytes_left.take(self.source)] = _END

    def _weigh(self, log_weights: np.ndarray, bytes_left: np.ndarray) -> None:
        """Compute edge log-probabilities with the backward algorithm."""
        log_beta = np.zeros(len(bytes_left) + 1)
        self.log_p, self.log_others, self.ceiling = np.empty((3, len(self.piece)))
        self._bridge_stretches(log_weights, bytes_left, log_beta)
        levels = ((bytes_left - 1) % _STRETCH_BYTES).astype(np.uint16)
        level_ends = np.cumsum(np.bincount(levels))[:-1]
        for nodes in np.split(np.argsort(levels, kind="stable"), level_ends):
            degree, edges = self._edges_of(nodes)
            starts = np.cumsum(degree) - degree
            scores = log_weights.take(self.piece.take(edges))
            scores += log_beta.take(self.target.take(edges))
            max_score = np.maximum.reduceat(scores, starts)
            exp_scores = np.exp(scores - np.repeat(max_score, degree))
            log_beta[nodes] = log_total = max_score + np.log(
                np.add.reduceat(exp_scores, starts)
            )
            self.log_p[edges] = scores - np.repeat(log_total, degree)
        for block_start in range(0, len(bytes_left), _BLOCK_NODES):
            self._accumulate(slice(block_start, block_start + _BLOCK_NODES))

    def _accumulate(self, nodes: slice) -> None:
        """Compute the sibling log-probability and CDF (``ceiling``) for each edge of ``nodes``.

        Inverse transform sampling picks a node's first edge whose CDF exceeds a uniform draw.
        """
        start = self.first[nodes.start]
        edges = self.first[nodes] - start
        last = edges + self.degree[nodes] - 1
        block = slice(start, start + last[-1] + 1)
        p = np.exp(self.log_p[block])
        cdf = self.ceiling[block]
        cum_p = 0.0
        with np.errstate(divide="ignore"):
            self.log_others[block] = np.log1p(-np.minimum(p, 1.0))
        while len(edges):
            cum_p = cum_p + p.take(edges)
            cdf[edges] = np.where(edges < last, cum_p, np.inf)
            active = np.flatnonzero(edges < last)
            edges = edges.take(active) + 1
            last = last.take(active)
            cum_p = cum_p.take(active)

    def _bridge_stretches(
        self, log_weights: np.ndarray, bytes_left: np.ndarray, log_beta: np.ndarray
    ) -> None:
        """Fill in ``log_beta`` for the nodes reachable by an edge from an earlier span.

        The backward sums at a span's first nodes are a linear function of those at the next span's
        first nodes. One transfer matrix is computed per distinct span, and the matrices are then
        applied from the last span to the first.
        """
        starts = (
            np.flatnonzero(
                (bytes_left[:-1] > 1) & (bytes_left[1:] % _STRETCH_BYTES == 0)
            )
            + 1
        )
        if not len(starts):
            return
        width = int(self.length.max())
        # A span's edges depend only on its bytes plus a lookahead of the maximum edge length.
        ends = starts + np.minimum(bytes_left.take(starts), _STRETCH_BYTES + width)
        spans = [
            self._spelling[start:end].tobytes() for start, end in zip(starts, ends)
        ]
        unique = dict(zip(spans, starts))
        transfers = dict(
            zip(unique, self._stretch_maps(list(unique.values()), log_weights, width))
        )
        for start, span in zip(starts[::-1], spans[::-1]):
            matrix, log_scale = transfers[span]
            is_last = bytes_left[start] == _STRETCH_BYTES
            log_next = (
                np.zeros(width)
                if is_last
                else log_beta[start + _STRETCH_BYTES :][:width]
            )
            sums = matrix @ np.exp(log_next - log_next.max())
            log_beta[start : start + width] = np.log(sums) + log_scale + log_next.max()

    def _stretch_maps(
        self, starts: Sequence[int], log_weights: np.ndarray, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return a row-normalised transfer matrix and its row log-scales for each span start."""
        start_nodes = np.array(starts)
        span_ids = np.arange(len(starts))
        # Rows form a ring buffer: row i holds the nearest node whose offset is i modulo the width.
        matrices = np.tile(np.eye(width), (len(start_nodes), 1, 1))
        log_scales = np.zeros((len(start_nodes), width))
        for offset in reversed(range(_STRETCH_BYTES)):
            degree, edges = self._edges_of(start_nodes + offset)
            row = (offset - _STRETCH_BYTES) % width
            cells = np.repeat(span_ids, degree), (row + self.length[edges]) % width
            scores = np.full((len(start_nodes), width), -np.inf)
            scores[cells] = log_weights[self.piece[edges]] + log_scales[cells]
            max_score = scores.max(axis=1, keepdims=True)
            sums = (np.exp(scores - max_score)[:, None] @ matrices)[:, 0]
            total = sums.sum(axis=1, keepdims=True)
            matrices[:, row], log_scales[:, row] = (
                sums / total,
                (max_score + np.log(total))[:, 0],
            )
        rows = (np.arange(width) - _STRETCH_BYTES) % width
        return zip(matrices[:, rows], log_scales[:, rows])

    def _edges_of(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes' out-degrees and their concatenated outgoing edges."""
        degree = self.degree.take(nodes)
        starts = np.cumsum(degree) - degree
        return degree, np.repeat(self.first.take(nodes) - starts, degree) + np.arange(
            degree.sum()
        )

    def sample(self, seeds: np.ndarray, k: int) -> list[list[Segmentation]]:
        """Return the top ``k`` segmentations of each text by perturbed log-probability.

        Adding Gumbel noise to every path's log-probability and taking the top k samples them
        without replacement (Kool, van Hoof and Welling 2019). The noise is drawn top-down: a
        branch's best child inherits its score, and the other children's scores are truncated at it.
        """
        paths = [self._descend(mix64(seeds + np.uint64(rank + 1))) for rank in range(k)]
        return [
            self._search(
                [edges[start:stop] for edges in paths], np.random.default_rng(seed)
            )
            for seed, start, stop in zip(seeds, self.bounds, self.bounds[1:])
        ]

    def _descend(self, seeds: np.ndarray) -> np.ndarray:
        """Sample a best-child path per text, returning the edge taken at each byte, or -1 if none.

        The chance that a child is the best equals its edge probability, regardless of the parent's
        score. Paths can therefore be sampled before the search, vectorised over all chunks.
        """
        path = np.full(self.bounds[-1], -1, np.int32)
        n_chunks = np.diff(np.searchsorted(self.chunk_starts, self.bounds))
        nodes = self.chunk_nodes
        positions = self.chunk_starts
        base_seeds = np.repeat(seeds - self.bounds[:-1].astype(np.uint64), n_chunks)
        state = mix64(base_seeds + positions.astype(np.uint64))
        for _ in range(_SHARED_STEPS):
            path[positions] = edges = self._draw_edges(nodes, state)
            nodes = self.target.take(edges)
            active = np.flatnonzero(nodes != _END)
            positions = positions.take(active) + self.length.take(edges.take(active))
            nodes = nodes.take(active)
            state = mix64(state.take(active))
            if not len(nodes):
                break
        for cursor in zip(nodes, positions, state):
            self._finish_chunk(path, *cursor)
        return path

    def _draw_edges(self, nodes: np.ndarray, state: np.ndarray) -> np.ndarray:
        """Sample an edge from each node's distribution, using its 64 random bits in ``state``."""
        draws = state.view(np.int64) * 2.0**-64 + 0.5
        edges = self.first.take(nodes)
        pending = np.flatnonzero(draws >= self.ceiling.take(edges))
        while len(pending):
            edges[pending] = next_edges = edges.take(pending) + 1
            pending = pending[draws.take(pending) >= self.ceiling.take(next_edges)]
        return edges

    def _finish_chunk(
        self, path: np.ndarray, node: int, position: int, state: np.uint64
    ) -> None:
        """Extend ``path`` to the chunk's end by sampling an edge per byte, then traversing them."""
        n_bytes = self._chunk_ends[self._chunk_ends.searchsorted(node, "right")] - node
        offsets = np.arange(n_bytes)
        edges = self._draw_edges(
            node + offsets, mix64(state + offsets.astype(np.uint64))
        )
        lengths = self.length.take(edges).tolist()
        visited = []
        offset = 0
        while offset < len(lengths):
            visited.append(offset)
            offset += lengths[offset]
        suffix = path[position : position + n_bytes]
        suffix[:] = -1
        suffix[visited] = edges.take(visited)

    def _search(
        self, paths: list[np.ndarray], rng: np.random.Generator
    ) -> list[Segmentation]:
        frontier, samples = [_Branch(-rng.gumbel())], []
        for path in paths:
            if not frontier:
                break
            branch = heapq.heappop(frontier)
            banned, log_unbanned = (
                self._graft(branch, path, rng) if branch.banned else ((), None)
            )
            positions = np.flatnonzero(path >= 0)
            edges = path.take(positions).astype(np.intp)
            log_probs = self.log_p.take(edges)
            samples.append((self.piece.take(edges), float(log_probs.sum())))

            # From the branch point on, the paths that diverge at each step form a new branch.
            fork = positions.searchsorted(branch.position)
            log_diverge = self.log_others.take(edges[fork:])
            if banned:
                log_diverge[0] = log_unbanned
            log_mass = (log_probs.cumsum() - log_probs)[fork:] + log_diverge
            costs = np.log(rng.standard_exponential(len(log_mass))) - log_mass
            n_branches = min(len(paths) - len(samples) + 1, len(costs))
            for step in (
                costs.argpartition(n_branches - 1)[:n_branches] if n_branches else ()
            ):
                if costs[step] < math.inf:
                    cost = float(np.logaddexp(branch.cost, costs[step]))
                    excluded = banned if banned and not step else (edges[fork + step],)
                    heapq.heappush(
                        frontier, _Branch(cost, path, positions[fork + step], excluded)
                    )

        threshold = -frontier[0].cost if frontier else -math.inf
        return [
            Segmentation(ids, p, _log_exceeding(p, threshold)) for ids, p in samples
        ]

    def _graft(
        self, branch: _Branch, path: np.ndarray, rng: np.random.Generator
    ) -> tuple[tuple[int, ...], float]:
        """Copy the branch's prefix into ``path`` and resample the rest of the diverging chunk.

        Returns the edges used so far at the branch node and the log-probability of the others.
        """
        position = branch.position
        node = self.source[branch.banned[0]]
        path[:position] = branch.path[:position]
        edge, *remaining = self._ranked_edges(node, branch.banned, rng)
        result = (*branch.banned, edge), np.logaddexp.reduce(self.log_p.take(remaining))
        for _ in range(_SHARED_STEPS):
            path[position : position + self.length[edge]] = -1
            path[position] = edge
            position = position + self.length[edge]
            node = self.target[edge]
            if node == _END:
                return result
            edge = self._ranked_edges(node, (), rng)[0]
        self._finish_chunk(
            path, node, position, np.uint64(rng.bit_generator.random_raw())
        )
        return result

    def _ranked_edges(
        self, node: int, banned: tuple, rng: np.random.Generator
    ) -> list[int]:
        edges = range(self.first[node], self.first[node] + self.degree[node])
        allowed = (edge for edge in edges if edge not in banned)
        return sorted(allowed, key=lambda edge: -self.log_p[edge] - rng.gumbel())


def _log_exceeding(log_prob: float, threshold: float) -> float:
    """Return the log-probability that a path's perturbed score exceeds the threshold."""
    margin = log_prob - threshold
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
