"""A SentencePiece model compiled into a cascade of weighted finite-state transducers.

The encoding of a text is the shortest path, in the tropical semiring, through

    text ∘ normaliser ∘ (pieces ∪ byte fallback)* ∘ merge order

In a unigram model, arc weights are negative log probabilities and the merge order accepts every
sequence. In a BPE model, scores are merge priorities, which cannot be expressed as a sum of arc
weights. However, a sequence of pieces is a BPE encoding if and only if every adjacent pair is the
encoding of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The merge
order is therefore an acceptor with one state per piece, whose arcs have weight 0 for such pairs and
infinity otherwise. Composition is lazy: only the arcs that a text reaches are built.
"""

import math
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from vacancylake.llm.piece_model import SPACE_MARK, PieceType, PieceModel

_FALLBACK_PENALTY = 10.0
_ARC_CACHE_SIZE = 1_000_003
_CONTINUATION_BYTES = slice(0x80, 0xC0)


class Normaliser:
    """The first transducer, deterministic and unweighted: a character map followed by rewrite rules for spaces."""

    def __init__(self, model: PieceModel):
        trie_end = 4 + int.from_bytes(model.character_map[:4], "little")
        self._trie = np.frombuffer(model.character_map[4:trie_end], "<u4").tolist()
        self._outputs = model.character_map[trie_end:]
        self._prefix = " " if model.adds_prefix else ""
        self._squeezes = model.squeezes_spaces

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise each text. The output uses a plain space in place of `SPACE_MARK`."""
        is_nonempty = pc.greater(pc.binary_length(texts), 0)
        if self._trie:
            texts = pa.array(
                [text and self._mapped(text) for text in texts.to_pylist()], texts.type
            )
        if self._squeezes:
            texts = pc.ascii_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        texts = pc.if_else(
            is_nonempty, pc.binary_replace_slice(texts, 0, 0, self._prefix), texts
        )
        return pc.ascii_rtrim(texts, " ") if self._squeezes else texts

    def _mapped(self, text: str) -> str:
        words = re.findall(" ?[^ ]*", text)
        replacements = {
            word: b"".join(self._longest_matches(word.encode())).decode()
            for word in set(words)
        }
        return "".join(map(replacements.get, words))

    def _longest_matches(self, word: bytes) -> Iterator[bytes]:
        """Apply the character map, which the model stores as a double-array trie with an output at each leaf."""
        start = 0
        while start < len(word):
            state = self._children(0)
            end = start + 1
            output = word[start : start + 1]
            for i in range(start, len(word)):
                unit = self._trie[state ^ word[i]]
                if unit & 0x800000FF != word[i]:
                    break
                state = self._children(state ^ word[i])
                if unit & 0x100:
                    offset = self._trie[state] & 0x7FFFFFFF
                    end = i + 1
                    output = self._outputs[offset : self._outputs.index(0, offset)]
            yield output
            start = end

    def _children(self, state: int) -> int:
        unit = self._trie[state]
        return state ^ (unit >> 10 << (8 if unit & 0x200 else 0))


class BpeAcceptor:
    """Accepts exactly the encodings that a BPE model produces. Its state is the id of the last piece read.

    Two pieces may be adjacent unless a merge across their boundary would take priority while they are
    being built. To check this, each piece is compiled into its *merge history*: the priority of every
    merge that builds it, along with its first and last symbols before that merge.
    """

    def __init__(self, model: PieceModel, vocab: dict[str, int]):
        self._size = len(model.pieces)
        priorities = {
            text: model.pieces[piece_id].score for text, piece_id in vocab.items()
        }
        splits = ((text[:i], text[i:]) for text in vocab for i in range(1, len(text)))
        self._merges = _IntLookupTable(
            {
                vocab[a] * self._size + vocab[b]: priorities[a + b]
                for a, b in splits
                if a in vocab and b in vocab
            },
            -math.inf,
        )
        histories = [
            (
                _compute_merge_history(piece.text, vocab, priorities)
                if piece.kind == PieceType.NORMAL
                else [(-math.inf, piece_id, piece_id)]
            )
            for piece_id, piece in enumerate(model.pieces)
        ]
        self.is_reachable = [
            history[-1][1] == piece_id for piece_id, history in enumerate(histories)
        ]
        self._beginning = np.cumsum([0, *map(len, histories)])
        self._priority, self._first, self._last = map(
            np.array, zip(*chain.from_iterable(histories))
        )
        self._known = np.full(_ARC_CACHE_SIZE, -1)

    def weights(self, states: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the arc weights: 0 where the piece may follow the state, and infinity otherwise."""
        arcs = states.astype(np.int64) * self._size + pieces
        cached = self._known[arcs % _ARC_CACHE_SIZE]
        if (misses := np.flatnonzero(cached >> 1 != arcs)).size:
            cached[misses] = arcs[misses] << 1 | self._would_merge(
                states[misses], pieces[misses]
            )
            self._known[arcs[misses] % _ARC_CACHE_SIZE] = cached[misses]
        return np.where(cached & 1, math.inf, 0.0)

    def _would_merge(self, states: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Detect merges across the boundary by replaying both histories, highest priority first, leftmost on ties."""
        merged = np.zeros(len(states), bool)
        pending = np.arange(len(states))
        left = self._beginning[states]
        right = self._beginning[pieces]
        while pending.size:
            left_priority = self._priority[left]
            right_priority = self._priority[right]
            boundary_priority = self._merges[
                self._last[left] * self._size + self._first[right]
            ]
            merged[pending] = should_merge = (boundary_priority > left_priority) & (
                boundary_priority >= right_priority
            )
            is_active = ~should_merge & (
                np.maximum(left_priority, right_priority) > -math.inf
            )
            left = (left + (left_priority >= right_priority))[is_active]
            right = (right + (left_priority < right_priority))[is_active]
            pending = pending[is_active]
        return merged


class Lexicon:
    """The transducer from normalised text bytes to piece ids: a trie of the pieces that loops back to its root.

    Out-of-vocabulary characters get one fallback arc per byte, which emits that byte's id.
    """

    def __init__(self, model: PieceModel):
        vocab_by_kind = {kind: {} for kind in PieceType}
        for piece_id, piece in enumerate(model.pieces):
            vocab_by_kind[piece.kind][piece.text] = piece_id
        vocab = vocab_by_kind[PieceType.NORMAL]
        self._byte_ids = np.array(
            [vocab_by_kind[PieceType.BYTE][f"<0x{byte:02X}>"] for byte in range(256)],
            np.int32,
        )
        self._is_character = np.array([len(piece.text) == 1 for piece in model.pieces])

        self._order = BpeAcceptor(model, vocab) if model.is_bpe else None
        if self._order:
            vocab = {
                text: piece_id
                for text, piece_id in vocab.items()
                if self._order.is_reachable[piece_id]
            }
        self._weights = -np.array([piece.score for piece in model.pieces])
        self._weights[self._byte_ids] = self._weights.max() + _FALLBACK_PENALTY
        self._weights[self._byte_ids[_CONTINUATION_BYTES]] = 0

        utf8_vocab = {text.encode(): piece_id for text, piece_id in vocab.items()}
        prefixes = sorted(
            {
                piece_bytes[:end]
                for piece_bytes in utf8_vocab
                for end in range(len(piece_bytes) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._next_state = _IntLookupTable(
            {states[text[:-1]] << 8 | text[-1]: states[text] for text in prefixes[1:]},
            0,
        )
        self._output = np.array(
            [utf8_vocab.get(prefix, -1) for prefix in prefixes], np.int32
        )

        self._never_joined = np.ones((256, 256), bool)
        self._never_joined[:, _CONTINUATION_BYTES] = False
        for left, right in {prefix[-2:] for prefix in prefixes if len(prefix) > 1}:
            self._never_joined[left, right] = False

    def cut_points(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of the byte boundaries that no arc can span.

        Every path passes through these boundaries, so the segments between them can be encoded independently.
        """
        return self._never_joined.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )

    def shortest_paths(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids on each text's shortest path as a flat array, and the offsets that delimit each text.

        The composition is acyclic, so a single pass in position order relaxes every arc, and each
        position is relaxed for all texts at once. One state per position is enough, because the
        merge order allows only one path to reach it.
        """
        # Append a sentinel byte that occurs in no piece, giving each text its own final state.
        tape = np.insert(content, offsets[1:], 0xFF)
        initial_states = offsets + np.arange(len(offsets))
        initial_states, final_states = initial_states[:-1], initial_states[1:] - 1
        starts, ends, pieces = self._arcs(tape, final_states)
        positions = (
            starts
            - np.repeat(
                initial_states.astype(np.int32), final_states - initial_states + 1
            )[starts]
        )
        arc_order = np.argsort(
            positions.astype(np.min_scalar_type(positions.max(initial=0))),
            kind="stable",
        )

        distance = np.full(len(tape), math.inf)
        prev_state = np.full(len(tape), -1, np.int32)
        distance[initial_states] = 0
        # Fallback bytes never merge, so one also serves as the merge order's initial state.
        last_piece = np.full(len(tape), self._byte_ids[0])
        for low, high in pairwise(
            np.cumulative_sum(np.bincount(positions), include_initial=True)
        ):
            arcs = arc_order[low:high]
            start = starts[arcs]
            end = ends[arcs]
            piece = pieces[arcs]
            weight = (
                self._order.weights(last_piece[start], piece)
                if self._order
                else self._weights[piece]
            )
            new_distance = distance[start] + weight
            improved = new_distance < distance[end]
            end = end[improved]
            distance[end], prev_state[end], last_piece[end] = (
                new_distance[improved],
                start[improved],
                piece[improved],
            )

        is_on_path = np.zeros(len(tape), bool)
        states = final_states
        while (states := states[prev_state[states] >= 0]).size:
            is_on_path[states], states = True, prev_state[states]
        return last_piece[is_on_path], np.append(0, np.cumsum(is_on_path)[final_states])

    def _arcs(self, tape: np.ndarray, final_states: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and piece id of every arc in the composition of the texts with the lexicon."""
        arc_batches = []
        needs_fallback = np.ones(len(tape), bool)
        starts = np.arange(len(tape), dtype=np.int32)
        states = np.zeros(len(tape), np.int64)
        length = 0
        while starts.size:
            states = self._next_state[states << 8 | tape[starts + length]]
            starts = starts[states > 0]
            states = states[states > 0]
            length = length + 1
            pieces = self._output[states]
            matched = starts[pieces >= 0]
            pieces = pieces[pieces >= 0]
            arc_batches.append((matched, matched + length, pieces))
            needs_fallback[
                matched[self._is_character[pieces], None] + np.arange(length)
            ] = False
        needs_fallback[final_states] = False
        unmatched = np.flatnonzero(needs_fallback).astype(np.int32)
        arc_batches.append((unmatched, unmatched + 1, self._byte_ids[tape[unmatched]]))
        return [np.concatenate(column) for column in zip(*arc_batches)]


class _IntLookupTable:
    """A mapping with integer keys and vectorised lookups."""

    def __init__(self, entries: dict[int, float], default: float):
        self._keys = pd.Index(list(entries), np.int64)
        self._values = np.array([*entries.values(), default])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


def _compute_merge_history(
    text: str, vocab: dict[str, int], priorities: dict[str, float]
) -> list[tuple[float, int, int]]:
    symbols, history = list(text), []
    while True:
        pair_priorities = [
            priorities.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        max_priority = max(pair_priorities, default=-math.inf)
        history.append((max_priority, vocab[symbols[0]], vocab[symbols[-1]]))
        if max_priority == -math.inf:
            return history
        i = pair_priorities.index(max_priority)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
