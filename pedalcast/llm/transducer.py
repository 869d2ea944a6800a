"""A word-to-token-id lexicon stored as a minimal acyclic subsequential transducer (Mihov and Maurel, CIAA 2000).

Each arc consumes a byte and emits the output prefix common to all words that traverse it, so ids are emitted as early
as possible. States with identical arcs are merged, so words share suffixes as well as prefixes. The automaton is
serialized as a flat integer array that can be memory-mapped and searched in place.
"""

from collections.abc import Sequence
from itertools import chain, pairwise
from os.path import commonprefix

import numpy as np

from pedalcast.llm.batches import concat_ranges

# Arc labels are the 256 byte values plus an end-of-word marker.
WORD_END, LABELS = 256, 257
INT64_DTYPE = np.dtype("<i8")


def compile_transducer(
    words: Sequence[bytes], outputs: Sequence[Sequence[int]]
) -> bytes:
    """Build and serialize a transducer that maps each word to its output. `words` must be distinct.

    The layout is the start state, the arc count, the sorted arc keys (state and label combined), the arc targets,
    the output offsets, and finally the concatenated outputs. State 0 is the final state of every word.
    """
    entries = sorted(
        ((*word, WORD_END), tuple(output))
        for word, output in zip(words, outputs, strict=True)
    )
    common_prefix_lengths = [
        len(commonprefix([first[1], second[1]])) for first, second in pairwise(entries)
    ]
    states = {(): 0}

    def build_state(start: int, stop: int, depth: int, num_emitted: int) -> int:
        """Return the state reached after the `depth` labels and `num_emitted` ids shared by `entries[start:stop]`."""
        arcs, low = [], start
        for high in range(start + 1, stop + 1):
            labels, output = entries[low]
            if high == stop or entries[high][0][depth] != labels[depth]:
                prefix_length = min(
                    common_prefix_lengths[low : high - 1], default=len(output)
                )
                target = (
                    0
                    if labels[depth] == WORD_END
                    else build_state(low, high, depth + 1, prefix_length)
                )
                arcs.append((labels[depth], target, output[num_emitted:prefix_length]))
                low = high
        return states.setdefault(tuple(arcs), len(states))

    start_state = build_state(0, len(entries), 0, 0)
    keys = [
        state * LABELS + label
        for state, arcs in enumerate(states)
        for label, _, _ in arcs
    ]
    targets, arc_outputs = (
        [arc[field_idx] for arcs in states for arc in arcs] for field_idx in (1, 2)
    )
    offsets = np.cumsum([0, *map(len, arc_outputs)])
    return np.fromiter(
        chain([start_state, len(keys)], keys, targets, offsets, *arc_outputs),
        INT64_DTYPE,
    ).tobytes()


class Transducer:
    """Memory-mapped reader for the output of `compile_transducer`. All processes on a machine share its pages."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, INT64_DTYPE, mode="r"))
        self.start, num_arcs = data[:2].tolist()
        self.keys, self.targets, self.offsets, self.ids = np.split(
            data[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )

    def look_up(
        self, word_bytes: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up the words delimited by `word_offsets` in `word_bytes`, advancing all of them one byte per step.

        Returns a mask of the words found, their concatenated token ids, and the token count of each word.
        """
        is_known = np.zeros(len(word_offsets) - 1, bool)
        active = np.arange(len(is_known) if len(self.keys) else 0)
        states = np.full(len(active), self.start)
        positions = word_offsets[active]
        emissions = [np.empty((2, 0), np.int64)]
        padded = np.append(word_bytes, 0).astype(np.int16)
        while len(active):
            at_word_end = positions == word_offsets[active + 1]
            keys = states * LABELS + np.where(at_word_end, WORD_END, padded[positions])
            arcs = np.searchsorted(self.keys, keys) % len(self.keys)
            has_arc = self.keys[arcs] == keys
            has_output = has_arc & (self.offsets[arcs + 1] > self.offsets[arcs])
            emissions.append(np.array([active[has_output], arcs[has_output]]))
            is_known[active[has_arc & at_word_end]] = True
            remaining = np.flatnonzero(has_arc & ~at_word_end)
            active = active[remaining]
            states = self.targets[arcs[remaining]]
            positions = positions[remaining] + 1
        word_indices, arcs = np.hstack(emissions)
        accepted = np.flatnonzero(is_known[word_indices])
        accepted = accepted[np.argsort(word_indices[accepted], kind="stable")]
        starts = self.offsets[arcs[accepted]]
        lengths = self.offsets[arcs[accepted] + 1] - starts
        counts = np.bincount(word_indices[accepted], lengths, len(is_known)).astype(
            np.int64
        )
        return is_known, self.ids[concat_ranges(starts, lengths)], counts
