"""A minimal acyclic finite-state transducer (FST) from words to token ids, based on Mihov and Maurel (2000).

Each arc consumes one byte and emits the longest common prefix of the remaining ids of all words that use it.
States with identical outgoing arcs are merged, so words share both suffixes and prefixes. The FST is stored as a
memory-mappable Arrow table of arcs, sorted by state and label.
"""

from __future__ import annotations

from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from wattloom.llm.arrays import flatten_bytes

# A byte's label is its value plus one, reserving label 0 for end-of-word.
_END_OF_WORD = 0
_LABELS = 257
_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int32(), "output": pa.list_(pa.int32())}
)


def compile_transducer(word_to_ids: dict[bytes, list[int]]) -> bytes:
    """Compile a transducer that accepts exactly the given words and return it as Arrow IPC file bytes."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        entries: list[tuple[bytes, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for byte, group in groupby(
            entries, key=lambda entry: entry[0][depth : depth + 1]
        ):
            arc_entries = list(group)
            prefix_ids = (
                arc_entries[0][1]
                if len(arc_entries) == 1
                else commonprefix([ids for _, ids in arc_entries])
            )
            label, target = (
                (byte[0] + 1, build_state(arc_entries, depth + 1, len(prefix_ids)))
                if byte
                else (_END_OF_WORD, 0)
            )
            arcs.append((label, target, prefix_ids[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    build_state(sorted((word, tuple(ids)) for word, ids in word_to_ids.items()), 0, 0)
    arcs = [
        (state * _LABELS + label, *rest)
        for state_arcs, state in states.items()
        for label, *rest in state_arcs
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
        writer.write_batch(
            pa.RecordBatch.from_struct_array(pa.array(arcs, pa.struct(_ARC_SCHEMA)))
        )
    return sink.getvalue().to_pybytes()


class Transducer:
    """A compiled transducer, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str) -> None:
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._outputs = arcs["output"]

    @property
    def state_count(self) -> int:
        """The number of states with outgoing arcs. They are numbered from 1, and the last is the start state."""
        return int(self._keys[-1]) // _LABELS if len(self._keys) else 0

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized lookup and return parallel arrays of word indices and token ids for the accepted words."""
        data, offsets = flatten_bytes(words)
        labels = np.insert(data.astype(np.int16) + 1, offsets[1:], _END_OF_WORD)
        accepted = np.zeros(len(words), bool)
        active = np.arange(len(words) if self.state_count else 0)
        cursors = offsets[active] + active
        states = np.full(len(active), self.state_count)
        transitions = [(active[:0], active[:0])]
        while len(active):
            keys = states.astype(np.int64) * _LABELS + labels[cursors]
            arcs = np.searchsorted(self._keys[:-1], keys)
            has_arc = self._keys[arcs] == keys
            active = active[has_arc]
            cursors = cursors[has_arc]
            arcs = arcs[has_arc]
            transitions.append((active, arcs))
            at_end = labels[cursors] == _END_OF_WORD
            accepted[active[at_end]] = True
            active = active[~at_end]
            cursors = cursors[~at_end] + 1
            states = self._targets[arcs[~at_end]]
        word_indices, arcs = map(np.concatenate, zip(*transitions))
        outputs = self._outputs.take(arcs[accepted[word_indices]])
        return (
            np.repeat(word_indices[accepted[word_indices]], outputs.value_lengths()),
            outputs.flatten().to_numpy(),
        )
