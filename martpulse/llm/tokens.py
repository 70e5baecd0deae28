"""Token ids of whole texts, with every distinct word encoded once per Python worker.

A byte-pair tokenizer never merges across the step from a word to the white
space after it, so a text may be cut in front of every single space or line
break and its chunks encoded apart. Chunks repeat far more often than they are
new: a dictionary of their ids takes most of the work from the tokenizer and
changes no id. Texts are cut and put together by the column, so only distinct
chunks are looked up. Texts with runs of white space, which do merge, are encoded
in one piece.

A worker outlives its tasks and shares the machine with others, so texts come in
small groups, and memory that a group needed for a moment goes back to the system.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: Texts that can't be cut: white space comes first or in runs.
IN_ONE_PIECE = rf"\A{SPACE}|{SPACE}{SPACE}"
#: A word that stands between chunks whose number of words isn't known.
MARK = "\x01"
#: Chunks that one worker keeps, besides new ones, when it remembers twice as many.
REMEMBERED = 100_000
#: Bytes of texts that are cut and looked up together, and of those whose ids are put together at once.
GROUP_BYTES, RUN_BYTES = 4_000_000, 1_000_000
#: New chunks that are encoded as one text, as every text has its cost.
JOINED = 64
#: Such texts in one call of the tokenizer.
CALL = 100


class Runs:
    """Runs of ids, one after another in ``ids``, with the length of each."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        self.ids, self.sizes = ids, sizes
        self._starts = np.cumsum(sizes, dtype=np.int64) - sizes

    def taken(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the runs at the given places, and where each one's start, with the end of the last."""
        sizes = self.sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        return self.ids[np.repeat(self._starts[at] - ends[:-1], sizes) + np.arange(ends[-1])], ends


class ChunkEncoder:
    """Encodes texts with a ``tokenizers`` file into little-endian unsigned 32-bit ids.

    It uses one thread, since tasks already keep every core busy. Remembered chunks
    are a column of strings, with their ids one after another in an array: a fraction
    of the memory of a dictionary.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._bounding = self._bounding_ids()
        self._break, self._mark = self._all(["\n", MARK])
        self._chunks = pa.array([], pa.large_string())
        self._memory = Runs(np.empty(0, "<u4"), np.empty(0, np.int32))
        self._used = np.empty(0, np.int32)
        self._groups = 0

    def encode(self, text: str | None) -> bytes:
        """The ids of one whole text (none for a null or empty one)."""
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of a column."""
        for start, end in _runs(texts, GROUP_BYTES):
            yield from self._encode_group(pc.fill_null(texts.slice(start, end - start).cast(pa.large_string()), ""))

    def _encode_group(self, texts: pa.Array) -> Iterator[bytes]:
        whole = pc.match_substring_regex(texts, IN_ONE_PIECE)
        chunks = self._cut(pc.if_else(whole, "", texts))
        offsets = chunks.offsets.to_numpy()
        at, memory = self._looked_up(chunks.flatten())
        del chunks
        _give_back()
        for first, last in _runs(texts, RUN_BYTES):
            ids, ends = memory.taken(at[offsets[first]:offsets[last]])
            bounds = ends[offsets[first:last + 1] - offsets[first]].tolist()
            for i, (start, end) in enumerate(pairwise(bounds), first):
                own = self._all([texts[i].as_py()])[0] if whole[i].as_py() else ids[start + len(self._break):end]
                yield own.tobytes()

    @staticmethod
    def _cut(texts: pa.Array) -> pa.LargeListArray | pa.ListArray:
        """The chunks of each text; the first one starts with an added line break."""
        lines = pc.replace_substring(texts, "\n", " \n")
        return pc.split_pattern(pc.utf8_replace_slice(lines, 0, 0, "\n"), " ")

    def _looked_up(self, chunks: pa.Array) -> tuple[np.ndarray, Runs]:
        """Where each chunk is among the remembered ones, and the ids of those; new chunks are encoded."""
        coded = pa.chunked_array([self._chunks, chunks]).dictionary_encode().chunks[-1]
        at, n_known = coded.indices.to_numpy(), len(self._chunks)
        self._chunks = coded.dictionary
        if len(self._chunks) > n_known:
            new = self._encoded(self._chunks.slice(n_known).to_pylist())
            self._memory = Runs(np.concatenate([self._memory.ids, new.ids]),
                                np.concatenate([self._memory.sizes, new.sizes]))
            self._used = np.concatenate([self._used, np.zeros_like(new.sizes)])
        self._groups += 1
        self._used[at] = self._groups
        memory = self._memory
        if len(self._chunks) > 2 * REMEMBERED:
            self._forget(n_known)
        return at, memory

    def _forget(self, n_known: int) -> None:
        """Keep the chunks after the first ``n_known`` and, of those, the ones last used."""
        last_used = np.argsort(-self._used[:n_known], kind="stable")[:REMEMBERED]
        kept = np.concatenate([np.sort(last_used), np.arange(n_known, len(self._chunks))])
        self._memory = Runs(self._memory.taken(kept)[0], self._memory.sizes[kept])
        self._chunks, self._used = self._chunks.take(pa.array(kept)), self._used[kept]

    def _all(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _bounding_ids(self) -> np.ndarray:
        """For each id, whether it ends a word or, if ends aren't marked, starts with a space or line break."""
        vocabulary = self._tokenizer.get_vocab()
        bounding = np.zeros(max(vocabulary.values()) + 1, bool)
        bounding[[i for token, i in vocabulary.items()
                  if (token.endswith(self._suffix) if self._suffix else token.startswith(("Ġ", "Ċ")))]] = True
        return bounding

    def _encoded(self, chunks: list[str]) -> Runs:
        """The ids of new chunks."""
        kinds: tuple[list[int], ...] = [], [], []
        for i, chunk in enumerate(chunks):
            kinds[self._n_words(chunk)].append(i)
        order, ids, sizes = [], [], []
        for n_words, own in enumerate(kinds):
            between = "" if n_words else f" {MARK}"
            spaced = (chunks[i] if chunks[i][:1] == "\n" else " " + chunks[i] for i in own)
            groups = map(list, batched(spaced, JOINED))
            calls = (zip(some, self._all([between.join(g) for g in some])) for some in batched(groups, CALL))
            for group, found in chain.from_iterable(calls):
                shares = self._shares(found, len(group), n_words)
                if shares is None:
                    alone = self._all(group)
                    found, shares = np.concatenate(alone), list(map(len, alone))
                elif not n_words:
                    found = found[found != self._mark[0]]
                ids.append(found)
                sizes.append(shares)
            order += own
        found, back = Runs(np.concatenate(ids), np.concatenate(sizes).astype(np.int32)), np.argsort(order)
        return Runs(found.taken(back)[0], found.sizes[back])

    def _n_words(self, chunk: str) -> int:
        """1 for letters alone, 2 for letters and signs, which are a word of their own; else 0, for not known.

        Without marked ends of words, every chunk but white space counts as one.
        """
        word = chunk.removeprefix("\n")
        if not self._suffix:
            return int(word != "")
        return 1 if word.isalpha() else 2 if word.rstrip(string.punctuation).isalpha() else 0

    def _shares(self, ids: np.ndarray, n: int, n_words: int) -> np.ndarray | None:
        """How many of the ids belong to each of ``n`` joined chunks; None if the ids don't tell."""
        if not n_words:
            if not self._suffix or len(self._mark) != 1:
                return None
            marks = np.flatnonzero(ids == self._mark[0])
            return np.diff(marks, prepend=-1, append=len(ids)) - 1 if len(marks) == n - 1 else None
        bounds = np.flatnonzero(self._bounding[ids])
        if len(bounds) != n * n_words or (bounds[-1] != len(ids) - 1 if self._suffix else bounds[0]):
            return None
        return np.diff(bounds[n_words - 1::n_words], prepend=-1) if self._suffix else np.diff(bounds, append=len(ids))


def _give_back() -> None:
    """Return freed memory to the system: that of Arrow's columns, then that of arrays and the tokenizer."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _runs(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Cut a column into runs of about ``size`` bytes: (first, end)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    return pairwise([0, *cuts.tolist(), len(texts)] if len(texts) else [])


_encoders: dict[str, ChunkEncoder] = {}


def encoder(path: str) -> ChunkEncoder:
    """This worker's encoder for a tokenizer file; it outlives a task, and its memory with it."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]
