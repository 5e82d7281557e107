"""Token ids of whole texts, with each distinct word encoded once per worker process as long as memory allows."""

from __future__ import annotations

import os
import sys
import types
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from appmetrics.llm.words import utf8

#: Marks that end a word; no apostrophe, as a tokenizer may join one to the letters after it.
TAIL = ",.!?*|$%&#;:"
#: Bytes of words and ids in the memory before a new one is begun, and what a word takes besides its letters.
REMEMBERED, ENTRY = 48 << 20, 160
#: Bytes of text to encode at a time.
ENCODED = 4 << 20
#: Words that are given to the tokenizer as one text.
TOGETHER = 2048


def tokenizer_json(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file's content: of ``path``, or of ``name`` in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_text(encoding="utf-8")


class Encoder:
    """Encodes texts with a tokenizer given as JSON, without special tokens.

    If the tokenizer drops white space, ignores case and splits letters from marks, the ids of a text are
    those of its words in a row. Each distinct word, without its trailing marks, is then encoded
    only once, as long as the memory for words lasts. When it is full, it is set aside, and words that turn up again
    move from there to the new one. Texts are given whole to any other tokenizer.
    """

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = (ids("Ab  cd,.\nef") == ids("ab") + ids("cd") + ids(",.") + ids("ef") and ids(" ab ") == ids("ab"))
        self.mark = (ids(",") or [-1])[0]
        self.codes = None
        self._set_aside()

    def _set_aside(self) -> None:
        self.before = self.codes and (self.codes, self.pool, self.ends)
        self.codes: dict[str, int] = {"": 0}
        self.pool = np.empty(1 << 16, np.uint32)
        self.ends = np.zeros(2, np.int64)  # the empty word has no ids
        self.size = 0

    def _batch(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _of_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for words that are letters only. Many are encoded as one text, with a mark after each."""
        texts = [" , ".join([*words[k:k + TOGETHER], ""]) for k in range(0, len(words), TOGETHER)]
        ids = np.concatenate(self._batch(texts))
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) != len(words):
            return self._of_any(words)
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _of_any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self._batch(words)
        return np.concatenate(found), np.array([len(x) for x in found])

    def _keep(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        first, used = len(self.ends) - 1, int(self.ends[-1])
        self.codes.update(zip(words, range(first, first + len(words))))
        if used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool[:used], np.empty(used + len(ids), np.uint32)])
        self.pool[used:used + len(ids)] = ids
        self.ends = np.concatenate([self.ends, used + np.cumsum(lengths)])
        self.size += sum(map(len, words)) + ENTRY * len(words) + 4 * len(ids)

    @staticmethod
    def _ids(pool: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words with these codes end to end, and their number for each."""
        begins = ends[codes]
        lengths = ends[codes + 1] - begins
        after = np.append(0, np.cumsum(lengths))
        return pool[np.arange(after[-1]) + np.repeat(begins - after[:-1], lengths)], lengths

    def _known(self, parts: pa.Array) -> np.ndarray:
        """The codes of lower-case words and marks; those not met so far are learnt."""
        distinct = parts.dictionary_encode()
        words = distinct.dictionary.to_pylist()
        codes = list(map(self.codes.get, words))
        if None in codes:
            new = distinct.dictionary.filter(pa.array([code is None for code in codes]))
            if self.before:
                known, pool, ends = self.before
                old = list(map(known.get, new.to_pylist()))
                seen = pa.array([code is not None for code in old])
                self._keep(new.filter(seen).to_pylist(), *self._ids(pool, ends, np.array([c for c in old if c is not None], np.int64)))
                new = new.filter(pc.invert(seen))
            letters = pc.match_substring_regex(new, r"^\p{L}+$")
            for some, encode in ((new.filter(letters), self._of_letters), (new.filter(pc.invert(letters)), self._of_any)):
                if len(some):
                    self._keep(some.to_pylist(), *encode(some.to_pylist()))
            codes = list(map(self.codes.get, words))
        return np.array(codes, np.int64)[np.asarray(distinct.indices)]

    def _parts(self, words: pa.Array) -> np.ndarray:
        """Two codes for each word: of the word in lower case, and of the marks at its end if they are sure to be tokens of their own."""
        special = pc.match_substring(words, "<|")  # may name a special token, whose case counts
        lowered = pc.if_else(special, words, pc.ascii_lower(words))
        core = pc.ascii_rtrim(lowered, characters=TAIL)
        apart = pc.and_not(pc.match_substring_regex(core, r"[\p{L}\p{N}]$"), special)
        core = pc.if_else(apart, core, lowered)
        marked = np.flatnonzero(np.asarray(pc.binary_length(core)) < np.asarray(pc.binary_length(lowered)))
        tails = [w[len(c):] for w, c in zip(lowered.take(marked).to_pylist(), core.take(marked).to_pylist())]
        codes = np.zeros((len(words), 2), np.int64)
        both = self._known(pa.concat_arrays([core, pa.array(tails, pa.string())]))
        codes[:, 0] = both[:len(words)]
        codes[marked, 1] = both[len(words):]
        return codes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's begin (one more entry than texts). Null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if not self.by_word:
            ids = self._batch(texts.to_pylist())
            return np.concatenate([np.empty(0, np.uint32), *ids]), np.append(0, np.cumsum([len(x) for x in ids]))
        if self.size > REMEMBERED:
            self._set_aside()
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        codes = self._parts(words.dictionary)[np.asarray(words.indices)].ravel()
        ids, lengths = self._ids(self.pool, self.ends, codes)
        return ids, np.append(0, np.cumsum(lengths))[2 * np.append(0, np.cumsum(np.asarray(pc.list_value_length(split)), dtype=np.int64))]


def encoder(content: str) -> Encoder:
    """The process's encoder for this tokenizer, so that tasks which follow each other needn't learn its words anew."""
    # Functions that travel to the executors by value have globals of their own in every task; modules stay.
    kept = sys.modules.setdefault("_corpus_encoder", types.ModuleType("_corpus_encoder"))
    if getattr(kept, "content", None) != content:
        kept.content, kept.encoder = content, Encoder(content)
    return kept.encoder


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 1 << 20):
    """Parts of a batch with about ``most`` bytes of text each, or a single longer text.

    After the last part, memory that Arrow holds for later use goes back to the system. Worker processes live on between tasks, and
    would else keep as much as their largest task took.
    """
    _, offsets = utf8(batch[column])
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end
    pa.default_memory_pool().release_unused()
