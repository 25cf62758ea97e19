"""Encode texts with a byte-level BPE tokenizer, word by word.

Such a tokenizer never merges across white space, so a text's ids are those of
its words in a row. Each distinct word goes through the ``tokenizers`` library
once and is looked up afterwards; texts with runs of white space, where a word's
ids depend on what surrounds it, go through the library whole."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a Python worker remembers; beyond that it starts anew.
REMEMBERED = 2_000_000

_OTHER_SPACE = re.compile(r"[^\S \n]")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordwiseEncoder:
    """``encode`` gives each text's ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.remembered = remembered
        #: Ids of a word after a space, or of a line end and the word after it. Words whose ids
        #: depend on more than that have none.
        self.ids: dict[str, bytes] = {}
        self.line_end = self.whole(["\n"])[0]
        self.line_end_id = np.frombuffer(self.line_end, "<u4")[0]
        self.comma_stop = dict(zip(",.", self.whole([",", "."]), strict=True))

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def learn(self, words: list[str]) -> None:
        """Add the ids of new words, which go through the library joined by line ends. A comma or
        full stop after letters is a token of its own."""
        marks, stems, plain = self.comma_stop, [], set()
        for word in words:
            bare = word[1:] if word[:1] == "\n" else word
            if not bare or bare[0].isspace() or bare[-1].isspace():
                self.ids[word] = b""
            elif bare[-1] in marks and bare[:-1].isalpha():
                stems.append((word, word[:-1]))
            else:
                plain.add(word)
        plain.update([stem for _, stem in stems if stem not in self.ids])
        plain = list(plain)
        for k in range(0, len(plain), 2000):
            some = plain[k:k + 2000]
            parts = [w[1:] if w[0] == "\n" else " " + w for w in some]
            joined = "\n".join(parts) + "\n"
            ids = np.frombuffer(self.whole([joined])[0], "<u4")
            cuts = np.flatnonzero(ids == self.line_end_id).tolist()
            if _OTHER_SPACE.search(joined) or len(cuts) != len(some):
                found = self.whole(parts)
            else:
                raw = ids.tobytes()
                found = [raw[4 * a:4 * b] for a, b in zip([0, *(x + 1 for x in cuts)], cuts)]
            self.ids.update([(w, self.line_end + x if w[0] == "\n" else x) for w, x in zip(some, found)])
        self.ids.update([(w, self.ids[stem] + marks[w[-1]]) for w, stem in stems])

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """Texts must not be null."""
        if not len(texts):
            return []
        if len(self.ids) > self.remembered:
            self.ids.clear()
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        # Each text gets a line end in front, so that all its lines look alike; its id is left out below.
        lines = pc.binary_join_element_wise("\n", pc.replace_substring(texts, "\n", " \n"), "")
        split = pc.split_pattern(lines, " ")
        coded = split.flatten().dictionary_encode()
        words, place = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        ids = list(map(self.ids.get, words))
        if None in ids:
            self.learn([w for w, x in zip(words, ids) if x is None])
            ids = list(map(self.ids.__getitem__, words))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        counts = sizes[place]
        ends = np.cumsum(counts)
        source = np.repeat((np.cumsum(sizes) - sizes)[place] - ends + counts, counts) + np.arange(ends[-1])
        found = np.frombuffer(b"".join(ids), "<u4")[source].tobytes()
        at = split.offsets.to_numpy().astype(np.int64)
        at -= at[0]
        text_ends = ends[at[1:] - 1].tolist()
        out = [found[4 * a + 4:4 * b] for a, b in zip([0, *text_ends], text_ends)]
        odd = np.flatnonzero(np.logical_or.reduceat(counts == 0, at[:-1])).tolist()
        for k, x in zip(odd, self.whole([texts[k].as_py() for k in odd]), strict=True):
            out[k] = x
        del lines, split, coded
        pa.default_memory_pool().release_unused()
        return out


@lru_cache(maxsize=1)
def encoder(path: str) -> WordwiseEncoder:
    """The worker's encoder; Spark keeps workers from task to task."""
    return WordwiseEncoder(path)
