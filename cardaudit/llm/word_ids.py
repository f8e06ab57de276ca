"""Token ids of whole texts for BPE vocabularies that mark word ends.

White space always ends a token in such a vocabulary, so a text's ids are the
ids of its words one after another.  A batch of texts therefore needs each
distinct word once: Arrow splits and numbers the words, the tokenizer encodes
the pieces of words that it has not met, and numpy lays the ids out.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered per Python worker (about 50 MB), and pieces of words (about 80 MB).
WORDS_REMEMBERED, PIECES_REMEMBERED = 1_200_000, 600_000


class WordIds:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer, normalizers

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        suffix = spec["model"]["end_of_word_suffix"]
        steps = spec["pre_tokenizer"]["pretokenizers"]
        if not suffix or steps[0]["type"] != "Split":
            raise ValueError(f"{path} is not a BPE vocabulary with word ends")
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = regex.compile(steps[0]["pattern"]["Regex"])
        # Pieces are normalised once, with their word, and not a second time.
        self.bare = Tokenizer.from_file(path)
        self.bare.normalizer = normalizers.Sequence([])
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        added = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, added)) or r"(?!)")
        self.known: dict[str, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        self.vocabulary = pa.array([], pa.string())
        self.flat, self.length = np.array([], "<u4"), np.array([], np.int64)

    def _learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are not known; each gives ids up to one that ends a word."""
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > PIECES_REMEMBERED:
            self.known.clear()
            new = list(pieces)
        for at in range(0, len(new), 500):
            some = new[at : at + 500]
            ids = np.array(self.bare.encode(" ".join(some), add_special_tokens=False).ids, "<u4")
            cuts = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            if len(cuts) != len(some):
                raise ValueError("the vocabulary joins words across white space")
            raw = ids.tobytes()
            self.known.update((p, raw[a:b]) for p, a, b in zip(some, [0, *cuts], cuts))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each word."""
        normalize = self.tokenizer.normalizer.normalize_str
        plain = normalize(" ".join(words)).split(" ")
        if len(plain) != len(words):  # a word holds white space beyond ASCII
            plain = [normalize(w) for w in words]
        split = [self.pieces.findall(w) for w in plain]
        self._learn({p for parts in split for p in parts})
        known = self.known
        out = [known[parts[0]] if len(parts) == 1 else b"".join([known[p] for p in parts]) for parts in split]
        for i, w in enumerate(words):
            if "<" in w and self.special.search(w):
                out[i] = np.array(self.tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes()
        return out

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Each word's place in the remembered vocabulary, which takes in new words."""
        if len(self.vocabulary) + len(words) > WORDS_REMEMBERED:
            self._forget()
        found = pc.index_in(words, value_set=self.vocabulary)
        missing = found.is_null()
        place = found.fill_null(0).to_numpy().astype(np.int64)
        new = words.filter(missing)
        if len(new):
            place[missing.to_numpy(zero_copy_only=False)] = len(self.vocabulary) + np.arange(len(new))
            ids = self.encode_words(new.to_pylist())
            self.vocabulary = pa.concat_arrays([self.vocabulary, new])
            self.flat = np.concatenate([self.flat, np.frombuffer(b"".join(ids), "<u4")])
            self.length = np.concatenate([self.length, np.fromiter(map(len, ids), np.int64, len(ids)) // 4])
        return place

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (one more entry: the end)."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = pc.dictionary_encode(split.flatten())
        first = split.offsets.to_numpy() - split.offsets[0].as_py()
        codes = self._numbers(coded.dictionary)[coded.indices.to_numpy()]
        begin, length = (np.cumsum(self.length) - self.length)[codes], self.length[codes]
        ends = np.concatenate([[0], np.cumsum(length)])
        # Position i of the result takes flat[begin of its word + steps into the word].
        take = np.arange(ends[-1]) + np.repeat(begin - ends[:-1], length)
        return self.flat[take], ends[first]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One encoder per Python worker and vocabulary."""
    return WordIds(path)
