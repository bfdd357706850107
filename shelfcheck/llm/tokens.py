"""Token ids of whole texts, as the library for a vocabulary file gives them.

``.json`` files are read by tokenizers and ``.model`` files by sentencepiece.
Plain byte-level BPE files of the first kind take a faster way to the same ids:
their tokens never cross the gap before a space, so words are encoded once and
looked up after that.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

#: How byte-level BPE files split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space inside or at the end of a longer run of white space; the gap before it can lie in a token.
_INSIDE = re.compile(r"\s (?:\s|\Z)")
#: The gap before the space in each match is a token boundary, whatever stands around it.
_GAP = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")
#: Words remembered before the memory is cleared.
REMEMBERED = 400_000


class Library:
    """Ids and character offsets from the vocabulary's own library."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece
            self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer
            self.model = None
            self.tokenizer = Tokenizer.from_file(path)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()

    def encode(self, text: str) -> np.ndarray:
        if self.model:
            return np.array(self.model.encode(text), dtype=np.uint32)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and the character at which each token ends."""
        if self.model:
            pieces = self.model.encode(text, out_type="immutable_proto").pieces
            return np.array([p.id for p in pieces], dtype=np.uint32), np.array([p.end for p in pieces], dtype=np.int64)
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return np.array(found.ids, dtype=np.uint32), np.array([end for _, end in found.offsets], dtype=np.int64)


class Words:
    """Remembers the ids of words for plain byte-level BPE."""

    def __init__(self, spec: dict):
        import tiktoken
        letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in letters}
        byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(letters))}
        self.special = [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.lengths[list(ranks.values())] = [len(t) for t in ranks]
        self.bpe = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    @staticmethod
    def fits(spec: dict) -> bool:
        """Whether a file describes plain byte-level BPE whose merges rank as their ids do."""
        split, model = spec.get("pre_tokenizer") or {}, spec["model"]
        if not (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
                and model.get("type") == "BPE" and not spec.get("normalizer") and not model.get("dropout")
                and not model.get("byte_fallback") and not model.get("ignore_merges")
                and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix")):
            return False
        made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        return all(a < b for a, b in zip(made, made[1:]))

    def _plain(self, text: str) -> bytes:
        return np.array(self.bpe.encode_ordinary(text), dtype=np.uint32).tobytes()

    def _learn(self, words: set[str]) -> None:
        inner = [w for w in words if w and not w[0].isspace() and not w[-1].isspace()]
        self.known.update((w, self._plain(" " + w)) for w in words.difference(inner))
        if inner:
            ids = np.array(self.bpe.encode_ordinary(" " + " ".join(inner)), dtype=np.uint32)
            ends = np.cumsum([len(w.encode()) + 1 for w in inner])
            cuts = (np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1) * 4
            data = ids.tobytes()
            self.known.update((w, data[a:b]) for w, a, b in zip(inner, [0, *cuts[:-1].tolist()], cuts.tolist()))

    def encode(self, text: str) -> np.ndarray | None:
        """Ids of a text; None if it holds a special token's string."""
        if any(s in text for s in self.special):
            return None
        if _INSIDE.search(text):
            return np.frombuffer(self._plain(text), dtype=np.uint32)
        first, *words = text.split(" ")
        if missing := set(words).difference(self.known):
            if len(self.known) > REMEMBERED:
                self.known.clear()
                missing = set(words)
            self._learn(missing)
        return np.frombuffer(self._plain(first) + b"".join(map(self.known.__getitem__, words)), dtype=np.uint32)


def spliced(offsets, text: str, chunk: int, overlap: int) -> np.ndarray:
    """Encode a huge text in overlapping chunks and splice their ids.

    ``offsets`` gives ids and character ends of a string. Neighbouring chunks
    are joined in their overlap at a gap between two words where both end a
    token; no token can span it, so what follows is the same in either. If an
    overlap has no such gap, it is doubled and the next chunk encoded again; an
    unbroken text is encoded whole in the end.
    """
    parts, start, done = [], 0, 0  # the current chunk starts at `start`; ids before character `done` are final
    end = min(len(text), chunk)
    ids, ends = offsets(text[:end])
    while end < len(text):
        wide = overlap
        while True:
            begin = max(start, end - wide)
            stop = min(len(text), end + chunk)
            later, later_ends = offsets(text[begin:stop])
            later_ends = later_ends + begin
            if begin == start:
                ids, ends = later, later_ends
                break
            common = np.intersect1d(ends, later_ends)
            gaps = [m.start() + begin for m in _GAP.finditer(text[begin:end]) if m.start() + begin > done]
            proven = np.intersect1d(common, gaps)
            if len(proven):
                gap = int(proven[len(proven) // 2])
                parts.append(ids[(ends > done) & (ends <= gap)] if done else ids[ends <= gap])
                ids, ends, start, done = later, later_ends, begin, gap
                break
            wide *= 2
        end = stop
    parts.append(ids[ends > done] if done else ids)
    return np.concatenate(parts)


class Encoder:
    """Encodes whole texts of any length."""

    def __init__(self, path: str, chunk: int = 1 << 16, overlap: int = 1 << 10):
        self.library, self.words, self.chunk, self.overlap = Library(path), None, chunk, overlap
        if path.endswith(".json"):
            with open(path, encoding="utf-8") as file:
                spec = json.load(file)
            if Words.fits(spec):
                self.words = Words(spec)

    def encode(self, text: str) -> np.ndarray:
        """Ids as unsigned 32-bit integers."""
        if len(text) > self.chunk:
            return spliced(self.library.offsets, text, self.chunk, self.overlap)
        ids = self.words.encode(text) if self.words else None
        return self.library.encode(text) if ids is None else ids


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this process for a vocabulary file."""
    return Encoder(path)
