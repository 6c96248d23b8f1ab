"""Token ids of many texts by a ``tokenizers`` file, with repeated words encoded once per worker."""

from __future__ import annotations

import json

import numpy as np

#: How byte-level BPE splits text before merging: contractions, words, numbers, marks and white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MOST_WORDS = 700_000
_made: dict[int, Encoder] = {}


class Encoder:
    """Encodes texts to little-endian 32-bit ids, equal to ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across a space that stands between two
    non-space characters, so texts are cut there and the ids of each distinct
    word are kept.  Other tokenizers, texts with runs of white space and
    texts that spell a special token go through the library whole.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.words: dict[str, bytes] = {}
        self.fast = self._byte_level(parts)

    def _byte_level(self, parts: dict):
        """The same merges for the faster library, where the file is plain byte-level BPE in rank order."""
        model, before = parts["model"], parts.get("pre_tokenizer") or {}
        vocab = model.get("vocab", {})
        merges = [m if isinstance(m, list) else m.split(" ") for m in model.get("merges", [])]
        if (model.get("type") != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
                or parts.get("normalizer") or not before.get("use_regex", True)
                or any(vocab.get("".join(m)) != 256 + i for i, m in enumerate(merges))):
            return None
        import tiktoken

        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in plain} | {
            chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ranks = {bytes(shown[c] for c in t): i for t, i in vocab.items() if t not in self.special}
        self.opens = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.opens[[i for t, i in ranks.items() if t[:1] == b" "]] = True
        return tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Encode new words in one go; each begins with the only space in it."""
        order = list(words)
        ids = np.array(self.fast.encode_ordinary("".join([" " + w for w in order])), dtype="<u4")
        at = (np.append(np.flatnonzero(self.opens[ids]), len(ids)) * 4).tolist()
        data = ids.tobytes()
        return dict(zip(order, [data[a:b] for a, b in zip(at, at[1:])]))

    def _by_words(self, text: str) -> bytes | None:
        """The ids of ``text``, or nothing where a space meets other white space or an end."""
        first, *rest = text.split(" ")
        found = self.words
        new = set(rest).difference(found)
        if rest and (not first or first[-1].isspace()) or any(not w or w[0].isspace() or w[-1].isspace() for w in new):
            return None
        if new:
            learnt = self._learn(new)
            if len(found) < _MOST_WORDS:  # the first words met are the common ones
                found.update(learnt)
            else:
                found = {w: learnt.get(w) or found[w] for w in set(rest)}
        head = np.array(self.fast.encode_ordinary(first), dtype="<u4").tobytes()
        return head + b"".join([found[w] for w in rest])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids per text as bytes; a null text has none."""
        out: list[bytes] = []
        for text in texts:
            ids = b"" if not text else None
            if text and self.fast is not None and not any(s in text for s in self.special):
                ids = self._by_words(text)
            if ids is None:
                ids = np.array(self.whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
            out.append(ids)
        return out


def encoder(definition: str) -> Encoder:
    """The encoder for a tokenizer file's content, made once per Python worker."""
    key = hash(definition)
    if key not in _made:
        _made[key] = Encoder(definition)
    return _made[key]
