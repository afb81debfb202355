"""Token ids of whole texts from a saved ``tokenizers`` vocabulary, encoding each distinct word once."""

from __future__ import annotations

import os
from functools import lru_cache

from tokenizers import Tokenizer, pre_tokenizers

VOCABULARY = "word_bpe_49k.json"
# Entries kept before a worker's memo starts anew; about 150 MB.
MEMO_WORDS = 800_000


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordIds(dict):
    """Each word's ids as little-endian unsigned 32-bit integers, found by the library when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.encode = tokenizer.encode
        self.normalize = tokenizer.normalizer.normalize_str
        self.byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.model = tokenizer.model.tokenize
        self.packed = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        self.marks = {mark: self._whole(mark.decode()) for mark in (b".", b",")}

    def _whole(self, text: str) -> bytes:
        return b"".join([self.packed[i] for i in self.encode(text, add_special_tokens=False).ids])

    def _unit(self, unit: str) -> bytes:
        return b"".join([self.packed[token.id] for token in self.model(unit)])

    def __missing__(self, word: bytes) -> bytes:
        # The vocabulary takes a run of letters as one unit, so a final comma or stop has a token of its own.
        mark = word[-1:] if word[-1:] in self.marks else b""
        stem = word[:-1] if mark else word
        if stem.isalpha():
            ids = self[stem] + self.marks[mark] if mark else self._unit(word.lower().decode())
        elif (letters := stem.decode()).isalpha() and (normal := self.normalize(letters)).isalpha():
            ids = self._unit(self.byte_level(normal)[0][0]) + self.marks.get(mark, b"")
        else:
            ids = self._whole(word.decode())
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts with a vocabulary whose tokens never cross white space.

    Such a text's ids are those of its words in order, so each distinct word passes through the library once.
    Strings of special tokens are ordinary text.
    """

    def __init__(self, path: str, memo_words: int = MEMO_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.size = self.tokenizer.get_vocab_size()
        self.memo_words = memo_words
        self.memo = WordIds(self.tokenizer)

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        if len(self.memo) > self.memo_words:
            self.memo.clear()
        return b"".join(map(self.memo.__getitem__, (text or "").encode().split()))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for ``path``, kept from task to task."""
    return WordEncoder(path)
