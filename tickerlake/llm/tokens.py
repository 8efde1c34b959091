"""Tokenisation of Arrow text columns with a tokenizer read from a file."""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tickerlake.llm.words import slices

#: Characters of words whose ids are remembered before the memory starts anew.
REMEMBERED_CHARS = 6_000_000
#: Lower-case letters whose lower-casing and Unicode normal form do not depend on their neighbours.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)]))
_PLAIN = re.compile("^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$", re.MULTILINE)
#: Plain words that are encoded as one text.
_WORDS_A_CALL = 200


class PlainWords:
    """Token ids of words of ``LETTERS``, from the tokenizer's model alone.

    Such a word is one piece for a tokenizer that folds case, keeps letters together
    and spells them by their bytes, so nothing but the model is left to run. The mark
    at the end of a word's last token parts the words of one text.
    """

    def __init__(self, tokenizer):
        from tokenizers import Tokenizer, pre_tokenizers

        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # UTF-8 spells these letters with ASCII, 0xC3 and the bytes from 0x9F on.
        spelled = "".join(piece for piece, _ in byte_level.pre_tokenize_str(LETTERS))
        table = [chr(b) for b in range(256)]
        for byte, char in zip(LETTERS.encode(), spelled):
            table[byte] = char
        self.table = "".join(table)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.usable = bool(suffix) and not getattr(tokenizer.model, "dropout", None) and self._one_piece(tokenizer, spelled)
        if self.usable:
            self.model = Tokenizer(tokenizer.model)
            self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            vocabulary = self.model.get_vocab(with_added_tokens=False)
            self.last, self.mark = np.zeros((2, max(vocabulary.values()) + 1), dtype=bool)
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            self.mark[[i for m in ",." for i in self.model.encode(m, add_special_tokens=False).ids]] = True

    @staticmethod
    def _one_piece(tokenizer, spelled: str) -> bool:
        """Whether letters in either case are one piece spelled by bytes, and a mark after them another."""
        def pieces(text: str) -> list[str]:
            text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
            return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

        upper = "".join(c.upper() if len(c.upper()) == 1 and c.upper() < "\u0100" else c for c in LETTERS)
        return all(pieces(text + mark) == [spelled, *mark] for text in (LETTERS, upper) for mark in ("", ",", "."))

    def encode(self, words: list[str]) -> dict[str, bytes]:
        """The ids of those of the words that are plain, with or without a comma or full stop at the end."""
        plain = _PLAIN.findall("\n".join(words))
        parts = [plain[a:a + _WORDS_A_CALL] for a in range(0, len(plain), _WORDS_A_CALL)]
        spaced = [" ".join(part).lower().replace(",", " ,").replace(".", " .").encode() for part in parts]
        encoded = self.model.encode_batch_fast([codecs.charmap_decode(t, "strict", self.table)[0] for t in spaced], add_special_tokens=False)
        known = {}
        for part, e in zip(parts, encoded):
            ids = np.array(e.ids, dtype="<u4")
            end = self.last[ids]
            end[:-1] &= ~self.mark[ids[1:]]
            edges = [0, *(4 * np.flatnonzero(end) + 4).tolist()]
            ids = ids.tobytes()
            known.update(zip(part, [ids[i:j] for i, j in zip(edges, edges[1:])]))
        return known


class TextEncoder:
    """Token ids of texts.

    Where a tokenizer drops white space, the ids of a text are those of its words
    one after another, so every distinct word is encoded once and remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.chars = 0
        whole, *words = self._encode(["a  b \nc", "a", "b", "c"])
        self.by_word = whole == b"".join(words)
        self.plain = PlainWords(self.tokenizer)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.frombuffer(x, "<u4") for x in self._encode(texts)]
        words = [t.replace("\n", " ").split(" ") for t in texts]
        if self.chars > REMEMBERED_CHARS:
            self.known, self.chars = {}, 0
        new = set().union(*words).difference(self.known)
        self.chars += sum(map(len, new))
        if self.plain.usable:
            self.known.update(self.plain.encode(list(new)))
            new.difference_update(self.known)
        new = list(new)
        self.known.update(zip(new, self._encode(new)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), "<u4") for w in words]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def encode_texts(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batches with the token ids of their ``text``; a null text has none."""
    encoder = load_encoder(path)
    for batch in batches:
        for part in slices(batch):
            yield part, encoder.encode([t or "" for t in part["text"].to_pylist()])
