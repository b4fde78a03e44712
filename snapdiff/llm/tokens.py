"""Token ids of texts by a tokenizer file."""

from __future__ import annotations

import base64
import json
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import regex

from snapdiff.llm.bpe import SPACE, byte_letters

OTHER = SPACE.replace("[", "[^")

#: Characters of words whose ids a process keeps; each word counts as 32 more.
REMEMBERED = 24_000_000
#: Letters of which every version of Unicode says so.
LETTER = "[A-Za-zÀ-ÖØ-öø-ʯ]"
WORD = re.compile(f" ?{LETTER}+").fullmatch
#: Byte-level vocabularies never merge across these parts of a text.  Letters stand apart
#: from marks behind them, so a word is the same within a sentence and at its end.
PARTS = re.compile(f" ?{LETTER}++(?=[!-&(-/:-@]|{SPACE}|$)| ?{OTHER}+|{SPACE}+(?!{OTHER})|{SPACE}").findall
#: How byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Below this character, every version of Unicode has the same letters and numbers.
SETTLED = "\u02b0"


class WordIds(dict):
    """Ids of words by a tokenizer file, as little-endian 32-bit integers.  Words repeat, so
    the tokenizer's model merges each of them once for as long as it is remembered.  Texts
    with special tokens, and all texts when the file splits them in another way, go to the
    tokenizer whole."""

    def __init__(self, path: str):
        # Spark runs a process for each core, so the tokenizer gets no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        split = spec["pre_tokenizer"] or {}
        by_word = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        self.marks = [t["content"] for t in spec["added_tokens"]] if by_word and not spec["normalizer"] else [""]
        self.merge = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.split = regex.compile(PATTERN).findall
        self.size = 0

    def pieces(self, word: str) -> list[str]:
        """What the model merges within: the split word, a letter for each byte."""
        if WORD(word):
            parts = [word]
        elif max(word) < SETTLED:
            parts = self.split(word)
        else:
            return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]
        if word.isascii() and word.isprintable():  # only the space has another letter
            return [p.replace(" ", self.letters[32]) for p in parts]
        return [p.encode().decode("latin-1").translate(self.letters) for p in parts]

    def forget(self) -> None:
        """Drop all words, as processes that wait for their next task keep their memory."""
        self.clear()
        self.size = 0

    def __missing__(self, word: str) -> bytes:
        if self.size > REMEMBERED:
            self.forget()
        ids = [token.id for piece in self.pieces(word) for token in self.merge(piece)]
        found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        self.size += len(word) + 32
        return found

    def encode(self, text: str) -> bytes:
        if any(m in text for m in self.marks):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, PARTS(text)))


@cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def encode(texts: Iterable[str], path: str, end_id: int | None = None) -> Iterator[np.ndarray]:
    """The ids of each whole text, with end_id behind them."""
    end = b"" if end_id is None else end_id.to_bytes(4, "little")
    words = word_ids(path)
    for text in texts:
        yield np.frombuffer(words.encode(text) + end, "<u4")


END_OF_TEXT = "<|endoftext|>"


@cache
def ranked(path: str):
    """The encoder of a file of byte strings and their ranks.  It gives the same ids as
    the tokenizer file of that vocabulary, several times as fast."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranked", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
