"""Fast exact encoding with public tokenizers.

These tokenizers cut a text into words and runs of other characters first, and
no token reaches over such a cut. So a text's ids are those of its parts, if
parts only end where the tokenizers cut too: before a space, around a line
break, and between a Latin letter or digit and ASCII punctuation. Each different
part is encoded once by the tokenizers library and looked up everywhere else.
A text where white space could be cut differently, or that spells out a special
token, is encoded whole.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space behind white space and before more of it, or at the end.
_UNSAFE_CUT = re.compile(r" (?<=\s )(?=\s|\Z)")
#: Latin letters. The capital I with a dot is none of them, as its lower case ends in a mark that joins what follows.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
_BEFORE_SIGN = re.compile(rf"[!-/:-@\[-`{{-~](?<=[{_LETTERS}0-9].)")
_LINE_BREAK = re.compile(r"\n(?<=\S\n)(?=\S)")
#: Plain words, which are one word to either kind of tokenizer, and how many of them are encoded together.
_PLAIN, TOGETHER = re.compile(f" [{_LETTERS}]+"), 512
#: Characters of text to encode at once: many texts share their parts, and all their ids are held together.
ENCODED_CHARS = 1 << 22
#: Parts in each of the two generations that one Python process remembers.
KNOWN_PARTS = 300_000


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Texts to ids, each id as four little-endian bytes."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.lowers = "Lowercase()" in str(self.tokenizer.normalizer)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.marks_ends = any(token.endswith("</w>") for token in vocabulary)
        self.edges = np.zeros(max(vocabulary.values()) + 1, bool)
        self.edges[[at for token, at in vocabulary.items() if (token[-4:] == "</w>" if self.marks_ends else token[0] == "\u0120")]] = True
        special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join(["\0", *map(re.escape, special)]))
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text, as the library gives them without added special tokens."""
        whole = {i: text for i, text in enumerate(texts) if self.whole.search(text.lower()) or _UNSAFE_CUT.search(text)}
        marked = ["" if i in whole else self._mark_cuts(text) for i, text in enumerate(texts)]
        parts = pc.split_pattern(pa.array(marked, pa.large_string()), "\0")
        coded = parts.flatten().dictionary_encode()
        ids = pa.array(self._ids(coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[parts.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        found = [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]
        for i, text in whole.items():
            found[i] = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return found

    def _mark_cuts(self, text: str) -> str:
        """The text with a zero character at each cut."""
        if self.lowers and text.isascii():  # fewer different parts; beyond ASCII the library's own lower case may differ
            text = text.lower()
        return _BEFORE_SIGN.sub("\0\\g<0>", _LINE_BREAK.sub("\0\n\0", text)).replace(" ", "\0 ")

    def _ids(self, parts: list[str]) -> list[bytes]:
        """The ids of different parts, from memory or from the library."""
        wanted = set(parts).difference(self.known)
        if len(self.known) + len(wanted) > KNOWN_PARTS:
            self.known, self.older = {}, self.known
            wanted = set(parts)
        again = wanted.intersection(self.older)
        self.known.update((part, self.older[part]) for part in again)
        self.known.update(self._library(wanted - again))
        return list(map(self.known.__getitem__, parts))

    def _library(self, parts: set[str]) -> dict[str, bytes]:
        """The ids of each part. Plain words go through the library together, and their first or last tokens part them."""
        plain, found = [part for part in parts if _PLAIN.fullmatch(part)], {}
        groups = [plain[first : first + TOGETHER] for first in range(0, len(plain), TOGETHER)]
        for words, encoded in zip(groups, self.tokenizer.encode_batch_fast(list(map("".join, groups)), add_special_tokens=False), strict=True):
            ids = np.array(encoded.ids, "<u4")
            edges = np.flatnonzero(self.edges[ids]) + self.marks_ends
            edges = np.append(0, edges) if self.marks_ends else np.append(edges, len(ids))
            if len(edges) == len(words) + 1:
                data, cuts = ids.tobytes(), (4 * edges).tolist()
                found.update(zip(words, [data[a:b] for a, b in zip(cuts, cuts[1:])], strict=True))
        rest = [part for part in parts if part not in found]
        encoded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        found.update((part, array("I", x.ids).tobytes()) for part, x in zip(rest, encoded, strict=True))
        return found


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    """The process's encoder for a tokenizer; it keeps its known parts from task to task."""
    return Encoder(tokenizer_json)
