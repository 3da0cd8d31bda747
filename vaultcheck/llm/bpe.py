"""Exact byte-pair encoding and decoding of whole texts in linear time.

Byte-pair encoding repeats the earliest-learned merge that applies anywhere in a word. Its
result has a property that allows one pass instead: the encoding of every prefix of a word
ends in exactly one token, and that token is the one vocabulary entry ending there which is
compatible with the last token of the prefix before it. Two tokens are compatible if no merge
would ever cross the border between them. So an automaton lists the vocabulary entries that end at
each position, the compatible one is kept, and following these entries back from the end
gives the ids. Long unbroken runs of letters cost no more per byte than short words.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from functools import cached_property

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a byte-level tokenizer splits a text before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The same split for texts without characters beyond these Latin ones, where plain ranges say
# what is a letter, a number or white space; the standard module matches them twice as fast.
BEYOND_LATIN = re.compile("[^\x00-\x1b\x20-\x7e\xc0-\u02af]")
LATIN_PATTERN = WORD_PATTERN.replace(r"[^\s\p{L}\p{N}]", r"[^\sA-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u02af0-9]").replace(
    r"\p{L}", r"[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u02af]").replace(r"\p{N}", "[0-9]")

NEVER = 1 << 60
CACHED_WORDS = 500_000
CACHED_PAIRS = 500_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(prints)]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level vocabulary with its merges, from the JSON text of a tokenizer file."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        vocabulary = spec["model"]["vocab"]
        self.tokens = {i: as_bytes(token) for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens |= {i: content.encode() for content, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for n, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = n
            self.parts.setdefault(vocabulary[left + right], pair)
        self.words = regex.compile(WORD_PATTERN).findall
        self.latin_words = re.compile(LATIN_PATTERN).findall
        self.specials = regex.compile(f"({'|'.join(map(regex.escape, sorted(self.special, key=len, reverse=True)))})")
        self._fits: dict[tuple[int, int], bool] = {}
        self._encoded: dict[str, bytes] = {}
        self.endings = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            # An entry whose own bytes encode to other tokens never appears in an encoding.
            if i not in self.parts or not self._crossed(*self.parts[i], self.rank[self.parts[i]]):
                raw = as_bytes(token)
                self.endings.add_word(raw.decode("latin-1"), (i, len(raw)))
        self.endings.make_automaton()

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces that stood at one end of a token while it was built, with the merge that ended each."""
        edge = [(token, NEVER)]
        while token in self.parts:
            pair = self.parts[token]
            token = pair[side]
            edge.append((token, self.rank[pair]))
        return edge

    def _crossed(self, left: int, right: int, ended: int) -> bool:
        """Whether a merge before ``ended`` joins the end of one token to the start of the next.

        It does if both pieces still stand at its turn. Of equal merges the leftmost goes first.
        """
        starts = self._edge(right, 0)
        for a, a_ends in self._edge(left, 1):
            for b, b_ends in starts:
                merge = self.rank.get((a, b), NEVER)
                if merge < ended and merge < a_ends and merge <= b_ends:
                    return True
        return False

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens can follow each other in an encoding."""
        if len(self._fits) >= CACHED_PAIRS:
            self._fits.clear()
        known = self._fits[left, right] = not self._crossed(left, right, NEVER)
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word, by the last token of each of its prefixes."""
        last = [-1] * (len(word) + 1)
        starts = [0] * (len(word) + 1)
        known = self._fits
        for end, (token, length) in self.endings.iter(word.decode("latin-1")):
            end += 1
            if last[end] < 0:
                start = end - length
                if start:
                    fits = known.get((last[start], token))
                    if fits is None:
                        fits = self.fits(last[start], token)
                    if not fits:
                        continue
                last[end] = token
                starts[end] = start
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end = starts[end]
        return ids[::-1]

    def _encode_span(self, text: str) -> bytes:
        words = self.words(text) if BEYOND_LATIN.search(text) else self.latin_words(text)
        known = self._encoded
        ids = list(map(known.get, words))
        if None in ids:
            if len(known) >= CACHED_WORDS:
                known.clear()
            for at, packed in enumerate(ids):
                if packed is None:
                    word = words[at]
                    found = self.encode_word(word.encode())
                    ids[at] = packed = struct.pack(f"<{len(found)}I", *found)
                    if len(word) <= 64:
                        known[word] = packed
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; special tokens' texts become their ids."""
        if not any(content in text for content in self.special):
            return self._encode_span(text)
        return b"".join(struct.pack("<I", self.special[part]) if part in self.special else self._encode_span(part)
                        for part in self.specials.split(text))

    def decode(self, ids: bytes) -> str:
        """The text of such ids; bytes that form no character become U+FFFD."""
        tokens = self.tokens
        return b"".join([tokens[i] for i in memoryview(ids).cast("I")]).decode("utf-8", "replace")


class TokenizerFile:
    """The text of a tokenizer file, sent to Python workers, which build the tokenizer once.

    It goes with the broadcast that holds it, so workers that do other work next have its memory back.
    """

    def __init__(self, spec: str):
        self.spec = spec

    @cached_property
    def model(self) -> ByteBpe:
        return ByteBpe(self.spec)


def encode_texts(rows: DataFrame, tokenizer_file: str, text: str = "text", ids: str | None = "ids") -> DataFrame:
    """The rows with their texts' token count and digests of ids and decoded text.

    Adds ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` and, unless ``ids`` is None, the
    token ids as a binary column of little-endian 32-bit integers. The added columns replace
    columns of the same names. A NULL text is an empty one. The tokenizer file is read
    where the job is started and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shipped = rows.sparkSession.sparkContext.broadcast(TokenizerFile(file.read()))
    fields = ["n_tokens long", "ids_sha256 string", "decoded_sha256 string"] + ([f"{ids} binary"] if ids else [])

    @F.pandas_udf(", ".join(fields))
    def encoded(texts: pd.Series) -> pd.DataFrame:
        model = shipped.value.model
        out = []
        for value in texts:
            packed = model.encode(value or "")
            row = (len(packed) // 4, hashlib.sha256(packed).hexdigest(),
                   hashlib.sha256(model.decode(packed).encode()).hexdigest())
            out.append(row + ((packed,) if ids else ()))
        return pd.DataFrame(out, columns=[f.split()[0] for f in fields])

    names = [f.split()[0] for f in fields]
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in names]
    return rows.select(*kept, encoded(F.col(text)).alias("_encoded")).select(
        *kept, *[F.col("_encoded")[n].alias(n) for n in names])
