"""Byte-pair encoding and decoding as streams.

BPE applies merges in order of rank, so in principle a late character can change an early
token. How far that influence reaches follows from the merge list alone (``lookahead``):
a token is final once that many more symbols have been read. ``BytePairCodec`` therefore
encodes a word of any length with a bounded buffer, and remembers the encodings of words it
has just seen, since most words repeat. Decoding feeds token bytes through an incremental
UTF-8 decoder, so a character split over tokens comes out once it is complete.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.texts import held, in_slices, texts_of
from kestrel.sources.tables import read_table

#: Words whose encodings a process remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: Characters of a text that are split into words at once.
PIECE_CHARS = 1 << 20
_NO_MERGE = 1 << 62


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: visible
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (b for b in range(256) if b not in visible)
    shifted = {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [shifted.get(b) or chr(b) for b in range(256)]


def character_class(categories: str) -> str:
    """The characters whose ``unicodedata`` category begins with one of ``categories``, as ranges
    for a regular expression's brackets."""
    known = "".join("x" if unicodedata.category(chr(c)).startswith((*categories.split(),)) else " " for c in range(sys.maxunicode + 1))
    return "".join(f"\\U{m.start():08x}-\\U{m.end() - 1:08x}" for m in regex.finditer("x+", known))


def sufficient_lookahead(merges: Iterable[tuple[int, int, int]], width: dict[int, int]) -> int:
    """Symbols that must follow a token before it is certain, for merges (left, right, joined)
    in order of rank.

    Whether ``left`` joins ``right`` depends on ``right`` being there when the merge's turn
    comes, so on its symbols and on what could have broken it up earlier. One pass in rank
    order accumulates that reach per token.
    """
    reach: dict[int, int] = {}
    for left, right, joined in merges:
        beyond = reach.get(right, 0)
        reach[joined] = max(reach.get(joined, 0), beyond)
        reach[left] = max(reach.get(left, 0), width[right] + beyond)
    return max(reach.values(), default=0)


class BytePairCodec:
    """Encoder and decoder for a ``tokenizers`` JSON file: NFC, lower case, a split pattern,
    byte-level BPE with a word-end suffix, and special tokens found in the raw text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, self.vocab = spec["model"], spec["model"]["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern = split["pattern"]["Regex"]
        for category in "LN":
            pattern = pattern.replace(f"\\p{{{category}}}", character_class(category))
        # the chunks it is applied to hold no white space
        self._split = re.compile(pattern.replace(r"\s", ""))
        self._unassigned = re.compile(f"[{character_class('Cn')}]")
        self._library = tokenizers.Tokenizer.from_file(path)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._bytes = byte_symbols()
        self._inner = [self.vocab[s] for s in self._bytes]
        self._last = [self.vocab[s + self.suffix] for s in self._bytes]
        width = {i: len(s.removesuffix(self.suffix) if self.suffix else s) for s, i in self.vocab.items()}
        merges = [(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in model["merges"]]
        self._merge = {a << 32 | b: rank << 32 | joined for rank, (a, b, joined) in reversed([*enumerate(merges)])}
        self._width = width
        self.lookahead = sufficient_lookahead(merges, width)
        self.strings = {i: s for s, i in [*self.vocab.items(), *self.special.items()]}

    def _merged(self, ids: list[int]) -> list[int]:
        """Apply all merges to a few symbols: always the lowest rank, leftmost first."""
        rank = self._merge.get
        found = [rank(a << 32 | b, _NO_MERGE) for a, b in zip(ids, ids[1:])]
        while found and (best := min(found)) != _NO_MERGE:
            i = found.index(best)
            ids[i : i + 2] = [joined := best & 0xFFFFFFFF]
            del found[i]
            if i:
                found[i - 1] = rank(ids[i - 1] << 32 | joined, _NO_MERGE)
            if i < len(found):
                found[i] = rank(joined << 32 | ids[i + 1], _NO_MERGE)
        return ids

    def merge_stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Token ids of one word's symbols, each given out once no later symbol can change it.
        At most twice the lookahead (64 at least) plus one symbols are held."""
        symbols = iter(symbols)
        held: list[int] = []
        room = max(64, 2 * self.lookahead)
        while True:
            held += islice(symbols, room + 1 - len(held))
            tokens = self._merged(held[:])
            if len(held) <= room:
                yield from tokens
                return
            end = 0
            for token in tokens:
                if end + self._width[token] > len(held) - self.lookahead:
                    break
                yield token
                end += self._width[token]
            del held[:end]

    def encode_word(self, word: str) -> Iterable[int]:
        """Token ids of one word; only a long one needs the stream."""
        data = word.encode("utf-8", "replace")
        if len(data) <= 64:
            ids = [*map(self._inner.__getitem__, data)]
            ids[-1] = self._last[data[-1]]
            return self._merged(ids)
        return self.merge_stream(chain(map(self._inner.__getitem__, data[:-1]), [self._last[data[-1]]]))

    def split_words(self, chunk: str) -> list[str]:
        """The words (letters, single digits, runs of signs) of text without special tokens.

        Whether a character newer than Python's tables is a letter is for the library to say."""
        if not chunk.isascii() and self._unassigned.search(chunk):
            text = self._library.normalizer.normalize_str(chunk)
            return [text[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(text)]
        if not chunk.isascii():
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        return self._split.findall(chunk.lower())

    def encode_chunk(self, chunk: str) -> list[int]:
        ids: list[int] = []
        for part in self._specials.split(chunk) if self._specials else [chunk]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for word in self.split_words(part):
                    ids += self.encode_word(word)
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text, special tokens in it included."""
        return [i for words in split_pieces(text) for word in words for i in self.encode_chunk(word)]

    def vocabulary_text(self, ids: Iterable[int]) -> str:
        """Vocabulary strings joined by spaces, the text that a file without a decoder decodes to."""
        return " ".join(map(self.strings.__getitem__, ids))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text in steps: bytes are put together to characters, a word end is a space,
        special tokens stay as they are and invalid bytes become U+FFFD."""
        byte_of = {s: b for b, s in enumerate(self._bytes)}
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        special = set(self.special.values())
        for i in ids:
            token = self.strings[i]
            if i in special:
                yield characters.decode(b"", final=True) + token
                characters.reset()
                continue
            ends = bool(self.suffix) and token.endswith(self.suffix)
            body = token.removesuffix(self.suffix) if ends else token
            text = characters.decode(bytes(byte_of[c] for c in body), final=ends)
            yield text + " " * ends
        yield characters.decode(b"", final=True)


#: Unicode white space; U+001C to U+001F, which str.split() also splits at, are not part of it.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_BLANK = regex.compile(r"\s+")


def split_pieces(text: str) -> Iterator[list[str]]:
    """The text's runs without white space, in lists from about ``PIECE_CHARS`` characters each."""
    start = 0
    while start < len(text):
        end = start + PIECE_CHARS
        if end < len(text):
            gap = _BLANK.search(text, end)
            end = gap.start() if gap else len(text)
        piece = text[start:end]
        if any(c in piece for c in _SEPARATORS):
            yield [w for w in _BLANK.split(piece) if w]
        else:
            yield piece.split()
        start = end


class _Remembered(dict):
    """Word -> (ids as text, decoded text); starts afresh when full."""

    def __init__(self, codec: BytePairCodec) -> None:
        self.codec = codec

    def __missing__(self, word: str) -> tuple[str, str]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self.codec.encode_chunk(word)
        self[word] = found = (" ".join(map(str, ids)), self.codec.vocabulary_text(ids))
        return found


def _remembered(path: str) -> _Remembered:
    return _Remembered(BytePairCodec(path))


def encoded_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` (decimal, joined by spaces) and ``decoded`` for every row of ``docs``.

    A null or empty text gives two empty strings; repeated rows each get their own result.
    ``tokenizer`` is a path that the executors can read.
    """

    def joined(parts: Iterator[tuple[str, str]]) -> tuple[str, str]:
        found = [*parts]
        return "".join(a for a, _ in found), "".join(b for _, b in found)

    return _map_texts(docs, tokenizer, "ids string, decoded string", joined)


def round_trips(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document, the number of tokens and SHA-256 digests of its ids and of their decoded text."""

    def digest(parts: Iterator[tuple[str, str]]) -> tuple[int, str, str]:
        n, of_ids, of_text = 0, hashlib.sha256(), hashlib.sha256()
        for ids, decoded in parts:
            n += ids.count(" ") + (ids[:1] not in ("", " "))
            of_ids.update(ids.encode())
            of_text.update(decoded.encode())
        return n, of_ids.hexdigest(), of_text.hexdigest()

    return _map_texts(docs, tokenizer, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _map_texts(docs: DataFrame, tokenizer: str, columns: str, finish) -> DataFrame:
    """Apply ``finish`` to each document's stream of (ids, decoded) text parts."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def parts(text: str, words: _Remembered) -> Iterator[tuple[str, str]]:
        lead = ""
        for piece in split_pieces(text):
            found = [*map(words.__getitem__, piece)]
            if found:
                yield lead + " ".join([a for a, _ in found]), lead + " ".join([b for _, b in found])
                lead = " "

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = held(_remembered, tokenizer)
        for batch in in_slices(batches):
            rows = [finish(parts(t.as_py(), words)) for t in batch.column("text")]
            names = [c.split()[0] for c in columns.split(",")]
            values = [pa.array(v) for v in zip(*rows)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *values], ["doc_id", *names])

    return texts_of(docs).mapInArrow(encode, f"doc_id {kind}, {columns}")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the lower-case word BPE vocabulary and decode it again."""
    return round_trips(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
