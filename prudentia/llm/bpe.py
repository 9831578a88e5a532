"""Byte-level BPE encoding and decoding by tree concatenation.

A merge loop over one long run of letters costs time that grows with the
square of its length. Long texts are therefore halved until every piece is
short, the pieces are encoded on their own, and neighbours are joined from the
leaves up: the text around a join is encoded again in a window that doubles
until its tokens agree with the left piece on the left and with the right
piece on the right. The joined ids are those of encoding the text in one go.

Each text is encoded where it lies, so nothing is shuffled and a lost task
repeats only its own rows.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prudentia.llm.tables import read

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
#: How the tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of more bytes are halved.
PIECE_BYTES = 4096
#: Bytes on each side of a join that are encoded again at first.
WINDOW_BYTES = 48
#: Tokens that a window must share with each side.
AGREEING_TOKENS = 4


class Codec:
    """One vocabulary file, with the byte length of every token."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        end = len(ranks)
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: end})
        self.n_bytes = np.zeros(end + 1, np.int64)
        for token, rank in ranks.items():
            self.n_bytes[rank] = len(token)
        self.n_bytes[end] = len(END_OF_TEXT)

    def encode_piece(self, text: str) -> np.ndarray:
        if END_OF_TEXT in text:
            return np.array(self.encoding.encode(text, allowed_special="all"), np.uint32)
        return np.array(self.encoding.encode_ordinary(text), np.uint32)

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; the marker of a text's end becomes its own id."""
        if len(text) * 4 <= PIECE_BYTES:
            return self.encode_piece(text)
        data = text.encode()
        return self._encode_tree(data, 0, len(data))

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids.tolist())

    def _encode_tree(self, data: bytes, start: int, stop: int) -> np.ndarray:
        if stop - start <= PIECE_BYTES:
            return self.encode_piece(data[start:stop].decode())
        middle = _character_start(data, (start + stop) // 2)
        left, right = self._encode_tree(data, start, middle), self._encode_tree(data, middle, stop)
        return self._join(data, start, middle, stop, left, right)

    def _join(self, data: bytes, start: int, middle: int, stop: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_ends = start + np.cumsum(self.n_bytes[left])
        right_starts = stop - np.cumsum(self.n_bytes[right][::-1])[::-1]
        width = WINDOW_BYTES
        while True:
            # The window begins and ends between two tokens that are whole characters.
            a = int(np.searchsorted(left_ends, middle - width, "right")) - 1
            while a >= 0 and not _is_character_start(data, left_ends[a]):
                a -= 1
            b = int(np.searchsorted(right_starts, middle + width, "left"))
            while b < len(right) and not _is_character_start(data, right_starts[b]):
                b += 1
            low = int(left_ends[a]) if a >= 0 else start
            high = int(right_starts[b]) if b < len(right) else stop
            ids = self.encode_piece(data[low:high].decode())
            whole_left, whole_right = a < 0, b >= len(right)
            n = AGREEING_TOKENS
            if (whole_left or _equal(ids[:n], left[a + 1 : a + 1 + n], n)) and (whole_right or _equal(ids[-n:], right[max(0, b - n) : b], n)):
                return np.concatenate([left[: a + 1], ids, right[b:]])
            width *= 2


def _equal(x: np.ndarray, y: np.ndarray, n: int) -> bool:
    return len(x) == len(y) == n and bool((x == y).all())


def _is_character_start(data: bytes, i: int) -> bool:
    return i >= len(data) or data[i] & 0xC0 != 0x80


def _character_start(data: bytes, i: int) -> int:
    while not _is_character_start(data, i):
        i -= 1
    return i


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_text(text: Column | str, path: str | None = None) -> Column:
    """A struct of ``ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``.

    A null text counts as an empty one: no tokens. ``path`` names a vocabulary
    file that every executor can read.
    """
    path = path or vocabulary_path()

    @F.arrow_udf("struct<ids: binary, n_tokens: bigint>")
    def encoded(texts: pa.Array) -> pa.Array:
        encode = codec(path).encode
        ids = [encode(text.as_py() or "") for text in texts]
        return pa.StructArray.from_arrays([pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()), pa.array([len(x) for x in ids], pa.int64())], ["ids", "n_tokens"])

    return encoded(text)


def decode_ids(ids: Column | str, path: str | None = None) -> Column:
    """The text of ids packed by ``encode_text``; null for null."""
    path = path or vocabulary_path()

    @F.arrow_udf("string")
    def decoded(packed: pa.Array) -> pa.Array:
        decode = codec(path).decode
        return pa.array([None if x is None else decode(np.frombuffer(x, "<u4")) for x in packed.to_pylist()], pa.string())

    return decoded(ids)


def round_trip(text: Column | str, path: str | None = None) -> Column:
    """What ``encode_text`` gives, with ``decoded``, the text of the ids."""
    path = path or vocabulary_path()

    @F.arrow_udf("struct<ids: binary, n_tokens: bigint, decoded: string>")
    def column(texts: pa.Array) -> pa.Array:
        both = codec(path)
        packed, lengths, decoded = [], [], []
        for text in texts:
            ids = both.encode(text.as_py() or "")
            packed.append(ids.astype("<u4").tobytes())
            lengths.append(len(ids))
            decoded.append(both.decode(ids))
        return pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(lengths, pa.int64()), pa.array(decoded, pa.string())], ["ids", "n_tokens", "decoded"])

    return column(text)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text they decode to."""
    docs = read(spark, root, "documents").select("doc_id", round_trip("text").alias("code"))
    digest = lambda c: F.sha2(F.col(c).cast("binary"), 256)
    return docs.select("doc_id", "code.n_tokens", digest("code.ids").alias("ids_sha256"), digest("code.decoded").alias("decoded_sha256"))
