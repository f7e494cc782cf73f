"""Handing texts to NumPy inside a task, a bounded amount at a time."""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from daybook.llm.arrays import GOLDEN_RATIO_64, splitmix64, sizes_to_offsets, find_runs

# Arrays derived from this much text still fit the processor's caches.
SLICE_BYTES = 1 << 17


def encode_utf8(text: Column | str) -> Column:
    """The bytes of a text; none for a null text."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_batch_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Cut a batch between texts, about every ``slice_bytes``."""
    bytes_before = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    for first, size in zip(*find_runs(bytes_before // slice_bytes)):
        yield slice(first, first + size)


def apply_to_texts(
    function: Callable[[list[bytes]], pa.Array],
    text: Column | str,
    result_type: DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column computed by ``function``, which maps whole texts to one value each."""

    @F.arrow_udf(result_type)
    def per_text(texts: pa.Array) -> pa.Array:
        parts = iter_batch_slices(texts, slice_bytes)
        return pa.concat_arrays([function(texts[part].to_pylist()) for part in parts])

    return per_text(encode_utf8(text))


def word_character(character: str) -> int:
    """The lower-case code of a letter, digit or mark, and 0 for anything else."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LNM" else 0
    )


def visible_character(character: str) -> int:
    """The lower-case code of a character, and 0 for white space."""
    return 0 if character.isspace() else ord(character.lower()[0])


@dataclass(frozen=True)
class Tokens:
    """The tokens of several texts. Text ``i`` has those from ``offsets[i]`` to ``offsets[i + 1]``.

    ``begin`` and ``end`` are places among the symbols that the tokens were cut from.
    """

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Symbols:
    """Several texts as one array of codes, each text between two separators."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def decode(cls, texts: list[bytes]) -> "Symbols":
        """Unicode code points. A malformed byte sequence becomes the replacement character."""
        padded = [f" {text.decode(errors='replace')} " for text in texts]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        return cls(codes, sizes_to_offsets([len(text) for text in padded]))

    def translate(self, rule: Callable[[str], int]) -> "Symbols":
        """Recode every character, asking ``rule`` once about each that occurs."""
        codes = self.codes.astype(np.intp)
        table = np.bincount(codes).astype(np.uint64)
        present = np.flatnonzero(table)
        table[present] = [rule(chr(code)) for code in present]
        return Symbols(table[codes], self.offsets)

    def per_text(self) -> list[np.ndarray]:
        return np.split(self.codes, self.offsets[1:-1])

    def words(self) -> Tokens:
        """The maximal runs of codes other than 0."""
        inside = self.codes != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return self.tokens(edges[0::2], edges[1::2])

    def tokens(self, before: np.ndarray, last: np.ndarray) -> Tokens:
        """The codes after each ``before`` up to ``last``, hashed as polynomials by prefix sums."""
        size = len(self.codes)
        powers = np.cumprod(np.full(size, GOLDEN_RATIO_64, np.uint64))
        sums = np.cumsum(self.codes * powers)
        aligned = (sums[last] - sums[before]) * powers[size - 1 - before]
        hashes = splitmix64(aligned * pow(GOLDEN_RATIO_64, -size, 1 << 64))
        return Tokens(
            hashes, before + 1, last + 1, np.searchsorted(before, self.offsets)
        )
