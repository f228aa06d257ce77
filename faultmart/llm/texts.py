"""Working on many whole texts at once inside a task, with Arrow and NumPy."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Working arrays take up to 30 times the bytes of the texts that they describe.
SLICE_BYTES = 2 << 20


def sanitize_text(column: str = "text") -> Column:
    """The text as valid UTF-8, and empty where it is null."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of values of at most `limit` bytes. A longer value is a run of its own, uncut."""
    offsets = flatten_bytes(values)[1]
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def batched_udf(
    work: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that gives `work` one slice of non-null texts or byte strings at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_slices(batch):
                yield work(batch[rows])

    return F.arrow_udf(apply, returns)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive values gathered into lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, without a copy, and the offsets between values."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    width = (
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, width, values.offset + len(values) + 1)[
        values.offset :
    ]
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content, offsets.astype(np.int64) - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The memory of an array as byte strings, cut before the elements at these offsets."""
    bounds = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(data)]
    )


def build_byte_class_table(*classes: bytes) -> np.ndarray:
    """A table from each byte to the number of its class, from 1; 0 if it is in none."""
    table = np.zeros(256, np.uint8)
    for number, members in enumerate(classes, 1):
        table[list(members)] = number
    return table


def count_byte_classes(values: pa.Array, table: np.ndarray) -> np.ndarray:
    """A row for each value, with its number of bytes in each class of a `byte_table`."""
    data, offsets = flatten_bytes(values)
    classes = int(table.max()) + 1
    cells = np.repeat(np.arange(len(values)) * classes, np.diff(offsets))
    cells += table[data]
    return np.bincount(cells, minlength=len(values) * classes).reshape(-1, classes)


def factorize(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values in order of appearance, and each value's place among them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def count_occurrences(values: np.ndarray) -> np.ndarray:
    """For each value, how often it occurs in the array."""
    numbers = factorize(values)[1]
    return np.bincount(numbers)[numbers]


def is_duplicate(values: np.ndarray) -> np.ndarray:
    """For each value, whether it has occurred earlier in the array."""
    numbers = factorize(values)[1]
    return np.diff(np.maximum.accumulate(numbers), prepend=-1) == 0


def to_numpy(values: pa.Array) -> np.ndarray:
    """An Arrow array of any type as a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def hash_values(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.fromiter(
        map(xxh3_64_intdigest, to_numpy(values.cast(pa.binary()))), np.uint64
    )


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of hashes, mixed with multipliers of SplitMix64."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(27))


@dataclass(frozen=True)
class TextParts:
    """The words, lines or other parts of several texts, in order, each with its text's number."""

    values: pa.Array
    owner: np.ndarray
    n_texts: int

    def count(self, where: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The number of parts in each text, or of the chosen ones."""
        return np.bincount(self.owner[where], minlength=self.n_texts)

    def total(self, amounts: np.ndarray) -> np.ndarray:
        """The sum of the parts' amounts in each text."""
        return np.bincount(self.owner, amounts, self.n_texts).astype(np.float64)

    def keys(self) -> np.ndarray:
        """Numbers that are equal exactly for equal parts of the same text."""
        distinct, numbers = factorize(self.values)
        return self.owner * len(distinct) + numbers


def split_words(texts: pa.Array) -> TextParts:
    """The runs of characters between ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    return _filter_parts(lists, pc.greater(pc.binary_length(lists.flatten()), 0))


def split_lines(texts: pa.Array) -> tuple[TextParts, np.ndarray]:
    """The lines that hold a word, and their numbers from 0 among all lines of their texts."""
    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    has_word = pc.and_not(
        pc.greater(pc.binary_length(lines), 0), pc.ascii_is_space(lines)
    )
    parts = _filter_parts(lists, has_word)
    return (
        parts,
        np.flatnonzero(to_numpy(has_word)) - lists.offsets.to_numpy()[parts.owner],
    )


def _filter_parts(lists: pa.ListArray, chosen: pa.BooleanArray) -> TextParts:
    owner = lists.value_parent_indices().filter(chosen).to_numpy()
    return TextParts(lists.flatten().filter(chosen), owner, len(lists))
