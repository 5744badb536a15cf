"""Helpers for running NumPy kernels over text columns in size-bounded batches."""

import codecs
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from threadlens.support.workers import ship_package

# A kernel's memory usage scales with the larger of this and the longest single text.
PORTION_BYTES = 2**21
# Tokenizer byte classes: a delimiter, part of a word, or a single-byte token.
GAP, LETTER, MARK = range(3)
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare ``text`` for kernels: repair invalid UTF-8 and replace null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def arrow_type(ddl: str) -> pa.DataType:
    """Convert a Spark DDL type string to an Arrow type."""
    return to_arrow_type(DataType.fromDDL(ddl))


def map_texts(
    kernel: Callable[..., pa.Array], ddl: str, text: Column | str, *args
) -> Column:
    """Apply ``kernel(texts, *args)`` to ``text`` as an Arrow UDF with return type ``ddl``.

    ``args`` is broadcast, so callers must bound its size.
    """
    spark = SparkSession.active()
    ship_package(spark)
    broadcast_args = spark.sparkContext.broadcast(args)
    result_type = arrow_type(ddl)

    @arrow_udf(ddl)
    def kernel_udf(texts: pa.Array) -> pa.Array:
        results = [
            kernel(batch, *broadcast_args.value).cast(result_type)
            for batch in slice_by_bytes(texts)
        ]
        return pa.chunked_array(results, result_type).combine_chunks()

    # Kernels are deterministic; the flag only stops Catalyst from re-evaluating one for a filter.
    return kernel_udf.asNondeterministic()(sanitize_text(text))


def slice_by_bytes(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most :data:`PORTION_BYTES`, or of one oversized text."""
    _, offsets = byte_view(texts)
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(offsets, offsets[start] + PORTION_BYTES, "right") - 1
        stop = max(int(max_stop), start + 1)
        yield texts[start:stop]
        start = stop


def pieces(text: pa.Array) -> Iterator[pa.Array]:
    """Split a single text into chunks of about :data:`PORTION_BYTES` at character boundaries."""
    (data, _), decoder = byte_view(text), codecs.getincrementaldecoder("utf-8")()
    for start in range(0, len(data), PORTION_BYTES):
        yield pa.array([decoder.decode(data[start : start + PORTION_BYTES].tobytes())])


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def add_boundary_markers(texts: pa.Array, prefix: bytes, suffix: bytes) -> pa.Array:
    """Wrap the bytes of each text in ``prefix`` and ``suffix``."""
    parts = (pa.scalar(prefix), texts, pa.scalar(suffix), pa.scalar(b""))
    return pc.binary_join_element_wise(
        *(part.cast(pa.large_binary()) for part in parts)
    )


def make_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive segments with the given ``sizes``."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` within each segment delimited by ``offsets``. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def build_byte_class_table(delimiters: bytes, symbols: bytes = b"") -> bytes:
    """Build the byte class lookup table for :meth:`Words.split`.

    ``delimiters`` map to ``GAP``, ``symbols`` to ``MARK`` and all other bytes to ``LETTER``.
    """
    return bytes(
        GAP if byte in delimiters else MARK if byte in symbols else LETTER
        for byte in range(256)
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in order."""

    values: pa.Array
    # Byte offset of each word in the concatenated texts.
    starts: np.ndarray
    # The words of text i are values[offsets[i]:offsets[i + 1]].
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, class_table: bytes) -> "Words":
        """Tokenize ``texts`` into runs of ``LETTER`` bytes and single ``MARK`` bytes.

        ``class_table`` comes from :func:`build_byte_class_table`.
        """
        data, offsets = byte_view(texts)
        classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = (classes[1:] == LETTER) & (classes[:-1] == LETTER)
        continues_word[offsets] = False
        in_word = classes != GAP
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(ends - starts)),
            pa.py_buffer(data[in_word]),
        ]
        values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        return cls(values, starts, np.searchsorted(starts, offsets))
