"""Compact serialization of parsed pages and hash sets to reduce shuffle size."""

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from wardlight.llm.html_blocks import Block, Page

_ARROW_TYPES = {str: pa.string(), int: pa.int32(), bool: pa.bool_()}
# Elias-Fano header: first value, number of values and number of low bits per value.
_HEADER_FORMAT = "<QIB"


def pack_pages(pages: Iterable[Page]) -> list[bytes]:
    """Serialize and compress each page: a layout line, then a tab-prefixed list per block field.

    Blocks never contain tabs or line feeds, because their whitespace is collapsed to single spaces.
    """
    compressor = zstandard.ZstdCompressor(level=6)
    packed = []
    for layout, blocks in pages:
        fields = zip(("",) * len(Block._fields), *blocks)
        lines = [str(layout), *("\t".join(map(str, values)) for values in fields)]
        packed.append(compressor.compress("\n".join(lines).encode()))
    return packed


def unpack_pages(
    packed: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Deserialize pages into their layouts, their block counts and a flat array of all blocks."""
    texts = map(zstandard.ZstdDecompressor().decompress, packed.to_pylist())
    lines = pc.split_pattern(pa.array(list(texts), pa.string()), "\n")
    fields = []
    for line_index, field_type in enumerate(Block.__annotations__.values(), start=1):
        field_values = pc.list_slice(
            pc.split_pattern(pc.list_element(lines, line_index), "\t"), 1
        )
        fields.append(field_values.flatten().cast(_ARROW_TYPES[field_type]))
    layouts = pc.list_element(lines, 0).cast(pa.int64()).to_numpy()
    blocks = pa.StructArray.from_arrays(fields, Block._fields)
    return layouts, field_values.value_lengths().to_numpy(), blocks


def pack_sorted(values: np.ndarray) -> bytes:
    """Encode a non-empty, ascending array of unsigned integers with Elias-Fano coding.

    Low bits are stored verbatim and high bits as unary deltas, which takes about
    2 + log2(mean gap) bits per value.
    """
    offsets = (values - values[0]).astype("<u8")
    low_width = max((int(offsets[-1]) // len(offsets)).bit_length() - 1, 1)
    low_bits = np.unpackbits(
        offsets.view(np.uint8).reshape(-1, 8),
        axis=1,
        count=low_width,
        bitorder="little",
    )
    set_bit_positions = (offsets >> low_width).astype(np.int64) + np.arange(
        len(offsets)
    )
    high_bits = np.zeros(set_bit_positions[-1] + 1, np.uint8)
    high_bits[set_bit_positions] = 1
    header = struct.pack(_HEADER_FORMAT, values[0], len(offsets), low_width)
    return header + np.packbits(np.append(low_bits, high_bits)).tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode an array encoded by `pack_sorted`."""
    first_value, count, low_width = struct.unpack_from(_HEADER_FORMAT, packed)
    bits = np.unpackbits(
        np.frombuffer(packed, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    low_bytes = np.packbits(
        bits[: count * low_width].reshape(count, low_width), axis=1, bitorder="little"
    )
    low = np.zeros((count, 8), np.uint8)
    low[:, : low_bytes.shape[1]] = low_bytes
    high = np.flatnonzero(bits[count * low_width :].view(bool)) - np.arange(count)
    return (high.astype(np.uint64) << low_width | low.view("<u8").ravel()) + np.uint64(
        first_value
    )
