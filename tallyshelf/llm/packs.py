"""Serialize small tables into single binary values (packs) that Spark stores and moves without per-row overhead."""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa

from tallyshelf.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    get_binary_buffers,
)

_HEADER_BYTES = 16


def pack_columns(columns: pa.Table | Mapping[str, np.ndarray]) -> bytes:
    """Serialize columns into one pack. Values must be binary or non-negative integers, with no nulls."""
    table = pa.table(columns)
    return pack_row_ranges(table, np.array([0, len(table)]))[0]


def pack_row_ranges(table: pa.Table, offsets: np.ndarray) -> list[bytes]:
    """Serialize each row range between consecutive offsets into its own pack."""
    columns = []
    for column in table.columns:
        data, value_offsets = (
            get_binary_buffers(column.combine_chunks())
            if column.type == pa.binary()
            else (None, None)
        )
        columns.append(
            (
                *_to_byte_planes(
                    column.to_numpy() if data is None else np.diff(value_offsets),
                    offsets,
                ),
                data,
                value_offsets,
            )
        )
    packs = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        parts = []
        for planes, delta_mask, data, value_offsets in columns:
            parts += [bytes([len(planes), delta_mask]), planes[:, start:end].tobytes()]
            if data is not None:
                parts.append(data[value_offsets[start] : value_offsets[end]].tobytes())
        body = b"".join(parts)
        packs.append(
            (end - start).to_bytes(8)
            + len(body).to_bytes(8)
            + pa.compress(body, "zstd", asbytes=True)
        )
    return packs


def packed_row_count(packed: pa.BinaryScalar) -> int:
    return int.from_bytes(packed.as_buffer()[:8])


def unpack_table(packs: Iterable[pa.BinaryScalar], schema: pa.Schema) -> pa.Table:
    """Deserialize packs and concatenate their rows in order. Integer columns are returned as int64."""
    packs = list(packs)
    offsets = lengths_to_offsets(
        np.array([packed_row_count(packed) for packed in packs], np.int64)
    ).tolist()
    int_bytes = np.zeros((len(schema), offsets[-1], 8), np.uint8)
    binary_chunks = [[] if field.type == pa.binary() else None for field in schema]
    for packed, start, end in zip(packs, offsets, offsets[1:]):
        data = packed.as_buffer()
        body = pa.decompress(
            data[_HEADER_BYTES:],
            int.from_bytes(data[8:_HEADER_BYTES]),
            "zstd",
            asbytes=True,
        )
        cursor = 0
        for column, chunks in zip(int_bytes, binary_chunks):
            (width, delta_mask), cursor = body[cursor : cursor + 2], cursor + 2
            for plane_index in range(width):
                plane = np.frombuffer(body, np.uint8, end - start, cursor)
                cursor = cursor + end - start
                column[start:end, plane_index] = (
                    plane.cumsum(dtype=np.uint8)
                    if delta_mask >> plane_index & 1
                    else plane
                )
            if chunks is not None:
                chunks.append(
                    body[cursor : cursor + int(column[start:end].view("<i8").sum())]
                )
                cursor += len(chunks[-1])
    columns = [
        (
            pa.array(values)
            if chunks is None
            else build_binary_array(b"".join(chunks), lengths_to_offsets(values))
        )
        for values, chunks in zip(int_bytes.view("<i8")[:, :, 0], binary_chunks)
    ]
    return pa.table(columns, schema=schema)


def int64_schema(*names: str) -> pa.Schema:
    return pa.schema(dict.fromkeys(names, pa.int64()))


def unpack_int_columns(packed: pa.BinaryScalar, num_columns: int) -> list[np.ndarray]:
    """Deserialize an integer-only pack into one array per column."""
    return [
        column.to_numpy()
        for column in unpack_table(
            [packed], int64_schema(*map(str, range(num_columns)))
        ).columns
    ]


def _to_byte_planes(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, int]:
    """Split integers into byte planes, least significant first, omitting all-zero high planes.

    Grouping similar bytes improves compression. Planes of mostly repeated values, such as the high bytes of sorted
    keys, are delta-encoded within each row range. Returns the planes and a bitmask of the delta-encoded ones.
    """
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = (
        np.ascontiguousarray(values, "<i8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :width]
        .T.copy()
    )
    starts = offsets[offsets < len(values)]
    delta_mask = 0
    for plane_index, plane in enumerate(planes):
        deltas = np.diff(plane, prepend=plane[:1])
        if 2 * np.count_nonzero(deltas) < np.count_nonzero(plane):
            deltas[starts] = plane[starts]
            plane[:], delta_mask = deltas, delta_mask | 1 << plane_index
    return planes, delta_mask
