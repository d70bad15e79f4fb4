"""Well-known binary (WKB) at the GeoParquet boundary.

Decoding turns Polygon and MultiPolygon WKB into the ``AREA`` type; encoding
turns a point column into 2D little-endian WKB Points. Both run as Arrow UDFs
over whole batches: the header of each geometry is read in Python, the
coordinate runs are read with NumPy without copying per vertex.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pyspark.sql.types import BinaryType

from kavel.schemas import AREA

_EWKB_Z, _EWKB_M, _EWKB_SRID = 0x80000000, 0x40000000, 0x20000000


def _header(buf: memoryview, pos: int) -> tuple[str, int, int, int]:
    order = "<" if buf[pos] == 1 else ">"
    (code,) = struct.unpack_from(order + "I", buf, pos + 1)
    pos += 5
    dims = 2
    if code & (_EWKB_Z | _EWKB_M | _EWKB_SRID):
        dims += bool(code & _EWKB_Z) + bool(code & _EWKB_M)
        if code & _EWKB_SRID:
            pos += 4
        code &= 0x0FFFFFFF
    else:
        dims += {1: 1, 2: 1, 3: 2}.get(code // 1000, 0)
        code %= 1000
    return order, code, dims, pos


def _polygon(buf, pos, order, dims, rings, verts):
    """Append one polygon's rings; returns the position after it."""
    (n_rings,) = struct.unpack_from(order + "I", buf, pos)
    pos += 4
    ring_lengths = []
    for _ in range(n_rings):
        (n_pts,) = struct.unpack_from(order + "I", buf, pos)
        pos += 4
        coords = np.frombuffer(buf, dtype=np.dtype("f8").newbyteorder(order), count=n_pts * dims, offset=pos)
        verts.append(coords.reshape(n_pts, dims)[:, :2].astype("<f8"))
        ring_lengths.append(n_pts)
        pos += 8 * n_pts * dims
    rings.append(ring_lengths)
    return pos


def decode_areas(values: pa.Array) -> pa.Array:
    """Arrow binary WKB -> Arrow ``AREA`` (parts -> rings -> points)."""
    part_offsets, ring_offsets, vert_offsets = [0], [0], [0]
    verts: list[np.ndarray] = []
    nulls = []
    for item in values:
        raw = item.as_py()
        if raw is None:
            nulls.append(True)
            part_offsets.append(part_offsets[-1])
            continue
        buf = memoryview(raw)
        order, code, dims, pos = _header(buf, 0)
        polygons: list[list[int]] = []
        if code == 3:
            _polygon(buf, pos, order, dims, polygons, verts)
        elif code == 6:
            (n_parts,) = struct.unpack_from(order + "I", buf, pos)
            pos += 4
            for _ in range(n_parts):
                sub_order, _, sub_dims, pos = _header(buf, pos)
                pos = _polygon(buf, pos, sub_order, sub_dims, polygons, verts)
        else:
            raise ValueError(f"WKB geometry type {code} is not a polygon or multipolygon")
        nulls.append(False)
        for ring_lengths in polygons:
            for n in ring_lengths:
                vert_offsets.append(vert_offsets[-1] + n)
            ring_offsets.append(ring_offsets[-1] + len(ring_lengths))
        part_offsets.append(part_offsets[-1] + len(polygons))
    xy = np.concatenate(verts) if verts else np.zeros((0, 2))
    points = pa.StructArray.from_arrays([pa.array(xy[:, 0]), pa.array(xy[:, 1])], names=["x", "y"])
    rings = pa.ListArray.from_arrays(pa.array(vert_offsets, pa.int32()), points)
    parts = pa.ListArray.from_arrays(pa.array(ring_offsets, pa.int32()), rings)
    return pa.ListArray.from_arrays(
        pa.array(part_offsets, pa.int32()), parts, mask=pa.array(nulls, pa.bool_())
    )


@F.arrow_udf(AREA)
def _decode_udf(values: pa.Array) -> pa.Array:
    return decode_areas(values)


def area_from_wkb(wkb: Column) -> Column:
    """Decode a WKB (Multi)Polygon column into ``AREA``; NULL stays NULL."""
    return _decode_udf(wkb)


def encode_points(points: pa.StructArray) -> pa.Array:
    """Arrow ``POINT`` -> 21-byte little-endian 2D WKB Points."""
    n = len(points)
    rec = np.zeros(n, dtype=np.dtype([("order", "u1"), ("code", "<u4"), ("x", "<f8"), ("y", "<f8")]))
    rec["order"] = 1
    rec["code"] = 1
    xs, ys = points.flatten()
    rec["x"] = xs.fill_null(0.0).to_numpy(zero_copy_only=False)
    rec["y"] = ys.fill_null(0.0).to_numpy(zero_copy_only=False)
    offsets = np.arange(0, 21 * (n + 1), 21, dtype=np.int32)
    encoded = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(rec.tobytes())])
    return pa.compute.if_else(points.is_null(), pa.scalar(None, pa.binary()), encoded)


@F.arrow_udf(BinaryType())
def _encode_udf(points: pa.Array) -> pa.Array:
    return encode_points(points)


def wkb_from_point(p: Column) -> Column:
    """Encode a point column as 2D little-endian WKB; NULL stays NULL."""
    return _encode_udf(p)
