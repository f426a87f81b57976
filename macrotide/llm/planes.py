"""Binary chunk format that stores token ids as separately compressed byte or bit planes.

The high bytes of token ids are repetitive while the low bytes are nearly random, so zstandard
compresses separate planes better than interleaved bytes. Chunk layout (little-endian):

    uint32 number of ids | uint32 CRC-32 of the ids as uint32 | uint32 number of planes, 4 or 32
    uint32 compressed size of each plane | one zstandard frame per plane, least significant first
"""

import struct
import zlib
from typing import BinaryIO

import numpy as np
import zstandard

TOKEN_ID_DTYPE = np.dtype("<u4")
BYTE_PLANES, BIT_PLANES = 4, 32

_HEADER_FORMAT = "<III"


def pack_chunk(
    ids: np.ndarray, n_planes: int = BYTE_PLANES, compression_level: int = 3
) -> bytes:
    """Serialize ``ids`` into one compressed chunk."""
    ids = np.ascontiguousarray(ids, TOKEN_ID_DTYPE)
    planes = ids.view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
    if n_planes == BIT_PLANES:
        planes = np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    frames = [
        zstandard.compress(plane.tobytes(), compression_level) for plane in planes
    ]
    frame_sizes = np.array([len(frame) for frame in frames], TOKEN_ID_DTYPE).tobytes()
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, len(ids), zlib.crc32(ids), len(frames)),
            frame_sizes,
            *frames,
        ]
    )


def read_chunk(file: BinaryIO) -> np.ndarray:
    """Read one chunk of ids at the current file position. Raise ``ValueError`` if it is corrupt."""
    try:
        n_ids, checksum, n_planes = struct.unpack(
            _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
        )
        frame_sizes = np.frombuffer(
            file.read(n_planes * TOKEN_ID_DTYPE.itemsize), TOKEN_ID_DTYPE
        ).tolist()
        decompressed = b"".join(
            zstandard.decompress(file.read(size)) for size in frame_sizes
        )
    except (struct.error, zstandard.ZstdError) as error:
        raise ValueError("a chunk of token ids is damaged") from error
    planes = np.frombuffer(decompressed, np.uint8).reshape(n_planes, -1)
    if n_planes == BIT_PLANES:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=n_ids), axis=0, bitorder="little"
        )
    ids = np.ascontiguousarray(planes.T).view(TOKEN_ID_DTYPE).ravel()
    if len(ids) != n_ids or zlib.crc32(ids) != checksum:
        raise ValueError("a chunk of token ids is damaged")
    return ids
