"""Token shard file format: a wavelet matrix with compressed bit planes.

See Claude, Navarro and Ordonez, "The wavelet matrix" (2015). Plane 0 holds the most significant
bit of every ID. The IDs are then stably partitioned by that bit, zeros first, and the next plane
holds their next bit in the new order. Rank and select map a position to the next or previous
plane, so a query reads only a few blocks per plane rather than the whole file.

Layout (little-endian):

    header      magic, number of IDs, number of planes, attachment size in bytes
    directory   int64: count of 1 bits before each block of each plane, then block byte offsets
    attachment  opaque bytes supplied by the caller
    blocks      zstandard frames, each holding BLOCK_BITS bits of one plane
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

BLOCK_BITS = 1 << 16

_MAGIC = b"WAVEMAT1"
_HEADER = "<8sqqq"


def _HEADER_FORMAT(
    file: pa.NativeFile, ids: np.ndarray, attachment: bytes = b""
) -> None:
    """Write a non-empty array of non-negative IDs as a wavelet matrix."""
    max_id = int(ids.max())
    num_planes = max(1, max_id.bit_length())
    ids = ids.astype(np.min_scalar_type(max_id))
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    one_ranks, frames = [], []
    for shift in reversed(range(num_planes)):
        zero_chunks, one_chunks = [], []
        for start in range(0, len(ids), BLOCK_BITS):
            block = ids[start : start + BLOCK_BITS]
            bits = block & (1 << shift) != 0
            frames.append(compressor.compress(np.packbits(bits)))
            zero_chunks.append(block.compress(~bits))
            one_chunks.append(block.compress(bits))
        one_ranks.append(np.cumsum([0, *map(len, one_chunks)]))
        ids = np.concatenate(zero_chunks + one_chunks)
    offsets = np.cumsum([0, *map(len, frames)])
    file.write(struct.pack(_HEADER, _MAGIC, len(ids), num_planes, len(attachment)))
    file.write(np.concatenate([*one_ranks, offsets]).astype("<i8").tobytes())
    file.write(b"".join([attachment, *frames]))


class WaveletMatrix:
    """Queries an open wavelet matrix file, reading only the blocks that each query needs."""

    def __init__(self, file: pa.NativeFile):
        magic, self.size, self._planes, attachment_size = struct.unpack(
            _HEADER, file.read(struct.calcsize(_HEADER))
        )
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix file")
        self._blocks = -(-self.size // BLOCK_BITS)
        num_ranks = self._planes * (self._blocks + 1)
        directory = np.frombuffer(
            file.read(8 * (num_ranks + self._planes * self._blocks + 1)), "<i8"
        )
        self._attachment = attachment_size, file.tell()
        self._offsets = directory[num_ranks:] + file.tell() + attachment_size
        one_ranks = directory[:num_ranks].reshape(self._planes, -1)
        zero_ranks = (
            np.minimum(np.arange(self._blocks + 1) * BLOCK_BITS, self.size) - one_ranks
        )
        # Start offsets of each block's 0-bit and 1-bit entries in the next plane.
        self._targets = np.stack([zero_ranks, zero_ranks[:, -1:] + one_ranks], axis=1)
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def attachment(self) -> bytes:
        """Read the caller-supplied bytes stored alongside the IDs."""
        return self._file.read_at(*self._attachment)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the IDs at ``positions``."""
        ids = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            one_positions, next_one_positions = self._down(
                plane, 1, np.stack([positions, positions + 1])
            )
            bits = next_one_positions - one_positions
            one_ranks = one_positions - self._targets[plane, 1, 0]
            ids = 2 * ids + bits
            positions = np.where(bits, one_positions, positions - one_ranks)
        return ids

    def count(self, token: int, stop: int | None = None) -> int:
        """Count all occurrences of ``token``, or only those before position ``stop`` (its rank)."""
        return len(self._run(token, self.size if stop is None else stop))

    def select(self, token: int, occurrences: slice = slice(None)) -> np.ndarray:
        """Return the ascending positions of ``token``, optionally sliced by ``occurrences``."""
        run = self._run(token, self.size)[occurrences]
        positions = np.arange(run.start, run.stop, run.step)
        for plane in reversed(range(self._planes)):
            positions = self._up(plane, self._bit(token, plane), positions)
        return positions

    def decode(self) -> np.ndarray:
        """Decode all IDs in order. Inverting the partitioning is much faster than ``access``."""
        ids = np.zeros(self.size, np.min_scalar_type(2**self._planes - 1))
        for plane in reversed(range(self._planes)):
            partitioned, ids = ids, np.empty_like(ids)
            zero_offsets, one_offsets = self._targets[plane]
            partitioned[one_offsets[0] :] |= 1 << (self._planes - 1 - plane)
            for block in range(self._blocks):
                bits = self._bits(plane, block)
                restored = ids[block * BLOCK_BITS :]
                restored[np.flatnonzero(~bits)] = partitioned[
                    zero_offsets[block] : zero_offsets[block + 1]
                ]
                restored[np.flatnonzero(bits)] = partitioned[
                    one_offsets[block] : one_offsets[block + 1]
                ]
        return ids

    def _run(self, token: int, stop: int) -> range:
        """Map occurrences of ``token`` before ``stop`` to their range in the final ordering."""
        if not 0 <= token < 2**self._planes:
            return range(0)
        bounds = np.array([0, stop])
        for plane in range(self._planes):
            bounds = self._down(plane, self._bit(token, plane), bounds)
        return range(*bounds)

    def _down(self, plane: int, bit: int, positions: np.ndarray) -> np.ndarray:
        """Use rank to map the first ``bit`` at or after each position to the next plane."""
        mapped = np.empty_like(positions)
        for block, mask in _group_by_block(
            np.minimum(positions // BLOCK_BITS, self._blocks - 1)
        ):
            local_ranks = self._places(plane, block, bit).searchsorted(positions[mask])
            mapped[mask] = self._targets[plane, bit, block] + local_ranks
        return mapped

    def _up(self, plane: int, bit: int, positions: np.ndarray) -> np.ndarray:
        """Use select to map positions back from the next plane (the inverse of ``_down``)."""
        targets = self._targets[plane, bit]
        mapped = np.empty_like(positions)
        for block, mask in _group_by_block(
            targets.searchsorted(positions, "right") - 1
        ):
            mapped[mask] = self._places(plane, block, bit)[
                positions[mask] - targets[block]
            ]
        return mapped

    def _bit(self, token: int, plane: int) -> int:
        return token >> (self._planes - 1 - plane) & 1

    def _places(self, plane: int, block: int, bit: int) -> np.ndarray:
        return block * BLOCK_BITS + np.flatnonzero(
            self._bits(plane, block) == bool(bit)
        )

    def _bits(self, plane: int, block: int) -> np.ndarray:
        start, stop = self._offsets[plane * self._blocks + block :][:2]
        packed = self._decompressor.decompress(self._file.read_at(stop - start, start))
        length = min(BLOCK_BITS, self.size - block * BLOCK_BITS)
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=length).view(bool)


def _group_by_block(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return ((int(block), blocks == block) for block in np.unique(blocks))
