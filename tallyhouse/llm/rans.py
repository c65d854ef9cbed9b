"""Static range asymmetric numeral system (rANS) codec (Duda, 2013) for blocks of token ids.

Tokens are interleaved: token ``i`` goes to lane ``i % lanes``. Each lane has a 64-bit state, and all lanes share
one stream of 32-bit words, so each step codes one token per lane. Block layout (little-endian)::

    header       token count (8 bytes), lane count (4), CRC-32 of the frequency table (4)
    checkpoints  one per 256 steps: stream offset (8), CRC-32 of its tokens (8), lane states (8 each)
    stream       words (4 each)
    trailer      CRC-32 of all the above (4)

Decoding a block requires only the shared frequency table and can start at any checkpoint.
"""

import struct
import zlib

import numpy as np

# Frequencies sum to 2 ** SCALE_BITS, which is also the maximum number of distinct ids in a table.
SCALE_BITS = 20
MAX_LANES, CHECKPOINT_STEPS = 2048, 256

_MIN_STATE = 2**31
_HEADER, _TRAILER = "<QII", "<I"
_HEADER_BYTES = struct.calcsize(_HEADER)
_TRAILER_BYTES = struct.calcsize(_TRAILER)


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Normalize per-id counts to sum to ``2 ** SCALE_BITS``, giving every observed id a frequency of at least 1."""
    is_present = counts > 0
    free_slots = 2**SCALE_BITS - is_present.sum()
    if free_slots < 0:
        raise ValueError(f"a frequency table holds at most {2**SCALE_BITS} ids")
    frequencies = is_present + (counts / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += 2**SCALE_BITS - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks using a shared table of scaled frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = np.asarray(frequencies, "<u8")
        self._first_slots = np.cumsum(self._frequencies) - self._frequencies
        self._table_checksum = zlib.crc32(self._frequencies)
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self._id_of_slot = np.repeat(ids, frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode token ids into a block. Every id must have a nonzero frequency."""
        lanes = min(MAX_LANES, len(ids) // CHECKPOINT_STEPS + 1)
        steps = np.pad(
            ids, (0, -len(ids) % lanes), constant_values=self._frequencies.argmax()
        ).reshape(-1, lanes)
        checkpoints = np.zeros(
            -(-len(steps) // CHECKPOINT_STEPS), _checkpoint_dtype(lanes)
        )

        # rANS is last in, first out, so encode in reverse order.
        states = np.full(lanes, _MIN_STATE, np.uint64)
        words = []
        words_written = 0
        for step in reversed(range(len(steps))):
            tokens = steps[step].astype(np.intp)
            frequencies = self._frequencies[tokens]
            if not frequencies.all():
                raise ValueError("an id is missing from the frequency table")
            renorm_lanes = np.flatnonzero(states >= frequencies << (63 - SCALE_BITS))
            words.append(states[renorm_lanes].astype("<u4").tobytes())
            words_written += len(renorm_lanes)
            states[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(states, frequencies)
            states = (quotient << SCALE_BITS) + remainder + self._first_slots[tokens]
            if step % CHECKPOINT_STEPS == 0:
                checksum = zlib.crc32(
                    steps[step : step + CHECKPOINT_STEPS].astype("<u4")
                )
                checkpoints[step // CHECKPOINT_STEPS] = (
                    words_written,
                    checksum,
                    states,
                )
        checkpoints["place"] = words_written - checkpoints["place"]

        header = struct.pack(_HEADER, len(ids), lanes, self._table_checksum)
        body = b"".join([header, checkpoints.tobytes(), *reversed(words)])
        return body + struct.pack(_TRAILER, zlib.crc32(body))

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode ids ``[start:stop]`` from the nearest preceding checkpoint. Raise ValueError for a corrupt block."""
        body = memoryview(block)[:-_TRAILER_BYTES]
        if (
            len(body) < _HEADER_BYTES
            or struct.pack(_TRAILER, zlib.crc32(body)) != block[-_TRAILER_BYTES:]
        ):
            raise ValueError("a token block does not match its checksum")
        num_tokens, lanes, table_checksum = struct.unpack_from(_HEADER, body)
        if table_checksum != self._table_checksum:
            raise ValueError("a token block was written with another frequency table")
        checkpoint_interval = lanes * CHECKPOINT_STEPS
        checkpoints = np.frombuffer(
            body,
            _checkpoint_dtype(lanes),
            -(-num_tokens // checkpoint_interval),
            _HEADER_BYTES,
        )
        words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)

        start, stop, _ = slice(start, stop).indices(num_tokens)
        decoded = [np.zeros(0, "<u4")]
        for checkpoint_idx in range(
            start // checkpoint_interval, -(-stop // checkpoint_interval)
        ):
            num_steps = -(
                -min(
                    checkpoint_interval,
                    num_tokens - checkpoint_idx * checkpoint_interval,
                )
                // lanes
            )
            decoded.append(
                self._decode_from(checkpoints[checkpoint_idx], words, num_steps)
            )
        return np.concatenate(decoded)[start % checkpoint_interval :][
            : max(stop - start, 0)
        ]

    def _decode_from(
        self, checkpoint: np.void, words: np.ndarray, num_steps: int
    ) -> np.ndarray:
        states = checkpoint["states"]
        offset = int(checkpoint["place"])
        ids = np.empty((num_steps, len(states)), "<u4")
        for step in range(num_steps):
            slots = states & (2**SCALE_BITS - 1)
            tokens = ids[step] = self._id_of_slot[slots.view(np.int64)].astype(np.intp)
            states = (
                self._frequencies[tokens] * (states >> SCALE_BITS)
                + slots
                - self._first_slots[tokens]
            )
            renorm_lanes = np.flatnonzero(states < _MIN_STATE)
            states[renorm_lanes] = (
                states[renorm_lanes] << 32 | words[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        if zlib.crc32(ids) != checkpoint["checksum"]:
            raise ValueError("decoded tokens do not match their checksum")
        return ids.ravel()


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<u8"), ("checksum", "<u8"), ("states", "<u8", (lanes,))]
    )
