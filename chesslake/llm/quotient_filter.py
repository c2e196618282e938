"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017), built and merged in bulk.

A fingerprint's high bits (the quotient) select its home slot, and only the low bits (the remainder)
are stored. Remainders with the same quotient form a sorted run that starts at the home slot, or
directly after the previous run. Counts above one are stored after the remainder, a digit per slot.
"""

import struct
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

_HEADER_FORMAT = "<BBQ"
_MAX_LOAD_FACTOR = 0.95
_MIN_SLOT_BITS = 8


def _indices_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _slot_bytes(remainder_bits: int) -> int:
    return -(-max(remainder_bits, _MIN_SLOT_BITS) // 8)


@dataclass(frozen=True)
class QuotientFilter:
    """An exact multiset of fingerprints of up to 62 bits."""

    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    is_digit: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> Self:
        """Build a filter from fingerprints, which may be unsorted and contain duplicates."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merge(cls, filters: Iterable[Self]) -> Self:
        """Merge filters of any size, summing counts. Lossless, as fingerprints are recoverable."""
        filters = list(filters)
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        # Each input is already sorted, so a stable sort only has to merge them.
        order = np.argsort(fingerprints, stable=True)
        group_starts = np.flatnonzero(np.diff(fingerprints[order], prepend=-1))
        bits = filters[0].quotient_bits + filters[0].remainder_bits
        merged_counts = np.add.reduceat(counts[order], group_starts)
        return cls._of_sorted(fingerprints[order[group_starts]], merged_counts, bits)

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> Self:
        min_slots = (len(counts) + np.count_nonzero(counts > 1)) / _MAX_LOAD_FACTOR
        quotient_bits = min(int(min_slots).bit_length(), bits)
        remainder_bits = bits - quotient_bits
        digit_bits = max(remainder_bits, _MIN_SLOT_BITS)
        quotients = fingerprints >> remainder_bits

        num_digits = sum(counts - 1 >> shift > 0 for shift in range(0, 63, digit_bits))
        packed_offsets = np.cumsum(num_digits + 1) - num_digits - 1
        positions = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)
        num_slots = max(1 << quotient_bits, (positions + num_digits + 1).max(initial=0))

        occupied, run_ends, is_digit = np.zeros((3, num_slots), bool)
        occupied[quotients] = True
        run_ends[(positions + num_digits)[np.diff(quotients, append=-1) != 0]] = True
        slots = np.zeros(num_slots, np.int64)
        slots[positions] = fingerprints & (1 << remainder_bits) - 1
        exponents = _indices_within_groups(num_digits)
        digit_positions = np.repeat(positions, num_digits) + 1 + exponents
        is_digit[digit_positions] = True
        shifted_counts = np.repeat(counts - 1, num_digits) >> exponents * digit_bits
        slots[digit_positions] = shifted_counts & (1 << digit_bits) - 1
        return cls(quotient_bits, remainder_bits, occupied, run_ends, is_digit, slots)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        # The n-th occupied home slot corresponds to the n-th run end.
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.append(0, ends)[:-1])
        positions = np.repeat(starts, ends - starts) + _indices_within_groups(
            ends - starts
        )
        values = self.slots[positions]
        is_digit = self.is_digit[positions]

        entry_starts = np.flatnonzero(~is_digit)
        exponents = np.maximum(
            _indices_within_groups(np.diff(entry_starts, append=len(positions))) - 1, 0
        )
        digits = np.where(
            is_digit, values << exponents * max(self.remainder_bits, _MIN_SLOT_BITS), 0
        )
        home_slots = np.repeat(quotients, ends - starts)[entry_starts]
        return home_slots << self.remainder_bits | values[
            entry_starts
        ], 1 + np.add.reduceat(digits, entry_starts)

    def to_bytes(self) -> bytes:
        """Serialise each slot as three metadata bits and the fewest bytes that fit a remainder."""
        flags = np.packbits([self.occupied, self.run_ends, self.is_digit])
        slots = self.slots.astype("<i8").view(np.uint8).reshape(-1, 8)
        header = struct.pack(
            _HEADER_FORMAT, self.quotient_bits, self.remainder_bits, len(slots)
        )
        return (
            header
            + slots[:, : _slot_bytes(self.remainder_bits)].tobytes()
            + flags.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialise a filter written by :meth:`to_bytes`."""
        quotient_bits, remainder_bits, num_slots = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        width = _slot_bytes(remainder_bits)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        slots = np.zeros((num_slots, 8), np.uint8)
        slots[:, :width] = body[: num_slots * width].reshape(num_slots, width)
        flags = (
            np.unpackbits(body[num_slots * width :], count=3 * num_slots)
            .view(bool)
            .reshape(3, num_slots)
        )
        return cls(quotient_bits, remainder_bits, *flags, slots.view("<i8").ravel())
