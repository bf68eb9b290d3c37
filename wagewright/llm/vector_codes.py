"""Scalar quantization of unit vectors to four bits per component, one eighth the size of float32.

The angular error between each vector and its code is measured during encoding. Two codes and their errors
therefore bound the angle between the original vectors, regardless of how the vectors are distributed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wagewright.llm.tasks import buffer_to_binary_array, texts_to_buffer

# Covers the rounding error from arccos and from storing its result as float32.
ANGLE_TOLERANCE = 1e-6

# Optimal step size of a 16-level uniform quantizer for a standard normal variable (Max, 1960).
_QUANTIZATION_STEP = 0.3352
_ZERO_POINT = 7.5


def encode(unit_vectors: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Quantize unit vectors of the same dimension and return the code and angular error of each."""
    rotated = _apply_random_rotation(unit_vectors)
    levels = np.clip(np.rint(rotated / _QUANTIZATION_STEP + _ZERO_POINT), 0, 15).astype(
        np.uint8
    )
    quantized = levels - _ZERO_POINT
    cosines = (
        (quantized * rotated).sum(axis=1)
        / np.linalg.norm(quantized, axis=1)
        / np.linalg.norm(rotated, axis=1)
    )
    high_nibbles, low_nibbles = np.hsplit(levels, 2)
    codes = buffer_to_binary_array(
        (high_nibbles << 4 | low_nibbles).ravel(),
        np.arange(len(unit_vectors) + 1) * low_nibbles.shape[1],
    )
    return codes.cast(pa.binary()), np.arccos(np.clip(cosines, -1, 1)) + ANGLE_TOLERANCE


def decode(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack equal-length codes into a float64 matrix and return it with its row norms.

    The rows are in the rotated space, so they are comparable with each other but not with the original vectors.
    """
    packed = texts_to_buffer(codes)[0].reshape(len(codes), -1)
    matrix = np.hstack([packed >> 4, packed & 15]) - _ZERO_POINT
    return matrix, np.linalg.norm(matrix, axis=1)


def _apply_random_rotation(unit_vectors: np.ndarray) -> np.ndarray:
    """Apply seeded random sign flips followed by a Hartley transform.

    This preserves angles and makes the components approximately standard normal. Without it, the few dominant
    components found in many embedding models would take up the whole quantization range.
    """
    dim = unit_vectors.shape[1]
    spectrum = np.fft.fft(
        unit_vectors * np.random.default_rng(dim).choice([-1, 1], dim), dim + dim % 2
    )
    return spectrum.real - spectrum.imag
