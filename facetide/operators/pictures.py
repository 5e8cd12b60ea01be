"""Greyscale image decoding, and stub detectors for testing a deployment before a real detector is available."""

import re
from hashlib import sha256
from itertools import batched, islice

import numpy as np

from facetide.operators.detection import Annotation

_PGM_HEADER_PATTERN = re.compile(rb"P5\n([0-9]+) ([0-9]+)\n255\n")


def decode_pgm(content: bytes | None) -> np.ndarray:
    """Decode a binary PGM file with 256 grey levels into a 2D pixel array. Raise ``ValueError`` for other input."""
    header = _PGM_HEADER_PATTERN.match(content or b"")
    if not header:
        raise ValueError("not a grey picture")
    width, height = int(header[1]), int(header[2])
    if not 0 < width * height == len(content) - header.end():
        raise ValueError(f"not {width} by {height} pixels")
    return np.frombuffer(content, np.uint8, offset=header.end()).reshape(height, width)


class BrightnessDetector:
    """Stub detector that reports one synthetic face per non-empty brightness band, scored by its brightest pixel.

    It performs no real detection, but is deterministic, fails on corrupt files and produces every kind of response.
    """

    BANDS = ((128, 159), (160, 191), (192, 223), (224, 255))

    def __call__(self, content: bytes | None) -> list[Annotation]:
        levels = np.flatnonzero(np.bincount(decode_pgm(content).ravel()))
        levels_by_band = (
            levels[(low <= levels) & (levels <= high)] for low, high in self.BANDS
        )
        peaks = (
            int(band_levels[-1]) for band_levels in levels_by_band if band_levels.size
        )
        return [
            Annotation(peak / 256, *((peak + offset) % 6 for offset in range(4)))
            for peak in peaks
        ]


class DigestDetector:
    """Stub detector that derives up to four synthetic faces from the SHA-256 of an object's URI.

    It never fetches the object, and simulates a failure for one in 32 URIs.
    """

    def __call__(self, uri: str) -> list[Annotation]:
        failure_byte, count_byte, *face_bytes = sha256(uri.encode()).digest()
        if failure_byte < 8:
            raise OSError(f"could not fetch {uri}")
        faces = islice(batched(face_bytes, 5), count_byte % 5)
        return [
            Annotation((256 + score) / 512, *(code % 6 for code in codes))
            for score, *codes in faces
        ]
