"""Document fingerprinting using context-triggered piecewise hashing (Kornblum, 2006).

A chunk ends wherever the rolling hash of the last seven bytes is divisible by the block size. Each chunk contributes
one signature character, so an edit changes only the characters of the affected chunks. Fingerprints have the format
``block size:signature:signature at twice that size``, so texts of somewhat different lengths can be compared.
Signatures always cover the whole text: if one would be too long, the block size is increased.
"""

import re
import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from odograph.functions import ColumnOrName
from odograph.llm.arrays import window_hashes
from odograph.llm.batches import make_text_udf

_CONTEXT_BYTES = 7
_MIN_BLOCK_SIZE = 3
_SIGNATURE_LENGTH = 64

# The Base64 alphabet.
_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"

# Signatures must share a substring of this length to count as similar. Very short signatures use a lower threshold.
_MIN_COMMON_SUBSTRING = 5

# Long runs of one character come from repetitive content and carry little information.
_LONG_RUN_PATTERN = re.compile(r"(.)\1{3,}")


def fingerprint(text: ColumnOrName) -> Column:
    """Compute a deterministic fingerprint of the whole text. Null or empty text yields ``3::``."""

    def kernel(texts: pa.Array) -> list[str]:
        return [_compute_fingerprint(data) for data in texts.to_pylist()]

    return make_text_udf(kernel, "string")(F.coalesce(text, F.lit("")).cast("binary"))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute fingerprint similarity as 1 minus the ratio of the signatures' edit distance to their combined length.

    Signatures are compared at each shared block size, and the highest score is returned. The result is 1 for equal
    fingerprints, 0 if they share no block size or no sufficiently long substring, and null if either is null.
    """

    def kernel(left_values: pa.Array, right_values: pa.Array) -> list[float | None]:
        return [
            None if None in pair else _compute_similarity(*pair)
            for pair in zip(left_values.to_pylist(), right_values.to_pylist())
        ]

    return make_text_udf(kernel, "double")(left, right)


def edit_distance(left: str, right: str) -> int:
    """Return the insertion/deletion distance between two strings, using a bit-parallel longest common subsequence."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    full_mask = unmatched = (1 << len(left)) - 1
    for character in right:
        matches = unmatched & char_masks.get(character, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()


def _compute_fingerprint(data: bytes) -> str:
    rolling_hashes = window_hashes(
        np.frombuffer(bytes(_CONTEXT_BYTES - 1) + data, np.uint8), _CONTEXT_BYTES
    )
    rolling_hashes = (rolling_hashes >> 32).astype(np.uint32)
    signature_cache: dict[int, str] = {}

    def get_signature(block_size: int) -> str:
        if block_size not in signature_cache:
            signature_cache[block_size] = _compute_signature(
                data, rolling_hashes, block_size
            )
        return signature_cache[block_size]

    def fits_length_limit(block_size: int) -> bool:
        return (
            len(get_signature(block_size)) <= 2 * _SIGNATURE_LENGTH
            and len(get_signature(2 * block_size)) <= _SIGNATURE_LENGTH
        )

    block_size = _MIN_BLOCK_SIZE
    while block_size * _SIGNATURE_LENGTH < len(data) or not fits_length_limit(
        block_size
    ):
        block_size *= 2
    while (
        block_size > _MIN_BLOCK_SIZE
        and len(get_signature(block_size)) <= _SIGNATURE_LENGTH // 2
        and fits_length_limit(block_size // 2)
    ):
        block_size //= 2
    return f"{block_size}:{get_signature(block_size)}:{get_signature(2 * block_size)}"


def _compute_signature(data: bytes, rolling_hashes: np.ndarray, block_size: int) -> str:
    """Hash each chunk to a character and truncate long runs. A block size beyond the hash range yields one chunk."""
    ends = (
        (np.flatnonzero(rolling_hashes[:-1] % block_size == 0) + 1).tolist()
        if block_size < 2**32
        else []
    )
    offsets = [0, *ends, len(data)] if data else []
    digests = (
        xxhash.xxh3_64_intdigest(data[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    )
    return _LONG_RUN_PATTERN.sub(
        r"\1\1\1", "".join([_ALPHABET[digest % len(_ALPHABET)] for digest in digests])
    )


def _compute_similarity(left: str, right: str) -> float:
    if left == right:
        return 1.0
    left_sigs = _parse_fingerprint(left)
    right_sigs = _parse_fingerprint(right)
    return max(
        (
            _signature_similarity(left_sigs[block_size], right_sigs[block_size])
            for block_size in left_sigs.keys() & right_sigs.keys()
        ),
        default=0.0,
    )


def _parse_fingerprint(encoded: str) -> dict[int, str]:
    block_size, fine, coarse = encoded.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _signature_similarity(left: str, right: str) -> float:
    min_overlap = min(_MIN_COMMON_SUBSTRING, 2 + min(len(left), len(right)) // 6)
    if not any(
        left[start : start + min_overlap] in right
        for start in range(len(left) - min_overlap + 1)
    ):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))
