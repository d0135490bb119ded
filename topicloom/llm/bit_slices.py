"""Bitmap arithmetic on one block of a bit-sliced index (Rinfret, O'Neil and O'Neil 2001).

A slice is a bitmap with one bit per row, in 64-bit words. Slice j of an attribute holds bit j of
every row's value, in two's complement.
"""

import numpy as np

# Limit each query batch to this many words, so that its sum slices fit in a core's cache.
_WORDS_PER_BATCH = 2**14


def to_bit_slices(values: np.ndarray) -> np.ndarray:
    """Convert an integer row-by-attribute matrix to slices indexed by attribute, bit and word."""
    bit_depth = int(np.maximum(values, ~values).max(initial=0)).bit_length() + 1
    columns = np.ascontiguousarray(values.T)
    return np.stack(
        [to_bitmaps((columns >> bit & 1).astype(bool)) for bit in range(bit_depth)],
        axis=1,
    )


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix into a bitmap."""
    padded = np.pad(flags, ((0, 0), (0, -flags.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def top_k_rows(
    slices: np.ndarray, weights: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` candidate rows as parallel arrays of query, row and score.

    Each row of ``weights`` is a query, and ``candidates`` holds one bitmap per query. A score is the
    weighted sum of a row's attributes. Ties are broken by the lower row index.
    """
    _, bit_depth, n_words = slices.shape
    max_abs_score = int(np.abs(weights).astype(object).sum(axis=1).max()) << (
        bit_depth - 1
    )
    n_bits = max(max_abs_score.bit_length() + 1, bit_depth)
    if n_bits > 64:
        raise OverflowError(
            "the vectors are too long for 64-bit scores; use a smaller scale"
        )
    table = _build_term_table(slices, n_bits)
    results = []
    batch_size = max(1, _WORDS_PER_BATCH // (n_bits * n_words))
    terms = _weights_to_terms(weights, n_bits)
    # Batch queries with similar term counts to minimize padding.
    order = np.argsort((terms > 0).sum(axis=1), kind="stable")
    for start in range(0, len(order), batch_size):
        batch = order[start : start + batch_size]
        sums = _sum_terms(table, terms[batch], n_bits)
        query_idx, row_idx = _select_top_k(sums, candidates[batch], k)
        results.append(
            (batch[query_idx], row_idx, _read_values(sums, query_idx, row_idx))
        )
    return tuple(map(np.concatenate, zip(*results)))


def _build_term_table(slices: np.ndarray, n_bits: int) -> np.ndarray:
    """Store each attribute and its negation as ``n_bits`` slices, each after ``n_bits`` zero slices.

    A window of ``n_bits`` slices then represents an attribute times a signed power of two.
    """
    n_attributes, bit_depth, n_words = slices.shape
    sign_extended = slices[:, np.minimum(np.arange(n_bits), bit_depth - 1)]
    table = np.zeros((n_attributes, 2, 2 * n_bits, n_words), np.uint64)
    table[:, :, n_bits:] = sign_extended[:, None]
    # Two's complement negation flips every bit above the lowest set bit.
    table[:, 1, n_bits + 1 :] ^= np.bitwise_or.accumulate(sign_extended[:, :-1], axis=1)
    return table.reshape(-1, n_words)


def _weights_to_terms(weights: np.ndarray, n_bits: int) -> np.ndarray:
    """Return each query's offsets into the term table, padded with the zero term at offset 0.

    Weights use non-adjacent form, which minimizes the number of signed powers of two: 7 = 8 - 1.
    """
    offsets = [np.zeros((len(weights), 0), np.int64)]
    remaining = weights
    base_offsets = np.arange(weights.shape[1]) * 4 * n_bits + n_bits
    while remaining.any():
        digit = (remaining & 1) * (2 - (remaining & 3))
        shift = len(offsets) - 1
        offsets.append(
            np.where(digit != 0, base_offsets + (digit < 0) * 2 * n_bits - shift, 0)
        )
        remaining = (remaining - digit) >> 1
    return np.sort(np.concatenate(offsets, axis=1), axis=1)[:, ::-1]


def _sum_terms(table: np.ndarray, terms: np.ndarray, n_bits: int) -> np.ndarray:
    """Sum each query's terms by carry-save addition into slices indexed by bit, query and word."""
    total, carry = np.zeros((2, n_bits, len(terms), table.shape[1]), np.uint64)
    bit_positions = np.arange(n_bits)[:, None]
    for offsets in terms.T[terms.any(axis=0)]:
        term = table.take(offsets + bit_positions, axis=0)
        half_sum = total ^ carry
        total &= carry
        np.bitwise_or(total[:-1], (half_sum & term)[:-1], out=carry[1:])
        np.bitwise_xor(half_sum, term, out=total)
    ripple_carry = np.zeros_like(total[0])
    for bit in range(n_bits):
        half_sum = total[bit] ^ carry[bit]
        total[bit], ripple_carry = (
            half_sum ^ ripple_carry,
            total[bit] & carry[bit] | half_sum & ripple_carry,
        )
    return total


def _select_top_k(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top ``k`` rows by scanning from the most significant slice, tracking tied rows.

    Rows still tied after the last slice have equal scores and fill the remaining slots in row order.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for higher in (~sums[-1], *sums[-2::-1]):
        tentative = selected | tied & higher
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, tentative)
        tied = tied & np.where(exceeds_k, higher, ~higher)
    selected_query, selected_row = _find_set_bits(selected)
    tied_query, tied_row = _find_set_bits(tied)
    remaining_slots = k - np.bincount(selected_query, minlength=len(selected))
    tie_rank = np.arange(len(tied_query)) - np.searchsorted(tied_query, tied_query)
    in_top_k = tie_rank < remaining_slots[tied_query]
    return np.append(selected_query, tied_query[in_top_k]), np.append(
        selected_row, tied_row[in_top_k]
    )


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and row index of every set bit, sorted by bitmap and then row."""
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    set_bits = np.flatnonzero(
        np.unpackbits(bitmaps[bitmap_idx, word_idx].view(np.uint8), bitorder="little")
    )
    return bitmap_idx[set_bits >> 6], word_idx[set_bits >> 6] * 64 + (set_bits & 63)


def _read_values(
    sums: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    digits = sums[:, query_idx, row_idx >> 6].view(np.int64) >> (row_idx & 63) & 1
    digits[-1] *= -1
    return (digits << np.arange(len(sums))[:, None]).sum(axis=0)
