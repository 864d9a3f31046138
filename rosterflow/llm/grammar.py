"""Re-Pair grammar compression (Larsson and Moffat, 1999) for id sequences. Each rule expands to a pair of symbols.

The original algorithm replaces one pair at a time, most frequent first. Here, each pass replaces every occurrence of a
frequent pair that is more frequent than the pairs it overlaps. Passes repeat on the shortened sequence.
"""

from typing import NamedTuple

import numpy as np

from rosterflow.llm.arrays import Ragged, mix64, counts_to_offsets, run_start_mask

# A rule costs three integers to store and saves one per occurrence.
MIN_PAIR_COUNT = 4
# Stop once a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.05


class Grammar(NamedTuple):
    """A grammar-compressed sequence in which symbols below ``terminals`` are literal ids.

    Symbol ``terminals + r`` expands to ``left[r]`` followed by ``right[r]``, for a total of ``lengths[r]`` ids.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def expand(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, end)``, using the rule lengths to skip symbols outside that range."""
        symbol_lengths = np.concatenate(
            [np.ones(self.terminals, np.int64), self.lengths]
        )
        ends = np.cumsum(symbol_lengths.take(self.symbols))
        total_length = int(ends[-1]) if len(ends) else 0
        ids = np.empty(
            max(0, min(total_length if end is None else end, total_length) - start),
            np.uint32,
        )
        symbols = self.symbols
        positions = ends - symbol_lengths.take(self.symbols) - start
        while len(symbols) and len(ids):
            if len(ids) < total_length:
                in_range = (positions < len(ids)) & (
                    positions + symbol_lengths.take(symbols) > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            # A nonterminal written here is overwritten by its first id in a later iteration.
            ids[np.maximum(positions, 0)] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.terminals)
            rules = symbols[nonterminal_indices] - self.terminals
            positions = positions[nonterminal_indices]
            left = self.left.take(rules)
            symbols = np.concatenate([left, self.right.take(rules)])
            positions = np.concatenate(
                [positions, positions + symbol_lengths.take(left)]
            )
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Compress a sequence of non-negative ids into a grammar."""
    symbols = ids.astype(np.uint32)
    num_terminals = int(ids.max(initial=0)) + 1
    rules = np.zeros((2, 0), np.uint32)
    symbol_lengths = np.ones(num_terminals, np.uint32)
    # Each pair and its position must fit in a single 64-bit sort key.
    while (
        len(symbols) >= 2 * MIN_PAIR_COUNT
        and len(symbol_lengths) ** 2 << len(symbols).bit_length() < 1 << 63
    ):
        positions, counts = _choose_pairs(symbols, len(symbol_lengths))
        first_positions = positions[counts_to_offsets(counts)[:-1]]
        new_rules = np.stack([symbols[first_positions], symbols[first_positions + 1]])
        symbols[positions] = np.repeat(
            np.arange(
                len(symbol_lengths), len(symbol_lengths) + len(counts), dtype=np.uint32
            ),
            counts,
        )
        symbols = np.delete(symbols, positions + 1)
        rules = np.hstack([rules, new_rules])
        symbol_lengths = np.concatenate(
            [symbol_lengths, symbol_lengths[new_rules].sum(0, np.uint32)]
        )
        if len(positions) < MIN_GAIN * len(symbols):
            break
    return Grammar(num_terminals, *rules, symbol_lengths[num_terminals:], symbols)


def _choose_pairs(symbols: np.ndarray, alphabet_size: int) -> Ragged:
    """Return the replacement positions for each pair that becomes a rule. Replacements never overlap."""
    frequent = _find_frequent_pairs(symbols, alphabet_size)
    rank = np.empty(len(frequent.counts), np.int32)
    rank[
        np.lexsort([mix64(np.arange(len(rank), dtype=np.uint64)), frequent.counts])
    ] = np.arange(1, len(rank) + 1)
    priority = np.zeros(len(symbols), np.int32)
    priority[frequent.values] = np.repeat(rank, frequent.counts)

    # Identical pairs overlap within a run of one symbol, so skip every second occurrence.
    repeats = np.flatnonzero((priority[1:] == priority[:-1]) & (priority[1:] > 0)) + 1
    run_start = np.maximum.accumulate(
        repeats * run_start_mask(repeats - np.arange(len(repeats)))
    )
    priority[repeats[(repeats - run_start) % 2 == 0]] = 0

    is_local_max = priority[:-1] > priority[1:]
    is_local_max[1:] &= priority[1:-1] > priority[:-2]
    selected = frequent.where(is_local_max.take(frequent.values))
    return _filter_by_min_count(selected)


def _find_frequent_pairs(symbols: np.ndarray, alphabet_size: int) -> Ragged:
    position_bits = len(symbols).bit_length()
    keys = np.multiply(symbols[:-1], alphabet_size, dtype=np.int64)
    keys += symbols[1:]
    keys <<= position_bits
    keys |= np.arange(len(keys), dtype=np.uint32)
    keys.sort()
    positions = keys & ((1 << position_bits) - 1)
    keys >>= position_bits
    return _filter_by_min_count(
        Ragged(
            positions, np.diff(np.flatnonzero(run_start_mask(keys)), append=len(keys))
        )
    )


def _filter_by_min_count(pairs: Ragged) -> Ragged:
    is_frequent = pairs.counts >= MIN_PAIR_COUNT
    return Ragged(
        pairs.values[np.repeat(is_frequent, pairs.counts)], pairs.counts[is_frequent]
    )


def pack_bits(values: np.ndarray) -> bytes:
    """Bit-pack uint32 values as an 8-byte count followed by one bit plane per bit of the maximum value."""
    bits = range(int(values.max(initial=0)).bit_length())
    return b"".join(
        [
            len(values).to_bytes(8, "little"),
            *(np.packbits(values & (1 << bit) != 0) for bit in bits),
        ]
    )


def unpack_bits(data: bytes) -> np.ndarray:
    """Decode the output of ``pack_bits``."""
    values = np.zeros(int.from_bytes(data[:8], "little"), np.uint32)
    planes = np.frombuffer(data, np.uint8, offset=8).reshape(
        -1, max(1, -(-len(values) // 8))
    )
    for plane in planes[::-1]:
        values <<= 1
        values |= np.unpackbits(plane, count=len(values))
    return values
