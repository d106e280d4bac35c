"""Merge Burrows-Wheeler transforms and find the strings that repeat in all of them together."""

from __future__ import annotations

import numpy as np

from .fm_index import sort_suffixes


def transform_shard(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transform of some strings, laid end to end with a separator after each.

    Suffixes are in order by their first ``width`` symbols. Returns for every one: its start, the two symbols before it as one number,
    and the place of the suffix that starts with these two.
    """
    text = np.concatenate([np.r_[np.frombuffer(s, np.uint8).astype(np.uint16) + 1, 0] for s in strings])
    order = sort_suffixes(text, width)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    before = text[order - 1].astype(np.uint32) + 257 * text[order - 2].astype(np.uint32)
    return order, before, place[order - 2]


def merge_shards(shards: list[tuple[np.ndarray, np.ndarray, np.ndarray]], width: int) -> list[np.ndarray]:
    """Number the classes of suffixes that agree in their first ``width`` symbols (an even number).

    Starts from an interleave of the shards that is right for no symbol. Each round carries
    every suffix to the one two symbols longer, dealt by these symbols in the order so far,
    and so makes the interleave right for two symbols more. Shards keep their own order and no
    suffix is compared again. Neighbours that come from one class by the same symbols share
    that prefix. A suffix that is alone in its class leaves, as all longer ones would be alone
    as well. Returns the class of each suffix by its start, for each shard; -1 is alone.
    """
    sizes = [len(order) for order, _, _ in shards]
    offsets = np.cumsum([0, *sizes])
    # Symbols are numbered anew, as 16 bits can be dealt in linear time.
    _, symbols = np.unique(np.concatenate([before for _, before, _ in shards]), return_inverse=True)
    symbols = symbols.astype(np.uint16 if symbols.max(initial=0) < 1 << 16 else np.uint32)
    back = np.concatenate([to + offset for (_, _, to), offset in zip(shards, offsets)])
    back = back.astype(np.int32)  # a group of shards stays far below 2 ** 31 bytes
    interleave, group = np.arange(offsets[-1], dtype=np.int32), np.zeros(offsets[-1], np.int32)
    differs = np.zeros(offsets[-1], bool)
    for turns_done in range(width // 2):
        dealt = symbols[interleave]
        turn = np.argsort(dealt, kind="stable")
        dealt, group = dealt[turn], group[turn]
        interleave = back[interleave[turn]]
        np.not_equal(dealt[1:], dealt[:-1], out=differs[1:])
        differs[1:] |= group[1:] != group[:-1]
        np.cumsum(differs, out=group)
        if turns_done % 4 == 3:
            shared = ~differs
            shared[0] = False
            shared[:-1] |= ~differs[1:]
            interleave, group = interleave[shared], group[shared]
            differs = np.zeros(len(group), bool)
            if not len(group):
                break
    by_place = np.full(offsets[-1], -1)
    by_place[interleave] = group
    classes = []
    for (order, _, _), offset in zip(shards, offsets):
        of_start = np.empty(len(order), np.int64)
        of_start[order] = by_place[offset:offset + len(order)]
        classes.append(of_start)
    return classes


def repeated_windows(strings: list[bytes], copies: list[int], width: int, shards: int = 4) -> list[list[tuple[int, int]]]:
    """For each string the runs (from, to) of starts whose ``width`` bytes occur twice or more.

    ``copies`` tells how often each string stands for an occurrence.
    """
    parts = [range(i, len(strings), shards) for i in range(min(shards, len(strings)))]
    classes = merge_shards([transform_shard([strings[i] for i in part], width) for part in parts], width)
    found = np.concatenate(classes)
    order = [i for part in parts for i in part]
    lengths = np.array([len(strings[i]) + 1 for i in order])
    rest = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(found)) - 1
    windows = rest >= width
    copied = np.repeat(np.array([copies[i] > 1 for i in order]), lengths)
    sizes = np.bincount(found[windows] + 1, minlength=len(found) + 1)
    repeated = windows & (copied | (found >= 0) & (sizes[found + 1] > 1))
    runs: list[list[tuple[int, int]]] = [[] for _ in strings]
    edges = np.flatnonzero(np.diff(np.r_[False, repeated, False].astype(np.int8))).reshape(-1, 2)
    begins = np.cumsum(lengths) - lengths
    for (low, high), at in zip(edges.tolist(), (np.searchsorted(begins, edges[:, 0], "right") - 1).tolist()):
        runs[order[at]].append((low - int(begins[at]), high - int(begins[at])))
    return runs
