"""Sample different segmentations of texts into the pieces of a SentencePiece model."""

from __future__ import annotations

import functools
import itertools
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
LATTICE_CHARACTERS = 200_000  # text that shares a lattice
KNOWN_CHARACTERS = 500_000  # different stretches of text whose edges are kept for the next lattice
SHARED_ENDING = 24  # characters of the longest endings that stretches share
SCALE = 2.0**300  # brings sums back that get too small
STEP = np.uint64(0x9E3779B97F4A7C15)  # between the states of a random sequence


class Vocabulary:
    """Pieces of a model with their weights, as a tree of characters that arrays can descend.

    A piece weighs 1 / (its rank in the vocabulary). A character without a piece is cut into
    its bytes, each weighing like the last piece.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        normal = [i for i in range(self.size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        pieces = [model.id_to_piece(i) for i in normal]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.byte_weight = 1.0 / len(pieces)
        self.kinds = np.zeros(sys.maxunicode + 1, np.int8)  # of characters: 0 is in no piece, 2 is a space
        self.kinds[list(map(ord, set("".join(pieces))))] = 1
        self.kinds[ord(SPACE)] = 2
        steps: dict[int, int] = {}
        self.piece, self.weight = [-1], [0.0]
        for rank, (i, piece) in enumerate(zip(normal, pieces), 1):
            node = 0
            for c in piece:
                node = steps.setdefault((node << 21) + ord(c), len(self.piece))
                if node == len(self.piece):
                    self.piece.append(-1)
                    self.weight.append(0.0)
            self.piece[node], self.weight[node] = i, 1.0 / (rank + 1)
        self.piece, self.weight = np.array(self.piece), np.array(self.weight)
        self.known = Stretches()
        bits = (4 * len(steps)).bit_length()
        self.shift = np.uint64(64 - bits)
        self.keys, self.next = np.full((1 << bits) + len(steps), -1), np.zeros((1 << bits) + len(steps), np.int64)
        for key, slot in zip(steps, self.slots(np.array(list(steps))).tolist()):
            while self.keys[slot] != -1:
                slot += 1
            self.keys[slot], self.next[slot] = key, steps[key]

    def cut(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Cut ``texts`` where no piece can reach over: before a word, and around a character that is in no piece.

        Returns the different stretches in the order of the texts, which of them each stretch
        of the texts is, and how many stretches each text has.
        """
        texts = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        ends = np.cumsum([0, *map(len, texts)])
        joined = "".join(texts)
        codes = characters(joined)
        kind = self.kinds[codes]
        begins = np.ones(len(kind) + 1, bool)
        begins[1:-1] = (kind[1:] > kind[:-1]) | (kind[1:] == 0)
        begins[ends] = True
        bounds = np.flatnonzero(begins)
        buffers = [None, pa.py_buffer(bounds * codes.itemsize), pa.py_buffer(codes)]
        which = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).dictionary_encode().indices.to_numpy()
        new = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1))  # numbers go up in the order of the texts
        different = [joined[i:j] for i, j in zip(bounds[new].tolist(), bounds[new + 1].tolist())]
        return different, which, np.diff(np.searchsorted(bounds, ends))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def descend(self, nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The node below each of ``nodes`` for its character, or 0 if there is none."""
        keys = (nodes << 21) + characters
        slots = self.slots(keys)
        here = self.keys[slots]
        hit = here == keys
        found = np.where(hit, self.next[slots], 0)
        left = np.flatnonzero(~hit & (here != -1))
        while len(left):
            slots[left] += 1
            here = self.keys[slots[left]]
            hit = here == keys[left]
            found[left[hit]] = self.next[slots[left[hit]]]
            left = left[~hit & (here != -1)]
        return found

    def spell(self, pieces: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``pieces`` with the bytes of characters that have no piece, and where ``ends`` moved."""
        at = np.flatnonzero(pieces >= self.size)
        codes, which = np.unique(pieces[at] - self.size, return_inverse=True)
        spelled = [encoded(c) for c in codes.tolist()]
        widths = np.array([len(c) for c in spelled], np.int64)[which]
        table = np.array([[*c.ljust(4, b"\0")] for c in spelled], np.int64).reshape(-1, 4)
        repeats = np.ones(len(pieces), np.int64)
        repeats[at] = widths
        places = np.concatenate([[0], np.cumsum(repeats)])
        out = np.repeat(pieces, repeats)
        for i in range(4):
            longer = widths > i
            out[places[at[longer]] + i] = self.byte_ids[table[which[longer], i]]
        return out, places[ends]


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def encoded(code: int) -> bytes:
    return chr(code).encode("utf-8", "surrogatepass")


def append(array: np.ndarray, size: int, values: np.ndarray) -> np.ndarray:
    """``array`` with ``values`` after its first ``size`` items, and room for as many again if it was full."""
    end = size + len(values)
    if end > len(array):
        array = np.concatenate([array[:size], np.zeros(max(end, 2 * len(array)) - size, array.dtype)])
    array[size:end] = values
    return array


class Stretches:
    """All ways to cut some stretches of text into pieces, with their probabilities.

    ``places`` has the first node of each stretch. A node stands for a character and all that
    follow it in its stretch, so stretches that are added together share those of equal endings.
    Edges are arrays: ``first`` is the first edge of each node, and ``reach`` the probability of
    its edges up to this one, so a random number picks the first edge that reaches it. The arrays
    have room behind the ``nodes`` and ``edges`` in use, so new stretches do not copy the old ones.
    """

    def __init__(self):
        self.places: dict[str, int] = {}
        self.characters = self.nodes = self.edges = 0
        self.first = np.zeros(1, np.int64)
        self.reach, self.chance, self.piece, self.target, self.start = [np.empty(0, t) for t in (float, float, np.int32, np.int64, np.int64)]

    def add(self, vocabulary: Vocabulary, stretches: list[str]) -> np.ndarray:
        """Add ``stretches``, none of which is here yet. Returns their first nodes."""
        nodes, edges = self.nodes, self.edges
        lengths = np.fromiter(map(len, stretches), np.int64, len(stretches))
        text, after, bounds, starts = share_endings(characters("".join(stretches)).astype(np.int64), lengths)
        starts += nodes
        self.places.update(zip(stretches, starts.tolist()))
        first, reach, chance, piece, target, start = build_edges(vocabulary, text, after, bounds)
        self.first = append(self.first, nodes, first + edges)
        self.reach, self.chance = append(self.reach, edges, reach), append(self.chance, edges, chance)
        self.piece = append(self.piece, edges, piece)
        self.target = append(self.target, edges, np.where(target >= 0, target + nodes, -1))
        self.start = append(self.start, edges, start + nodes)
        self.characters += int(lengths.sum())
        self.nodes, self.edges = nodes + len(text), edges + len(start)
        return starts


class Lattice:
    """All ways to cut some texts into pieces.

    The probability of a segmentation is proportional to the product of its pieces' weights.
    Texts are rows of independent stretches, and equal stretches share their nodes: stretch i
    belongs to text ``owner[i]``, whose stretches start at ``begin``, and starts at node
    ``starts[i]``. The vocabulary keeps the edges of stretches, as most texts use the same words.
    """

    def __init__(self, vocabulary: Vocabulary, texts: list[str]):
        stretches, which, lengths = vocabulary.cut(texts)
        if vocabulary.known.characters >= KNOWN_CHARACTERS:
            vocabulary.known = Stretches()
        known = vocabulary.known
        starts = np.fromiter(map(known.places.get, stretches, itertools.repeat(-1)), np.int64, len(stretches))
        # In the order of the texts, so that walks along a text find its edges near each other.
        new = np.flatnonzero(starts < 0)
        if len(new):
            starts[new] = known.add(vocabulary, [stretches[i] for i in new.tolist()])
        self.begin = np.cumsum(lengths) - lengths
        self.owner = np.repeat(np.arange(len(texts)), lengths)
        self.starts = starts[which]
        self.first, self.reach, self.chance = known.first, known.reach, known.chance
        self.piece, self.target, self.start = known.piece, known.target, known.start


def share_endings(text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Nodes for the stretches that stand one after another in ``text``; equal endings have the same nodes.

    Returns the character of each node, the node after it (-1 is the end), where the nodes
    with 1, 2, ... characters to the end begin, after the number of nodes, and the first node
    of each stretch. Nodes with more characters to the end come first.
    """
    ends, starts = np.cumsum(lengths), np.zeros(len(lengths), np.int64)
    on, node, levels = np.arange(len(lengths)), np.zeros(len(lengths), np.int64), []
    while len(on):
        keys = (node << 21) + text[ends[on] - len(levels) - 1]
        if len(levels) < SHARED_ENDING:
            coded = pa.array(keys).dictionary_encode()
            keys, node = coded.dictionary.to_numpy(), coded.indices.to_numpy().astype(np.int64)
        else:
            node = np.arange(len(keys))
        levels.append(keys)
        more = lengths[on] > len(levels)
        starts[on[~more]] = node[~more]
        on, node = on[more], node[more]
    sizes = np.array([len(keys) for keys in levels])
    bounds = sizes.sum() - np.cumsum([0, *sizes])
    keys = np.concatenate(levels[::-1])
    after = (keys >> 21) + np.repeat(np.append(-1, bounds[1:-1])[::-1], sizes[::-1])
    return keys & ((1 << 21) - 1), after, bounds, starts + bounds[lengths]


def build_edges(vocabulary: Vocabulary, text: np.ndarray, after: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Edges between the nodes that ``share_endings`` describes.

    Returns the first edge of each node, and for each edge ``reach``, ``chance``, piece,
    target (-1 is the end) and start.
    """
    size = len(text)
    found = []
    at = to = np.arange(size)
    node = np.zeros(size, np.int64)
    while len(at):
        node = vocabulary.descend(node, text[to])
        on = np.flatnonzero(node)
        at, node, to = at[on], node[on], after[to[on]]
        piece = vocabulary.piece[node]
        whole = np.flatnonzero(piece >= 0)
        found.append((at[whole], piece[whole], vocabulary.weight[node[whole]], to[whole]))
        on = np.flatnonzero(to >= 0)
        at, node, to = at[on], node[on], to[on]
    single = np.zeros(size, bool)
    single[found[0][0]] = True
    spelled = np.flatnonzero(~single)  # characters without a piece, by their bytes
    codes = [encoded(c) for c in text[spelled].tolist()]
    pieces = [vocabulary.byte_ids[c[0]] if len(c) == 1 else vocabulary.size + ord(c.decode("utf-8", "surrogatepass")) for c in codes]
    weights = [vocabulary.byte_weight ** len(c) for c in codes]
    groups = [(spelled, np.array(pieces, np.int64), np.array(weights), after[spelled]), *found]

    # Edges of a node stand together, shorter pieces first.
    counts = np.zeros(size, np.int64)
    for at, *_ in groups:
        counts[at] += 1
    first = np.concatenate([[0], np.cumsum(counts)])
    free = first[:-1].copy()
    piece, chance, target = np.empty(first[-1], np.int32), np.empty(first[-1]), np.empty(first[-1], np.int64)
    for at, ids, weights, to in groups:
        edge = free[at]
        piece[edge], chance[edge], target[edge] = ids, weights, to
        free[at] = edge + 1

    # ``ahead`` is the sum over all segmentations from a node to the end, times SCALE ** scaled.
    ahead, scaled, any_scaled = np.ones(size + 1), np.zeros(size + 1, np.int64), False
    for high, low in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        begins = first[low:high] - first[low]
        edges = slice(first[low], first[high])
        ways = chance[edges]
        ways *= ahead[target[edges]]
        if any_scaled:
            steps = scaled[target[edges]]
            scaled[low:high] = np.minimum.reduceat(steps, begins)
            ways *= SCALE ** (np.repeat(scaled[low:high], counts[low:high]) - steps)
        total = np.add.reduceat(ways, begins)
        ways /= np.repeat(total, counts[low:high])
        small = total < 1e-100
        if small.any():
            any_scaled = True
            total[small] *= SCALE
            scaled[low:high] += small
        ahead[low:high] = total

    sums = np.cumsum(chance)
    reach = sums - np.repeat(np.concatenate([[0.0], sums])[first[:-1]], counts)
    reach[first[1:] - 1] = 2.0  # out of reach of rounding
    return first, reach, chance, piece, target, np.repeat(np.arange(size), counts)


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers, scrambled so that near ones become unlike."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def uniform(states: np.ndarray) -> np.ndarray:
    """A random number between 0 and 1, both excluded, for each state."""
    return ((mixed(states) >> np.uint64(12)) + 0.5) * 2.0**-52


def states(seeds: np.ndarray, places: np.ndarray, draw: int) -> np.ndarray:
    """Random states that depend on a text's seed, a place in the text and the draw alone."""
    return mixed(mixed(seeds + np.uint64(draw)) + places.astype(np.uint64) * STEP)


def walk(lattice: Lattice, nodes: np.ndarray, stretch: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Draw a path from every node to its stretch's end: edges, each with its stretch."""
    edges, stretches = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(nodes):
        state = state + STEP
        edge, drawn = lattice.first[nodes], uniform(state)
        short = np.flatnonzero(lattice.reach[edge] <= drawn)
        while len(short):
            edge[short] += 1
            short = short[lattice.reach[edge[short]] <= drawn[short]]
        edges.append(edge)
        stretches.append(stretch)
        nodes = lattice.target[edge]
        on = nodes >= 0
        nodes, stretch, state = nodes[on], stretch[on], state[on]
    return np.concatenate(edges), np.concatenate(stretches)


class Drawn:
    """One segmentation of each of ``texts``, and the best perturbed score of each way to leave it.

    The pieces of text t are ``edges[ends[t]:ends[t + 1]]``. ``bounds[i]`` belongs to all
    segmentations that agree before piece i and go on with another one there. At ``first[t]``,
    where this one left an earlier one, the edges in ``used[t]`` (filled up with -1) are out.
    """

    def __init__(self, lattice: Lattice, texts, edges, stretches, score, first, used, state):
        self.texts, self.edges, self.stretches, self.score, self.first, self.used = texts, edges, stretches, score, first, used
        self.owner = lattice.owner[stretches]
        self.ends = np.searchsorted(self.owner, np.arange(len(score) + 1))
        chance, node = lattice.chance[edges], lattice.start[edges]
        before = np.concatenate([[0.0], np.cumsum(np.log(chance))])
        self.log = before[self.ends[1:]] - before[self.ends[:-1]]
        ways = lattice.first[node + 1] - lattice.first[node]
        left = np.where(ways > 1, np.maximum(1.0 - chance, 1e-300), 0.0)
        parted = np.flatnonzero(np.diff(self.ends))
        at, out = first[parted], used[parted]
        rest = 1.0 - np.where(out >= 0, lattice.chance[out], 0.0).sum(1)
        left[at] = np.where((out >= 0).sum(1) < ways[at], np.maximum(rest, 1e-300), 0.0)
        place = np.arange(len(edges)) - self.ends[self.owner]
        with np.errstate(divide="ignore"):
            mass = before[:-1] - before[self.ends[self.owner]] + np.log(left)
            # A Gumbel variable at ``mass``, given that it is below the best score of this part.
            drawn = uniform(states(state[self.owner], place, 0))
            self.bounds = mass - np.log(np.exp(mass - score[self.owner]) - np.log(drawn))
        self.bounds[np.arange(len(edges)) < first[self.owner]] = -np.inf
        self.find_best()

    def find_best(self) -> None:
        """Find the highest bound of every text (``peak``) and its piece (``best``)."""
        some = np.flatnonzero(np.diff(self.ends))
        self.peak, self.best = np.full(len(self.score), -np.inf), np.zeros(len(self.score), np.int64)
        if len(some):
            self.peak[some] = np.maximum.reduceat(self.bounds, self.ends[some])
            at = np.flatnonzero(self.bounds == self.peak[self.owner])
            self.best[self.owner[at]] = at


def branch(lattice: Lattice, drawn: list[Drawn], source: np.ndarray, score: np.ndarray, seeds: np.ndarray) -> Drawn:
    """Open the best part of every text, which ``drawn[source]`` holds, and draw its best segmentation."""
    draw, count = len(drawn), len(score)
    kept, parts = [], []
    for i, d in enumerate(drawn):
        texts = np.flatnonzero((source == i) & (score > -np.inf))
        at = d.best[texts]
        limit = np.zeros(count, np.int64)
        limit[texts] = at
        before = np.arange(len(d.edges)) < limit[d.owner]
        kept.append((d.edges[before], d.stretches[before]))
        alone = np.full_like(d.used[texts], -1)
        alone[:, 0] = d.edges[at]
        used = np.where((at == d.first[texts])[:, None], d.used[texts], alone)
        parts.append((texts, d.edges[at], d.stretches[at], used))
        d.bounds[at] = -np.inf
        d.find_best()
    texts, edge, stretch, out = map(np.concatenate, zip(*parts))
    node = lattice.start[edge]
    most = int((lattice.first[node + 1] - lattice.first[node]).max())
    ways = lattice.first[node][:, None] + np.arange(most)
    free = (ways < lattice.first[node + 1][:, None]) & ~(ways[:, :, None] == out[:, None, :]).any(2)
    reach = np.cumsum(np.where(free, lattice.chance[np.minimum(ways, len(lattice.chance) - 1)], 0.0), 1)
    state = states(seeds, np.zeros(count), 2 * draw)
    row = np.arange(len(texts))
    edge = ways[row, (free & (reach >= uniform(state[texts])[:, None] * reach[:, -1:])).argmax(1)]
    out[row, (out >= 0).sum(1)] = edge
    last = np.full(count, len(lattice.starts))
    last[texts] = stretch
    later = np.flatnonzero(np.arange(len(lattice.starts)) > last[lattice.owner])
    target = lattice.target[edge]
    begun = target >= 0  # the rest of the stretch in which the part lies
    nodes, stretches = np.concatenate([target[begun], lattice.starts[later]]), np.concatenate([stretch[begun], later])
    rest = walk(lattice, nodes, stretches, walk_states(lattice, stretches, seeds, draw))
    edges, stretches = map(np.concatenate, zip(*kept, (edge, stretch), rest))
    order = np.argsort(stretches, kind="stable")
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    first, used = np.zeros(count, np.int64), np.full((count, out.shape[1]), -1)
    first[texts], used[texts] = places[sum(len(e) for e, _ in kept) + row], out
    return Drawn(lattice, np.sort(texts), edges[order], stretches[order], score, first, used, state)


def walk_states(lattice: Lattice, stretches: np.ndarray, seeds: np.ndarray, draw: int) -> np.ndarray:
    text = lattice.owner[stretches]
    return states(seeds[text], stretches - lattice.begin[text], 2 * draw + 1)


def sample_segmentations(lattice: Lattice, seeds: np.ndarray, count: int) -> list[tuple[Drawn, np.ndarray]]:
    """Draw up to ``count`` different segmentations of every text of the lattice, without replacement.

    Gives (segmentations, log inclusion probabilities) for the best perturbed score of every
    text, then for the second best and so on. An A* search over the tree of beginnings opens
    the part with the highest best perturbed score, which finds the top scores without trying
    the rest. All texts take their steps together, but the random numbers of a text depend on
    its seed alone. A text with fewer segmentations gives all of them.
    """
    every = np.arange(len(lattice.starts))
    edges, stretches = walk(lattice, lattice.starts, every, walk_states(lattice, every, seeds, 0))
    order = np.argsort(stretches, kind="stable")
    edges, stretches = edges[order], stretches[order]
    state = states(seeds, np.zeros(len(seeds)), 0)
    first = np.searchsorted(lattice.owner[stretches], np.arange(len(seeds)))
    used = np.full((len(seeds), count + 1), -1)
    if len(edges):
        used[:, 0] = edges[np.minimum(first, len(edges) - 1)]
    drawn = [Drawn(lattice, np.arange(len(seeds)), edges, stretches, -np.log(-np.log(uniform(state))), first, used, state)]
    while True:
        peaks = np.stack([d.peak for d in drawn])
        bound = peaks.max(0)
        if len(drawn) == count or not (bound > -np.inf).any():
            break
        drawn.append(branch(lattice, drawn, peaks.argmax(0), bound, seeds))
    return [(d, log_inclusion(d.log - bound)) for d in drawn]


def log_inclusion(gap: np.ndarray) -> np.ndarray:
    """log(1 - exp(-exp(gap))): the chance to beat the best score that was left out."""
    with np.errstate(divide="ignore"):
        return np.where(gap < -30, gap, np.log(-np.expm1(-np.exp(np.minimum(gap, 700.0)))))


@functools.lru_cache(maxsize=1)
def load_vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


def by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts reach LATTICE_CHARACTERS; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(batch["text"]):
        length = len(text.as_py() or "")
        if i > start and size + length > LATTICE_CHARACTERS:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length
    yield batch.slice(start)


def sample_pieces(docs: DataFrame, model_file: str, count: int = 2, with_print: bool = False) -> DataFrame:
    """Different segmentations of every text: up to ``count`` rows for each document.

    Returns ``doc_id``, ``sample`` (from 1), ``pieces`` (ids that decode to the text),
    ``log_prob``, ``score`` (perturbed log probability) and ``log_inclusion`` (of the
    probability to be among the samples). The random numbers depend on ``doc_id`` alone, so a
    repeated task draws the same. A NULL or empty text has one segmentation, without pieces.
    ``model_file`` must be on every executor. ``with_print`` adds ``print``, the hash of the text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "sample", "pieces", "log_prob", "score", "log_inclusion", *["print"] * with_print]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model_file)
        for batch in batches:
            for part in by_size(batch):
                lattice = Lattice(vocabulary, [t.as_py() or "" for t in part["text"]])
                seeds = part["seed"].to_numpy(zero_copy_only=False).astype(np.uint64)
                for n, (drawn, inclusion) in enumerate(sample_segmentations(lattice, seeds, count), 1):
                    texts = drawn.texts
                    ids, ends = vocabulary.spell(lattice.piece[drawn.edges], np.append(drawn.ends[texts], drawn.ends[-1]))
                    pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                    numbers = [pa.array(v[texts]) for v in (drawn.log, drawn.score, inclusion)]
                    samples = pa.array(np.full(len(texts), n, np.int32))
                    prints = [part["print"].take(pa.array(texts))] if with_print else []
                    yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(texts)), samples, pieces, *numbers, *prints], names)

    seeded = docs.select("doc_id", "text", F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 63) - 1)).alias("seed"), *[text_print("text")] * with_print)
    return seeded.mapInArrow(
        run, f"doc_id {kind}, sample int, pieces array<int>, log_prob double, score double, log_inclusion double" + ", print long" * with_print
    )


def text_print(column: str) -> Column:
    """Hash of a text; NULL is an empty one."""
    return F.xxhash64(F.coalesce(F.col(column), F.lit(""))).alias("print")


@functools.lru_cache(maxsize=1)
def load_spellings(model_file: str) -> pa.Array:
    """The bytes that each piece stands for, by its id."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)

    def spelling(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:-1], 16)])
        if model.is_control(i):
            return b""
        return model.decode([i]).encode() if model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ").encode()

    return pa.array(map(spelling, range(model.get_piece_size())), pa.large_binary())


def decode_lists(spellings: pa.Array, pieces: pa.ListArray) -> pa.Array:
    """The text of each list of piece ids, without the space that starts every segmentation."""
    spelled = spellings.take(pieces.values)
    _, offsets, data = spelled.buffers()
    ends = np.frombuffer(offsets, np.int64)[spelled.offset:] if len(spelled) else np.zeros(1, np.int64)
    ends = ends[pieces.offsets.to_numpy()]
    data = np.frombuffer(data or b"", np.uint8)
    starts = np.flatnonzero(np.diff(ends))
    leads = starts[data[ends[starts]] == ord(" ")]
    data = np.delete(data, ends[leads])
    dropped = np.zeros(len(ends), np.int64)
    dropped[leads + 1] = 1
    ends = ends - np.cumsum(dropped)
    texts = pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data.tobytes())])
    try:
        return texts.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:  # ids that were not made from a text can spell broken characters
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def decode_pieces(rows: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that the piece ids in ``pieces`` stand for. NULL has an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spellings = load_spellings(model_file)
        for batch in batches:
            texts = decode_lists(spellings, batch["pieces"])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("decoded", StringType())]))


def segment_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Sampled segmentations of all documents, and whether each decodes to its text (``round_trip``).

    The model is looked for in the folder that TOKENIZER_DIR names unless it is given.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    samples = decode_pieces(sample_pieces(read_table(spark, tables_dir, "documents"), model_file, with_print=True), model_file)
    same = text_print("decoded") == F.col("print")
    return samples.select("*", F.size("pieces").alias("n_pieces"), same.alias("round_trip")).drop("print", "decoded")
