"""Sampled SentencePiece segmentations of texts, all different, and their decoding.

A text can be cut into pieces of a vocabulary in many ways, which form a lattice. Each way has a
probability from its pieces' weights. Adding Gumbel noise to the log-probabilities and taking the
``k`` highest sums draws ``k`` different ways without replacement. The sums needn't be formed for
all ways: an A-star search keeps a queue of branches of the lattice, each with the highest noisy
value below it, and follows the best branch down. The value of a branch is exact, so the search
opens no more branches than it returns.

The lattice is laid out once for each distinct word of a batch of texts.
"""

from __future__ import annotations

import heapq
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clickflow.llm import textblocks as T
from clickflow.llm.maptexts import map_texts

# Text whose lattices are held at once; they take about a hundred times as much memory.
BATCH = 1 << 17


class Pieces:
    """The vocabulary of a SentencePiece model as byte strings; a leading blank is a word start."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        self.raw = [b""] * size
        self.bytes = np.zeros(256, np.int64)
        # Pieces are ordered by how early they were merged, so a piece's rank tells its frequency.
        self.weight = -np.log(np.arange(size) + 10.0)
        whole = []
        for number in range(size):
            if model.is_byte(number):
                value = int(model.id_to_piece(number)[3:5], 16)
                self.bytes[value], self.raw[number] = number, bytes([value])
                self.weight[number] = -2 * np.log(size)
            elif not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)):
                self.raw[number] = model.id_to_piece(number).replace("▁", " ").encode()
                whole.append(number)
        self._grow(np.array(whole, np.int64))

    def _grow(self, numbers: np.ndarray) -> None:
        """Lays out the tree of all strings that open a piece, by which pieces are found byte by byte.

        Node 0 is the empty string. ``step`` has a row for each node that others follow (the first ``inner``
        ones), with the next node for each class of bytes, or 0. ``own`` is a node's piece, or -1, and
        ``depth`` how many pieces the node's string opens with, its own included.
        """
        lengths = np.array([len(self.raw[n]) for n in numbers], np.int64)
        data = np.frombuffer(b"".join(self.raw[n] for n in numbers), np.uint8)
        starts = np.cumsum(lengths) - lengths
        # Class 0 has the bytes of no piece. The last one is for the blank before a word, which ends the word before.
        used = np.unique(data)
        self.classes = np.zeros(256, np.int32)
        self.classes[used] = np.arange(1, len(used) + 1)
        self.opening, self.width = len(used) + 1, len(used) + 2
        node, keys, own, depth = np.zeros(len(numbers), np.int64), [], [np.array([-1])], [np.array([0])]
        size = 1
        for at in range(int(lengths.max(initial=0))):
            long = np.flatnonzero(lengths > at)
            found, place = np.unique(node[long] * self.width + self.classes[data[starts[long] + at]], return_inverse=True)
            node[long] = size + place
            whole = np.full(len(found), -1)
            whole[place[lengths[long] == at + 1]] = numbers[long[lengths[long] == at + 1]]
            keys.append(found)
            own.append(whole)
            depth.append(np.concatenate(depth)[found // self.width] + (whole >= 0))
            size += len(found)
        key = np.concatenate([np.zeros(0, np.int64), *keys])
        parents = np.unique(np.append(key // self.width, 0))
        self.inner = len(parents)
        order = np.concatenate([parents, np.setdiff1d(np.arange(size), parents)])
        new = np.empty(size, np.int64)
        new[order] = np.arange(size)
        step = np.zeros((self.inner, self.width), np.int32)
        step[new[key // self.width], key % self.width] = new[1:]
        step[0, self.opening] = step[0, self.classes[32]]
        self.step, self.own, self.depth = step.ravel(), np.concatenate(own)[order], np.concatenate(depth)[order]


@cache
def _pieces(model_path: str) -> Pieces:
    return Pieces(model_path)


def _uniform(seeds: np.ndarray) -> np.ndarray:
    return (T.mix(seeds) >> np.uint64(11)) * 2.0**-53


class _Lattice:
    """Edges of the lattices of many words, by the byte at which they start.

    ``chance`` is the probability of an edge once a way has come to its start. ``total`` is its
    running sum, from which edges are drawn.
    """

    def __init__(self, pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        length = ends - starts
        self.first = np.concatenate([[0], np.cumsum(length)])
        size = int(self.first[-1])
        text = data[np.arange(size) + np.repeat(starts - self.first[:-1], length)]
        classes = np.append(pieces.classes[text], np.int32(0))
        classes[self.first[:-1]] = pieces.opening
        # All pieces at each byte, the shorter ones first.
        found, place, node, width = [], np.arange(size), pieces.step[classes[:-1]], 1
        count = np.ones(size, np.int64)
        while len(place):
            some = np.flatnonzero(node)
            place, node = place[some], node[some]
            some = np.flatnonzero(pieces.own[node] >= 0)
            hit, which = place[some], node[some]
            found.append((hit, which, width))
            count[hit] = pieces.depth[which] + 1
            some = np.flatnonzero(node < pieces.inner)
            place = place[some]
            node = pieces.step[node[some] * np.int32(pieces.width) + classes[place + width]]
            width += 1
        # Long pieces come first at each byte, single bytes last: that is how likely they are.
        self.edges = np.concatenate([[0], np.cumsum(count)])
        last = self.edges[1:] - 1
        self.piece, self.to = np.empty(self.edges[-1], np.int64), np.empty(self.edges[-1], np.int64)
        self.piece[last], self.to[last] = pieces.bytes[text], np.arange(1, size + 1)
        for place, node, width in found:
            slot = last[place] - pieces.depth[node]
            self.piece[slot], self.to[slot] = pieces.own[node], place + width
        # Sums over all ways from a byte to the end of its word, from the ends backwards. The last sum stands for all ends.
        ahead, weight = np.zeros(size + 1), pieces.weight[self.piece]
        ends_here = np.zeros(size + 1, bool)
        ends_here[self.first] = True
        onward = np.where(ends_here[self.to], size, self.to)
        left = np.repeat(self.first[1:], length) - np.arange(size)
        most = int(left.max(initial=0))
        order = np.argsort(left.astype(np.uint16 if most < 65536 else np.int64), kind="stable")
        bounds = np.concatenate([[0], np.cumsum(np.bincount(left, minlength=most + 1)[1:])])
        heads = np.concatenate([[0], np.cumsum(count[order])])
        back = np.repeat(self.edges[order] - heads[:-1], count[order]) + np.arange(self.edges[-1])
        after, value = onward[back], weight[back]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if a < b:
                low, high = heads[a], heads[b]
                ahead[order[a:b]] = np.logaddexp.reduceat(value[low:high] + ahead[after[low:high]], heads[a:b] - low)
        self.log_chance = weight + ahead[onward] - np.repeat(ahead[:-1], count)
        self.total = np.concatenate([[0.0], np.cumsum(np.exp(self.log_chance))])

    def walk(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draws a way through each word: edges in order, and where each word's edges begin."""
        at, end, count, steps = self.first[words], self.first[words + 1], np.zeros(len(words), np.int64), []
        active = np.arange(len(words))
        while len(active):
            now = at[active]
            low, high = self.edges[now], self.edges[now + 1]
            drawn = self.total[low] + _uniform(seeds[active] + np.uint64(len(steps))) * (self.total[high] - self.total[low])
            edge, behind = low.copy(), np.arange(len(low))
            while len(behind):
                passed = (self.total[edge[behind] + 1] <= drawn[behind]) & (edge[behind] < high[behind] - 1)
                behind = behind[passed]
                edge[behind] += 1
            steps.append((active, edge))
            count[active] += 1
            at[active] = self.to[edge]
            active = active[at[active] < end[active]]
        begin = np.concatenate([[0], np.cumsum(count)])
        way = np.empty(begin[-1], np.int64)
        for step, (which, edge) in enumerate(steps):
            way[begin[which] + step] = edge
        return way, begin


def _noise(location: np.ndarray | float, bound: float, rng: np.random.Generator) -> np.ndarray:
    """Highest noisy value of branches with these log-probabilities, given that it is below ``bound``."""
    return location - np.log(np.exp(np.minimum(location - bound, 700)) - np.log(rng.random(np.shape(location))))


def _draw(log_chance: np.ndarray, rng: np.random.Generator) -> int:
    """Draws one of a few options by their log-probabilities, which needn't sum to 1."""
    total = np.cumsum(np.exp(log_chance))
    return int(np.searchsorted(total / total[-1], rng.random(), "right"))


def _search(lattice: _Lattice, ways: list[np.ndarray], begins: list[np.ndarray], rng: np.random.Generator):
    """The different ways through one text with the highest noisy values, as many as ``ways``.

    ``ways`` are independent draws through all words of the text; a branch that leaves an earlier
    way goes on along the next of them once both are at the same byte. Returns (edges,
    log-probability, value) and the next value.
    """
    queue: list[tuple] = []
    found: list[tuple[np.ndarray, float, float]] = []

    def add(way: np.ndarray, value: float, since: int) -> None:
        logs = lattice.log_chance[way]
        before = np.cumsum(logs) - logs
        found.append((way, float(logs.sum()), value))
        rest = -np.expm1(np.minimum(logs[since:], 0))
        open_ = np.flatnonzero(rest > 1e-12)
        values = _noise(before[since:][open_] + np.log(rest[open_]), value, rng)
        best = np.argpartition(-values, len(ways))[: len(ways)] if len(values) > len(ways) else range(len(values))
        for i in best:
            at = since + int(open_[i])
            heapq.heappush(queue, (-float(values[i]), len(found) - 1, at, (int(way[at]),)))

    add(ways[0], float(_noise(0.0, np.inf, rng)), 0)
    while queue and len(found) < len(ways):
        value, source, at, taken = heapq.heappop(queue)
        way = found[source][0]
        word = int(np.searchsorted(begins[source], at, "right")) - 1
        fresh = len(found)
        stops = lattice.to[ways[fresh][begins[fresh][word] : begins[fresh][word + 1]]]
        start = int(np.searchsorted(lattice.edges, taken[0], "right")) - 1
        options = np.array([e for e in range(lattice.edges[start], lattice.edges[start + 1]) if e not in taken])
        edge = int(options[_draw(lattice.log_chance[options], rng)])
        branch, place = [edge], int(lattice.to[edge])
        while stops[joined := int(np.searchsorted(stops, place))] != place:
            low, high = lattice.edges[place], lattice.edges[place + 1]
            branch.append(int(low) + _draw(lattice.log_chance[low:high], rng))
            place = int(lattice.to[branch[-1]])
        later = begins[fresh][word] + joined + 1
        head = len(branch) + at
        tail = begins[fresh][word + 1 :] - later + head
        begins[fresh] = np.concatenate([begins[source][: word + 1], tail])
        new = np.concatenate([way[:at], branch, ways[fresh][later:]]).astype(np.int64)
        before = float(lattice.log_chance[way[:at]].sum())
        left = np.exp(lattice.log_chance[options[options != edge]]).sum()
        add(new, -value, at + 1)
        if left > 1e-12:
            again = float(_noise(before + np.log(left), -value, rng))
            heapq.heappush(queue, (-again, source, at, (*taken, edge)))
    return found, -queue[0][0] if queue else -np.inf


def _log_inclusion(above: float) -> float:
    """Log-probability that noise lifts a way over the limit, which it exceeds by ``above``."""
    return above if above < -30 else float(np.log(-np.expm1(-np.exp(min(above, 700)))))


def _words(block: T.TextBlock) -> T.Words:
    """Words with the blanks before them; together they cover every byte."""
    data = block.data[: int(block.bounds[-1])]
    opens = data == 32
    opens[1:] &= data[:-1] != 32
    opens[block.bounds[:-1][np.diff(block.bounds) > 0]] = True
    starts = np.flatnonzero(opens)
    return T.Words(starts, np.append(starts, len(data))[1:], np.searchsorted(starts, block.bounds))


def _sample(pieces: Pieces, texts: pa.Array, seeds: np.ndarray, k: int) -> dict[str, pa.Array]:
    full = pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0)
    # As SentencePiece does, a text starts as if a blank stood before it.
    block = T.text_block(pc.if_else(full, pc.binary_join_element_wise(" ", texts, ""), ""))
    words = _words(block)
    hashes = T.hash_words(block.data, words.starts, words.ends)
    order = np.argsort(hashes)
    new = np.ones(len(order), bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    lattice = _Lattice(pieces, block.data, words.starts[order[new]], words.ends[order[new]])
    within = np.arange(len(number)) - words.first[words.rows()]
    own = T.mix(seeds[words.rows()] + within.astype(np.uint64) * np.uint64(2**32 + 15))
    drawn = [lattice.walk(number, T.mix(own + np.uint64(j))) for j in range(k)]
    ways, logs, chances = [], [], []
    for row, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        mine = [way[begin[a] : begin[b]] for way, begin in drawn]
        begins = [begin[a : b + 1] - begin[a] for _, begin in drawn]
        rng = np.random.Generator(np.random.PCG64(int(seeds[row])))
        found, limit = _search(lattice, mine, begins, rng)
        ways.append([lattice.piece[way] for way, _, _ in found])
        logs.append([log for _, log, _ in found])
        chances.append([_log_inclusion(log - limit) for _, log, _ in found])
    flat = [way for row in ways for way in row]
    inner = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum([len(x) for x in flat])]), pa.int32()),
        pa.array(np.concatenate(flat or [np.zeros(0)]), pa.int32()),
    )
    outer = pa.array(np.concatenate([[0], np.cumsum([len(row) for row in ways])]), pa.int32())
    return {
        "pieces": pa.ListArray.from_arrays(outer, inner),
        "log_probs": pa.array(logs, pa.list_(pa.float64())),
        "log_inclusion": pa.array(chances, pa.list_(pa.float64())),
    }


def _exact(decoded: pa.Array, texts: pa.Array) -> pa.Array:
    """Whether all decoded texts of each row equal its text; null counts as empty."""
    same = pc.equal(decoded.flatten(), pc.fill_null(texts, "").take(pc.list_parent_indices(decoded)))
    wrong = pc.list_parent_indices(decoded).filter(pc.invert(same)).to_numpy()
    return pa.array(np.bincount(wrong, minlength=len(texts)) == 0)


def _decoded(raw: pa.Array, ways: pa.Array) -> pa.Array:
    """The text of each array of piece numbers, or the texts of each array of such arrays."""
    sizes = pc.fill_null(pc.list_value_length(ways), 0).to_numpy(zero_copy_only=False)
    flat, offsets = ways.flatten(), pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    if pa.types.is_list(ways.type.value_type):
        texts = pa.ListArray.from_arrays(offsets, _decoded(raw, flat))
    else:
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, raw.take(flat)), b"")
        # The first byte is the blank that opens every text.
        texts = pc.binary_replace_slice(joined, 0, 1, b"").cast(pa.string())
    return pc.if_else(ways.is_valid(), texts, pa.scalar(None, texts.type))


def decode(docs: DataFrame, model_path: str, pieces_col: str, decoded_col: str = "decoded") -> DataFrame:
    """Adds the text that an array of piece numbers stands for; null stays null.

    A column with several such arrays in each row gives an array of their texts.
    """

    def start():
        raw = pa.array(_pieces(model_path).raw, pa.binary())
        return lambda rows: {decoded_col: _decoded(raw, rows.column(pieces_col))}

    several = isinstance(docs.schema[pieces_col].dataType.elementType, ArrayType)
    keyed = docs.withColumn(decoded_col, F.lit(""))
    return map_texts(keyed, decoded_col, start, f"`{decoded_col}` {'array<string>' if several else 'string'}")


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    k: int = 2,
    seed: int = 0,
    decoded_col: str | None = None,
    exact_col: str | None = None,
) -> DataFrame:
    """Adds up to ``k`` different segmentations of each whole text, drawn without replacement.

    New columns, which replace input columns of the same name: ``pieces``, arrays of piece numbers,
    the highest noisy value first; ``log_probs``, their log-probabilities; ``log_inclusion``,
    the logarithm of the probability that each is among the drawn, given the value at which the
    search stopped. Draws
    depend on ``seed``, the row's id and its text only. Every segmentation decodes to the exact
    text. A text with fewer ways returns them all; null and empty texts have one, without pieces.

    With ``decoded_col``, a column of that name has the texts that the pieces decode to, as ``decode``
    gives them, without sending all pieces to another Python stage. With ``exact_col``, a column of that name
    tells whether all of them equal the text; for that alone, no decoded text leaves the task.
    """
    added = "pieces array<array<int>>, log_probs array<double>, log_inclusion array<double>"
    if decoded_col is not None:
        added += f", `{decoded_col}` array<string>"
    if exact_col is not None:
        added += f", `{exact_col}` boolean"
    keyed = docs.withColumn("pieces", F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)))

    def start():
        pieces = _pieces(model_path)
        raw = pa.array(pieces.raw, pa.binary())

        def work(rows: pa.RecordBatch) -> dict[str, pa.Array]:
            texts = rows.column(text_col)
            made = _sample(pieces, texts, rows.column("pieces").to_numpy().view(np.uint64), k)
            decoded = _decoded(raw, made["pieces"]) if decoded_col is not None or exact_col is not None else None
            if decoded_col is not None:
                made[decoded_col] = decoded
            if exact_col is not None:
                made[exact_col] = _exact(decoded, texts)
            return made

        return work

    return map_texts(keyed, text_col, start, added, BATCH)
