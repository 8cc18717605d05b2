"""Word n-gram language model as a weighted backoff automaton.

The states are the contexts seen in training.  A word seen after a context has
an arc with its smoothed probability, which leads to the longest context seen
that the word completes.  Where a state has no arc for a word, its failure arc
leads to the context without its oldest word, at the cost of a backoff weight.
Texts are read from left to right; each carries its state and adds up the
logarithms on its way.

The automaton is never loaded as a whole: documents are read in blocks, each
block asks for the counts of the n-grams it holds, and the tasks that own those
n-grams answer with the totals of all blocks.  A block then builds the states
and arcs that its texts can meet.  N-grams travel as sorted arrays of 64-bit
hashes, added up within a block first, so a word that makes up a third of the
corpus is one entry a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.text_arrays import hashes, mix, text_runs, words

#: Highest n-gram length, and about how many documents or bytes of text ask for their counts together.
ORDER = 2
BLOCK_DOCUMENTS, BLOCK_BYTES = 3072, 3 << 23
#: Words of a text that are read one after the other; longer texts are cut.
SEGMENT = 1024
#: Share of the longer n-gram in a mixed probability once its context is frequent, and the context count at half of that.
LONGER_SHARE, HALF_COUNT = 0.5, 1.0

_END = np.uint64(0x5D1A9F3C77B24E61)
_START = np.uint64(0x0B8E6D2F91C3A547)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, A-Z in lower case, each text closed by an end token; and their bounds."""
    parts, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for run in text_runs(texts):
        run = run._replace(bytes=_LOWER[run.bytes])
        found = words(run)
        parts.append(np.insert(hashes(run.bytes, found), found.owner[1:], _END))
        counts.append(np.diff(found.owner) + 1)
    return np.concatenate(parts), np.cumsum(np.concatenate(counts))


def ngrams(values: np.ndarray, bounds: np.ndarray, order: int) -> list[np.ndarray]:
    """For each token the hash of the n-gram that ends there, for every length up to ``order``.

    Before a text stand as many start tokens as its first n-grams need.
    """
    found, place = [values], np.arange(len(values)) - np.repeat(bounds[:-1], np.diff(bounds))
    joined = values
    for back in range(1, order):
        earlier = np.where(place >= back, np.roll(values, back), _START)
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + earlier + np.uint64(back))
        found.append(joined)
    return found


def _block_keys(block: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The block's different n-grams in ascending order, which of them ends at each token, the tokens and their bounds."""
    values, bounds = tokens(block["text"].combine_chunks())
    keys, which = np.unique(np.concatenate(ngrams(values, bounds, order)), return_inverse=True)
    return keys, which.reshape(order, -1).astype(np.int32), values, bounds


def _pieces(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Cuts sorted keys where their owner changes."""
    owner = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1, [len(keys)]])
    for a, b in zip(starts, starts[1:]):
        if b > a:
            yield int(owner[a]), slice(a, b)


def _pack(counts: np.ndarray) -> bytes:
    """Counts of 64 bits, all lowest bytes first and all highest last: the latter are nearly all 0 and take no room compressed."""
    return counts.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _add_up(asked: pa.Table) -> pa.Table:
    """For each block's n-grams the totals of all blocks."""
    keys = np.frombuffer(b"".join(asked["keys"].to_pylist()), np.uint64)
    counts = np.frombuffer(b"".join(asked["counts"].to_pylist()), np.uint32)
    _, which = np.unique(keys, return_inverse=True)
    sums = np.bincount(which, weights=counts).astype(np.uint64)[which]
    ends = np.cumsum([len(x.as_py()) // 8 for x in asked["keys"]])
    found = [_pack(x) for x in np.split(sums, ends[:-1])]
    return pa.table([asked["block"], asked["part"], pa.array(found, pa.binary())], ["block", "part", "counts"])


def vocabulary(training: DataFrame, parts: int) -> tuple[int, int, int]:
    """Number of tokens, of different tokens and of documents in ``text``."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pending, size, total, documents = np.zeros(0, np.uint64), [], 0, 0, 0

        def rows(keys: np.ndarray) -> pa.RecordBatch:
            cut = list(_pieces(keys, parts))
            return pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in cut] + [-1], pa.int32()), pa.array([keys[s].tobytes() for _, s in cut] + [b""], pa.binary()),
                 pa.array([0] * len(cut) + [total], pa.int64()), pa.array([0] * len(cut) + [documents], pa.int64())],
                ["part", "keys", "tokens", "documents"])

        for batch in batches:
            for start in range(0, len(batch), 512):
                values, bounds = tokens(batch.column(0).slice(start, 512))
                total, documents, size = total + len(values), documents + len(bounds) - 1, size + len(values)
                pending.append(np.unique(values))
                if size > 1 << 22:
                    known, pending, size = np.unique(np.concatenate([known, *pending])), [], 0
                if len(known) > 1 << 22:
                    yield rows(known)
                    known, total, documents = np.zeros(0, np.uint64), 0, 0
        yield rows(np.unique(np.concatenate([known, *pending])))

    def merge(table: pa.Table) -> pa.Table:
        keys = np.unique(np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64))
        return pa.table({"n": [len(keys)], "tokens": [sum(table["tokens"].to_pylist())], "documents": [sum(table["documents"].to_pylist())]})

    found = training.select("text").mapInArrow(distinct, "part int, keys binary, tokens long, documents long")
    found = found.groupBy("part").applyInArrow(merge, "n long, tokens long, documents long")
    total = found.agg(F.sum("tokens"), F.sum("n"), F.sum("documents")).first()
    return total[0] or 0, total[1] or 0, total[2] or 0


class Automaton:
    """States, arcs and failure arcs for the texts of a block.

    A state is the place of its context among the block's n-grams.  After those
    come the contexts before the first word of a text, by length, and the root,
    which has no context and an arc for every word.
    """

    def __init__(self, which: np.ndarray, bounds: np.ndarray, counts: np.ndarray, texts: int, chance: np.ndarray):
        """``which``: the n-gram of each length that ends at each token; ``counts`` of these n-grams in
        training, ``texts``: training texts, ``chance``: of each token without context."""
        order, size = which.shape
        self.root = len(counts) + order - 1
        self.counts = np.concatenate([counts, np.full(order - 1, texts), [0]]).astype(np.float64)
        self.failure, self.backoff = np.full(self.root + 1, self.root), np.zeros(self.root + 1)
        self.words = which[0]
        self.contexts = [np.full(size, self.root, np.int32)]
        ends = self._ends(which[0], np.ones(len(counts), bool))
        known = np.where((counts[which[0][ends]] > 0) & (order > 1), which[0][ends], self.root)
        codes, weights, targets = [self._code(self.root, which[0][ends])], [chance[ends]], [known]
        for length in range(1, order):
            context = np.roll(which[length - 1], 1)
            context[bounds[:-1]] = len(counts) + length - 1
            seen = self.counts[context]
            share = LONGER_SHARE * seen / (seen + HALF_COUNT)
            chance = share * counts[which[length]] / np.maximum(seen, 1) + (1 - share) * chance
            self.failure[context], self.backoff[context] = self.contexts[-1], np.log10(1 - share)
            self.contexts.append(context)
            arcs = self._ends(which[length], counts > 0)
            codes.append(self._code(context[arcs], which[0][arcs]))
            weights.append(chance[arcs])
            targets.append(which[min(length + 1, order - 1) - 1][arcs])
        codes = np.concatenate(codes)
        order = np.argsort(codes)
        self.codes, self.weights, self.targets = codes[order], np.log10(np.concatenate(weights)[order]), np.concatenate(targets)[order]

    @staticmethod
    def _ends(which: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """One token at which each wanted n-gram ends."""
        places = np.full(len(wanted), -1, np.int32)
        places[which] = np.arange(len(which), dtype=np.int32)
        return places[(places >= 0) & wanted]

    def _code(self, state: np.ndarray | int, word: np.ndarray) -> np.ndarray:
        return (self.root + 1) * word.astype(np.int64) + state

    def start(self, tokens: np.ndarray) -> np.ndarray:
        """The state in which each token is read: the longest context before it that training has."""
        state = np.full(len(tokens), self.root)
        for context in self.contexts[1:]:
            state = np.where(self.counts[context[tokens]] > 0, context[tokens], state)
        return state

    def read(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states and the log10 probabilities of one word for each state."""
        score, state, left = np.zeros(len(state)), state.copy(), np.arange(len(state))
        arc = np.zeros(len(state), np.int64)
        while len(left):
            code = self._code(state[left], word[left])
            arc[left] = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            left = left[self.codes[arc[left]] != code]
            score[left] += self.backoff[state[left]]
            state[left] = self.failure[state[left]]
        return self.targets[arc], score + self.weights[arc]

    def score(self, bounds: np.ndarray) -> np.ndarray:
        """The log10 probability of each text.

        All texts step together.  A state depends on the last words only, so a
        long text is cut into segments, each from the state that the words
        before it lead to.
        """
        pieces = -(-np.diff(bounds) // SEGMENT)
        text = np.repeat(np.arange(len(pieces)), pieces)
        starts = bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * SEGMENT
        sizes = np.minimum(bounds[text + 1] - starts, SEGMENT)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes, text = starts[order], sizes[order], text[order]
        state, total = self.start(starts), np.zeros(len(starts))
        for step in range(sizes[0] if len(sizes) else 0):
            active = int(np.searchsorted(-sizes, -step, "left"))
            state, score = self.read(state[:active], self.words[starts[:active] + step])
            total[:active] += score
        return np.bincount(text, weights=total, minlength=len(pieces))


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Learn from the rows of ``docs`` whose ``training`` is true and score all of them.

    ``docs`` has ``doc_id``, ``text`` and ``training``.  Returned per row:
    ``doc_id``, ``n_tokens`` with the end token, ``n_known`` of them that occur in
    training text, ``train_tokens``, ``base_score`` (log10 probability by single
    tokens) and ``score`` (by n-grams up to ``order``).  A null text is an empty one, which
    has the end token; a null ``training`` is false.  Without training text every
    token has the same probability.  Repeated rows are scored each.
    """
    docs = docs.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"))
    size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-size[0] // BLOCK_DOCUMENTS), -(-size[1] // BLOCK_BYTES))
    parts = -(-blocks // 2)
    total, different, texts = vocabulary(docs.filter("training"), parts)
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int"))

    def ask(block: pa.Table) -> pa.Table:
        keys, which, _, bounds = _block_keys(block, order)
        learnt = np.repeat(block["training"].to_numpy(), np.diff(bounds))
        counts = np.bincount(which[:, learnt].ravel(), minlength=len(keys)).astype(np.uint32)
        cut = list(_pieces(keys, parts))
        number = block["block"][0].as_py()
        return pa.table([pa.array([number] * len(cut), pa.int32()), pa.array([p for p, _ in cut], pa.int32()),
                         pa.array([keys[s].tobytes() for _, s in cut], pa.binary()),
                         pa.array([counts[s].tobytes() for _, s in cut], pa.binary())], ["block", "part", "keys", "counts"])

    def traverse(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(block):
            return pa.table({name: pa.array([], kind) for name, kind in schema})
        _, which, _, bounds = _block_keys(block, order)
        counts = np.concatenate([_unpack(x) for x in answers.sort_by("part")["counts"].to_pylist()]).astype(np.float64)
        single = counts[which[0]]
        chance = (single + 0.5) / (total + 0.5 * (different + 1))
        known, base = (np.add.reduceat(x, bounds[:-1]) for x in (single > 0, np.log10(chance)))
        score = Automaton(which, bounds, counts, texts, chance).score(bounds)
        return pa.table([block["doc_id"], np.diff(bounds), known.astype(np.int64), np.full(len(block), total), base, score],
                        [name for name, _ in schema])

    schema = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()),
              ("base_score", pa.float64()), ("score", pa.float64())]
    asked = docs.groupBy("block").applyInArrow(ask, "block int, part int, keys binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(_add_up, "block int, part int, counts binary")
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        traverse, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
