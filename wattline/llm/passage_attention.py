"""Document quality by multiple-instance learning with gated attention.

A label belongs to a whole document, but what earns it often sits in a part of
the text.  Every text is cut into passages, each passage is encoded on its own,
and a gated attention learned together with the classifier decides how much
each passage weighs in the representation that is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.text_arrays import RUN_BYTES, Run, byte_ngrams, text_runs

PASSAGE_BYTES = 1024
#: The classifier is fitted on this many labelled documents at most, drawn by a hash of their id.
SAMPLE_DOCUMENTS = 4000
THRESHOLD = 0.3

#: Bytes by kind; pairs of neighbouring kinds describe how a passage is written, in any language.
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", "\t\v\f", ".,;:",
          "!?", "|", "#*$%&", "<>", "\"'()[]{}", "-_/\\", "@=+~^`")
KIND = np.full(256, 15, np.uint16)
for _number, _characters in enumerate(_KINDS):
    KIND[list(_characters.encode())] = _number
KIND[0x80:] = 14
_CELL_BITS = 10
FEATURES = 16 * 16 + 1


def slices(run: Run) -> Iterator[Run]:
    """The run as it is, or a text longer than a run in stretches of whole passages."""
    if len(run.bytes) <= RUN_BYTES:
        yield run
        return
    for start in range(0, len(run.bytes), RUN_BYTES):
        part = run.bytes[start:start + RUN_BYTES]
        yield Run(run.first, part, np.array([0, len(part)]))


def encode_passages(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the first passage of each text.

    The features are the shares of the pairs of byte kinds and the share of
    different n-grams, which is low where text repeats itself.  They depend on
    nothing outside the passage.  An empty text is one passage without features.
    """
    counts = np.maximum(1, -(-np.diff(run.bounds) // PASSAGE_BYTES))
    firsts = np.concatenate([[0], np.cumsum(counts)])
    within = np.arange(firsts[-1]) - np.repeat(firsts[:-1], counts)
    bounds = np.append(np.repeat(run.bounds[:-1], counts) + within * PASSAGE_BYTES, run.bounds[-1])
    passage = np.repeat(np.arange(firsts[-1]), np.diff(bounds))
    kinds = KIND[run.bytes]
    pairs = (passage[1:] << 8 | kinds[:-1] << 4 | kinds[1:])[passage[1:] == passage[:-1]]
    pairs = np.bincount(pairs, minlength=firsts[-1] << 8).reshape(-1, 256).astype(np.float32)
    cells, ends = byte_ngrams(Run(run.first, run.bytes, bounds), 4, _CELL_BITS)
    owner = np.repeat(np.arange(firsts[-1]), np.diff(ends))
    seen = np.bincount(owner << _CELL_BITS | cells, minlength=firsts[-1] << _CELL_BITS) > 0
    total = np.maximum(pairs.sum(1), 1)
    different = seen.reshape(-1, 1 << _CELL_BITS).sum(1) / total
    return np.column_stack([np.sqrt(pairs / total[:, None]), different]).astype(np.float32), firsts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageAttention:
    """Encoder, gated attention and classifier; ``fit`` learns all of them by gradient descent."""

    def __init__(self, width: int = 24, gates: int = 12, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.weights = {
            "encode": draw.normal(0, 0.3, (FEATURES, width)), "shift": np.zeros(width),
            "content": draw.normal(0, 0.3, (width, gates)), "gate": draw.normal(0, 0.3, (width, gates)),
            "attend": draw.normal(0, 0.3, gates), "classify": np.zeros(width), "bias": np.zeros(1),
        }

    def _attend(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        w = self.weights
        encoded = np.tanh(passages @ w["encode"] + w["shift"])
        content, gate = np.tanh(encoded @ w["content"]), _sigmoid(encoded @ w["gate"])
        return encoded, content, gate, (content * gate) @ w["attend"]

    def _forward(self, passages: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
        w, counts = self.weights, np.diff(firsts)
        encoded, content, gate, logits = self._attend(passages)
        shares = np.exp(logits - np.repeat(np.maximum.reduceat(logits, firsts[:-1]), counts))
        shares /= np.repeat(np.add.reduceat(shares, firsts[:-1]), counts)
        document = np.add.reduceat(encoded * shares[:, None], firsts[:-1])
        score = _sigmoid(document @ w["classify"] + w["bias"])
        return {"encoded": encoded, "content": content, "gate": gate, "shares": shares, "document": document, "score": score}

    def predict(self, passages: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return self._forward(passages, firsts)["score"]

    def predict_run(self, run: Run) -> np.ndarray:
        """Scores of the texts of a run; the attention is added up over slices, so a long text takes no more memory."""
        weights, weighted = 0.0, 0.0
        most = np.abs(self.weights["attend"]).sum()  # no logit is above
        for part in slices(run):
            passages, firsts = encode_passages(part)
            encoded, _, _, logits = self._attend(passages)
            shares = np.exp(logits - most)
            weights += np.add.reduceat(shares, firsts[:-1])
            weighted += np.add.reduceat(encoded * shares[:, None], firsts[:-1])
        return _sigmoid(weighted / weights[:, None] @ self.weights["classify"] + self.weights["bias"])

    def _gradients(self, passages: np.ndarray, firsts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f, counts = self.weights, self._forward(passages, firsts), np.diff(firsts)
        error = (f["score"] - labels) / len(labels)
        to_document = np.repeat(np.outer(error, w["classify"]), counts, axis=0)
        pull = (to_document * f["encoded"]).sum(1)
        to_logit = f["shares"] * (pull - np.repeat(np.add.reduceat(f["shares"] * pull, firsts[:-1]), counts))
        to_content = np.outer(to_logit, w["attend"]) * f["gate"] * (1 - f["content"] ** 2)
        to_gate = np.outer(to_logit, w["attend"]) * f["content"] * f["gate"] * (1 - f["gate"])
        to_encoded = to_document * f["shares"][:, None] + to_content @ w["content"].T + to_gate @ w["gate"].T
        to_encoded *= 1 - f["encoded"] ** 2
        return {"encode": passages.T @ to_encoded, "shift": to_encoded.sum(0), "content": f["encoded"].T @ to_content,
                "gate": f["encoded"].T @ to_gate, "attend": (f["content"] * f["gate"]).T @ to_logit,
                "classify": f["document"].T @ error, "bias": error.sum(keepdims=True)}

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 0.01) -> None:
        """``texts``: the passages of each labelled document."""
        draw, step = np.random.default_rng(11), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for _ in range(epochs):
            order = draw.permutation(len(texts))
            for part in np.array_split(order, max(1, len(order) // batch)):
                firsts = np.concatenate([[0], np.cumsum([len(texts[i]) for i in part])])
                step += 1
                for name, slope in self._gradients(np.concatenate([texts[i] for i in part]), firsts, labels[part]).items():
                    slope = slope + 1e-4 * self.weights[name]
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.001 * (slope ** 2 - square[name])
                    scaled = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)
                    self.weights[name] -= rate * scaled

    def score(self, text: Column) -> Column:
        """Probability of label 1 for a text column."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(np.concatenate([np.zeros(0), *map(self.predict_run, text_runs(texts))]))

        return quality(text)


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> PassageAttention:
    """Fit on the ``text`` of ``docs`` and the 0/1 ``quality`` of ``labels``, joined by ``doc_id``.

    At most ``sample`` labelled documents are used, drawn by a hash of their
    id; a document with several labels takes the greatest.  The driver holds
    their features, which are about as large as their texts.  Without any
    labelled document every text scores 0.5.
    """
    chosen = labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for run in text_runs(batch.column(2)):
                found = [[passages[a:b].tobytes() for a, b in zip(firsts, firsts[1:])] for passages, firsts in map(encode_passages, slices(run))]
                rows += map(b"".join, zip(*found))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())],
                                             ["doc_id", "quality", "passages"])

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", F.col("quality").cast("int"), "text")
    table = found.mapInArrow(encode, "doc_id long, quality int, passages binary").toPandas()
    table = table.sort_values(["doc_id", "passages"]).drop_duplicates("doc_id")
    model = PassageAttention()
    if len(table):
        texts = [np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in table["passages"]]
        model.fit(texts, table["quality"].to_numpy(np.float64))
    return model


def with_quality(docs: DataFrame, model: PassageAttention, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` (1 from ``threshold`` on, else 0).

    Only ``text`` is read; null and empty texts get the score of a passage
    without features.  Existing columns of these names are replaced.
    """
    return docs.withColumn("score", model.score(F.col("text"))).withColumn(
        "predicted", F.when(F.col("score") >= threshold, 1).otherwise(0))
