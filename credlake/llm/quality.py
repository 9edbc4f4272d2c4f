"""Score the quality of documents with a linear-chain conditional random field over their lines.

Each line is good or bad. What speaks for either are the line's characters and words, those of its neighbours, and the
labels of its neighbours. The forward-backward algorithm gives each line's probability of being good, and
their mean, weighted by length, is the document's score. The field is learned from a bounded sample of documents
with a label, whose lines all bear it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credlake.workers import travel_by_value

#: Learning uses about this many documents. One of more than so many characters or lines gives blocks of neighbouring lines,
#: spread from its start to its end.
SAMPLE_DOCS = 4_000
SAMPLE_CHARS = 20_000
SAMPLE_LINES = 512
SAMPLE_BLOCKS = 16
BLOCK_LINES = 8
#: Lines whose features are held at a time; a multiple of ``BLOCK_LINES``.
PIECE_LINES = 4_096
ROUNDS = 200
#: Characters whose shares describe a line. Others are lower-case and unnamed letters.
GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", ".,;:'\"-", "!?", "#$%&*@^~+=", "|\\/_", "()[]{}<>`")


def group_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for number, chars in enumerate(GROUPS, 1):
        table[list(chars.encode())] = number
    return table


def line_pieces(data: bytes) -> Iterator[list[bytes]]:
    """The lines of a text, up to ``PIECE_LINES`` at a time."""
    start, lines = 0, []
    while start <= len(data):
        end = data.find(b"\n", start)
        end = len(data) if end < 0 else end
        lines.append(data[start:end])
        start = end + 1
        if len(lines) == PIECE_LINES:
            yield lines
            lines = []
    if lines:
        yield lines


def own_features(lines: list[bytes], table: np.ndarray, seen: set[int]) -> np.ndarray:
    """Features of lines by themselves. ``seen`` has the hashes of the text's lines before them, and takes theirs."""
    rows = np.zeros((len(lines), 2 * len(GROUPS) + 4))
    for i, line in enumerate(lines):
        if not line:
            continue
        shares = np.bincount(table[np.frombuffer(line, np.uint8)], minlength=len(GROUPS) + 1)[1:] / len(line)
        words = line.split()
        n = max(len(words), 1)
        rows[i, : len(GROUPS)] = shares
        rows[i, len(GROUPS) : 2 * len(GROUPS)] = np.sqrt(shares)
        rows[i, -4:] = (1 - len(set(words)) / n) * min(n / 20, 1), min(len(line) / n / 10, 3), np.log1p(n) / 5, hash(line) in seen
        seen.add(hash(line))
    return rows


def line_features(text: str, table: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of the lines of a text, with those of their neighbours, and line lengths, piece by piece."""
    seen: set[int] = set()
    none = np.zeros((1, 2 * len(GROUPS) + 4))
    before, held = none, None

    def joined(rows: np.ndarray, after: np.ndarray) -> np.ndarray:
        around = np.vstack([before, rows[:-1]]) / 2 + np.vstack([rows[1:], after]) / 2
        return np.hstack([rows, around, np.ones((len(rows), 1))])

    for lines in line_pieces(text.encode("utf-8", "surrogatepass")):
        rows = own_features(lines, table, seen)
        if held is not None:
            yield joined(held[0], rows[:1]), held[1]
            before = held[0][-1:]
        held = rows, np.array([len(line) for line in lines], float)
    yield joined(held[0], none), held[1]


def spread_blocks(text: str, table: np.ndarray) -> np.ndarray:
    """The features of up to ``SAMPLE_BLOCKS`` blocks of a text's lines, from the first block to the last."""
    n = -(-(text.count("\n") + 1) // BLOCK_LINES)
    blocks = np.unique(np.linspace(0, n - 1, min(n, SAMPLE_BLOCKS)).astype(int))
    found, first = [], 0
    for rows, _ in line_features(text, table):  # a piece has whole blocks
        last = first + -(-len(rows) // BLOCK_LINES)
        for i in (blocks[(blocks >= first) & (blocks < last)] - first) * BLOCK_LINES:
            found.append(rows[i : i + BLOCK_LINES])
        first = last
    return np.concatenate(found)


def marginals(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities that lines are good, and of each pair of neighbouring labels, summed over the chain.

    ``scores`` has the log odds of each line; ``steps`` the log weight of going from label to label.
    """
    n = len(scores)
    own = np.exp(np.stack([-scores, scores], axis=1) / 2 - np.abs(scores)[:, None] / 2)
    move = np.exp(steps - steps.max())
    forward, backward = np.empty((n, 2)), np.ones((n, 2))
    forward[0] = own[0] / own[0].sum()
    for t in range(1, n):
        ahead = forward[t - 1] @ move * own[t]
        forward[t] = ahead / ahead.sum()
    for t in range(n - 2, -1, -1):
        behind = move @ (own[t + 1] * backward[t + 1])
        backward[t] = behind / behind.sum()
    after = own[1:] * backward[1:]
    after /= ((forward[:-1] @ move) * after).sum(axis=1, keepdims=True)
    pairs = forward[:-1].T @ after * move
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def fit(chains: list[np.ndarray], labels: list[int], rounds: int = ROUNDS) -> dict:
    """Weights that make the labels of all lines most likely, by gradient ascent with a small penalty.

    Chains are cut to ones of up to ``BLOCK_LINES`` lines, which learn how neighbours depend on each other.
    """
    longest = BLOCK_LINES
    parts = [(c[i : i + longest], label) for c, label in zip(chains, labels, strict=True)
             for i in range(0, len(c), longest)]
    rows = np.zeros((len(parts), longest, parts[0][0].shape[1]), np.float32)
    there = np.zeros((len(parts), longest), bool)
    for i, (part, _) in enumerate(parts):
        rows[i, : len(part)], there[i, : len(part)] = part, True
    wanted = np.array([label for _, label in parts])
    weights, steps = np.zeros(rows.shape[2]), np.zeros((2, 2))
    known = np.zeros((2, 2))
    np.add.at(known, (wanted, wanted), there.sum(axis=1) - 1)
    speed = [np.zeros_like(weights), np.zeros_like(steps)]
    size = [np.zeros_like(weights), np.zeros_like(steps)]
    for turn in range(1, rounds + 1):
        scores = np.where(there, rows @ weights, 0.0)
        own = np.exp(np.stack([-scores, scores], axis=2) / 2 - np.abs(scores)[..., None] / 2)
        move = np.exp(steps - steps.max())
        forward, backward = [own[:, 0]], [np.ones((len(parts), 2))]
        for t in range(1, longest):
            ahead = np.where(there[:, t, None], forward[-1] @ move * own[:, t], forward[-1])
            forward.append(ahead / ahead.sum(axis=1, keepdims=True))
        for t in range(longest - 2, -1, -1):
            behind = np.where(there[:, t + 1, None], (own[:, t + 1] * backward[0]) @ move.T, backward[0])
            backward.insert(0, behind / behind.sum(axis=1, keepdims=True))
        good, pairs = np.zeros(there.shape), np.zeros((2, 2))
        for t in range(longest):
            both = forward[t] * backward[t]
            good[:, t] = both[:, 1] / both.sum(axis=1)
            if t:
                pair = forward[t - 1][:, :, None] * move * (own[:, t] * backward[t])[:, None, :]
                pairs += (pair / pair.sum(axis=(1, 2), keepdims=True))[there[:, t]].sum(axis=0)
        error = np.where(there, wanted[:, None] - good, 0.0)
        lines = there.sum()
        slopes = [np.einsum("pt,ptf->f", error, rows) / lines - 1e-4 * weights, (known - pairs) / lines - 1e-2 * steps]
        for slope, value, s, q in zip(slopes, (weights, steps), speed, size, strict=True):
            s += (slope - s) * 0.1
            q += (slope**2 - q) * 0.01
            value += 0.1 * (s / (1 - 0.9**turn)) / (np.sqrt(q / (1 - 0.99**turn)) + 1e-8)
    return {"weights": weights, "steps": steps}


def train(
    labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
    sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS, sample_lines: int = SAMPLE_LINES,
) -> dict | None:
    """Learn the field from a bounded sample of documents labelled 0 or 1, of any length. None if there are none.

    Of a document with more characters or lines than ``sample_chars`` and ``sample_lines``, some blocks of lines are learned.
    """
    rows = labelled.select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1) & F.col("text").isNotNull())
    n = rows.count()
    if not n:
        return None
    drawn = F.pmod(F.xxhash64("key", F.lit(11)), F.lit(1 << 40)) / float(1 << 40)
    sample = rows.filter(drawn <= sample_docs / n)

    def features(batches):
        table = group_table()
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                long = len(text) > sample_chars or text.count("\n") >= sample_lines
                found.append(spread_blocks(text, table) if long else np.concatenate([f for f, _ in line_features(text, table)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("label"), pa.array([len(f) for f in found], pa.int32()),
                 pa.array([f.astype(np.float32).tobytes() for f in found], pa.binary())],
                names=["key", "label", "lines", "features"])

    kind = rows.schema["key"].dataType.simpleString()
    found = sample.mapInArrow(features, f"key {kind}, label int, lines int, features binary").orderBy("key").collect()
    if not found:
        return None
    chains = [np.frombuffer(r["features"], np.float32).reshape(r["lines"], -1) for r in found]
    return fit(chains, [r["label"] for r in found])


def score_quality(docs: DataFrame, field: dict | None, text: str = "text", into: str = "score") -> DataFrame:
    """Add each document's quality as the column ``into``, from 0 to 1.

    A null text counts as empty and is scored as one empty line. Without a learned field, all scores are
    0.5. Other columns and repeated rows stay. Of a very long text, the features of only some thousand lines are held at a time.
    """
    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        table, out = group_table(), []
        for item in texts:
            if field is None:
                out.append(0.5)
                continue
            pieces = [(rows @ field["weights"], lengths) for rows, lengths in line_features(item.as_py() or "", table)]
            scores, lengths = (np.concatenate(part) for part in zip(*pieces, strict=True))
            good, _ = marginals(scores, field["steps"])
            out.append(float(np.average(good, weights=lengths if lengths.any() else None)))
        return pa.array(out, pa.float64())

    return docs.withColumn(into, quality(F.col(text)))


travel_by_value(__name__)
