"""Identify the language of texts with character n-gram models.

Each language has an interpolated Kneser-Ney model of letters, learned from a bounded sample of labelled
texts. N-grams are 64-bit hashes in sorted arrays, and a text looks each of its n-grams up once for all
languages. The language with the lowest cross-entropy per character is chosen. A text is rejected if that
entropy is higher than texts of the language are known to have, given its length.

Texts are read as lower-case letters, with one space for anything between them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credlake.workers import travel_by_value

ORDER = 4
#: Learning uses at most about this many texts of each language, and at most so many characters of each. A longer text
#: gives pieces, spread from its start to its end; those of all long texts have up to ``PIECES_CHARS`` characters together.
SAMPLE_TEXTS = 600
SAMPLE_CHARS = 20_000
SAMPLE_PIECES = 20
PIECES_CHARS = 4_000_000
#: Every so many-th sampled text only serves to learn what entropy to expect.
CALIBRATION = 5
PIECE = 1 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """Lower-case letter of every code point; 0 where there is none."""
    table = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def read_letters(text: str, table: np.ndarray) -> np.ndarray:
    """Letters of ``text`` with single zeros between words and at both ends."""
    codes = table[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate(([0], codes, [0]))
    return codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]


def gram_hashes(letters: np.ndarray, order: int) -> list[np.ndarray]:
    """For n = 1 to ``order``, the hash of the n letters that end at each position (fewer at the start)."""
    single = (letters.astype(np.uint64) + np.uint64(1)) * FACTOR
    single ^= single >> np.uint64(29)
    hashes = [single]
    for _ in range(1, order):
        longer = single.copy()
        longer[1:] += hashes[-1][:-1] * FACTOR
        hashes.append(longer)
    return hashes


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``keys``, and whether each wanted hash is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def fit_model(texts: list[np.ndarray], order: int) -> dict:
    """An interpolated Kneser-Ney model: per n, sorted n-gram hashes with log probabilities, and sorted
    context hashes with the log weight of the shorter n-grams."""
    columns = [[np.concatenate(c) for c in zip(*[
        (h[n][n:], h[n - 1][n - 1 : -1] if n else np.zeros(len(h[0]), np.uint64), h[n - 1][n:] if n else h[0])
        for h in (gram_hashes(t, order) for t in texts)
    ])] for n in range(order)]
    # Counts: real ones for the longest n-grams, numbers of different letters before for the others.
    counted = []
    for n in reversed(range(order)):
        keys, first, counts = np.unique(columns[n][0], return_index=True, return_counts=True)
        if n < order - 1:
            longer = counted[-1]
            shorter, before = np.unique(longer["suffix"], return_counts=True)
            at, found = _find(shorter, keys)
            counts = np.where(found, before[at], 1)
        counted.append({
            "keys": keys, "counts": counts.astype(float),
            "context": columns[n][1][first], "suffix": columns[n][2][first],
        })
    grams, contexts = [], []
    lower = None
    for table in reversed(counted):
        once, twice = (table["counts"] == 1).sum(), (table["counts"] == 2).sum()
        discount = max(once / (once + 2 * twice), 0.1) if once else 0.1
        places, inverse = np.unique(table["context"], return_inverse=True)
        totals = np.bincount(inverse, table["counts"])
        weight = discount * np.bincount(inverse) / totals
        if lower is None:
            short = np.full(len(table["keys"]), 1 / (len(table["keys"]) + 1))
            floor = np.log(weight[0] * short[0])
        else:
            short = lower[_find(grams[-1][0], table["suffix"])[0]]
        lower = np.maximum(table["counts"] - discount, 0) / totals[inverse] + weight[inverse] * short
        grams.append((table["keys"], np.log(lower)))
        contexts.append((places, np.log(weight)))
    return {"grams": grams, "contexts": contexts, "floor": floor}


def join_models(models: list[dict]) -> dict:
    """One table for all languages: every known n-gram with a log probability for each of them."""
    order = len(models[0]["grams"])
    joined = {"grams": [], "contexts": [], "floor": np.array([m["floor"] for m in models])}
    for n in range(order):
        keys = np.unique(np.concatenate([m["contexts"][n][0] for m in models]))
        weights = np.zeros((len(keys), len(models)))
        for i, m in enumerate(models):
            weights[np.searchsorted(keys, m["contexts"][n][0]), i] = m["contexts"][n][1]
        joined["contexts"].append((keys, weights))
        keys = np.unique(np.concatenate([m["grams"][n][0] for m in models]))
        known = np.full((len(keys), len(models)), np.nan)
        for i, m in enumerate(models):
            known[np.searchsorted(keys, m["grams"][n][0]), i] = m["grams"][n][1]
        joined["grams"].append((keys, known))
    return joined


def letter_scores(model: dict, hashes: list[np.ndarray]) -> np.ndarray:
    """Log probability of each letter in each language (rows: letters)."""
    def look_up(n: int, rows: np.ndarray) -> np.ndarray:
        keys, known = model["grams"][n]
        at, found = _find(keys, hashes[n][rows])
        scores = known[at]
        scores[~found] = np.nan
        missing = np.isnan(scores)
        some = missing.any(axis=1)
        if some.any():
            rest = rows[some]
            if n == 0:
                shorter = np.broadcast_to(model["floor"], (len(rest), len(model["floor"])))
            else:
                places, weights = model["contexts"][n]
                at, found = _find(places, hashes[n - 1][rest - 1])
                shorter = look_up(n - 1, rest) + weights[at] * found[:, None]
            scores[some] = np.where(missing[some], shorter, scores[some])
        return scores

    # The first letters of a text have fewer before them.
    longest = len(hashes) - 1
    starts = [look_up(n, np.array([n])) for n in range(1, min(longest, len(hashes[0])))]
    return np.concatenate([*starts, look_up(longest, np.arange(longest, len(hashes[0])))]) if len(
        hashes[0]) > longest else np.concatenate(starts)


def text_entropy(model: dict, letters: np.ndarray) -> tuple[np.ndarray, int]:
    """Cross-entropy per letter in each language, and the number of letters. Long texts are read in
    pieces that overlap by the context, so memory stays bounded."""
    total, order = np.zeros(len(model["floor"])), len(model["grams"])
    for start in range(0, len(letters), PIECE):
        lead = min(start, order - 1)
        scores = letter_scores(model, gram_hashes(letters[start - lead : start + PIECE], order))
        total -= scores[max(lead - 1, 0) :].sum(axis=0)
    return total / max(len(letters) - 1, 1), len(letters) - 1


def _pack(arrays: list[tuple[np.ndarray, np.ndarray]]) -> list[bytes]:
    return [part.tobytes() for pair in arrays for part in pair]


def _unpack(parts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.frombuffer(k, np.uint64), np.frombuffer(v)) for k, v in zip(parts[::2], parts[1::2], strict=True)]


def spread_pieces(text: str, chars: int, n_texts: Column) -> Column:
    """A text of up to ``chars`` characters as it is; of a longer one, equal pieces. ``n_texts`` is how many are read."""
    size = (F.least(F.lit(chars), F.lit(PIECES_CHARS) / n_texts) / SAMPLE_PIECES).cast("int")
    step = (F.length(text) - size) / (SAMPLE_PIECES - 1)
    pieces = F.transform(
        F.sequence(F.lit(0), F.lit(SAMPLE_PIECES - 1)),
        lambda i: F.substring(F.col(text), (i * step).cast("int") + 1, size))
    return F.when(F.length(text) <= chars, F.col(text)).otherwise(F.array_join(pieces, " "))


def train(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS, order: int = ORDER,
) -> dict:
    """Learn a model of each language in ``lang`` from a bounded sample; returns plain arrays.

    The sample is chosen by a hash of ``key`` and holds about ``sample_texts`` texts a language, of any length. Of a
    text longer than ``sample_chars``, pieces are read. Rows without a language or without a letter are ignored. Each language is
    learned in a task of its own. Without any labelled row, no language is known.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("key", F.lit(7)), F.lit(1 << 40)) / float(1 << 40)
    sample = rows.join(F.broadcast(counts), "lang").filter(draw < sample_texts / F.col("n")).select(
        "key", "lang", spread_pieces("text", sample_chars, F.least("n", F.lit(sample_texts))).alias("text"))

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        table = letter_table()
        texts = [t for t in (read_letters(t, table) for t in frame.sort_values("key").text) if len(t) > order]
        if not texts:
            return pd.DataFrame({"lang": [], "grams": [], "contexts": [], "floor": [], "usual": []})
        kept = [t for i, t in enumerate(texts) if i % CALIBRATION] or texts
        model = fit_model(kept, order)
        single = join_models([model])
        tried = [text_entropy(single, t) for t in texts[::CALIBRATION]]
        long = [float(e[0]) for e, n in tried if n >= 200] or [float(e[0]) for e, _ in tried]
        return pd.DataFrame({
            "lang": [frame.lang.iloc[0]], "grams": [_pack(model["grams"])], "contexts": [_pack(model["contexts"])],
            "floor": [model["floor"]], "usual": [[float(np.median(long)), float(np.std(long))]],
        })

    fitted = sample.groupBy("lang").applyInPandas(
        fit, "lang string, grams array<binary>, contexts array<binary>, floor double, usual array<double>")
    found = sorted(fitted.collect(), key=lambda r: r["lang"])
    if not found:
        return {"langs": []}
    models = [{"grams": _unpack(r["grams"]), "contexts": _unpack(r["contexts"]), "floor": r["floor"]} for r in found]
    return join_models(models) | {
        "langs": [r["lang"] for r in found], "usual": np.array([r["usual"] for r in found])}


def highest_entropy(usual: np.ndarray, n_letters: int) -> float:
    """The entropy above which a text of a language is rejected.

    ``usual`` holds the median and spread of long texts. Short texts vary by about two and a half nats a
    letter over the root of their length.
    """
    return float(usual[0] + 6 * usual[1] + 0.25 + 6 * 2.5 / np.sqrt(max(n_letters, 1)))


def identify(docs: DataFrame, model: dict, text: str = "text", into: str = "language") -> DataFrame:
    """Add the struct column ``into`` of ``lang``, ``score`` (0 to 1) and ``accepted``.

    ``lang`` is the language with the lowest entropy; ``und`` if a text is null or has no letter, or if
    no language is known. ``score`` says how far it is ahead of the others. Ties go to the first
    language by name. If no language is known, every text with a letter is accepted. All other columns and repeated rows stay.
    """
    held = docs.sparkSession.sparkContext.broadcast({"model": model})

    @F.arrow_udf("struct<lang:string,score:double,accepted:boolean>")
    def language(texts: pa.Array) -> pa.Array:
        value = held.value
        if "letters" not in value:
            value["letters"] = letter_table()
        known, out = value["model"], []
        for item in texts:
            letters = read_letters(item.as_py() or "", value["letters"])
            if not known["langs"] or not letters.any():
                out.append((UNKNOWN, 0.0, bool(letters.any())))
                continue
            entropy, n = text_entropy(known, letters)
            best = int(np.argmin(entropy))
            score = 1 / np.exp((entropy[best] - entropy) * min(n, 50)).sum()
            out.append((known["langs"][best], float(score), bool(entropy[best] <= highest_entropy(known["usual"][best], n))))
        names, scores, accepted = zip(*out, strict=True) if out else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
            names=["lang", "score", "accepted"])

    return docs.withColumn(into, language(F.col(text)))


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of a key, written as text, leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


travel_by_value(__name__)
