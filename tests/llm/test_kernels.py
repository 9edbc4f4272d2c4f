"""The numeric cores of the operators equal plain computations, one step at a time."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np

from credlake.llm import fingerprints, language, mixing, quality
from credlake.llm.near_duplicates import byte_values


class PlainModel:
    """An interpolated Kneser-Ney model in dictionaries."""

    def __init__(self, texts, order):
        self.tables, longer = [], None
        for n in reversed(range(order)):
            found = Counter(tuple(t[i - n : i + 1]) for t in texts for i in range(n, len(t)))
            if longer is not None:
                before = Counter(gram[1:] for gram in longer)
                found = {gram: before.get(gram, 1) for gram in found}
            longer = found
            once, twice = (list(found.values()).count(k) for k in (1, 2))
            discount = max(once / (once + 2 * twice), 0.1) if once else 0.1
            totals, kinds = Counter(), Counter()
            for gram, count in found.items():
                totals[gram[:-1]] += count
                kinds[gram[:-1]] += 1
            self.tables.insert(0, (found, discount, totals, kinds))

    def probability(self, gram):
        found, discount, totals, kinds = self.tables[len(gram) - 1]
        shorter = self.probability(gram[1:]) if len(gram) > 1 else 1 / (len(found) + 1)
        context = gram[:-1]
        if context not in totals:
            return shorter
        return max(found.get(gram, 0) - discount, 0) / totals[context] + discount * kinds[context] / totals[context] * shorter


def test_letter_models_equal_plain_kneser_ney():
    rnd, table, order = random.Random(1), language.letter_table(), 3
    texts = [language.read_letters("".join(rnd.choices("aab cd", k=60)), table) for _ in range(8)]
    plain = PlainModel([t.tolist() for t in texts], order)
    model = language.join_models([language.fit_model(texts, order)])
    for asked in ("abcad e", "xa", "b", "dddd aab"):
        letters = language.read_letters(asked, table)
        scores = language.letter_scores(model, language.gram_hashes(letters, order))[:, 0]
        expected = [plain.probability(tuple(letters[max(0, i - order + 1) : i + 1].tolist())) for i in range(1, len(letters))]
        assert np.allclose(np.exp(scores), expected)


def test_targets_equal_water_filling_by_hand(spark):
    rnd = random.Random(2)
    for _ in range(3):
        sizes = [rnd.choice([0, 5, 40, 900, 3_000]) for _ in range(6)]
        weights = [rnd.choice([5.0, 2.0, 1.0]) for _ in sizes]
        caps, held, free = [3 * s for s in sizes], {}, set(range(len(sizes)))
        while free:
            level = (sum(sizes) - sum(held.values())) / sum(weights[i] for i in free)
            above = {i for i in free if weights[i] * level > caps[i]}
            if not above:
                break
            held |= {i: caps[i] for i in above}
            free -= above
        rows = spark.createDataFrame(list(zip(range(6), weights, sizes)), "source int, weight double, source_size long")
        found = {r.source: r.target for r in mixing.fill_targets(rows, 3).collect()}
        expected = {i: held.get(i, weights[i] * level) for i in range(6)}
        assert all(abs(found[i] - expected[i]) < 1e-6 for i in expected)


def test_chunks_end_where_a_byte_by_byte_hash_says():
    gear = (byte_values() >> np.uint64(32)).astype(np.uint32)
    rnd = random.Random(3)
    for text in ("", "a", "é" * 3_000, "".join(rnd.choices("abcdefgh \n", k=6_000))):
        data, value, hashes = text.encode(), 0, []
        for i, byte in enumerate(data):
            value = (value * 2 + int(gear[byte])) % 2**32  # bytes leave the hash after 32 steps
            hashes.append(value)
        chunks, start = {}, 0
        while start < len(data):
            end = start + 1
            while end < len(data) and end < start + fingerprints.LARGEST:
                length, value = end - start, hashes[end - 1]
                if length >= fingerprints.SMALLEST and value < (
                        fingerprints.STRICT if length < fingerprints.USUAL else fingerprints.LOOSE):
                    break
                end += 1
            chunks[hashlib.blake2b(data[start:end], digest_size=6).digest()] = end - start
            start = end
        assert fingerprints.fingerprint(text, gear) == chunks


def test_likeness_is_the_shared_length():
    one, other = {b"a": 10, b"b": 30, b"c": 5}, {b"b": 30, b"d": 70}
    assert fingerprints.likeness(one, other) == 30 / 45
    assert fingerprints.likeness({}, {}) == 1 and fingerprints.likeness(one, {}) == 0


def test_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    for n in (1, 2, 6):
        scores, steps = rng.normal(size=n) * 3, rng.normal(size=(2, 2))
        good, pairs, total = np.zeros(n), np.zeros((2, 2)), 0.0
        for labels in itertools.product((0, 1), repeat=n):
            weight = np.exp(sum(s * (label - 0.5) for s, label in zip(scores, labels))
                            + sum(steps[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            good += weight * np.array(labels)
            for a, b in zip(labels, labels[1:]):
                pairs[a, b] += weight
        found = quality.marginals(scores, steps)
        assert np.allclose(found[0], good / total) and np.allclose(found[1], pairs / total)


def test_lines_have_the_same_features_however_a_text_is_cut(monkeypatch):
    table = quality.group_table()
    text = "\n".join(["Buy now!!", "", "a plain line of words", "Buy now!!", "12 34"] * 9)
    whole, = quality.line_features(text, table)
    sample = quality.spread_blocks(text, table)
    monkeypatch.setattr(quality, "PIECE_LINES", 8)
    pieces = list(quality.line_features(text, table))
    assert [len(rows) for rows, _ in pieces] == [8, 8, 8, 8, 8, 5]
    for i in (0, 1):
        assert np.array_equal(np.concatenate([piece[i] for piece in pieces]), whole[i])
    assert np.array_equal(quality.spread_blocks(text, table), sample) and np.array_equal(sample, whole[0])
