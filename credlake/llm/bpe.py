"""Encode texts with a byte-pair vocabulary by a tokenization automaton, and decode them.

Applying merges over and over to a word is replaced by an automaton that reads the word once. It is
compiled from the merge list. In merge order, each merge adds a gadget: an arc for the new token beside the path of its two
parts. A gadget also closes paths, since its two parts may no longer follow each other. What is
left is one path per word: its encoding.

The arcs make many states at once possible, so the automaton is determined: a state is the set of arcs that
are still open, each with the token before it. States and their transitions are entered in a table when
a text first needs them; from then on each symbol costs one table look-up. Every transition is
labelled with the token that ends there, and walking back over these labels gives the encoding. Decoding emits
the labels of the given arcs.

Vocabulary files are those of the tokenizers library, of model type BPE with end-of-word marks.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credlake.workers import travel_by_value

END = 256
#: Bits of a symbol and of a token id plus one. What is packed with them into one number stands above these bits.
SYMBOL_BITS, TOKEN_BITS = 9, 24
TOKEN = (1 << TOKEN_BITS) - 1
#: Table sizes at which a worker starts afresh. They bound its memory to some 120 MB and change no result.
MOST_ARCS = 250_000
MOST_WORDS = 150_000


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class MergeAutomaton:
    """The automaton of one merge list. ``labels`` maps tokens to ids."""

    def __init__(self, merges: list[tuple[str, str]], labels: dict[str, int], suffix: str):
        self.suffix = suffix
        self.byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.born = dict.fromkeys(labels.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int] = [-1]
        self.length: dict[int, int] = {}
        for text, number in labels.items():
            symbols = self.symbols(text)
            if len(symbols) == 1:
                self._add_path(symbols, number)
        for order, (left, right) in enumerate(merges):
            self._add_gadget(order, labels[left], labels[right], left + right, labels[left + right])
        self._forget()

    def symbols(self, token: str) -> list[int]:
        """Bytes of a vocabulary entry; the last of a word is marked."""
        if token.endswith(self.suffix) and len(token) > len(self.suffix):
            codes = [self.byte_of[c] for c in token[: -len(self.suffix)]]
            return [*codes[:-1], codes[-1] | END]
        return [self.byte_of[c] for c in token]

    def _add_path(self, symbols: list[int], number: int) -> None:
        node = 0
        for symbol in symbols:
            if symbol not in self.children[node]:
                self.children[node][symbol] = len(self.children)
                self.children.append({})
                self.token_at.append(-1)
            node = self.children[node][symbol]
        self.token_at[node] = number
        self.length[number] = len(symbols)

    def _add_gadget(self, order: int, left: int, right: int, text: str, number: int) -> None:
        if max(self.born[left], self.born[right]) >= order or number in self.parts:
            raise ValueError(f"merge {order} uses a token before it is made, or makes one twice")
        self.born[number] = order
        self.parts[number] = (left, right)
        self.merged[left, right] = order
        self._add_path(self.symbols(text), number)

    def _forget(self) -> None:
        """Empty the transition table; texts fill it again."""
        # Open arcs are nodes, each with the token before it. These and the transitions are packed into single numbers,
        # which take far less room than tuples.
        self.states: dict[tuple[int, ...], int] = {(0,): 0}
        self.open: list[tuple[int, ...]] = [(0,)]
        self.arcs: dict[int, int] = {}

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the gadgets leave a path on which ``right`` comes straight after ``left``.

        The later of the two tokens is taken apart until only symbols are left. Each time, the pair that
        meets must not have been merged before that token was made.
        """
        before = len(self.merged) + 1
        while True:
            order = self.merged.get((left, right))
            if order is not None and order < before:
                return False
            born_left, born_right = self.born[left], self.born[right]
            if born_left < 0 and born_right < 0:
                return True
            before = max(born_left, born_right)
            halved = right
            if born_right == before:
                halved = self.parts[right][0]
            if born_left == before:
                left = self.parts[left][1]
            elif self.merged.get((left, halved)) == before:
                return False  # three equal tokens in a row: the first two are merged
            right = halved

    def _compile(self, state: int, symbol: int) -> int:
        """Enter a transition: its next state and, plus one, the token that ends with ``symbol``."""
        ended, still_open = -1, []
        for packed in self.open[state]:
            node, previous = packed >> TOKEN_BITS, (packed & TOKEN) - 1
            child = self.children[node].get(symbol)
            if child is None:
                continue
            token = self.token_at[child]
            if ended < 0 <= token and (previous < 0 or self.may_follow(previous, token)):
                ended = token
            if self.children[child]:
                still_open.append(child << TOKEN_BITS | previous + 1)
        still_open.append(ended + 1)
        key = tuple(still_open)
        if key not in self.states:
            self.states[key] = len(self.open)
            self.open.append(key)
        self.arcs[state << SYMBOL_BITS | symbol] = arc = self.states[key] << TOKEN_BITS | ended + 1
        return arc

    def encode_word(self, word: bytes) -> tuple[int, ...]:
        """Token ids of a word in UTF-8."""
        if len(self.arcs) > MOST_ARCS:
            self._forget()
        known, state, ended = self.arcs.get, 0, []
        for symbol in word[:-1]:
            arc = known(state << SYMBOL_BITS | symbol) or self._compile(state, symbol)
            state = arc >> TOKEN_BITS
            ended.append((arc & TOKEN) - 1)
        last = word[-1] | END
        tokens = [((known(state << SYMBOL_BITS | last) or self._compile(state, last)) & TOKEN) - 1]
        at = len(word) - self.length[tokens[0]]
        while at > 0:
            token = ended[at - 1]
            tokens.append(token)
            at -= self.length[token]
        tokens.reverse()
        return tuple(tokens)


class Encoder:
    """Encodes whole texts as a vocabulary file says, and decodes ids."""

    def __init__(self, spec: dict):
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.automaton = MergeAutomaton(merges, model["vocab"], suffix)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_at = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = {wide: re.compile(pattern).findall for wide, pattern in spec["words"].items()}
        names = {number: text for text, number in (model["vocab"] | self.special).items()}
        self.labels = [names.get(i, "") for i in range(max(names) + 1)]
        self.numbers = [str(i) for i in range(len(self.labels))]
        self.recent: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def _read(self, word: str) -> tuple[int, ...]:
        """Encode a word that is not among the recent ones."""
        ids = self.older.get(word) or self.automaton.encode_word(word.encode())
        if len(word) <= 64:
            self.recent[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text. Special tokens written out in it are read as such."""
        if len(self.recent) >= MOST_WORDS:
            self.recent, self.older = {}, self.recent
        ids: list[int] = []
        known, read = self.recent.get, self._read
        pieces = self.special_at.split(text) if self.special_at and any(s in text for s in self.special) else [text]
        for piece in pieces:
            if piece in self.special:
                ids.append(self.special[piece])
                continue
            # Each letter is lower-cased by itself, so a final sigma has no form of its own.
            plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            wide = len(plain.encode("utf-16-le")) > 2 * len(plain)
            for word in self.words[wide](plain):
                ids += known(word) or read(word)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs ``ids``, with spaces between."""
        return " ".join([self.labels[i] for i in ids])


def category_range(category: str, end: int) -> str:
    """The characters below ``end`` of a general category, as the inside of a character class."""
    codes = (c for c in range(end) if unicodedata.category(chr(c))[0] == category)
    runs = [[c for _, c in run] for _, run in groupby(enumerate(codes), lambda p: p[1] - p[0])]
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


def word_pattern(pattern: str, end: int) -> str:
    """A vocabulary's word pattern for the re module, which has no names for character categories.

    It is right for texts of characters below ``end``; a smaller range matches faster.
    """
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    for name, inside in ((r"\p{L}", category_range("L", end)), (r"\p{N}", category_range("N", end)), (r"\s", space)):
        pattern = pattern.replace(name, inside)
    return pattern


def read_spec(path: str) -> dict:
    """The parts of a vocabulary file that encoding needs. Other normalizers and models are refused."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
    if spec["model"]["type"] != "BPE" or not spec["model"]["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"]:
        raise ValueError(f"{path}: only lower-casing BPE vocabularies with end-of-word marks are read")
    if spec["decoder"] is not None:
        raise ValueError(f"{path}: only vocabularies without a decoder of their own are read")
    split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    return {
        "model": spec["model"], "added_tokens": spec["added_tokens"],
        "words": {wide: word_pattern(split["pattern"]["Regex"], end) for wide, end in ((False, 0x10000), (True, 0x110000))},
    }


def _shared_encoder(spark, path: str):
    """A function that gives tasks the encoder; each Python worker compiles it once."""
    held = spark.sparkContext.broadcast({"spec": read_spec(path)})

    def encoder() -> Encoder:
        value = held.value
        if "encoder" not in value:
            value["encoder"] = Encoder(value["spec"])
            del value["spec"]
        return value["encoder"]

    return encoder


def encode_texts(docs: DataFrame, path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of each text as the array column ``into``.

    ``path`` names a vocabulary file that the driver can read. Null and empty texts have no ids. All other
    columns and repeated rows stay; a column named like ``into`` is replaced.
    """
    encoder = _shared_encoder(docs.sparkSession, path)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encode = encoder().encode
        return pa.array([encode(t.as_py() or "") for t in texts], pa.list_(pa.int32()))

    return docs.withColumn(into, ids(F.col(text)))


def round_trip_digests(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode each text; return ``doc_id``, ``n_tokens`` and SHA-256 digests of both results.

    ``ids_sha256`` is of the decimal ids with one space between, ``decoded_sha256`` of the decoded text in
    UTF-8. Null texts count as empty.
    """
    encoder = _shared_encoder(docs.sparkSession, path)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"

    def digests(batches):
        coder = encoder()
        sha = hashlib.sha256
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for value in batch.column("text"):
                ids = coder.encode(value.as_py() or "")
                counts.append(len(ids))
                encoded.append(sha(" ".join([coder.numbers[i] for i in ids]).encode()).hexdigest())
                decoded.append(sha(coder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return rows.mapInArrow(digests, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {schema}")


travel_by_value(__name__)
