"""SentencePiece encoding of BPE models by suffix-array matching, and decoding.

The distinct words of a batch are joined to one text. Its suffixes are
sorted once, a binary search per piece of the vocabulary gives the range of
suffixes that start with it, and so every place where a piece occurs. These
occurrences are the edges of a graph over text positions. Sorted by the place
in the word where they end, they are relaxed from left to right, in all words
at once: the last piece of the best encoding up to a position is the one edge
whose piece can follow the best encoding up to its start.

Whether one piece can follow another is a fact about the merges of the model:
the two stay apart when their joined text is encoded. Such pairs repeat, so
a worker keeps what it found. Pieces never reach over a line break or the
space that ends a word, which is why words can be encoded apart and each only
once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from .common import documents

PIECE_MODEL = "piece_bpe_32k.model"
MARK = "▁"  # a space inside the vocabulary
WORD = re.compile(r"\n| ?[^ \n]+|  +[^ \n]*| ")
INDEXED_BYTES = 200_000
PAIR_SLOTS = 1 << 20


def piece_model_file() -> str:
    """The SentencePiece model in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


class PieceIndex:
    """Vocabulary of a BPE model with byte fallback, and the words encoded so far."""

    def __init__(self, model_file: str, max_words: int = 200_000):
        with open(model_file, "rb") as file:
            parts = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        parts.normalizer_spec.add_dummy_prefix = False  # words carry their own space
        self.model = SentencePieceProcessor(model_proto=parts.SerializeToString())
        self.max_words = max_words
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # of these, only words met again are kept
        self.pairs = np.full(PAIR_SLOTS, -1)  # 2 * pair + answer, each pair in the one slot that may hold it
        size = self.model.get_piece_size()
        plain = [i for i in range(size) if not (
            self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        self.text = {i: self.model.id_to_piece(i).replace(MARK, " ").encode() for i in plain}
        # Runs of several spaces are pieces that only words which start with them need; these take the plain path.
        indexed = [i for i in plain if not self.text[i].startswith(b"  ")]
        self.ids = np.array(indexed)
        self.width = max(len(self.text[i]) for i in indexed)
        self.pieces = np.array([self.text[i] for i in indexed], f"S{self.width}")
        self.after = np.array([self.text[i].ljust(self.width, b"\xff") for i in indexed], f"S{self.width}")
        self.lengths = np.char.str_len(self.pieces)
        #: Full stop and comma, unless some piece joins one to a letter before it.
        self.stops = {stop for stop in ".," if not any(
            re.search(rf"[^\W\d_]{re.escape(stop)}", text.decode()) for text in self.text.values())}
        self.decoded = {**self.text, **{i: bytes([int(self.model.id_to_piece(i)[1:-1], 16)])
                                        for i in range(size) if self.model.is_byte(i)}}

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each piece of ``right`` stays apart from the piece of ``left`` before it."""
        pair = left << 20 | right
        slot = (pair * 0x9E3779B1 >> 16) % PAIR_SLOTS
        found = self.pairs[slot]
        new = np.flatnonzero(found >> 1 != pair)
        if len(new):
            asked, place = np.unique(pair[new], return_inverse=True)
            texts = [(self.text[p >> 20] + self.text[p & 0xFFFFF]).decode() for p in asked.tolist()]
            answers = np.array([len(ids) == 2 and ids[0] << 20 | ids[1] == p
                                for ids, p in zip(self.model.encode(texts), asked.tolist())], np.int64)
            found[new] = 2 * pair[new] + answers[place]
            self.pairs[slot[new]] = found[new]
        return found & 1 == 1

    def edges(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every occurrence in ``text``."""
        padded = np.frombuffer(text + bytes(self.width), np.uint8)
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.width)[:len(text)])
        suffixes = suffixes.view(f"S{self.width}").ravel()
        order = np.argsort(suffixes, kind="stable")
        ordered = suffixes[order]
        low, high = np.searchsorted(ordered, self.pieces), np.searchsorted(ordered, self.after, "right")
        counts = high - low
        first = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
        start = order[first + np.arange(counts.sum())]
        return start, start + np.repeat(self.lengths, counts), np.repeat(self.ids, counts)

    def learn(self, words: list[str]) -> None:
        """Encode ``words`` and keep their ids."""
        encoded = [word.encode() for word in words]
        text = b"\0".join(encoded)
        sizes = np.array([len(word) for word in encoded])
        begins = np.cumsum(sizes + 1) - sizes - 1
        start, end, piece = self.edges(text)
        reach = end - np.repeat(begins, sizes + 1)[start]  # bytes of the word up to the edge's end
        order = np.argsort(reach, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        cuts = np.flatnonzero(np.diff(reach[order], prepend=0, append=-1)).tolist()

        last, origin = np.full(len(text) + 1, -1), np.zeros(len(text) + 1, np.int64)
        last[begins] = 0
        for low, high in zip(cuts, cuts[1:]):
            before = last[start[low:high]]
            fits = before == 0
            inner = np.flatnonzero(before > 0)
            fits[inner] = self.can_follow(before[inner], piece[low:high][inner])
            last[end[low:high][fits]] = piece[low:high][fits]
            origin[end[low:high][fits]] = start[low:high][fits]

        # All words are read back at once, from their last piece to the first.
        at, word = begins + sizes, np.arange(len(words))
        owners, ids, spelled = [], [], set()
        while len(word):
            broken = last[at] < 0  # a character outside the vocabulary; the model spells it in bytes
            spelled.update(word[broken].tolist())
            at, word = at[~broken], word[~broken]
            owners.append(word)
            ids.append(last[at])
            at = origin[at]
            more = at > begins[word]
            at, word = at[more], word[more]
        owner = np.concatenate(owners[::-1])
        joined = np.concatenate(ids[::-1])[np.argsort(owner, kind="stable")].astype("<i4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        for k, (name, low, high) in enumerate(zip(words, [0, *ends], ends)):
            self.words[name] = np.array(self.model.encode(name), "<i4").tobytes() if k in spelled else joined[low:high]

    def knows(self, word: str) -> bool:
        """Whether the word's ids are at hand; those of an older word are taken over."""
        if word in self.words:
            return True
        if (ids := self.older.get(word)) is not None:
            self.words[word] = ids
        return ids is not None

    def encode_batch(self, texts: list[str | None]) -> list[bytes | None]:
        """Ids of each text as little-endian 32-bit integers."""
        split = [None if t is None else WORD.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
        if len(self.words) > self.max_words:
            self.older, self.words = self.words, {}
        seen = {word for words in split if words for word in words}
        missing = [word for word in seen if not self.knows(word)]
        ended = [word for word in missing if word[-1] in self.stops and word[-2:-1].isalpha()]
        new, size = [], 0
        for word in {*missing, *self.stops, *(word[:-1] for word in ended)}.difference(ended):
            if self.knows(word):
                continue
            if word.startswith("  ") or "\0" in word or word == "\n":
                self.words[word] = np.array(self.model.encode(word), "<i4").tobytes()
                continue
            new.append(word)
            size += len(word)
            if size > INDEXED_BYTES:
                self.learn(new)
                new, size = [], 0
        if new:
            self.learn(new)
        for word in ended:
            self.words[word] = self.words[word[:-1]] + self.words[word[-1]]
        return [None if words is None else b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        return b"".join(self.decoded.get(i, b"") for i in ids).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def piece_index(model_file: str) -> PieceIndex:
    """One index per worker process, shared by its tasks."""
    return PieceIndex(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row's text; a null text has null ids and an empty one none."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = piece_index(model_file)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = index.encode_batch(batch.column(1).to_pylist())
                starts = np.cumsum([0, *[len(x or b"") // 4 for x in ids]], dtype=np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(starts), pa.array(np.frombuffer(b"".join(x or b"" for x in ids), "<i4")),
                    mask=pa.array([x is None for x in ids]))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, the text of ``ids``; null ids give a null text."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        index = piece_index(model_file)
        ids, ends = lists.values.to_numpy(), lists.offsets.to_pylist()
        known = lists.is_valid().to_pylist()
        rows = list(zip(ends, ends[1:], known))
        return pa.concat_arrays([pa.array(
            [index.decode(ids[start:end].tolist()) if there else None for start, end, there in rows[at:at + 500]],
            pa.string()) for at in range(0, max(1, len(rows)), 500)])

    return encoded.withColumn("text", decode("ids"))


def piece_ids_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document and the text they decode to."""
    return decode_pieces(encode_pieces(documents(spark, data_dir), piece_model_file()), piece_model_file())
