"""Packing token sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are powers of two: as many
full windows as fit, then the binary digits of the rest, longest first. Every piece is a
sequence of its own, so none crosses documents and none needs padding, and pieces of one
length can be batched together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from wordtally.llm.hashing import parts_by_bytes
from wordtally.sources.tables import read_table

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"
#: Letters that lower-casing and composing leave as one letter each, then plain punctuation.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-į]+)([.,;:!?]*)")
#: Words a Python worker remembers before it drops those not seen since it last did so.
CACHED_WORDS = 200_000
#: Bytes of text whose words are looked up at once.
PART_BYTES = 1 << 21


class WordIds(dict):
    """Token ids of each word between ASCII white space, as little-endian unsigned 32-bit numbers.

    The vocabulary's tokenizer never joins text across white space, so a text's ids are its
    words' ids in a row. Single words of Latin letters go straight to its merge model.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.before: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: str) -> bytes:
        if word in self.before:
            ids = self.before[word]
        elif plain := PLAIN_WORD.fullmatch(word):
            if plain[2]:
                ids = self[plain[1]] + self[plain[2]]
            else:
                text = word.lower()
                text = text if text.isascii() else self.letters.pre_tokenize_str(text)[0][0]
                ids = np.array([t.id for t in self.model.tokenize(text)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text start and the last end.

        Words are split and numbered for the whole column; each distinct one is looked up once.
        """
        if len(self) > CACHED_WORDS:
            self.before = dict(self)
            self.clear()
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        known = list(map(self.__getitem__, words.dictionary.to_pylist()))
        sizes = np.array([len(ids) // 4 for ids in known], np.int64)
        ids, word = np.frombuffer(b"".join(known), "<u4"), words.indices.to_numpy()
        ends = np.cumsum(sizes[word])
        # Each word's ids are copied from where they stand among those of the distinct words.
        shift = (np.cumsum(sizes) - sizes)[word] - (ends - sizes[word])
        ids = ids[np.repeat(shift, sizes[word]) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.append(0, ends)[split.offsets.to_numpy()]


def piece_lengths(tokens: int, window: int) -> list[int]:
    """Full windows, then the powers of two that make up the rest, longest first."""
    rest = tokens % window
    return [window] * (tokens // window) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(documents: DataFrame, vocabulary_file: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut every document's token ids, closed by ``end_id``, into sequences of power-of-two length.

    Returns one row per piece: doc_id, start (ids of the document before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset, which is always 0.
    Each partition holds buckets of equal length, longest first; write them with
    ``partitionBy("length")`` for a folder per length. Strings of the vocabulary's special tokens
    become these tokens, as in a plain call of the tokenizer. A null or empty text gives the end
    id alone; repeated rows are packed each for itself; other columns are ignored. ``window``
    is a power of two. The vocabulary file is read on the driver and sent to the tasks.
    """
    if window & (window - 1) or window < 1:
        raise ValueError("window must be a power of two")
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = documents.sparkSession.sparkContext.broadcast({"vocabulary": f.read()})
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps its copy of the broadcast from task to task, and with it the words looked up.
        if "words" not in shared.value:
            shared.value["words"] = WordIds(shared.value["vocabulary"])
        words = shared.value["words"]
        for batch in batches:
            for part in parts_by_bytes(batch, "text", PART_BYTES):
                rows = []
                ids, at = words.of(part["text"])
                for doc_id, first, last in zip(part["doc_id"].to_pylist(), at, at[1:], strict=False):
                    closed, start = ids[first:last].tobytes() + end, 0
                    total = len(closed) // 4
                    for length in piece_lengths(total, window):
                        rows.append((doc_id, start, length, closed[4 * start : 4 * (start + length)], total))
                        start += length
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), KINDS, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=NAMES)

    NAMES = ["doc_id", "start", "length", "ids", "doc_tokens"]
    KINDS = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    return (
        documents.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(pieces, PIECES)
        .sortWithinPartitions(F.desc("length"))
        .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    )


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack the whole documents table; each piece's ids are reported as their CRC-32."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, base, "documents"), file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
