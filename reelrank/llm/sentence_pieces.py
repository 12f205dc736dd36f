"""SentencePiece encoding and decoding over a relational lattice of words.

No piece of a model joins what stands before a space with the space, and most models join
letters with letters only. A text's ids are then those of its runs of letters and of other
signs, here called words. Each distinct word of the corpus is encoded once: its
substrings up to the longest piece are exploded and joined to the piece table,
which gives the edges of its lattice; the edges are grouped by word and folded
with ``aggregate``. Models of type BPE apply merges in the order of their scores,
so the fold takes the edges in that order: an edge is applied when it joins two
neighbouring segments. Its state is a bit mask of the segments' borders.

The words' ids are stored, the most frequent ``MOST_WORDS`` of them in a table that
every task loads. Documents with other words get these through a join.

NULL and empty texts have no ids. The sign U+2581 is read as a space, as the library
does. Characters without a piece become their UTF-8 bytes. Words longer than
``MAX_CHARS`` do not fit the mask; the library itself encodes them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.files import arrow_slices, new_folder
from reelrank.llm.word_ids import StoredWords, WordIds, count_words

SPACE = "▁"
MAX_CHARS = 60
#: Most words in the table that every task loads, at about 24 bytes each.
MOST_WORDS = 4_000_000
#: Stands for the id of a character without a piece; ids are below.
NO_PIECE = 2**24 - 1


class Splitter:
    """Splits texts where no piece of a model reaches across; spaces go with what follows."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
        letters = "".join(sorted({c for piece in pieces for c in piece if c.isalpha()}))
        runs = re.compile(f"{SPACE}*(?:[{letters}]+|[^{letters}{SPACE}]+)|{SPACE}+") if letters else None
        apart = runs is not None and all(runs.fullmatch(piece) for piece in pieces)
        self.pattern = runs if apart else re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def __call__(self, text: str | None) -> list[str]:
        return self.pattern.findall(SPACE + text.replace(" ", SPACE)) if text else []


def encode_long(model: sentencepiece.SentencePieceProcessor, word: str) -> list[int]:
    """The library's ids of a word that the lattice does not take."""
    if word[0] == SPACE:
        return model.encode(word[1:])
    # The library starts texts with a space; another word before this one keeps it away.
    other = "." if word[0].isalpha() else "a"
    return model.encode(other + word)[len(model.encode(other)) :]


def piece_table(spark: SparkSession, model_file: str) -> DataFrame:
    """``piece, merge``: the place of a piece in the order of merges, times 2 ** 36, plus its id.

    The table's size is the model's vocabulary. Equal scores share a place.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    known = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
    place = {score: n for n, score in enumerate(sorted({model.get_score(i) for i in known}, reverse=True))}
    return spark.createDataFrame([(model.id_to_piece(i), place[model.get_score(i)] << 36 | i) for i in known], "piece string, merge long")


def encode_words(words: DataFrame, model_file: str) -> DataFrame:
    """``word, n, ids`` for distinct words of at most ``MAX_CHARS`` characters.

    An edge is one number, so that edges sort fast and take little room: from the
    highest bits on, the merge's place, the edge's start and length, and the piece's id
    (``NO_PIECE``: the character's bytes). Words that arrive dealt out by ``word`` are not
    shuffled again.
    """
    pieces = piece_table(words.sparkSession, model_file)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    first_byte, longest = model.piece_to_id("<0x00>"), max(len(model.id_to_piece(i)) for i in range(model.get_piece_size()))
    size = F.length("word")
    starts = words.select("word", "n", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
    parts = starts.select("*", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), size - F.col("start")))).alias("size"))
    edges = parts.withColumn("piece", F.expr("substring(word, start + 1, size)")).join(
        F.broadcast(pieces), "piece", "left").where("merge IS NOT NULL OR size = 1")
    lattice = edges.selectExpr(
        "word", "n", f"coalesce(merge, {NO_PIECE}L) + shiftleft(bigint(start), 30) + shiftleft(bigint(size), 24) AS edge",
    ).groupBy("word").agg(F.first("n").alias("n"), F.sort_array(F.collect_list("edge")).alias("edges"))
    start, length = "int(shiftright(e, 30) & 63)", "int(shiftright(e, 24) & 63)"
    ends = f"(shiftleft(1L, {start}) | shiftleft(1L, {start} + {length}))"
    inner = f"(shiftleft(1L, {start} + {length}) - shiftleft(2L, {start}))"
    folded = lattice.withColumn("borders", F.expr(
        f"""aggregate(filter(edges, e -> {length} > 1), shiftleft(1L, length(word) + 1) - 1, (borders, e) ->
            if(borders & {ends} = {ends} AND bit_count(borders & {inner}) = 1, borders & ~{inner}, borders))"""))
    char = f"substring(word, {start} + 1, 1)"
    of_bytes = f"transform(sequence(1, octet_length({char})), i -> {first_byte} + int(conv(substring(hex({char}), 2 * i - 1, 2), 16, 10)))"
    path = f"array_sort(transform(filter(edges, e -> borders & {ends} = {ends} AND borders & {inner} = 0), e -> e & {2**36 - 1}L))"
    return folded.selectExpr("word", "n", f"{path} AS path").selectExpr("word", "n", f"""if(
        exists(path, e -> e & {NO_PIECE} = {NO_PIECE}),
        flatten(transform(path, e -> if(e & {NO_PIECE} = {NO_PIECE}, {of_bytes}, array(int(e & {NO_PIECE}))))),
        transform(path, e -> int(e & {NO_PIECE}))) AS ids""")


def encode(docs: DataFrame, model_file: str, id: str = "doc_id", text: str = "text", most: int = MOST_WORDS) -> DataFrame:
    """``id, ids, restored`` for every row of ``docs``; ``restored`` tells whether the ids decode to the text."""
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    folder, split_words = new_folder(docs.sparkSession, "words"), Splitter(model_file)
    encode_words(count_words(docs, split_words).where(F.length("word") <= MAX_CHARS), model_file).write.parquet(folder)
    words = docs.sparkSession.read.parquet(folder)
    small = sentencepiece.SentencePieceProcessor(model_file=model_file).get_piece_size() <= 2**16
    stored = StoredWords(words, "ids", np.uint16 if small else np.int32, most)
    rest = F.lit(None).cast("array<struct<word: string, ids: array<int>>>")
    if stored.complete:
        docs = docs.withColumn("rest", rest)
    else:
        def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in arrow_slices(batches):
                rows, words = [], []
                for row, value in zip(part["row"].to_pylist(), part["text"]):
                    own = list(set(split_words(value.as_py())))
                    absent = [w for w, ids in zip(own, stored.find(own)) if ids is None and len(w) <= MAX_CHARS]
                    rows += [row] * len(absent)
                    words += absent
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(words, pa.string())], ["row", "word"])

        # A document is known by its text here: ids may be NULL or repeat. Texts that
        # share a hash get the words of both.
        docs = docs.withColumn("row", F.xxhash64("text"))
        others = docs.select("row", "text").where("text IS NOT NULL").mapInArrow(missing, "row long, word string").distinct()
        found = others.join(words, "word").groupBy("row").agg(F.collect_list(F.struct("word", "ids")).alias("rest"))
        docs = docs.join(found, "row", "left").drop("row")

    kind = docs.schema["id"].dataType.simpleString()

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others: dict[str, list[int]] = {}
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)

        def encode_rest(words: list[str]) -> list[list[int]]:
            return [others[w] if len(w) <= MAX_CHARS else encode_long(model, w) for w in words]

        encoder = WordIds(split_words, lambda new: stored.ids_of(new, encode_rest))
        text_of = decoder(model_file)
        for part in arrow_slices(batches):
            others.clear()
            others.update((r["word"], r["ids"]) for rows in part["rest"] if rows.is_valid for r in rows.as_py())
            texts = part["text"].to_pylist()
            ids, lengths = encoder(texts)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            restored = [text_of(ids[a:b].tolist()) == (t or "") for t, a, b in zip(texts, ends, ends[1:])]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([part["id"], lists, pa.array(restored, pa.bool_())], ["id", "ids", "restored"])

    return docs.mapInArrow(assemble, f"id {kind}, ids array<int>, restored boolean").withColumnRenamed("id", id)


def decoder(model_file: str) -> Callable[[list[int]], str]:
    """A function from ids to their text."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else p.replace(SPACE, " ").encode()
              for i, p in enumerate(model.id_to_piece(list(range(model.get_piece_size()))))]
    return lambda ids: b"".join(map(pieces.__getitem__, ids)).decode(errors="replace")[1:]


def decode(df: DataFrame, model_file: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add ``name``, the text that the ids in ``ids`` stand for; NULL for NULL."""

    @F.pandas_udf("string")
    def apply(values: pd.Series) -> pd.Series:
        return values.map(decoder(model_file), na_action="ignore")

    return df.withColumn(name, apply(ids))
