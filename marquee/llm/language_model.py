"""Log-probability of documents under a recurrent language model learned from the corpus.

Counts of all words of all learning documents give the vocabulary. The network predicts the most
frequent words one by one and all others as classes of words that end alike; within such a class
a word has its share of the counts, which includes words never seen. Texts are turned into word
numbers once. Copies of the network train side by side and are averaged after each round; every
learning document is trained on. How many copies there are and which texts each gets follows from
the texts alone, so scores don't depend on how the rows are laid out.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import gru
from marquee.llm.language_id import held_out
from marquee.session import saved

# Classes of frequent words, and words in each.
WORD_CLASSES = 32
CLASS_WORDS = 32
# Classes of the other words, by their last two bytes.
ENDINGS = 64
# Most frequent words whose counts travel with the model; the counts of others are joined.
CARRIED_WORDS = 200_000
# The learning documents are dealt over so many rounds of training, and copies of the network over
# all rounds learn from about so many words each.
TRAIN_ROUNDS = 4
COPY_WORDS = 8_000_000
# Words that run through the network in one call; long texts exceed it.
CALL_WORDS = 500_000
# Network copies averaged by one task.
AVERAGED = 32
FOLDS = 5
# Stands for the end of a text; no word holds a blank.
END = b" "


def ending(word: bytes) -> int:
    """Class of a word among those of rare words."""
    return WORD_CLASSES + xxhash.xxh32_intdigest(word[-2:]) % ENDINGS


def words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words of texts, for each token the place of its word among them, and the number of
    tokens of each text. Only A-Z are lowered, and each text's last token is its end."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # The blank behind the last word leaves an empty word, which stands for the end.
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(texts, "", " "))
    parts = pc.ascii_split_whitespace(texts)
    found = parts.flatten().dictionary_encode()
    return ([w or END for w in found.dictionary.cast(pa.binary()).to_pylist()],
            found.indices.to_numpy(), parts.value_lengths().to_numpy())


def word_key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - 2**63


@dataclass
class Vocabulary:
    """The most frequent words with their counts, and totals over all words."""

    words: list[bytes]
    counts: np.ndarray
    tokens: int
    distinct: int
    ending_tokens: np.ndarray
    ending_words: np.ndarray

    def __post_init__(self) -> None:
        head = WORD_CLASSES * CLASS_WORDS
        self.number = {w: n for n, w in enumerate(self.words)}
        self.kind = np.array([n % WORD_CLASSES if n < head else ending(w)
                              for n, w in enumerate(self.words)], np.int64)
        # Log of each word's share of its class; head words are the network's to tell apart.
        self.total = self.ending_tokens + 0.5 * (self.ending_words + 1)
        self.share = np.log10(self.counts + 0.5)
        tail = np.arange(len(self.words)) >= head
        self.share[tail] -= np.log10(self.total[self.kind[tail] - WORD_CLASSES])
        self.share[~tail] = 0
        self.base = np.log10(self.counts + 0.5) - self.base_total
        # One more entry, which words that are not carried point to.
        self.kind, self.share, self.base = (
            np.append(a, 0) for a in (self.kind, self.share, self.base))

    @property
    def base_total(self) -> float:
        return float(np.log10(self.tokens + 0.5 * (self.distinct + 1)))

    def new_network(self) -> dict:
        head = WORD_CLASSES * CLASS_WORDS
        counts = np.full(head, 0.0)
        counts[:min(head, len(self.counts))] = self.counts[:head]
        by_class = counts.reshape(CLASS_WORDS, WORD_CLASSES).T + 0.5
        classes = np.concatenate([by_class.sum(1), self.total])
        return gru.new_weights(head + ENDINGS, classes / classes.sum(),
                               by_class / by_class.sum(1, keepdims=True))

    def encoded(self, words: list[bytes]) -> tuple[np.ndarray, ...]:
        """Number (-1: not carried), class and network input of every word."""
        get = self.number.get
        number = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        kind = self.kind[number]
        for at in np.flatnonzero(number < 0).tolist():
            kind[at] = ending(words[at])
        given = np.where(kind < WORD_CLASSES, number,
                         WORD_CLASSES * CLASS_WORDS + kind - WORD_CLASSES)
        return number, kind, given


def class_and_place(given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each network input, and its place in the class."""
    rare = given - WORD_CLASSES * CLASS_WORDS
    return (np.where(rare < 0, given % WORD_CLASSES, rare + WORD_CLASSES),
            np.where(rare < 0, given // WORD_CLASSES, 0))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct, places, _ = words(batch.column(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array([word_key(w) for w in distinct], pa.int64()), pa.array(distinct, pa.binary()),
             pa.array([ending(w) - WORD_CLASSES for w in distinct], pa.int32()),
             pa.array(np.bincount(places, minlength=len(distinct)), pa.int64())],
            ["word_key", "word", "ending", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """(word_key, word, ending, n) for each distinct word of ``texts`` (text)."""
    return texts.mapInArrow(
        _count_words, "word_key bigint, word binary, ending int, n bigint").groupBy(
        "word_key", "word", "ending").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int, least: int) -> DataFrame:
    """(word, n) of the most frequent words in order: at most ``most`` and, where there are as many,
    at least ``least``.

    A histogram of the counts tells from which count on words are taken, so that no task sorts all.
    """
    size = F.floor(F.log2("n") * 64)
    taken, cut = 0, None
    for row in sorted(counts.groupBy(size.alias("size")).agg(F.count("*").alias("v")).collect(),
                      reverse=True):
        taken += row.v
        if taken > most:
            break
        cut = row.size
        enough = taken >= least
    else:
        enough = True
    ranked = [F.desc("n"), "word"]
    if cut is None or not enough:
        return counts.orderBy(*ranked).limit(least).select("word", "n")
    return counts.where(size >= cut).orderBy(*ranked).select("word", "n")


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """The carried part of a word count table; everything else comes as totals."""
    top = frequent_words(counts, CARRIED_WORDS, WORD_CLASSES * CLASS_WORDS).toArrow()
    head = top["word"].to_pylist()[:WORD_CLASSES * CLASS_WORDS]
    tokens, distinct = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        tokens[row.ending], distinct[row.ending] = row.n, row.v
    all_tokens, all_words = int(tokens.sum()), int(distinct.sum())
    for word, n in zip(head, top["n"].to_pylist()):
        tokens[ending(word) - WORD_CLASSES] -= n
        distinct[ending(word) - WORD_CLASSES] -= 1
    return Vocabulary(top["word"].to_pylist(), top["n"].to_numpy().astype(np.float64),
                      all_tokens, all_words, tokens, distinct)


def _end_input(vocabulary: Vocabulary) -> int:
    return int(vocabulary.encoded([END])[2][0])


def _encode(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                distinct, places, sizes = words(batch["text"])
                number, kind, given = own.encoded(distinct)
                carried = number >= 0
                share = np.where(carried, own.share[number], 0)
                base = np.where(carried, own.base[number], -own.base_total)
                rare = np.flatnonzero(~carried)
                share[rare] -= np.log10(own.total[kind[rare] - WORD_CLASSES])
                keys = np.zeros(len(distinct), np.int64)
                keys[rare] = [word_key(distinct[n]) for n in rare.tolist()]
                # From distinct words to the tokens of all texts.
                carried, share, base, given = (
                    x[places] for x in (carried, share, base, given.astype(np.int16)))
                rare = np.flatnonzero(~carried)
                keys = keys[places[rare]]
                starts = np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], pa.array(sizes, pa.int64()),
                     pa.array(np.add.reduceat(carried, starts, dtype=np.int64)),
                     pa.array(np.add.reduceat(base, starts)),
                     pa.array(np.add.reduceat(share, starts)),
                     pa.array(np.split(keys, np.searchsorted(rare, starts[1:])),
                              pa.list_(pa.int64())),
                     pa.array([x.tobytes() for x in np.split(given, starts[1:])], pa.binary())],
                    ["row", "n_tokens", "n_known", "base_score", "share", "rare", "inputs"])
    return run


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Network inputs of each text of ``docs`` (doc_id, text), and what its words' counts give.

    Within a partition, texts of like length follow each other, as they run through the network
    side by side.
    """
    rows = docs.select(F.struct(F.col("doc_id"), F.xxhash64("doc_id", "text").alias("text_key"))
                       .alias("row"), "text")
    return rows.mapInArrow(
        _encode(docs.sparkSession.sparkContext.broadcast(vocabulary)),
        "row struct<doc_id: bigint, text_key: bigint>, n_tokens bigint, n_known bigint, "
        "base_score double, share double, rare array<bigint>, inputs binary").sortWithinPartitions(
        F.desc("n_tokens"))


def _calls(inputs: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Joined inputs of as many texts as run through the network together, and their sizes."""
    texts, size = [], 0
    for packed in inputs:
        texts.append(np.frombuffer(packed, np.int16))
        size += len(texts[-1])
        if size >= CALL_WORDS:
            yield np.concatenate(texts).astype(np.int64), np.array([len(t) for t in texts])
            texts, size = [], 0
    if texts:
        yield np.concatenate(texts).astype(np.int64), np.array([len(t) for t in texts])


def _average(copies: Iterable[tuple[bytes, int]]) -> tuple[tuple[dict, dict], int]:
    """Weights and step sizes of several networks, each counted by its words."""
    totals, tokens = ({}, {}), 0
    for packed, n in copies:
        for total, part in zip(totals, pickle.loads(packed)):
            for name, values in part.items():
                total[name] = total.get(name, 0) + values * np.float64(n)
        tokens += n
    return tuple({k: (v / tokens).astype(np.float32) for k, v in total.items()}
                 for total in totals), tokens


def train_network(encoded: DataFrame, vocabulary: Vocabulary) -> dict:
    """Weights learned from all texts of ``encoded``, each in one of the rounds."""
    spark = encoded.sparkSession
    end = _end_input(vocabulary)
    network = vocabulary.new_network(), {}
    schema = "copy bigint, weights binary, tokens bigint"
    copies = 1 + vocabulary.tokens // COPY_WORDS
    key = F.col("row.text_key")
    for turn in range(TRAIN_ROUNDS):
        start = spark.sparkContext.broadcast(network)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in zip(batch["copy"].to_pylist(),
                                                            batch["inputs"].to_pylist()))
            for copy, texts in groupby(rows, lambda row: row[0]):
                weights, memory = ({k: v.copy() for k, v in x.items()} for x in start.value)
                seen = 0
                for given, sizes in _calls(inputs for _, inputs in texts):
                    gru.train(weights, given, sizes, *class_and_place(given), end, memory)
                    seen += len(given)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([copy]), pa.array([pickle.dumps((weights, memory))]),
                     pa.array([seen])], ["copy", "weights", "tokens"])

        def merge(table: pa.Table) -> pa.Table:
            table = table.sort_by("copy")
            own, seen = _average(zip(table["weights"].to_pylist(), table["tokens"].to_pylist()))
            return pa.table({"copy": [table["copy"][0].as_py() // AVERAGED],
                             "weights": [pickle.dumps(own)], "tokens": [seen]})

        trained = saved(
            encoded.where(F.pmod(key, F.lit(TRAIN_ROUNDS)) == turn)
            .select(F.pmod(F.xxhash64(key), F.lit(copies)).alias("copy"), key.alias("key"), "inputs")
            .repartition(copies, "copy").sortWithinPartitions("copy", "key")
            .select("copy", "inputs").mapInArrow(run, schema), "networks")
        left = copies
        while left > AVERAGED:
            trained = saved(trained.groupBy(F.floor(F.col("copy") / AVERAGED).alias("group"))
                            .applyInArrow(merge, schema), "networks")
            left = -(-left // AVERAGED)
        rows = trained.orderBy("copy").collect()
        if rows:
            network = _average((bytes(r.weights), r.tokens) for r in rows)[0]
    return network[0]


def _score(network, end: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for given, sizes in _calls(batch["inputs"].to_pylist()):
                found = gru.text_scores(network.value, given, sizes, *class_and_place(given), end)
                scores.append(np.add.reduceat(found, np.cumsum(sizes) - sizes) / np.log(10))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.concatenate(scores))],
                [*batch.schema.names[:-1], "network_score"])
    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each document.

    ``docs`` has doc_id and text. Held-out documents teach nothing. Words are lower-cased (A-Z)
    and parted by white space, and the end of a text counts as a token. ``score`` is the model's
    log10 probability of the whole text, ``base_score`` that of its words' smoothed frequencies
    and ``n_known`` the number of its tokens that learning documents have. A null text is empty,
    which leaves its end; repeated rows are scored and counted as often as they come. If there is
    nothing to learn from, all words are unknown.
    """
    spark = docs.sparkSession
    counts = saved(count_words(
        docs.where(~held_out(F.col("doc_id"), FOLDS)).select("text")), "counts")
    vocabulary = build_vocabulary(counts)
    encoded = saved(encode(docs, vocabulary), "encoded")
    network = train_network(encoded.where(~held_out(F.col("row.doc_id"), FOLDS)), vocabulary)
    scored = encoded.select(
        "row", "n_tokens", "n_known", "base_score", "share", F.size("rare").alias("n_rare"),
        "inputs").mapInArrow(
        _score(spark.sparkContext.broadcast(network), _end_input(vocabulary)),
        "row struct<doc_id: bigint, text_key: bigint>, n_tokens bigint, n_known bigint, "
        "base_score double, share double, n_rare int, network_score double")
    # Words whose counts did not travel: each document's are counted, then looked up.
    unseen = float(np.log10(0.5))
    rare = encoded.where(F.size("rare") > 0).select("row.text_key", "rare").dropDuplicates(
        ["text_key"]).select("text_key", F.explode("rare").alias("word_key")).groupBy(
        "text_key", "word_key").agg(F.count("*").alias("times"))
    found = rare.join(counts.select("word_key", "n"), "word_key").groupBy("text_key").agg(
        F.sum("times").alias("known"),
        F.sum(F.col("times") * (F.log10(F.col("n") + 0.5) - unseen)).alias("gain"))
    gain = F.coalesce("gain", F.lit(0.0)) + F.col("n_rare") * unseen
    return scored.join(found, scored.row.text_key == found.text_key, "left").select(
        "row.doc_id", held_out(F.col("row.doc_id"), FOLDS).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + gain).alias("base_score"),
        (F.col("network_score") + F.col("share") + gain).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents of the folder ``root``."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", "text"))
