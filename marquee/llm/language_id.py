"""Language of documents by character models with interpolated Kneser-Ney smoothing.

Every language has a model of the characters within words, each character given the four before
it. Models are learned from a bounded sample of labelled documents and kept as sorted arrays of
gram hashes with one column per language. A text belongs to the language whose model gives the
lowest cross-entropy per character, and is rejected if even that is far above what the language's
own texts show.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import saved

ORDER = 5
DISCOUNT = 0.75
# Labelled documents that the models of one language learn from, about.
FIT_DOCS = 3000
# A text is rejected this many standard errors above its language's cross-entropy, once that has
# been raised by a fifth.
REJECT_SIGMAS = 6.0
REJECT_SHARE = 1.2
UNKNOWN = "und"
# Word scores kept per worker.
KEEP_WORDS = 200_000
# Letters, and the numerals that count as parts of words.
WORD = re.compile(r"[^\W\d_]+")
_BEGIN, _END = "\x02", "\x03"
_PLACES = np.random.default_rng(5).integers(0, 2**63, ORDER, np.uint64) * np.uint64(2) + \
    np.uint64(1)


def letters(text: str | None) -> list[str]:
    """Lower-case words of a text: runs of letters, without digits, fractions or numerals."""
    text = (text or "").lower()
    found = WORD.findall(text)
    if all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in text).split()


def padded(word: str) -> str:
    return _BEGIN * (ORDER - 1) + word + _END


def _hashes(codes: np.ndarray, size: int, skip: int = 0) -> np.ndarray:
    """Hash of the ``size`` characters before the last ``skip`` ones of each row of grams."""
    total = np.full(len(codes), size, np.uint64)
    for n in range(size):
        mixed = (codes[:, ORDER - 1 - skip - n].astype(np.uint64) + np.uint64(1)) * _PLACES[n]
        total += mixed ^ (mixed >> np.uint64(29))
    return total


@dataclass
class Models:
    """Smoothed character models of several languages over shared arrays of hashes."""

    languages: list[str]
    letters: int = 1
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    mean: np.ndarray | None = None
    spread: np.ndarray | None = None

    @classmethod
    def fit(cls, languages: list[str], lang: np.ndarray, codes: np.ndarray,
            counts: np.ndarray) -> Models:
        """From grams (rows of ``codes``) with their language's number and count.

        Below the longest order a gram counts by how many different characters come before it.
        """
        out = cls(languages, len(np.unique(codes)) + 1)
        for size in range(ORDER, 0, -1):
            gram, context = _hashes(codes, size), _hashes(codes, size - 1, 1)
            keys, at = np.unique(gram, return_inverse=True)
            shares = np.zeros((len(keys), len(languages)))
            nodes, of = np.unique(context, return_inverse=True)
            total = np.zeros((len(nodes), len(languages)))
            kinds = np.zeros_like(total)
            np.add.at(total, (of, lang), counts)
            np.add.at(kinds, (of, lang), 1)
            shares[at, lang] = (counts - DISCOUNT) / total[of, lang]
            back = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            out.grams.insert(0, (keys, np.vstack([shares, np.zeros(len(languages))])))
            out.contexts.insert(0, (nodes, np.vstack([back, np.ones(len(languages))])))
            if size > 1:
                shorter = np.stack([lang.astype(np.uint64), _hashes(codes, size - 1)], 1)
                _, first, counts = np.unique(shorter, axis=0, return_index=True,
                                             return_counts=True)
                codes, lang = codes[first], lang[first]
        return out

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word, its end included, in each language."""
        lines = [padded(w) for w in words]
        text = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, lines), np.int64, len(lines))
        starts = np.cumsum(sizes) - sizes
        events = np.ones(len(text), bool)
        for n in range(ORDER - 1):
            events[starts + n] = False
        ends = np.flatnonzero(events)
        codes = text[ends[:, None] + np.arange(1 - ORDER, 1)]
        chance = np.full((len(ends), len(self.languages)), 1 / self.letters)
        for size, (grams, contexts) in enumerate(zip(self.grams, self.contexts), 1):
            chance *= _rows(contexts, _hashes(codes, size - 1, 1))
            chance += _rows(grams, _hashes(codes, size))
        first = np.cumsum(sizes - (ORDER - 1)) - (sizes - (ORDER - 1))
        return np.add.reduceat(np.log(chance), first, axis=0)


def _rows(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """Rows of a table with sorted keys; the last row is for keys it lacks."""
    keys, rows = table
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return rows[np.where(keys[at] == wanted, at, len(keys))]


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words: Counter = Counter()
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            words.update((lang, w) for w in letters(text))
        grams: Counter = Counter()
        for (lang, word), n in words.items():
            line = padded(word)
            for k in range(len(line) - ORDER + 1):
                grams[lang, line[k:k + ORDER]] += n
        if grams:
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in grams]), pa.array([k[1] for k in grams]),
                 pa.array(list(grams.values()), pa.int64())], ["lang", "gram", "n"])


def fit_models(labelled: DataFrame, fit_docs: int = FIT_DOCS) -> Models:
    """Models of all languages in ``labelled`` (text, lang), each from about ``fit_docs`` texts.

    Which texts are taken depends on their hashes alone. Rows without text or language teach
    nothing. Only grams of the sample, whose number the sample bounds, come to the driver.
    """
    known = labelled.where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for lang, size in sizes.items():
        part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * fit_docs / size
        chosen = chosen | ((F.col("lang") == lang) & part)
    sample = saved(known.where(chosen).select("lang", "text"), "labelled")
    grams = sample.mapInArrow(_count_grams, "lang string, gram string, n bigint").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not grams.num_rows:
        return Models([])
    languages = sorted(set(grams["lang"].to_pylist()))
    number = {name: n for n, name in enumerate(languages)}
    codes = np.frombuffer("".join(grams["gram"].to_pylist()).encode("utf-32-le"), np.uint32)
    models = Models.fit(languages, np.array([number[x] for x in grams["lang"].to_pylist()]),
                        codes.reshape(-1, ORDER), grams["n"].to_numpy())
    own = _scored(sample, models, "lang").where("size > 0 and mark = guess").groupBy("guess").agg(
        (F.sum(F.col("entropy") * F.col("size")) / F.sum("size")).alias("mean"),
        F.stddev_pop("entropy").alias("one"),
        F.sqrt(F.avg(F.col("size"))).alias("root"),
    ).collect()
    models.mean = np.full(len(languages), np.inf)
    models.spread = np.zeros(len(languages))
    for row in own:
        models.mean[number[row.guess]] = row["mean"]
        models.spread[number[row.guess]] = max(row["one"] * row["root"], 1.0)
    return models


def _scored(docs: DataFrame, models: Models, mark: str) -> DataFrame:
    """(mark, guess, score, entropy, size, accepted) for each text."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Models = shared.value
        names = np.array([*own.languages, UNKNOWN], object)
        known: dict[str, int] = {}
        table = np.zeros((0, len(own.languages)))
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                texts = [letters(t) for t in batch["text"].to_pylist()]
                if len(known) > KEEP_WORDS:
                    known, table = {}, table[:0]
                new = list({w for words in texts for w in words if w not in known})
                if new and own.languages:
                    known |= {w: n for n, w in enumerate(new, len(known))}
                    table = np.vstack([table, own.word_scores(new)])
                total = np.zeros((len(texts), len(own.languages)))
                size = np.zeros(len(texts))
                for n, words in enumerate(texts):
                    if words and own.languages:
                        total[n] = table[[known[w] for w in words]].sum(0)
                        size[n] = sum(map(len, words)) + len(words)
                guess = np.full(len(texts), len(own.languages))
                score = np.zeros(len(texts))
                entropy = np.zeros(len(texts))
                accepted = np.zeros(len(texts), bool)
                if (some := np.flatnonzero(size)).size:
                    best = total[some].argmax(1)
                    top = total[some, best]
                    guess[some] = best
                    score[some] = 1 / np.exp(total[some] - top[:, None]).sum(1)
                    entropy[some] = -top / size[some]
                    if own.mean is not None:
                        accepted[some] = entropy[some] <= own.mean[best] * REJECT_SHARE + \
                            REJECT_SIGMAS * own.spread[best] / np.sqrt(size[some])
                yield pa.RecordBatch.from_arrays(
                    [batch["mark"], pa.array(names[guess], pa.string()), pa.array(score),
                     pa.array(entropy), pa.array(size.astype(np.int64)), pa.array(accepted)],
                    ["mark", "guess", "score", "entropy", "size", "accepted"])

    kind = docs.schema[mark].dataType.simpleString()
    return docs.select(F.col(mark).alias("mark"), "text").mapInArrow(
        run, f"mark {kind}, guess string, score double, entropy double, size bigint, "
             "accepted boolean")


def held_out(doc_id: Column, folds: int = 3) -> Column:
    """Documents kept from learning: the CRC-32 of the id as text leaves 1 when divided."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 1, F.lit(False))


def predict_languages(docs: DataFrame, fit_docs: int = FIT_DOCS) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, entropy, accepted) for each row of ``docs``.

    ``docs`` holds doc_id, text and lang. Models learn from text and lang of documents that are
    not held out; predictions use the text alone. ``score`` is the probability of the language
    among those learned, ``entropy`` the nats per character, and ``accepted`` is false for texts
    that fit no language. Null texts and texts without letters are ``und`` with score 0 and not
    accepted, and so is everything if nothing is labelled. Repeated rows each get their result.
    """
    models = fit_models(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"), fit_docs)
    return _scored(docs, models, "doc_id").select(
        F.col("mark").alias("doc_id"), held_out(F.col("mark")).alias("held_out"),
        F.col("guess").alias("lang_pred"), "score", "entropy", "accepted")


def with_known_language(docs: DataFrame, fit_docs: int = FIT_DOCS) -> DataFrame:
    """The rows of ``docs`` whose text fits one of the learned languages, as they came."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    models = fit_models(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"), fit_docs)
    return _scored(rows, models, "row").where("accepted").select("mark.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document of the folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    return predict_languages(docs)
