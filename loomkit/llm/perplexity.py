"""Language-model scores: how well texts agree with the rest of the corpus.

The model predicts a text bit by bit.  Several predictors look up what followed
the last 0 to 4 bytes in the training texts; their log odds are summed with
weights that depend on how many of the contexts are known, learned online over
the corpus.  Counts are exact: every context has its own rows in a table that
grows with the corpus.  A unigram score over whole words stands beside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm import arrays
from loomkit.llm.language import held_out
from loomkit.session import work_dir
from loomkit.sources.tables import read_table

ORDERS = 5
FREQUENT_WORDS = 100_000
FREQUENT_CONTEXTS = 1 << 19
STEP, BATCH = 0.05, 4096
#: Bytes of text counted at a time; larger slices merge more repeats before the shuffle.
SLICE_BYTES = 4 << 20


class Counts(NamedTuple):
    """How often each byte followed each context of one length."""

    known: np.ndarray  # context << 8 | byte, in order
    sums: np.ndarray   # occurrences of all values before each, and of all


# ------------------------------------------------------------ byte contexts

def byte_contexts(text: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and a closing 0 per text, preceded by up to four bytes of the same text.

    Returns the packed values and where each text's values begin.
    """
    n = len(text.offsets) - 1
    first = text.offsets + np.arange(n + 1)
    data = np.zeros(first[-1], np.uint64)
    data[np.arange(len(text.data)) + np.repeat(np.arange(n), np.diff(text.offsets))] = text.data
    age = np.arange(len(data)) - np.repeat(first[:-1], np.diff(first))
    packed = data.copy()
    for k in range(1, ORDERS):
        packed[k:] |= np.where(age[k:] >= k, data[:-k], 0) << np.uint64(8 * k)
    return packed, first


def counted(packed: np.ndarray, n: np.ndarray, order: int) -> Counts:
    """Counts of the contexts of ``order`` bytes from packed values and their occurrences."""
    known, at = np.unique(packed & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
    return Counts(known, np.concatenate([[0.0], np.cumsum(np.bincount(at, n, len(known)))]))


def bits_seen(packed: np.ndarray, orders: list[Counts]) -> np.ndarray:
    """bits x orders x values x 2: how often a 0 and a 1 stood at each bit of the last byte, after the same start."""
    seen = np.zeros((8, len(orders), len(packed), 2))
    for order, (known, sums) in enumerate(orders):
        before = lambda value, known=known, sums=sums: sums[np.searchsorted(known, value)]
        low = packed & ((1 << 8 * (order + 1)) - 256)
        left, right = before(low), before(low + 256)
        for bit in range(8):
            half = 128 >> bit
            middle = before(low + half)
            seen[bit, order, :, 0], seen[bit, order, :, 1] = middle - left, right - middle
            one = packed & half > 0
            low = low + half * one
            left, right = np.where(one, middle, left), np.where(one, right, middle)
    return seen


def _inputs(seen: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of a 1 by each order, and the row of weights for the number of orders that know the context."""
    return np.log((seen[..., 1] + 0.05) / (seen[..., 0] + 0.05)), (seen.sum(axis=2) > 0).sum(axis=0) * 8 + bit


def log10_probability(packed: np.ndarray, orders: list[Counts], weights: np.ndarray) -> np.ndarray:
    """log10 of the probability of each packed value's last byte, given the bytes before it."""
    total = np.zeros(len(packed))
    for bit, seen in enumerate(bits_seen(packed, orders)):
        odds, gate = _inputs(seen, bit)
        mixed = np.einsum("on,no->n", odds, weights[gate])
        total -= np.logaddexp(0, np.where(packed >> (7 - bit) & 1 == 1, -mixed, mixed))
    return total / np.log(10)


# ----------------------------------------------------------------- training

def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in arrays.slices(batch["text"], SLICE_BYTES):
            text = arrays.texts(batch["text"].slice(a, b - a))
            packed, _ = byte_contexts(text._replace(data=arrays.lower_ascii(text.data)))
            values, n = np.unique(packed, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], names=["packed", "n"])


def _whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rows (packed, n, asked) cut only where the last three bytes of context change: at most 65,536 are held back."""
    kept = np.zeros((3, 0), np.int64)
    for batch in batches:
        kept = np.concatenate([kept, np.stack([batch[name].to_numpy() for name in ("packed", "n", "asked")])], axis=1)
        context = kept[0] >> 8 & 0xFFFFFF
        cuts = np.flatnonzero(context[1:] != context[:-1])
        if len(cuts):
            yield kept[:, :cuts[-1] + 1]
            kept = kept[:, cuts[-1] + 1:]
    if kept.size:
        yield kept


def _orders(packed: np.ndarray, n: np.ndarray, short: list[Counts]) -> list[Counts]:
    return [*short, *(counted(packed, n, order) for order in range(len(short), ORDERS))]


def _learn(weights: np.ndarray, packed: np.ndarray, n: np.ndarray, orders: list[Counts]) -> None:
    """One online pass in mixed order, each value counted without one of its own occurrences."""
    mixed_up = np.argsort(arrays.mix(packed.view(np.uint64)))
    for start in range(0, len(packed), BATCH):
        chosen = mixed_up[start:start + BATCH]
        values, own = packed[chosen], n[chosen]
        for bit, seen in enumerate(bits_seen(values, orders)):
            value = values >> (7 - bit) & 1
            seen[:, np.arange(len(own)), value] -= 1
            odds, gate = _inputs(seen, bit)
            mixed = np.clip(np.einsum("on,no->n", odds, weights[gate]), -30, 30)
            error = (value - 1 / (1 + np.exp(-mixed))) * own
            mass = np.bincount(gate, own, len(weights))
            step = np.stack([np.bincount(gate, error * o, len(weights)) for o in odds], axis=1)
            weights += STEP * step / np.maximum(mass, 1)[:, None]


def context_scores(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """(packed, asked, score): each byte of ``docs`` with its context, how often it occurs and its log10 probability.

    Null texts count as empty.  The table has a row for every different value.
    Contexts of up to two bytes travel with the tasks (2**24 values at most);
    those of three and four bytes are counted where their rows meet.
    """
    spark = docs.sparkSession
    count = lambda rows: rows.select(rows[text].alias("text")).mapInArrow(_count_contexts, "packed long, n long")
    both = count(training).withColumn("asked", F.lit(0).cast("long")).unionByName(
        count(docs).select("packed", F.lit(0).cast("long").alias("n"), F.col("n").alias("asked")))
    path = work_dir(spark, "contexts")
    both.groupBy("packed").agg(F.sum("n").alias("n"), F.sum("asked").alias("asked")).write.parquet(path)
    contexts = spark.read.schema("packed long, n long, asked long").parquet(path)
    few = contexts.where("n > 0").groupBy(F.col("packed").bitwiseAND(0xFFFFFF).alias("packed")).agg(F.sum("n").alias("n")).toArrow()
    shipped = spark.sparkContext.broadcast([counted(few["packed"].to_numpy(), few["n"].to_numpy(), k) for k in range(3)])
    context = F.shiftright("packed", 8).bitwiseAND(0xFFFFFF)
    together = contexts.repartition(context).sortWithinPartitions(F.xxhash64(context), context)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.full(((ORDERS + 1) * 8, ORDERS), 0.3)
        for packed, n, _ in _whole_contexts(batches):
            _learn(weights, packed[n > 0], n[n > 0], _orders(packed, n, shipped.value))
        gate, order = np.indices(weights.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(gate), pa.array(order), pa.array(weights.ravel())],
                                         names=["gate", "input", "weight"])

    weights = np.full(((ORDERS + 1) * 8, ORDERS), 0.3)
    learned = together.mapInArrow(learn, "gate long, input long, weight double")
    for row in learned.groupBy("gate", "input").agg(F.avg("weight").alias("weight")).collect():
        weights[row.gate, row.input] = row.weight

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed, n, asked in _whole_contexts(batches):
            orders, wanted = _orders(packed, n, shipped.value), asked > 0
            scores = log10_probability(packed[wanted], orders, weights)
            yield pa.RecordBatch.from_arrays([pa.array(packed[wanted]), pa.array(asked[wanted]), pa.array(scores)],
                                             names=["packed", "asked", "score"])

    path = work_dir(spark, "context-scores")
    together.mapInArrow(judge, "packed long, asked long, score double").write.parquet(path)
    shipped.unpersist()
    return spark.read.schema("packed long, asked long, score double").parquet(path)


def _most_frequent(scores: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Values and scores of the contexts that occur most often, at most ``limit``."""
    level = F.floor(F.log2("asked") * 4)
    least, total = None, 0
    for row in sorted(scores.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += row["count"]
        if total > limit:
            break
        least = row.level
    top = scores.where(level >= least if least is not None else F.lit(False)).select("packed", "score").toArrow().sort_by("packed")
    return top["packed"].to_numpy(), top["score"].to_numpy()


# -------------------------------------------------------------------- words

def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text = arrays.texts(column)
    text = text._replace(data=arrays.lower_ascii(text.data))
    words = arrays.find_words(text)
    return arrays.RangeHash(text.data)(words.starts, words.ends).view(np.int64), words.first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in arrays.slices(batch["text"], SLICE_BYTES):
            words, n = np.unique(_words(batch["text"].slice(a, b - a))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])


def score(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every row of ``docs`` by what ``training`` (same text column) teaches.

    Returns ``id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-half unigram log10
    probability of the tokens) and ``score`` (log10 probability of the bytes by
    the context-mixing model).  Case of A-Z is ignored.  A null or empty text is
    just its end; repeated rows each get their scores; without training rows all
    bits are even odds.  What is known of the most frequent words and contexts
    travels with the tasks, all others are joined, so none of them gathers more
    than a small share.
    """
    spark = docs.sparkSession
    contexts = context_scores(docs, training, text)
    usual = spark.sparkContext.broadcast(_most_frequent(contexts, FREQUENT_CONTEXTS))
    path = work_dir(spark, "words")
    (training.select(training[text].alias("text")).mapInArrow(_count_words, "word long, n long")
     .groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path))
    counts = spark.read.schema("word long, n long").parquet(path)
    ends = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().sort_by("word")
    frequent = spark.sparkContext.broadcast((top["word"].to_numpy(), top["n"].to_numpy()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        known, times = frequent.value
        usual_contexts, usual_scores = usual.value
        for batch in batches:
            for a, b in arrays.slices(batch["text"], SLICE_BYTES):
                part = batch["text"].slice(a, b - a)
                words, first = _words(part)
                doc = np.repeat(np.arange(b - a), np.diff(first))
                at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                hit = known[at] == words if len(known) else np.zeros(len(words), bool)
                sums = np.bincount(doc[hit], np.log10(times[at[hit]] + 0.5), b - a).astype(float)
                rest = words[~hit]
                limits = np.concatenate([[0], np.cumsum(np.bincount(doc[~hit], minlength=b - a))])
                text_ = arrays.texts(part)
                packed, begin = byte_contexts(text_._replace(data=arrays.lower_ascii(text_.data)))
                values, which = np.unique(packed, return_inverse=True)
                values = values.view(np.int64)
                scores, common = np.zeros(len(values)), np.zeros(len(values), bool)
                if len(usual_contexts):
                    place = np.minimum(np.searchsorted(usual_contexts, values), len(usual_contexts) - 1)
                    common = usual_contexts[place] == values
                    scores[common] = usual_scores[place[common]]
                scores = np.add.reduceat(scores[which], begin[:-1])
                other = ~common[which]
                cuts = np.concatenate([[0], np.cumsum(other)])[begin]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(b - a)), batch["id"].slice(a, b - a), pa.array(np.diff(first) + 1),
                     pa.array(np.bincount(doc[hit], minlength=b - a)), pa.array(sums), pa.array(scores),
                     pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(rest)),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values[which[other]]))], names=names)
                row += b - a

    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = (f"row long, id {id_type}, n_tokens long, n_frequent long, frequent_sum double, score double, "
              "rare array<long>, rare_contexts array<long>")
    names = [field.split()[0] for field in schema.split(", ")]
    path = work_dir(spark, "scores")
    docs.select(docs[doc_id].alias("id"), docs[text].alias("text")).mapInArrow(measure, schema).write.parquet(path)
    measured = spark.read.schema(schema).parquet(path)
    words = measured.select("row", F.explode("rare").alias("word")).join(counts, "word").select(
        "row", F.lit(1).alias("word"), F.log10(F.col("n") + 0.5).alias("base"), F.lit(0.0).alias("rest"))
    others = measured.select("row", F.explode("rare_contexts").alias("packed")).join(contexts, "packed").select(
        "row", F.lit(0).alias("word"), F.lit(0.0).alias("base"), F.col("score").alias("rest"))
    rare = words.unionByName(others).groupBy("row").agg(
        F.sum("word").alias("n_rare"), F.sum("base").alias("rare_sum"), F.sum("rest").alias("rest"))
    end = F.log10(F.lit(ends + 0.5))
    unseen = F.log10(F.lit(0.5)) * (F.col("n_tokens") - 1 - F.col("n_frequent") - F.coalesce("n_rare", F.lit(0)))
    base = (F.col("frequent_sum") + F.coalesce("rare_sum", F.lit(0.0)) + end + unseen
            - F.col("n_tokens") * F.log10(F.lit(total + 0.5 * (distinct + 1))))
    return measured.drop("rare", "rare_contexts").join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document scored by the documents of the folds that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    fold = held_out(F.col("doc_id"), 5, 1)
    scored = score(docs, docs.where(~fold))
    return scored.select(F.col("id").alias("doc_id"), held_out(F.col("id"), 5, 1).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")
