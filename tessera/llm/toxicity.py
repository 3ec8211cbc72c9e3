"""Scores texts for toxicity with a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target, negation, report, or none of these. Four small
machines follow a clause: whether it named a target, whether a negation stands close before, whether
speech is being reported, and whether an insult still waits for its target. They are composed into
one transducer, which reads each clause once and emits an event for every insult or threat together
with the state of the other machines, so that "you idiot" and "he said she is no idiot" differ.

The lexicon is fitted on labelled texts: next to the common words below it takes beginnings of words
that stand in toxic texts far more often than chance allows. Event weights come from a logistic
regression on the same texts. At most `sample` labelled rows are used, chosen by a hash of doc_id.

Null and empty texts have no events and get the score of a text without any. Without labelled rows
of both kinds the weights are those of START_WEIGHT. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import checkpointed, packed
from tessera.session import ship_package

SAMPLE = 40_000
THRESHOLD = 0.3
START_WEIGHT = 2.0
REMEMBERED = 500_000

# Common words of the grammar in English, German, French and Spanish.
INSULTS = "idiot idiots moron morons stupid scum loser losers worthless pathetic trash disgusting dumbass arschloch vollidiot connard salope imbécile gilipollas pendejo estúpido"
THREATS = "kill murder strangle umbringen töten abstechen tuer égorger matar matarte degollar"
TARGETS = "you your yours yourself he she they them him her du dich dir ihr euch tu toi vous lui elle eux tú ti usted ustedes ella ellos"
NEGATIONS = "not no never nobody isn aren wasn don nicht kein keine keiner nie pas jamais aucun nunca jamás ningún"
REPORTS = "said says wrote writes called quoted reported sagte schrieb nannte berichtete dit écrit appelé dijo escribió llamó"

BREAK, NONE, INSULT, THREAT, TARGET, NEGATION, REPORT = range(7)
SYMBOLS = {
    word: symbol
    for symbol, text in ((REPORT, REPORTS), (NEGATION, NEGATIONS), (TARGET, TARGETS), (THREAT, THREATS), (INSULT, INSULTS))
    for word in text.split()
}
# Words, and the marks that end a clause.
_TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")
NEGATION_REACH = 3


# Each machine is a transition function of (state, symbol); states count from 0, the start.
def _target(state: int, symbol: int) -> int:
    return 1 if symbol == TARGET else state


def _negation(state: int, symbol: int) -> int:
    return NEGATION_REACH if symbol == NEGATION else max(0, state - 1)


def _report(state: int, symbol: int) -> int:
    return 1 if symbol == REPORT else state


def _waiting(state: int, symbol: int) -> int:
    return {INSULT: 1, TARGET: 0}.get(symbol, state)


def compose() -> tuple[list[list[int]], list[list[int]], int]:
    """The composed transducer: next state and event (-1: none) by state and symbol, and the number of events."""
    states = list(product(range(2), range(NEGATION_REACH + 1), range(2), range(2)))
    place = {state: i for i, state in enumerate(states)}
    events: dict[tuple, int] = {}
    moves, emits = [], []
    for target, negation, report, waiting in states:
        move, emit = [], []
        for symbol in range(7):
            move.append(
                place[_target(target, symbol), _negation(negation, symbol), _report(report, symbol), _waiting(waiting, symbol)]
                if symbol != BREAK
                else 0
            )
            context = None
            if symbol in (INSULT, THREAT):
                context = (symbol, target, negation > 0, report)
            elif symbol == TARGET and waiting:
                context = (symbol, report)
            emit.append(-1 if context is None else events.setdefault(context, len(events)))
        moves.append(move)
        emits.append(emit)
    return moves, emits, len(events)


MOVES, EMITS, EVENTS = compose()


class Lexicon:
    """Symbols of words: whole words of the grammar, and learned beginnings ("$" ends a word)."""

    def __init__(self, beginnings: set[str]):
        self.beginnings = beginnings
        self.sizes = sorted({len(b) for b in beginnings})
        self.known: dict[str, int] = {}

    def symbol(self, word: str) -> int:
        if len(word) == 1 and not word.isalpha():
            return BREAK
        closed = word + "$"
        learned = any(closed[:n] in self.beginnings for n in self.sizes)
        return INSULT if learned else SYMBOLS.get(word, NONE)

    def read(self, text: str) -> bytes:
        tokens = _TOKEN.findall(text.lower())
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(tokens).difference(known):
            known[word] = self.symbol(word)
        return bytes([known[t] for t in tokens])


def events(text: str | None, lexicon: Lexicon) -> np.ndarray:
    """How often each event occurs in the text, on a logarithmic scale."""
    counts = np.zeros(EVENTS)
    symbols = lexicon.read(text) if text else b""
    if INSULT in symbols or THREAT in symbols:
        for clause in symbols.split(bytes([BREAK])):
            if INSULT in clause or THREAT in clause:
                state = 0
                for symbol in clause:
                    if EMITS[state][symbol] >= 0:
                        counts[EMITS[state][symbol]] += 1
                    state = MOVES[state][symbol]
    return np.log1p(counts)


def learn_beginnings(labelled: DataFrame) -> set[str]:
    """Beginnings of words that mark toxic rows of `labelled` (text, toxic), the shortest that do."""
    totals = labelled.agg(F.count("*"), F.sum("toxic")).first()
    rows, toxic = totals[0], totals[1] or 0
    if not 0 < toxic < rows:
        return set()
    share = toxic / rows
    tokens = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    words = (
        labelled.select("toxic", F.explode(tokens).alias("word"))
        .where("word != ''")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    )
    closed = F.concat("word", F.lit("$"))
    cuts = F.transform(F.sequence(F.least(F.lit(4), F.length(closed)), F.least(F.lit(9), F.length(closed))), lambda n: F.substring(closed, F.lit(1), n))
    beginnings = checkpointed(
        words.select("toxic", "n", F.explode(F.array_distinct(F.array_append(cuts, closed))).alias("beginning"))
        .groupBy("beginning")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .where("toxic >= 4")
    )
    # Evidence in nats against chance, for a beginning found almost only in toxic rows.
    t, n = F.col("toxic"), F.col("n")
    evidence = t * F.log(t / (n * F.lit(share))) + (n - t) * F.log(F.greatest(n - t, F.lit(1)) / (n * F.lit(1 - share)))
    needed = float(np.log(max(1, beginnings.count())) + 4)
    found = {r[0] for r in beginnings.where((t >= n * 0.9) & (evidence > needed)).select("beginning").collect()}
    return {b for b in found if not any(b[:i] in found for i in range(1, len(b)))}


def fit_weights(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton steps; the last weight is the constant."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.append(np.full(features.shape[1], START_WEIGHT), -3.0)
    if not 0 < toxic.sum() < len(toxic):
        return weights
    ridge = np.diag(np.append(np.full(features.shape[1], 0.5), 1e-6))
    centre = np.append(np.full(features.shape[1], START_WEIGHT), 0.0)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + ridge @ (weights - centre)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge, slope)
        weights = weights - np.clip(step, -2, 2)
    return weights


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[set[str], np.ndarray]:
    """Lexicon and event weights from `labels` (doc_id, toxic) of rows in `docs`."""
    ship_package(docs.sparkSession)
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    # At most `sample` rows of two numbers.
    labelled = checkpointed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    beginnings = learn_beginnings(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))

    @F.arrow_udf("array<double>")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(beginnings)
        for batch in batches:
            yield pa.array(((events(t.as_py(), lexicon)) for t in batch), pa.list_(pa.float64()))

    counted = labelled.select("toxic", measured("text").alias("events")).groupBy("toxic", "events").count().toPandas()
    if counted.empty:
        return beginnings, fit_weights(np.zeros((0, EVENTS)), np.zeros(0))
    each = counted.loc[counted.index.repeat(counted["count"])]
    return beginnings, fit_weights(np.array(each["events"].tolist()), each["toxic"].to_numpy(dtype=float))


def scorer(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Column:
    """A function of a text column: the probability that the text is toxic."""
    beginnings, weights = train(docs, labels, sample)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(beginnings)
        for batch in batches:
            found = np.array([events(t.as_py(), lexicon) @ weights[:-1] for t in batch], dtype=float)
            yield pa.array(1 / (1 + np.exp(-np.clip(found + weights[-1], -30, 30))))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, sample: int = SAMPLE) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted. Labels of held-out rows are not used."""
    score = scorer(docs, labels.where(~F.coalesce(held_out, F.lit(False))), sample)
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The rows of `docs` that are not predicted toxic, whole."""
    score = scorer(docs, labels, sample)
    return packed(docs).withColumn("score", score(F.col("doc.text"))).where(F.col("score") < THRESHOLD).select("doc.*")
