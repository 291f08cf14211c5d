"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weighted, hashed character n-grams; a term's frequency is
its share of the text's n-grams, so that the score of a text is an average over
its n-grams and long texts need no more memory than short ones.  Weights are
learned by the follow-the-regularised-leader rule with elastic-net penalties,
which leaves most of them at zero.  A temperature, fitted on rows held back
from training, turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histsnap.llm.common import read_table

BUCKETS = 1 << 16
SCALE = 100.0  # brings shares of n-grams near 1


def ngrams(text: str) -> np.ndarray:
    """Buckets of all runs of one to three characters, in lower case."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1)
    two = c[:-1] * np.uint32(0x01000193) + c[1:]
    three = two[:-1] * np.uint32(0x01000193) + c[2:]
    return np.concatenate([c * np.uint32(0x9E3779B1), two * np.uint32(0x85EBCA6B), three * np.uint32(0xC2B2AE35)]) >> np.uint32(16)


def has_letter(text: str | None) -> bool:
    return bool(text) and next(filter(str.isalpha, text), None) is not None


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # buckets x languages, IDF included
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ("und", 0) for a text
        without letters or a model without languages."""
        if not self.languages or not has_letter(text):
            return "und", 0.0
        p = softmax((self.weights[ngrams(text)].mean(axis=0, dtype=np.float64) + self.bias) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(examples: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 4, rate: float = 0.3, l1: float = 0.002, l2: float = 0.001) -> LanguageModel:
    """Learn from (language, buckets, shares).  Every fifth example only sets
    the temperature."""
    languages = sorted({e[0] for e in examples})
    number = {l: i for i, l in enumerate(languages)}
    train = [e for i, e in enumerate(examples) if i % 5 or len(examples) < 10]
    held = [e for i, e in enumerate(examples) if not i % 5]
    seen = np.zeros(BUCKETS)
    for _, at, _ in train:
        seen[at] += 1
    idf = np.log((1 + len(train)) / (1 + seen)) + 1
    z, n, w = (np.zeros((BUCKETS + 1, len(languages))) for _ in range(3))  # the last row is the bias
    order = np.random.default_rng(3)
    for _ in range(epochs):
        for e in order.permutation(len(train)):
            lang, at, share = train[e]
            x = np.append(share * idf[at] * SCALE, 1.0)[:, None]
            rows = np.append(at, BUCKETS)
            error = softmax((w[rows] * x).sum(axis=0))
            error[number[lang]] -= 1
            g = x * error
            more = np.sqrt(n[rows] + g * g)
            z[rows] += g - (more - np.sqrt(n[rows])) / rate * w[rows]
            n[rows] += g * g
            shrunk = np.sign(z[rows]) * np.maximum(np.abs(z[rows]) - l1, 0)
            w[rows] = -shrunk / ((1 + more) / rate + l2)
    weights = (w[:-1] * idf[:, None] * SCALE).astype(np.float32)
    model = LanguageModel(languages, weights, w[-1], 1.0)
    if held:
        scores = np.array([(share.astype(np.float64)[:, None] * weights[at]).sum(axis=0) + model.bias for _, at, share in held])
        right = np.array([number[e[0]] for e in held])
        # n right answers still leave room for an error rate of about 1 / n
        doubt = 1 / (len(held) + 2)
        target = np.full(scores.shape, doubt / scores.shape[1])
        target[np.arange(len(held)), right] += 1 - doubt
        loss = lambda t: -(target * np.log(softmax(scores / t) + 1e-300)).sum()
        model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return model


def labelled_examples(docs: DataFrame, sample: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """N-gram shares of at most ``sample`` labelled documents, those with the
    smallest hash of their doc_id."""

    def run(batches):
        for b in batches:
            at, share = [], []
            for text in b.column(1):
                own, n = np.unique(ngrams(text.as_py()), return_counts=True)
                at.append(own.astype(np.int32))
                share.append((n / n.sum()).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(at, pa.list_(pa.int32())), pa.array(share, pa.list_(pa.float32()))], names=["lang", "at", "share"]
            )

    keys = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL AND length(text) > 0").select("doc_id", F.xxhash64("doc_id").alias("h"))
    top = keys.orderBy("h", "doc_id").limit(sample).agg(F.max("h").alias("h")).first().h
    if top is None:
        return []
    some = docs.where("lang IS NOT NULL AND length(text) > 0").where(F.xxhash64("doc_id") <= top)
    # as rows of Python numbers they would take ten times the memory
    rows = some.select("lang", "text").mapInArrow(run, "lang string, at array<int>, share array<float>").toArrow()
    return [(lang.as_py(), at.values.to_numpy(), share.values.to_numpy()) for lang, at, share in zip(*rows.columns)]


def held_out_rows() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def learn_languages(docs: DataFrame, sample: int = 4000) -> LanguageModel:
    """Learn from the labelled rows of docs that are not held out; without
    any, the model has no languages."""
    examples = labelled_examples(docs.where(~held_out_rows()), sample)
    return fit(examples) if examples else LanguageModel([], np.empty(0), np.empty(0), 1.0)


def language_predictor(spark: SparkSession, learned: LanguageModel) -> Callable[[str], Column]:
    """A function of a text column that gives a struct of lang_pred and score."""
    model = spark.sparkContext.broadcast(learned)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict


def identify_languages(docs: DataFrame, sample: int = 4000) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score (0 to 1).

    Learns from at most ``sample`` labelled documents, none of them held out:
    those for which crc32(doc_id) mod 4 is 2 only serve to measure accuracy.
    Texts without letters, and all texts if nothing is labelled, are ``und``
    with score 0.  A null doc_id is predicted but not learned from.
    """
    predict = language_predictor(docs.sparkSession, learn_languages(docs, sample))
    out = docs.select(F.col("doc_id").cast("long"), held_out_rows().alias("held_out"), predict("text").alias("p"))
    return out.select("doc_id", "held_out", "p.lang_pred", "p.score")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, base, "documents"))
