"""Identify the language of documents from their text, their markup and where they come from.

Four pieces of evidence meet in Bayes' rule:

* the text: likelihood of its byte triples under each language;
* the language that the markup declares, which is right most of the time;
* the address suffix and the host: how often documents there are in each language.
  A host's shares are smoothed with its suffix's, and a suffix's with the corpus's,
  so a small host follows its surroundings and a large one its own documents.

All models come from grouped counts over the whole corpus.  Declared languages serve
as labels of the text model.  A language declared for too few documents to learn can't
be told from the text, so its declaration stands.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.scratch import stored

BINS = 1 << 14
PART = 1 << 20


def _triples(text: str | None) -> Iterator[np.ndarray]:
    """Bins of the overlapping byte triples of a text, in parts of bounded size."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    for at in range(0, max(len(data) - 2, 0), PART):
        b = data[at : at + PART + 2].astype(np.uint32)
        code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
        yield (code * np.uint32(2654435761)) >> np.uint32(18)


def _normal(language: Column) -> Column:
    """The main part of a language tag, such as `en` of `en-GB`; empty for tags that name no language, such as `und`."""
    return F.lower(F.regexp_extract(F.trim(language), r"^(?!(?i:und|mul|mis|zxx)\b)([A-Za-z]{2,3})(?:[-_].*)?$", 1))


class LanguageModel:
    """Supported languages and the log-likelihood of every byte triple under each."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights

    def text_scores(self, text: Column) -> Column:
        """Log-likelihoods of a text by language.  Triples overlap, so each counts for a third."""
        weights = self.weights

        @F.pandas_udf("array<double>")
        def score(texts: pd.Series) -> pd.Series:
            found = []
            for text in texts:
                total = np.zeros(weights.shape[1])
                for bins in _triples(text):
                    total += weights[bins].sum(0) if len(bins) < BINS else np.bincount(bins, minlength=BINS) @ weights
                found.append(total / 3)
            return pd.Series(found, dtype=object)

        return score(text)


def fit_language_model(rows: DataFrame, text: str, declared: str, *, least_share: float = 0.005, least_documents: int = 20) -> LanguageModel:
    """Count byte triples by declared language over all rows.

    A language is learned if `least_documents` declare it, or `least_share` of those that
    declare one.  Counts are smoothed towards the whole corpus, so a language with little
    text doesn't draw unusual texts of the others.
    """
    counted = rows.groupBy(_normal(F.col(declared)).alias("language")).count().where("language != ''")
    total = counted.agg(F.sum("count")).first()[0] or 0
    languages = sorted(r.language for r in counted.where(F.col("count") >= min(least_share * total, least_documents)).collect())
    number = {x: i for i, x in enumerate(languages)}

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros((len(number), BINS), np.int64)
        for part in parts:
            for name, text in zip(part["language"], part["text"], strict=True):
                for bins in _triples(text):
                    table[number[name]] += np.bincount(bins, minlength=BINS)
        language, bin_ = np.nonzero(table)
        yield pd.DataFrame({"language": language, "bin": bin_, "n": table[language, bin_]})

    labelled = rows.select(_normal(F.col(declared)).alias("language"), F.col(text).alias("text")).where(F.col("language").isin(languages))
    counts = labelled.mapInPandas(count, "language int, bin int, n long").groupBy("language", "bin").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((BINS, len(languages)))
    table[counts["bin"], counts["language"]] = counts["n"]
    everywhere = table.sum(1, keepdims=True) + 0.5
    table += BINS / 2 * everywhere / everywhere.sum()
    return LanguageModel(languages, np.log(table / table.sum(0)))


def _shares(counts: str, above: Column, weight: float) -> Column:
    """Shares of each language, as if `weight` more documents had come in the shares above."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(counts, above, lambda n, p: (n + weight * p) / (total + weight))


def identify_language(
    rows: DataFrame,
    text: str,
    declared: str,
    host: str,
    suffix: str | None = None,
    *,
    model: LanguageModel | None = None,
    trust: float = 0.9,
    weight: float = 50.0,
    language: str = "language",
    confidence: str = "confidence",
) -> DataFrame:
    """Add each row's most probable language and its probability; all rows stay.

    Null or empty texts, and those without any letter, have no language and confidence 0.
    A missing declaration, host or suffix is no evidence.  A declared language that the
    model doesn't know is taken as it is, with confidence `trust`.  Equal probabilities go to the first language by name.
    """
    model = model or fit_language_model(rows, text, declared)
    size = len(model.languages)
    has_letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    said = _normal(F.col(declared))
    if not size:
        known = has_letters & F.coalesce(said != "", F.lit(False))
        found = rows.withColumns({"_language": F.when(known, said), "_confidence": F.when(known, trust).otherwise(0.0)})
        return found.select(*[c for c in rows.columns if c not in (language, confidence)], F.col("_language").alias(language), F.col("_confidence").alias(confidence))
    names = F.array(*[F.lit(x) for x in model.languages])
    suffix_of = F.coalesce(F.col(suffix).cast("string"), F.lit("")) if suffix else F.lit("")
    scored = rows.withColumns(
        {
            "_text_scores": model.text_scores(F.col(text)),
            "_suffix": suffix_of,
            "_host": F.coalesce(F.col(host).cast("string"), F.lit("")),
            "_has_letters": has_letters,
            "_unknown": F.coalesce((said != "") & ~said.isin(model.languages), F.lit(False)),
        }
    )
    guess = F.array_position("_text_scores", F.array_max("_text_scores"))
    votes = scored.where("_has_letters and not _unknown").groupBy("_suffix", "_host").agg(
        *[F.sum((guess == i + 1).cast("double")).alias(f"n{i}") for i in range(size)]
    )
    votes = stored(votes.select("_suffix", "_host", F.array(*[f"n{i}" for i in range(size)]).alias("host_votes")), "language-votes")
    summed = F.array(*[F.sum(F.col("host_votes")[i]) for i in range(size)])
    everywhere = votes.agg(summed.alias("n")).first().n
    total = sum(x or 0.0 for x in everywhere)
    base = F.array(*[F.lit(((x or 0.0) + 1) / (total + size)) for x in everywhere])
    by_suffix = votes.groupBy("_suffix").agg(summed.alias("votes")).withColumn("suffix_shares", F.when(F.col("_suffix") == "", base).otherwise(_shares("votes", base, weight)))
    hosts = votes.join(by_suffix.drop("votes"), "_suffix").select(
        "_suffix", "_host", F.when(F.col("_host") == "", F.col("suffix_shares")).otherwise(_shares("host_votes", F.col("suffix_shares"), weight)).alias("_prior")
    )
    judged = scored.join(stored(hosts, "language-hosts"), ["_suffix", "_host"], "left")
    right, wrong = math.log(trust), math.log((1 - trust) / max(size - 1, 1))
    support = F.transform(names, lambda x: F.when(~F.array_contains(names, said) | said.isNull(), 0.0).when(x == said, right).otherwise(wrong))
    logs = F.zip_with(F.zip_with("_text_scores", support, lambda a, b: a + b), F.coalesce("_prior", base), lambda a, p: a + F.log(p))
    judged = judged.withColumn("_log", logs).withColumn("_top", F.array_max("_log"))
    odds = F.aggregate("_log", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("_top")))
    return judged.withColumns(
        {
            language: F.when(F.col("_has_letters") & F.col("_unknown"), said).when(F.col("_has_letters"), F.get(names, F.array_position("_log", F.col("_top")).cast("int") - 1)),
            confidence: F.when(F.col("_has_letters") & F.col("_unknown"), trust).when(F.col("_has_letters"), 1 / odds).otherwise(0.0),
        }
    ).select(*[c for c in rows.columns if c not in (language, confidence)], language, confidence)
