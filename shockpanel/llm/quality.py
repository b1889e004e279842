"""Quality of documents from their own text and from the sites they come from.

Each document has evidence of its own: the summed log-odds of its words and style, learned from
labelled documents and calibrated on others of them. Hosts and paths add what is known about their
documents. The fewer documents a path has, the more it is drawn towards its host, and a host towards
the whole corpus; how strongly is estimated from how much sites differ (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shockpanel.llm.words import LETTER_WORDS, words

FEATURE_BITS = 18
#: At most this many labelled documents are used, those with the smallest hash of their key.
LABELLED_ROWS = 20_000
#: A feature counts if chance explains its documents' labels so badly (likelihood ratio statistic G).
#: Of some hundred thousand words without a meaning, about one in a hundred tables would pass.
LEAST_EVIDENCE = 30.0
_STYLES = 4 * 32


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Slots of each text's distinct words, and of its style: capitals, symbols, repetition."""
    mask = np.uint64((1 << FEATURE_BITS) - 1)
    for found in words(texts, LETTER_WORDS):
        slots = (found.hashes & mask).astype(np.int64)
        capital = np.concatenate([[0], np.cumsum((found.data >= 65) & (found.data <= 90))])
        sign = np.concatenate([[0], np.cumsum(LETTER_WORDS[found.data] & (found.data > 32) & (found.data != 44) & (found.data != 46))])
        for i in range(found.texts):
            start, end = found.offsets[i], found.offsets[i + 1]
            own, size = slots[found.first[i] : found.first[i + 1]], max(end - start, 1)
            shares = (
                (capital[end] - capital[start]) / size,
                (sign[end] - sign[start]) / size,
                np.count_nonzero(own[1:] == own[:-1]) / max(len(own), 1),
                1 / (1 + len(own)),
            )
            style = [(1 << FEATURE_BITS) + 32 * k + int(31 * share**0.5) for k, share in enumerate(shares)]
            yield np.concatenate([np.unique(own), style])


def _count(targets: int):
    """Labelled documents by feature, and those of them that have each target."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((targets + 1, (1 << FEATURE_BITS) + _STYLES), np.int64)
        for batch in batches:
            labels = [batch.column(1 + k).to_numpy() for k in range(targets)]
            for row, slots in enumerate(_features(batch.column(0))):
                totals[0, slots] += 1
                for k in range(targets):
                    totals[k + 1, slots] += labels[k][row]
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in totals)], ["slot", "n", *(f"n{k}" for k in range(targets))])

    return run


@dataclass
class EvidenceModel:
    """Per target: log-odds of each feature, and the line that turns their sum into log-odds."""

    targets: list[str]
    weights: np.ndarray
    lines: list[tuple[float, float]]


def _score(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([weights[:, slots].sum(axis=1) for slots in _features(batch.column(0))]).reshape(-1, len(weights))
            scores = pa.ListArray.from_arrays(pa.array(np.arange(len(sums) + 1, dtype=np.int32) * len(weights)), pa.array(sums.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], scores], [*batch.schema.names[1:], "_sums"])

    return run


def _times_log(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return seen * np.log(np.maximum(seen, 1e-9) / expected)


def _fit_line(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton's method, with a weak pull towards slope 1."""
    x = np.stack([scores, np.ones(len(scores))], axis=1)
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (p - labels) + 0.1 * (line - [1.0, 0.0])
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), slope)
        line = line - np.clip(step, -2, 2)
    return float(max(line[0], 0.0)), float(line[1])


def learn_evidence(docs: DataFrame, labels: DataFrame, targets: list[str], key: str = "doc_id", text: str = "text") -> EvidenceModel:
    """Learn from at most ``LABELLED_ROWS`` labelled documents; half teach the words, half calibrate.

    ``targets`` are 0/1 columns of ``labels``; rows without one of them are left out. Without
    labelled documents every feature weighs nothing.
    """
    whole = labels.select(F.col(key).alias("_id"), *[F.col(t).cast("long").alias(t) for t in targets]).na.drop()
    sample = whole.orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_ROWS)
    teaching = F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(2)) == 0
    labelled = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(sample), "_id")
    fields = ", ".join(f"n{k} long" for k in range(len(targets)))
    counted = labelled.where(teaching).select("_text", *targets).mapInArrow(_count(len(targets)), f"slot long, n long, {fields}")
    sums = counted.groupBy("slot").agg(F.sum("n").alias("n"), *[F.sum(f"n{k}").alias(f"n{k}") for k in range(len(targets))]).toPandas()

    weights = np.zeros((len(targets), (1 << FEATURE_BITS) + _STYLES))
    slots, n = sums["slot"].to_numpy(np.int64), sums["n"].to_numpy(np.float64)
    base = labelled.where(teaching).agg(F.count(F.lit(1)), *[F.sum(t) for t in targets]).first()
    for k in range(len(targets)):
        with_it, total = (base[k + 1] or 0) + 0.5, base[0] + 1.0
        yes = sums[f"n{k}"].to_numpy(np.float64)
        odds = np.log((yes + 0.5) / with_it) - np.log((n - yes + 0.5) / (total - with_it))
        share = with_it / total
        surprise = 2 * (_times_log(yes, n * share) + _times_log(n - yes, n * (1 - share)))
        weights[k, slots] = np.where(surprise >= LEAST_EVIDENCE, odds, 0.0)

    kinds = ", ".join(f"{t} long" for t in targets)
    held = labelled.where(~teaching).select("_text", *targets).mapInArrow(_score(weights), f"{kinds}, _sums array<double>").toPandas()
    scores = np.array(held["_sums"].to_list()).reshape(-1, len(targets))
    lines = [_fit_line(scores[:, k], held[t].to_numpy(np.float64)) for k, t in enumerate(targets)]
    return EvidenceModel(targets, weights, lines)


def _logit(p: Column) -> Column:
    safe = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(safe / (1 - safe))


def _strength(groups: DataFrame, mean: Column, prior: Column) -> float:
    """Documents that a group's parent counts for: few if groups differ a lot, many if by chance."""
    n, p = F.col("_n"), F.greatest(prior * (1 - prior), F.lit(1e-9))
    spread = F.sum(n * (mean - prior) ** 2 / p)
    found = groups.agg(spread, F.count(F.lit(1)), F.sum(n)).first()
    excess = (found[0] or 0.0) - found[1]  # what chance alone would give is one for each group
    return float(min(max((found[2] or 1) / excess, 1.0), 1e6)) if excess > 0 else 1e6


def with_site_evidence(scored: DataFrame, evidence: str, host: str, path: str, result: str) -> DataFrame:
    """Turn a document's own probability into one that also heeds the other documents of its host and path.

    A document is left out of its own site's mean, or its evidence would count twice; one that is alone
    on its site keeps its own probability. Both levels are sums over groups, combined before the
    shuffle. Documents without a host or path form a group of their own.
    """
    total = scored.agg(F.avg(evidence)).first()[0]
    prior = F.lit(0.5 if total is None else float(total))
    paths = scored.groupBy(F.col(host).alias("_host"), F.col(path).alias("_path")).agg(F.count(F.lit(1)).alias("_n"), F.sum(evidence).alias("_sum"))
    hosts = paths.groupBy("_host").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    by_host = _strength(hosts, F.col("_sum") / F.col("_n"), prior)
    hosts = hosts.select(F.col("_host").alias("_site"), F.col("_n").alias("_host_n"), F.col("_sum").alias("_host_sum"))
    sites = paths.join(hosts, F.col("_host").eqNullSafe(F.col("_site"))).drop("_site")
    by_path = _strength(sites, F.col("_sum") / F.col("_n"), (F.col("_host_sum") + by_host * prior) / (F.col("_host_n") + by_host))

    both = scored.join(sites, scored[host].eqNullSafe(F.col("_host")) & scored[path].eqNullSafe(F.col("_path")))
    own = F.col(evidence)
    host_mean = (F.col("_host_sum") - own + by_host * prior) / (F.col("_host_n") - 1 + by_host)
    path_mean = (F.col("_sum") - own + by_path * F.col(f"{result}_host")) / (F.col("_n") - 1 + by_path)
    means = both.withColumn(f"{result}_host", host_mean).withColumn(f"{result}_path", path_mean)
    odds = _logit(own) + _logit(F.col(f"{result}_path")) - _logit(prior)
    return means.withColumn(result, 1 / (1 + F.exp(-odds))).drop(*sites.columns)


def quality_posteriors(docs: DataFrame, model: EvidenceModel, key: str = "doc_id", text: str = "text", host: str = "host", path: str = "path") -> DataFrame:
    """One row per document: key, host, path and, for each target of the model, its probability.

    ``<target>_host`` and ``<target>_path`` are the shares expected from the site's other documents. A null or empty text
    is judged by its style and site alone. An empty table gives an empty result.
    """
    read = docs.select(F.col(text).alias("_text"), F.col(key).alias("_id"), F.col(host).alias("host"), F.col(path).alias("path"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in read.schema.fields[1:])
    scored = read.mapInArrow(_score(model.weights), f"{fields}, _sums array<double>")
    own = {f"_own{k}": 1 / (1 + F.exp(-(F.col("_sums")[k] * slope + offset))) for k, (slope, offset) in enumerate(model.lines)}
    found = scored.withColumns(own).drop("_sums").cache()  # small: a few numbers a document
    for k, target in enumerate(model.targets):
        found = with_site_evidence(found, f"_own{k}", "host", "path", target)
    return found.drop(*own).withColumnRenamed("_id", key)
