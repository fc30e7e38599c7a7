"""Mixing to target weights: how often to take each document so that domains get the tokens they should.

A classifier fitted on labelled documents gives every document a posterior
over domains, so a document belongs to several domains in part.  Projected
gradient steps, scaled by how much the domains overlap, then find nonnegative
rates for the documents whose expected tokens per domain meet the targets.  All
of it is expressions and aggregates; the driver sees word statistics of bounded
size and a few numbers per pair of domains and step.
"""

from __future__ import annotations

import json
import math
import warnings
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforge.config import checkpoint_dir
from jobforge.llm.texts import WHITE_SPACE, order_key

BUCKETS = 1 << 15
# Smaller log odds than this are chance or topic, and long texts have many of them.
# All words with such odds count as one and the same word.
TELLING = 0.5
# How much rates far from 1 count against missing a target: just enough to choose among rates that meet all targets alike.
SLACK = 1e-7


class DomainModel(NamedTuple):
    """Naive Bayes over hashed words: per domain a prior, and for each bucket its share of words, in logarithms."""

    domains: list[str]
    priors: list[float]
    weights: list[list[float]]


def _buckets(text_column: str) -> Column:
    """The bucket of each word of a text, in lower case."""
    text = F.btrim(F.lower(F.coalesce(F.col(text_column).cast("string"), F.lit(""))), F.lit(WHITE_SPACE))
    words = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, f"[{WHITE_SPACE}]+"))
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def fit_domains(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", domain_column: str = "domain", smoothing: float = 0.003
) -> DomainModel:
    """Fit the classifier on documents with a known domain.

    Every labelled document takes part with its whole text; labels without an
    id or a domain don't.  Equal texts of a domain count once.  Each domain gets
    extra words in their usual shares, so that a rare word says little about it:
    as many as the share ``smoothing`` of all labelled words.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(domain_column).cast("string").alias("domain")).dropna()
    # Labels grow with the documents, so they are never sent whole to every task, however few a size estimate makes them.
    texts = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column)).join(known.hint("merge"), "id")
        .select("domain", _buckets(text_column).alias("buckets")).distinct()
    )
    counts = texts.select("domain", F.explode(F.concat(F.array(F.lit(-1)), "buckets")).alias("bucket")).groupBy("domain", "bucket").count()
    found = {(r["domain"], r["bucket"]): r["count"] for r in counts.toLocalIterator()}  # bucket -1 counts the texts
    domains = sorted({d for d, _ in found})
    texts_of = {d: found.pop((d, -1)) for d in domains}
    size = {d: sum(n for (of, _), n in found.items() if of == d) for d in domains}
    usual = [sum(found.get((d, b), 0) for d in domains) / max(1, sum(size.values())) + 1e-9 for b in range(BUCKETS)]
    extra = smoothing * sum(size.values()) + 1
    weights = [[math.log((found.get((d, b), 0) + extra * usual[b]) / (size[d] + extra)) for b in range(BUCKETS)] for d in domains]
    priors = [math.log(texts_of[d] / sum(texts_of.values())) for d in domains]
    return DomainModel(domains, priors, weights)


def score_domains(docs: DataFrame, model: DomainModel, text_column: str = "text", evidence: int = 400) -> DataFrame:
    """Every input row with ``n_tokens`` (words) and ``posteriors``, in the order of the model's domains.

    The more usual words a text has, the less likely is a domain known by words
    of its own that the text lacks.  The words of a text aren't independent, so
    a text never counts for more than ``evidence`` words; that keeps memberships
    soft.  A null or empty text has no tokens, and the prior as its posterior.
    The added columns replace input columns of their names.
    """
    n = F.size("words")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _buckets(text_column).alias("buckets"))
    rows = rows.select("row", F.size("buckets").cast("long").alias("n_tokens"), F.col("buckets").alias("words"))

    def score(domain: int) -> Column:
        """Log odds against the first domain, whose own are 0."""
        if not domain:
            return F.lit(0.0)
        own, first = np.array(model.weights[domain]), np.array(model.weights[0])
        telling = abs(own - first) >= TELLING
        usual = 0.0 if telling.all() else float(np.log(np.exp(own[~telling]).sum() / np.exp(first[~telling]).sum()))
        odds = [round(float(o), 3) if t else 0 for o, t in zip(own - first - usual, telling, strict=True)]
        table = F.from_json(F.lit(json.dumps(odds)), "array<double>")
        summed = F.aggregate("words", usual * n, lambda s, b: s + F.get(table, b))
        return summed * F.least(F.lit(1.0), evidence / F.greatest(n, F.lit(1))) + F.lit(model.priors[domain] - model.priors[0])

    scores = F.array(*[score(d) for d in range(len(model.domains))]).cast("array<double>")
    rows = rows.select("row", "n_tokens", scores.alias("scores"))
    rows = rows.withColumn("odds", F.transform("scores", lambda s: F.exp(s - F.array_max("scores"))))
    posteriors = F.transform("odds", lambda o: o / F.aggregate("odds", F.lit(0.0), lambda a, b: a + b))
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("n_tokens", "posteriors")]
    return rows.select(*kept, "n_tokens", posteriors.alias("posteriors"))


def fit_rates(
    scored: DataFrame, domains: list[str], targets: dict[str, float], total_tokens: float | None = None,
    max_steps: int = 100, tolerance: float = 1e-3, max_rate: float = 10.0,
) -> DataFrame:
    """Every row of ``scored`` with ``rate``, the expected number of times to take it.

    ``targets`` are weights of domains; they are divided by their sum, and a
    domain without one gets none.  The mixture has ``total_tokens`` tokens, or
    as many as the input.  Rates start at 1 and move only along the posteriors,
    so documents that look alike get like rates, and a hot source can't take
    over.  They lie between 0 and ``max_rate``, and leave the least squares of
    what the domains miss, each as a share of its target; of all such rates
    these are the nearest to 1.

    Each step is scaled by the domains' Gram matrix over the documents whose
    rate can still change, and halved if it overshoots.  Steps end when every domain is within
    ``tolerance`` of its target, as a share of that target (of all tokens for a
    domain without one).  A warning names the domains that miss theirs, as when
    a domain with a target has no documents.
    """
    checkpoint_dir(scored.sparkSession)
    scored = scored.checkpoint()
    if not domains:
        return scored.withColumn("rate", F.lit(1.0))
    n = len(domains)
    share = [F.get("posteriors", F.lit(i)) for i in range(n)]
    pairs = [(i, j) for i in range(n) for j in range(i, n)]

    def drawn(pull: np.ndarray) -> Column:
        return sum((p * F.lit(float(x)) for p, x in zip(share, pull, strict=True)), F.lit(1.0))

    def within(rate: Column) -> Column:
        return F.least(F.greatest(F.lit(0.0), rate), F.lit(max_rate))

    def measure(pull: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Tokens per domain, the Gram matrix of the documents whose rate can change, and what the rates cost."""
        rows = scored.select("n_tokens", "posteriors", drawn(pull).alias("drawn")).withColumn("rate", within(F.col("drawn")))
        free = F.when(F.col("rate") == F.col("drawn"), F.col("n_tokens")).otherwise(0)
        sums = [F.sum(F.col("rate") * F.col("n_tokens") * p) for p in share]
        sums += [F.sum(free * share[i] * share[j]) for i, j in pairs]
        costs = F.sum(F.col("n_tokens") * F.col("rate") * (F.col("drawn") - F.col("rate") / 2))
        found = [x or 0.0 for x in rows.agg(*sums, costs).first()]
        gram = np.zeros((n, n))
        for (i, j), x in zip(pairs, found[n:-1], strict=True):
            gram[i, j] = gram[j, i] = x
        return np.array(found[:n]), gram, found[-1]

    pull = np.zeros(n)
    now, gram, costs = measure(pull)
    total = float(total_tokens if total_tokens is not None else now.sum())
    weights = np.array([targets.get(d, 0.0) for d in domains])
    wanted = total * weights / (weights.sum() or 1.0)
    unit = np.where(wanted > 0, wanted, total)
    if not now.any() or not total:
        return scored.withColumn("rate", F.lit(1.0 if total else 0.0))

    def cost(pull: np.ndarray, costs: float) -> float:
        return costs - wanted @ pull + SLACK / 2 * unit @ pull**2

    step = None
    for _ in range(max_steps):
        if (abs(now - wanted) <= tolerance * unit).all():
            break
        if step is None:
            slope = now - wanted + SLACK * unit * pull
            step = -np.linalg.solve(gram + np.diag(SLACK * unit), slope)
            gain = -slope @ step
            if gain <= 1e-10 * total:  # as near as the documents allow
                break
        there = measure(pull + step)
        if cost(pull + step, there[2]) > cost(pull, costs) - 1e-4 * gain:
            step, gain = step / 2, gain / 2
            continue
        pull, step = pull + step, None
        now, gram, costs = there
    missed = [f"{d} has {x / total:.4%} of the tokens, not {w / total:.4%}" for d, x, w, u in zip(domains, now, wanted, unit, strict=True) if abs(x - w) > tolerance * u]
    if missed:
        warnings.warn("targets missed: " + "; ".join(missed), stacklevel=2)
    return scored.withColumn("rate", within(drawn(pull)))


def with_copies(mixed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``copies``: the rate as a whole number, rounded up or down by the hash of the id so that it holds on average."""
    chance = (F.pmod(F.xxhash64(order_key(id_column), F.lit("copies")), F.lit(1 << 20)) + 0.5) / (1 << 20)
    return mixed.withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")).cast("long"))
