"""Mixing documents to target domain weights when domain membership is uncertain.

A classifier learned from a labelled table gives each document a probability per
domain. Nonnegative document rates are then fitted so that the expected words of
each domain (rate x words x probability, summed) match the targets. Rates above
one repeat a document, rates below one thin it out.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ampline.llm.common import BLANK, settle
from ampline.session import fresh_folder

#: Labelled documents the classifier learns from: those with the smallest hash of their key.
TRAINING_DOCUMENTS = 20_000
#: Words count by hash; so many hash values are told apart, whatever the size of the corpus.
BUCKETS = 1 << 14
#: Weight of the squared coefficients in the fit.
PENALTY = 0.0001


def _words(text: Column) -> Column:
    """Runs of letters and runs of signs."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+|[^\p{L}\x20\x09-\x0D]+"), F.lit(0))


def _featured(rows: DataFrame) -> DataFrame:
    """Which hash values the words of a row have, as a sparse vector; the words go."""
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="words", outputCol="features").transform(rows).drop("words")


def learn(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> tuple[list[str], LogisticRegressionModel | None]:
    """The domains, in the order of the probabilities, and a logistic regression on the presence of words.

    `labels` has `doc_id` and `domain`. Without a labelled document there are no domains and no model.
    """
    chosen = (
        labels.where("doc_id is not null and domain is not null")
        .groupBy("doc_id").agg(F.min("domain").alias("domain"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_documents)
    )
    known = settle(_featured(docs.join(F.broadcast(chosen), "doc_id").select("domain", _words(F.col("text")).alias("words"))), "labelled")
    domains = sorted(row.domain for row in known.select("domain").distinct().collect())
    if not domains:
        return [], None
    place = (F.array_position(F.lit(domains), F.col("domain")) - 1).cast("double")
    fit = LogisticRegression(maxIter=40, regParam=PENALTY, standardization=False)
    path = fresh_folder(docs.sparkSession, "domain-model")
    fit.fit(known.select(place.alias("label"), "features")).save(path)
    # A fitted model holds on to the session, which cannot always be sent to tasks; one read back does not.
    return domains, LogisticRegressionModel.load(path)


def with_shares(rows: DataFrame, domains: list[str], model: LogisticRegressionModel) -> DataFrame:
    """Replace `words` by `shares`, the probability of each domain."""
    scored = model.transform(_featured(rows))
    shares = F.slice(vector_to_array("probability"), 1, len(domains)).alias("shares")
    return scored.select(*(c for c in rows.columns if c != "words"), shares)


def _replayed(steps: list[np.ndarray]) -> Column:
    """The rate of a document after the steps, kept at zero or more after each."""
    rate = F.lit(1.0)
    for step in steps:
        change = sum((F.lit(float(x)) * F.col("shares")[k] for k, x in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate + change)
    return rate


def _expected(members: DataFrame, rate: Column, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Expected words of each domain, and how they react to a step of the documents with a rate above zero."""
    share = lambda k: F.col("shares")[k]
    words = members.withColumn("rate", rate)
    sums = [F.sum(F.col("rate") * F.col("n_words") * share(k)) for k in range(size)]
    moved = [F.sum(F.when(F.col("rate") > 0, F.col("n_words") * share(j) * share(k))) for j in range(size) for k in range(size)]
    found = np.array([x or 0.0 for x in words.agg(*sums, *moved).first()])
    return found[:size], found[size:].reshape(size, size)


def fit_rates(members: DataFrame, targets: list[float], rounds: int = 30, tolerance: float = 0.002) -> tuple[DataFrame, list[float]]:
    """Add `rate` to rows of `n_words` and `shares` by projected gradient least squares.

    Steps are scaled by how the totals react to them, so that a few suffice; one
    that brings no gain is halved. Each round needs only a few sums over all documents.
    Starting from one, rates follow from the history of steps, so no round writes
    or shuffles the documents. Returns the rows and the totals reached.
    """
    goal, steps = np.array(targets), []
    reached, reaction = _expected(members, F.lit(1.0), len(targets))
    step = None
    for _ in range(rounds):
        if np.all(np.abs(goal - reached) <= tolerance * np.maximum(goal, 1.0)):
            break
        step = np.linalg.lstsq(reaction, goal - reached, rcond=1e-9)[0] if step is None else step / 2
        tried, next_reaction = _expected(members, _replayed([*steps, step]), len(targets))
        if np.linalg.norm(goal - tried) < np.linalg.norm(goal - reached):
            steps.append(step)
            reached, reaction, step = tried, next_reaction, None
    return members.withColumn("rate", _replayed(steps)), reached.tolist()


def mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float], *, whole: tuple[str, ...] = ()) -> DataFrame:
    """Per document: `n_words`, the probability of each domain, the fitted `rate` and `copies`.

    `weights` are the domains' shares of the mix. The mix is as large as the
    corpus, or as large as it takes for the domains in `whole` to keep every
    word they have. `copies` rounds the rate up or down by a hash of the key, so
    that its expectation is the rate; but a document that is more likely than not
    of a domain in `whole` stays at least once. Domains without a labelled document get
    no words; without labels at all every rate is 1. Null and empty texts have no words.
    """
    domains, model = learn(docs, labels)
    words = F.coalesce(F.regexp_count("text", F.lit(f"[^{BLANK}]+")), F.lit(0)).cast("bigint").alias("n_words")
    if not domains:
        none = F.lit(None).cast("map<string,double>").alias("domains")
        return docs.select("doc_id", words, none, F.lit(1.0).alias("rate"), F.lit(1).cast("bigint").alias("copies"))
    members = settle(with_shares(docs.select("doc_id", words, _words(F.col("text")).alias("words")), domains, model), "domain-shares")
    present = members.agg(*(F.sum(F.col("n_words") * F.col("shares")[k]) for k in range(len(domains)))).first()
    share = {d: weights.get(d, 0.0) for d in domains}
    size = sum(x or 0.0 for x in present)
    for domain, words_now in zip(domains, present, strict=True):
        if domain in whole and share[domain] > 0:
            size = max(size, (words_now or 0.0) * sum(share.values()) / share[domain])
    scale = size / (sum(share.values()) or 1.0)
    rated, _ = fit_rates(members, [share[d] * scale for d in domains])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000.0
    kept = sum((F.col("shares")[k] for k, d in enumerate(domains) if d in whole), F.lit(0.0)) > 0.5
    return rated.select(
        "doc_id", "n_words",
        F.map_from_arrays(F.lit(domains), "shares").alias("domains"),
        "rate",
        F.greatest(F.floor(F.col("rate") + draw), kept.cast("bigint")).alias("copies"),
    )


def domains_of(labels: DataFrame) -> DataFrame:
    """Domains of the labelled table: toxic, good and poor."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


#: Shares of the mixed corpus. The good domain keeps all it has.
WEIGHTS = {"good": 0.97, "poor": 0.02, "toxic": 0.01}


def mixed_rates(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rates that bring the corpus to WEIGHTS without losing words of the good domain."""
    return mix(docs, domains_of(labels), WEIGHTS, whole=("good",))


def apply_mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, each as often as its rate says."""
    copies = mixed_rates(docs, labels).groupBy("doc_id").agg(F.max("copies").alias("mix_copies")).where("mix_copies > 0")
    return docs.join(copies, "doc_id").select(*docs.columns, F.explode(F.expr("sequence(1, mix_copies)"))).select(docs.columns)
