"""Learned fills for the store: salaries of postings that state none, and skill tags of postings without skills.

Both learners train on the whole store with distributed passes over the data
(no sample, no collection to the driver):

* ``salary_model`` fits a ridge regression on the logarithm of the monthly
  salary.  Categorical fields, title words and skills are hashed into one
  sparse vector (no vocabulary is built on the driver), so the feature space
  stays fixed however many locations or titles the store holds.
* ``skill_tagger`` is a multi-label naive Bayes written as joins and
  aggregations: word/tag co-occurrence counts are grouped by word and tag,
  and a posting is scored for every tag that shares a word with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobforge.functions.skills import parse_skills_text
from jobforge.functions.text import utrim
from jobforge.operators import detail as D
from jobforge.operators.store import url_key
from jobforge.operators.textfeatures import text_tokens
from jobforge.plans.backfill import is_empty_skills
from jobforge.plans.store_reports import UNSCALED_LIMIT
from jobforge.sources.tables import Tables

HASH_FEATURES = 1 << 16
SALARY_REG = 0.05
SALARY_ITERATIONS = 50
# Log odds a proposed tag needs.  Words of one text depend on each other, so naive Bayes overstates its odds: at 10,
# held-out archived postings get tags of which more than half are right, and more than half of theirs are found.
TAG_LOG_ODDS = 10.0
# A list whose one element has line breaks or ends of sentences holds a description, not the name of a skill.
SENTENCES = r"[\n。；;！!？?]"
# Parts that held-out evaluation deals the postings to.
FOLDS = 4
CATEGORICAL = ["location", "experience", "education", "company_size"]


def _trimmed(c: str):
    return F.coalesce(utrim(F.col(c)), F.lit(""))


def salary_features(jobs: DataFrame, highest: float = UNSCALED_LIMIT) -> DataFrame:
    """id, label (log of the monthly salary, null when unknown or implausible) and the feature words.

    Salaries above ``highest`` thousand a month are taken for unscaled yuan and don't teach the model.

    Feature words are prefixed by their field (``t:`` title word, ``s:`` skill,
    ``location=...``), so one hashed space holds them all.
    """
    known = ((F.col("salary_avg") > 0) & (F.col("salary_min") <= F.col("salary_max"))
             & (F.col("salary_max") <= highest))
    skills = F.coalesce(parse_skills_text(F.col("skills")), F.array().cast("array<string>"))
    words = F.concat(
        F.transform(text_tokens(F.col("title")), lambda w: F.concat(F.lit("t:"), w)),
        F.transform(F.array_distinct(skills), lambda w: F.concat(F.lit("s:"), w)),
        F.array(*[F.concat(F.lit(c + "="), _trimmed(c)) for c in CATEGORICAL]),
    )
    return jobs.select(
        "id", "title", *[_trimmed(c).alias(c) for c in CATEGORICAL], words.alias("words"),
        F.when(known, F.log1p(F.col("salary_avg").cast("double"))).alias("label"),
        (F.col("salary_avg") == 0).alias("unknown"), "salary_avg",
    )


def salary_pipeline() -> Pipeline:
    """Hashed feature words into a ridge regression of log salary."""
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_FEATURES, binary=True),
        LinearRegression(featuresCol="features", labelCol="label", predictionCol="_log_pred",
                         regParam=SALARY_REG, elasticNetParam=0.0, maxIter=SALARY_ITERATIONS,
                         standardization=False, aggregationDepth=3),
    ])


def fit_salary_model(features: DataFrame):
    """Fitted pipeline over the rows with a known, plausible salary."""
    return salary_pipeline().fit(features.filter(F.col("label").isNotNull()))


def predict_salary(model, features: DataFrame) -> DataFrame:
    """features plus ``predicted_salary`` (monthly thousands, 2 decimals)."""
    out = model.transform(features)
    return out.withColumn("predicted_salary", F.round(F.expm1(F.col("_log_pred")), 2))


def salary_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted monthly salary (thousands) of every stored posting whose salary is unknown."""
    feats = salary_features(Tables(spark, tables_dir).jobs)
    targets = feats.filter("unknown")
    if feats.filter(F.col("label").isNotNull()).isEmpty():
        # Nothing to learn from: every unknown salary stays unknown.
        return targets.select("id", "title", *CATEGORICAL, F.lit(None).cast("double").alias("predicted_salary"))
    model = fit_salary_model(feats)
    return predict_salary(model, targets).select("id", "title", *CATEGORICAL, "predicted_salary")


def _with_fold(df: DataFrame, folds: int) -> DataFrame:
    """Deals rows to ``folds`` parts by a hash of their id; checkpointed, as every part is read ``folds`` times."""
    return df.withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(folds))).checkpoint(eager=True)


def salary_model_eval(spark: SparkSession, tables_dir: str, folds: int = FOLDS) -> DataFrame:
    """Median error of salaries predicted without their own posting, per location, beside that of a constant guess.

    Errors are whole cents, so the exact medians keep a bounded number of distinct values.
    """
    rows = _with_fold(salary_features(Tables(spark, tables_dir).jobs_archive.filter("salary_avg > 0")), folds)
    actual = F.col("salary_avg").cast("double")
    parts = []
    for fold in range(folds):
        held_out, rest = rows.filter(F.col("fold") == fold), rows.filter((F.col("fold") != fold) & F.col("label").isNotNull())
        if rest.isEmpty():
            predicted = held_out.withColumn("predicted_salary", F.lit(None).cast("double"))
        else:
            predicted = predict_salary(fit_salary_model(rest), held_out)
        parts.append(predicted.select("location", actual.alias("actual"), "predicted_salary"))
    guess = rows.agg(F.median(actual)).scalar()
    return (reduce(DataFrame.unionByName, parts).groupBy("location")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.median(F.round(F.abs(F.col("predicted_salary") - F.col("actual")), 2)).alias("median_error"),
                 F.median(F.abs(F.col("actual") - guess)).alias("baseline_error")))


def pay_traits(archive: DataFrame, highest: float = UNSCALED_LIMIT) -> DataFrame:
    """(traits, label) of archived postings with a plausible salary: "trait=level" words, and the logarithm of the pay."""
    paid = archive.filter((F.col("salary_avg") > 0) & (F.col("salary_max") <= highest))
    skills = F.transform(F.coalesce(listed_tags(), F.array().cast("array<string>")), lambda s: F.concat(F.lit("skill="), s))
    fields = F.array(*[F.concat(F.lit(f"{c}="), _trimmed(c)) for c in CATEGORICAL])
    return paid.select(F.concat(fields, skills).alias("traits"), F.log(F.col("salary_avg").cast("double")).alias("label"))


def pay_factors(rows: DataFrame) -> DataFrame:
    """(trait, level, postings, pay_factor): what each trait multiplies the pay by, all others being equal.

    The effects minimise the squared errors plus their own squares.  Spark's
    regression takes the mean of the errors and divides the penalty by the
    labels' deviation, so both are made up for.  Levels and their effects are held by the
    driver: they are names of places, skills and grades, not of postings.
    """
    rows = rows.checkpoint()
    counts = rows.select(F.explode("traits").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("postings"))
    n, deviation = rows.agg(F.count("label"), F.coalesce(F.stddev("label"), F.lit(0.0))).first()
    effects = []
    if n:
        words = CountVectorizer(inputCol="traits", outputCol="features", vocabSize=max(counts.count(), 1), binary=True).fit(rows)
        model = LinearRegression(regParam=deviation / n, elasticNetParam=0.0, standardization=False, solver="l-bfgs", maxIter=1000,
                                 tol=1e-14, aggregationDepth=3).fit(words.transform(rows))
        effects = list(zip(words.vocabulary, model.coefficients.toArray().tolist()))
    found = rows.sparkSession.createDataFrame(effects, "word string, effect double")
    return counts.join(found, "word").select(
        F.substring_index("word", "=", 1).alias("trait"), F.expr("substring(word, instr(word, '=') + 1)").alias("level"),
        "postings", F.exp("effect").alias("pay_factor"))


def pay_premiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each skill, location, experience, education and company size adds to the pay of archived postings."""
    return pay_factors(pay_traits(Tables(spark, tables_dir).jobs_archive))


# Skill tagging --------------------------------------------------------------------------------------

def posting_texts(jobs: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """(id, tokens, tags, empty) per stored posting: words of its title and latest detail description.

    A list whose one element is a description holds no tags: the backfill stores one where skills are missing.  It is
    told by the posting's page or, as pages don't stay for ever, by its sentences.
    """
    pages = D.with_descriptions(D.latest_pages(detail_pages))
    texts = F.struct(F.col("html_description").alias("description"), D.backfill_text(pages).alias("backfilled"))
    desc = (pages.select(url_key(F.col("job_url")).alias("uk"), "captured_at", texts.alias("texts"))
            .groupBy("uk").agg(F.max_by("texts", "captured_at").alias("texts")).select("uk", "texts.*"))
    j = jobs.select("id", url_key(F.col("job_url")).alias("uk"), "title",
                    F.array_distinct(parse_skills_text(F.col("skills"))).alias("tags"),
                    is_empty_skills(F.col("skills")).alias("empty"))
    only = F.when(F.size("tags") == 1, F.get("tags", F.lit(0)))
    is_text = F.coalesce(only.rlike(SENTENCES), F.lit(False)) | F.coalesce(only == F.col("backfilled"), F.lit(False))
    return (j.join(desc, "uk", "left")
            .select("id", F.when(~is_text, F.col("tags")).alias("tags"), "empty",
                    text_tokens(F.concat_ws(" ", F.col("title"), F.col("description"))).alias("tokens")))


def tag_weights(labeled: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Naive Bayes statistics of the labelled postings (id, tokens, tags).

    Returns (tag_stats[tag, prior, absent], word_counts[token, log_nw],
    pair_weights[token, tag, weight]) where, for a posting d with word set W,
    the log-odds of tag s is

        prior(s) + |W|·absent(s) − Σ_{w∈W} log_nw(w) + Σ_{w∈W, n_ws>0} weight(w, s)

    with Laplace-smoothed P(w|s) and P(w|¬s).  Words that never occur with s
    contribute through the first three terms, so only co-occurring pairs are
    stored.
    """
    n = labeled.agg(F.count(F.lit(1))).scalar()
    tag_rows = labeled.select(F.explode("tags").alias("tag"))
    tok_rows = labeled.select("tags", F.explode("tokens").alias("token"))
    n_s = tag_rows.groupBy("tag").agg(F.count(F.lit(1)).alias("n_s"))
    n_w = tok_rows.groupBy("token").agg(F.count(F.lit(1)).alias("n_w"))
    n_ws = (tok_rows.select("token", F.explode("tags").alias("tag"))
            .groupBy("token", "tag").agg(F.count(F.lit(1)).alias("n_ws")))
    tag_stats = n_s.select(
        "tag", "n_s",
        (F.log(F.col("n_s") + 1) - F.log(n - F.col("n_s") + 1)).alias("prior"),
        (F.log(n - F.col("n_s") + 2) - F.log(F.col("n_s") + 2)).alias("absent"))
    word_counts = n_w.select("token", F.log(F.col("n_w") + 1).alias("log_nw"))
    pair = (n_ws.join(n_w, "token").join(tag_stats.select("tag", "n_s", "absent"), "tag")
            .select("token", "tag",
                    (F.log(F.col("n_ws") + 1) - F.log(F.col("n_s") + 2)
                     - F.log(F.col("n_w") - F.col("n_ws") + 1) + F.log(n - F.col("n_s") + 2)
                     - F.col("absent") + F.log(F.col("n_w") + 1)).alias("weight")))
    return tag_stats.select("tag", "prior", "absent"), word_counts, pair


def tag_postings(targets: DataFrame, tag_stats: DataFrame, word_counts: DataFrame,
                 pair_weights: DataFrame, threshold: float = 0.0) -> DataFrame:
    """(id, tags, scores) for target postings (id, tokens): tags whose log-odds exceed ``threshold``.

    Postings are scored on the words they share with the labelled postings.

    Tags are ordered by decreasing score; a posting sharing no word with any
    tagged posting gets an empty list.
    """
    # Words never seen in a labelled posting carry no evidence and are left out.
    words = targets.select("id", F.explode("tokens").alias("token")).join(word_counts, "token")
    # What a posting's words have in common for all tags goes along with each word, so no table of postings is ever
    # one side of a join: such a side may be broadcast, and it grows with the store.
    per_post = (words.groupBy("id")
                .agg(F.count(F.lit(1)).alias("n_tokens"), F.sum("log_nw").alias("base"), F.collect_list("token").alias("tokens")))
    evidence = (per_post.select("id", "n_tokens", "base", F.explode("tokens").alias("token")).join(pair_weights, "token")
                .groupBy("id", "n_tokens", "base", "tag").agg(F.sum("weight").alias("ev")))
    scored = (evidence.join(tag_stats, "tag")
              .select("id", "tag", (F.col("prior") + F.col("n_tokens") * F.col("absent") - F.col("base")
                                    + F.col("ev")).alias("score"))
              .filter(F.col("score") > threshold))
    found = scored.select("id", F.struct((-F.col("score")).alias("neg"), "tag").alias("_s"))
    nothing = targets.select("id", F.lit(None).cast(found.schema["_s"].dataType).alias("_s"))
    return (found.unionByName(nothing).groupBy("id").agg(F.sort_array(F.collect_list("_s")).alias("_s"))
            .select("id", F.transform("_s", lambda x: x["tag"]).alias("tags"),
                    F.transform("_s", lambda x: F.round(-x["neg"], 4)).alias("scores")))


def skill_tagger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill tags learned from stored postings with tags, proposed for every posting with empty skills."""
    t = Tables(spark, tables_dir)
    texts = posting_texts(t.jobs, t.detail_pages).persist()
    labeled = texts.filter(F.size("tags") > 0)
    stats, words, pairs = tag_weights(labeled)
    targets = texts.filter("empty").select("id", "tokens")
    return tag_postings(targets, stats, words, pairs, TAG_LOG_ODDS)


def listed_tags() -> Column:
    """Distinct skills of an archived posting; a list whose one element is the posting's description gives null."""
    tags = F.array_distinct(parse_skills_text(F.col("skills")))
    is_text = F.coalesce((F.size(tags) == 1) & (F.get(tags, F.lit(0)) == utrim(F.col("description"))), F.lit(False))
    return F.when(~is_text, tags)


def tagged_archive(archive: DataFrame) -> DataFrame:
    """(id, tokens, tags) of archived postings with tags."""
    return (archive.withColumn("tags", listed_tags()).filter(F.size("tags") > 0)
            .select("id", "tags", text_tokens(F.concat_ws(" ", F.col("title"), F.col("description"))).alias("tokens")))


def skill_tagger_eval(spark: SparkSession, tables_dir: str, folds: int = FOLDS) -> DataFrame:
    """Precision and recall per tag over archived postings, each tagged by a model that hasn't seen it."""
    rows = _with_fold(tagged_archive(Tables(spark, tables_dir).jobs_archive), folds)
    given = []
    for fold in range(folds):
        model = tag_weights(rows.filter(F.col("fold") != fold))
        # One model after the other: the driver then holds the broadcast statistics of one fold, not of all.
        given.append(tag_postings(rows.filter(F.col("fold") == fold).select("id", "tokens"), *model, TAG_LOG_ODDS).checkpoint())
    listed = rows.select("id", F.explode("tags").alias("tag"), F.lit(1).alias("listed"), F.lit(0).alias("given"))
    found = reduce(DataFrame.unionByName, given).select("id", F.explode("tags").alias("tag"), F.lit(0).alias("listed"),
                                                        F.lit(1).alias("given"))
    pairs = listed.unionByName(found).groupBy("id", "tag").agg(F.max("listed").alias("listed"), F.max("given").alias("given"))
    per_tag = pairs.groupBy("tag").agg(F.sum("listed").alias("postings"), F.sum("given").alias("predicted"),
                                       F.sum(F.col("listed") * F.col("given")).alias("hits")).filter("postings > 0")
    return per_tag.select("*", F.try_divide("hits", "predicted").alias("precision"), (F.col("hits") / F.col("postings")).alias("recall"))


__all__ = ["pay_premiums", "salary_model", "salary_model_eval", "skill_tagger_eval", "skill_tagger", "salary_features", "fit_salary_model", "predict_salary",
           "posting_texts", "tag_weights", "tag_postings"]
