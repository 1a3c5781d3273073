"""Models that fill missing website categories and countries from what the
crawl says about a website: its host name, the paths of the links that
point to it, and the sites whose pages link to it.

Features are built with aggregates only. Every token is first mapped to one
of ``FEATURES`` hash buckets and counted per (website, bucket) with a
partial aggregate, so a website that receives a large share of all links
costs one row per bucket and task before the shuffle, and its feature list
is bounded by the number of buckets, not by its links. The model is Spark
ML's multinomial logistic regression over the hashed counts, trained on
the websites whose label the lookup tables give, with a fixed share of them
held out by a hash of the website name to measure accuracy.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.functions import urls
from linkstats.sources.workspace import checkpoint_root, fresh_dir

FEATURES = 1 << 16

# One website in this many of the labelled ones is held out of training.
HOLDOUT_EVERY = 5

# The most training rows that one task of the fit is dealt.
ROWS_PER_TASK = 1 << 17

_WORD = r"[^a-z0-9]+"


def _words(text, prefix: str):
    """Lower-case alphanumeric words of at least two characters, tagged."""
    parts = F.filter(F.split(F.lower(text), _WORD), lambda w: F.length(w) >= 2)
    return F.transform(parts, lambda w: F.concat(F.lit(prefix), w))


def host_tokens(websites: DataFrame) -> DataFrame:
    """(key, token) for the words and the last two labels of each website's
    host name; ``key`` is the lower-cased website."""
    key = F.lower("website")
    host = F.regexp_replace(key, r"^[^@]*@|:[0-9]*$", "")
    suffix = F.concat(F.lit("tld:"), F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1))
    toks = F.concat(_words(host, "h:"), F.array(suffix))
    return websites.select(key.alias("key"), F.explode(toks).alias("token"))


def link_path_tokens(links: DataFrame) -> DataFrame:
    """(key, token) for the words of the path and query of every stored link
    to each website, one row per occurrence."""
    site = F.lower(urls.website(F.col("link")))
    rest = F.regexp_extract(F.col("link"), r"https?://[^/]*(/.*)?$", 1)
    keyed = links.select("link", F.explode(F.array(site)).alias("key"))  # a generator, so that the site is found once per link, not per word
    words = keyed.where(F.col("key") != "").select("key", F.explode(F.split(F.lower(rest), _WORD)).alias("word"))
    return words.where(F.length("word") >= 2).select("key", F.concat(F.lit("p:"), "word").alias("token"))


def linking_site_tokens(edges: DataFrame, source_labels: DataFrame | None = None) -> DataFrame:
    """(key, token) for the words of each site whose pages link to the
    website, and with ``source_labels`` (source, label) the label of that
    site, one row per edge."""
    toks = F.concat(_words(F.col("source"), "s:"), F.array(F.concat(F.lit("site:"), F.col("source"))))
    out = edges.select(F.col("target").alias("key"), F.explode(toks).alias("token"))
    if source_labels is not None:
        labelled = edges.join(source_labels, "source").select(
            F.col("target").alias("key"), F.concat(F.lit("sl:"), F.col("label")).alias("token")
        )
        out = out.unionByName(labelled)
    return out


def hashed_features(tokens: DataFrame) -> DataFrame:
    """Per key the hashed token buckets as an array of strings (one entry
    per bucket and occurrence count, capped in weight by a log scale)."""
    bucket = F.pmod(F.xxhash64("token"), F.lit(FEATURES))
    counted = tokens.groupBy("key", bucket.alias("b")).agg(F.count(F.lit(1)).alias("n"))
    weight = (F.floor(F.log2(F.col("n"))) + 1).cast("int")
    terms = F.flatten(F.collect_list(F.array_repeat(F.col("b").cast("string"), weight)))
    return counted.groupBy("key").agg(terms.alias("terms"))


def profile_words(profiles: DataFrame) -> DataFrame:
    """(key, token) for the words of each site's own text."""
    return profiles.select("key", F.explode(_words(F.col("text"), "t:")).alias("token"))


def _endings(host, prefix: str):
    """The last two to five letters of each part of a host name."""
    parts = F.split(F.lower(host), r"\.")
    return F.flatten(F.transform(parts, lambda p: F.array(*[F.concat(F.lit(f"{prefix}{n}:"), F.right(p, F.lit(n))) for n in range(2, 6)])))


def host_endings(profiles: DataFrame) -> DataFrame:
    """(key, token) for how the parts of each site's host name end."""
    return profiles.select("key", F.explode(_endings(F.col("website"), "e")).alias("token"))


def linking_site_labels(profiles: DataFrame, label_col: str, usable: Column) -> DataFrame:
    """(key, token) for the ``label_col`` of the other sites linking to each
    site, where the linking site is ``usable``, and for how its name ends."""
    links = profiles.select("key", F.explode(F.array_distinct("linked_from")).alias("from"))
    ends = links.select("key", F.explode(_endings(F.col("from"), "l")).alias("token"))
    known = profiles.where(usable & F.col(label_col).isNotNull()).select(
        F.lower("website").alias("_site"), F.col("key").alias("_of"), F.concat(F.lit("n:"), F.col(label_col)).alias("token")
    )
    named = links.join(known, (F.lower("from") == F.col("_site")) & (F.col("key") != F.col("_of")))
    return ends.unionByName(named.select("key", "token"))


def fit_and_predict(features: DataFrame, labels: DataFrame, label_col: str, held: Column | None = None) -> DataFrame:
    """Train on rows with a label (all but the held-out share) and predict a
    label for every row of ``labels``.

    ``features`` holds key and terms; ``labels`` holds key, ``label_col``
    (NULL when unknown) and any other columns, which pass through. Adds
    predicted, confidence and split ('train', 'holdout' or 'unlabeled').
    ``held`` says which rows to hold out, by default a share chosen by hash.
    The joined table is checkpointed once, with its terms counted per bucket,
    so the passes of the fit and the prediction read these counts instead of
    making them again. Each step of the fit sends all weights once per task
    and takes as long as its largest task, so the training rows are kept dealt
    evenly to one task per core, or to more from ``ROWS_PER_TASK`` rows a
    task. Buckets that no training row fills carry no weight, so the fit
    leaves them out: what each of its steps sends grows with the buckets in use.
    """
    keep = labels.columns
    data = labels.join(features, "key", "left").withColumn(
        "terms", F.coalesce(F.col("terms"), F.array().cast("array<string>"))
    )
    if held is None:
        held = F.pmod(F.xxhash64(F.col("key"), F.lit("holdout")), F.lit(HOLDOUT_EVERY)) == 0
    split = F.when(F.col(label_col).isNull(), "unlabeled").when(held, "holdout").otherwise("train")
    checkpoint_root(data.sparkSession)
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=FEATURES)
    data = tf.transform(data.withColumn("split", split)).drop("terms").checkpoint(eager=True)
    train = data.where(F.col("split") == "train").select(label_col, "tf")
    by_label = train.groupBy(label_col).count()
    known = by_label.agg(F.count(F.lit(1)).alias("labels"), F.sum("count").alias("rows"), F.min(label_col).alias("first")).first()
    if known.labels < 2:
        return data.select(
            *keep, F.lit(known["first"]).cast("string").alias("predicted"), F.lit(None).cast("double").alias("confidence"), "split"
        )
    indexer = StringIndexer(inputCol=label_col, outputCol="y", handleInvalid="skip")
    cores = data.sparkSession.sparkContext.defaultParallelism
    train = train.repartition(cores * math.ceil(known.rows / (cores * ROWS_PER_TASK))).persist(StorageLevel.MEMORY_AND_DISK)
    weights = IDF(inputCol="tf", outputCol="x").fit(train)
    filled = [i for i, n in enumerate(weights.docFreq) if n] or [0]
    used = VectorSlicer(inputCol="x", outputCol="used", indices=filled)
    lr = LogisticRegression(featuresCol="used", labelCol="y", family="multinomial", maxIter=60, regParam=0.02)
    model = Pipeline(stages=[indexer, weights, used, lr]).fit(train)
    train.unpersist()
    names = model.stages[0].labels
    # A fitted model of two labels refers to the session, which tasks cannot receive once a job was observed; a stored one does not.
    stored = fresh_dir(data.sparkSession, "label-model")
    model.stages[-1].save(stored)
    scoring = [*model.stages[1:-1], LogisticRegressionModel.load(stored)]
    scored = data
    for stage in scoring:
        scored = stage.transform(scored)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=names)
    scored = to_name.transform(scored)
    return scored.select(
        *keep, "predicted", F.array_max(vector_to_array("probability")).alias("confidence"), "split"
    )


def holdout_accuracy(predictions: DataFrame, label_col: str) -> DataFrame:
    """Share of held-out rows predicted right, and the share the most
    common training label would get right: accuracy, baseline, n_holdout."""
    top = (
        predictions.where(F.col("split") == "train")
        .groupBy(label_col)
        .count()
        .orderBy(F.desc("count"), label_col)
        .first()
    )
    top_label = top[label_col] if top is not None else None
    hold = predictions.where(F.col("split") == "holdout")
    return hold.agg(
        F.avg((F.col("predicted") == F.col(label_col)).cast("double")).alias("accuracy"),
        F.avg((F.lit(top_label) == F.col(label_col)).cast("double")).alias("baseline"),
        F.count(F.lit(1)).alias("n_holdout"),
    )
