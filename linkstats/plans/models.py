"""Models that fill the categories and countries the lookup tables lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.operators import enrich as E
from linkstats.operators import models as M
from linkstats.plans.common import out_folder, tables
from linkstats.plans.links import website_link_counts
from linkstats.plans.reports import host_link_edges
from linkstats.sources.workspace import checkpoint_root


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("key", F.lower("website"))


def website_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counted website with its category from the lookup table (or
    NULL), the model's predicted category and its confidence, and whether
    the website was used for training, held out, or had no category.

    Features: host name words, the words of the paths of the links to the
    website, and the sites whose pages link to it.
    """
    t = tables(spark, data_dir)
    counts = website_link_counts(spark, data_dir)
    labels = _keyed(E.website_category(counts, t.site_categories))
    tokens = (
        M.host_tokens(counts)
        .unionByName(M.link_path_tokens(t.external_links))
        .unionByName(M.linking_site_tokens(host_link_edges(spark, data_dir)))
    )
    return M.fit_and_predict(M.hashed_features(tokens), labels, "category").drop("key")


def website_country_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counted website with its registration country from its address
    (or NULL when it has none), the model's predicted country and its
    confidence, and its split.

    Features: host name words and suffix, the words of the paths of the
    links to it, the sites whose pages link to it and those sites'
    countries.
    """
    t = tables(spark, data_dir)
    counts = website_link_counts(spark, data_dir)
    labels = _keyed(E.website_country(counts, t.host_ips, t.ip_networks))
    checkpoint_root(spark)
    edges = host_link_edges(spark, data_dir).checkpoint()  # read three times below
    sources = edges.select(F.col("source").alias("website")).distinct()
    source_country = (
        E.website_country(sources, t.host_ips, t.ip_networks)
        .where(F.col("country").isNotNull())
        .select(F.col("website").alias("source"), F.col("country").alias("label"))
    )
    tokens = (
        M.host_tokens(counts)
        .unionByName(M.link_path_tokens(t.external_links))
        .unionByName(M.linking_site_tokens(edges, source_country))
    )
    return M.fit_and_predict(M.hashed_features(tokens), labels, "country").drop("key")


def website_model_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well category and country can be predicted for sites whose labels
    the models have not seen: every fifth site id, with both predictions.

    The category is learned from the words of the site's text, the country
    from how its host name ends and from the sites linking to it. Each model's
    accuracy is written to ``<out>/accuracy``, next to that of the most common
    label.
    """
    out = out_folder(spark, out_dir, "website-models")
    sites = tables(spark, data_dir).site_profiles.withColumn("key", F.col("site_id").cast("string"))
    held = F.col("site_id") % 5 == 0
    tokens = {
        "category": M.profile_words(sites),
        "country": M.host_endings(sites).unionByName(M.linking_site_labels(sites, "country", ~held)),
    }
    result = sites.where(held).select("site_id", "category", "country")
    for label, words in tokens.items():
        found = M.fit_and_predict(M.hashed_features(words), sites.select("key", "site_id", label), label, held)
        accuracy = M.holdout_accuracy(found, label).select(F.lit(label).alias("label"), "*")
        accuracy.write.mode("append").parquet(f"{out}/accuracy")
        result = result.join(found.select("site_id", F.col("predicted").alias(f"predicted_{label}")), "site_id")
    return result
