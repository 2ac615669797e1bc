"""Discover recurring themes in site remarks by unsupervised clustering and report the budget each affects.

A remark can cover several topics, so sentences are clustered individually by their shared terms. K-means uses more
clusters than there are themes, and similar clusters are then merged, so the data determines the final count. Terms are
weighted up by document frequency so that rare ones, such as place names, do not split a theme. Every sentence is
reported: those with no terms, or with none of their theme's keywords, are assigned to theme 0.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrays_overlap,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)

from outlay.functions.numbers import ratio, sum_money
from outlay.functions.text import words
from outlay.operators.ranking import POSITION_COLUMN, top_per_group
from outlay.operators.shaping import union_by_name
from outlay.plans.published import load_published_contracts
from outlay.plans.search import remarks_of
from outlay.registry import query
from outlay.sources.tables import read_table
from outlay.sources.workspace import checkpoint, checkpoint_counted

NUM_HASHED_FEATURES = 2**13
NUM_CLUSTERS = 48
MERGE_COSINE_THRESHOLD = 0.5
KEYWORDS_PER_THEME = 5
NO_THEME, NO_KEYWORDS = 0, "(no theme)"

_SENTENCE_END = r"(?<=[.!?])\s+|[\r\n]+"


def _extract_sentences(contracts: DataFrame, details: DataFrame) -> DataFrame:
    stop_words = lit(StopWordsRemover.loadDefaultStopWords("english"))
    terms = array_except(words(regexp_replace("sentence", r"\p{Nd}+", " ")), stop_words)
    return (
        remarks_of(contracts, details)
        .select(
            "contract_id",
            "region",
            "budget",
            explode(split("text", _SENTENCE_END)).alias("sentence"),
        )
        .filter(col("sentence").rlike(r"(?U)\S"))
        .withColumn("terms", sort_array(terms))
    )


def _merge_clusters(centroids: np.ndarray, sizes: np.ndarray) -> list[list[int]]:
    """Greedily merge clusters until no pair meets the cosine similarity threshold. Return the groups largest first."""
    groups = [[cluster] for cluster in np.flatnonzero(sizes)]
    while len(groups) > 1:
        group_centroids = np.array(
            [sizes[group] @ centroids[group] for group in groups]
        )
        group_centroids /= np.linalg.norm(group_centroids, axis=1, keepdims=True)
        similarity = np.triu(group_centroids @ group_centroids.T, k=1)
        i, j = np.unravel_index(similarity.argmax(), similarity.shape)
        if similarity[i, j] < MERGE_COSINE_THRESHOLD:
            break
        groups[i] += groups.pop(j)
    return sorted(groups, key=lambda group: -sizes[group].sum())


def _cluster_sentences(sentences: DataFrame) -> DataFrame:
    """Cluster the sentences and add ``theme_id``. Every sentence must have at least one term."""
    # Remarks are repetitive, so fit the model on distinct term sets weighted by frequency.
    term_sets, num_term_sets = checkpoint_counted(sentences.groupBy("terms").count())
    if not num_term_sets:
        return sentences.withColumn("theme_id", lit(NO_THEME))
    hasher = HashingTF(
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="flags",
    )
    doc_frequencies = (
        IDF(inputCol="flags", outputCol="rarities")
        .fit(hasher.transform(sentences))
        .docFreq
    )
    scaler = ElementwiseProduct(
        scalingVec=np.log1p(doc_frequencies), inputCol="flags", outputCol="features"
    )
    encoder = PipelineModel([hasher, scaler])
    term_sets = encoder.transform(term_sets)
    model = KMeans(
        k=NUM_CLUSTERS, distanceMeasure="cosine", weightCol="count", maxIter=10, seed=0
    ).fit(term_sets)

    centroids = np.array(model.clusterCenters())
    counts = dict(
        model.transform(term_sets).groupBy("prediction").sum("count").collect()
    )
    sizes = np.array(
        [counts.get(cluster, 0) for cluster in range(len(centroids))], dtype=float
    )
    themes = enumerate(_merge_clusters(centroids, sizes), start=1)
    cluster_to_theme = {
        cluster: group_id for group_id, group in themes for cluster in group
    }
    theme_id = lit(
        [cluster_to_theme.get(cluster, NO_THEME) for cluster in range(len(centroids))]
    )[col("prediction")]
    return model.transform(encoder.transform(sentences)).select(
        *sentences.columns, theme_id.alias("theme_id")
    )


def _extract_keywords(clustered_df: DataFrame) -> DataFrame:
    """Return (theme_id, keywords) with each theme's top terms. Terms seen once are excluded as non-recurring."""
    term_counts = (
        clustered_df.select("theme_id", explode("terms").alias("term"))
        .groupBy("theme_id", "term")
        .count()
    )
    top_terms = top_per_group(
        term_counts.filter("count > 1"),
        ["theme_id"],
        [desc("count"), "term"],
        KEYWORDS_PER_THEME,
    )
    sorted_terms = sort_array(collect_list(struct(POSITION_COLUMN, "term")))["term"]
    return top_terms.groupBy("theme_id").agg(sorted_terms.alias("keywords"))


def _with_themes(sentences: DataFrame) -> DataFrame:
    """Add ``theme_id`` and the theme's ``keywords`` to every sentence."""
    has_terms = array_size("terms") > 0
    clustered_df = checkpoint(
        union_by_name(
            [
                _cluster_sentences(sentences.filter(has_terms)),
                sentences.filter(~has_terms),
            ]
        )
    )
    has_keyword = arrays_overlap("terms", "keywords")
    return clustered_df.join(
        broadcast(_extract_keywords(clustered_df)), "theme_id", "left"
    ).withColumns(
        {
            "theme_id": when(has_keyword, col("theme_id")).otherwise(NO_THEME),
            "keywords": when(has_keyword, array_join("keywords", ", ")).otherwise(
                NO_KEYWORDS
            ),
        }
    )


def discover_themes(contracts: DataFrame, details: DataFrame) -> DataFrame:
    """Return contract and mention counts, affected budget and an example sentence per theme and region.

    A contract counts in full under each of its themes. ``budget_share`` is the region's share of the theme's budget.
    Themes are numbered in descending order of mentions.
    """
    group_keys = ["theme_id", "keywords", "region"]
    theme_budget = F.sum("affected_budget").over(Window.partitionBy("theme_id"))
    return (
        _with_themes(checkpoint(_extract_sentences(contracts, details)))
        .groupBy(*group_keys, "contract_id", "budget")
        .agg(count("*").alias("mentions"), F.min("sentence").alias("example"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("project_count"),
            F.sum("mentions").alias("mention_count"),
            sum_money("budget").alias("affected_budget"),
            F.min("example").alias("example"),
        )
        .withColumn("budget_share", ratio(col("affected_budget"), theme_budget))
        .select(
            *group_keys,
            "project_count",
            "mention_count",
            "affected_budget",
            "budget_share",
            "example",
        )
    )


@query
def remark_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report themes in site remarks, such as rain or right of way, and the budget each affects per region."""
    contracts = load_published_contracts(
        spark, data_dir, "contract_id", "region", "budget"
    )
    return discover_themes(contracts, read_table(spark, data_dir, "contract_details"))
