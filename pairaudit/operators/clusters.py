"""Match clusters: connected components of matched pairs.

Matched pairs link a source record to a target record. Source keys and
target keys are two kinds of node (equal text of different kinds is two
nodes), so the graph is bipartite and every component holds at least one
target. A component is named after its smallest target key.

Components are found by alternating star steps (``components``), whose number
grows with the logarithm of a cluster's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairaudit.operators.components import connected_components
from pairaudit.session import checkpoint_root

SRC = "src"
DST = "dst"
LABEL = "label"


def bipartite_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Component labels of an edge list ``(src, dst)`` of non-NULL strings.

    Returns ``(source_labels, target_labels)``: ``(src, label)`` and
    ``(dst, label)``, where ``label`` is the smallest ``dst`` of the node's
    component.
    """
    # Targets sort before sources, so a component's smallest node is a target.
    nodes = edges.select(F.concat(F.lit("1"), SRC).alias("a"), F.concat(F.lit("0"), DST).alias("b"))
    found = connected_components(nodes, "a", "b").checkpoint()

    def labels(kind: str, name: str) -> DataFrame:
        key, label = F.expr("substring(node, 2)"), F.expr("substring(component, 2)")
        return found.where(F.col("node").startswith(kind)).select(key.alias(name), label.alias(LABEL))

    return labels("1", SRC), labels("0", DST)


def cluster_consistency(edges: DataFrame) -> DataFrame:
    """Per component of ``(src, dst, entity)`` edges: sizes and distinct entity ids."""
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    src_labels, dst_labels = bipartite_components(edges)
    labelled = edges.join(dst_labels, DST)
    per_entity = labelled.where(F.col("entity").isNotNull()).groupBy(LABEL, "entity").agg(F.count(F.lit(1)))
    entity_counts = per_entity.groupBy(LABEL).agg(F.count(F.lit(1)).alias("entity_ids"))
    edge_counts = labelled.groupBy(LABEL).agg(F.count(F.lit(1)).alias("edges"))
    sources = src_labels.groupBy(LABEL).agg(F.count(F.lit(1)).alias("source_records"))
    targets = dst_labels.groupBy(LABEL).agg(F.count(F.lit(1)).alias("target_records"))
    out = (
        targets.join(sources, LABEL, "left")
        .join(edge_counts, LABEL, "left")
        .join(entity_counts, LABEL, "left")
    )
    entity_ids = F.coalesce("entity_ids", F.lit(0)).cast("long")
    return out.select(
        F.col(LABEL).alias("cluster_id"),
        F.coalesce("source_records", F.lit(0)).cast("long").alias("source_records"),
        "target_records",
        F.coalesce("edges", F.lit(0)).cast("long").alias("edges"),
        entity_ids.alias("entity_ids"),
        (entity_ids <= 1).alias("consistent"),
    )


def node_labels(edges: DataFrame) -> DataFrame:
    """``(kind, node, label)`` for every node of the edge list."""
    src_labels, dst_labels = bipartite_components(edges)
    return src_labels.select(F.lit("s").alias("kind"), F.col(SRC).alias("node"), LABEL).unionByName(
        dst_labels.select(F.lit("t").alias("kind"), F.col(DST).alias("node"), LABEL)
    )


def _pairs(n):
    return n * (n - 1) / 2


def pairwise_cluster_metrics(predicted_edges: DataFrame, truth_edges: DataFrame) -> DataFrame:
    """Pairwise precision and recall of predicted clusters against truth clusters.

    Two records form a predicted pair when they share a predicted cluster and
    a truth pair when they share a truth cluster; records outside any cluster
    are singletons. Pair counts come from cluster sizes and from the sizes of
    predicted-truth cluster overlaps, so no pair is ever listed.
    """
    pred = node_labels(predicted_edges).withColumnRenamed(LABEL, "p_label")
    truth = node_labels(truth_edges).withColumnRenamed(LABEL, "t_label")
    pred_sizes = pred.groupBy("p_label").agg(F.count(F.lit(1)).alias("n"))
    truth_sizes = truth.groupBy("t_label").agg(F.count(F.lit(1)).alias("n"))
    overlap = pred.join(truth, ["kind", "node"]).groupBy("p_label", "t_label").agg(F.count(F.lit(1)).alias("n"))
    pred_pairs = pred_sizes.select(F.sum(_pairs(F.col("n")))).scalar()
    truth_pairs = truth_sizes.select(F.sum(_pairs(F.col("n")))).scalar()
    pred_clusters = pred_sizes.select(F.count(F.lit(1))).scalar()
    truth_clusters = truth_sizes.select(F.count(F.lit(1))).scalar()
    shared = overlap.agg(F.coalesce(F.sum(_pairs(F.col("n"))), F.lit(0.0)).alias("shared_pairs"))
    pp = F.coalesce(pred_pairs, F.lit(0.0))
    tp = F.coalesce(truth_pairs, F.lit(0.0))
    precision = F.when(pp > 0, F.col("shared_pairs") / pp)
    recall = F.when(tp > 0, F.col("shared_pairs") / tp)
    return shared.select(
        pred_clusters.alias("predicted_clusters"),
        truth_clusters.alias("truth_clusters"),
        pp.cast("long").alias("predicted_pairs"),
        tp.cast("long").alias("truth_pairs"),
        F.col("shared_pairs").cast("long").alias("shared_pairs"),
        precision.alias("pairwise_precision"),
        recall.alias("pairwise_recall"),
        F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).alias("pairwise_f1"),
    )


def entity_fragmentation(predicted_edges: DataFrame, truth_records: DataFrame) -> DataFrame:
    """How the records of each truth entity spread over predicted clusters.

    ``truth_records`` holds ``(entity, kind, node)``: the records truth links
    to an entity. Per entity: its records, the predicted clusters they fall
    into, the records in no predicted cluster, and whether the entity is split
    (more than one cluster, or clustered and unclustered records mixed).
    """
    labels = node_labels(predicted_edges)
    records = truth_records.distinct()
    placed = records.join(labels, ["kind", "node"], "left")
    per_cluster = placed.groupBy("entity", LABEL).agg(F.count(F.lit(1)).alias("n"))
    out = per_cluster.groupBy("entity").agg(
        F.sum("n").alias("records"),
        F.count(LABEL).alias("predicted_clusters"),
        F.coalesce(F.sum(F.when(F.col(LABEL).isNull(), F.col("n"))), F.lit(0)).alias("unclustered_records"),
    )
    return out.select(
        F.col("entity").alias("truth_entity_id"),
        "records",
        "predicted_clusters",
        F.col("unclustered_records").cast("long").alias("unclustered_records"),
        ((F.col("predicted_clusters") + F.when(F.col("unclustered_records") > 0, 1).otherwise(0)) > 1).alias(
            "fragmented"
        ),
    )
