"""Large rule tables, long chains, missing optional columns and empty tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pairaudit import CORRECTED, PARITY, validate
from pairaudit.operators.clusters import bipartite_components
from pairaudit.operators.components import connected_components
from pairaudit.operators.models import logistic_score_calibration
from pairaudit.operators.profiles import approx_distinct_keys
from pairaudit.operators.reconcile import audit_frame
from pairaudit.plans import jobs
from pairaudit.sources.rules import load_rule_sets
from pairaudit.sources.tables import PairTables


def test_copied_rules_count_once(spark, small_dir):
    rules = PairTables(spark, small_dir).rules
    copies = rules.crossJoin(spark.range(1200)).drop("id")
    assert copies.count() > 10_000
    assert load_rule_sets(copies) == load_rule_sets(rules)


def test_long_chain_in_random_order(spark):
    names = [f"n{i:04d}" for i in range(1000)]
    random.Random(3).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "a string, b string")
    found = connected_components(edges, "a", "b").collect()
    assert len(found) == 1000 and {r["component"] for r in found} == {"n0000"}


def test_components_of_odd_edges(spark):
    edges = spark.createDataFrame([(1, 1), (2, 3), (3, 2), (3, 2), (None, 4), (5, 6), (6, 6)], "a int, b int")
    assert sorted(map(tuple, connected_components(edges, "a", "b").collect())) == [(1, 1), (2, 2), (3, 2), (5, 5), (6, 5)]
    assert connected_components(edges.limit(0), "a", "b").count() == 0


def test_bipartite_labels(spark):
    edges = spark.createDataFrame([("z", "b"), ("z", "c"), ("a", "c"), ("b", "d")], "src string, dst string")
    sources, targets = bipartite_components(edges)
    assert sorted(map(tuple, sources.collect())) == [("a", "b"), ("b", "d"), ("z", "b")]
    assert sorted(map(tuple, targets.collect())) == [("b", "b"), ("c", "b"), ("d", "d")]


def test_only_the_compared_columns(spark, small_dir):
    """Without scoring time, release and review flag both presets still run."""
    t = PairTables(spark, small_dir)
    bare = [df.select(*CORRECTED.compared_columns) for df in (t.predictions, t.truth)]
    full = validate(t.predictions, t.truth, t.exceptions, batch_id="b")
    for spec in (CORRECTED, PARITY):
        result = validate(*bare, t.exceptions, spec, batch_id="b")
        assert len(result.columns) == 41
        assert result.where("human_review is not null").count() == 0
        if spec is CORRECTED:
            assert result.count() == validate(t.predictions, bare[1], t.exceptions, batch_id="b").count() <= full.count()


def test_one_key_with_many_truth_rows(spark, small_dir):
    t = PairTables(spark, small_dir)
    one = t.truth.where("source_primary_key is not null and target_primary_key is not null").limit(1)
    many = one.crossJoin(spark.range(3000)).withColumn("source_city", F.col("id").cast("string")).drop("id")
    frame = audit_frame(t.predictions.limit(0), many, None)
    assert frame.count() == 3000


def test_empty_predictions(spark, small_dir):
    t = PairTables(spark, small_dir)
    none = t.predictions.limit(0)
    assert sorted(map(tuple, approx_distinct_keys(none).collect())) == [
        (name, 0.0, 0) for name in ("pair", "source_primary_key", "target_entity_id", "target_primary_key")
    ]
    assert [tuple(r) for r in logistic_score_calibration(audit_frame(none, t.truth, None)).collect()] == [(None, None, 0, None)]


def test_written_results(spark, small_dir, scratch):
    written = jobs.er_validation_run(spark, small_dir, "b", f"{scratch}/run")
    assert len(written.columns) == 41
    assert written.count() == spark.read.parquet(f"{scratch}/run").count() == jobs.er_validation_run(spark, small_dir).count()
    bad = jobs.pair_key_quarantine(spark, small_dir, f"{scratch}/bad")
    passed = [spark.read.parquet(f"{scratch}/bad-{name}").count() for name in ("er_pairs", "reviewed_pairs")]
    t = PairTables(spark, small_dir)
    assert bad.count() + sum(passed) == t.predictions.count() + t.truth.count()
