"""The learned name classifier beats guessing the most common class on held-out names."""

from __future__ import annotations

from pyspark.sql import functions as F

from relgraph.operators.relation_model import fit_relation_model, labelled_names
from relgraph.plans import catalog


def test_held_out_accuracy(spark, sf001):
    names = labelled_names(catalog.edge_contact(spark, sf001))
    held = F.pmod(F.xxhash64("contact_name"), F.lit(5)) == 0
    train, test = names.where(~held), names.where(held)
    model = fit_relation_model(train)
    scored = model.predict(test.select("contact_name", "relation")).collect()
    assert scored
    accuracy = sum(1 for r in scored if r.predicted_relation == r.relation) / len(scored)
    majority = test.groupBy("relation").count().orderBy(F.col("count").desc()).first()["count"] / len(scored)
    assert accuracy > majority


def test_predicts_only_rule_classes(spark, sf0001):
    rows = catalog.relation_name_classifier(spark, sf0001).collect()
    assert rows and all(1 <= r.predicted_relation <= 7 and 0 < r.confidence <= 1 for r in rows)
