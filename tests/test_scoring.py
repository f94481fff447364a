"""Test request validation and the loading, scoring and feature attribution of saved models."""

import random

import pytest
from busbar.models import store
from busbar.queries import scoring as queries
from busbar.queries.common import read, saved_models
from tests.support import assert_same_rows, run_reference_query, values


def test_models_are_loaded_in_batches_of_bounded_size(spark, awkward_data, monkeypatch):
    models = saved_models(spark, awkward_data)
    max_nodes = max(len(row.nodes) for row in models.rows.collect())
    monkeypatch.setattr(store, "MAX_LOADED_NODES", max_nodes)
    batches = list(models.in_batches())
    assert sorted(model.model_uri for batch in batches for model in batch) == [
        "a",
        "b",
        "c",
    ]
    assert all(
        sum(len(model.cover) for model in batch) <= max_nodes for batch in batches
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_contributions_sum_to_predictions_and_determine_feature_importance(
    spark, request, data
):
    input_dir = request.getfixturevalue(data)
    contributions = (
        queries.feature_contributions(spark, input_dir).toArrow().to_pandas()
    )
    totals = (
        contributions.groupby(["region", "timestamp"]).contribution.sum()
        + contributions.expected_value[0]
    )
    scored = [
        row
        for row in run_reference_query(input_dir, "score_gold_features")
        if row["split"] == "test"
    ]
    assert len(contributions) == 30 * len(scored)
    assert totals.to_dict() == pytest.approx(
        {(r["region"], r["timestamp"]): r["predicted_demand_mwh"] for r in scored}
    )

    importances = contributions.contribution.abs().groupby(contributions.feature).mean()
    ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))
    expected = [
        {"feature": name, "mean_abs_contribution": importance, "position": position}
        for position, (name, importance) in enumerate(ranked, start=1)
    ]
    assert_same_rows(queries.feature_importance(spark, input_dir), expected)
