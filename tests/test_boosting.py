import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pedalcast.notices import NoInputError
from pedalcast.plans import regression, regression_sql
from pedalcast.plans.building import current_gold
from tests.support import assert_same_rows, collect_sorted_rows
from tests.test_regression import reference_metrics


def collect_tree_nodes(ensembles_df) -> pd.DataFrame:
    return ensembles_df.select("district", F.inline("nodes")).toArrow().to_pandas()


def predict_by_round(nodes: pd.DataFrame, samples: pd.DataFrame) -> np.ndarray:
    """Traverse one district's trees and return each sample's cumulative prediction after each boosting round."""
    contributions = np.zeros((nodes["round"].max() + 1, len(samples)))
    for round_index, tree in nodes.groupby("round"):
        node_masks = {"T": np.ones(len(samples), bool)}
        for node in tree.sort_values("path").itertuples():
            if node.feature is None:
                contributions[round_index, node_masks[node.path]] = node.value
            else:
                goes_left = samples[node.feature].to_numpy() <= node.threshold
                mask = node_masks[node.path]
                node_masks |= {
                    node.path + "L": mask & goes_left,
                    node.path + "R": mask & ~goes_left,
                }
    return contributions.cumsum(axis=0)


def test_stored_trees_reproduce_metrics_and_exclude_failed_fits(
    spark, odd_tables, outputs, caplog
):
    def publish():
        return (
            regression.publish_boosted_models(
                spark, odd_tables.folder, outputs.folder.path
            )
            .toArrow()
            .to_pandas()
        )

    with pytest.raises(NoInputError):
        publish()
    temp_min_with_inf = F.when(F.col("district") == "", float("inf")).otherwise(
        F.col("temp_min")
    )
    outputs.gold.write(
        current_gold(spark, odd_tables.folder).withColumn("temp_min", temp_min_with_inf)
    )
    nodes = publish()
    assert (
        set(nodes.district) == {"North", "Zero"}
        and "Left out fits that failed (1): district=''" in caplog.text
    )
    assert (
        nodes[nodes.district == "Zero"][["path", "value"]].values.tolist()
        == [["T", 0.0]] * 101
    )

    design_pdf = odd_tables.frame(regression_sql.DESIGN_MATRIX).query(
        "district == 'North'"
    )
    design_pdf = design_pdf.assign(
        prediction=predict_by_round(nodes[nodes.district == "North"], design_pdf)[-1]
    )
    scored_df = regression.score_boosted_stored(spark, outputs.folder.path).where(
        "district = 'North'"
    )
    assert_same_rows(scored_df, design_pdf[scored_df.columns])
    test_pdf = design_pdf[design_pdf.split == "test"]
    metrics = collect_sorted_rows(outputs.boosted_metrics.read())[0]
    assert list(map(float, metrics[1:])) == pytest.approx(
        [len(test_pdf), *reference_metrics(test_pdf.amount, test_pdf.prediction)]
    )
    assert_same_rows(publish(), nodes)
    assert len(outputs.boosted_models.superseded()) == 1
