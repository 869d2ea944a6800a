import logging

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pedalcast.models.analysis import Analysis, AnalysisModel
from pedalcast.notices import NoInputError
from pedalcast.operators.selection import Selection
from pedalcast.plans import (
    building,
    building_sql,
    dashboard,
    dashboard_sql,
    exploring,
    mining,
    mining_sql,
    stages,
)
from pedalcast.schemas import DAILY_KEY, GOLD, MEASURES, SELECTIONS
from pedalcast.session import materialize
from pedalcast.sources.outputs import Outputs
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, create_df

FEATURES = ["amount", *MEASURES]
ROW_KEY_COLUMNS = [*DAILY_KEY, "amount"]


@pytest.fixture(scope="module")
def stored(spark, tables, tmp_path_factory) -> Outputs:
    outputs = Outputs(spark, str(tmp_path_factory.mktemp("analysis")))
    building.build_gold(spark, tables.folder, outputs.folder.path)
    mining.build_analyzed(spark, tables.folder, outputs.folder.path)
    return outputs


@pytest.fixture(scope="module")
def analyzed(stored) -> pd.DataFrame:
    return stored.analyzed.read().toArrow().to_pandas()


@pytest.fixture(scope="module")
def picked(tables, analyzed) -> pd.DataFrame:
    """Return the analyzed rows that match each saved selection."""
    labels = analyzed[
        [*ROW_KEY_COLUMNS, *MEASURES, "cluster_label", "pca1", "pca2", "anomaly_flag"]
    ].drop_duplicates()
    return tables.frame(
        f"SELECT * FROM ({dashboard_sql.SELECTED_GOLD}) WHERE {building_sql.IS_CLEAN}"
    ).merge(labels)


def standardize_features(
    pdf: pd.DataFrame, features: list[str] = FEATURES
) -> np.ndarray:
    values = pdf[features].to_numpy(float)
    return (values - values.mean(axis=0)) / values.std(axis=0)


def create_analysis(spark, points: np.ndarray, partitions: int = 4) -> Analysis:
    columns = {"id": np.arange(len(points)), **dict(zip("abc", points.T))}
    return Analysis(
        materialize(spark.createDataFrame(pa.table(columns)).repartition(partitions)),
        list("abc"),
    )


def collect_labels(analysis: Analysis) -> pd.DataFrame:
    return analysis.labelled().toArrow().sort_by("id").to_pandas()


def test_build_analyzed_writes_clean_rows_and_profile(tables, stored):
    assert_same_rows(
        stored.analyzed.read().select(GOLD.names), tables.query(building_sql.CLEAN_GOLD)
    )
    profile = stored.profile.read().toArrow()
    expected = tables.query(mining_sql.PROFILE)
    assert_same_rows(profile.cast(expected.schema), expected)


def test_kmeans_cost_matches_reference_best_of_ten(spark, tables, analyzed):
    points = standardize_features(analyzed)
    labels = analyzed.cluster_label.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(3)])
    assert (brute_force.nearest_centre(points, centroids) == labels).mean() >= 0.99
    best_cost = brute_force.best_kmeans_cost(points, np.random.default_rng(1))
    assert brute_force.kmeans_cost(points, labels) <= 1.001 * best_cost
    assert_same_rows(
        mining.kmeans_clusters(spark, tables.folder),
        analyzed[[*ROW_KEY_COLUMNS, "cluster_label"]],
    )


def test_pca_components_match_svd(spark, tables, analyzed):
    points = standardize_features(analyzed)
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    loadings = np.array(
        [
            component * np.sign(component[np.abs(component).argmax()])
            for component in components[:2]
        ]
    )
    np.testing.assert_allclose(
        analyzed[["pca1", "pca2"]], points @ loadings.T, atol=1e-9
    )
    assert_same_rows(
        mining.pca_projection(spark, tables.folder),
        analyzed[[*ROW_KEY_COLUMNS, "pca1", "pca2"]],
    )

    explained_pct = 100 * singular_values[:2] ** 2 / (singular_values**2).sum()
    summary = np.array(
        collect_sorted_rows(mining.pca_explained_variance(spark, tables.folder))
    )
    np.testing.assert_allclose(
        summary,
        np.column_stack([[1, 2], explained_pct, explained_pct.cumsum(), loadings]),
        atol=1e-9,
    )


def test_isolation_scores_agree_with_reference_forest(spark, tables, analyzed):
    scored = mining.isolation_anomalies(spark, tables.folder).toArrow().to_pandas()
    assert scored.score.between(0, 1, inclusive="right").all()
    assert (
        (scored.score > scored.score.quantile(0.98)) == (scored.anomaly_flag == -1)
    ).all()
    assert_same_rows(
        scored.drop(columns="score"), analyzed[[*ROW_KEY_COLUMNS, "anomaly_flag"]]
    )

    expected = brute_force.isolation_scores(
        standardize_features(analyzed), np.random.default_rng(1)
    )
    merged = scored.drop_duplicates(ROW_KEY_COLUMNS, keep=False).merge(
        analyzed[ROW_KEY_COLUMNS].assign(expected=expected)
    )
    assert merged.score.corr(merged.expected) > 0.9
    assert merged.score.mean() == pytest.approx(merged.expected.mean(), abs=0.015)


def test_cluster_profiles_match_per_cluster_means(spark, tables, analyzed):
    clusters = analyzed.groupby("cluster_label")
    expected = (
        clusters.size()
        .to_frame("row_count")
        .join(clusters[FEATURES].mean())
        .reset_index()
    )
    assert_same_rows(mining.cluster_profiles(spark, tables.folder), expected)


def test_anomalous_days_counts_anomalies_per_date(spark, tables, analyzed):
    flags_by_date = (analyzed.anomaly_flag == -1).groupby(analyzed.date)
    expected = (
        flags_by_date.agg(row_count="size", anomalies="sum", share="mean")
        .query("anomalies > 0")
        .reset_index()
    )
    assert_same_rows(mining.anomalous_days(spark, tables.folder), expected)


def test_analyzed_points_per_saved_selection(spark, tables, picked):
    expected = picked[["selection_id", *ROW_KEY_COLUMNS, "pca1", "pca2"]].assign(
        cluster_label=picked.cluster_label.astype(str),
        anomaly_label=np.where(picked.anomaly_flag == -1, "Anomaly", "Normal"),
    )
    assert_same_rows(mining.filter_analyzed(spark, tables.folder), expected)


def test_cluster_summary_per_saved_selection(spark, tables, stored, picked):
    groups = picked.groupby(["selection_id", "cluster_label"], as_index=False)
    expected = groups.agg(avg_cyclists=("amount", "mean"), row_count=("amount", "size"))
    expected["rank"] = (
        expected.groupby("selection_id")
        .avg_cyclists.rank("first", ascending=False)
        .astype(np.int32)
    )
    assert_same_rows(mining.cluster_summary(spark, tables.folder), expected)
    assert_same_rows(
        stages.cluster_summary_stored(spark, tables.folder, stored.folder.path),
        expected,
    )


def test_anomaly_counts_per_saved_selection(spark, tables, stored, picked):
    flags = picked.assign(
        row_count=1,
        anomalies=picked.anomaly_flag == -1,
        normals=picked.anomaly_flag == 1,
    )
    expected = flags.groupby("selection_id", as_index=False)[
        ["row_count", "anomalies", "normals"]
    ].sum()
    assert_same_rows(mining.anomaly_counts(spark, tables.folder), expected)
    assert_same_rows(
        stages.anomaly_counts_stored(spark, tables.folder, stored.folder.path), expected
    )


def test_top_anomalies_per_saved_selection(spark, tables, stored, picked):
    anomalies = picked[picked.anomaly_flag == -1].assign(anomaly_label="Anomaly")
    anomalies["weather_value"] = [
        row[row.weather_measure or "temp_max"] for _, row in anomalies.iterrows()
    ]
    sort_columns = ["amount", "date", "site_id", "direction", "weather_value"]
    anomalies = anomalies.sort_values(
        sort_columns, ascending=[name != "amount" for name in sort_columns]
    )
    anomalies["rank"] = (anomalies.groupby("selection_id").cumcount() + 1).astype(
        np.int32
    )
    result = mining.top_anomalies(spark, tables.folder)
    assert_same_rows(result, anomalies[anomalies["rank"] <= 25][result.columns])
    assert_same_rows(
        stages.top_anomalies_stored(spark, tables.folder, stored.folder.path), result
    )


def test_scatter_sample_represents_every_stratum(spark, tables, analyzed):
    sample = mining.pca_scatter_sample(spark, tables.folder).toArrow().to_pandas()
    strata_columns = ["cluster_label", "anomaly_flag"]
    population = analyzed.groupby(strata_columns).pca1
    sampled = sample.groupby(strata_columns).pca1
    assert sampled.size().equals(population.size().clip(upper=1000))
    np.testing.assert_allclose(
        sample.groupby(strata_columns).weight.sum(), population.size()
    )
    assert (
        (sampled.mean() - population.mean()).abs()
        <= 4 * population.std() / np.sqrt(sampled.size())
    ).all()
    assert (
        sample.value_counts(ROW_KEY_COLUMNS).sub(
            analyzed.value_counts(ROW_KEY_COLUMNS), fill_value=0
        )
        <= 0
    ).all()


def test_detects_synthetic_clusters_and_outliers_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    true_labels = np.repeat([0, 1, 2], 490)
    outliers = rng.choice([-1, 1], (30, 3)) * rng.uniform(12, 18, (30, 3))
    points = np.vstack(
        [
            8.0 * (true_labels[:, None] - 1)
            + rng.normal(size=(len(true_labels), 3)) / 2,
            outliers,
        ]
    )
    labels = collect_labels(create_analysis(spark, points))
    np.testing.assert_array_equal(labels.cluster_label[: len(true_labels)], true_labels)
    np.testing.assert_array_equal(
        labels.anomaly_flag, np.repeat([1, -1], [len(true_labels), 30])
    )
    assert_same_rows(
        collect_labels(create_analysis(spark, points, partitions=13)), labels
    )


def test_extreme_outliers_in_large_table_form_separate_cluster(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300_000, 3)) + np.outer(
        rng.choice([-9, 9], 300_000), [0, 1, 1]
    )
    points[:2, 0] = 10**6
    assert (
        collect_labels(create_analysis(spark, points)).cluster_label.value_counts()[2]
        == 2
    )


@pytest.mark.parametrize("rows", [0, 1, 2, 40])
def test_zero_variance_tables_get_default_labels(spark, rows):
    labels = collect_labels(create_analysis(spark, np.full((rows, 3), 0.1)))
    assert (
        labels[["cluster_label", "pca1", "pca2", "anomaly_flag"]].values.tolist()
        == [[0, 0, 0, 1]] * rows
    )


def test_restored_model_produces_same_labels_as_fitted_model(spark, outputs):
    analysis = create_analysis(spark, np.random.default_rng(0).normal(size=(500, 3)))
    restored = AnalysisModel.from_table(
        outputs.analysis_model.write(analysis.model().to_table(spark))
    )
    assert_same_rows(
        restored.label(analysis.rows).drop("score"), analysis.labelled(), tolerance=0
    )


def test_analysis_requires_stored_gold_and_logs_summary(
    spark, odd_tables, outputs, caplog
):
    with pytest.raises(NoInputError):
        mining.build_analyzed(spark, odd_tables.folder, outputs.folder.path)
    with caplog.at_level(logging.INFO, "pedalcast"):
        mining.build_analyzed(spark, odd_tables.folder)
    assert all(
        message in caplog.text
        for message in ("of the variance", "Cluster 2", "Anomaly flag -1")
    )


def test_load_analyzed_points_handles_missing_table_or_filter_column(
    spark, stored, analyzed, outputs
):
    selections = create_df(spark, [(1, None, "No such town")], SELECTIONS)
    assert mining.load_analyzed_points(outputs, selections).isEmpty()
    assert mining.load_analyzed_points(stored, selections).isEmpty()
    outputs.analyzed.write(stored.analyzed.read().drop("council"))
    assert mining.load_analyzed_points(outputs, selections).count() == len(analyzed)


def test_kmeans_cost_on_large_table_is_within_two_percent_of_reference(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_t(3, (60_000, 3)) + rng.choice([-2, 0, 1, 3], (60_000, 1))
    labels = (
        create_analysis(spark, points)
        .clustered()
        .toArrow()
        .sort_by("id")["cluster_label"]
        .to_numpy()
    )
    scaled = (points - points.mean(axis=0)) / points.std(axis=0)
    assert brute_force.kmeans_cost(
        scaled, labels
    ) <= 1.02 * brute_force.best_kmeans_cost(scaled, rng)


def test_rows_with_infinite_features_get_null_labels_without_affecting_other_rows(
    spark, caplog
):
    points = np.random.default_rng(0).normal(size=(300, 3))
    labels = collect_labels(
        create_analysis(spark, np.vstack([points, [0, np.inf, 0], [-1e300, 0, 0]]))
    )
    output_columns = ["cluster_label", "pca1", "pca2", "anomaly_flag"]
    assert (
        labels[output_columns][300:].isna().all(axis=None)
        and "infinities unlabelled (2)" in caplog.text
    )
    np.testing.assert_allclose(
        labels[output_columns][:300],
        collect_labels(create_analysis(spark, points))[output_columns],
        atol=1e-12,
    )


def test_profile_and_analysis_handle_infinite_measure(spark, odd_tables, outputs):
    gold = building.current_gold(spark, odd_tables.folder)
    outputs.gold.write(
        gold.withColumn(
            "pressure", F.expr("IF(date = '2024-05-02', double('inf'), pressure)")
        )
    )
    analyzed = mining.publish_analysis(outputs)
    assert outputs.profile.read().count() == 8 and analyzed.count() == len(
        odd_tables.query(building_sql.CLEAN_GOLD)
    )
    assert collect_sorted_rows(
        analyzed.where("anomaly_flag IS NULL").selectExpr("string(date)").distinct()
    ) == [("2024-05-02",)]


def test_discovers_numeric_gold_columns_as_features(
    spark, tables, stored, outputs, caplog
):
    with pytest.raises(NoInputError):
        mining.analyze_discovered_features(spark, tables.folder, outputs.folder.path)
    extra_columns = {"wind m/s": F.day("date") % 7, "remark": F.lit("1")}
    gold = (
        outputs.gold.write(stored.gold.read().withColumns(extra_columns))
        .toArrow()
        .to_pandas()
    )
    expected_features = [
        "site_nr",
        "longitude",
        "latitude",
        "count_interval",
        "pixel_id",
        *MEASURES,
        "wind m/s",
    ]
    with caplog.at_level(logging.INFO, "pedalcast"):
        result = (
            mining.analyze_discovered_features(
                spark, tables.folder, outputs.folder.path
            )
            .toArrow()
            .to_pandas()
        )
    assert ", ".join(expected_features) in caplog.text and not outputs.analyzed.exists()
    assert outputs.discovered_profile.read().columns == [
        "statistic",
        "amount",
        *expected_features,
        "is_weekend",
    ]

    clean_gold = gold.dropna(subset=["district", *expected_features]).query(
        "amount >= 0"
    )
    points = standardize_features(clean_gold, ["amount", *expected_features])
    components = np.linalg.svd(points, full_matrices=False)[2][:2]
    pca1, pca2 = (
        points @ component * np.sign(component[np.abs(component).argmax()])
        for component in components
    )
    assert_same_rows(
        result[[*ROW_KEY_COLUMNS, "pca1", "pca2"]],
        clean_gold[ROW_KEY_COLUMNS].assign(pca1=pca1, pca2=pca2),
    )

    points, result = points[np.argsort(pca1)], result.sort_values("pca1")
    best_cost = brute_force.best_kmeans_cost(points, np.random.default_rng(1))
    assert (
        brute_force.kmeans_cost(points, result.cluster_label.to_numpy())
        <= 1.02 * best_cost
    )
    assert (
        np.corrcoef(
            result.score, brute_force.isolation_scores(points, np.random.default_rng(1))
        )[0, 1]
        > 0.8
    )
    assert (
        (result.score > result.score.quantile(0.98)) == (result.anomaly_flag == -1)
    ).all()


def test_ad_hoc_selection_matches_equivalent_saved_selection(
    spark, tables, stored, picked, caplog
):
    saved_selections = tables.query(
        "FROM saved_selections WHERE district <> 'All' ORDER BY selection_id"
    ).to_pylist()
    filters = max(
        saved_selections,
        key=lambda row: (picked.selection_id == row["selection_id"]).sum(),
    )
    matches_selection = F.col("selection_id") == filters.pop("selection_id")
    with caplog.at_level(logging.INFO, "pedalcast"):
        panels_df = materialize(
            exploring.explore_stored(spark, stored.folder.path, Selection(**filters))
        )
    assert (
        "of the selected rows are anomalies" in caplog.text
        and "Cluster 0" in caplog.text
    )

    views = {
        "filter_options": dashboard.filter_options(spark, tables.folder),
        "selection_weather_trend": dashboard.selection_weather_trend(
            spark, tables.folder
        ).drop("weather_variable"),
        "filter_analyzed": mining.filter_analyzed(
            spark, tables.folder, stored.folder.path
        ),
    }
    for panel, view in views.items():
        expected = view.where(matches_selection).drop("selection_id")
        assert_same_rows(
            panels_df.where(F.col("panel") == panel).select(expected.columns), expected
        )
    top_anomalies_df = stages.top_anomalies_stored(
        spark, tables.folder, stored.folder.path
    ).where(matches_selection)
    ranked_rows = collect_sorted_rows(
        panels_df.dropna(subset="anomaly_rank"),
        "anomaly_rank",
        *ROW_KEY_COLUMNS,
        "weather_value",
    )
    assert ranked_rows and ranked_rows == collect_sorted_rows(
        top_anomalies_df, "rank", *ROW_KEY_COLUMNS, "weather_value"
    )

    summary_jobs = {
        "cluster_summary": stages.cluster_summary_stored,
        "anomaly_counts": stages.anomaly_counts_stored,
    }
    for panel, job in summary_jobs.items():
        expected = (
            job(spark, tables.folder, stored.folder.path)
            .where(matches_selection)
            .drop("selection_id")
        )
        assert_same_rows(
            exploring.panel_stored(
                spark, stored.folder.path, panel, Selection(**filters)
            ),
            expected,
        )


def test_explore_requires_only_gold_and_logs_empty_selection(
    spark, stored, outputs, caplog
):
    with pytest.raises(NoInputError):
        exploring.explore_stored(spark, outputs.folder.path)
    outputs.gold.write(stored.gold.read())
    panels_df = exploring.explore_stored(
        spark, outputs.folder.path, Selection(name_site="No such station")
    )
    assert collect_sorted_rows(panels_df.select("panel").distinct()) == [
        ("filter_options",)
    ]
    assert "picks nothing" in caplog.text and "no analyzed table" in caplog.text
    assert exploring.panel_stored(spark, outputs.folder.path, "top_anomalies").isEmpty()


def test_cluster_label_filter_does_not_recompute_distances(spark, capsys):
    clustered_df = create_analysis(
        spark, np.random.default_rng(0).normal(size=(60, 3))
    ).clustered()
    clustered_df.dropna(subset="cluster_label").explain()
    assert capsys.readouterr().out.count("array_min(") == 1


def test_score_scan_prunes_other_columns(spark, capsys):
    create_analysis(spark, np.random.default_rng(0).normal(size=(60, 3))).scored.select(
        "score"
    ).explain()
    assert "ReadSchema: struct<score:double>" in capsys.readouterr().out


def test_kmeans_iterations_read_cached_blocks_instead_of_individual_rows(
    spark, monkeypatch
):
    analysis = create_analysis(spark, np.random.default_rng(0).normal(size=(4000, 3)))
    persisted_dfs = []
    original_persist = type(analysis.rows).persist
    monkeypatch.setattr(
        type(analysis.rows),
        "persist",
        lambda df: persisted_dfs.append(df) or original_persist(df),
    )
    assert analysis.clusters.centres.shape == (3, 3)
    assert [df.count() for df in persisted_dfs] == [4]
