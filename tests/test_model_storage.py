import numpy as np

from pedalcast.models import analysis
from pedalcast.sources.folders import store
from tests.test_mining import create_analysis


def test_model_fit_materializes_only_score_column(spark, monkeypatch):
    fitted_analysis = create_analysis(
        spark, np.random.default_rng(0).normal(size=(300, 3))
    )
    stored_columns = []
    monkeypatch.setattr(
        analysis, "store", lambda df: stored_columns.append(df.columns) or store(df)
    )
    threshold = fitted_analysis.model().threshold
    assert stored_columns == [["score"]] and threshold == fitted_analysis.threshold
