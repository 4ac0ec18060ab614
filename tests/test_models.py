"""Models: the linear model against a brute-force solve, segments and propensity by their laws."""

from __future__ import annotations

import numpy as np

from kinoscope import presets
from kinoscope.plans import catalog_jobs, report_jobs


def test_score_linear_model_matches_numpy(spark, medium_root):
    got = {r["term"]: r["coefficient"] for r in catalog_jobs.score_linear_model(spark, medium_root).collect()}
    rows = catalog_jobs.scale_features(spark, medium_root).select("score", *presets.LINEAR_MODEL_FEATURES).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[list(presets.LINEAR_MODEL_FEATURES)].to_numpy()])
    want, *_ = np.linalg.lstsq(x, rows["score"].to_numpy(), rcond=None)
    assert np.allclose([got["intercept"], *[got[f] for f in presets.LINEAR_MODEL_FEATURES]], want, atol=1e-8)


def test_title_segments_cover_every_title(spark, medium_root):
    seg = report_jobs.title_segments(spark, medium_root).toPandas()
    scaled = catalog_jobs.scale_features(spark, medium_root).count()
    assert len(seg) == scaled and seg["mal_id"].is_unique
    assert set(seg["segment"]) <= set(range(4)) and (seg["distance"] >= 0).all()
    again = report_jobs.title_segments(spark, medium_root).toPandas()
    assert (seg.sort_values("mal_id")["segment"].to_numpy() == again.sort_values("mal_id")["segment"].to_numpy()).all()
