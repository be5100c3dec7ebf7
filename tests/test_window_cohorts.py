"""The window cohorts are written once and hold the same rows as each cohort worked out alone."""

from mercato.operators.labels import TRAIN_CUTOFF, WINDOW_CUTOFF
from mercato.operators.matrices import window_feature_matrix
from mercato.operators.models import window_cohorts
from tests.compare import assert_same
from tests.fixtures import story


def test_window_cohorts_are_read_from_written_features(spark):
    t = story(spark)
    cohorts = window_cohorts(t)
    assert cohorts[0].fills == cohorts[1].fills
    for matrix, cutoff in zip(cohorts, (TRAIN_CUTOFF, WINDOW_CUTOFF)):
        assert "Join" not in matrix.frame._jdf.queryExecution().optimizedPlan().toString()
        assert_same(matrix.frame, window_feature_matrix(t, cutoff).frame.toPandas())
