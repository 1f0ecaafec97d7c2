import pytest

from wardtalk.session import run_concurrently


def test_failed_step_does_not_cancel_other_steps(spark):
    results = []

    def fail():
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_concurrently(spark, fail, lambda: results.append(spark.range(5).count()))
    assert results == [5]
