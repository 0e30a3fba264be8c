"""Panel operators on hand-computed cases and round trips."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotsight.operators import series
from tests.panels import column, panel

_ = None


def test_lag_matrix(spark):
    out = series.lags(panel(spark, [1, 2, 3, 4, 5], "x"), 2)
    assert [(r.x, r.lag1, r.lag2) for r in out.orderBy("pos").collect()] == [(3, 2, 1), (4, 3, 2), (5, 4, 3)]


def test_fill_previous_next(spark):
    p = panel(spark, [1, _, _, 2, _])
    assert column(series.fill_previous(p), "filled") == [1, 1, 1, 2, 2]
    assert column(series.fill_next(p), "filled") == [1, 2, 2, 2, None]


def test_fill_nearest_tie_takes_later_and_position_zero(spark):
    assert column(series.fill_nearest(panel(spark, [1, _, _, _, 5])), "filled") == [1, 1, 5, 5, 5]
    assert column(series.fill_nearest(panel(spark, [_, _, 3])), "filled") == [3, 3, 3]
    assert column(series.fill_nearest(panel(spark, [_, _])), "filled") == [None, None]


def test_fill_linear_keeps_edges(spark):
    assert column(series.fill_linear(panel(spark, [_, 1, _, _, 4, _])), "filled") == [None, 1, 2, 3, 4, None]


def test_fill_spline(spark):
    # Two points: the straight line; one point: only itself; values outside stay null.
    assert column(series.fill_spline(panel(spark, [_, 1, _, 3, _])), "filled") == [None, 1, 2, 3, None]
    assert column(series.fill_spline(panel(spark, [_, 7, _])), "filled") == [None, 7, None]
    # Natural spline through (0,0) (2,1) (4,0): second derivative -3/4 at the middle
    # knot gives 0.6875 half-way between knots (worked by hand).
    got = column(series.fill_spline(panel(spark, [0, _, 1, _, 0])), "filled")
    assert got[0] == 0 and got[2] == 1 and got[4] == 0
    assert abs(got[1] - 0.6875) < 1e-12 and abs(got[3] - 0.6875) < 1e-12


def test_fill_method_rejects_unknown(spark):
    with pytest.raises(ValueError):
        series.fill(panel(spark, [1, _]), "cubic")
    assert column(series.fill(panel(spark, [1, _]), "zero"), "filled") == [1, 0]


def test_bounds_and_trim(spark):
    p = panel(spark, [_, 1, 2, _])
    b = series.observed_bounds(p).first()
    assert (b.n, b.n_observed, b.first_pos, b.last_pos) == (4, 2, 1, 2)
    assert column(series.trim(p), "value") == [1, 2]
    empty = series.observed_bounds(panel(spark, [_, _])).first()
    assert (empty.first_pos, empty.last_pos) == (2, -1)
    assert series.trim(panel(spark, [_, _])).count() == 0


def test_down_and_upsample(spark):
    assert column(series.downsample(panel(spark, [1, 2, 3, 4, 5, 6, 7]), 3, 1), "value") == [2, 5]
    assert column(series.upsample(panel(spark, [1, 2]), 3, 1), "value") == [None, 1, None, None, 2, None]


def test_differences_of_order_two(spark):
    d = series.differences_of_order(panel(spark, [1, 4, 9, 16, 25], "x"), 2)
    assert column(d, "diff") == [1, 3, 2, 2, 2]
    assert column(series.inverse_differences_of_order(d, 2), "value") == [1, 4, 9, 16, 25]


def test_quotients_returns_and_rolling_sums(spark):
    p = panel(spark, [2, 4, 0, 5], "x")
    assert column(series.quotients(p), "quotient") == [2.0, 0.0, None]
    assert column(series.returns(p), "ret") == [1.0, -1.0, None]
    assert column(series.roll_sum(panel(spark, [1, 2, 3], "x"), 5), "roll_sum") == [6]
    assert column(series.roll_sum(panel(spark, [1, 2, 3, 4, 5, 6], "x"), 5), "roll_sum") == [15, 20]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.integers(-1000, 1000), min_size=1, max_size=12),
    st.integers(1, 4),
)
def test_inverse_differences_undo_differences(spark, values, lag):
    p = panel(spark, values, "x")
    d = series.differences_at_lag(p, lag, lag)
    assert column(series.inverse_differences_at_lag(d, lag, lag), "value") == [float(v) for v in values]
