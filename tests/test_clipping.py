"""Test clipping of trajectory steps to areas."""

import pytest

from tests.support import at, create_df
from trailgrid.model import Circle
from trailgrid.plans import clipping
from trailgrid.sources.scratch import materialize


def test_crossings_are_computed_before_exploding_steps_by_area(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(clipping, "materialize", explain_and_materialize)
    fixes_df = create_df(
        spark, "fixes", [(1, 1, -200.0, 0.0, at(0)), (1, 1, 200.0, 0.0, at(40))]
    )
    (passage,) = clipping.find_passages(
        fixes_df, {"round": Circle(0.0, 0.0, 100.0)}
    ).collect()
    assert (passage.enter_s, passage.leave_s, passage.length_m) == pytest.approx(
        (10, 30, 200)
    )
    generate_nodes = [
        line for line in capsys.readouterr().out.splitlines() if "Generate " in line
    ]
    assert generate_nodes
    assert not any("SQRT" in line for line in generate_nodes)
