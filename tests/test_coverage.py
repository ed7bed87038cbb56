"""Test the marginal gain and shuffle cost of each greedy coverage selection."""

import re

from tests.support import at, create_df
from trailgrid.plans import visits


def test_greedy_selection_does_not_shuffle_coverage_masks_by_id(
    spark, monkeypatch, capsys
):
    ids_by_poi = {1: range(6), 2: range(3, 9), 3: [0, 4, 8, 9], 4: [5]}
    pois_df = create_df(
        spark, "pois", [(poi, None, 1000.0 * poi, 0.0) for poi in ids_by_poi]
    )
    rows = [
        (n, 1, 1000.0 * poi, 50.0, at(0)) for poi in ids_by_poi for n in ids_by_poi[poi]
    ]

    def with_explain(func):
        def wrapper(df):
            df.explain("formatted")
            return func(df)

        return wrapper

    monkeypatch.setattr(type(pois_df), "first", with_explain(type(pois_df).first))
    monkeypatch.setattr(visits, "materialize", with_explain(visits.materialize))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        selected = visits.greedy_coverage(
            pois_df, create_df(spark, "fixes", rows)
        ).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert selected == [(1, 1, 6, 6), (2, 2, 3, 9), (3, 3, 1, 10)]
    shuffles = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: (.*)", capsys.readouterr().out
    )
    mask_shuffle_keys = [keys for columns, keys in shuffles if "mask#" in columns]
    assert mask_shuffle_keys and not any(
        keys.startswith("hashpartitioning(id#") for keys in mask_shuffle_keys
    )
