"""Mixing with more combinations than fit the driver, and columns that have the names of results."""

import random

import pytest

from spillway.llm.source_mixing import calibrate, sample

SCHEMA = "doc_id long, source string, lang string, n long, weight string, sampled int, cell string, row string, draw string"


@pytest.fixture(scope="module")
def table(spark):
    draw = random.Random(6)
    rows = [(i, f"site-{int(draw.paretovariate(1)) % 40}", draw.choice("abc"), draw.randint(0, 90), "w", 7, "c", "r", "d") for i in range(3000)]
    return spark.createDataFrame([*rows, *[(None, "site-1", None, 5, str(i), None, None, None, None) for i in range(400)]], SCHEMA)


@pytest.mark.parametrize("targets", [None, {"lang": {"a": 0.5, "b": 0.3, "": 0.1, "none": 0.2, "c": 0.1}}])
def test_tables_fitted_by_spark_equal_those_fitted_on_the_driver(table, targets):
    names = ["source", "lang"]
    own, spread = ({tuple(r[:2]): r[2:] for r in calibrate(table, names, "n", targets=targets, on_driver=n).collect()} for n in (1000, 10))
    assert own.keys() == spread.keys() and len(own) > 60
    for cell in own:
        assert spread[cell] == pytest.approx(own[cell], rel=1e-3)


def test_sampling_keeps_other_columns(table):
    names = ["source", "lang"]
    found = sample(table, calibrate(table, names, "n", on_driver=10), names)
    assert found.columns == ["doc_id", "source", "lang", "n", "cell", "row", "draw", "weight", "probability", "sampled"]
    rows = found.collect()
    assert len(rows) == 3400 and {(r.cell, r.row, r.draw) for r in rows} == {("c", "r", "d"), (None, None, None)}
    without_id = [r.sampled for r in rows if r.doc_id is None]
    share = rows[-1].probability if rows[-1].doc_id is None else next(r.probability for r in rows if r.doc_id is None)
    assert sum(without_id) / len(without_id) == pytest.approx(share, abs=0.12)
