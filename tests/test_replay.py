"""The one-pass weekly replay report equals running the deliveries one by one."""

from __future__ import annotations

import pytest

from freshlayer.operators import quality
from freshlayer.plans.loads import replay_counters
from freshlayer.plans.pipeline import Pipeline
from freshlayer.sources.layers import LayerStore
from freshlayer.spec import STAGED_COLUMNS, STAGED_SCHEMA
from test_operators import raw_rows, state_rows


def staged(delivery, line, id="rs1", muestra="S1", pos="1", qual="1"):
    """One made-up staged line."""
    v = {"delivery": delivery, "line_no": line, "chrom": "c", "pos": pos, "id": id, "ref": "A",
         "alt": "G", "qual": qual, "filter": "P", "info": "i", "format": "GT", "muestra": muestra,
         "valor": "v", "origen": "o", "resultado": "POS", "fecha_copia": "2000-01-01"}
    return tuple(v[c] for c in STAGED_COLUMNS)


SCENARIOS = {
    "clean": [
        staged("drop/2024/02/05/a.csv", 1), staged("drop/2024/02/05/a.csv", 2, id="rs2"),
        staged("drop/2024/02/12/b.csv", 1, id="rs3"), staged("drop/2024/02/12/b.csv", 2),
        staged("drop/2024/02/19/c.csv", 1, id="NA"),
        staged("drop/2024/02/26/d.csv", 1, id="rs4", muestra="S2"),
    ],
    "poisoned": [
        staged("drop/2024/02/05/a.csv", 1),
        staged("drop/2024/02/12/b.csv", 1, id="rs3", pos="1.0"),
        staged("drop/2024/02/19/c.csv", 1, id="rs5"),
        staged("drop/2024/02/26/d.csv", 1, id=""),
    ],
}

BASE_RAW = [
    ("rs1", "S1", "POS", "5", "1", 1, "a"),
    (None, "S1", "POS", "6", "1", 2, "b"),
    ("rs9", None, "POS", "7", None, None, "c"),
]
BASE_STATE = [("rs1", "S1", "POS", 1.0, "r0"), ("old", "S1", "POS", 2.0, "r0"),
              (None, "S1", "POS", 3.0, "r0")]


@pytest.mark.parametrize("name", sorted(SCENARIOS))
def test_replay_counters_equal_sequential_runs(spark, scratch, name):
    raw = raw_rows(spark, BASE_RAW)
    state = state_rows(spark, BASE_STATE)
    rows = spark.createDataFrame(SCENARIOS[name], STAGED_SCHEMA)
    fast = {r["delivery"]: tuple(r)[1:] for r in
            replay_counters(raw, state, quality.normalize_tokens(rows)).collect()}

    store = LayerStore(spark, scratch, raw_base=raw, int_base=state)
    pipe = Pipeline(store)
    times = {r["delivery"]: r["t"] for r in quality.delivery_load_times(rows).selectExpr(
        "delivery", "date_format(fecha_copia, 'yyyy-MM-dd HH:mm:ss') AS t").collect()}
    slow = {}
    for d in sorted(times):
        r = pipe.run_staged(rows.where(f"delivery = '{d}'"), d, times[d], d)
        status = "SUCCESS" if r.status == "OK" else "ERROR"
        slow[d] = (status, r.raw_rows, r.final_rows, r.row_removed)
    assert fast == slow
