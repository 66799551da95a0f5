"""What one task or one round handles does not grow with the table."""

from __future__ import annotations

from builders import reading
from pyspark.sql import functions as F

from linewise.operators import run_rules, sequence, spc
from linewise.schema import SENSORS


def test_run_rules_deal_values_over_tasks(make_readings, monkeypatch):
    monkeypatch.setattr(run_rules, "TASK_VALUES", 10)
    numbered = run_rules._numbered(make_readings([reading(i) for i in range(40)]).select("machine_id", "timestamp", "msg_id", *SENSORS))
    assert numbered.rdd.getNumPartitions() == 20
    assert numbered.where("sensor = 'energy'").agg(F.min("pos"), F.max("pos"), F.count("pos")).first()[:] == (1, 40, 40)


def test_runs_of_several_flags_share_their_shuffles(make_readings):
    rows = make_readings([reading(i, temperature=90.0 if i in (2, 3, 7) else 60.0, pressure=1.0 if i == 4 else 6.0) for i in range(9)])
    flags = {"hot": F.col("temperature") > 80, "low": F.col("pressure") < 2}
    plan = sequence.chunk_runs(rows, flags)._jdf.queryExecution().executedPlan().toString()
    # One shuffle merges copies and one deals by chunk; rows are told apart by flag only after both.
    assert plan.count("Exchange hashpartitioning") == 2 and plan.index("Generate") < plan.index("Exchange")
    assert sorted((r["kind"], r["start_time"].minute, r["rows"]) for r in sequence.runs_of(rows, flags).collect()) == [("hot", 2, 2), ("hot", 7, 1), ("low", 4, 1)]


def test_rounds_of_the_limits_store_one_row_per_machine(make_readings, monkeypatch):
    stored = []

    def counted(df, keep=spc.materialize):
        kept = keep(df)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(spc, "materialize", counted)
    monkeypatch.setattr("linewise.operators.joins.materialize", counted)
    rows = [reading(i, temperature=60.0 + i % 20 / 10) for i in range(60)] + [reading(70, temperature=75.0), reading(71, temperature=900.0)]
    found = spc.spc_limits_iterative(make_readings(rows)).first()
    assert (found["rounds"], found["n"], found["removed"]) == (3, 60, 2)
    assert stored[0] == 22 and set(stored[1:]) == {1}
