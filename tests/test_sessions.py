"""Visit sessions: the inactivity gap and per-day summaries."""

from __future__ import annotations

from logwright.operators.access_log import parse_access_log
from logwright.operators.paths import common_paths
from logwright.plans.sessions import common_page_paths, session_summary, sessions
from tests.conftest import rows
from tests.test_warehouse import _line


def test_gap_splits_sessions(spark):
    times = ["05/Mar/2024:10:00:00", "05/Mar/2024:10:29:59", "05/Mar/2024:10:59:59", "05/Mar/2024:11:30:00",
             "05/Mar/2024:11:30:00"]
    data = [(_line("1.2.3.4", t, "/a", "UA"), "20240305") for t in times]
    data += [(_line("1.2.3.4", "05/Mar/2024:10:10:00", "/a", "Other"), "20240305")]
    data += [(_line("1.2.3.4", "30/Foo/2024:25:61:00", "/a", "UA"), "20240305")]
    parsed = parse_access_log(spark.createDataFrame(data, "value string, file_day string"))
    found = rows(sessions(parsed), "ua", "hits")
    # 10:59:59 is exactly 30 minutes after 10:29:59 (same session); 11:30:00 is 30:01 later (new one).
    assert found == [("Other", 1), ("UA", 2), ("UA", 3)]
    summary = session_summary(sessions(parsed)).first()
    assert (summary.sessions, summary.session_hits, summary.single_hit_sessions) == (3, 6, 1)
    assert abs(summary.avg_session_seconds - (3599 + 0 + 0) / 3) < 1e-9


def test_paths_cut_the_agent_out_of_a_line_once(spark, folder, monkeypatch):
    lines = [(_line("1.2.3.4", f"05/Mar/2024:10:00:0{n}", f"/{n}", agent), "20240305") for n in (1, 2) for agent in ("A", "B", "a bot")]
    spark.createDataFrame(lines, "value string, file_day string").write.parquet(f"{folder}/access_lines.parquet")
    plans = []

    def keep_plan(hits, *args):
        plans.append(hits._jdf.queryExecution().optimizedPlan().toString())
        return common_paths(hits, *args)

    monkeypatch.setattr("logwright.plans.sessions.common_paths", keep_plan)
    assert rows(common_page_paths(spark, folder)) == [("/1 /2", 2, 2)]
    agent_tests = [line for line in plans[0].splitlines() if "spider" in line]
    assert agent_tests and not any("locate(" in line or "substr" in line for line in agent_tests)
