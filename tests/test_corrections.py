"""Corrections and the full daily run on made-up pages: nulls, ties, reruns and runs stopped half-way."""

import datetime as dt

import pytest

from tests.helpers import responses, weather
from wxforge.plans import daily
from wxforge.sources.tables import read_parquet

AT = dt.datetime(2024, 5, 1)


def _page(*days):
    items = "".join(f"<li><div>{d}</div><div>{high}℃</div><div>{low}℃</div><div>{sky}</div><div>北风 2级</div></li>" for d, high, low, sky in days)
    return f'<div class="main"><div class="main_left"><div class="tian_three"><ul>{items}</ul></div></div></div>'


def _index(*names):
    links = "".join(f'<li><a href="/x/{i}/">{name}</a></li>' for i, name in enumerate(names))
    return f'<div class="tablebox"><table><tr><td>{links}</td></tr></table></div>'


@pytest.mark.parametrize("stopped_at", ["quarantine", "append_rows", "record_keys", None])
def test_a_stopped_full_run_can_be_started_again(spark, scratch, monkeypatch, stopped_at):
    path, quarantine, ledger = f"{scratch}/weather.parquet", f"{scratch}/quarantine", f"{scratch}/finished"
    landed = responses(spark, [
        ("city_index", "all", "2024-05-01", 200, AT, _index("甲", "乙", "丙")),
        ("daily_page", "甲", "2011-01-01", 200, AT, _page(*((f"2011-01-{d:02d}", d, 0, "晴") for d in range(1, 31)))),
        ("daily_page", "乙", "2011-01-01", 200, AT, _page(("2010-12-31", 1, 1, "晴"))),
        ("daily_page", "丙", "2011-01-01", 500, AT, None)])
    run = lambda: daily.run_full_daily_backfill(spark, landed, path, quarantine, ledger, as_of="2011-01-31")
    if stopped_at:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            def stop(*args, **kwargs):
                raise InterruptedError
            patch.setattr(daily.sinks, stopped_at, stop)
            run()
    report = {r.area_name: tuple(r)[1:] for r in run().collect()}
    stored = stopped_at == "record_keys"
    assert report == {"甲": (1, 1, 0 if stored else 30, 1, True), "乙": (1, 1, 0, 31, True), "丙": (1, 0, 0, 31, False)}
    rows = read_parquet(spark, path).collect()
    assert len(rows) == len({r.id for r in rows}) == len({r.wdate for r in rows}) == 30
    assert sorted(r[0] for r in spark.read.parquet(ledger).collect()) == ["乙", "甲"]
    assert [(r.area_name, r.inserted) for r in run().collect()] == [("丙", 0)]
    assert read_parquet(spark, path).count() == 30 and spark.read.parquet(quarantine).count() == 1
