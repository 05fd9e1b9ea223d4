import datetime as dt

import pytest

from depotlens import __main__ as cli
from depotlens.plans.catalog import REPORTS


@pytest.fixture()
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return spark


def test_a_report_runs_for_the_given_day(shared_session, data_root, scratch):
    source = f"{data_root}/sf0.001"
    cli.main(["run", "receivables_aging", "--source", source, "--as-of", "2024-03-31", "--out", f"{scratch}/out"])
    expected = REPORTS["receivables_aging"](shared_session, source, as_of=dt.date(2024, 3, 31))
    got = shared_session.read.parquet(f"{scratch}/out")
    assert sorted(got.collect()) == sorted(expected.collect())
    assert sorted(got.collect()) != sorted(REPORTS["receivables_aging"](shared_session, source).collect())


def test_a_report_without_a_date_refuses_one(shared_session, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "item_catalog", "--source", "nowhere", "--as-of", "2024-03-31"])
    assert "takes no date" in capsys.readouterr().err
