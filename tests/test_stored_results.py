"""Stored tables and models are named by the input files and by the library's code."""

from cropgap import session
from cropgap.plans import training


def test_changed_code_makes_new_tables(spark, small_dir, monkeypatch):
    first = training.observation_table(spark, small_dir)
    again = training.observation_table(spark, small_dir)
    assert first.inputFiles() == again.inputFiles()
    monkeypatch.setattr(session, "code_version", lambda: "another version")
    other = training.observation_table(spark, small_dir)
    assert not set(first.inputFiles()) & set(other.inputFiles())
    assert first.count() == other.count()


def test_code_version_covers_the_rules():
    assert len(session.code_version()) == 12
