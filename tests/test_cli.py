"""The command-line runner."""

from tallyml.__main__ import jobs, main


def test_lists_every_plan_job(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "word_counts_top30" in names and "model_comparison_job" in names
    assert set(names) == set(jobs())
