"""Similar movies for one target, and the command line with and without a movie id."""

from __future__ import annotations

import os

import pytest

from helpers import data_root, rows
from quarry import __main__ as cli
from quarry.plans import movies as M
from quarry.session import output_dir
from quarry.sources.sinks import read_current
from quarry.tables import load


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_command_line(spark, folder, capsys):
    assert cli.main(["similar-movies", folder, str(M.DEFAULT_TARGET_MOVIE)]) == 0
    assert "title" in capsys.readouterr().out
    assert cli.main(["similar-movies", os.path.join(data_root(), "sf0.001")]) == 0
    assert "stored" in capsys.readouterr().out
    assert read_current(spark, f"{output_dir(spark)}/movie_cosine_pairs").count() > 0
    assert cli.main(["run", "people_names", os.path.join(data_root(), "sf0.001"), "--show", "2"]) == 0
