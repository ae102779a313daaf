import pytest

from pitchframe.cli import JOBS, main
from tests.support import collect_rows


def test_parses_typed_options_and_saves_result(spark, data_root, tmp_path):
    options = [
        "--player-id",
        "0",
        "--as-of",
        "2100-01-01",
        "--save",
        str(tmp_path / "result"),
    ]
    main(["read_players", str(data_root / "sf0.001"), *options])
    assert collect_rows(spark.read.parquet(str(tmp_path / "result")), "player_id") == [
        (0,)
    ]


def test_prints_result_without_save_option(spark, data_root, capsys):
    main(["top_scorers", str(data_root / "sf0.001"), "--limit", "3"])
    assert (
        len(
            [
                line
                for line in capsys.readouterr().out.splitlines()
                if line.startswith("|")
            ]
        )
        == 4
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
