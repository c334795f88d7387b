import pytest

from hailgrid.cli import main
from hailgrid.plans import fleet
from hailgrid.plans.catalog import all_queries
from tests.raw_files import write_raw_folder
from tests.support import rows

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys() and all(descriptions.values())


def test_query_writes_parquet_to_output_folder(spark, one_city, tmp_path):
    main(["query", "driver_roster", one_city, "--output", str(tmp_path / "roster")])
    assert rows(spark.read.parquet(str(tmp_path / "roster"))) == rows(
        fleet.driver_roster(spark, one_city)
    )


def test_load_prints_row_counts(tmp_path, capsys):
    main(["load", write_raw_folder(tmp_path / "raw"), str(tmp_path / "base")])
    assert "rows_stored" in capsys.readouterr().out


def test_publish_prints_message_counts_per_topic(one_city, tmp_path, capsys):
    main(["publish", one_city, str(tmp_path), "--to-end"])
    stdout = capsys.readouterr().out
    assert "RIDER" in stdout and "DRIVER" in stdout
