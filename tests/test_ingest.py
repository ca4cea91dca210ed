from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import read_csv_rows, utc, write_raw_drop
from tillhouse.feeds import BRANCHES, TRANSACTIONS
from tillhouse.plans.ingest import MALFORMED_FOLDER, ingest_latest_drop

RUN_TIME = utc("2024-07-01 13:30")


def ingest_branches(spark, folder: Path, load_source: str = "source1") -> Path:
    drops_dir = str(folder / "drops")
    landing_dir = str(folder / "landing")
    return Path(
        ingest_latest_drop(
            spark, drops_dir, landing_dir, RUN_TIME, [BRANCHES], load_source
        ).folder
    )


def test_empty_latest_drop_raises(spark, tmp_path):
    write_raw_drop(tmp_path / "drops/drop1", branches=[{"branch_id": 1}])
    write_raw_drop(tmp_path / "drops/drop2")
    with pytest.raises(FileNotFoundError, match="drop 2 has no branches"):
        ingest_branches(spark, tmp_path)


def test_ingest_preserves_raw_values(spark, tmp_path):
    location = ' "Old" town,\nback\\slash é '
    write_raw_drop(
        tmp_path / "drops/drop1",
        branches=[{"branch_id": "x", "location": location}] * 2,
    )
    landed_rows = read_csv_rows(ingest_branches(spark, tmp_path) / "branches")
    assert [row[:2] for row in landed_rows] == [["x", location]] * 2


def test_rerun_overwrites_only_its_own_feed(spark, tmp_path):
    write_raw_drop(tmp_path / "drops/drop1", branches=[{"branch_id": 1}])
    other_feed_dir = ingest_branches(spark, tmp_path) / "sales_agents"
    other_feed_dir.mkdir()
    write_raw_drop(tmp_path / "drops/drop2", branches=[{"branch_id": 2}])
    partition_dir = ingest_branches(spark, tmp_path)
    assert [row[0] for row in read_csv_rows(partition_dir / "branches")] == ["2"]
    assert other_feed_dir.exists()


def test_missing_drop_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no numbered drop"):
        ingest_branches(spark, tmp_path)


def test_missing_feed_does_not_fall_back_to_older_drop(spark, tmp_path):
    write_raw_drop(tmp_path / "drops/drop1", branches=[{"branch_id": 1}])
    write_raw_drop(tmp_path / "drops/drop2", sales_agents=[])
    with pytest.raises(FileNotFoundError, match="drop 2 has no branches"):
        ingest_branches(spark, tmp_path)
    assert not (tmp_path / "landing").exists()


def test_header_mismatch_raises(spark, tmp_path):
    (tmp_path / "drops/drop1").mkdir(parents=True)
    (tmp_path / "drops/drop1/branches.csv").write_text(
        "location,branch_id,a,b\nAyr,1,,\n"
    )
    with pytest.raises(ValueError, match="header of .*branches.csv"):
        ingest_branches(spark, tmp_path)


def test_write_failure_propagates(spark, tmp_path):
    write_raw_drop(tmp_path / "drops/drop1", branches=[{"branch_id": 1}])
    (tmp_path / "landing").write_text("a file where the folder should be")
    with pytest.raises(Py4JJavaError):
        ingest_branches(spark, tmp_path)


def test_large_multiline_csv_is_split_across_tasks(spark, tmp_path):
    rows = [
        {"branch_id": branch_id, "location": "x" * 999 + "\n,y"}
        for branch_id in range(10_000)
    ]
    write_raw_drop(tmp_path / "drops/drop1", branches=rows)
    partition_dir = ingest_branches(spark, tmp_path, "north")
    assert len(list(partition_dir.glob("branches/*.csv"))) > 1
    landed_rows = sorted(
        (int(row[0]), row[1], row[-1])
        for row in read_csv_rows(partition_dir / "branches")
    )
    assert landed_rows == [(*row.values(), "north") for row in rows]


def test_only_malformed_lines_are_quarantined_until_clean_rerun(
    spark, tmp_path, caplog
):
    (tmp_path / "drops/drop1").mkdir(parents=True)
    # Synthetic malformed records: two are truncated and one has an extra field.
    malformed_lines = ['2,"Cut', "3,Cut of", "4,Ayr,,B,extra"]
    valid_lines = [f"{branch_id},Ayr,2020-01-01,A" for branch_id in range(5, 1000)]
    lines = [",".join(BRANCHES.columns), *malformed_lines, *valid_lines]
    (tmp_path / "drops/drop1/branches.csv").write_text("\n".join(lines))
    feed_dir = ingest_branches(spark, tmp_path) / "branches"
    assert [",".join(row[:4]) for row in read_csv_rows(feed_dir)] == valid_lines
    assert [
        row[-1] for row in read_csv_rows(feed_dir / MALFORMED_FOLDER)
    ] == malformed_lines
    assert "3 malformed records" in caplog.text

    write_raw_drop(tmp_path / "drops/drop2", branches=[{"branch_id": 1}])
    ingest_branches(spark, tmp_path)
    assert read_csv_rows(feed_dir / MALFORMED_FOLDER) == []


def test_accepts_correctly_spelled_customer_columns(spark, tmp_path):
    (tmp_path / "drop1").mkdir()
    header = ",".join(TRANSACTIONS.columns).replace("cusomter", "customer")
    (tmp_path / "drop1/sales_transactions.csv").write_text(f"{header}\n,7{',' * 19}\n")
    result = ingest_latest_drop(
        spark, str(tmp_path), str(tmp_path / "in"), RUN_TIME, [TRANSACTIONS]
    )
    assert result.receipts == {TRANSACTIONS: (1, 0)}
