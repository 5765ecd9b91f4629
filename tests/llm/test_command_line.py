from __future__ import annotations

import pyarrow.parquet as pq

from feedweir.llm import __main__ as command_line
from feedweir.llm.sharding import ShardMap


def test_cli_applies_report_options_and_writes_output(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output_path = str(tmp_path / "output")
    shard_map_path = str(tmp_path / "map")
    options = ["--shards", "3", "--shard-map", shard_map_path]
    command_line.main(
        ["shard_assignment", f"{data_dir}/sf0.001", output_path, *options]
    )
    assert set(pq.read_table(output_path)["shard"].to_pylist()) == {0, 1, 2}
    assert ShardMap.load(spark, shard_map_path).shards == 3
