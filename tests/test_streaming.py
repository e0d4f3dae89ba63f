"""Streaming jobs: any arrival order and batching gives the batch result; a rerun on the
same checkpoint neither loses nor doubles rows."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from conftest import normalise
from panelfx.plans import area_panel as ap
from panelfx.streaming import area_stream


def _split_folder(src: str, dst: str, parts: int = 4, seed: int = 9) -> None:
    """Copy the tables to ``dst`` with the readings cut into shuffled files."""
    os.makedirs(dst, exist_ok=True)
    shutil.copy(f"{src}/areas.parquet", f"{dst}/areas.parquet")
    schema = pq.read_schema(f"{src}/area_days.parquet")
    table = pq.read_table(f"{src}/area_days.parquet").to_pandas().sample(frac=1.0, random_state=seed)
    size = -(-len(table) // parts)
    for k in range(parts):
        name = "area_days.parquet" if k == 0 else f"area_days_{k}.parquet"
        chunk = table.iloc[k * size:(k + 1) * size]
        pq.write_table(pa.Table.from_pandas(chunk, schema=schema, preserve_index=False), f"{dst}/{name}")


def test_upsert_matches_batch_in_any_order(spark, made_up, tmp_path):
    folder = str(tmp_path / "split")
    _split_folder(made_up, folder)
    out = str(tmp_path / "upsert")
    streamed = area_stream.area_days_stream_upsert(spark, folder, out_dir=out, files_per_trigger=1)
    batch = ap.ingest_area_days(spark, made_up, out_dir=str(tmp_path / "batch"))
    assert normalise(streamed.toPandas()) == normalise(batch.select(*streamed.columns).toPandas())
    again = area_stream.area_days_stream_upsert(spark, folder, out_dir=out, files_per_trigger=2)
    assert normalise(again.toPandas()) == normalise(streamed.toPandas())
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert set(r[0] for r in rejected.select("reject_reason").distinct().collect()) == {"unknown_area",
                                                                                         "date_mismatch"}


def test_adoption_curve_stream_matches_batch(spark, made_up, tmp_path):
    folder = str(tmp_path / "split")
    _split_folder(made_up, folder, parts=3, seed=4)
    out = str(tmp_path / "curve")
    streamed = area_stream.stream_adoption_curve(spark, folder, out_dir=out, files_per_trigger=1).toPandas()
    batch = ap.adoption_curve(spark, made_up).toPandas()
    assert normalise(streamed) == normalise(batch[streamed.columns])
    again = area_stream.stream_adoption_curve(spark, folder, out_dir=out, files_per_trigger=1).toPandas()
    assert normalise(again) == normalise(streamed)


def test_counted_versions_are_kept_as_numbers():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def arrive(*rows):
        frame = pd.DataFrame(rows, columns=["day", "loaded_at", "reading_id", "month", "treated"]).astype({"loaded_at": "datetime64[ns]"})
        return [tuple(r) for part in area_stream.count_latest((1,), iter([frame, frame[:0]]), state) for r in part.itertuples(index=False)]

    state = State()
    # Made-up readings: the first day comes twice, and again with the same load time and a larger id.
    assert arrive((5, "2020-01-02", 1, 0, True), (5, "2020-01-01", 9, 0, False), (40, "2020-01-01", 2, 31, False)) == [(0, 1, 1), (31, 1, 0)]
    assert arrive((5, "2020-01-02", 1, 0, True), (40, "2019-12-31", 8, 31, True)) == []
    assert arrive((5, "2020-01-02", 3, 0, False), (41, "2020-01-01", 4, 31, True)) == [(0, 0, -1), (31, 1, 1)]
    assert [len(c) for c in state.get] == [3] * 5
    assert {type(v) for c in state.get for v in c} == {int, bool}


def test_batches_follow_volume_not_files(spark, made_up, tmp_path):
    folder = str(tmp_path / "split")
    _split_folder(made_up, folder, parts=6)
    for job in (area_stream.area_days_stream_upsert, area_stream.stream_adoption_curve):
        out = str(tmp_path / job.__name__)
        job(spark, folder, out_dir=out)
        assert [n for n in os.listdir(f"{out}/_checkpoint/commits") if n.isdigit()] == ["0"]


def test_staged_panel_follows_its_inputs(spark, tmp_path):
    import synthetic
    folder = str(tmp_path / "tables")
    synthetic.area_tables(folder)
    first = ap.prepare_area_panel(spark, folder).count()
    assert ap.prepare_area_panel(spark, folder).count() == first  # a restart reuses the committed table
    table = pq.read_table(f"{folder}/area_days.parquet")
    pq.write_table(table.slice(0, table.num_rows // 2), f"{folder}/area_days.parquet")
    fresh = ap.prepare_area_panel(spark, folder).count()
    assert fresh < first
    expected = duck_count(folder)
    assert fresh == expected


def duck_count(folder: str) -> int:
    import duckdb
    con = duckdb.connect()
    for t in ("area_days", "areas"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(f"SELECT count(*) FROM ({ap.PREPARE_AREA_PANEL_SQL})").fetchone()[0]
