"""History table counts are computed once and reused to seed the fact table and refresh the inventory."""

from chartlens.plans.inventory import refresh_inventory
from chartlens.plans.warehouse import publish_warehouse_catalog
from chartlens.plans.workspace import Workspace
from chartlens.sources import partitioned
from chartlens.sources.warehouse import COUNTRY_CHART_FACT, Warehouse
from tests.support import assert_same_rows, day, landed_on, write_tables


def test_precomputed_counts_match_full_scan_with_nulls_duplicates_and_empty_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "_LEAST_FILE_ROWS", 3)
    row = {
        "row_id": 1,
        "snapshot_date": day(1),
        "chart_id": "c",
        "chart_rank": 1,
        "track_name": "old",
    }
    rows = [
        row,
        row,
        row | {"row_id": 2, "landed_at": landed_on(3), "track_name": "corrected"},
        row | {"row_id": 3, "landed_at": None, "chart_rank": None, "track_name": None},
        row | {"row_id": 4, "snapshot_date": day(2)},
    ]
    data_dir = write_tables(tmp_path / "data", apple_chart=rows)
    table_names = ("apple_chart", "line_chart")
    workspace = Workspace(spark, data_dir, tmp_path / "warehouse")
    warehouse = Warehouse(workspace.output, landed_on(4))
    history_dfs = {name: workspace.table(name) for name in table_names}

    def compute_arrivals(output_subdir, history_counts):
        inventories = refresh_inventory(
            Workspace(spark, data_dir, tmp_path / output_subdir),
            tables=table_names,
            censuses=history_counts,
        )
        return [
            {
                snapshot_date: sorted(arrivals)
                for snapshot_date, arrivals in inventories[name].arrivals.items()
            }
            for name in table_names
        ]

    history_counts = warehouse.count_histories(history_dfs)
    expected = compute_arrivals("scanned", None)
    for _ in range(2):
        assert compute_arrivals("counted", history_counts) == expected
    warehouse.prepare(COUNTRY_CHART_FACT, workspace.table)
    seeded_df = (
        warehouse.table(COUNTRY_CHART_FACT)
        .read()
        .select("snapshot_date", "chart_rank", "track_name")
    )
    assert_same_rows(
        seeded_df.collect(),
        [(day(1), 1, "corrected"), (day(1), None, None), (day(2), 1, "old")],
    )
    assert list(
        Warehouse(workspace.output, landed_on(5)).count_histories(history_dfs)
    ) == ["line_chart"]
